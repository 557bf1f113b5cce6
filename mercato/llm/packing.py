"""Pack token sequences of documents into training sequences of a fixed length.

Tasks tokenise and cut the documents. Only the histogram of piece lengths, at most one count
per length, reaches the driver, which plans from it how many pieces of each length share a
sequence (`packing_plan`). Pieces are then numbered within their length, in groups small
enough for one task however common a length is, and the plan turns a number into a place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm import packing_plan
from mercato.llm.stored import stored
from mercato.llm.tokens import load_tokenizer

PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
_RANK_BITS = 48  # for the number of a piece within its length


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The documents' ids, each followed by `end_id`, cut into pieces of at most `capacity`.

    Only a document longer than that is cut; then its first piece takes what is over. A NULL text
    counts as empty. Returns doc_id, piece (from 0), start, length and ids_crc32, the CRC-32
    of the piece's ids as little-endian unsigned 32-bit integers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "").tobytes() + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)] if total > capacity else [0, total]
                rows += [(doc_id, i, a, b - a, zlib.crc32(ids[4 * a:4 * b]))
                         for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def _slots(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Per length and configuration, sorted: first number of its pieces, how many share a
    sequence, first sequence, place of the first piece there."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for pieces, times in plan:
        place = 0
        for length, n in sorted(pieces.items(), reverse=True):
            rows.append(((length << _RANK_BITS) + used.get(length, 0), n, sequence, place))
            used[length] = used.get(length, 0) + n * times
            place += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, rounds: int = 1000) -> DataFrame:
    """Place every piece of every document (doc_id, text) in a sequence.

    Returns the columns of `cut_documents`, sequence_id (from 0, without gaps) and offset, the
    piece's place there. A sequence's pieces follow each other without gaps from 0. Repeated
    rows are packed like different documents. Other columns of `docs` are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = _slots(packing_plan.plan(counts, capacity, rounds))

    group_rows = max(1000, isqrt(sum(counts.values())))
    groups = [-(-counts.get(n, 0) // group_rows) or 1 for n in range(capacity + 1)]
    of = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32", F.lit(1)),
                F.element_at(F.lit(groups), F.col("length").cast("int") + 1)).alias("part")
    dealt = pieces.select("*", of)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(dealt.groupBy("length", "part").count()
                   .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")), "piece-groups")
    in_group = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32")
    numbered = (dealt.withColumn("number", F.row_number().over(in_group) - 1).join(sizes, ["length", "part"])
                .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("number") + F.col("before")).alias("number")))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "number"))
            slot = slots[np.searchsorted(slots[:, 0], (length << _RANK_BITS) + number, "right") - 1]
            nth = number - (slot[:, 0] & ((1 << _RANK_BITS) - 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(slot[:, 2] + nth // slot[:, 1]), pa.array(slot[:, 3] + nth % slot[:, 1] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.mapInArrow(place, PIECES + ", sequence_id BIGINT, offset BIGINT")
