"""Exact top-k search by inner product, exhaustively and term by term.

Vectors lie in blocks of bounded size. Each block of queries meets each block of candidates:
for every dimension, the queries' weights scatter that dimension's posting list into a dense
array of scores. The best k of a block are selected by partition and merged over the blocks.
Blocks meet in a shuffle, as all copies of the queries together outgrow what a broadcast can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.stored import stored

_SCORES = 1 << 19  # scores that are accumulated at a time
_BLOCKS = 64  # above so many blocks, candidates come in larger ones, up to eight times as large
_BLOCK = "block INT, ids BINARY, weights BINARY, dims INT"


def integer_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(vec_id, embedding, block) with each component x as floor(64 x); unusable vectors go."""
    for batch in batches:
        vectors = batch["embedding"]
        flat = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        ends = np.cumsum(vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        bad = np.concatenate([[0], np.cumsum(~np.isfinite(flat))])
        starts = np.concatenate([[0], ends[:-1]]).astype(int)
        usable = (bad[ends.astype(int)] == bad[starts]) & vectors.is_valid().to_numpy(zero_copy_only=False) \
            & batch["vec_id"].is_valid().to_numpy(zero_copy_only=False)
        whole = np.floor(64 * np.where(np.isfinite(flat), flat, 0)).astype("<i8")
        rows = [whole[a:b].tobytes() for a, b in zip(starts[usable], ends.astype(int)[usable])]
        keep = pa.array(usable)
        yield pa.RecordBatch.from_arrays([batch["vec_id"].filter(keep), pa.array(rows, pa.binary()), batch["block"].filter(keep)],
                                         ["vec_id", "weights", "block"])


def _fits(weights: np.ndarray, kind: str) -> bool:
    limits = np.iinfo(kind)
    return limits.min <= weights.min(initial=0) and weights.max(initial=0) <= limits.max


def _pack(rows: pa.Table) -> pa.Table:
    """One row that holds a block: ids in order and the weights, dimension by dimension."""
    rows = rows.sort_by("vec_id")
    vectors = [np.frombuffer(w.as_py(), "<i8") for w in rows["weights"]]
    dims = max(map(len, vectors))
    weights = np.zeros((dims, len(vectors)), "<i8")
    for i, v in enumerate(vectors):
        weights[:len(v), i] = v
    weights = weights.astype(next(t for t in ("<i1", "<i2", "<i4", "<i8") if _fits(weights, t)))
    return pa.table({"block": pa.array([rows["block"][0].as_py()], pa.int32()),
                     "ids": pa.array([rows["vec_id"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                     "weights": pa.array([weights.tobytes()], pa.binary()), "dims": pa.array([dims], pa.int32())})


def _unpack(ids: bytes, weights: bytes, dims: int) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    width = len(weights) // (dims * len(numbers)) if dims else 8
    return numbers, np.frombuffer(weights, f"<i{width}").reshape(dims, len(numbers))


def best_of_block(queries: np.ndarray, wanted: np.ndarray, ids: np.ndarray, weights: np.ndarray, k: int):
    """Query number, candidate id and score of each query's best k in a block; ids ascend."""
    dims, n = min(len(wanted), len(weights)), len(ids)
    largest = max(dims, 1) * float(max(abs(int(wanted.min(initial=0))), int(wanted.max(initial=0)))) \
        * float(max(abs(int(weights.min(initial=0))), int(weights.max(initial=0))))
    kind = np.int32 if largest < 2 ** 31 else np.int64
    wanted, weights = wanted.astype(kind), weights.astype(kind)
    postings = [np.flatnonzero(w) for w in weights[:dims]]
    together = max(1, _SCORES // n)
    for first in range(0, len(queries), together):
        part = wanted[:, first:first + together]
        scores = np.zeros((part.shape[1], n), kind)
        product = np.empty_like(scores)
        for d, holders in enumerate(postings):
            if 4 * len(holders) > n:  # most candidates have the term: the list is the whole row
                scores += np.multiply(part[d][:, None], weights[d], out=product)
            else:
                scores[:, holders] += part[d][:, None] * weights[d, holders]
        own = queries[first:first + together, None] == ids
        # higher score first, then smaller id; the query's own row comes last
        order = np.where(own, -np.iinfo(np.int64).max, scores.astype(np.int64) * n - np.arange(n))
        at = np.argpartition(-order if n > k else order, min(k, n - 1), axis=1)[:, :k] if n > k else \
            np.broadcast_to(np.arange(n), scores.shape)
        rows = np.repeat(np.arange(len(at)), at.shape[1])
        at = at.ravel()
        keep = ~own[rows, at]
        yield first + rows[keep], ids[at[keep]], scores[rows[keep], at[keep]].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = 8192) -> DataFrame:
    """The `k` best candidates of every query among `vectors` (vec_id, embedding).

    Queries are the rows for which `is_query` holds; candidates are all rows but those with
    the query's vec_id. A score is the integer inner product of the vectors' floor(64 x); of
    vectors of unequal length, the shorter counts as ending in zeros. Ties go to the smaller
    vec_id. Vectors that are NULL or hold NULL or non-finite components take no part, nor do
    rows without vec_id; repeated rows count once. Returns query_id, rank (from 1), vec_id and
    score. Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", is_query.alias("query")).distinct()

    def blocks(part: DataFrame, label: str) -> tuple[DataFrame, int]:
        total = part.count()
        count = max(1, -(-total // min(max(block_rows, -(-total // _BLOCKS)), 8 * block_rows)))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int").alias("block")
        dealt = part.select("vec_id", "embedding", block).mapInArrow(integer_vectors, "vec_id BIGINT, weights BINARY, block INT")
        return stored(dealt.groupBy("block").applyInArrow(_pack, _BLOCK), label), count

    candidates, count = blocks(rows, "candidates")
    queries, _ = blocks(rows.where("query"), "queries")
    tiles = (queries.select(F.col("ids").alias("query_ids"), F.col("weights").alias("query_weights"),
                            F.col("dims").alias("query_dims"), F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"))
             .repartition(2 * count, "block").join(candidates.repartition(2 * count, "block").hint("merge"), "block").select("query_ids", "query_weights", "query_dims", "ids", "weights", "dims"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in zip(*(batch[i] for i in range(6))):
                tile = [x.as_py() for x in tile]
                query_ids, wanted = _unpack(*tile[:3])
                for query, found, scores in best_of_block(query_ids, wanted, *_unpack(*tile[3:]), k):
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[query]), pa.array(found), pa.array(scores)],
                                                     ["query_id", "vec_id", "score"])

    found = tiles.mapInArrow(score, "query_id BIGINT, vec_id BIGINT, score BIGINT").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
