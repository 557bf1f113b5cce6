"""Hard negatives: for an anchor and a positive, the closest rows of other labels that are clearly further off.

Vectors lie in blocks, and in a block in buckets of falling length. A bucket holds, for every
coordinate, its rows sorted by that coordinate of their direction. For a score to reach a
threshold, the angle between the directions is bounded, and so is each coordinate: the rows
within the feasible ranges of the anchor's largest coordinates are intersected, and only
what is left is scored. Long vectors come first and raise the threshold for the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.stored import stored

BUCKET_ROWS = 1024
FOCUS = 6  # coordinates of the anchor whose feasible ranges are intersected
_SLACK = 1e-7  # for rounding in the bounds; scores are exact
_ROW = "vec_id BIGINT, label BIGINT, block INT, weights BINARY"
_BLOCK = "block INT, ids BINARY, labels BINARY, weights BINARY"
_NOTHING = np.zeros((2, 0), np.int64)


def _usable(scale: int):
    """Rows (vec_id, label, block, embedding) with whole components floor(scale * x); unusable vectors go."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, weights = [], []
            for i, vector in enumerate(batch["embedding"]):
                values = np.array(vector.values.cast(pa.float64()).to_numpy(zero_copy_only=False)) if vector.is_valid else None
                if values is None or not np.isfinite(values).all():
                    continue
                whole = np.floor(scale * values)
                if (whole ** 2).sum() >= 2 ** 62:
                    raise ValueError(f"the vector of row {batch['vec_id'][i]} is too long for 64-bit scores")
                keep.append(i)
                weights.append(whole.astype("<i8").tobytes())
            rows = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], rows["block"], pa.array(weights, pa.binary())],
                                             ["vec_id", "label", "block", "weights"])
    return convert


def _matrix(weights: pa.ChunkedArray) -> np.ndarray:
    """One row per vector; short ones end in zeros."""
    vectors = [np.frombuffer(w, "<i8") for w in weights.to_pylist()]
    if len({len(v) for v in vectors}) == 1:
        return np.stack(vectors)
    out = np.zeros((len(vectors), max(map(len, vectors))), "<i8")
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def _pack(rows: pa.Table) -> pa.Table:
    """One row that holds a block, its longest vectors first."""
    weights = _matrix(rows["weights"])
    order = np.argsort(-(weights.astype(float) ** 2).sum(axis=1), kind="stable")
    return pa.table({"block": rows["block"][:1], **{
        name: pa.array([np.ascontiguousarray(values[order]).astype("<i8").tobytes()], pa.binary())
        for name, values in (("ids", rows["vec_id"].to_numpy()), ("labels", rows["label"].to_numpy()), ("weights", weights))}})


class LengthBucket:
    """Vectors of similar length with a sorted list of their directions' values for every coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray):
        self.ids, self.labels, self.weights = ids, labels, weights
        lengths = np.sqrt((weights.astype(float) ** 2).sum(axis=1))
        self.longest = float(lengths.max())
        directions = weights / np.maximum(lengths, 1)[:, None]
        self.order = directions.argsort(axis=0).T
        self.values = np.take_along_axis(directions.T, self.order, axis=1)

    def rows_above(self, threshold: float, query: np.ndarray) -> np.ndarray:
        """All rows whose inner product with `query` can reach `threshold`, and few others."""
        everything = np.arange(len(self.ids))
        if threshold <= 0:
            return everything
        length = float(np.sqrt((query.astype(float) ** 2).sum()))
        cosine = threshold / max(length * self.longest, _SLACK) - _SLACK
        if cosine > 1:
            return everything[:0]
        focus = np.argsort(-np.abs(query))[:FOCUS]
        angle, own = np.arccos(cosine), np.arccos(np.clip(query[focus] / length, -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - _SLACK, np.cos(np.maximum(own - angle, 0)) + _SLACK
        hits = np.zeros(len(self.ids), np.int8)
        for f, a, b in zip(focus, low, high):
            hits[self.order[f, np.searchsorted(self.values[f], a):np.searchsorted(self.values[f], b, "right")]] += 1
        return np.flatnonzero(hits == len(focus))


def length_buckets(ids: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> list[LengthBucket]:
    """The buckets of a block whose rows come longest first."""
    return [LengthBucket(ids[i:i + BUCKET_ROWS], labels[i:i + BUCKET_ROWS], weights[i:i + BUCKET_ROWS])
            for i in range(0, len(ids), BUCKET_ROWS)]


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The first `k` of the columns (id, score): higher scores first, then smaller ids."""
    if found.shape[1] > 4 * k:
        found = found[:, found[1] >= np.partition(found[1], -k)[-k]]
    return found[:, np.lexsort((found[0], -found[1]))[:k]]


def closest_of_label(anchor: int, label: int, query: np.ndarray, buckets: list[LengthBucket], k: int) -> np.ndarray:
    """Ids and scores of the anchor's `k` best other rows of its own label."""
    best = _NOTHING
    for bucket in buckets:
        rows = bucket.rows_above(best[1, -1] if best.shape[1] == k else 0, query)
        rows = rows[(bucket.labels[rows] == label) & (bucket.ids[rows] != anchor)]
        best = _best(np.hstack([best, [bucket.ids[rows], bucket.weights[rows] @ query]]), k)
    return best


def closest_of_others(label: int, query: np.ndarray, bounds: list[tuple[int, int]], buckets: list[LengthBucket], k: int) -> list[np.ndarray]:
    """For each of `bounds`, ids and scores of the `k` best rows of other labels with scores inside it."""
    best = [_NOTHING] * len(bounds)
    for bucket in buckets:
        reach = min(b[1, -1] if b.shape[1] == k else low for b, (low, _) in zip(best, bounds))
        rows = bucket.rows_above(reach, query)
        rows = rows[bucket.labels[rows] != label]
        found = np.array([bucket.ids[rows], bucket.weights[rows] @ query])
        best = [_best(np.hstack([b, found[:, (found[1] >= low) & (found[1] <= high)]]), k)
                for b, (low, high) in zip(best, bounds)]
    return best


def _in_blocks(rows: DataFrame, block_rows: int, label: str) -> tuple[DataFrame, int]:
    count = max(1, -(-rows.count() // block_rows))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
    return stored(dealt.groupBy("block").applyInArrow(_pack, _BLOCK), label), count


def _search(anchors: DataFrame, blocks: DataFrame, count: int, anchor_rows: int, find: Callable, schema: str) -> DataFrame:
    """`find(anchor row, its weights, buckets)` for every anchor and block, some anchors at a time."""
    parts = max(1, -(-anchors.count() // anchor_rows))
    grouped = anchors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct(*anchors.columns)).alias("anchors"))
    tiles = grouped.select("anchors", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block")).join(blocks, "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, labels, weights = (np.frombuffer(batch[c][i].as_py(), "<i8") for c in ("ids", "labels", "weights"))
                weights = weights.reshape(len(ids), -1)
                buckets = length_buckets(ids, labels, weights)
                found = []
                for anchor in batch["anchors"][i].as_py():
                    own = np.frombuffer(anchor["weights"], "<i8")[:weights.shape[1]]
                    query = np.zeros(weights.shape[1], np.int64)
                    query[:len(own)] = own
                    found.extend(find(anchor, query, buckets))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names)

    names = [c.split()[0] for c in schema.split(", ")]
    return tiles.select("anchors", "ids", "labels", "weights").mapInArrow(search, schema)


def _ranked(found: DataFrame, by: list[str], score: str, row: str, k: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, k: int = 10, percent: tuple[int, int] = (30, 90),
                   scale: int = 256, block_rows: int = 16384, anchor_rows: int = 256) -> DataFrame:
    """The hard negatives among `vectors` (vec_id, embedding, integer label) for the rows that are anchors.

    A score is the integer inner product of the vectors' floor(scale * x). Higher scores come
    first, ties by smaller vec_id. An anchor's positives are its first `positives` other rows of
    the same label. The negatives of an anchor and a positive are the first `k` rows of other
    labels whose score is within `percent` of the positive's, limits included.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; pairs without negatives have no row. Rows without vec_id, label or
    vector, or with a NULL or non-finite component, take no part. Of vectors of unequal
    length, the shorter counts as ending in zeros. Repeated rows count once; other columns
    are ignored. A vector too long for 64-bit scores raises an error.
    """
    low, high = percent
    named = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.lit(0).alias("block"),
                           "embedding", is_anchor.alias("anchor")).where("vec_id IS NOT NULL AND label IS NOT NULL").distinct()
    rows = stored(named.select("vec_id", "label", "block", "embedding").mapInArrow(_usable(scale), _ROW), "vectors")
    blocks, count = _in_blocks(rows, block_rows, "vector-blocks")
    anchors = stored(rows.join(named.where("anchor").select("vec_id").distinct(), "vec_id", "left_semi")
                     .select("vec_id", "label", "weights"), "anchors")

    def find_positives(anchor: dict, query: np.ndarray, buckets: list[LengthBucket]) -> Iterator[tuple]:
        for found, score in closest_of_label(anchor["vec_id"], anchor["label"], query, buckets, positives).T:
            yield anchor["vec_id"], found, score

    near = _search(anchors, blocks, count, anchor_rows, find_positives, "vec_id BIGINT, positive_id BIGINT, positive_score BIGINT")
    near = _ranked(near, ["vec_id"], "positive_score", "positive_id", positives).groupBy("vec_id").agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = stored(anchors.join(near, "vec_id"), "anchors-with-positives")

    def find_negatives(anchor: dict, query: np.ndarray, buckets: list[LengthBucket]) -> Iterator[tuple]:
        bounds = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in anchor["positives"]]
        for p, best in zip(anchor["positives"], closest_of_others(anchor["label"], query, bounds, buckets, k)):
            for found, score in best.T:
                yield anchor["vec_id"], p["positive_id"], p["positive_score"], found, score

    found = _search(paired, blocks, count, anchor_rows, find_negatives,
                    "anchor_id BIGINT, positive_id BIGINT, positive_score BIGINT, negative_id BIGINT, negative_score BIGINT")
    return _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", k).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
