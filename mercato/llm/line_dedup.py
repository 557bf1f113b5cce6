"""Lines repeated across documents are removed from all but the first that holds them.

The hashes of all lines seen so far lie in sorted runs, each bucketed by hash. A new batch
of documents is merge-anti-joined with every run; the hashes that none holds become a run of
their own on level 0. When a level has `fanout` runs, they are merged into one run of the
next level, so the number of runs grows with the logarithm of the input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.stored import BucketedTable, stored
from mercato.plans.store import VersionedTable

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HASH = ("h1", "h2")
LAST_ID = (1 << 63) - 1  # stands for a NULL doc_id, so that it comes last


def line_key(line: Column) -> Column:
    """What makes two lines equal: white space at both ends and the case of A-Z don't count."""
    bare = F.btrim(line, F.lit(WHITE_SPACE))
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


class LineRuns:
    """The levelled runs below `root`, a folder all executors reach.

    `root` also holds a commit log that lists the runs, so a batch counts wholly or not at all.
    """

    def __init__(self, spark: SparkSession, root: str, fanout: int = 4, buckets: int | None = None):
        self.spark, self.root, self.fanout, self.buckets = spark, root.rstrip("/"), fanout, buckets
        self.log = VersionedTable(spark, self.root)

    def runs(self) -> list[dict]:
        return (self.log.latest() or {"meta": {"runs": []}})["meta"]["runs"]

    def _open(self, path: str) -> BucketedTable:
        return BucketedTable(self.spark, path, "h1 BIGINT, h2 BIGINT, owner BIGINT", HASH, self.buckets)

    def _write(self, rows: DataFrame, level: int) -> dict:
        run = {"path": self.log.new_data_path(), "level": level}
        self._open(run["path"]).append(rows)
        return run

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch of line hashes (h1, h2, doc); returns the hashes that more than one
        document holds, with the owner, the document whose lines stay."""
        found = stored(lines.groupBy(*HASH).agg(F.min("doc").alias("first"), F.max("doc").alias("last")), "line-keys")
        runs, fresh, known = self.runs(), found, []
        for run in runs:
            entries = self._open(run["path"]).read().hint("merge")
            known.append(found.join(entries, [*HASH]).select(*HASH, "owner"))
            fresh = fresh.join(entries, [*HASH], "left_anti")
        fresh = fresh.select(*HASH, F.col("first").alias("owner"), "last")
        runs = [*runs, self._write(fresh, 0)]
        shared = fresh.where("last > owner").select(*HASH, "owner")
        shared = stored(reduce(DataFrame.unionByName, known, shared), "shared-lines")
        level = 0
        while len(full := [r for r in runs if r["level"] == level]) >= self.fanout:
            merged = reduce(DataFrame.unionByName, [self._open(r["path"]).read() for r in full])
            runs = [r for r in runs if r["level"] != level] + [self._write(merged, level + 1)]
            level += 1
        self.log.commit([r["path"] for r in runs], {"runs": runs})
        return shared


def drop_repeated_lines(docs: DataFrame, runs: LineRuns, min_chars: int = 10, batches: int = 1) -> DataFrame:
    """Remove lines that an earlier document, or one of an earlier call, already holds.

    Lines are what "\\n" separates; a NULL or empty text is one empty line. A line whose key
    (see `line_key`) has at least `min_chars` code points stays only in the document with the
    smallest doc_id that holds it, there with all its repetitions. `batches` splits a large
    delivery by doc_id into that many additions to the runs.

    Returns the columns of `docs` with the remaining text, and n_lines and n_dropped; these
    two replace columns of the same name. Repeated rows are treated alike; a NULL doc_id
    counts as the largest. Of an unchanged NULL text, NULL stays.
    """
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    text = F.coalesce("text", F.lit(""))
    key = F.col("key")
    lines = stored(
        # hashed before lines become rows, which would hash the whole text for each
        docs.select(doc.alias("doc"), F.xxhash64(text).alias("text_hash"), F.split(text, "\n", -1).alias("lines"))
        .select("doc", "text_hash", F.posexplode("lines").alias("line", "key"))
        .withColumn("key", line_key(key)).where(F.char_length("key") >= min_chars)
        .select("doc", "text_hash", "line", F.xxhash64(key).alias("h1"), F.xxhash64(F.lit(7), key).alias("h2")),
        "lines")
    parts = [lines]
    if batches > 1:
        cuts = lines.approxQuantile("doc", [i / batches for i in range(1, batches)], 0.01)
        edges = [None, *sorted({int(c) for c in cuts}), None]
        parts = [lines.where((F.lit(True) if lo is None else F.col("doc") > lo)
                             & (F.lit(True) if hi is None else F.col("doc") <= hi))
                 for lo, hi in zip(edges, edges[1:])]
    dropped = []
    for part in parts:
        shared = runs.add(part.select(*HASH, "doc"))
        dropped.append(part.join(shared, [*HASH]).where("doc != owner").select("doc", "text_hash", "line"))
    by_doc = stored(reduce(DataFrame.unionByName, dropped).groupBy("doc", "text_hash")
                    .agg(F.collect_set("line").alias("gone")), "dropped-lines")
    names = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    # split before the join, so that picking the lines that stay takes time in proportion to them
    left = docs.select(F.struct(*names).alias("rest"), F.col("text").isNull().alias("missing"), doc.alias("doc"),
                       F.xxhash64(text).alias("text_hash"), F.split(text, "\n", -1).alias("lines"))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), F.col("lines")).otherwise(F.transform(stay, lambda i: F.get("lines", i)))
    out = left.join(by_doc, ["doc", "text_hash"], "left").select(
        "rest", F.when(F.col("gone").isNotNull() | ~F.col("missing"), F.array_join(kept, "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))
    columns = [F.col("text") if c == "text" else F.col(f"rest.`{c}`").alias(c)
               for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*columns, "n_lines", "n_dropped")
