"""Exact duplicates of texts, against everything seen before.

The digests of all texts seen so far live in a table bucketed and sorted by digest. A new
batch is reduced to one row per digest, a sort-merge anti-join with the table leaves the
digests it does not know, and those are appended. The table is never shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.stored import BucketedTable, stored


class DigestIndex:
    """The persistent digest index below `root`, a folder all executors reach."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.table = BucketedTable(spark, root, "digest BINARY, keep_id BIGINT, batch STRING", ("digest",), buckets)

    def add(self, docs: DataFrame, batch: str) -> DataFrame:
        """Decide for every row of `docs` (doc_id, text) whether its text is new.

        Returns one row per row of `docs`: doc_id, keep_id (the row that stays, possibly of
        an earlier batch), group_size (rows of this batch with that text), kept, text_sha256.
        The largest doc_id of a new text stays; of repeated rows with that id, one stays. A
        NULL text counts as empty, a NULL doc_id as the smallest. Other columns are ignored.
        `batch` names the delivery: adding it again, as after a failure, decides alike.
        """
        digests = stored(docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row")), "digests")
        groups = digests.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("last"), F.count("*").alias("group_size"))
        new = groups.join(self.table.read().hint("merge"), "digest", "left_anti")
        self.table.append(new.select("digest", F.col("last.doc_id").alias("keep_id"), F.lit(batch).alias("batch")))
        decided = stored(groups.join(self.table.read().hint("merge"), "digest").select(
            "digest", "keep_id", "group_size",
            F.when(F.col("batch") == batch, F.col("last.row")).alias("keep_row")), "decided")
        return digests.join(decided, "digest").select(
            "doc_id", "keep_id", "group_size", F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"))
