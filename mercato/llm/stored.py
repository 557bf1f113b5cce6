"""Intermediate tables written below the session's checkpoint folder, and bucketed tables.

A stored table cuts the lineage: a lost executor costs its running tasks, never the work
behind a table that is already written.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from mercato.plans.store import list_names, new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh folder of the shared checkpoint folder and read it back."""
    path = new_work_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class BucketedTable:
    """A Parquet table hash-bucketed and sorted by its key, that grows by appends.

    The folder's name carries the bucket count, so any session can open the table again.
    Joins on the key read it without shuffling it. `buckets` counts only when the table is
    created; without it, the session's `spark.sql.shuffle.partitions` is taken.
    """

    def __init__(self, spark: SparkSession, root: str, columns: str, key: tuple[str, ...],
                 buckets: int | None = None):
        self.spark, self.key = spark, key
        there = [n for n in list_names(spark, root) if n.startswith("buckets-")]
        self.buckets = int(there[0].split("-")[1]) if there else \
            buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        path = f"{root.rstrip('/')}/buckets-{self.buckets}"
        self.name = "bucketed_" + hashlib.sha256(path.encode()).hexdigest()[:24]
        by = ", ".join(key)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet CLUSTERED BY ({by}) "
                  f"SORTED BY ({by}) INTO {self.buckets} BUCKETS LOCATION '{path}'")

    def read(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        """Add rows, each bucket's in one sorted file."""
        columns = self.spark.table(self.name).columns
        rows.select(*columns).repartition(self.buckets, *self.key).write.insertInto(self.name)
