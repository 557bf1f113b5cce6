"""The stored monthly category revenue snapshot: create, refresh, read and merge.

A snapshot changes only when it is created, refreshed or merged into; readers keep
reading the version they resolved. Every write goes to a new data folder and is
published by one commit (see `mercato.plans.store`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import reports
from mercato.plans.store import StoreError, VersionedTable

SNAPSHOT_KEY = ("month", "category_english")
SNAPSHOT_COLUMNS = ("month", "category_english", "revenue", "items_sold")


def _duplicate_keys(df: DataFrame, key: Sequence[str]) -> int:
    """Number of key values (NULL counting as a value) held by more than one row."""
    return df.groupBy(*key).count().where(F.col("count") > 1).count()


def _publish_checked(table: VersionedTable, df: DataFrame, key: Sequence[str], meta: dict,
                     published_at: float | None = None) -> dict:
    """Write to a new folder, verify the key on what was written, then commit."""
    path = table.new_data_path()
    df.write.mode("error").parquet(path)
    written = table.spark.read.schema(df.schema).parquet(path)
    dups = _duplicate_keys(written, key)
    if dups:
        raise StoreError(f"{table.root}: {dups} duplicate {key} values; snapshot not published")
    m = dict(meta)
    m["schema"] = df.schema.json()
    seq = table.commit([path], m, published_at=published_at)
    return {"seq": seq, "paths": [path], "meta": m}


def snapshot_create(result: DataFrame, root: str, key: Sequence[str] = SNAPSHOT_KEY,
                    published_at: float | None = None) -> DataFrame:
    """Store `result` as the snapshot at `root` after verifying its key is unique."""
    table = VersionedTable(result.sparkSession, root)
    _publish_checked(table, result.select(*SNAPSHOT_COLUMNS), key, {"kind": "full"}, published_at)
    return snapshot_read(result.sparkSession, root)


def snapshot_refresh(result: DataFrame, root: str, key: Sequence[str] = SNAPSHOT_KEY) -> DataFrame:
    """Recompute the snapshot: the new version is written beside the old one and
    readers switch to it at the commit; the old version stays for running readers."""
    return snapshot_create(result, root, key)


def snapshot_read(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot's rows as last created, refreshed or merged, sorted by month then category."""
    return (VersionedTable(spark, root).read().select(*SNAPSHOT_COLUMNS)
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("category_english")))


def batch_contribution(fact_rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Monthly category revenue of one batch of fact rows (valid rows only)."""
    return reports.monthly_category_revenue_rows(fact_rows, dim_product)


def _add(a, b):
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def snapshot_merge_batch(fact_rows: DataFrame, dim_product: DataFrame, root: str, batch_id: str) -> bool:
    """Merge one batch of fact rows into the snapshot: add revenue and items sold to
    existing (month, category) groups, insert new groups.

    The applied batch ids travel in the commit, so a batch that was already applied
    (for example after a restart) is skipped. Returns True when the batch was applied.
    """
    spark = fact_rows.sparkSession
    table = VersionedTable(spark, root)
    current = table.latest()
    applied = list(current["meta"].get("batches", [])) if current else []
    if batch_id in applied:
        return False
    delta = batch_contribution(fact_rows, dim_product).alias("d")
    if current is None:
        merged = delta.select(*SNAPSHOT_COLUMNS)
    else:
        old = table.read(current).alias("o")
        cond = (F.col("o.month").eqNullSafe(F.col("d.month"))
                & F.col("o.category_english").eqNullSafe(F.col("d.category_english")))
        merged = old.join(delta, cond, "full").select(
            F.coalesce("o.month", "d.month").alias("month"),
            F.coalesce("o.category_english", "d.category_english").alias("category_english"),
            _add(F.col("o.revenue"), F.col("d.revenue")).cast("decimal(20,2)").alias("revenue"),
            _add(F.col("o.items_sold"), F.col("d.items_sold")).cast("long").alias("items_sold"))
    path = table.new_data_path()
    merged.write.mode("error").parquet(path)
    meta = {"kind": "merge", "batches": applied + [batch_id], "schema": merged.schema.json()}
    table.commit([path], meta, expected_seq=current["seq"] if current else 0)
    return True

