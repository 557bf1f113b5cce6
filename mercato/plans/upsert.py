"""Keyed upserts into a stored table, whose cost follows the batch and not the table.

A batch is written once, as a run: a folder of rows that replace earlier rows of the same key
when the table is read. As long as all runs together are small against the table, nothing
else is written; when there are many, they are merged with each other. Once they
have grown, they are merged into the table's hash buckets (folders `__bucket=k` of a
bucketing column), of which only those with changes are rewritten. Each merge commits a new
version; no stored version is changed, so a repeated upsert is harmless and readers of older
versions keep working.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.store import (StoreError, VersionedTable, delete_own, folder_bytes, list_names, newest_rows,
                                 replace_rows)

_BUCKET = "__bucket"
#: Runs are merged into the buckets when they hold more than this share of the buckets' bytes.
RUNS_SHARE = 0.25
#: So many runs are merged with each other, so that readers never open more.
MAX_RUNS = 8


def _bucket_of(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def upsert(table: VersionedTable, batch: DataFrame, key: Sequence[str], bucket_by: str,
           buckets: int = 64, notes: dict | None = None) -> dict | None:
    """Merge `batch` into `table` keyed by `key`: present keys take the batch's
    values, new keys are inserted, no row is deleted. NULL key parts match NULL. `notes` are kept
    in the new version's metadata.

    The batch is evaluated once, when it is written. Returns the new version's number (seq) and the
    buckets that were rewritten (touched). An empty batch commits nothing and returns None. What
    the new version does not use is deleted, also when the upsert fails.
    """
    spark, key, current = table.spark, list(key), table.latest()
    meta = dict(current["meta"]) if current else {"buckets": buckets, "bucket_by": bucket_by, "bucket_paths": {}}
    if meta["bucket_by"] != bucket_by:
        raise StoreError(f"{table.root} is bucketed by {meta['bucket_by']}")
    if meta.get("runs") and meta["key"] != key:
        raise StoreError(f"{table.root} has changes keyed by {meta['key']}")
    meta |= {"key": key, "schema": batch.schema.json(), **(notes or {})}
    reader = spark.read.schema(batch.schema)
    written = [table.new_data_path()]
    used: list[str] = []
    try:
        batch.write.mode("error").parquet(written[0])
        incoming = reader.parquet(written[0])
        if incoming.isEmpty():
            return None
        dup = incoming.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise StoreError(f"batch holds key {tuple(dup[0])[:-1]} more than once")
        runs, touched = [*meta.get("runs", []), written[0]], []
        stored = sum(folder_bytes(spark, p) for p in meta["bucket_paths"].values())
        if sum(folder_bytes(spark, p) for p in runs) > stored * RUNS_SHARE:
            changes = newest_rows([reader.parquet(run) for run in runs], key)
            written.append(table.new_data_path())
            touched = _rewrite_buckets(meta, changes, written[-1])
            runs = []
        elif len(runs) > MAX_RUNS:
            written.append(table.new_data_path())
            newest_rows([reader.parquet(run) for run in runs], key).write.mode("error").parquet(written[-1])
            runs = [written[-1]]
        paths = [*sorted(meta["bucket_paths"].values()), *runs]
        seq = table.commit(paths, meta | {"runs": runs}, expected_seq=current["seq"] if current else 0)
        used = paths
        return {"seq": seq, "touched": touched}
    finally:
        for path in written:
            if not any(p == path or p.startswith(f"{path}/") for p in used):
                delete_own(spark, path)


def _rewrite_buckets(meta: dict, changes: DataFrame, path: str) -> list[int]:
    """Write the buckets that `changes` touch to `path`, changes merged in, and name them in `meta`."""
    spark, buckets, old_paths = changes.sparkSession, int(meta["buckets"]), meta["bucket_paths"]
    bucket = _bucket_of(meta["bucket_by"], buckets)
    touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
    before = [old_paths[str(b)] for b in touched if str(b) in old_paths]
    if before:
        changes = replace_rows(spark.read.schema(changes.schema).parquet(*before), changes, meta["key"])
    # few touched buckets still take all tasks: each bucket's rows are spread by key
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64(*meta["key"]), F.lit(-(-tasks // len(touched))))
    (changes.withColumn(_BUCKET, bucket).repartition(_BUCKET, spread)
     .write.mode("error").partitionBy(_BUCKET).parquet(path))
    new = {n.split("=", 1)[1]: f"{path}/{n}" for n in list_names(spark, path) if n.startswith(f"{_BUCKET}=")}
    meta["bucket_paths"] = {**old_paths, **new}
    return touched


def read_upserted(table: VersionedTable, columns: Sequence[str]) -> DataFrame:
    """The newest version of an upserted table, with the given columns."""
    return table.read().select(*columns)
