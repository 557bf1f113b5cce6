"""Readers for the raw extracts stored as Parquet, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.schemas import RAW_KEYS, RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Where a raw extract lives in a folder of extracts."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_raw(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw extract with its declared column names and types.

    The declared schema is handed to the reader, so no file footers are read to
    infer one while the plan is built; Parquet binds columns by name, so an extract
    whose columns arrive in another order, or with extra columns, still binds
    correctly, and the scan reads only the columns later steps keep.
    """
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base_dir, name))


def staged(df: DataFrame, name: str) -> DataFrame:
    """The staged form of a raw extract: each distinct row once.

    Rows that agree on the table's key are exact copies, so de-duplicating on the
    key gives the distinct rows while hashing only the key columns. Reviews have no
    key and are de-duplicated on the whole row.
    """
    key = RAW_KEYS[name]
    if key:
        return df.dropDuplicates(list(key))
    return df.dropDuplicates()
