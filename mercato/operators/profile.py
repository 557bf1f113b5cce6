"""A profile of every column of the raw extracts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def extract_profile(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, different values, smallest and largest value of each column of each table.

    Rows count as delivered, repeated ones included. Values are given as text but compared as what
    they are: numbers by size, text in binary order. A table without rows gives counts of 0.

    Every table is read once. Each value is counted where it is read, so that a value that fills a
    column travels as one row per task, and the counts are then summed by column.
    """
    columns = [(name, f.name, isinstance(f.dataType, T.NumericType)) for name, df in extracts.items() for f in df.schema]

    def cells(name: str, df: DataFrame) -> DataFrame:
        cell = [F.struct(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                         F.lit(isinstance(f.dataType, T.NumericType)).alias("numeric"),
                         F.col(f.name).cast("string").alias("value")) for f in df.schema]
        return df.select(F.inline(F.array(*cell)))

    every_cell = reduce(DataFrame.unionAll, [cells(name, df) for name, df in extracts.items()])
    values = every_cell.groupBy("table_name", "column_name", "numeric", "value").agg(F.count("*").alias("many"))
    number = F.when(F.col("numeric"), F.col("value").try_cast("decimal(38,6)"))
    ranked = F.when(F.col("value").isNotNull(), F.struct(number.alias("number"), "value"))
    found = values.groupBy("table_name", "column_name").agg(
        F.sum("many").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("many"))).alias("nulls"),
        F.count("value").alias("values"), F.min(ranked)["value"].alias("min_value"), F.max(ranked)["value"].alias("max_value"))
    spark = every_cell.sparkSession
    listed = spark.createDataFrame([c[:2] for c in columns], "table_name string, column_name string")
    return listed.join(found, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", *[F.coalesce(F.col(a), F.lit(0)).cast("long").alias(b) for a, b in
                                       (("rows", "row_count"), ("nulls", "null_count"), ("values", "distinct_count"))],
        "min_value", "max_value")
