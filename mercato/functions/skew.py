"""Joining a large table with one row per key when a few keys hold much of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000  # a key is hot if it has more than this fraction of the rows, so there are fewer hot keys than this


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, value: str, counts: DataFrame, spread_by: Column) -> DataFrame:
    """Add to `rows` the `value` that `lookup` has for their text `key` (NULL if none).

    `counts` (key, n) tells how many rows have each key. The few hot keys are looked up by
    broadcast; in the shuffle for all others, their rows go where `spread_by` (a text) sends
    them, so no task gets all rows of a hot key.
    """
    total = F.broadcast(counts.agg(F.sum("n").alias("__total")))
    hot = counts.crossJoin(total).where(F.col("n") * MOST_HOT > F.col("__total")).join(lookup, key)
    marked = rows.join(F.broadcast(hot.select(key, F.col(value).alias("__hot"))), key, "left")
    # no real key begins with NUL, so the rows that have their value find nothing more
    wanted = F.when(F.col("__hot").isNotNull(), F.concat(F.lit("\0"), spread_by)).otherwise(F.col(key))
    others = lookup.select(F.col(key).alias("__key"), F.col(value).alias("__value"))
    return marked.withColumn("__key", wanted).join(others, "__key", "left").select(
        *rows.columns, F.coalesce("__hot", "__value").alias(value))
