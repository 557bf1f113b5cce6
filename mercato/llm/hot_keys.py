"""Joining many rows with one row per key when some keys hold much of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_HOT = 1000  # a key with more than this fraction of all rows is hot, so there are fewer hot keys than this


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, count: str) -> DataFrame:
    """`rows` joined with the columns of `lookup`, which has one row per `key`; inner join.

    `count` names the column of `lookup` that says how many of the rows have the key; it is
    dropped. Hot keys are joined by broadcast, so that their rows stay where they are; there
    are at most `MOST_HOT`. Both tables are read twice and should be stored ones.
    """
    total = lookup.agg(F.sum(count)).first()[0] or 0
    is_hot = F.col(count) * MOST_HOT > total
    hot = F.broadcast(lookup.where(is_hot).drop(count))
    others = rows.join(F.broadcast(lookup.where(is_hot).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(lookup.where(~is_hot).drop(count), key))
