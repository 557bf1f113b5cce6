"""Comparison helpers: run reference SQL on DuckDB over the raw tables and compare rows."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

RAW = ("customers", "order_headers", "order_items", "products", "sellers",
       "order_payments", "order_reviews", "category_translation")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def duck_over_frames(frames: dict) -> duckdb.DuckDBPyConnection:
    """DuckDB views over small Spark DataFrames (through pandas)."""
    con = duckdb.connect()
    for name, df in frames.items():
        pdf = df.toPandas()
        con.register(f"__{name}", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM __{name}")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_order)


def assert_same_rows(spark_df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    expected = normalized(res.fetchall())
    got = normalized([tuple(r) for r in spark_df.collect()])
    assert spark_df.columns == cols
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)}"
    for a, b in zip(got, expected):
        assert a == b
