"""Exact rounding against rational arithmetic, and distributed ranks against NTILE."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from mercato.functions.numeric import exact_round
from mercato.functions.ranking import bucket_of_rank, global_ntile, global_row_number


def _expected(n, d, places):
    if d == 0:
        return None
    f = Fraction(n, d)
    scaled = abs(f) * 10 ** places
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if f < 0 else 1
    return sign * whole / 10 ** places


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6)), min_size=1, max_size=40),
       st.integers(0, 3))
def test_exact_round_matches_rational(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", exact_round(F.col("n"), F.col("d"), places).alias("r")).collect()
    for row in got:
        assert row.r == _expected(row.n, row.d, places)


def test_half_cases(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (4999996, 100000000), (5, 1000)], "n long, d long")
    got = [r.r for r in df.select(exact_round(F.col("n") * 100, F.col("d"), 1).alias("r")).collect()]
    assert got == [12.5, -12.5, 5.0, 0.5]
    # 0.04999996 rounds to 0.0 at one place, never to 0.1
    assert df.select(exact_round(F.col("n"), F.col("d"), 1).alias("r")).collect()[2].r == 0.0


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 5), min_size=0, max_size=60), st.integers(1, 6))
def test_global_ntile_matches_window_ntile(spark, values, parts):
    rows = [(f"id{i:03d}", v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id string, v int")
    order = [F.asc("v"), F.asc("id")]
    ours = {r.id: r.b for r in global_ntile(df, order, 4, "b", num_partitions=parts).collect()}
    ref = {r.id: r.b for r in df.select("id", F.ntile(4).over(Window.orderBy(*order)).alias("b")).collect()}
    assert ours == ref


def test_row_numbers_are_gapless_and_ordered(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).cast("string").alias("k"))
    numbered = global_row_number(df, [F.asc("k")], "n", num_partitions=7).collect()
    by_key = sorted(numbered, key=lambda r: r.k)
    assert [r.n for r in by_key] == list(range(1, 5001))


def test_bucket_formula_small_n(spark):
    df = spark.createDataFrame([(r,) for r in range(1, 4)], "r long")
    got = [x.b for x in df.select(bucket_of_rank(F.col("r"), F.lit(3).cast("long"), 4).alias("b")).collect()]
    assert got == [1, 2, 3]
