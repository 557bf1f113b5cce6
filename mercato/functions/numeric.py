"""Exact rounding of ratios.

Reports round percentages and means half away from zero from the exact rational
value. Decimal division in Spark may first cut a wide quotient to six places and
doubles are inexact, so either could round 0.04999996 up. Here the ratio is formed
from integral numerators and denominators and rounded with integer arithmetic:

    round(n / d, p) = sign(n * d) * ((2 * |n| * 10^p + |d|) div (2 * |d|)) / 10^p

Everything stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def exact_round(numerator: Column, denominator: Column, places: int) -> Column:
    """round(numerator / denominator, places), half away from zero, as DOUBLE.

    Both inputs must hold integral values (counts, whole days, cents, micros).
    The result is NULL when either input is NULL or the denominator is 0.
    """
    n = numerator.cast(_WIDE) * F.lit(10 ** places).cast(_WIDE)
    d = denominator.cast(_WIDE)
    safe_d = F.when(d != 0, d)
    two = F.lit(2).cast(_WIDE)
    q = F.call_function("div", two * F.abs(n) + F.abs(safe_d), two * F.abs(safe_d))
    # the sign goes on before the cast: a decimal has no negative zero
    signed = F.when((n < 0) != (safe_d < 0), -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10 ** places))


def exact_round_sql(numerator: str, denominator: str, places: int) -> str:
    """The same rounding as a DuckDB SQL expression, for reference queries."""
    n = f"(CAST({numerator} AS HUGEINT) * {10 ** places})"
    d = f"NULLIF(CAST({denominator} AS HUGEINT), 0)"
    return (f"(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE)"
            f" / {float(10 ** places)})")
