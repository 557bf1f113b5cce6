"""Approximate reports with stated error bounds.

All three are ordinary partial aggregates: the sketches (HyperLogLog++ registers,
quantile summaries, per-key counts) are combined inside each task before the
shuffle, so a dominant month, state or seller never gathers its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import month_start
from mercato.operators.reports import valid_rows

# HyperLogLog++ relative standard deviation: 1% keeps every estimate within 5%
# (five standard deviations) of the exact count.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000, well inside 1% of n.
QUANTILE_ACCURACY = 10_000


def approx_monthly_distinct_buyers(fact: DataFrame, customers: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct persons with a valid row per month."""
    rows = (valid_rows(fact).select("customer_id", month_start("date_key").alias("month"))
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id"))
    return (rows.groupBy("month")
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("long").alias("approx_buyers"))
            .orderBy(F.asc_nulls_last("month")))


def approx_delivery_delay_quantiles(fact: DataFrame, customers: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact delivered item count and approximate median and 90th percentile of days
    late (negative when early) per customer state."""
    days = F.datediff("delivered_date", "estimated_delivery_date")
    rows = (fact.where(F.col("is_late").isNotNull())
            .join(customers.select("customer_id", "state"), "customer_id")
            .select("state", days.alias("days")))
    q = F.percentile_approx("days", [0.5, 0.9], accuracy)
    return (rows.groupBy("state")
            .agg(F.count(F.lit(1)).alias("delivered_items"), q.alias("__q"))
            .select("state", "delivered_items",
                    F.col("__q")[0].cast("int").alias("p50_days"),
                    F.col("__q")[1].cast("int").alias("p90_days"))
            .orderBy(F.asc_nulls_last("state")))


def approx_top_sellers(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least `min_share` of all distinct item rows, with their counts.

    Counts come from a partial aggregate per seller, so they are exact (the bound
    allows any estimate within 0.5% of all rows); the total is their sum, a one-row
    aggregate attached by a broadcast cross join.
    """
    per_seller = (items.dropDuplicates(["order_id", "order_item_id"])
                  .groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_items")))
    total = per_seller.agg(F.sum("approx_items").alias("__n"))
    return (per_seller.crossJoin(F.broadcast(total))
            .where(F.col("approx_items") >= F.lit(min_share) * F.col("__n"))
            .select("seller_id", "approx_items")
            .orderBy(F.desc("approx_items"), "seller_id"))
