"""Sellers that need attention: late dispatches and falling review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import month_start
from mercato.functions.numeric import exact_round


def seller_dispatch_delays(fact: DataFrame, items: DataFrame, headers: DataFrame, min_items: int = 30) -> DataFrame:
    """How often each seller hands items to the carrier after the shipping limit, and the late deliveries among them.

    Items without a shipping limit or a carrier date are left out, and so are sellers with less
    than `min_items` others. `items` and `headers` hold each key once.
    """
    limits = items.where("shipping_limit_date IS NOT NULL").select("order_id", "order_item_id", "shipping_limit_date")
    carried = headers.where("order_delivered_carrier_date IS NOT NULL").select("order_id", "order_delivered_carrier_date")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    arrived_late = F.coalesce("is_late", F.lit(False))
    per_seller = (fact.select("order_id", "order_item_id", "seller_id", "is_late").join(limits, ["order_id", "order_item_id"]).join(carried, "order_id")
                  .groupBy("seller_id").agg(F.count("*").alias("dispatched_items"), F.count_if(late).alias("late_dispatches"),
                                            F.count_if(arrived_late).alias("late_deliveries"),
                                            F.count_if(arrived_late & late).alias("late_after_late_dispatch")))
    return per_seller.where(F.col("dispatched_items") >= min_items).select(
        "seller_id", "dispatched_items", "late_dispatches",
        exact_round(100 * F.col("late_dispatches"), F.col("dispatched_items"), 1).alias("pct_late_dispatch"),
        "late_deliveries", "late_after_late_dispatch")


def seller_rating_alerts(valid_fact: DataFrame, min_orders: int = 10) -> DataFrame:
    """Months in which a seller's mean review score was at least a point below its previous reviewed month's.

    Both months need `min_orders` reviewed orders; an order counts once however many items it
    has. The means are compared exactly, before they are rounded.
    """
    orders = valid_fact.where("review_score IS NOT NULL AND date_key IS NOT NULL").select(
        "seller_id", month_start("date_key").alias("month"), "order_id", "review_score").distinct()
    monthly = orders.groupBy("seller_id", "month").agg(F.count("*").alias("n"), F.sum("review_score").alias("points"))
    before = F.lag(F.struct("month", "n", "points")).over(Window.partitionBy("seller_id").orderBy("month"))
    n, points, old_n, old_points = (F.col(c) for c in ("n", "points", "before.n", "before.points"))
    fell = (n >= min_orders) & (old_n >= min_orders) & (old_points * n - points * old_n >= n * old_n)
    return monthly.withColumn("before", before).where(fell).select(
        "seller_id", "month", n.alias("reviewed_orders"), exact_round(points, n, 2).alias("avg_review_score"),
        F.col("before.month").alias("previous_month"), old_n.alias("previous_reviewed_orders"),
        exact_round(old_points, old_n, 2).alias("previous_avg_review_score"))
