"""Whole orders: payments split over items, open orders per day, and one nested record per order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import cents, is_valid_status
from mercato.sources.schemas import RAW_SCHEMAS


def payment_allocation(fact: DataFrame) -> DataFrame:
    """Each order's payment total split over its items, in proportion to price plus freight.

    A NULL amount weighs nothing, as does a sum below 0; if no item of an order weighs anything,
    all share equally. Shares are rounded down to whole cents, and the cents left over go to the items that lost most by
    rounding (ties: smaller order_item_id), so that the parts of an order add up to its total.
    The part is NULL where the order has no payment. Everything happens within an order, after
    one shuffle by order_id.
    """
    order = Window.partitionBy("order_id")
    zero = F.lit(0).cast("decimal(10,2)")
    weight = F.greatest(cents(F.coalesce("price", zero) + F.coalesce("freight_value", zero)), F.lit(0)).cast("decimal(12,0)")
    weighed = (fact.select("order_id", "order_item_id", "product_id", "seller_id",
                           cents(F.col("order_payment_total")).cast("decimal(20,0)").alias("total"), weight.alias("weight"))
               .withColumn("weights", F.sum("weight").over(order)))
    equal = F.col("weights") == 0
    weighed = weighed.select(
        "*", (F.col("total") * F.when(equal, F.lit(1)).otherwise(F.col("weight")).cast("decimal(12,0)")).alias("product"),
        F.when(equal, F.count("*").over(order)).otherwise(F.col("weights")).cast("decimal(22,0)").alias("whole"))
    # what rounding down leaves of each share, as a numerator over `whole`
    lost = F.pmod(F.col("product"), F.col("whole"))
    shared = weighed.withColumn("lost", lost).withColumn(
        "share", F.call_function("div", F.col("product") - F.col("lost"), F.col("whole")))
    left_over = F.col("total") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "order_item_id"))
    part = F.col("share") + F.when(place <= left_over, 1).otherwise(0)
    return shared.select("order_id", "order_item_id", "product_id", "seller_id",
                         (part.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(20,2)").alias("allocated_payment"))


def daily_order_backlog(headers: DataFrame) -> DataFrame:
    """Orders open at the end of each day, by the step they wait for.

    An order is open from its purchase date to the day before its delivery date. Orders with an
    excluded or unknown status, without a purchase time, or `delivered` without a delivery time
    do not count. One row per day from the first to the last purchase.

    Each order adds its changes (one more or one less in a column) on the days on which they
    happen. They are summed by day before they are shuffled, and the running sum over days gives
    the open orders; no order is repeated for every day it is open.
    """
    def later(date: Column, than: Column) -> Column:
        return F.when(date.isNotNull(), F.greatest(date, than))

    bought = F.col("bought")
    orders = (headers.where(is_valid_status() & F.col("order_purchase_timestamp").isNotNull()
                            & ((F.col("order_status") != "delivered") | F.col("order_delivered_customer_date").isNotNull()))
              .dropDuplicates(["order_id"])
              .select(F.to_date("order_purchase_timestamp").alias("bought"),
                      F.to_date("order_approved_at").alias("approved"),
                      F.to_date("order_delivered_carrier_date").alias("handed_over"),
                      F.to_date("order_delivered_customer_date").alias("delivered"),
                      F.to_date("order_estimated_delivery_date").alias("estimated")))
    # the day on which each step ends; NULL is never, which `least` passes over
    closed = later(F.col("delivered"), bought)
    transit = F.least(later(F.col("handed_over"), bought), closed)
    dispatch = F.least(later(F.col("approved"), bought), transit)
    overdue = F.least(later(F.date_add("estimated", 1), bought), closed)
    steps = ("awaiting_approval", "awaiting_dispatch", "in_transit", "past_estimate", "purchases")

    def change(day: Column, **by: int) -> Column:
        return F.struct(day.alias("day"), *[F.lit(by.get(s, 0)).alias(s) for s in steps])

    changes = (orders.select(F.inline(F.array(
                   change(bought, awaiting_approval=1, purchases=1),
                   change(dispatch, awaiting_approval=-1, awaiting_dispatch=1),
                   change(transit, awaiting_dispatch=-1, in_transit=1),
                   change(overdue, past_estimate=1),
                   change(closed, in_transit=-1, past_estimate=-1))))
               .where("day IS NOT NULL").groupBy("day").agg(*[F.sum(s).alias(s) for s in steps]))
    days = (changes.where("purchases > 0").agg(F.min("day").alias("first"), F.max("day").alias("last"))
            .select(F.explode(F.sequence("first", "last")).alias("day")))
    # one row per day: small enough for a window without partitions
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("long").alias(s) for s in steps[:-1]])


def _rows_of(df: DataFrame, name: str, alias: str) -> DataFrame:
    """An order's rows of the raw table `name` as one sorted list of records."""
    fields = [c for c in RAW_SCHEMAS[name].names if c != "order_id"]
    if name == "order_reviews":  # sorted by their id first
        fields = ["review_id", *[c for c in fields if c != "review_id"]]
    return df.groupBy("order_id").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(alias))


def nested_orders(headers: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                  reviews: DataFrame) -> DataFrame:
    """One record per order, with its person and state and lists of its items, payments and reviews.

    All inputs are staged tables (each distinct row once). Lists are sorted by their fields, first
    to last, and empty where an order has no rows. Rows of unknown orders are left out. The four
    order-keyed inputs share one partitioning by order_id.
    """
    buyers = customers.select("customer_id", "customer_unique_id", "customer_state")
    orders = headers.select("order_id", "customer_id", "order_status", "order_purchase_timestamp").join(buyers, "customer_id", "left")
    lists = {"items": (items, "order_items"), "payments": (payments, "order_payments"), "reviews": (reviews, "order_reviews")}
    for alias, (rows, name) in lists.items():
        orders = orders.join(_rows_of(rows, name, alias), "order_id", "left")
    return orders.select("order_id", "order_status", "order_purchase_timestamp", "customer_unique_id", "customer_state",
                         *[F.coalesce(alias, F.array()).alias(alias) for alias in lists])
