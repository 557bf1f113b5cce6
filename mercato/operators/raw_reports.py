"""Reports that read raw extracts directly rather than the item fact.

Each de-duplicates its extract on the extract's key first (repeated rows count
once), with a partial aggregate before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import cents, month_start
from mercato.functions.numeric import exact_round

MONEY = "decimal(20,2)"
_DAY_MICROS = 86_400_000_000


def delivery_time_by_state(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean and longest purchase-to-delivery time (fractional days) of delivered orders per state."""
    micros = F.timestamp_diff("MICROSECOND", F.col("order_purchase_timestamp"),
                              F.col("order_delivered_customer_date"))
    orders = (headers.dropDuplicates(["order_id"])
              .where((F.col("order_status") == "delivered")
                     & F.col("order_purchase_timestamp").isNotNull()
                     & F.col("order_delivered_customer_date").isNotNull())
              .select("customer_id", micros.cast("decimal(38,0)").alias("us")))
    # Pre-aggregate per customer record so the join reads one row per record.
    per_record = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("us").alias("s"), F.max("us").alias("m"))
    states = customers.dropDuplicates(["customer_id"]).select("customer_id", "customer_state")
    per_state = (per_record.join(states, "customer_id")
                 .groupBy("customer_state")
                 .agg(F.sum("n").alias("n"), F.sum("s").alias("s"), F.max("m").alias("m")))
    return (per_state.select(
                "customer_state",
                F.col("n").cast("long").alias("delivered_orders"),
                exact_round(F.col("s"), F.col("n") * F.lit(_DAY_MICROS), 2).alias("avg_delivery_days"),
                exact_round(F.col("m"), F.lit(_DAY_MICROS), 2).alias("max_delivery_days"))
            .orderBy(F.asc_nulls_last("customer_state")))


def order_status_monthly_counts(headers: DataFrame) -> DataFrame:
    """Orders per purchase month and status, with each status's percent of the month."""
    counts = (headers.dropDuplicates(["order_id"])
              .groupBy(month_start(F.to_date("order_purchase_timestamp")).alias("month"), "order_status")
              .agg(F.count(F.lit(1)).alias("orders")))
    # (month, status) rows are few per month, so a window per month stays small.
    per_month = F.sum("orders").over(Window.partitionBy("month"))
    return (counts.withColumn("pct_of_month", exact_round(F.lit(100) * F.col("orders"), per_month, 2))
            .orderBy(F.asc_nulls_last("month"), F.asc_nulls_last("order_status")))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Payments, orders and value per payment type and installment count."""
    return (payments.dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 F.sum("payment_value").cast(MONEY).alias("total_value"))
            .withColumn("avg_value", exact_round(cents(F.col("total_value")), F.col("payments") * F.lit(100), 2))
            .orderBy(F.asc_nulls_last("payment_type"), F.asc_nulls_last("payment_installments")))


def payment_item_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the price plus freight of their items.

    Both sides are reduced to one row per order before a full outer join on
    order_id, so an order present on only one side is compared against 0.
    """
    item_totals = (items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id")
                   .agg((F.coalesce(F.sum("price"), F.lit(0)) + F.coalesce(F.sum("freight_value"), F.lit(0)))
                        .cast(MONEY).alias("item_total")))
    pay_totals = (payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id")
                  .agg(F.coalesce(F.sum("payment_value"), F.lit(0)).cast(MONEY).alias("payment_total")))
    both = item_totals.join(pay_totals, "order_id", "full")
    it = F.coalesce(F.col("item_total"), F.lit(0).cast(MONEY))
    pt = F.coalesce(F.col("payment_total"), F.lit(0).cast(MONEY))
    return (both.select("order_id", it.cast(MONEY).alias("item_total"), pt.cast(MONEY).alias("payment_total"))
            .where(F.col("item_total") != F.col("payment_total"))
            .withColumn("difference", (F.col("payment_total") - F.col("item_total")).cast("decimal(21,2)")))


def category_translation_gaps(products: DataFrame, translation: DataFrame, items: DataFrame) -> DataFrame:
    """Source categories used by products with no usable English name, with the
    number of products and of distinct sold items that fall back."""
    translated = (translation.where(F.col("product_category_name_english").isNotNull())
                  .select("product_category_name").distinct())
    gap_products = (products.dropDuplicates(["product_id"])
                    .where(F.col("product_category_name").isNotNull())
                    .join(translated, "product_category_name", "left_anti")
                    .select("product_id", "product_category_name"))
    sold = (items.dropDuplicates(["order_id", "order_item_id"])
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    return (gap_products.join(sold, "product_id", "left")
            .groupBy("product_category_name")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("items"))
            .orderBy("product_category_name"))


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per review month and score over distinct review rows: reviews, answered reviews
    and the mean and longest hours from review creation to its answer (2 places)."""
    seconds = F.timestamp_diff("SECOND", F.col("review_creation_date"), F.col("review_answer_timestamp"))
    return (reviews.distinct()
            .groupBy(month_start(F.to_date("review_creation_date")).alias("review_month"), "review_score")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.count(seconds).alias("answered"),
                 F.sum(seconds).alias("__s"),
                 F.max(seconds).alias("__m"))
            .select("review_month", "review_score", "reviews", "answered",
                    exact_round(F.col("__s"), F.col("answered") * F.lit(3600), 2).alias("avg_answer_hours"),
                    exact_round(F.col("__m"), F.lit(3600), 2).alias("max_answer_hours"))
            .orderBy(F.asc_nulls_last("review_month"), F.asc_nulls_last("review_score")))
