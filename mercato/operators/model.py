"""Warehouse model: calendar, customer, product and seller dimensions and the item fact.

All inputs are staged tables (distinct rows of the raw extracts) or raw tables;
each builder de-duplicates what it needs itself, so it can be fed either.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.checkpoints import reliable_checkpoint
from mercato.functions.concurrency import run_all
from mercato.functions.ranking import global_row_number
from mercato.functions.skew import join_spread


DEFAULT_CALENDAR_START = "2016-01-01"
DEFAULT_CALENDAR_END = "2018-12-31"


def dim_date(spark: SparkSession, start: str = DEFAULT_CALENDAR_START,
             end: str = DEFAULT_CALENDAR_END) -> DataFrame:
    """One row per calendar day from `start` to `end`, both included.

    The day series is generated from a range whose slices are spread over tasks,
    so even a long calendar never becomes a single array in one row.
    """
    first = dt.date.fromisoformat(start)
    days = (dt.date.fromisoformat(end) - first).days + 1
    d = F.date_add(F.lit(first), F.col("id").cast("int"))
    return (spark.range(0, max(days, 0))
            .select(d.alias("date_key"))
            .select(
                "date_key",
                F.year("date_key").alias("year"),
                F.quarter("date_key").alias("quarter"),
                F.month("date_key").alias("month"),
                F.date_format("date_key", "MMMM").alias("month_name"),
                F.dayofmonth("date_key").alias("day"),
                (F.weekday("date_key") + 1).alias("day_of_week"),
                F.date_format("date_key", "EEEE").alias("day_name"),
                (F.weekday("date_key") >= 5).alias("is_weekend"),
            ))


def dim_customer(customers: DataFrame, strict: bool = True) -> DataFrame:
    """One row per customer record (customer_id) with its person id, city and state.

    With `strict`, a record without a person id fails the job when it is read,
    so a dimension with a NULL person is never produced.
    """
    if strict:
        # a filter, so that reads which need no person, such as a count, fail, too
        customers = customers.where(F.when(F.col("customer_unique_id").isNull(), F.raise_error(F.concat(
            F.lit("customer record without customer_unique_id: "),
            F.coalesce(F.col("customer_id"), F.lit("NULL")))).cast("boolean")).otherwise(True))
    return (customers.dropDuplicates(["customer_id"])
            .select("customer_id",
                    "customer_unique_id",
                    F.col("customer_city").alias("city"),
                    F.col("customer_state").alias("state")))


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """One row per product with its English category name and four measurements.

    The English name comes from the translation row with exactly the same source
    name; without one (or with a NULL English name) the source name is kept, and
    without a source name the category is 'unknown'. The translation is a small
    lookup; Spark broadcasts it when its measured size is below the threshold.
    """
    names = translation.select(
        "product_category_name",
        F.col("product_category_name_english").alias("__english"),
    ).dropDuplicates(["product_category_name"])
    return (products.dropDuplicates(["product_id"])
            .join(names, "product_category_name", "left")
            .select(
                "product_id",
                F.coalesce("__english", "product_category_name", F.lit("unknown")).alias("category_english"),
                F.col("product_weight_g").alias("weight_g"),
                F.col("product_length_cm").alias("length_cm"),
                F.col("product_height_cm").alias("height_cm"),
                F.col("product_width_cm").alias("width_cm"),
            ))


def dim_seller(sellers: DataFrame) -> DataFrame:
    """One row per seller with city and state exactly as stored."""
    return (sellers.dropDuplicates(["seller_id"])
            .select("seller_id", F.col("seller_city").alias("city"), F.col("seller_state").alias("state")))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """One total per order over its distinct payment rows (NULL values skipped)."""
    return (payments.dropDuplicates(["order_id", "payment_sequential"])
            .groupBy("order_id")
            .agg(F.sum("payment_value").cast("decimal(20,2)").alias("order_payment_total")))


def latest_review(reviews: DataFrame) -> DataFrame:
    """Each order's newest review and its score (see `latest_review_rows`)."""
    return latest_review_rows(reviews).select("order_id", "review_id", "review_score")


def latest_review_rows(reviews: DataFrame) -> DataFrame:
    """Each order's newest review with its dates: latest creation date (NULL newest), then latest
    answer time (NULL newest), then larger review_id, then higher score.

    Expressed as a max over an ordered struct, an ordinary aggregate that combines
    partially before the shuffle, so an order with many reviews never gathers them
    in one place.
    """
    rank_key = F.struct(
        F.col("review_creation_date").isNull().alias("c_null"),
        F.col("review_creation_date").alias("c"),
        F.col("review_answer_timestamp").isNull().alias("a_null"),
        F.col("review_answer_timestamp").alias("a"),
        F.col("review_id").alias("id"),
        F.col("review_score").alias("score"),
    )
    return (reviews.groupBy("order_id")
            .agg(F.max(rank_key).alias("__w"))
            .select("order_id",
                    F.col("__w.id").alias("review_id"),
                    F.col("__w.score").alias("review_score"),
                    F.col("__w.c").alias("review_creation_date"),
                    F.col("__w.a").alias("review_answer_timestamp")))


def delivery_flag_columns(delivered_ts: str = "order_delivered_customer_date",
                          estimated_ts: str = "order_estimated_delivery_date") -> list:
    """delivered_date, estimated_delivery_date and the three-valued is_late flag."""
    delivered = F.to_date(F.col(delivered_ts))
    estimated = F.to_date(F.col(estimated_ts))
    return [
        delivered.alias("delivered_date"),
        estimated.alias("estimated_delivery_date"),
        F.when(delivered.isNotNull() & estimated.isNotNull(), delivered > estimated).alias("is_late"),
    ]


def delivery_flags(headers: DataFrame) -> DataFrame:
    """One row per distinct order with its delivery and estimated dates and late flag."""
    return headers.dropDuplicates(["order_id"]).select("order_id", *delivery_flag_columns())


ITEM_FACT_COLUMNS: tuple[str, ...] = ("order_id", "order_item_id", "product_id", "seller_id", "price",
                                      "freight_value")

FACT_COLUMNS: tuple[str, ...] = (
    "order_id", "order_item_id", "date_key", "customer_id", "product_id", "seller_id",
    "order_status", "price", "freight_value", "order_payment_total", "review_score",
    "delivered_date", "estimated_delivery_date", "is_late",
)


# Above this many distinct missing key values, existence checks fall back to a
# shuffled semi join instead of broadcasting the missing values (~50 bytes each).
MAX_BROADCAST_MISSING_KEYS = 100_000


def missing_keys(df: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None) -> tuple[DataFrame, int]:
    """Distinct non-NULL values of `key` in `df` that `parent` lacks, stored with a
    reliable checkpoint, and how many there are.

    Works at key level: the distinct keys of `df` are anti-joined with the parent's
    keys, which shuffles one column of distinct values rather than the rows.
    """
    pk = parent_key or key
    parent_keys = parent.select(F.col(pk).alias(key)).where(F.col(key).isNotNull())
    missing = reliable_checkpoint(df.where(F.col(key).isNotNull()).select(key).distinct()
                                  .join(parent_keys, key, "left_anti"))
    return missing, missing.count()


def drop_missing(df: DataFrame, key: str, parent: DataFrame, missing: tuple[DataFrame, int],
                 parent_key: str | None = None, max_missing: int = MAX_BROADCAST_MISSING_KEYS) -> DataFrame:
    """Rows of `df` with a non-NULL `key` not in the `missing` set found by `missing_keys`.

    A missing set of at most `max_missing` values is removed with a broadcast anti
    join, so the rows of `df` are not shuffled; a larger one falls back to a
    shuffled semi join with the parent.
    """
    stored, count = missing
    present = df.where(F.col(key).isNotNull())
    if count <= max_missing:
        return present.join(F.broadcast(stored), key, "left_anti").select(*df.columns)
    parent_keys = parent.select(F.col(parent_key or key).alias(key)).where(F.col(key).isNotNull())
    return present.join(parent_keys, key, "left_semi").select(*df.columns)


def keep_known(df: DataFrame, key: str, parent: DataFrame, parent_key: str | None = None,
               max_missing: int = MAX_BROADCAST_MISSING_KEYS) -> DataFrame:
    """Rows of `df` whose `key` is non-NULL and present in `parent` (see `missing_keys`
    and `drop_missing`)."""
    return drop_missing(df, key, parent, missing_keys(df, key, parent, parent_key), parent_key, max_missing)


def fact_order_items(items: DataFrame, headers: DataFrame, customers: DataFrame,
                     products: DataFrame, sellers: DataFrame, payments: DataFrame,
                     reviews: DataFrame, header_filter: Column | None = None,
                     checked_existence: bool = True) -> DataFrame:
    """Item-grain sales fact.

    Items whose order, customer record, product or seller is missing are dropped.
    Order-level values (status, dates, late flag, payment total, latest review
    score) repeat on each item. Payments and reviews are reduced to one row per
    order before they are joined, so they can never fan out the items.

    Plan shape: with `checked_existence` (the default) the product, seller and
    customer checks run at key level (`keep_known`) and never shuffle item or
    header rows, and every order-keyed input is reduced on order_id, so the
    order, payment and review joins share one hash partitioning of order_id. Items
    are shuffled twice (hash de-duplication with partial aggregation, then
    order_id), headers once. Without it, the checks are plain semi joins that Spark may
    broadcast by measured size, and otherwise shuffles.

    `header_filter` (over order_headers columns) restricts the fact to some orders.
    It is applied before the headers are de-duplicated, where it reaches the scan;
    that is exact because repeated header rows are copies of each other.
    """
    if header_filter is not None:
        headers = headers.where(header_filter)
    if checked_existence:
        # the three key-level checks are independent jobs: submit them together
        found = run_all({
            "product_id": lambda: missing_keys(items, "product_id", products),
            "seller_id": lambda: missing_keys(items, "seller_id", sellers),
            "customer_id": lambda: missing_keys(headers, "customer_id", customers),
        })
        known_items = drop_missing(drop_missing(items, "product_id", products, found["product_id"]),
                                   "seller_id", sellers, found["seller_id"])
        known_headers = drop_missing(headers, "customer_id", customers, found["customer_id"])
    else:
        known_items = (items.join(products.select("product_id"), "product_id", "left_semi")
                       .join(sellers.select("seller_id"), "seller_id", "left_semi"))
        known_headers = headers.join(customers.select("customer_id"), "customer_id", "left_semi")
    # Repeated item rows are copies, so distinct rows over the columns the fact uses
    # are the distinct keys; grouping on all of them keeps the aggregate hash-based.
    kept_items = known_items.select(*ITEM_FACT_COLUMNS).distinct()
    orders = (known_headers.dropDuplicates(["order_id"])
              .select("order_id", "customer_id", "order_status",
                      F.to_date("order_purchase_timestamp").alias("date_key"),
                      *delivery_flag_columns()))
    return (kept_items
            .join(orders, "order_id", "inner")
            .join(order_payment_totals(payments), "order_id", "left")
            .join(latest_review(reviews).select("order_id", "review_score"), "order_id", "left")
            .select(*FACT_COLUMNS))


def surrogate_keys(fact: DataFrame, customers_dim: DataFrame, products_dim: DataFrame,
                   sellers_dim: DataFrame) -> DataFrame:
    """64-bit surrogate keys numbered from 1 in natural-key (binary string) order.

    Each table is numbered by an exact distributed row number (range partitioning
    plus per-partition offsets), so the keys are gap-free and independent of how
    the input happens to be partitioned. Items of a product or seller that holds many of them
    are spread over all tasks.
    """
    fact_keys = global_row_number(fact.select("order_id", "order_item_id", "customer_id",
                                              "product_id", "seller_id"),
                                  [F.col("order_id"), F.col("order_item_id")], "fact_key")
    cust = global_row_number(customers_dim.select("customer_id"), [F.col("customer_id")], "customer_key")
    prod = global_row_number(products_dim.select("product_id"), [F.col("product_id")], "product_key")
    sell = global_row_number(sellers_dim.select("seller_id"), [F.col("seller_id")], "seller_key")
    keyed = fact_keys.join(cust, "customer_id", "left")
    for lookup, key, value in ((prod, "product_id", "product_key"), (sell, "seller_id", "seller_key")):
        counts = fact_keys.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        keyed = join_spread(keyed, lookup, key, value, counts, F.col("order_id"))
    return (keyed
            .select("order_id", "order_item_id", "fact_key", "customer_key", "product_key", "seller_key"))
