"""Reports over the item fact and its dimensions.

"Valid" rows belong to orders whose status is known and neither canceled nor
unavailable. Money sums keep DECIMAL precision; percentages and means are rounded
half away from zero from the exact value (see `mercato.functions.numeric`).

Scale notes that apply throughout:
- Fact rows are aggregated to the grain of a dimension key (product, customer
  record, seller, date) *before* joining that dimension, so the join input is the
  size of the dimension rather than the fact, and a hot product or seller is
  collapsed by the partial aggregate before any shuffle.
- Windows without a partition key run only over already-aggregated rows whose
  count is bounded by the number of months; grand totals for shares are one-row
  aggregates attached with a broadcast cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.checkpoints import reliable_checkpoint
from mercato.functions.columns import EXCLUDED_STATUSES, cents, is_valid_status, month_index, month_start
from mercato.functions.numeric import exact_round
from mercato.functions.ranking import global_ntile


MONEY = "decimal(20,2)"


def valid_rows(fact: DataFrame, excluded: Sequence[str] = EXCLUDED_STATUSES) -> DataFrame:
    """Fact rows of orders whose status is known and not excluded."""
    return fact.where(is_valid_status("order_status", excluded))


def _money(col: Column) -> Column:
    return col.cast(MONEY)


def with_share_of_total(df: DataFrame, value: str, name: str, places: int = 2) -> DataFrame:
    """Add `name` = 100 * value / (sum of value over all rows), exactly rounded.

    The grand total is a one-row aggregate joined back with a broadcast cross join,
    so no row has to leave its partition. NULL when the total is 0 or NULL.
    """
    total = df.agg(F.sum(cents(F.col(value))).alias("__total"))
    return (df.crossJoin(F.broadcast(total))
            .withColumn(name, exact_round(F.lit(100) * cents(F.col(value)), F.col("__total"), places))
            .drop("__total"))


def _month_order() -> list[Column]:
    return [F.asc_nulls_last("month")]


def _monthly_item_revenue(fact: DataFrame) -> DataFrame:
    """Revenue (price + freight, rows with a NULL part skipped) per month of valid rows."""
    return (valid_rows(fact)
            .groupBy(month_start("date_key").alias("month"))
            .agg(_money(F.sum(F.col("price") + F.col("freight_value"))).alias("revenue")))


def monthly_revenue_trend(fact: DataFrame, periods: int = 3) -> DataFrame:
    """Monthly revenue with previous month, growth percent and trailing moving average.

    Months without rows are absent, so "previous" is the previous output row.
    """
    monthly = _monthly_item_revenue(fact)
    # One row per month: a global window here is bounded by the number of months.
    by_month = Window.orderBy(*_month_order())
    trailing = by_month.rowsBetween(-(periods - 1), Window.currentRow)
    rev = cents(F.col("revenue"))
    prev = F.lag("revenue").over(by_month)
    return (monthly
            .withColumn("prev_month_revenue", prev)
            .withColumn("mom_growth_pct", exact_round(
                F.lit(100) * (rev - cents(F.col("prev_month_revenue"))), cents(F.col("prev_month_revenue")), 1))
            .withColumn("revenue_3mo_moving_avg", exact_round(
                F.sum(rev).over(trailing), F.count(rev).over(trailing) * F.lit(100), 2))
            .select("month", "revenue", "prev_month_revenue", "mom_growth_pct", "revenue_3mo_moving_avg")
            .orderBy(*_month_order()))


def _top_levels(df: DataFrame, group: str, value: str, levels: int, rank_name: str,
                tie: str) -> DataFrame:
    """Rows whose dense rank of `value` (descending, NULL first) within `group` is <= levels.

    A rank filter over a window lets Spark apply a partial per-group limit before
    the shuffle, so a large group is trimmed where it is produced.
    """
    w = Window.partitionBy(group).orderBy(F.desc_nulls_first(value))
    return (df.withColumn(rank_name, F.dense_rank().over(w).cast("long"))
            .where(F.col(rank_name) <= levels)
            .orderBy(F.asc_nulls_last(group), rank_name, tie))


def top_products_by_category(fact: DataFrame, dim_product: DataFrame, n: int = 3) -> DataFrame:
    """Products in the top `n` revenue levels (price only) of each category; ties kept."""
    per_product = (valid_rows(fact).groupBy("product_id")
                   .agg(_money(F.sum("price")).alias("total_revenue"), F.count(F.lit(1)).alias("units_sold")))
    ranked = per_product.join(dim_product.select("product_id", "category_english"), "product_id")
    return _top_levels(ranked, "category_english", "total_revenue", n, "rank_in_category", "product_id").select(
        "category_english", "product_id", "total_revenue", "units_sold", "rank_in_category")


def _person_rows(fact: DataFrame, customers: DataFrame) -> DataFrame:
    return fact.join(customers.select("customer_id", "customer_unique_id"), "customer_id")


def _cohort_table(entity_months: DataFrame, entity: str) -> DataFrame:
    """(cohort_month, month_offset, active, cohort size, retention %) from distinct
    (entity, month) rows; the window per entity holds at most one row per month."""
    with_cohort = entity_months.withColumn("cohort_month", F.min("month").over(Window.partitionBy(entity)))
    active = (with_cohort.where(F.col("cohort_month").isNotNull())
              .withColumn("month_offset", (month_index(F.col("month")) - month_index(F.col("cohort_month"))).cast("int"))
              .groupBy("cohort_month", "month_offset")
              .agg(F.count(F.lit(1)).alias("active")))
    # every cohort member is active at offset 0, so that row holds the cohort size;
    # the window sees one row per (cohort, offset)
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return (active.withColumn("size", size)
            .withColumn("retention_pct", exact_round(F.lit(100) * F.col("active"), F.col("size"), 1)))


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort of persons active N months later.

    Rows without a person id belong to no cohort. Person-months are de-duplicated
    with a partial aggregate first, so the window that finds each person's first
    month sees at most one row per active month.
    """
    person_months = (_person_rows(valid_rows(fact).select("customer_id", "date_key"), customers)
                     .where(F.col("customer_unique_id").isNotNull())
                     .select("customer_unique_id", month_start("date_key").alias("month"))
                     .distinct())
    return (_cohort_table(person_months, "customer_unique_id")
            .select("cohort_month", "month_offset", F.col("active").alias("active_customers"),
                    F.col("size").alias("cohort_customers"), "retention_pct")
            .orderBy("cohort_month", F.asc_nulls_last("month_offset")))


def seller_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each cohort of sellers (by month of first valid sale) selling again N months later."""
    seller_months = (valid_rows(fact).where(F.col("seller_id").isNotNull())
                     .select("seller_id", month_start("date_key").alias("month")).distinct())
    return (_cohort_table(seller_months, "seller_id")
            .select("cohort_month", "month_offset", F.col("active").alias("active_sellers"),
                    F.col("size").alias("cohort_sellers"), "retention_pct")
            .orderBy("cohort_month", F.asc_nulls_last("month_offset")))


def rfm_values(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person over valid rows: recency in days from the latest fact date (any
    status), distinct orders, and summed price."""
    anchor = fact.agg(F.max("date_key").alias("__anchor"))
    # reduce items to orders before attaching the person, then roll orders up per person
    orders = (valid_rows(fact).groupBy("order_id", "customer_id")
              .agg(F.max("date_key").alias("d"), F.sum("price").alias("p")))
    # an order has one customer record, so its row is unique here and a count of
    # rows per person is the number of distinct orders
    per_person = (_person_rows(orders, customers)
                  .groupBy("customer_unique_id")
                  .agg(F.max("d").alias("__last"),
                       F.count(F.lit(1)).alias("frequency"),
                       _money(F.sum("p")).alias("monetary")))
    return (per_person.crossJoin(F.broadcast(anchor))
            .select("customer_unique_id",
                    F.datediff("__anchor", "__last").cast("int").alias("recency_days"),
                    F.col("frequency").cast("long").alias("frequency"),
                    "monetary"))


def rfm_segmentation(fact: DataFrame, customers: DataFrame, buckets: int = 4) -> DataFrame:
    """Recency, frequency and monetary bucket scores per person (4 best) and their sum.

    Each score is an exact NTILE over all persons along a total order (ties broken
    by person id), computed with a distributed row number rather than a
    single-partition window.
    """
    values = reliable_checkpoint(rfm_values(fact, customers))
    pid = F.asc_nulls_last("customer_unique_id")
    orders = [
        ("recency_score", [F.desc_nulls_first("recency_days"), pid]),
        ("frequency_score", [F.asc_nulls_last("frequency"), pid]),
        ("monetary_score", [F.asc_nulls_last("monetary"), pid]),
    ]
    scored = values
    for name, order in orders:
        scored = global_ntile(scored, order, buckets, name)
    return scored.select(
        "customer_unique_id", "recency_days", "frequency", "monetary",
        "recency_score", "frequency_score", "monetary_score",
        (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int").alias("rfm_total"))


def rfm_score_distribution(rfm: DataFrame) -> DataFrame:
    """Persons per RFM total, their share of all persons and their mean monetary value."""
    per_total = (rfm.groupBy("rfm_total")
                 .agg(F.count(F.lit(1)).alias("persons"),
                      F.sum(cents(F.col("monetary"))).alias("__m"),
                      F.count("monetary").alias("__n")))
    total = rfm.agg(F.count(F.lit(1)).alias("__all"))
    return (per_total.crossJoin(F.broadcast(total))
            .select("rfm_total", "persons",
                    exact_round(F.lit(100) * F.col("persons"), F.col("__all"), 2).alias("pct_of_persons"),
                    exact_round(F.col("__m"), F.col("__n") * F.lit(100), 2).alias("avg_monetary"))
            .orderBy("rfm_total"))


def _category_rows(fact: DataFrame, dim_product: DataFrame, aggs: dict[str, Column],
                   rollup: dict[str, Column], keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate fact rows per product (and `keys`), attach the category, re-aggregate."""
    per_product = fact.groupBy("product_id", *keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return (per_product.join(dim_product.select("product_id", "category_english"), "product_id")
            .groupBy(*keys, "category_english")
            .agg(*[c.alias(n) for n, c in rollup.items()]))


def delivered_category_revenue(fact: DataFrame, dim_product: DataFrame,
                               status: str = "delivered") -> DataFrame:
    """Items sold and revenue (price) per category for orders of one status."""
    rows = fact.where(F.col("order_status") == status)
    return (_category_rows(rows, dim_product,
                           {"n": F.count(F.lit(1)), "r": F.sum("price")},
                           {"items_sold": F.sum("n").cast("long"), "revenue": _money(F.sum("r"))})
            .select("category_english", "items_sold", "revenue")
            .orderBy(F.desc_nulls_first("revenue"), "category_english"))


def cumulative_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue, its running total and its percent of the grand total."""
    monthly = _monthly_item_revenue(fact)
    running = Window.orderBy(*_month_order()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (with_share_of_total(monthly, "revenue", "pct_of_total_revenue", 2)
            .withColumn("cumulative_revenue", _money(F.sum("revenue").over(running)))
            .select("month", "revenue", "cumulative_revenue", "pct_of_total_revenue")
            .orderBy(*_month_order()))


def category_revenue_share(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue (price) per category over valid rows and its percent of the total."""
    per_category = _category_rows(valid_rows(fact), dim_product, {"r": F.sum("price")},
                                  {"category_revenue": _money(F.sum("r"))})
    return (with_share_of_total(per_category, "category_revenue", "pct_of_total_revenue", 2)
            .select("category_english", "category_revenue", "pct_of_total_revenue")
            .orderBy(F.desc_nulls_first("category_revenue"), "category_english"))


def monthly_category_revenue_rows(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue (price) and items sold per month and category over valid rows, unsorted.

    Products are joined by a shuffle: snapshots call this for every batch or version, and would
    each time send all products through the driver.
    """
    rows = valid_rows(fact).withColumn("month", month_start("date_key"))
    return (_category_rows(rows, dim_product.hint("merge"),
                           {"r": F.sum("price"), "n": F.count(F.lit(1))},
                           {"revenue": _money(F.sum("r")), "items_sold": F.sum("n").cast("long")},
                           keys=("month",))
            .select("month", "category_english", "revenue", "items_sold"))


def monthly_category_revenue(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Revenue (price) and items sold per month and category over valid rows."""
    return (monthly_category_revenue_rows(fact, dim_product)
            .orderBy(F.asc_nulls_last("month"), "category_english"))


def monthly_category_growth(monthly_by_category: DataFrame) -> DataFrame:
    """Month-over-month revenue growth of each category from its monthly revenue rows."""
    w = Window.partitionBy("category_english").orderBy(F.asc_nulls_last("month"))
    return (monthly_by_category
            .withColumn("prev_revenue", F.lag("revenue").over(w))
            .withColumn("growth_pct", exact_round(
                F.lit(100) * (cents(F.col("revenue")) - cents(F.col("prev_revenue"))),
                cents(F.col("prev_revenue")), 1))
            .select("month", "category_english", "revenue", "prev_revenue", "growth_pct")
            .orderBy("category_english", F.asc_nulls_last("month")))


def _late_aggs() -> dict[str, Column]:
    days = F.datediff("delivered_date", "estimated_delivery_date")
    return {
        "n": F.count(F.lit(1)),
        "late": F.count_if(F.col("is_late")),
        "days": F.sum(days),
        "late_days": F.sum(F.when(F.col("is_late"), days)),
    }


def _late_rollup() -> dict[str, Column]:
    return {"n": F.sum("n"), "late": F.sum("late"), "days": F.sum("days"), "late_days": F.sum("late_days")}


def _late_columns(count_name: str, late_name: str, with_late_mean: bool) -> list[Column]:
    cols = [
        F.col("n").cast("long").alias(count_name),
        F.col("late").cast("long").alias(late_name),
        exact_round(F.lit(100) * F.col("late"), F.col("n"), 1).alias("pct_late"),
        exact_round(F.col("days"), F.col("n"), 1).alias("avg_days_vs_estimate"),
    ]
    if with_late_mean:
        cols.append(exact_round(F.col("late_days"), F.col("late"), 1).alias("avg_days_late_when_late"))
    return cols


def late_delivery_by_state(fact: DataFrame, customers: DataFrame, min_items: int = 30) -> DataFrame:
    """Late-delivery rate and mean days against the estimate per customer state, per item."""
    per_record = fact.where(F.col("is_late").isNotNull()).groupBy("customer_id").agg(
        *[c.alias(n) for n, c in _late_aggs().items()])
    per_state = (per_record.join(customers.select("customer_id", "state"), "customer_id")
                 .groupBy("state").agg(*[c.alias(n) for n, c in _late_rollup().items()]))
    return (per_state.where(F.col("n") >= min_items)
            .select("state", *_late_columns("delivered_items", "late_items", True))
            .orderBy(F.desc_nulls_first("pct_late"), "state"))


def late_delivery_by_state_per_order(fact: DataFrame, customers: DataFrame,
                                     min_orders: int = 30) -> DataFrame:
    """Late-delivery rate and mean days against the estimate per state, each order once."""
    orders = (fact.where(F.col("is_late").isNotNull())
              .select("order_id", "customer_id", "is_late", "delivered_date", "estimated_delivery_date")
              .dropDuplicates(["order_id"]))
    per_state = (orders.join(customers.select("customer_id", "state"), "customer_id")
                 .groupBy("state").agg(*[c.alias(n) for n, c in _late_aggs().items()]))
    return (per_state.where(F.col("n") >= min_orders)
            .select("state", *_late_columns("delivered_orders", "late_orders", False))
            .orderBy(F.desc_nulls_first("pct_late"), "state"))


def seller_late_delivery_rate(fact: DataFrame, min_items: int = 30) -> DataFrame:
    """Late-delivery rate and mean days against the estimate per seller, per item."""
    per_seller = fact.where(F.col("is_late").isNotNull()).groupBy("seller_id").agg(
        *[c.alias(n) for n, c in _late_aggs().items()])
    return (per_seller.where(F.col("n") >= min_items)
            .select("seller_id", *_late_columns("delivered_items", "late_items", False))
            .orderBy(F.desc_nulls_first("pct_late"), "seller_id"))


def category_late_delivery_rate(fact: DataFrame, dim_product: DataFrame, min_items: int = 30) -> DataFrame:
    """Late-delivery rate per product category, per item."""
    aggs = _late_aggs()
    per_category = _category_rows(fact.where(F.col("is_late").isNotNull()), dim_product,
                                  {"n": aggs["n"], "late": aggs["late"]},
                                  {"n": F.sum("n"), "late": F.sum("late")})
    return (per_category.where(F.col("n") >= min_items)
            .select("category_english",
                    F.col("n").cast("long").alias("delivered_items"),
                    F.col("late").cast("long").alias("late_items"),
                    exact_round(F.lit(100) * F.col("late"), F.col("n"), 1).alias("pct_late"))
            .orderBy(F.desc_nulls_first("pct_late"), "category_english"))


def review_score_by_delivery_outcome(fact: DataFrame) -> DataFrame:
    """Mean review score of orders delivered late, on time, or not delivered."""
    orders = fact.select("order_id", "is_late", "review_score").dropDuplicates(["order_id"])
    outcome = (F.when(F.col("is_late"), F.lit("late"))
               .when(~F.col("is_late"), F.lit("on_time"))
               .otherwise(F.lit("not_delivered")))
    return (orders.groupBy(outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("review_score").alias("reviewed_orders"),
                 F.sum("review_score").alias("__s"))
            .select("outcome", "orders", "reviewed_orders",
                    exact_round(F.col("__s"), F.col("reviewed_orders"), 2).alias("avg_review_score"))
            .orderBy("outcome"))


def revenue_by_weekday(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Items sold and revenue (price) of valid rows per ISO weekday, via the calendar."""
    per_day = (valid_rows(fact).where(F.col("date_key").isNotNull())
               .groupBy("date_key").agg(F.count(F.lit(1)).alias("n"), F.sum("price").alias("r")))
    return (per_day.join(dim_date.select("date_key", "day_of_week", "day_name", "is_weekend"), "date_key")
            .groupBy("day_of_week", "day_name", "is_weekend")
            .agg(F.sum("n").cast("long").alias("items_sold"), _money(F.sum("r")).alias("revenue"))
            .orderBy("day_of_week"))


def _order_grain(fact: DataFrame, *order_cols: str, **aggs: Column) -> DataFrame:
    """Valid rows reduced to one row per order with order-level columns kept."""
    return fact.groupBy("order_id", *order_cols).agg(*[c.alias(n) for n, c in aggs.items()])


def quarterly_state_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders and revenue (price) of valid rows per calendar quarter and customer state."""
    orders = _order_grain(valid_rows(fact).where(F.col("date_key").isNotNull()),
                          "customer_id", "date_key", r=F.sum("price"))
    return (orders.join(customers.select("customer_id", "state"), "customer_id")
            .groupBy(F.year("date_key").alias("year"), F.quarter("date_key").alias("quarter"), "state")
            .agg(F.count(F.lit(1)).alias("orders"), _money(F.sum("r")).alias("revenue"))
            .orderBy("year", "quarter", F.asc_nulls_last("state")))


def customer_lifetime_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person over valid rows: first and last purchase date, orders, items, spend, freight."""
    orders = _order_grain(valid_rows(fact), "customer_id", "date_key",
                          items=F.count(F.lit(1)), spend=F.sum("price"), freight=F.sum("freight_value"))
    return (orders.join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy("customer_unique_id")
            .agg(F.min("date_key").alias("first_purchase_date"),
                 F.max("date_key").alias("last_purchase_date"),
                 F.count(F.lit(1)).alias("orders"),
                 F.sum("items").cast("long").alias("items"),
                 _money(F.sum("spend")).alias("spend"),
                 _money(F.sum("freight")).alias("freight")))


def seller_revenue_share(fact: DataFrame) -> DataFrame:
    """Each seller's revenue (price) over valid rows and its percent of all sellers'."""
    per_seller = (valid_rows(fact).groupBy("seller_id")
                  .agg(_money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("items_sold")))
    return (with_share_of_total(per_seller, "revenue", "pct_of_total_revenue", 2)
            .select("seller_id", "revenue", "items_sold", "pct_of_total_revenue"))


def freight_share_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight as a percent of item price per customer state over valid rows."""
    per_record = valid_rows(fact).groupBy("customer_id").agg(
        F.sum("price").alias("p"), F.sum("freight_value").alias("f"))
    per_state = (per_record.join(customers.select("customer_id", "state"), "customer_id")
                 .groupBy("state").agg(_money(F.sum("p")).alias("price_total"),
                                       _money(F.sum("f")).alias("freight_total")))
    return (per_state.withColumn("freight_pct", exact_round(
                F.lit(100) * cents(F.col("freight_total")), cents(F.col("price_total")), 2))
            .orderBy(F.asc_nulls_last("state")))


def seller_monthly_top3(fact: DataFrame, n: int = 3) -> DataFrame:
    """Sellers in the top `n` revenue levels (price) of each month; ties kept."""
    per_seller = (valid_rows(fact).groupBy(month_start("date_key").alias("month"), "seller_id")
                  .agg(_money(F.sum("price")).alias("revenue"), F.count(F.lit(1)).alias("items_sold")))
    return _top_levels(per_seller, "month", "revenue", n, "rank_in_month", "seller_id").select(
        "month", "seller_id", "revenue", "items_sold", "rank_in_month")


def monthly_order_payments(fact: DataFrame) -> DataFrame:
    """Per month of valid rows: orders, paid orders, payments (each order once), item revenue."""
    orders = _order_grain(valid_rows(fact), "date_key", "order_payment_total",
                          item_revenue=F.sum(F.col("price") + F.col("freight_value")))
    return (orders.groupBy(month_start("date_key").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.count("order_payment_total").alias("paid_orders"),
                 _money(F.sum("order_payment_total")).alias("payments_total"),
                 _money(F.sum("item_revenue")).alias("item_revenue"))
            .orderBy(F.asc_nulls_last("month")))


def category_review_scores(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Mean review score of orders containing each category, each order once per category."""
    pairs = (fact.where(F.col("review_score").isNotNull())
             .select("order_id", "product_id", "review_score").distinct()
             .join(dim_product.select("product_id", "category_english"), "product_id")
             .select("category_english", "order_id", "review_score").distinct())
    return (pairs.groupBy("category_english")
            .agg(F.count(F.lit(1)).alias("reviewed_orders"),
                 F.sum("review_score").alias("__s"),
                 F.count_if(F.col("review_score").isin(1, 2)).alias("low_score_orders"))
            .select("category_english", "reviewed_orders",
                    exact_round(F.col("__s"), F.col("reviewed_orders"), 2).alias("avg_review_score"),
                    "low_score_orders")
            .orderBy("category_english"))


def state_route_delivery(fact: DataFrame, sellers_dim: DataFrame, customers: DataFrame,
                         min_items: int = 30) -> DataFrame:
    """Late-delivery rate and mean days against the estimate per route (seller state to
    customer state), counted per delivered item, for routes with enough items.

    Rows are reduced per (seller, customer record) before the customer's state is
    attached, and per (seller, customer state) before the seller's state is, so the
    seller join (where a dominant seller would skew) reads one row per seller and
    state rather than per item.
    """
    per_pair = (fact.where(F.col("is_late").isNotNull())
                .groupBy("seller_id", "customer_id")
                .agg(*[c.alias(n) for n, c in _late_aggs().items()]))
    per_seller_state = (per_pair
                        .join(customers.select("customer_id", F.col("state").alias("customer_state")), "customer_id")
                        .groupBy("seller_id", "customer_state")
                        .agg(*[c.alias(n) for n, c in _late_rollup().items()]))
    routes = (per_seller_state
              .join(sellers_dim.select("seller_id", F.col("state").alias("seller_state")), "seller_id")
              .groupBy("seller_state", "customer_state")
              .agg(*[c.alias(n) for n, c in _late_rollup().items()]))
    return (routes.where(F.col("n") >= min_items)
            .select("seller_state", "customer_state", *_late_columns("delivered_items", "late_items", False))
            .orderBy(F.desc_nulls_first("pct_late"), F.asc_nulls_last("seller_state"),
                     F.asc_nulls_last("customer_state")))


def basket_size_mix(fact: DataFrame) -> DataFrame:
    """Valid orders by basket size (items) and number of distinct sellers: orders,
    revenue (price), and the late rate of those delivered."""
    orders = (valid_rows(fact).groupBy("order_id", "is_late")
              .agg(F.count(F.lit(1)).alias("items"),
                   F.count_distinct("seller_id").alias("sellers"),
                   F.sum("price").alias("r")))
    return (orders.groupBy(F.col("items").cast("long").alias("items"), F.col("sellers").cast("long").alias("sellers"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 _money(F.sum("r")).alias("revenue"),
                 F.count("is_late").alias("delivered_orders"),
                 F.count_if(F.col("is_late")).alias("__late"))
            .select("items", "sellers", "orders", "revenue", "delivered_orders",
                    exact_round(F.lit(100) * F.col("__late"), F.col("delivered_orders"), 1).alias("pct_late"))
            .orderBy("items", "sellers"))


def repeat_purchase_gaps(fact: DataFrame, customers: DataFrame, within_days: int = 90) -> DataFrame:
    """Per first-purchase-month cohort over valid rows: persons, persons who bought on
    at least two different days, the gaps between a person's consecutive purchase
    days, their mean length in days and the percent of gaps of at most `within_days`.

    Purchase days are de-duplicated per person first (a partial aggregate), so the
    window per person holds at most one row per calendar day however many orders a
    person places.
    """
    days = (_person_rows(valid_rows(fact).where(F.col("date_key").isNotNull()).select("customer_id", "date_key"),
                         customers)
            .where(F.col("customer_unique_id").isNotNull())
            .select("customer_unique_id", "date_key").distinct())
    by_day = Window.partitionBy("customer_unique_id").orderBy("date_key")
    per_person = Window.partitionBy("customer_unique_id")
    gaps = (days
            .withColumn("gap", F.datediff("date_key", F.lag("date_key").over(by_day)))
            .withColumn("nth", F.row_number().over(by_day))
            .withColumn("cohort_month", month_start(F.min("date_key").over(per_person))))
    return (gaps.groupBy("cohort_month")
            .agg(F.count_if(F.col("nth") == 1).alias("persons"),
                 F.count_if(F.col("nth") == 2).alias("repeat_persons"),
                 F.count("gap").alias("gaps"),
                 F.sum("gap").alias("__s"),
                 F.count_if(F.col("gap") <= within_days).alias("__w"))
            .select("cohort_month", "persons", "repeat_persons", "gaps",
                    exact_round(F.col("__s"), F.col("gaps"), 2).alias("avg_gap_days"),
                    exact_round(F.lit(100) * F.col("__w"), F.col("gaps"), 1).alias("pct_gaps_within_90_days"))
            .orderBy("cohort_month"))


def delivery_promise_accuracy(fact: DataFrame, week: int = 7) -> DataFrame:
    """Per purchase month, delivered orders (each once) and the percent delivered more
    than a week early, within a week early or on the day, and late."""
    days = F.datediff("delivered_date", "estimated_delivery_date")
    orders = (fact.where(F.col("is_late").isNotNull())
              .select("order_id", "date_key", days.alias("d"))
              .dropDuplicates(["order_id"]))
    grouped = (orders.groupBy(month_start("date_key").alias("month"))
               .agg(F.count(F.lit(1)).alias("delivered_orders"),
                    F.count_if(F.col("d") < -week).alias("__early"),
                    F.count_if(F.col("d").between(-week, 0)).alias("__near"),
                    F.count_if(F.col("d") > 0).alias("__late")))
    n = F.col("delivered_orders")
    return (grouped.select(
                "month", "delivered_orders",
                exact_round(F.lit(100) * F.col("__early"), n, 1).alias("pct_early_over_a_week"),
                exact_round(F.lit(100) * F.col("__near"), n, 1).alias("pct_within_a_week_early"),
                exact_round(F.lit(100) * F.col("__late"), n, 1).alias("pct_late"))
            .orderBy(F.asc_nulls_last("month")))


# Product weight bands in grams: (label, lower bound included, upper bound excluded).
WEIGHT_BANDS = (("0-499g", 0, 500), ("500-1999g", 500, 2000), ("2-9.9kg", 2000, 10000), ("10kg+", 10000, None))


def _weight_band(weight: Column) -> Column:
    band = F.when(weight.isNull() | (weight < 0), F.lit("unknown"))
    for label, low, high in WEIGHT_BANDS:
        cond = weight >= low if high is None else (weight >= low) & (weight < high)
        band = band.when(cond, F.lit(label))
    return band


def freight_by_weight_band(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product weight band over valid rows: items, freight total, mean freight per
    item with a freight value, and freight as a percent of price (2 places)."""
    per_product = (valid_rows(fact).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count("freight_value").alias("nf"),
                        F.sum("freight_value").alias("f"), F.sum("price").alias("p")))
    banded = (per_product.join(dim_product.select("product_id", _weight_band(F.col("weight_g")).alias("weight_band")),
                               "product_id")
              .groupBy("weight_band")
              .agg(F.sum("n").cast("long").alias("items"), F.sum("nf").alias("__nf"),
                   _money(F.sum("f")).alias("freight_total"), _money(F.sum("p")).alias("__p")))
    return (banded.select(
                "weight_band", "items", "freight_total",
                exact_round(cents(F.col("freight_total")), F.col("__nf") * F.lit(100), 2).alias("avg_freight_per_item"),
                exact_round(F.lit(100) * cents(F.col("freight_total")), cents(F.col("__p")), 2).alias("freight_pct"))
            .orderBy(F.array_position(F.array(*[F.lit(b[0]) for b in WEIGHT_BANDS], F.lit("unknown")),
                                      F.col("weight_band"))))


def freight_by_weight_and_state(fact: DataFrame, dim_product: DataFrame, customers: DataFrame, min_items: int = 30) -> DataFrame:
    """Per product weight band and customer state over valid rows: items, freight total, mean
    freight per item with a freight value, and freight as a percent of price (2 places).

    Only pairs with at least `min_items` items are kept. A weight below the first band counts
    as in it.
    """
    sums = [F.sum(c).alias(c) for c in ("n", "nf", "f", "p")]
    per_pair = (valid_rows(fact).groupBy("product_id", "customer_id")
                .agg(F.count(F.lit(1)).alias("n"), F.count("freight_value").alias("nf"),
                     F.sum("freight_value").alias("f"), F.sum("price").alias("p"))
                .join(customers.select("customer_id", "state"), "customer_id").groupBy("product_id", "state").agg(*sums))
    band = _weight_band(F.when(F.col("weight_g") < 0, 0).otherwise(F.col("weight_g")))
    banded = (per_pair.join(dim_product.select("product_id", band.alias("weight_band")), "product_id")
              .groupBy("weight_band", "state").agg(*sums).where(F.col("n") >= min_items)
              .withColumn("freight_total", _money(F.col("f"))))
    return banded.select(
        "weight_band", "state", F.col("n").cast("long").alias("items"), "freight_total",
        exact_round(cents(F.col("freight_total")), F.col("nf") * F.lit(100), 2).alias("avg_freight"),
        exact_round(F.lit(100) * cents(F.col("freight_total")), cents(_money(F.col("p"))), 2).alias("freight_pct"))


def seller_rating_trend(fact: DataFrame) -> DataFrame:
    """Per seller and purchase month over valid orders with a review score: reviewed
    orders (each order once per seller), the mean score (2 places) and the seller's
    previous reviewed month's mean.

    Orders are reduced per (seller, month, order) first; the window per seller then
    holds one row per month with reviews.
    """
    orders = (valid_rows(fact).where(F.col("review_score").isNotNull())
              .select("seller_id", month_start("date_key").alias("month"), "order_id", "review_score")
              .distinct())
    monthly = (orders.groupBy("seller_id", "month")
               .agg(F.count(F.lit(1)).alias("reviewed_orders"), F.sum("review_score").alias("__s")))
    mean = exact_round(F.col("__s"), F.col("reviewed_orders"), 2)
    by_month = Window.partitionBy("seller_id").orderBy(F.asc_nulls_last("month"))
    return (monthly.withColumn("avg_review_score", mean)
            .withColumn("prev_avg_review_score", F.lag("avg_review_score").over(by_month))
            .select("seller_id", "month", "reviewed_orders", "avg_review_score", "prev_avg_review_score")
            .orderBy("seller_id", F.asc_nulls_last("month")))
