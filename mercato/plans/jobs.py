"""Jobs over a folder of raw extracts: each takes (spark, raw_dir) and returns a DataFrame.

These are the entry points a scheduler or notebook calls. Each builds the
warehouse plan from the raw tables and applies one operator, so every job's work
grows with the tables it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.functions.checkpoints import reliable_checkpoint
from mercato.operators import (approx, baskets, categories, comments, forecast, model, orders, places, profile, quality,
                               raw_reports, reports, risk, segments, sellers)
from mercato.plans.warehouse import Warehouse
from mercato.sources.raw import read_raw
from mercato.sources.schemas import RAW_KEYS, RAW_SCHEMAS, RAW_TABLES


# Warehouse model -----------------------------------------------------------

def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension: one row per customer record with person id, city and state.

    A NULL person id fails the job."""
    return Warehouse(spark, raw_dir).dim_customer


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product dimension with the English category (else source name, else 'unknown')
    and four measurements."""
    return Warehouse(spark, raw_dir).dim_product


def dim_seller(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Seller dimension: one row per seller with city and state as stored."""
    return Warehouse(spark, raw_dir).dim_seller


def order_payment_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One payment total per order over its distinct payment rows."""
    return model.order_payment_totals(read_raw(spark, raw_dir, "order_payments"))


def latest_review(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's newest review (NULL dates newest; ties by answer time, id, score)."""
    return model.latest_review(read_raw(spark, raw_dir, "order_reviews"))


def delivery_flags(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's delivery date, estimated date and three-valued late flag."""
    return model.delivery_flags(read_raw(spark, raw_dir, "order_headers"))


def fact_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The item-grain sales fact built from the raw extracts."""
    return Warehouse(spark, raw_dir).fact


def surrogate_key_assignment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gap-free 64-bit keys for fact rows and their customer, product and seller rows."""
    wh = Warehouse(spark, raw_dir)
    return model.surrogate_keys(wh.fact, wh.dim_customer, wh.dim_product, wh.dim_seller)


# Reports ---------------------------------------------------------------------

def monthly_revenue_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue of valid orders with previous month, growth and 3-month average."""
    return reports.monthly_revenue_trend(Warehouse(spark, raw_dir).valid_fact)


def top_products_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products in the top three revenue levels of each category, ties kept."""
    wh = Warehouse(spark, raw_dir)
    return reports.top_products_by_category(wh.valid_fact, wh.dim_product)


def cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each first-purchase-month cohort of persons active N months later."""
    wh = Warehouse(spark, raw_dir)
    return reports.cohort_retention(wh.valid_fact, wh.customer_lookup)


def rfm_segmentation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Recency, frequency and monetary quartile scores per person and their total."""
    wh = Warehouse(spark, raw_dir)
    return reports.rfm_segmentation(wh.fact, wh.customer_lookup)


def rfm_score_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons per RFM total, their share and mean monetary value."""
    return reports.rfm_score_distribution(rfm_segmentation(spark, raw_dir))


def delivered_category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items sold and revenue per category for delivered orders."""
    wh = Warehouse(spark, raw_dir)
    return reports.delivered_category_revenue(wh.fact_where(F.col("order_status") == "delivered"), wh.dim_product)


def cumulative_monthly_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue with running total and percent of the grand total."""
    return reports.cumulative_monthly_revenue(Warehouse(spark, raw_dir).valid_fact)


def category_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue per category over valid orders and its percent of the total."""
    wh = Warehouse(spark, raw_dir)
    return reports.category_revenue_share(wh.valid_fact, wh.dim_product)


def late_delivery_by_state(spark: SparkSession, raw_dir: str, min_items: int = 30) -> DataFrame:
    """Late rate and mean days against the estimate per customer state, per item."""
    wh = Warehouse(spark, raw_dir)
    return reports.late_delivery_by_state(wh.fact, wh.customer_lookup, min_items)


def late_delivery_by_state_per_order(spark: SparkSession, raw_dir: str, min_orders: int = 30) -> DataFrame:
    """Late rate and mean days against the estimate per customer state, per order."""
    wh = Warehouse(spark, raw_dir)
    return reports.late_delivery_by_state_per_order(wh.fact, wh.customer_lookup, min_orders)


def monthly_category_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and items sold per month and category over valid orders."""
    wh = Warehouse(spark, raw_dir)
    return reports.monthly_category_revenue(wh.valid_fact, wh.dim_product)


def monthly_category_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month revenue growth of each category."""
    wh = Warehouse(spark, raw_dir)
    return reports.monthly_category_growth(reports.monthly_category_revenue_rows(wh.valid_fact, wh.dim_product))


def seller_late_delivery_rate(spark: SparkSession, raw_dir: str, min_items: int = 30) -> DataFrame:
    """Late rate and mean days against the estimate per seller, per item."""
    return reports.seller_late_delivery_rate(Warehouse(spark, raw_dir).fact, min_items)


def category_late_delivery_rate(spark: SparkSession, raw_dir: str, min_items: int = 30) -> DataFrame:
    """Late rate per product category, per item."""
    wh = Warehouse(spark, raw_dir)
    return reports.category_late_delivery_rate(wh.fact, wh.dim_product, min_items)


def review_score_by_delivery_outcome(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score of late, on-time and undelivered orders."""
    return reports.review_score_by_delivery_outcome(Warehouse(spark, raw_dir).fact)


def revenue_by_weekday(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items sold and revenue of valid orders per ISO weekday."""
    wh = Warehouse(spark, raw_dir)
    return reports.revenue_by_weekday(wh.valid_fact, wh.dim_date)


def quarterly_state_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue of valid orders per quarter and customer state."""
    wh = Warehouse(spark, raw_dir)
    return reports.quarterly_state_revenue(wh.valid_fact, wh.customer_lookup)


def customer_lifetime_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per person: first and last purchase, orders, items, spend and freight."""
    wh = Warehouse(spark, raw_dir)
    return reports.customer_lifetime_summary(wh.valid_fact, wh.customer_lookup)


def seller_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each seller's revenue over valid orders and its percent of the total."""
    return reports.seller_revenue_share(Warehouse(spark, raw_dir).valid_fact)


def freight_share_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight as a percent of item price per customer state."""
    wh = Warehouse(spark, raw_dir)
    return reports.freight_share_by_state(wh.valid_fact, wh.customer_lookup)


def seller_monthly_top3(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers in the top three revenue levels of each month, ties kept."""
    return reports.seller_monthly_top3(Warehouse(spark, raw_dir).valid_fact)


def monthly_order_payments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per month: orders, paid orders, payments (each order once) and item revenue."""
    return reports.monthly_order_payments(Warehouse(spark, raw_dir).valid_fact)


def category_review_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score of orders containing each category, each order once per category."""
    wh = Warehouse(spark, raw_dir)
    return reports.category_review_scores(wh.fact, wh.dim_product)


# Reports over raw extracts -----------------------------------------------------

def delivery_time_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean and longest purchase-to-delivery time of delivered orders per customer state."""
    op = raw_reports.delivery_time_by_state
    return op(read_raw(spark, raw_dir, "order_headers"), read_raw(spark, raw_dir, "customers"))


def order_status_monthly_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders per purchase month and status with each status's share of the month."""
    op = raw_reports.order_status_monthly_counts
    return op(read_raw(spark, raw_dir, "order_headers"))


def payment_type_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments, orders and value per payment type and installment count."""
    op = raw_reports.payment_type_mix
    return op(read_raw(spark, raw_dir, "order_payments"))


def payment_item_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments differ from their items' price plus freight."""
    op = raw_reports.payment_item_reconciliation
    return op(read_raw(spark, raw_dir, "order_items"), read_raw(spark, raw_dir, "order_payments"))


def category_translation_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Source categories without a usable English name, with products and items affected."""
    op = raw_reports.category_translation_gaps
    return op(read_raw(spark, raw_dir, "products"), read_raw(spark, raw_dir, "category_translation"),
              read_raw(spark, raw_dir, "order_items"))


# Quality -------------------------------------------------------------------------

def check_row_parity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing row-parity check: items lost between staging and the fact."""
    wh = Warehouse(spark, raw_dir)
    return quality.check_row_parity(wh.raw("order_items"), wh.fact)


def check_duplicate_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: surplus fact rows per order item key."""
    return quality.check_duplicate_items(Warehouse(spark, raw_dir).fact)


def check_null_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: fact rows with a missing price or freight."""
    return quality.check_null_amounts(Warehouse(spark, raw_dir).fact)


def check_negative_amounts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: fact rows with a negative price or freight."""
    return quality.check_negative_amounts(Warehouse(spark, raw_dir).fact)


def check_null_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: products without a category."""
    return quality.check_null_category(Warehouse(spark, raw_dir).dim_product)


def check_duplicate_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: surplus customer rows per customer id."""
    return quality.check_duplicate_customers(Warehouse(spark, raw_dir).customer_lookup)


def check_review_range(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: review scores outside 1 to 5."""
    return quality.check_review_range(Warehouse(spark, raw_dir).fact)


def check_late_flag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing check: late flags contradicting their dates."""
    return quality.check_late_flag(Warehouse(spark, raw_dir).fact)


def quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every failing warehouse check in one result."""
    wh = Warehouse(spark, raw_dir)
    return quality.quality_report(wh.raw("order_items"), wh.fact, wh.dim_product, wh.customer_lookup)


def check_fact_constraints(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key, NOT NULL and reference violations of the built warehouse."""
    wh = Warehouse(spark, raw_dir)
    return quality.check_constraints(quality.warehouse_constraints(
        wh.dim_date, wh.customer_lookup, wh.dim_product, wh.dim_seller, reliable_checkpoint(wh.fact)))


def orphan_item_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged items the fact drops, with the reason."""
    wh = Warehouse(spark, raw_dir)
    return quality.orphan_items(wh.raw("order_items"), wh.raw("order_headers"), wh.raw("customers"),
                                wh.raw("products"), wh.raw("sellers"))


def staging_key_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Key duplicates and NULL keys in the raw extracts as delivered."""
    tables = {name: read_raw(spark, raw_dir, name) for name in RAW_TABLES}
    return quality.staging_key_check(tables, RAW_KEYS)


# Approximate and learned reports -------------------------------------------------

def approx_monthly_distinct_buyers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying persons per month (within 5%)."""
    wh = Warehouse(spark, raw_dir)
    return approx.approx_monthly_distinct_buyers(wh.valid_fact, wh.customer_lookup)


def approx_delivery_delay_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days late per customer state."""
    wh = Warehouse(spark, raw_dir)
    return approx.approx_delivery_delay_quantiles(wh.fact, wh.customer_lookup)


def approx_top_sellers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers holding at least 1% of all distinct item rows, with their counts."""
    return approx.approx_top_sellers(read_raw(spark, raw_dir, "order_items"))


def rfm_kmeans_segments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Persons grouped by k-means over recency, frequency and monetary value."""
    wh = Warehouse(spark, raw_dir)
    return segments.rfm_kmeans_segments(wh.fact, wh.customer_lookup)


def late_delivery_risk_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Modelled probability that each undelivered order arrives late."""
    wh = Warehouse(spark, raw_dir)
    return risk.late_delivery_risk(wh.fact, wh.customer_lookup, wh.dim_seller)


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar covering whole years from the first to the last year any order date
    (purchase, delivery or estimate) falls in."""
    headers = read_raw(spark, raw_dir, "order_headers")
    dates = [F.to_date(c) for c in ("order_purchase_timestamp", "order_delivered_customer_date",
                                    "order_estimated_delivery_date")]
    bounds = headers.agg(F.min(F.least(*dates)).alias("lo"), F.max(F.greatest(*dates)).alias("hi")).first()
    if bounds["lo"] is None:
        return model.dim_date(spark, model.DEFAULT_CALENDAR_START, model.DEFAULT_CALENDAR_END)
    return model.dim_date(spark, f"{bounds['lo'].year}-01-01", f"{bounds['hi'].year}-12-31")


def state_route_delivery(spark: SparkSession, raw_dir: str, min_items: int = 30) -> DataFrame:
    """Late-delivery rate per (seller state, customer state) route."""
    wh = Warehouse(spark, raw_dir)
    return reports.state_route_delivery(wh.fact, wh.dim_seller, wh.customer_lookup, min_items)


def basket_size_mix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Valid orders by number of items and of sellers, with revenue and late rate."""
    return reports.basket_size_mix(Warehouse(spark, raw_dir).valid_fact)


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Hours from review creation to answer per review month and score."""
    return raw_reports.review_response_time(read_raw(spark, raw_dir, "order_reviews"))


def repeat_purchase_gaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Gaps between persons' consecutive purchase days, per first-purchase-month cohort."""
    wh = Warehouse(spark, raw_dir)
    return reports.repeat_purchase_gaps(wh.valid_fact, wh.customer_lookup)


def seller_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of each first-sale-month cohort of sellers selling again N months later."""
    return reports.seller_cohort_retention(Warehouse(spark, raw_dir).valid_fact)


def delivery_promise_accuracy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per purchase month, how delivered orders compare with their estimate."""
    return reports.delivery_promise_accuracy(Warehouse(spark, raw_dir).fact)


def freight_by_weight_band(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight per item and as a percent of price per product weight band."""
    wh = Warehouse(spark, raw_dir)
    return reports.freight_by_weight_band(wh.valid_fact, wh.dim_product)


def seller_rating_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly mean review score per seller with the previous reviewed month's mean."""
    return reports.seller_rating_trend(Warehouse(spark, raw_dir).valid_fact)


# Places, baskets and comments ------------------------------------------------

def delivery_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late rate, delivery time and freight by distance between seller and customer."""
    wh = Warehouse(spark, raw_dir)
    good, _ = places.split_points(wh.staged("geolocation"))
    return places.delivery_by_distance(wh.fact, wh.staged("customers"), wh.raw("sellers"), places.zip_code_locations(good))


def person_place_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Where each person lived and when: one dated version per stay."""
    wh = Warehouse(spark, raw_dir)
    return places.person_place_history(wh.staged("order_headers"), wh.staged("customers"))


def city_spelling_directory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every stored spelling of a city with the spelling that reports should use."""
    wh = Warehouse(spark, raw_dir)
    return places.city_spelling_directory([
        wh.staged("customers").select("customer_state", "customer_city"),
        wh.staged("sellers").select("seller_state", "seller_city"),
        wh.staged("geolocation").select("geolocation_state", "geolocation_city")])


def categories_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of categories in one order and how much more often than chance they meet."""
    wh = Warehouse(spark, raw_dir)
    return baskets.categories_bought_together(wh.valid_fact, wh.dim_product)


def review_complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words of review comments with their share in bad and in good reviews."""
    return comments.review_complaint_words(Warehouse(spark, raw_dir).staged("order_reviews"))


def category_revenue_forecast(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected revenue per category for the next three months, with the error on past months."""
    wh = Warehouse(spark, raw_dir)
    monthly = reliable_checkpoint(reports.monthly_category_revenue_rows(wh.valid_fact, wh.dim_product))
    return forecast.category_revenue_forecast(monthly)


def freight_by_weight_and_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight cost of valid items by product weight band and customer state."""
    wh = Warehouse(spark, raw_dir)
    return reports.freight_by_weight_and_state(wh.valid_fact, wh.dim_product, wh.customer_lookup)


def seller_dispatch_delays(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers by how often they hand items to the carrier too late."""
    wh = Warehouse(spark, raw_dir)
    return sellers.seller_dispatch_delays(wh.fact, wh.staged("order_items"), wh.staged("order_headers"))


def seller_rating_alerts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sellers whose mean review score fell by a point or more."""
    return sellers.seller_rating_alerts(Warehouse(spark, raw_dir).valid_fact)


# Whole orders, the category tree and column profiles ---------------------------

def payment_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each order's payments split over its items, to the cent."""
    return orders.payment_allocation(Warehouse(spark, raw_dir).fact)


def daily_order_backlog(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders open at the end of each day, by the step they wait for."""
    return orders.daily_order_backlog(read_raw(spark, raw_dir, "order_headers"))


def category_tree_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue of categories and of the groups that their names form."""
    wh = Warehouse(spark, raw_dir)
    return categories.category_tree_revenue(wh.valid_fact, wh.raw("products"))


def extract_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Counts and range of every column of the raw extracts as delivered."""
    return profile.extract_profile({name: read_raw(spark, raw_dir, name) for name in RAW_SCHEMAS})
