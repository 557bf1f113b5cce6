"""Every job with reference SQL returns exactly the reference rows, on the regular
tables and on the odd tables (NULLs, repeated rows, repeated keys, orphans)."""

import pytest

from mercato.operators import model_sql, quality_sql, raw_reports_sql, reports_sql
from mercato.plans import jobs, runs, runs_sql
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_over

CASES = {
    "dim_product": (jobs.dim_product, model_sql.DIM_PRODUCT_SQL),
    "dim_seller": (jobs.dim_seller, model_sql.DIM_SELLER_SQL),
    "order_payment_totals": (jobs.order_payment_totals, model_sql.ORDER_PAYMENT_TOTALS_SQL),
    "latest_review": (jobs.latest_review, model_sql.LATEST_REVIEW_SQL),
    "delivery_flags": (jobs.delivery_flags, model_sql.DELIVERY_FLAGS_SQL),
    "fact_order_items": (jobs.fact_order_items, model_sql.FACT_ORDER_ITEMS_SQL),
    "surrogate_key_assignment": (jobs.surrogate_key_assignment, model_sql.SURROGATE_KEY_ASSIGNMENT_SQL),
    "monthly_revenue_trend": (jobs.monthly_revenue_trend, reports_sql.MONTHLY_REVENUE_TREND_SQL),
    "top_products_by_category": (jobs.top_products_by_category, reports_sql.TOP_PRODUCTS_BY_CATEGORY_SQL),
    "cohort_retention": (jobs.cohort_retention, reports_sql.COHORT_RETENTION_SQL),
    "rfm_segmentation": (jobs.rfm_segmentation, reports_sql.RFM_SEGMENTATION_SQL),
    "rfm_score_distribution": (jobs.rfm_score_distribution, reports_sql.RFM_SCORE_DISTRIBUTION_SQL),
    "delivered_category_revenue": (jobs.delivered_category_revenue, reports_sql.DELIVERED_CATEGORY_REVENUE_SQL),
    "cumulative_monthly_revenue": (jobs.cumulative_monthly_revenue, reports_sql.CUMULATIVE_MONTHLY_REVENUE_SQL),
    "category_revenue_share": (jobs.category_revenue_share, reports_sql.CATEGORY_REVENUE_SHARE_SQL),
    "late_delivery_by_state": (jobs.late_delivery_by_state, reports_sql.LATE_DELIVERY_BY_STATE_SQL),
    "late_delivery_by_state_per_order": (jobs.late_delivery_by_state_per_order,
                                         reports_sql.LATE_DELIVERY_BY_STATE_PER_ORDER_SQL),
    "monthly_category_revenue": (jobs.monthly_category_revenue, reports_sql.MONTHLY_CATEGORY_REVENUE_SQL),
    "monthly_category_growth": (jobs.monthly_category_growth, reports_sql.MONTHLY_CATEGORY_GROWTH_SQL),
    "seller_late_delivery_rate": (jobs.seller_late_delivery_rate, reports_sql.SELLER_LATE_DELIVERY_RATE_SQL),
    "category_late_delivery_rate": (jobs.category_late_delivery_rate, reports_sql.CATEGORY_LATE_DELIVERY_RATE_SQL),
    "review_score_by_delivery_outcome": (jobs.review_score_by_delivery_outcome,
                                         reports_sql.REVIEW_SCORE_BY_DELIVERY_OUTCOME_SQL),
    "revenue_by_weekday": (jobs.revenue_by_weekday, reports_sql.REVENUE_BY_WEEKDAY_SQL),
    "quarterly_state_revenue": (jobs.quarterly_state_revenue, reports_sql.QUARTERLY_STATE_REVENUE_SQL),
    "customer_lifetime_summary": (jobs.customer_lifetime_summary, reports_sql.CUSTOMER_LIFETIME_SUMMARY_SQL),
    "seller_revenue_share": (jobs.seller_revenue_share, reports_sql.SELLER_REVENUE_SHARE_SQL),
    "freight_share_by_state": (jobs.freight_share_by_state, reports_sql.FREIGHT_SHARE_BY_STATE_SQL),
    "seller_monthly_top3": (jobs.seller_monthly_top3, reports_sql.SELLER_MONTHLY_TOP3_SQL),
    "monthly_order_payments": (jobs.monthly_order_payments, reports_sql.MONTHLY_ORDER_PAYMENTS_SQL),
    "category_review_scores": (jobs.category_review_scores, reports_sql.CATEGORY_REVIEW_SCORES_SQL),
    "delivery_time_by_state": (jobs.delivery_time_by_state, raw_reports_sql.DELIVERY_TIME_BY_STATE_SQL),
    "order_status_monthly_counts": (jobs.order_status_monthly_counts,
                                    raw_reports_sql.ORDER_STATUS_MONTHLY_COUNTS_SQL),
    "payment_type_mix": (jobs.payment_type_mix, raw_reports_sql.PAYMENT_TYPE_MIX_SQL),
    "payment_item_reconciliation": (jobs.payment_item_reconciliation,
                                    raw_reports_sql.PAYMENT_ITEM_RECONCILIATION_SQL),
    "category_translation_gaps": (jobs.category_translation_gaps, raw_reports_sql.CATEGORY_TRANSLATION_GAPS_SQL),
    "check_row_parity": (jobs.check_row_parity, quality_sql.CHECK_ROW_PARITY_SQL),
    "check_duplicate_items": (jobs.check_duplicate_items, quality_sql.CHECK_DUPLICATE_ITEMS_SQL),
    "check_null_amounts": (jobs.check_null_amounts, quality_sql.CHECK_NULL_AMOUNTS_SQL),
    "check_negative_amounts": (jobs.check_negative_amounts, quality_sql.CHECK_NEGATIVE_AMOUNTS_SQL),
    "check_null_category": (jobs.check_null_category, quality_sql.CHECK_NULL_CATEGORY_SQL),
    "check_duplicate_customers": (jobs.check_duplicate_customers, quality_sql.CHECK_DUPLICATE_CUSTOMERS_SQL),
    "check_review_range": (jobs.check_review_range, quality_sql.CHECK_REVIEW_RANGE_SQL),
    "check_late_flag": (jobs.check_late_flag, quality_sql.CHECK_LATE_FLAG_SQL),
    "quality_report": (runs.quality_report_stored, quality_sql.QUALITY_REPORT_SQL),
    "check_fact_constraints": (jobs.check_fact_constraints, quality_sql.CHECK_FACT_CONSTRAINTS_SQL),
    "orphan_item_report": (runs.orphan_item_quarantine, quality_sql.ORPHAN_ITEM_REPORT_SQL),
    "staging_key_check": (jobs.staging_key_check, quality_sql.STAGING_KEY_CHECK_SQL),
    "snapshot_create": (runs.snapshot_create, runs_sql.SNAPSHOT_SQL),
    "snapshot_read": (runs.snapshot_read, runs_sql.SNAPSHOT_SQL),
    "fact_layout_write": (runs.fact_layout_write, runs_sql.FACT_LAYOUT_SQL),
    "delivered_category_revenue_on_layout": (runs.delivered_category_revenue_on_layout,
                                             runs_sql.DELIVERED_ON_LAYOUT_SQL),
    "person_order_lookup": (runs.person_order_lookup, runs_sql.PERSON_ORDER_LOOKUP_SQL),
    "approx_top_sellers": (jobs.approx_top_sellers, runs_sql.APPROX_TOP_SELLERS_SQL),
    "dim_date": (jobs.dim_date, runs_sql.DIM_DATE_SQL),
    "state_route_delivery": (jobs.state_route_delivery, reports_sql.STATE_ROUTE_DELIVERY_SQL),
    "basket_size_mix": (jobs.basket_size_mix, reports_sql.BASKET_SIZE_MIX_SQL),
    "review_response_time": (jobs.review_response_time, raw_reports_sql.REVIEW_RESPONSE_TIME_SQL),
    "repeat_purchase_gaps": (jobs.repeat_purchase_gaps, reports_sql.REPEAT_PURCHASE_GAPS_SQL),
    "seller_cohort_retention": (jobs.seller_cohort_retention, reports_sql.SELLER_COHORT_RETENTION_SQL),
    "delivery_promise_accuracy": (jobs.delivery_promise_accuracy, reports_sql.DELIVERY_PROMISE_ACCURACY_SQL),
    "freight_by_weight_band": (jobs.freight_by_weight_band, reports_sql.FREIGHT_BY_WEIGHT_BAND_SQL),
    "seller_rating_trend": (jobs.seller_rating_trend, reports_sql.SELLER_RATING_TREND_SQL),
}

# Needs a NULL-free person id; the odd tables hold one, which must fail the build.
CLEAN_ONLY = {"dim_customer", "warehouse_rebuild"}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name):
    job, sql = CASES[name]
    folder = data_dir("sf0.01")
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


ODD = ["fact_order_items", "monthly_revenue_trend", "top_products_by_category", "cohort_retention",
       "rfm_segmentation", "cumulative_monthly_revenue", "late_delivery_by_state", "monthly_category_revenue",
       "review_score_by_delivery_outcome", "monthly_order_payments", "payment_item_reconciliation",
       "quality_report", "check_fact_constraints", "orphan_item_report", "staging_key_check",
       "latest_review", "order_payment_totals", "category_translation_gaps", "customer_lifetime_summary",
       "freight_share_by_state", "delivery_time_by_state", "order_status_monthly_counts",
       "state_route_delivery", "basket_size_mix", "review_response_time",
       "repeat_purchase_gaps", "seller_cohort_retention", "delivery_promise_accuracy",
       "freight_by_weight_band", "seller_rating_trend"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_sql_on_odd_rows(spark, name):
    job, sql = CASES[name]
    folder = data_dir("odd")
    assert_same_rows(job(spark, folder), duck_over(folder), sql)


def test_dim_customer_and_rebuild_on_clean_tables(spark):
    folder = data_dir("sf0.01")
    con = duck_over(folder)
    assert_same_rows(jobs.dim_customer(spark, folder), con, model_sql.DIM_CUSTOMER_SQL)
    assert_same_rows(runs.warehouse_rebuild(spark, folder), con, runs_sql.WAREHOUSE_REBUILD_SQL)
