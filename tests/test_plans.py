"""Plan shape: built-in expressions only, pruning and pushdown reach the scans, and no
person- or item-grain data is funnelled through a single partition."""

import contextlib
import io
import re

import pytest

from mercato.operators import reports
from mercato.plans import jobs
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


REPORTS = ["fact_order_items", "monthly_revenue_trend", "top_products_by_category", "cohort_retention",
           "delivered_category_revenue", "category_revenue_share", "late_delivery_by_state",
           "monthly_category_revenue", "customer_lifetime_summary", "seller_monthly_top3",
           "monthly_order_payments", "category_review_scores", "quality_report", "check_fact_constraints",
           "payment_item_reconciliation", "approx_monthly_distinct_buyers", "approx_delivery_delay_quantiles"]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_in_plan(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert marker not in plan


def _scan_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_columns_are_pruned_at_the_scan(spark):
    plan = plan_of(jobs.monthly_revenue_trend(spark, data_dir("sf0.001")))
    schemas = _scan_schemas(plan)
    assert schemas
    joined = " ".join(schemas)
    for unused in ("shipping_limit_date", "review_comment_message", "customer_city", "product_weight_g",
                   "payment_type", "order_approved_at"):
        assert unused not in joined


def test_status_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.delivered_category_revenue(spark, data_dir("sf0.001")))
    assert "EqualTo(order_status,delivered)" in plan


def single_partition_inputs(plan: str) -> list[str]:
    """Node names feeding each single-partition exchange of a formatted plan."""
    tree, _, details = plan.partition("\n\n\n")
    singles = set(re.findall(r"\((\d+)\) Exchange\nInput \[\d+\]: [^\n]*\nArguments: SinglePartition", details))
    lines = tree.splitlines()
    fed = []
    for i, line in enumerate(lines):
        m = re.search(r"Exchange \((\d+)\)", line)
        if m and m.group(1) in singles and i + 1 < len(lines):
            fed.append(re.sub(r"[^A-Za-z]", " ", lines[i + 1]).split()[0])
    return fed


@pytest.mark.parametrize("name", ["customer_lifetime_summary", "cohort_retention", "fact_order_items",
                                  "quarterly_state_revenue", "seller_revenue_share", "freight_share_by_state",
                                  "category_review_scores", "payment_item_reconciliation", "repeat_purchase_gaps",
                                  "state_route_delivery", "basket_size_mix"])
def test_single_partition_only_gathers_partial_aggregates(spark, name):
    """A global total may gather one partial row per task; nothing else is funnelled."""
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for node in single_partition_inputs(plan):
        assert node in ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def test_single_partition_detector_sees_global_totals(spark):
    plan = plan_of(jobs.seller_revenue_share(spark, data_dir("sf0.001")))
    assert single_partition_inputs(plan) == ["HashAggregate"]


@pytest.mark.parametrize("name", ["top_products_by_category", "seller_monthly_top3"])
def test_top_levels_are_limited_before_the_shuffle(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert re.search(r"dense_rank\([^)]*\), 3, Partial", plan)
    assert re.search(r"dense_rank\([^)]*\), 3, Final", plan)


def test_products_are_not_broadcast_for_each_batch_of_a_snapshot(spark):
    fact = spark.createDataFrame([("p1", "delivered", None, 1)], "product_id string, order_status string, date_key date, price int")
    products = spark.createDataFrame([("p1", "toys")], "product_id string, category_english string")
    rows = reports.monthly_category_revenue_rows(fact, products)
    assert [tuple(r)[1:] for r in rows.collect()] == [("toys", 1, 1)]
    assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
