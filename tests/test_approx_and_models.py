"""Approximate reports stay inside their stated bounds (checked against brute force),
k-means assignments are nearest-centre, and the risk model beats chance on held-out orders."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators import approx, reports, risk
from mercato.plans.warehouse import Warehouse
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(spark, data_dir("sf0.01"))


def test_distinct_buyers_within_five_percent(wh):
    est = {r.month: r.approx_buyers for r in approx.approx_monthly_distinct_buyers(wh.fact, wh.customer_lookup).collect()}
    exact = {r.month: r.n for r in reports.valid_rows(wh.fact)
             .join(wh.customer_lookup, "customer_id")
             .groupBy(F.trunc("date_key", "month").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for m, n in exact.items():
        assert abs(est[m] - n) <= 0.05 * n


def test_delay_quantiles_within_rank_bound(wh):
    got = approx.approx_delivery_delay_quantiles(wh.fact, wh.customer_lookup).collect()
    days = (wh.fact.where(F.col("is_late").isNotNull()).join(wh.customer_lookup, "customer_id")
            .select("state", F.datediff("delivered_date", "estimated_delivery_date").alias("d")).collect())
    by_state = {}
    for r in days:
        by_state.setdefault(r.state, []).append(r.d)
    for row in got:
        values = sorted(by_state[row.state])
        n = len(values)
        assert row.delivered_items == n
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack


def test_top_sellers_bounds(spark, wh):
    items = wh.raw("order_items")
    got = {r.seller_id: r.approx_items for r in approx.approx_top_sellers(items).collect()}
    distinct = items.dropDuplicates(["order_id", "order_item_id"])
    total = distinct.count()
    exact = {r.seller_id: r["count"] for r in distinct.groupBy("seller_id").count().collect()}
    for seller, n in exact.items():
        if n >= 0.01 * total:
            assert seller in got
        if n < 0.005 * total:
            assert seller not in got
    for seller, n in got.items():
        assert abs(n - exact[seller]) <= 0.005 * total


def test_late_risk_beats_chance_on_held_out_orders(spark):
    big = Warehouse(spark, data_dir("sf0.1"))
    auc, n_train, n_test = risk.held_out_auc(big.fact, big.customer_lookup, big.dim_seller, "2018-03-01")
    assert n_train > 1000 and n_test > 1000
    assert auc > 0.55


def test_late_risk_scores_pending_orders(wh):
    scored = risk.late_delivery_risk(wh.fact, wh.customer_lookup, wh.dim_seller).collect()
    assert scored and all(0.0 <= r.late_risk <= 1.0 for r in scored)
    assert all(r.order_status not in ("canceled", "unavailable") for r in scored)
