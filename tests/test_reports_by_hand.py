"""Reports over four small orders, with results worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import model, quality, raw_reports, reports
from mercato.sources.schemas import RAW_KEYS
from tests.tiny import Tiny

JAN, FEB = dt.date(2017, 1, 1), dt.date(2017, 2, 1)


@pytest.fixture(scope="module")
def shop(spark):
    """Order o1 (Tuesday) came five days early, o2 (Sunday) ten days late, o3 (Tuesday) is on its way, o4 was canceled."""
    t = Tiny().product("p1", "cat").product("p2", "toys").product("p3", None).seller("s1").seller("s2", "RJ")
    t.customer("c1", "u1").customer("c2", "u2", "RJ").customer("c3", "u1")
    t.order("o1", "c1", purchase="2017-01-10 10:00:00", delivered="2017-01-15 12:00:00", estimated="2017-01-20 00:00:00")
    t.order("o2", "c2", purchase="2017-02-05 10:00:00", delivered="2017-02-20 12:00:00", estimated="2017-02-10 00:00:00")
    t.order("o3", "c3", "shipped", purchase="2017-02-14 10:00:00", delivered=None)
    t.order("o4", "c2", "canceled", purchase="2017-02-01 10:00:00", delivered=None)
    t.item("o1", 1, "p1", "s1", "10.00", "1.00").item("o1", 2, "p2", "s2", "30.00", "2.00")
    t.item("o2", 1, "p1", "s1", "20.00", "4.00").item("o3", 1, "p3", "s1", "5.00", "1.00").item("o4", 1, "p1", "s2", "99.00")
    t.payment("o1", 1, "43.00").payment("o2", 1, "10.00").payment("o2", 2, "14.00", "voucher")
    t.review("r1", "o1", 5, "2017-01-16 00:00:00", "2017-01-17 12:00:00").review("r2", "o2", 2, "2017-02-21 00:00:00")
    t.translation("cat", "cat").translation("toys", None)
    for name in ("order_headers", "order_items", "order_payments", "order_reviews"):
        t.rows[name].append(t.rows[name][0])  # repeated rows count once
    return t.warehouse(spark)


def _money(text):
    return Decimal(text)


REPORTS = {
    "payment totals": (lambda w: model.order_payment_totals(w.raw("order_payments")),
                       [("o1", _money("43.00")), ("o2", _money("24.00"))]),
    "category growth": (lambda w: reports.monthly_category_growth(reports.monthly_category_revenue_rows(w.valid_fact, w.dim_product)),
                        [(JAN, "cat", _money("10.00"), None, None), (JAN, "toys", _money("30.00"), None, None),
                         (FEB, "cat", _money("20.00"), _money("10.00"), 100.0), (FEB, "unknown", _money("5.00"), None, None)]),
    "late by seller": (lambda w: reports.seller_late_delivery_rate(w.fact, 1), [("s1", 2, 1, 50.0, 2.5), ("s2", 1, 0, 0.0, -5.0)]),
    "late by seller with enough items": (lambda w: reports.seller_late_delivery_rate(w.fact, 2), [("s1", 2, 1, 50.0, 2.5)]),
    "late by category": (lambda w: reports.category_late_delivery_rate(w.fact, w.dim_product, 1),
                         [("cat", 2, 1, 50.0), ("toys", 1, 0, 0.0)]),
    "late orders by state": (lambda w: reports.late_delivery_by_state_per_order(w.fact, w.customer_lookup, 1),
                             [("RJ", 1, 1, 100.0, 10.0), ("SP", 1, 0, 0.0, -5.0)]),
    "scores by outcome": (lambda w: reports.review_score_by_delivery_outcome(w.fact),
                          [("late", 1, 1, 2.0), ("not_delivered", 2, 0, None), ("on_time", 1, 1, 5.0)]),
    "weekdays": (lambda w: reports.revenue_by_weekday(w.valid_fact, w.dim_date),
                 [(2, "Tuesday", False, 3, _money("45.00")), (7, "Sunday", True, 1, _money("20.00"))]),
    "seller cohorts": (lambda w: reports.seller_cohort_retention(w.valid_fact), [(JAN, 0, 2, 2, 100.0), (JAN, 1, 1, 2, 50.0)]),
    "promises": (lambda w: reports.delivery_promise_accuracy(w.fact), [(JAN, 1, 0.0, 100.0, 0.0), (FEB, 1, 0.0, 0.0, 100.0)]),
    "freight by weight": (lambda w: reports.freight_by_weight_band(w.valid_fact, w.dim_product),
                          [("0-499g", 4, _money("8.00"), 2.0, 12.31)]),
    "seller ratings": (lambda w: reports.seller_rating_trend(w.valid_fact),
                       [("s1", JAN, 1, 5.0, None), ("s1", FEB, 1, 2.0, 5.0), ("s2", JAN, 1, 5.0, None)]),
    "statuses": (lambda w: raw_reports.order_status_monthly_counts(w.raw("order_headers")),
                 [(JAN, "delivered", 1, 100.0), *((FEB, s, 1, 33.33) for s in ("canceled", "delivered", "shipped"))]),
    "payment types": (lambda w: raw_reports.payment_type_mix(w.raw("order_payments")),
                      [("credit_card", 1, 2, 2, _money("53.00"), 26.5), ("voucher", 1, 1, 1, _money("14.00"), 14.0)]),
    "untranslated": (lambda w: raw_reports.category_translation_gaps(*map(w.raw, ("products", "category_translation", "order_items"))),
                     [("toys", 1, 1)]),
    "answers to reviews": (lambda w: raw_reports.review_response_time(w.raw("order_reviews")),
                           [(JAN, 5, 1, 1, 36.0, 36.0), (FEB, 2, 1, 0, None, None)]),
}


@pytest.mark.parametrize("name", REPORTS)
def test_report(shop, name):
    report, expected = REPORTS[name]
    assert sorted(map(tuple, report(shop).collect()), key=str) == sorted(expected, key=str)


def test_score_distribution(spark):
    scores = spark.createDataFrame([(3, _money("10.00")), (3, None), (12, _money("5.55"))], "rfm_total int, monetary decimal(20,2)")
    assert [tuple(r) for r in reports.rfm_score_distribution(scores).collect()] == [(3, 2, 66.67, 10.0), (12, 1, 33.33, 5.55)]


def test_first_reason_of_a_dropped_item(spark):
    t = Tiny().product("p1").seller("s1").customer("c1", "u1").order("o1", "c1").order("o2", "gone").order("o3", None)
    t.item("o1", 1).item("o1", 2, product="gone", seller="gone").item("o1", 3, seller="gone").item("o1", 3, seller="gone")
    t.item("o2", 1, product="gone").item("o3", 1).item("gone", 1, product="gone")
    raw = t.frames(spark)
    found = quality.orphan_items(*[raw[n] for n in ("order_items", "order_headers", "customers", "products", "sellers")])
    assert sorted(map(tuple, found.collect())) == [
        ("gone", 1, "no_order"), ("o1", 2, "no_product"), ("o1", 3, "no_seller"), ("o2", 1, "no_customer"), ("o3", 1, "no_customer")]


def test_keys_as_delivered(spark):
    t = Tiny().seller("s1")
    for customer in ("c1", "c1", "c2", None, None):
        t.customer(customer, "u")
    for number in (1, 1, 1, 2, None):
        t.item("o", number)
    found = quality.staging_key_check(t.frames(spark), RAW_KEYS)
    assert sorted(map(tuple, found.collect())) == [
        ("customers", "duplicate_key", 1), ("customers", "null_key", 2), ("order_items", "duplicate_key", 2), ("order_items", "null_key", 1)]
