"""Hand-computed cases for the model and the reports."""

import datetime as dt
from decimal import Decimal

import pytest

from mercato.operators import model, quality, reports
from tests.tiny import Tiny, basic

D = dt.date


def test_default_calendar(spark):
    cal = model.dim_date(spark).orderBy("date_key").collect()
    assert len(cal) == 1096
    first = cal[0]
    assert first.date_key == D(2016, 1, 1) and first.day_name == "Friday"
    assert first.day_of_week == 5 and first.is_weekend is False and first.month_name == "January"
    assert {r.day_of_week for r in cal if r.is_weekend} == {6, 7}


def test_category_fallback(spark):
    t = (Tiny().translation("beleza", "beauty").translation("vazio", None)
         .product("p1", "beleza").product("p2", "sem_traducao").product("p3", None).product("p4", "vazio"))
    wh = t.warehouse(spark)
    got = {r.product_id: r.category_english for r in wh.dim_product.collect()}
    assert got == {"p1": "beauty", "p2": "sem_traducao", "p3": "unknown", "p4": "vazio"}


def test_payments_and_reviews_do_not_fan_out(spark):
    t = basic().item("o0", 1).item("o0", 2)
    t.payment("o0", 1, "100.00").payment("o0", 2, "65.00")
    t.review("r1", "o0", 4, "2017-01-20 00:00:00").review("r2", "o0", 2, "2017-01-18 00:00:00")
    rows = t.warehouse(spark).fact.collect()
    assert len(rows) == 2
    assert {r.order_payment_total for r in rows} == {Decimal("165.00")}
    assert {r.review_score for r in rows} == {4}


def test_repeated_payment_row_counts_once_but_equal_values_both_count(spark):
    t = basic().item("o0", 1)
    t.payment("o0", 1, "50.00").payment("o0", 1, "50.00").payment("o0", 2, "50.00")
    rows = t.warehouse(spark).fact.collect()
    assert rows[0].order_payment_total == Decimal("100.00")


def test_nothing_to_attach_gives_nulls(spark):
    rows = basic().item("o0", 1).warehouse(spark).fact.collect()
    assert len(rows) == 1 and rows[0].order_payment_total is None and rows[0].review_score is None


def test_newest_review_and_null_date_wins(spark):
    reviews = Tiny().review("r1", "o1", 2, "2017-01-10 00:00:00").review("r2", "o1", 5, "2017-01-12 00:00:00")
    assert model.latest_review(reviews.frames(spark)["order_reviews"]).first().review_score == 5
    reviews.review("r3", "o1", 1, None)
    assert model.latest_review(reviews.frames(spark)["order_reviews"]).first().review_score == 1


def test_review_ties_break_on_answer_then_id_then_score(spark):
    t = (Tiny().review("a", "o1", 3, "2017-01-10 00:00:00", "2017-01-11 00:00:00")
         .review("b", "o1", 4, "2017-01-10 00:00:00", "2017-01-11 00:00:00")
         .review("c", "o1", 5, "2017-01-10 00:00:00", "2017-01-10 00:00:00"))
    got = model.latest_review(t.frames(spark)["order_reviews"]).first()
    assert (got.review_id, got.review_score) == ("b", 4)


@pytest.mark.parametrize("delivered,estimated,expected", [
    ("2017-01-20 23:00:00", "2017-01-20 00:00:00", False),
    ("2017-01-21 00:01:00", "2017-01-20 00:00:00", True),
    (None, "2017-01-20 00:00:00", None),
    ("2017-01-21 00:01:00", None, None),
])
def test_late_boundary(spark, delivered, estimated, expected):
    t = Tiny().order("o1", "c1", delivered=delivered, estimated=estimated)
    assert model.delivery_flags(t.frames(spark)["order_headers"]).first().is_late is expected


def test_orphan_item_is_dropped_and_counted(spark):
    t = basic().item("o0", 1).item("o0", 2, product="missing")
    wh = t.warehouse(spark)
    assert wh.fact.count() == 1
    parity = quality.check_row_parity(wh.raw("order_items"), wh.fact).collect()
    assert [(r.check_name, r.affected_count) for r in parity] == [("check_row_parity", 1)]
    orphans = quality.orphan_items(wh.raw("order_items"), wh.raw("order_headers"), wh.raw("customers"),
                                   wh.raw("products"), wh.raw("sellers")).collect()
    assert [(r.order_item_id, r.reason) for r in orphans] == [(2, "no_product")]


def test_orphan_reasons_in_order(spark):
    t = basic().item("o0", 1, product="missing", seller="missing").item("nope", 1)
    t.order("o9", "ghost").item("o9", 1, product="missing")
    wh = t.warehouse(spark)
    got = {(r.order_id, r.reason) for r in quality.orphan_items(
        wh.raw("order_items"), wh.raw("order_headers"), wh.raw("customers"), wh.raw("products"),
        wh.raw("sellers")).collect()}
    assert got == {("o0", "no_product"), ("nope", "no_order"), ("o9", "no_customer")}


def test_status_filter(spark):
    t = Tiny().product("p1").seller("s1")
    for i, status in enumerate(["delivered", "shipped", "canceled", "unavailable", None]):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", status=status).item(f"o{i}", 1, price="10.00",
                                                                                    freight="0.00")
    trend = reports.monthly_revenue_trend(t.warehouse(spark).fact).collect()
    assert [r.revenue for r in trend] == [Decimal("20.00")]


def test_null_freight(spark):
    t = basic(2)
    t.item("o0", 1, price="10.00", freight=None).item("o1", 1, price="20.00", freight="2.00")
    wh = t.warehouse(spark)
    assert reports.monthly_revenue_trend(wh.fact).first().revenue == Decimal("22.00")
    assert reports.category_revenue_share(wh.fact, wh.dim_product).first().category_revenue == Decimal("30.00")


def _months(spark, amounts):
    t = Tiny().product("p1").seller("s1")
    for i, (month, amount) in enumerate(amounts):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", purchase=f"2017-{month:02d}-05 10:00:00")
        t.item(f"o{i}", 1, price=amount, freight="0.00")
    return t.warehouse(spark).fact


def test_gap_and_zero_months(spark):
    fact = _months(spark, [(1, "100.00"), (2, "150.00"), (4, "0.00"), (5, "50.00")])
    rows = reports.monthly_revenue_trend(fact).collect()
    assert [r.mom_growth_pct for r in rows] == [None, 50.0, -100.0, None]
    assert [r.revenue_3mo_moving_avg for r in rows] == [100.0, 125.0, 83.33, 66.67]
    cum = reports.cumulative_monthly_revenue(fact).collect()
    assert [float(r.cumulative_revenue) for r in cum] == [100, 250, 250, 300]
    assert [r.pct_of_total_revenue for r in cum] == [33.33, 50.0, 0.0, 16.67]


def test_rank_ties_keep_all(spark):
    t = Tiny().seller("s1")
    for i, price in enumerate(["90.00", "90.00", "80.00", "70.00", "60.00"]):
        t.product(f"p{i}").customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}").item(f"o{i}", 1, product=f"p{i}",
                                                                                      price=price)
    wh = t.warehouse(spark)
    rows = reports.top_products_by_category(wh.fact, wh.dim_product).collect()
    assert sorted(r.rank_in_category for r in rows) == [1, 1, 2, 3]


def test_cohort_across_year_end(spark):
    t = Tiny().product("p1").seller("s1")
    for i in range(3):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", purchase="2017-11-10 10:00:00").item(f"o{i}", 1)
    t.customer("c9", "u0").order("o9", "c9", purchase="2018-02-03 10:00:00").item("o9", 1)
    rows = reports.cohort_retention(t.warehouse(spark).fact, t.warehouse(spark).customer_lookup).collect()
    assert [tuple(r) for r in rows] == [(D(2017, 11, 1), 0, 3, 3, 100.0), (D(2017, 11, 1), 3, 1, 3, 33.3)]


def test_uneven_buckets_and_recency_anchor(spark):
    t = Tiny().product("p1").seller("s1")
    for i in range(10):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", purchase="2018-01-10 10:00:00").item(f"o{i}", 1)
    t.customer("cx", "ux").order("ox", "cx", status="canceled", purchase="2018-01-31 10:00:00").item("ox", 1)
    wh = t.warehouse(spark)
    rows = reports.rfm_segmentation(wh.fact, wh.customer_lookup).collect()
    assert len(rows) == 10
    sizes = [sum(1 for r in rows if r.frequency_score == b) for b in (1, 2, 3, 4)]
    assert sizes == [3, 3, 2, 2]
    assert {r.recency_days for r in rows} == {21}
    assert all(3 <= r.rfm_total <= 12 for r in rows)


def _state_items(t, state, n_items, offsets, start=0):
    """n_items delivered items in one state; offsets[i] = days from estimate."""
    for i in range(n_items):
        k = f"{state}{start + i}"
        off = offsets[i]
        delivered = (dt.datetime(2017, 1, 20, 12) + dt.timedelta(days=off)).isoformat(sep=" ")
        t.customer(f"c{k}", f"u{k}", state=state).order(f"o{k}", f"c{k}", delivered=delivered,
                                                         estimated="2017-01-20 00:00:00")
        t.item(f"o{k}", 1)
    return t


def test_late_threshold_and_halves(spark):
    t = Tiny().product("p1").seller("s1")
    _state_items(t, "AA", 29, [0] * 29)
    _state_items(t, "BB", 32, [1] * 2 + [-1] * 10 + [0] * 20)
    _state_items(t, "CC", 30, [0] * 30)
    wh = t.warehouse(spark)
    rows = {r.state: r for r in reports.late_delivery_by_state(wh.fact, wh.customer_lookup).collect()}
    assert set(rows) == {"BB", "CC"}
    bb = rows["BB"]
    assert (bb.delivered_items, bb.late_items, bb.pct_late, bb.avg_days_vs_estimate,
            bb.avg_days_late_when_late) == (32, 2, 6.3, -0.3, 1.0)
    assert (rows["CC"].pct_late, rows["CC"].avg_days_late_when_late) == (0.0, None)
    higher = reports.late_delivery_by_state(wh.fact, wh.customer_lookup, min_items=31).collect()
    assert [r.state for r in higher] == ["BB"]


def test_null_person_fails_customer_dimension(spark):
    t = Tiny().customer("c1", None)
    with pytest.raises(Exception, match="customer_unique_id"):
        t.warehouse(spark).dim_customer.collect()


def test_decimal_totals_keep_precision(spark):
    t = basic(3)
    for i in range(3):
        t.item(f"o{i}", 1, price="0.10", freight="0.20")
    rows = reports.monthly_revenue_trend(t.warehouse(spark).fact).collect()
    assert rows[0].revenue == Decimal("0.90")


def test_existence_check_paths_agree(spark):
    t = basic(2).item("o0", 1).item("o0", 2, product="missing").item("o1", 1, product=None)
    items = t.frames(spark)["order_items"]
    products = t.frames(spark)["products"]
    broadcast_path = {tuple(r) for r in model.keep_known(items, "product_id", products).collect()}
    semi_join_path = {tuple(r) for r in model.keep_known(items, "product_id", products, max_missing=0).collect()}
    assert broadcast_path == semi_join_path
    assert {(r[0], r[1]) for r in broadcast_path} == {("o0", 1)}
    wh = t.warehouse(spark)
    lazy = model.fact_order_items(*[wh.raw(n) for n in ("order_items", "order_headers", "customers", "products",
                                                        "sellers", "order_payments", "order_reviews")],
                                  checked_existence=False)
    assert sorted(map(tuple, lazy.collect())) == sorted(map(tuple, wh.fact.collect()))
