"""Revenue forecasts, dispatch delays, rating alerts and freight by state, on hand-made rows."""

from datetime import date
from decimal import Decimal

import pytest

from mercato.operators import forecast, model, reports, sellers
from mercato.plans import jobs
from tests.conftest import data_dir
from tests.tiny import Tiny, money, ts


def test_forecast_of_hand_made_months(spark):
    steady = [(date(2017, m, 1), "steady", Decimal("50.00")) for m in range(1, 9)]
    other = [(date(2017, m, 1), "other", Decimal(v)) for m, v in ((4, 100), (5, 130), (6, 90), (7, 110))]
    rows = [*steady, *other, (date(2017, 2, 1), "other", None), (None, "other", Decimal(9)), (date(2017, 8, 1), "new", Decimal(70))]
    found = forecast.category_revenue_forecast(spark.createDataFrame(rows, "month date, category_english string, revenue decimal(20,2)")).collect()
    assert sorted((r.category_english, r.month.month) for r in found) == [(c, m) for c in ("new", "other", "steady") for m in (8, 9, 10)]
    by_name = {r.category_english: r for r in found}
    # full months of "other" end 100, 130, 90, 110: the three last are forecast as 100 by the naive one
    assert by_name["other"].naive_error == pytest.approx(50 / 3) and by_name["other"].forecast_revenue > 0
    assert tuple(by_name["steady"])[2:] == pytest.approx((50, 0, 0)) and tuple(by_name["new"])[2:] == (0, 0, 0)


def test_held_out_months_do_not_reach_the_model():
    known = [5.0, 7.0, 6.0, 9.0, 8.0, 9.0, 7.0]
    by_model = {name: value for name, value, _ in forecast.model_forecasts(forecast.np.array(known))}
    assert by_model["average of 3 months"] == 8 and by_model["median of 5 months"] == 8
    assert all(value == 0 for _, value, _ in forecast.model_forecasts(forecast.np.zeros(0)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_repeating_the_last_month(spark, scale):
    rows = jobs.category_revenue_forecast(spark, data_dir(scale)).collect()
    assert all(r.forecast_revenue >= 0 for r in rows)
    assert sum(r.model_error for r in rows) < sum(r.naive_error for r in rows)


def test_dispatch_after_the_limit_is_late(spark):
    t = Tiny().product("p1").seller("s1")  # items are due at the carrier on 2017-01-12 00:00
    for i, (carrier, delivered) in enumerate([("2017-01-12 00:00:00", "2017-01-25"), ("2017-01-12 00:00:01", "2017-01-25"),
                                              ("2017-01-13", "2017-01-15"), ("2017-01-13", None), (None, "2017-01-15")]):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", delivered=delivered).item(f"o{i}", 1)
        t.rows["order_headers"][-1] = (*t.rows["order_headers"][-1][:5], ts(carrier), *t.rows["order_headers"][-1][6:])
    wh, raw = t.warehouse(spark), t.frames(spark)
    assert [tuple(r) for r in sellers.seller_dispatch_delays(wh.fact, raw["order_items"], raw["order_headers"], min_items=4).collect()] == [
        ("s1", 4, 3, 75.0, 2, 1)]
    assert sellers.seller_dispatch_delays(wh.fact, raw["order_items"], raw["order_headers"], min_items=5).count() == 0


def test_rating_alert_needs_a_full_point(spark):
    def month(seller, number, scores):
        return [(seller, date(2017, number, 3), f"{seller}{number}{i}", s) for i, s in enumerate(scores) for _ in range(2)]
    rows = [*month("a", 1, [5, 4, 4]), *month("a", 3, [4, 3, 3]), *month("a", 4, [1, 1]), *month("b", 1, [5, 4, 4]), *month("b", 2, [4, 3, 4]),
            ("a", None, "x", 1), ("a", date(2017, 2, 1), "y", None)]
    fact = spark.createDataFrame(rows, "seller_id string, date_key date, order_id string, review_score int")
    assert [tuple(r) for r in sellers.seller_rating_alerts(fact, min_orders=3).collect()] == [
        ("a", date(2017, 3, 1), 3, 3.33, date(2017, 1, 1), 3, 4.33)]


def test_freight_by_weight_and_state(spark):
    items = [("p1", "c1", "10.00", "1.00"), ("p1", "c1", "10.00", None), ("p2", "c1", None, "0.01"), ("p3", "c2", "3.00", None), ("p4", "c2", "8.00", "2.00")]
    fact = spark.createDataFrame([(p, c, "delivered", money(a), money(b)) for p, c, a, b in items],
                                 "product_id string, customer_id string, order_status string, price decimal(10,2), freight_value decimal(10,2)")
    weights = spark.createDataFrame([("p1", 499), ("p2", -5), ("p3", None), ("p4", 500)], "product_id string, weight_g int")
    states = spark.createDataFrame([("c1", "SP"), ("c2", None)], "customer_id string, state string")
    found = reports.freight_by_weight_and_state(fact, weights, states, min_items=1).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("0-499g", "SP", 3, Decimal("1.01"), 0.51, 5.05), ("unknown", None, 1, None, None, None), ("500-1999g", None, 1, Decimal("2.00"), 2.0, 25.0)]))


def test_sellers_keep_their_place_as_stored(spark):
    rows = [("s1", "01001", " São Paulo", "sp"), ("s2", None, None, None)]
    df = spark.createDataFrame(rows, "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string")
    found = model.dim_seller(df)
    assert found.columns == ["seller_id", "city", "state"]
    assert sorted(map(tuple, found.collect())) == [("s1", " São Paulo", "sp"), ("s2", None, None)]
