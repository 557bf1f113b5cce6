"""Predicted delivery dates: what they learn from, their error, and orders without any past."""

import datetime as dt

from pyspark.sql import functions as F

from mercato.operators import arrival
from mercato.plans import runs
from mercato.sources.raw import read_raw
from mercato.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir
from tests.tiny import Tiny


def _predicted(headers, customers, since="2018-07-01"):
    return arrival.predict_arrival(arrival.order_traits(headers, customers), since)


def test_error_is_below_that_of_estimates_and_of_the_median(spark):
    folder = data_dir("sf0.01")
    found = runs.delivery_date_prediction(spark, folder)
    headers = read_raw(spark, folder, "order_headers").dropDuplicates(["order_id"])
    new = headers.where("order_purchase_timestamp >= '2018-07-01'")
    assert found.where("predicted_date IS NULL").count() == 0 and found.count() == new.count()
    error = arrival.arrival_error(found).first()
    days = F.datediff("order_delivered_customer_date", "order_purchase_timestamp")
    median = headers.where("order_delivered_customer_date < '2018-07-01'").agg(F.median(days)).first()[0]
    plain = new.where("order_estimated_delivery_date IS NOT NULL").agg(F.avg(F.abs(days - median))).first()[0]
    assert error.orders >= 500 and error.prediction_error < error.estimate_error and error.prediction_error < plain


def test_later_events_change_no_prediction(spark):
    headers, customers = (read_raw(spark, data_dir("odd"), n) for n in ("order_headers", "customers"))
    late = F.col("order_purchase_timestamp") >= "2018-01-01"
    blank = headers.withColumn("order_status", F.when(late, "created").otherwise(F.col("order_status")))
    for column in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        blank = blank.withColumn(column, F.when(~late, F.col(column)))
    first, second = ({(r.order_id, r.predicted_date) for r in _predicted(h, customers, "2018-01-01").collect()} for h in (headers, blank))
    assert first == second and first


def test_expected_days_by_hand(spark):
    t = Tiny().customer("c", "u")
    for i, day in enumerate(("03", "05", "20")):  # 2, 4 and 19 days
        t.order(f"past{i}", "c", purchase="2017-01-01 09:00:00", delivered=f"2017-01-{day} 09:00:00")
    t.order("new", "c", purchase="2018-08-01 10:00:00", delivered=None, estimated=None)
    t.order("unbought", "c", purchase=None)
    raw = t.frames(spark)
    assert [tuple(r) for r in _predicted(raw["order_headers"], raw["customers"]).collect()] == [
        ("new", None, None, dt.date(2018, 8, 5))]
    alone = raw["order_headers"].where("order_id = 'new'")
    assert _predicted(alone, raw["customers"]).first().predicted_date == dt.date(2018, 8, 1)
    assert _predicted(spark.createDataFrame([], RAW_SCHEMAS["order_headers"]), raw["customers"]).count() == 0
