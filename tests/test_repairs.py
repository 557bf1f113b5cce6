"""Limits that only show with much data, failing writers, or in a session that has done other work."""

import datetime as dt
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from mercato.functions.numeric import exact_round
from mercato.operators import model, raw_reports, reports, risk
from mercato.plans import layout
from mercato.plans.store import VersionedTable, file_system, list_names
from mercato.plans.upsert import upsert
from mercato.plans.warehouse import Warehouse
from tests.conftest import data_dir


def test_one_day_of_one_status_spreads_over_partitions(spark):
    day = spark.range(4000).select(
        F.lit("delivered").alias("order_status"), F.lit(dt.date(2018, 1, 1)).alias("date_key"),
        F.col("id").cast("string").alias("order_id"), F.lit(1).alias("order_item_id"))
    filled = layout.arrange_fact(day, 16).groupBy(F.spark_partition_id()).count().count()
    assert filled >= 12


def test_one_touched_bucket_is_written_by_several_tasks(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/one-bucket")
    rows = spark.range(20000).select(F.lit("same").alias("at"), F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 512).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        done = upsert(table, rows, ["k"], "at", buckets=4)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(done["touched"]) == 1
    folder, = table.latest()["paths"]
    assert len([n for n in list_names(spark, folder) if n.startswith("part-")]) > 1
    assert table.read().count() == 20000
    assert list_names(spark, f"{table.root}/_incoming") == []


def test_a_writer_that_dies_while_committing_leaves_the_old_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write_version(spark.range(3))
    fs, draft = file_system(spark, f"{table.log_dir}/.0000000002.json.dead")
    fs.create(draft, False).close()
    assert table.read().count() == 3
    assert table.write_version(spark.range(5), expected_seq=1)["seq"] == 2
    assert table.read().count() == 5


def test_small_negative_ratios_round_to_plain_zero(spark):
    value = spark.range(1).select(exact_round(F.lit(-1), F.lit(1000), 1).alias("x")).first().x
    assert value == 0 and math.copysign(1, value) == 1
    assert spark.range(1).select(exact_round(F.lit(-5), F.lit(100), 1).alias("x")).first().x == -0.1


def test_delivery_times_add_up_beyond_64_bits(spark):
    # made-up deliveries of thousands of years stand for millions of ordinary ones
    headers = spark.range(60).select(
        F.col("id").cast("string").alias("order_id"), F.col("id").cast("string").alias("customer_id"),
        F.lit("delivered").alias("order_status"),
        F.lit("0001-01-01 00:00:00").cast("timestamp_ntz").alias("order_purchase_timestamp"),
        F.lit("9001-01-01 00:00:00").cast("timestamp_ntz").alias("order_delivered_customer_date"))
    customers = spark.range(60).select(F.col("id").cast("string").alias("customer_id"), F.lit("SP").alias("customer_state"))
    row, = raw_reports.delivery_time_by_state(headers, customers).collect()
    assert row.avg_delivery_days == row.max_delivery_days == (dt.date(9001, 1, 1) - dt.date(1, 1, 1)).days


def test_a_customer_without_person_fails_every_read(spark):
    rows = spark.createDataFrame([("c1", None, "x", "SP")],
                                 "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    with pytest.raises(Exception, match="without customer_unique_id"):
        model.dim_customer(rows).count()
    assert model.dim_customer(rows, strict=False).count() == 1


def test_late_risk_scores_after_an_observation(spark):
    spark.range(3).observe(seen := Observation("before-scoring"), F.count("*").alias("n")).collect()
    assert seen.get["n"] == 3
    wh = Warehouse(spark, data_dir("sf0.001"))
    scored = risk.late_delivery_risk(wh.fact, wh.customer_lookup, wh.dim_seller)
    assert all(0 <= r.late_risk <= 1 for r in scored.collect())


def test_delivered_category_revenue_by_hand(spark):
    fact = spark.createDataFrame(
        [("p1", "delivered", "10.00"), ("p1", "delivered", "10.00"), ("p2", "delivered", "5.50"), ("p2", "shipped", "99.00"),
         ("p3", "delivered", None), ("p1", None, "7.00")], "product_id string, order_status string, price string"
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    products = spark.createDataFrame([("p1", "toys"), ("p2", "toys"), ("p3", "art")], "product_id string, category_english string")
    found = {r[0]: r.revenue for r in reports.delivered_category_revenue(fact, products).collect()}
    assert float(found["toys"]) == 25.5 and found["art"] is None
