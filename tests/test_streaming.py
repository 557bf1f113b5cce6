"""Streaming jobs give the batch answer whatever the batch boundaries and restarts.

Input rows are made up for the test and fed as files, oldest first.
"""

import datetime as dt
import os
from decimal import Decimal

from mercato.operators import model, reports
from mercato.plans.warehouse import Warehouse
from mercato.sources.schemas import RAW_SCHEMAS
from mercato.streaming import jobs
from tests.tiny import Tiny


def _feed(spark, folder, name, batches):
    """Write each batch of rows as its own file folder, in order."""
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{i:04d}")


def _items():
    t = Tiny()
    for i in range(6):
        t.item(f"o{i % 3}", i // 3 + 1, price=f"{i + 1}.00")
    return t.rows["order_items"]


def test_ingest_is_exactly_once_across_restarts(spark, scratch):
    rows = _items()
    src = f"{scratch}/src"
    _feed(spark, src, "order_items", [rows[:3], rows[1:4]])
    jobs.ingest_order_items(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    spark.createDataFrame(rows[3:] + rows[:2], RAW_SCHEMAS["order_items"]).coalesce(1).write.parquet(f"{src}/0002")
    jobs.ingest_order_items(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    jobs.ingest_order_items(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ck", files_per_batch=1)
    got = sorted((r.order_id, r.order_item_id) for r in jobs.read_ingested(spark, f"{scratch}/out").collect())
    assert got == sorted({(r[0], r[1]) for r in rows})
    # what a job remembers lies in stored tables: a small batch is no work for hundreds of state partitions
    assert not os.path.exists(f"{scratch}/ck/state")


def test_latest_review_survives_late_rows(spark, scratch):
    t = Tiny()
    t.review("r1", "o1", 2, "2017-01-10 00:00:00").review("r2", "o1", 5, "2017-01-12 00:00:00")
    t.review("r3", "o2", 4, "2017-01-10 00:00:00")
    late = Tiny().review("r0", "o1", 1, "2017-01-01 00:00:00").review("r4", "o2", 3, None)
    src = f"{scratch}/src"
    _feed(spark, src, "order_reviews", [t.rows["order_reviews"]])
    jobs.latest_reviews(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck", files_per_batch=1)
    spark.createDataFrame(late.rows["order_reviews"], RAW_SCHEMAS["order_reviews"]).coalesce(1).write.parquet(
        f"{src}/0001")
    jobs.latest_reviews(spark, f"{src}/*", f"{scratch}/t", f"{scratch}/ck", files_per_batch=1)
    got = {r.order_id: (r.review_id, r.review_score)
           for r in jobs.read_maintained(spark, f"{scratch}/t", ["order_id", "review_id", "review_score"]).collect()}
    everything = spark.createDataFrame(t.rows["order_reviews"] + late.rows["order_reviews"], RAW_SCHEMAS["order_reviews"])
    batch = {r.order_id: (r.review_id, r.review_score) for r in model.latest_review(everything).collect()}
    assert got == batch == {"o1": ("r2", 5), "o2": ("r4", 3)}
    # what a job remembers lies in stored tables: a small batch is no work for hundreds of state partitions
    assert not os.path.exists(f"{scratch}/ck/state")


def test_daily_deliveries_count_each_order_once(spark, scratch):
    t = Tiny().customer("c1", "u1", state="SP").customer("c2", "u2", state=None)
    t.order("o1", "c1", delivered="2017-01-21 10:00:00", estimated="2017-01-20 00:00:00")
    t.order("o2", "c1", delivered="2017-01-21 09:00:00", estimated=None)
    t.order("o3", "c2", delivered="2017-01-21 09:00:00")
    t.order("o4", "c1", delivered=None)
    t.order("o5", "nobody", delivered="2017-01-21 09:00:00")
    headers = t.rows["order_headers"]
    src = f"{scratch}/src"
    _feed(spark, src, "order_headers", [headers[:3], headers[2:] + headers[:1]])
    customers = spark.createDataFrame(t.rows["customers"], RAW_SCHEMAS["customers"])
    jobs.daily_state_deliveries(spark, f"{src}/*", customers, f"{scratch}/t", f"{scratch}/ck", files_per_batch=1)
    maintained = jobs.read_maintained(spark, f"{scratch}/t",
                                      ["delivery_date", "state", "delivered_orders", "late_orders"]).collect()
    got = sorted((tuple(r) for r in maintained), key=lambda r: (r[1] is None, str(r)))
    day = dt.date(2017, 1, 21)
    assert got == [(day, "SP", 2, 1), (day, None, 1, 1)]
    # what a job remembers lies in stored tables: a small batch is no work for hundreds of state partitions
    assert not os.path.exists(f"{scratch}/ck/state")


def test_streamed_monthly_category_revenue_matches_batch(spark, scratch):
    t = Tiny().product("p1", "a").product("p2", "b").seller("s1").translation("a", "alpha")
    for i in range(4):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", status="canceled" if i == 3 else "delivered",
                                           purchase=f"2017-0{i + 1}-05 10:00:00")
    items = Tiny()
    for i in range(4):
        items.item(f"o{i}", 1, product="p1" if i % 2 else "p2", price=f"{10 * (i + 1)}.00")
    items.item("o0", 2, product="missing")
    raw = f"{scratch}/raw"
    frames = t.frames(spark)
    for name, df in frames.items():
        df.write.parquet(os.path.join(raw, f"{name}.parquet"))
    rows = items.rows["order_items"]
    src = f"{scratch}/src"
    _feed(spark, src, "order_items", [rows[:2], rows[1:], rows[3:]])
    jobs.monthly_category_revenue(spark, f"{src}/*", raw, f"{scratch}/t", f"{scratch}/ck", files_per_batch=1)
    got = sorted(tuple(r) for r in jobs.read_maintained(
        spark, f"{scratch}/t", ["month", "category_english", "revenue", "items_sold"]).collect())
    frames["order_items"] = spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])
    wh = Warehouse(spark, None, overrides=frames)
    batch = sorted(tuple(r) for r in reports.monthly_category_revenue_rows(wh.fact, wh.dim_product).collect())
    assert got == batch
    assert got[0] == (dt.date(2017, 1, 1), "b", Decimal("10.00"), 1)
    # what a job remembers lies in stored tables: a small batch is no work for hundreds of state partitions
    assert not os.path.exists(f"{scratch}/ck/state")


def test_continuous_trigger_keeps_running_until_stopped(spark, scratch):
    rows = _items()
    src = f"{scratch}/src"
    _feed(spark, src, "order_items", [rows, rows[:2]])
    query = jobs.ingest_order_items(spark, f"{src}/*", f"{scratch}/out", f"{scratch}/ck",
                                    trigger={"processingTime": "1 second"})
    try:
        assert query.isActive
        query.processAllAvailable()
    finally:
        query.stop()
    assert jobs.read_ingested(spark, f"{scratch}/out").count() == len({(r[0], r[1]) for r in rows})
