"""Versioned publishing, snapshots, the fact layout, upserts and the warehouse rebuild."""

import contextlib
import io
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mercato.operators import reports
from mercato.plans import layout, publish, snapshots
from mercato.plans.store import StoreError, VersionedTable
from mercato.plans.upsert import upsert
from tests.tiny import Tiny, basic


def _explain(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_readers_keep_the_version_they_resolved(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.write_version(spark.createDataFrame([(1,)], "x int"))
    seen = table.latest()
    table.write_version(spark.createDataFrame([(2,), (3,)], "x int"))
    assert [r.x for r in table.read(seen).collect()] == [1]
    assert sorted(r.x for r in table.read().collect()) == [2, 3]
    with pytest.raises(StoreError):
        table.commit([], {}, expected_seq=seen["seq"])


def _two_months(spark):
    t = Tiny().product("p1").seller("s1").customer("c0", "u0").customer("c1", "u1")
    t.order("o0", "c0", purchase="2017-01-05 10:00:00").item("o0", 1, price="10.00")
    t.order("o1", "c1", purchase="2017-02-05 10:00:00").item("o1", 1, price="20.00")
    return t.warehouse(spark)


def test_snapshot_is_stale_until_refreshed(spark, scratch):
    wh = _two_months(spark)
    root = f"{scratch}/mv"
    early = wh.fact.where(F.col("date_key") < F.lit("2017-02-01").cast("date"))
    snapshots.snapshot_create(reports.monthly_category_revenue_rows(early, wh.dim_product), root)
    assert snapshots.snapshot_read(spark, root).count() == 1
    refreshed = snapshots.snapshot_refresh(reports.monthly_category_revenue_rows(wh.fact, wh.dim_product), root)
    assert [r.revenue for r in refreshed.collect()] == [Decimal("10.00"), Decimal("20.00")]
    assert len(VersionedTable(spark, root).commits()) == 2


def test_snapshot_refuses_duplicate_keys(spark, scratch):
    rows = spark.createDataFrame([(None, "a", Decimal("1.00"), 1), (None, "a", Decimal("2.00"), 1)],
                                 "month date, category_english string, revenue decimal(20,2), items_sold long")
    with pytest.raises(StoreError):
        snapshots.snapshot_create(rows, f"{scratch}/mv")
    assert VersionedTable(spark, f"{scratch}/mv").latest() is None


def test_merged_batches_apply_once(spark, scratch):
    wh = _two_months(spark)
    root = f"{scratch}/mv"
    jan = wh.fact.where(F.col("order_id") == "o0")
    feb = wh.fact.where(F.col("order_id") == "o1")
    assert snapshots.snapshot_merge_batch(jan, wh.dim_product, root, "b0")
    assert snapshots.snapshot_merge_batch(feb, wh.dim_product, root, "b1")
    assert not snapshots.snapshot_merge_batch(feb, wh.dim_product, root, "b1")
    assert snapshots.snapshot_merge_batch(jan, wh.dim_product, root, "b2")
    got = {r.month.month: (r.revenue, r.items_sold) for r in snapshots.snapshot_read(spark, root).collect()}
    assert got == {1: (Decimal("20.00"), 2), 2: (Decimal("20.00"), 1)}


def test_layout_prunes_other_statuses_and_pushes_ids(spark, scratch):
    t = Tiny().product("p1").seller("s1")
    for i, status in enumerate(["delivered", "shipped", "delivered"]):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", status=status)
    for i in range(3):
        t.item(f"o{i}", 1)
    wh = t.warehouse(spark)
    root = f"{scratch}/fact"
    stored = layout.write_fact_layout(wh.fact, root)
    assert stored.count() == 3
    delivered = layout.read_fact_layout(spark, root).where(F.col("order_status") == "delivered")
    plan = _explain(delivered)
    assert "PartitionFilters: [isnotnull(order_status" in plan and "delivered" in plan
    assert delivered.count() == 2
    person_root = f"{scratch}/people"
    layout.write_person_orders(wh.fact, wh.customer_lookup, person_root)
    found = layout.person_order_lookup(spark, person_root, "u1")
    plan = _explain(found)
    assert "PushedFilters: [IsNotNull(customer_unique_id), EqualTo(customer_unique_id,u1)]" in plan
    assert [(r.customer_unique_id, r.order_id) for r in found.collect()] == [("u1", "o1")]
    assert layout.person_order_lookup(spark, person_root, "U1").count() == 0


def test_upsert_replaces_inserts_and_repeats_harmlessly(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/u")
    first = spark.createDataFrame([("a", 1, "old"), ("b", 1, "old")], "k string, i int, v string")
    second = spark.createDataFrame([("b", 1, "new"), ("c", 1, "new")], "k string, i int, v string")
    upsert(table, first, ["k", "i"], "k", buckets=4)
    upsert(table, second, ["k", "i"], "k")
    upsert(table, second, ["k", "i"], "k")
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("a", 1, "old"), ("b", 1, "new"), ("c", 1, "new")]
    with pytest.raises(StoreError):
        upsert(table, first.unionByName(first), ["k", "i"], "k")


def test_rebuild_publishes_all_or_nothing(spark, scratch):
    root = f"{scratch}/wh"
    good = basic(1).item("o0", 1).warehouse(spark)
    counts = {r.table_name: r.row_count for r in publish.rebuild_warehouse(good, root).collect()}
    assert counts["fact_order_items"] == 1 and counts["dim_date"] == 1096
    bad = basic(1).item("o0", 1)
    bad.customer("c5", "u5").order("o5", "c5", purchase="2019-01-01 10:00:00").item("o5", 1)
    with pytest.raises(publish.ConstraintViolation):
        publish.rebuild_warehouse(bad.warehouse(spark), root)
    assert publish.read_published(spark, root, "fact_order_items").count() == 1
    nobody = basic(1).item("o0", 1).customer("c9", None)
    with pytest.raises(Exception):
        publish.rebuild_warehouse(nobody.warehouse(spark), root)
    assert len(VersionedTable(spark, root).commits()) == 1


def test_generic_layout_partitions_and_sorts(spark, scratch):
    rows = [(f"c{i % 3}", i, f"k{i}") for i in range(30)]
    df = spark.createDataFrame(rows, "cat string, n int, k string")
    stored = layout.write_layout(df, f"{scratch}/t", partition_by=["cat"], sort_by=["n"], lookup_columns=["k"])
    assert sorted(tuple(r) for r in stored.select("cat", "n", "k").collect()) == sorted(rows)
    one = stored.where(F.col("cat") == "c1")
    assert "PartitionFilters: [isnotnull(cat" in _explain(one)
    assert one.count() == 10


def test_published_warehouse_prunes_invalid_statuses(spark, scratch):
    t = Tiny().product("p1").seller("s1")
    for i, status in enumerate(["delivered", "canceled", "shipped"]):
        t.customer(f"c{i}", f"u{i}").order(f"o{i}", f"c{i}", status=status).item(f"o{i}", 1)
    publish.rebuild_warehouse(t.warehouse(spark), f"{scratch}/wh")
    pw = publish.PublishedWarehouse(spark, f"{scratch}/wh")
    plan = _explain(pw.valid_fact)
    assert "PartitionFilters: [isnotnull(order_status" in plan
    assert sorted(r.order_status for r in pw.valid_fact.collect()) == ["delivered", "shipped"]
    assert reports.monthly_revenue_trend(pw.valid_fact).count() == 1
