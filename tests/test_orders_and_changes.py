"""Payment parts, backlog, nested records, category tree, profiles and version changes: by hand and against reference SQL."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Row

from mercato.operators import categories, orders, orders_sql, profile
from mercato.plans import jobs, runs
from mercato.plans.changes import compare_versions
from mercato.plans.export import export_json
from mercato.plans.store import VersionedTable
from mercato.sources.raw import staged
from mercato.sources.schemas import RAW_SCHEMAS
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duck_over
from tests.tiny import Tiny, ts

CASES = {
    "payment_allocation": (jobs.payment_allocation, orders_sql.PAYMENT_ALLOCATION_SQL),
    "daily_order_backlog": (jobs.daily_order_backlog, orders_sql.DAILY_ORDER_BACKLOG_SQL),
    "category_tree_revenue": (jobs.category_tree_revenue, orders_sql.CATEGORY_TREE_REVENUE_SQL),
    "extract_profile": (jobs.extract_profile, orders_sql.EXTRACT_PROFILE_SQL),
}


def _plain(value):
    if isinstance(value, (Row, dict)):
        return tuple(_plain(v) for v in (value.values() if isinstance(value, dict) else value))
    return [_plain(v) for v in value] if isinstance(value, list) else value


def _duck(scale):
    con = duck_over(data_dir(scale))
    con.execute(f"CREATE VIEW geolocation AS SELECT * FROM '{data_dir(scale)}/geolocation.parquet'")
    return con


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    assert_same_rows(job(spark, data_dir(scale)), _duck(scale), sql)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_holds_every_order_unchanged(spark, scale):
    exported = {r[0]: _plain(r) for r in runs.order_json_export(spark, data_dir(scale)).collect()}
    expected = {r[0]: _plain(list(r)) for r in _duck(scale).execute(orders_sql.ORDER_JSON_EXPORT_SQL).fetchall()}
    assert {k: list(v) for k, v in exported.items()} == expected


def _parts(spark, paid, *items):
    t = Tiny().product("p1").seller("s1").customer("c", "u").order("o", "c")
    for i, (price, freight) in enumerate(items, 1):
        t.item("o", i, price=price, freight=freight)
    if paid:
        t.payment("o", 1, paid)
    rows = orders.payment_allocation(t.warehouse(spark).fact).orderBy("order_item_id").collect()
    return [None if r[-1] is None else str(r[-1]) for r in rows]


def test_payment_parts_add_up_to_the_cent(spark):
    assert _parts(spark, "10.00", *[("5.00", "1.00")] * 3) == ["3.34", "3.33", "3.33"]
    # shares of 0.02 by 1:2:4 are 0.28, 0.57 and 1.14 cents: one cent is left after rounding down
    assert _parts(spark, "0.02", ("1.00", None), ("2.00", "0.00"), (None, "4.00")) == ["0.00", "0.01", "0.01"]
    assert _parts(spark, "1.00", ("-5.00", "1.00"), ("1.00", "1.00")) == ["0.00", "1.00"]
    assert _parts(spark, "0.05", (None, None), ("0.00", "0.00")) == ["0.03", "0.02"]
    assert _parts(spark, None, ("1.00", "1.00")) == [None]


def test_backlog_by_step(spark):
    def order(name, status, *dates):
        return (name, "c", status, *[ts(d and f"2017-01-{d} 13:00:00") for d in dates])

    rows = [order("a", "delivered", "01", "02", "03", "05", "03"),
            order("a", "delivered", "01", "02", "03", "05", "03"),  # a copy
            order("b", "shipped", "02", None, "04", None, None),
            order("c", "created", "06", None, None, None, "05"),
            order("d", "delivered", "01", "01", "01", None, "01"), order("e", "canceled", "01", None, None, None, None),
            order("f", "delivered", "03", "03", "03", "03", "01"), order("g", None, "09", None, None, None, None)]
    found = orders.daily_order_backlog(spark.createDataFrame(rows, RAW_SCHEMAS["order_headers"])).orderBy("day").collect()
    assert [tuple(r) for r in found] == [
        (dt.date(2017, 1, day), *counts) for day, counts in
        enumerate([(1, 0, 0, 0), (1, 1, 0, 0), (1, 0, 1, 0), (0, 0, 2, 1), (0, 0, 1, 0), (1, 0, 1, 1)], 1)]
    assert orders.daily_order_backlog(spark.createDataFrame([], RAW_SCHEMAS["order_headers"])).count() == 0


def test_category_tree(spark):
    t = Tiny().seller("s1").customer("c", "u").order("o", "c")
    names = ["casa_sala", "casa_luz", "casa_luz_2", "casaco", None, "a__b", "a__c_d", "a__c_d"]
    for i, name in enumerate(names):
        t.product(f"p{i}", name).item("o", i, product=f"p{i}", price=None if name == "casaco" else "2.00")
    t.product("unsold", "casaco_azul")
    wh = t.warehouse(spark)
    found = {r[0]: tuple(r)[1:] for r in categories.category_tree_revenue(wh.valid_fact, wh.raw("products")).collect()}
    assert found == {
        "casa": (None, 1, 3, Decimal("6.00"), 3), "casa_sala": ("casa", 2, 1, Decimal("2.00"), 1),
        "casa_luz": ("casa", 2, 2, Decimal("4.00"), 2), "casa_luz_2": ("casa_luz", 3, 1, Decimal("2.00"), 1),
        "casaco": (None, 1, 1, None, 1), "unknown": (None, 1, 1, Decimal("2.00"), 1),
        "a_": (None, 1, 2, Decimal("6.00"), 3), "a__b": ("a_", 2, 1, Decimal("2.00"), 1),
        "a__c_d": ("a_", 2, 1, Decimal("4.00"), 2)}


def test_profile_compares_values_by_type(spark):
    rows = spark.createDataFrame(
        [(9, Decimal("10.0000"), "", ts("2017-01-01 00:00:00.500")), (10, Decimal("-9.5"), "Z", ts("2017-01-01 00:00:00")),
         (10, None, "a", None)], "n int, d decimal(18,4), t string, at timestamp_ntz")
    empty = spark.createDataFrame([], "x string")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in profile.extract_profile({"full": rows, "none": empty}).collect()}
    assert found == {
        ("full", "n"): (3, 0, 2, "9", "10"), ("full", "d"): (3, 1, 2, "-9.5000", "10.0000"), ("full", "t"): (3, 0, 3, "", "a"),
        ("full", "at"): (3, 1, 2, "2017-01-01 00:00:00", "2017-01-01 00:00:00.5"), ("none", "x"): (0, 0, 0, None, None)}


def test_export_keeps_odd_values(spark, scratch):
    """The comments are made up for the test."""
    t = Tiny().order("o", "nobody").item("o", 2, price="0.10").item("o", 1, price=None).item("unknown", 1)
    comments = ["", None, 'two\r\nlines, "quoted" \\ \u2028 \u00e9 e\u0301 \t ', " \U0001f600 "]
    t.rows["order_reviews"] += [("r", "o", None, c, c, ts("2017-01-01 00:00:00.000001"), None) for c in comments]
    frames = t.frames(spark)
    names = ("order_headers", "customers", "order_items", "order_payments", "order_reviews")
    row = export_json(orders.nested_orders(*[staged(frames[n], n) for n in names]), f"{scratch}/orders").first()
    assert (row.customer_unique_id, row.payments, [(i.order_item_id, i.price) for i in row["items"]]) == \
        (None, [], [(1, None), (2, Decimal("0.10"))])
    assert [r.review_comment_title for r in row.reviews] == [None, "", comments[3], comments[2]]
    assert {r.review_creation_date for r in row.reviews} == {ts("2017-01-01 00:00:00.000001")}


def test_changes_between_versions(spark, scratch):
    table = VersionedTable(spark, scratch)
    rows = "id int, line int, name string, price decimal(10,2)"
    kept = table.write_version(spark.createDataFrame([(7, 1, "same", None)], rows))
    one = table.write_version(spark.createDataFrame(
        [(1, 1, "a", None), (1, 2, "b", None), (2, 1, "c", Decimal(1)), (3, None, "d", None)], rows), extra_paths=kept["paths"])
    two = table.write_version(spark.createDataFrame(
        [(1, 1, "a", None), (1, 2, "B", Decimal(2)), (4, 1, None, None), (3, None, "d", Decimal(0))], rows), extra_paths=kept["paths"])
    found = compare_versions(table, one["seq"], two["seq"], ["id", "line"])
    assert sorted(map(tuple, found.collect())) == [
        (1, 2, "changed", "name,price"), (2, 1, "removed", None), (3, None, "changed", "price"), (4, 1, "added", None)]
    assert not any(path in f for f in found.inputFiles() for path in kept["paths"])  # rows of both are not read
    assert compare_versions(table, two["seq"], two["seq"], ["id", "line"]).count() == 0
