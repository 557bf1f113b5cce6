"""The checks count deliberately damaged copies of the built tables correctly.

The faults below are made up for the test: rows are removed, copied, blanked,
negated or flipped according to a hash of the order id.
"""

import pytest
from pyspark.sql import functions as F

from mercato.operators import quality
from mercato.plans.warehouse import Warehouse
from tests.conftest import data_dir



def order_hash():
    return F.abs(F.xxhash64("order_id"))


@pytest.fixture(scope="module")
def built(spark):
    wh = Warehouse(spark, data_dir("sf0.01"))
    fact = wh.fact.checkpoint()
    return wh, fact


def _only(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].affected_count


def test_clean_warehouse_passes_fact_checks(built):
    wh, fact = built
    assert quality.check_duplicate_items(fact).count() == 0
    assert quality.check_review_range(fact).count() == 0
    assert quality.check_late_flag(fact).count() == 0
    assert quality.check_null_category(wh.dim_product).count() == 0
    assert quality.check_duplicate_customers(wh.dim_customer).count() == 0


def test_each_fault_is_counted(built):
    wh, fact = built
    K = order_hash()
    removed = fact.where(K % 211 == 0)
    copies = fact.where(K % 307 == 0)
    n_removed, n_copies = removed.count(), copies.count()
    assert n_removed > 0 and n_copies > 0
    base_parity = _only(quality.check_row_parity(wh.raw("order_items"), fact))
    damaged = fact.where(K % 211 != 0).unionByName(copies)
    surplus = copies.where(K % 211 != 0).count()
    assert _only(quality.check_duplicate_items(damaged)) == surplus

    nulls = fact.withColumn("freight_value", F.when(K % 103 == 0, None).otherwise(F.col("freight_value")))
    expected = fact.where((K % 103 == 0) | F.col("price").isNull() | F.col("freight_value").isNull()).count()
    assert _only(quality.check_null_amounts(nulls)) == expected

    neg = fact.withColumn("price", F.when(K % 107 == 0, -F.col("price")).otherwise(F.col("price")))
    expected = neg.where((F.col("price") < 0) | (F.col("freight_value") < 0)).count()
    assert expected > 0 and _only(quality.check_negative_amounts(neg)) == expected

    scores = fact.withColumn("review_score", F.when(K % 109 == 0, F.lit(6)).otherwise(F.col("review_score")))
    assert _only(quality.check_review_range(scores)) == fact.where(K % 109 == 0).count()

    flipped = fact.withColumn("is_late", F.when(K % 113 == 0, ~F.col("is_late")).otherwise(F.col("is_late")))
    expected = fact.where((K % 113 == 0) & F.col("is_late").isNotNull()).count()
    assert expected > 0 and _only(quality.check_late_flag(flipped)) == expected

    no_cat = wh.dim_product.withColumn("category_english", F.when(
        F.abs(F.xxhash64("product_id")) % 53 == 0, None).otherwise(F.col("category_english")))
    assert _only(quality.check_null_category(no_cat)) == wh.dim_product.where(
        F.abs(F.xxhash64("product_id")) % 53 == 0).count()

    extra = wh.dim_customer.where(F.abs(F.xxhash64("customer_id")) % 59 == 0)
    assert _only(quality.check_duplicate_customers(wh.dim_customer.unionByName(extra))) == extra.count()

    # all faults together: removal and copies must not cancel in the parity check
    report = {r.check_name: r.affected_count for r in quality.quality_report(
        wh.raw("order_items"), damaged, no_cat, wh.dim_customer.unionByName(extra)).collect()}
    assert report["check_duplicate_items"] == surplus
    staged = wh.raw("order_items").distinct().count()
    assert report["check_row_parity"] == abs(staged - damaged.count())
    assert base_parity == abs(staged - fact.count())
    assert list(report) == sorted(report)


def test_constraint_violations(built):
    wh, fact = built
    K = order_hash()
    copies = fact.where(K % 307 == 0)
    bad = (fact.unionByName(copies)
           .withColumn("seller_id", F.when(K % 127 == 0, F.lit("-1")).otherwise(F.col("seller_id")))
           .withColumn("order_item_id", F.when(K % 131 == 0, F.lit(None)).otherwise(F.col("order_item_id"))))
    got = {(r.table_name, r.constraint_name): r.affected_count for r in quality.check_constraints(
        quality.warehouse_constraints(wh.dim_date, wh.dim_customer, wh.dim_product, wh.dim_seller, bad)).collect()}
    assert got[("fact_order_items", "references:seller_id")] == bad.where(F.col("seller_id") == "-1").count()
    assert got[("fact_order_items", "not_null:order_item_id")] == bad.where(F.col("order_item_id").isNull()).count()
    non_null = bad.where(F.col("order_item_id").isNotNull())
    assert got[("fact_order_items", "unique:order_id,order_item_id")] == (
        non_null.count() - non_null.select("order_id", "order_item_id").distinct().count())


def test_date_outside_calendar_is_a_reference_violation(spark):
    from tests.tiny import basic
    t = basic().item("o0", 1)
    t.customer("c1", "u1").order("o1", "c1", purchase="2019-01-01 10:00:00").item("o1", 1)
    wh = t.warehouse(spark)
    got = quality.check_constraints(quality.warehouse_constraints(
        wh.dim_date, wh.dim_customer, wh.dim_product, wh.dim_seller, wh.fact)).collect()
    assert [(r.constraint_name, r.affected_count) for r in got] == [("references:date_key", 1)]
