"""Jobs that store what they compute: each takes (spark, raw_dir), writes below a
fresh folder under the session's checkpoint directory, and returns what it stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import arrival, orders, quality, reports
from mercato.plans import layout, publish, snapshots
from mercato.plans.export import export_json
from mercato.plans.store import new_work_dir
from mercato.plans.warehouse import Warehouse


def warehouse_rebuild(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild, validate and publish the five warehouse tables; report their row counts."""
    return publish.rebuild_warehouse(Warehouse(spark, raw_dir), new_work_dir(spark, "warehouse"))


def snapshot_create(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the monthly category revenue as a snapshot and read it back."""
    wh = Warehouse(spark, raw_dir)
    root = new_work_dir(spark, "snapshot")
    return snapshots.snapshot_create(reports.monthly_category_revenue_rows(wh.valid_fact, wh.dim_product), root)


def snapshot_read(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Create the snapshot from the current tables, then answer from the snapshot alone."""
    wh = Warehouse(spark, raw_dir)
    root = new_work_dir(spark, "snapshot")
    snapshots.snapshot_create(reports.monthly_category_revenue_rows(wh.valid_fact, wh.dim_product), root)
    return snapshots.snapshot_read(spark, root)


def fact_layout_write(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Store the fact in the skipping-friendly layout; return the stored table in full."""
    return layout.write_fact_layout(Warehouse(spark, raw_dir).fact, new_work_dir(spark, "fact-layout"))


def delivered_category_revenue_on_layout(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered category revenue read from the laid-out fact (delivered folder only)."""
    wh = Warehouse(spark, raw_dir)
    root = new_work_dir(spark, "fact-layout")
    layout.write_fact_layout(wh.fact, root)
    return layout.delivered_category_revenue_on_layout(spark, root, wh.dim_product)


def heaviest_person(wh: Warehouse) -> str | None:
    """The person id with the most fact rows (ties: smallest id)."""
    top = (wh.fact.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
           .join(wh.customer_lookup.select("customer_id", "customer_unique_id"), "customer_id")
           .where(F.col("customer_unique_id").isNotNull())
           .groupBy("customer_unique_id").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "customer_unique_id").limit(1).collect())
    return top[0][0] if top else None


def person_order_lookup(spark: SparkSession, raw_dir: str, person: str | None = None) -> DataFrame:
    """Every fact row of one person (default: the heaviest), answered from the
    person-sorted copy of the fact."""
    wh = Warehouse(spark, raw_dir)
    root = new_work_dir(spark, "person-orders")
    stored = layout.write_person_orders(wh.fact, wh.customer_lookup, root)
    who = person if person is not None else heaviest_person(wh)
    if who is None:
        return stored.where(F.lit(False))
    return layout.person_order_lookup(spark, root, who)


def quality_report_stored(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run every quality check over the built warehouse and store the failures beside it."""
    wh = Warehouse(spark, raw_dir)
    report = quality.quality_report(wh.raw("order_items"), wh.fact, wh.dim_product, wh.customer_lookup)
    return publish.store_report(report, new_work_dir(spark, "quality-report"), "quality_report").orderBy("check_name")


def orphan_item_quarantine(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the staged items the fact drops, with their reason, to a quarantine table."""
    wh = Warehouse(spark, raw_dir)
    orphans = quality.orphan_items(wh.raw("order_items"), wh.raw("order_headers"), wh.raw("customers"),
                                   wh.raw("products"), wh.raw("sellers"))
    return publish.store_report(orphans, new_work_dir(spark, "quarantine"), "orphan_items")


def order_json_export(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write every order with its items, payments and reviews as one JSON record; return the export."""
    wh = Warehouse(spark, raw_dir)
    names = ("order_headers", "customers", "order_items", "order_payments", "order_reviews")
    return export_json(orders.nested_orders(*map(wh.staged, names)), new_work_dir(spark, "orders-json"))


def delivery_date_prediction(spark: SparkSession, raw_dir: str, since: str = "2018-07-01") -> DataFrame:
    """Predict when the orders bought on or after `since` arrive, from deliveries before it.

    The predictions are stored, and beside them their mean error in days and that of the estimates.
    """
    wh = Warehouse(spark, raw_dir)
    root = new_work_dir(spark, "delivery-dates")
    traits = arrival.order_traits(wh.raw("order_headers"), wh.raw("customers"))
    predictions = publish.store_report(arrival.predict_arrival(traits, since), f"{root}/predictions", "delivery_dates")
    publish.store_report(arrival.arrival_error(predictions), f"{root}/error", "delivery_date_error")
    return predictions
