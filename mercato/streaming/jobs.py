"""Streaming jobs over extracts that arrive as files.

Each job reads a folder of Parquet files as a stream with the declared schema
(oldest files first), keeps its progress in a checkpoint folder, and writes a
result that is exactly-once across restarts.

What a job has to remember lies in stored tables, not in the stream's own state: which
keys have arrived (`ArrivedRows`) and the results so far. A micro-batch is compared with
them by ordinary joins, whose tasks follow the amount of data. Each table's commit names
the micro-batch, so one that is replayed after a stop changes nothing. Late rows update
their own group however late they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.checkpoints import reliable_checkpoint
from mercato.functions.columns import is_valid_status, month_start
from mercato.operators import model
from mercato.plans.store import VersionedTable, delete_own, matching_rows, new_work_dir
from mercato.plans.upsert import upsert
from mercato.sources.raw import read_raw
from mercato.sources.schemas import RAW_KEYS, RAW_SCHEMAS


def read_stream(spark: SparkSession, source_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of one extract with its declared schema, oldest first,
    at most `files_per_batch` files per micro-batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name]).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


# Default trigger: process every file present at start, then stop (an incremental
# batch run). Pass e.g. {"processingTime": "1 minute"} to keep a query running.
CATCH_UP = {"availableNow": True}


def _run(query: StreamingQuery, trigger: dict) -> StreamingQuery:
    """Wait for a catch-up run to finish (surfacing its error); return a continuous one."""
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


class ArrivedRows:
    """A stored table of the rows of a stream, each key's as it first arrived."""

    MAX_FOLDERS = 64  # folders of single micro-batches, before they are merged

    def __init__(self, spark: SparkSession, root: str, key: Sequence[str]):
        self.spark, self.key, self.table = spark, list(key), VersionedTable(spark, root)

    def add(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store the rows whose key has not arrived before and return them; a replayed batch returns the same."""
        current, reader = self.table.latest(), self.spark.read.schema(batch.schema)
        if current and current["meta"]["batch"] >= batch_id:
            return reader.parquet(current["paths"][-1]).where(F.lit(current["meta"]["batch"] == batch_id))
        earlier, fresh = current["paths"] if current else [], batch.dropDuplicates(self.key)
        if len(earlier) > self.MAX_FOLDERS:
            merged = self.table.new_data_path()
            reader.parquet(*earlier).write.parquet(merged)
            earlier = [merged]
        if earlier:
            fresh = matching_rows(fresh, reader.parquet(*earlier), self.key, "left_anti")
        path = self.table.new_data_path()
        fresh.write.parquet(path)
        self.table.commit([*earlier, path], {"batch": batch_id, "schema": batch.schema.json()},
                          expected_seq=current["seq"] if current else 0)
        return reader.parquet(path)


def _each_batch(rows: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint_dir: str, trigger: dict | None,
                lookups: Sequence[str] = ()) -> StreamingQuery:
    """Call `apply` with every micro-batch of `rows`, written once to a folder of its own.

    The folders of `lookups` go once a catch-up run has ended.
    """
    spark, trigger = rows.sparkSession, trigger or CATCH_UP

    def land(batch: DataFrame, batch_id: int) -> None:
        path = new_work_dir(spark, "micro-batch")
        try:
            batch.write.parquet(path)
            apply(spark.read.schema(batch.schema).parquet(path), batch_id)
        finally:
            delete_own(spark, path)

    query = rows.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    try:
        return _run(query, trigger)
    finally:
        if not query.isActive:
            for folder in lookups:
                delete_own(spark, folder)


def ingest_order_items(spark: SparkSession, source_dir: str, target_dir: str, checkpoint_dir: str,
                       files_per_batch: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append each (order_id, order_item_id) to the staging table the first time it arrives.

    By default runs until the files present at start are processed; call again to
    resume where it stopped.
    """
    items = read_stream(spark, source_dir, "order_items", files_per_batch)
    return _each_batch(items, ArrivedRows(spark, target_dir, RAW_KEYS["order_items"]).add, checkpoint_dir, trigger)


def read_ingested(spark: SparkSession, target_dir: str) -> DataFrame:
    """The ingested table as last committed."""
    return VersionedTable(spark, target_dir).read()


def _prepare(lookup: DataFrame, folders: list[str]) -> DataFrame:
    """Write a static lookup once, so that micro-batches read its few columns instead of
    cleaning and joining the tables behind it again; its folder is added to `folders`."""
    folders.append(new_work_dir(lookup.sparkSession, "stream-lookup"))
    lookup.write.parquet(folders[-1])
    return lookup.sparkSession.read.schema(lookup.schema).parquet(folders[-1])


def _count_once(rows: DataFrame, row_key: Sequence[str], totals_of: Callable[[DataFrame], DataFrame], table_root: str,
                checkpoint_dir: str, key: Sequence[str], bucket_by: str, buckets: int, trigger: dict | None,
                lookups: Sequence[str]) -> StreamingQuery:
    """Keep sums per `key` in a table: `totals_of` the rows of each micro-batch whose `row_key` is new are added."""
    spark = rows.sparkSession
    table, arrived = VersionedTable(spark, table_root), ArrivedRows(spark, f"{table_root}/arrived", row_key)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh, current = arrived.add(batch, batch_id), table.latest()
        if current and current["meta"]["batch"] >= batch_id:
            return
        totals = reliable_checkpoint(totals_of(fresh))
        if current:
            before = matching_rows(table.read(current), totals, key, "left_semi")
            sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in totals.schema if f.name not in key]
            totals = before.unionByName(totals).groupBy(*key).agg(*sums)
        upsert(table, totals, key, bucket_by, buckets, {"batch": batch_id})

    return _each_batch(rows, apply, checkpoint_dir, trigger, lookups)


def latest_reviews(spark: SparkSession, source_dir: str, table_root: str, checkpoint_dir: str,
                   files_per_batch: int | None = None, buckets: int = 16,
                   trigger: dict | None = None) -> StreamingQuery:
    """Keep each order's latest review (the `latest_review` rule) in an upserted table."""
    table = VersionedTable(spark, table_root)

    def apply(batch: DataFrame, batch_id: int) -> None:
        latest, current = model.latest_review_rows(batch), table.latest()
        if current:
            latest = model.latest_review_rows(
                latest.unionByName(matching_rows(table.read(current), batch, ["order_id"], "left_semi")))
        upsert(table, latest, ["order_id"], "order_id", buckets)

    return _each_batch(read_stream(spark, source_dir, "order_reviews", files_per_batch), apply, checkpoint_dir, trigger)


def valid_item_context(headers: DataFrame, customers: DataFrame, products: DataFrame,
                       sellers: DataFrame, dim_product: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Static lookups an arriving item needs: its valid order's month, its category,
    and whether its seller exists."""
    orders = (headers.dropDuplicates(["order_id"])
              .join(customers.select("customer_id"), "customer_id", "left_semi")
              .where(is_valid_status("order_status"))
              .select("order_id", month_start(F.to_date("order_purchase_timestamp")).alias("month")))
    categories = dim_product.select("product_id", "category_english")
    seller_ids = sellers.select("seller_id").distinct()
    return orders, categories, seller_ids


def monthly_category_revenue(spark: SparkSession, source_dir: str, raw_dir: str, table_root: str,
                             checkpoint_dir: str, files_per_batch: int | None = None,
                             buckets: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Maintain revenue and items sold per (month, category) as order items stream in.

    Items are de-duplicated on their key, matched to the static valid orders,
    products and sellers, and aggregated; late items update their own month. The static
    tables are read once, when the job starts.
    """
    headers = read_raw(spark, raw_dir, "order_headers")
    customers = read_raw(spark, raw_dir, "customers")
    products = read_raw(spark, raw_dir, "products")
    sellers = read_raw(spark, raw_dir, "sellers")
    dim_product = model.dim_product(products, read_raw(spark, raw_dir, "category_translation"))
    folders: list[str] = []
    orders, categories, seller_ids = (_prepare(lookup, folders) for lookup in
                                      valid_item_context(headers, customers, products, sellers, dim_product))
    items = read_stream(spark, source_dir, "order_items", files_per_batch)

    def revenue(rows: DataFrame) -> DataFrame:
        return (rows.join(orders, "order_id")
                .join(categories, "product_id")
                .join(seller_ids, "seller_id", "left_semi")
                .groupBy("month", "category_english")
                .agg(F.sum("price").cast("decimal(20,2)").alias("revenue"),
                     F.count(F.lit(1)).alias("items_sold")))

    return _count_once(items.select("order_id", "order_item_id", "product_id", "seller_id", "price"), RAW_KEYS["order_items"],
                       revenue, table_root, checkpoint_dir, ["month", "category_english"], "category_english", buckets,
                       trigger, folders)


def daily_state_deliveries(spark: SparkSession, source_dir: str, customers: DataFrame, table_root: str,
                           checkpoint_dir: str, files_per_batch: int | None = None,
                           buckets: int = 8, trigger: dict | None = None) -> StreamingQuery:
    """Maintain delivered and late orders per delivery day and customer state as
    order headers stream in; each order counts once however often it arrives."""
    headers = read_stream(spark, source_dir, "order_headers", files_per_batch)
    folders: list[str] = []
    states = _prepare(customers.dropDuplicates(["customer_id"]).select("customer_id", F.col("customer_state").alias("state")), folders)
    delivered = F.to_date("order_delivered_customer_date")
    estimated = F.to_date("order_estimated_delivery_date")

    def deliveries(rows: DataFrame) -> DataFrame:
        return (rows.where(F.col("order_delivered_customer_date").isNotNull())
                .join(states, "customer_id")
                .select(delivered.alias("delivery_date"), "state",
                        F.coalesce(delivered > estimated, F.lit(False)).alias("late"))
                .groupBy("delivery_date", "state")
                .agg(F.count(F.lit(1)).alias("delivered_orders"),
                     F.count_if("late").alias("late_orders")))

    columns = ("order_id", "customer_id", "order_delivered_customer_date", "order_estimated_delivery_date")
    return _count_once(headers.select(*columns), ["order_id"], deliveries, table_root, checkpoint_dir,
                       ["delivery_date", "state"], "delivery_date", buckets, trigger, folders)


def read_maintained(spark: SparkSession, table_root: str, columns: Sequence[str]) -> DataFrame:
    """The newest version of a result table maintained by a streaming job."""
    return VersionedTable(spark, table_root).read().select(*columns)
