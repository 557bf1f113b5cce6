"""Rebuild and publish the warehouse as one unit.

The five tables are written to a new data folder, the declared constraints are
checked on exactly what was written, and only then is the group committed. A
failed check, or a customer record without a person id, publishes nothing and
leaves the previous warehouse in place. Because every table is built from the
staged inputs by deterministic plans, a rerun produces identical tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mercato.functions.columns import is_valid_status
from mercato.functions.concurrency import run_all
from mercato.operators import quality
from mercato.operators.model import FACT_COLUMNS
from mercato.plans import layout
from mercato.plans.store import StoreError, VersionedTable, read_group_table
from mercato.plans.warehouse import Warehouse

WAREHOUSE_TABLES = ("dim_date", "dim_customer", "dim_product", "dim_seller", "fact_order_items")


class ConstraintViolation(StoreError):
    """The built warehouse broke declared constraints; nothing was published."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        super().__init__("constraints violated: " + ", ".join(f"{t} {c} ({n})" for t, c, n in violations))


def _arranged(wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "dim_date": wh.dim_date,
        "dim_customer": layout.arrange_customers(wh.dim_customer),
        "dim_product": wh.dim_product,
        "dim_seller": wh.dim_seller,
        "fact_order_items": layout.arrange_fact(wh.fact),
    }


def _writer(name: str, writer):
    if name == "fact_order_items":
        return layout.fact_writer(writer)
    if name == "dim_customer":
        return layout.customer_writer(writer)
    return writer


def rebuild_warehouse(wh: Warehouse, root: str) -> DataFrame:
    """Build, validate and publish the warehouse; returns (table_name, row_count)."""
    spark = wh.spark
    group = VersionedTable(spark, root)
    write_id = group.new_data_path()
    entries = {}
    observed = {}
    writes = {}
    for name, df in _arranged(wh).items():
        path = f"{write_id}/{name}"
        obs = Observation(f"rows_{name}_{uuid.uuid4().hex[:8]}")
        writer = _writer(name, df.observe(obs, F.count(F.lit(1)).alias("rows")).write).mode("error")
        writes[name] = (lambda w=writer, p=path: w.parquet(p))
        observed[name] = obs
        entries[name] = {"path": path, "schema": df.schema.json()}
    run_all(writes)
    version = {"meta": {"tables": entries}}
    written = {n: read_group_table(spark, root, n, version) for n in WAREHOUSE_TABLES}
    violations = quality.constraint_violations(quality.warehouse_constraints(
        written["dim_date"], written["dim_customer"], written["dim_product"], written["dim_seller"],
        written["fact_order_items"]))
    if violations:
        raise ConstraintViolation(violations)
    counts = {n: int(observed[n].get["rows"]) for n in WAREHOUSE_TABLES}
    group.commit([e["path"] for e in entries.values()], {"tables": entries, "row_counts": counts})
    return published_counts(spark, root)


def replace_published(spark: SparkSession, root: str, name: str, df: DataFrame) -> None:
    """Publish a warehouse version in which table `name` has the rows of `df`, as many as before.

    The other tables stay the files that they are.
    """
    group = VersionedTable(spark, root)
    current = group.latest()
    path = f"{group.new_data_path()}/{name}"
    _writer(name, df.write).mode("error").parquet(path)
    entries = {**current["meta"]["tables"], name: {"path": path, "schema": df.schema.json()}}
    group.commit([e["path"] for e in entries.values()], {**current["meta"], "tables": entries}, expected_seq=current["seq"])


def published_counts(spark: SparkSession, root: str) -> DataFrame:
    """(table_name, row_count) of the newest published warehouse version."""
    v = VersionedTable(spark, root).latest()
    if v is None:
        raise StoreError(f"{root}: no warehouse published")
    rows = [(n, int(c)) for n, c in v["meta"]["row_counts"].items()]
    return spark.createDataFrame(rows, "table_name string, row_count long")


def read_published(spark: SparkSession, root: str, name: str, version: dict | None = None) -> DataFrame:
    """One table of a published warehouse version (the newest by default)."""
    df = read_group_table(spark, root, name, version)
    if name == "fact_order_items":
        return df.select(*FACT_COLUMNS)
    return df


class PublishedWarehouse:
    """The tables of one published warehouse version, for reports over stored data.

    The version is resolved once, so every table a report reads comes from the
    same publish even if a rebuild commits meanwhile. The stored fact is laid out
    by status, so the valid-order filter prunes whole status folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.version = VersionedTable(spark, root).latest()
        if self.version is None:
            raise StoreError(f"{root}: no warehouse published")

    def table(self, name: str) -> DataFrame:
        return read_published(self.spark, self.root, name, self.version)

    @property
    def fact(self) -> DataFrame:
        return self.table("fact_order_items")

    @property
    def valid_fact(self) -> DataFrame:
        return self.fact.where(is_valid_status("order_status"))

    def fact_where(self, condition) -> DataFrame:
        return self.fact.where(condition)

    @property
    def dim_date(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def dim_customer(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def customer_lookup(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def dim_product(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def dim_seller(self) -> DataFrame:
        return self.table("dim_seller")


def store_report(df: DataFrame, root: str, kind: str) -> DataFrame:
    """Store a small report (quality results, quarantined rows) as a published table."""
    table = VersionedTable(df.sparkSession, root)
    table.write_version(df, meta={"kind": kind})
    return table.read()
