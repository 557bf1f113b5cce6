"""Physical layout of the stored fact and the lookups it serves.

The fact is stored with one folder per order_status (partition pruning for status
filters), rows range-partitioned and sorted by date_key inside each status (tight
min/max statistics, so date filters skip row groups), and Parquet bloom filters on
customer_id, product_id and seller_id (point lookups skip row groups that cannot
hold the id). Range partitioning spreads a dominant status over many files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators import reports
from mercato.operators.model import FACT_COLUMNS
from mercato.plans.store import VersionedTable

LOOKUP_COLUMNS = ("customer_id", "product_id", "seller_id")
# The key comes last in the sort order, so that even one day of one status, or one
# person's rows, spreads over as many files as its size asks for.
FACT_SORT = ("date_key", "order_id", "order_item_id")
PERSON_SORT = ("customer_unique_id", "order_id", "order_item_id")


def _bloom(writer, columns):
    for c in columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    return writer


def arrange(df: DataFrame, sort_by: Sequence[str], num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort rows on `sort_by` (NULLs last), so each output file
    covers a narrow slice of those columns and a dominant value spreads over many files."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.asc_nulls_last(c) for c in sort_by]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def layout_writer(partition_by: Sequence[str] = (), lookup_columns: Sequence[str] = ()):
    """A writer setup: one folder per value of `partition_by`, bloom filters on `lookup_columns`."""
    def setup(writer):
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        return _bloom(writer, lookup_columns)
    return setup


def write_layout(df: DataFrame, root: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                 lookup_columns: Sequence[str] = ()) -> DataFrame:
    """Store `df` as a new version of the table at `root`, laid out for data skipping:
    folders per `partition_by` value (partition pruning), rows range-sorted by
    `partition_by` then `sort_by` (tight min/max statistics) and bloom filters on
    `lookup_columns` (point lookups skip row groups). Returns the stored table."""
    table = VersionedTable(df.sparkSession, root)
    arranged = arrange(df, [*partition_by, *sort_by]) if (partition_by or sort_by) else df
    table.write_version(arranged, meta={"layout": {"partition_by": list(partition_by), "sort_by": list(sort_by),
                                                   "lookup_columns": list(lookup_columns)}},
                        writer=layout_writer(partition_by, lookup_columns))
    return table.read()


def arrange_fact(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """The fact range-sorted by status, then purchase date, then key."""
    return arrange(fact, ["order_status", *FACT_SORT], num_partitions)


def fact_writer(writer):
    """Writer setup of the stored fact: status folders, bloom filters on the lookup ids."""
    return layout_writer(["order_status"], LOOKUP_COLUMNS)(writer)


def write_fact_layout(fact: DataFrame, root: str) -> DataFrame:
    """Store the fact in the skipping-friendly layout and return the stored table."""
    write_layout(fact, root, partition_by=["order_status"], sort_by=FACT_SORT, lookup_columns=LOOKUP_COLUMNS)
    return read_fact_layout(fact.sparkSession, root)


def read_fact_layout(spark: SparkSession, root: str) -> DataFrame:
    """The newest stored fact, with the fact's column order."""
    return VersionedTable(spark, root).read().select(*FACT_COLUMNS)


def arrange_customers(dim_customer: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Customer records range-sorted by person id."""
    return arrange(dim_customer, ["customer_unique_id", "customer_id"], num_partitions)


def customer_writer(writer):
    """Writer setup of the stored customer table: bloom filters on person and record ids."""
    return layout_writer((), ("customer_unique_id", "customer_id"))(writer)


def write_person_orders(fact: DataFrame, customers: DataFrame, root: str) -> DataFrame:
    """Store the fact with the person of each order, sorted by person with a bloom filter on
    it, so that all rows of one person are found by reading a few row groups."""
    people = customers.select("customer_id", "customer_unique_id")
    return write_layout(fact.join(people, "customer_id").select("customer_unique_id", *FACT_COLUMNS), root,
                        sort_by=PERSON_SORT, lookup_columns=("customer_unique_id",))


def delivered_category_revenue_on_layout(spark: SparkSession, fact_root: str,
                                         dim_product: DataFrame, status: str = "delivered") -> DataFrame:
    """Delivered category revenue answered from the stored fact; the status filter
    prunes every other status folder before any file is opened."""
    return reports.delivered_category_revenue(read_fact_layout(spark, fact_root), dim_product, status)


def person_order_lookup(spark: SparkSession, root: str, person: str) -> DataFrame:
    """Every fact row of one person, any status, from the table of `write_person_orders`.

    The person id is pushed into the scan, where statistics and bloom filters skip the row
    groups that cannot hold it, however many orders or customer records the person has.
    """
    return VersionedTable(spark, root).read().where(F.col("customer_unique_id") == F.lit(person))
