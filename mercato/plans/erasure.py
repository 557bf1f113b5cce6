"""Erasure of persons on request from every stored table that names them.

A person's customer records stay, so that sales figures by month, category, seller and state
don't change, but each becomes a person of its own without address. The comments of the
person's reviews go; scores and dates stay. Every table is replaced by one commit, so readers
see it as it was or as it is, and its older versions are deleted afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import layout, publish
from mercato.plans.retention import clean_up
from mercato.plans.store import VersionedTable
from mercato.sources.staging import StagingArea

#: Columns that tell where a person lives, in staged tables and in the dimension.
ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "city")
COMMENT_COLUMNS = ("review_comment_title", "review_comment_message")


def _asked(requests: DataFrame) -> DataFrame:
    return requests.where("customer_unique_id IS NOT NULL").select("customer_unique_id").distinct()


def erase_records(records: DataFrame, requests: DataFrame) -> DataFrame:
    """`records` (customer_id, customer_unique_id, ...) without the persons that `requests` (customer_unique_id) names.

    Their records take their own customer_id as the person, and NULL as address. Records of
    others and of no person (NULL) keep all values.
    """
    marked = records.join(_asked(requests).withColumn("__asked", F.lit(True)), "customer_unique_id", "left")
    asked = F.coalesce("__asked", F.lit(False))
    new = {"customer_unique_id": F.when(asked, F.col("customer_id")).otherwise(F.col("customer_unique_id"))}
    new |= {c: F.when(~asked, F.col(c)) for c in ADDRESS_COLUMNS if c in records.columns}
    return marked.select(*[new[c].alias(c) if c in new else F.col(c) for c in records.columns])


def erase_comments(reviews: DataFrame, headers: DataFrame, customers: DataFrame, requests: DataFrame) -> DataFrame:
    """`reviews` without the comments on orders of the persons that `requests` names."""
    records = customers.join(_asked(requests), "customer_unique_id", "left_semi").select("customer_id").distinct()
    orders = headers.join(records, "customer_id", "left_semi").select("order_id").distinct()
    marked = reviews.join(orders.withColumn("__asked", F.lit(True)), "order_id", "left")
    return marked.select(*[F.when(F.col("__asked").isNull(), F.col(c)).alias(c) if c in COMMENT_COLUMNS else F.col(c)
                           for c in reviews.columns])


def erase_persons(spark: SparkSession, requests: DataFrame, staging_root: str, warehouse_root: str | None = None,
                  person_orders_root: str | None = None) -> list[str]:
    """Erase the persons that `requests` (customer_unique_id) names from all stored tables.

    `staging_root` holds the staged extracts, `warehouse_root` the published warehouse and
    `person_orders_root` the fact sorted by person. The staged customers come last: they tell
    which reviews are a person's, so an erasure that stops part way can be repeated. Older
    versions are deleted; the folders of other runs that may still hold the persons are returned, to
    be deleted by their owner (see `mercato.plans.retention`).
    """
    area = StagingArea(spark, staging_root)
    replaced = []

    def rewrite(table: VersionedTable, df: DataFrame) -> None:
        current = table.latest()
        arranged = current["meta"].get("layout")
        if arranged:
            layout.write_layout(df, table.root, **arranged)
        else:
            table.write_version(df, current["meta"], expected_seq=current["seq"])
        replaced.append(table)

    customers = area.read("customers")
    rewrite(area.table("order_reviews"), erase_comments(area.read("order_reviews"), area.read("order_headers"), customers, requests))
    if person_orders_root:
        table = VersionedTable(spark, person_orders_root)
        rewrite(table, erase_records(table.read(), requests))
    if warehouse_root:
        people = erase_records(publish.read_published(spark, warehouse_root, "dim_customer"), requests)
        publish.replace_published(spark, warehouse_root, "dim_customer", layout.arrange_customers(people))
        replaced.append(VersionedTable(spark, warehouse_root))
    rewrite(area.table("customers"), erase_records(customers, requests))
    return [folder for table in replaced for folder in clean_up(table, keep_newest=1, keep_days=0).left]
