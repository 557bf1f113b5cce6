"""Full refresh: stage the extracts, rebuild the warehouse, report quality, refresh the snapshot.

Each step runs only if the one before it succeeded; a failure stops the run and
names the step. Quality failures are stored and reported but do not stop the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.operators import quality, reports
from mercato.plans import publish, snapshots
from mercato.plans.warehouse import Warehouse
from mercato.sources.schemas import RAW_TABLES
from mercato.sources.staging import StagingArea, load_staging


class RefreshFailed(RuntimeError):
    """A refresh step failed; `step` names it and the cause is chained."""

    def __init__(self, step: str, cause: BaseException):
        self.step = step
        super().__init__(f"refresh stopped at step '{step}': {cause}")


def full_refresh(spark: SparkSession, csv_dir: str, root: str) -> DataFrame:
    """Run the whole refresh below `root`; returns (table_name, row_count) of every
    published table: eight staging tables, five warehouse tables and the snapshot."""
    root = root.rstrip("/")
    step = "staging_load"
    try:
        staged = load_staging(spark, csv_dir, f"{root}/staging").collect()
        area = StagingArea(spark, f"{root}/staging")
        step = "warehouse_rebuild"
        wh = Warehouse(spark, None, overrides={n: area.read(n) for n in RAW_TABLES})
        publish.rebuild_warehouse(wh, f"{root}/warehouse")
        fact = publish.read_published(spark, f"{root}/warehouse", "fact_order_items")
        dim_product = publish.read_published(spark, f"{root}/warehouse", "dim_product")
        dim_customer = publish.read_published(spark, f"{root}/warehouse", "dim_customer")
        step = "quality_report"
        report = quality.quality_report(area.read("order_items"), fact, dim_product, dim_customer)
        publish.store_report(report, f"{root}/quality_report", "quality_report")
        step = "snapshot_refresh"
        snapshot = snapshots.snapshot_refresh(reports.monthly_category_revenue_rows(fact, dim_product),
                                              f"{root}/mv_monthly_category_revenue")
        snapshot_rows = snapshot.count()
    except Exception as e:
        raise RefreshFailed(step, e) from e
    rows = [(name, int(staged_rows)) for name, _, staged_rows in staged]
    rows += [(r[0], int(r[1])) for r in publish.published_counts(spark, f"{root}/warehouse").collect()]
    rows.append(("mv_monthly_category_revenue", int(snapshot_rows)))
    return spark.createDataFrame(rows, "table_name string, row_count long")
