"""The command line and the end-to-end refresh, including a refresh that stops."""

import os
import tempfile

import pytest

from mercato.__main__ import main
from mercato.plans.refresh import full_refresh
from tests.conftest import data_dir


def test_report_from_the_command_line(spark, scratch):
    out = f"{scratch}/trend"
    assert main(["report", "monthly_revenue_trend", "--raw", data_dir("sf0.001"), "--out", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"month", "revenue", "prev_month_revenue", "mom_growth_pct",
                                              "revenue_3mo_moving_avg"}


def test_rebuild_from_the_command_line(spark, scratch):
    from mercato.plans.publish import PublishedWarehouse
    assert main(["rebuild", "--raw", data_dir("sf0.001"), "--target", f"{scratch}/wh"]) == 0
    pw = PublishedWarehouse(spark, f"{scratch}/wh")
    from mercato.plans import jobs
    built = jobs.fact_order_items(spark, data_dir("sf0.001"))
    assert pw.fact.count() == built.count() > 0
    assert sorted(map(tuple, pw.fact.collect())) == sorted(map(tuple, built.collect()))
    assert pw.dim_date.count() == 1096
