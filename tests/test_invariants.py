"""Invariants: results do not depend on partitioning, running totals end at the grand
total, equal-size buckets differ by at most one, cohorts start at 100%."""

from collections import Counter

import pytest

from mercato.plans import jobs
from tests.conftest import data_dir


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("name", ["rfm_segmentation", "surrogate_key_assignment", "cohort_retention"])
def test_results_ignore_partition_count(spark, partitions, name):
    results = []
    for n in (3, 17):
        partitions(n)
        results.append(sorted(tuple(r) for r in getattr(jobs, name)(spark, data_dir("sf0.01")).collect()))
    assert results[0] == results[1]


def test_running_total_ends_at_grand_total(spark):
    rows = jobs.cumulative_monthly_revenue(spark, data_dir("sf0.01")).collect()
    assert rows[-1].cumulative_revenue == sum(r.revenue for r in rows if r.revenue is not None)
    assert abs(sum(r.pct_of_total_revenue for r in rows) - 100.0) < 0.01 * len(rows)


def test_bucket_sizes_differ_by_at_most_one(spark):
    rows = jobs.rfm_segmentation(spark, data_dir("sf0.01")).collect()
    for score in ("recency_score", "frequency_score", "monetary_score"):
        sizes = Counter(getattr(r, score) for r in rows)
        assert set(sizes) == {1, 2, 3, 4}
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert sizes[1] >= sizes[4]


def test_cohorts_start_at_full_retention(spark):
    rows = jobs.cohort_retention(spark, data_dir("sf0.01")).collect()
    starts = [r for r in rows if r.month_offset == 0]
    assert starts and all(r.retention_pct == 100.0 and r.active_customers == r.cohort_customers for r in starts)
    assert all(r.active_customers <= r.cohort_customers for r in rows)
