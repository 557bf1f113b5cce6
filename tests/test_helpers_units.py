"""Unit tests of small helpers: concurrent submission and the commit log."""

import threading

import pytest
from pyspark.sql import functions as F

from mercato.functions.concurrency import run_all
from mercato.functions.skew import join_spread
from mercato.plans.store import StoreError, VersionedTable, write_text_once


def test_run_all_returns_every_result():
    assert run_all({str(i): (lambda i=i: i * i) for i in range(5)}, max_parallel=2) == {
        "0": 0, "1": 1, "2": 4, "3": 9, "4": 16}


def test_run_all_waits_for_all_then_raises_the_failure():
    finished = []
    gate = threading.Event()

    def slow():
        gate.wait(5)
        finished.append("slow")
        return 1

    def broken():
        gate.set()
        raise ValueError("boom")

    with pytest.raises(ValueError, match="boom"):
        run_all({"slow": slow, "broken": broken})
    assert finished == ["slow"]


def test_commit_slots_are_taken_once(spark, scratch):
    path = f"{scratch}/slot.json"
    write_text_once(spark, path, "{}")
    with pytest.raises(StoreError):
        write_text_once(spark, path, "{}")


def test_versions_number_up_and_keep_history(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    assert table.latest() is None
    table.write_version(spark.createDataFrame([(1,)], "x int"), meta={"note": "first"})
    table.write_version(spark.createDataFrame([(2,)], "x int"), meta={"note": "second"})
    assert table.commits() == [1, 2]
    assert table.latest()["meta"]["note"] == "second"


def test_rows_of_a_hot_key_are_spread(spark):
    rows = spark.createDataFrame([("hot", f"o{i}") for i in range(3000)] + [(f"k{i}", "o") for i in range(2000)] + [("none", "o"), (None, "o")],
                                 "k string, o string")
    lookup = spark.createDataFrame([("hot", 1), *((f"k{i}", i) for i in range(2000))], "k string, v long")
    counts = rows.groupBy("k").agg(F.count("*").alias("n"))
    joined = join_spread(rows, lookup, "k", "v", counts, F.col("o"))
    assert joined.columns == ["k", "o", "v"]
    value = {r.k: r.v for r in lookup.collect()}
    assert sorted(map(str, map(tuple, joined.collect()))) == sorted(str((r.k, r.o, value.get(r.k))) for r in rows.collect())
