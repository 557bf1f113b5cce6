"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored


TOGETHER = 1 << 20  # links that a task joins at a time


def _label(links: pa.Table) -> pa.RecordBatch:
    """Each node of some links with the smallest it reaches by them, as links."""
    nodes, at = np.unique(np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]), return_inverse=True)
    a, b = at[:len(links)], at[len(links):]
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        np.minimum.at(label, a, label[b])
        np.minimum.at(label, b, label[a])
        label = label[label]
    return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[label])], ["a", "b"])


def _join_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= TOGETHER:
            yield _label(pa.Table.from_batches(waiting))
            waiting, rows = [], 0
    if rows:
        yield _label(pa.Table.from_batches(waiting))


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, for every node of `links` (a, b).

    Links are first joined within each partition, so that few rounds are needed. In each round
    every node hands its smallest neighbour to all others: links end up pointing from each node
    to the smallest of its component after about as many rounds as the logarithm of the longest
    path. Nodes are only ever grouped by a partial minimum, so a node with very many links is no
    more work for one task than others.
    """
    def fingerprint(of: DataFrame) -> tuple:
        return tuple(of.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.select("a", "b").mapInArrow(_join_links, "a BIGINT, b BIGINT")
    links = stored(links.where("a != b").distinct(), "links")
    seen = fingerprint(links)
    while True:
        # larger neighbours of a node link to its smallest neighbour ...
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to")), "least-neighbours")
        large = stored(links.select(F.col("b").alias("at"), "a").join(least.withColumnRenamed("a", "at"), "at")
                       .select("a", F.col("to").alias("b")), "large-star")
        # ... then so do its smaller ones, and the node itself
        least = stored(large.groupBy("a").agg(F.min("b").alias("to")), "least-neighbours")
        small = large.join(least, "a").where("b != to").select(F.col("b").alias("a"), F.col("to").alias("b"))
        links = stored(small.unionByName(least.withColumnRenamed("to", "b")).distinct(), "small-star")
        before, seen = seen, fingerprint(links)
        if seen == before:
            found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return found.unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
