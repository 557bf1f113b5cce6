"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate that brings its expected size to its target. A document's
number of copies is the inverse Poisson distribution with that mean at a number in [0, 1)
hashed from the seed and the document, so it needs no state, is the same on every attempt, and
no document depends on another. The copies are then shuffled over the whole output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored

MAX_MEAN = 64.0  # a larger mean is a sum of Poisson numbers, as exp(-mean) would underflow


def uniform(*of: Column) -> Column:
    """A number in [0, 1) hashed from its arguments."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11) * F.lit(2.0 ** -53)


def poisson_steps(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ..., as far as doubles tell the values from 1."""
    first = F.exp(-mean)
    start = F.struct(F.array(first).alias("steps"), first.alias("p"), first.alias("total"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        total = state["total"] + p
        return F.struct(F.concat(state["steps"], F.array(total)).alias("steps"), p.alias("p"), total.alias("total"))

    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    return F.aggregate(F.sequence(F.lit(1), last).cast("array<double>"), start, add, lambda s: s["steps"])


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, exponent: float = 0.5,
                 total: float | None = None) -> DataFrame:
    """One row per source: source, n_docs, size (characters), weight (share of the mix), rate.

    `weights` gives each source's weight; one that it does not name gets 0. Without it, a
    source's weight is its size to the power `exponent`, so small sources count for more than
    their size. `total` is the expected size of the mix in characters, the input's by default.
    """
    size = F.char_length(F.coalesce("text", F.lit(""))) + 1  # an empty text can be repeated, too
    sizes = stored(docs.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum(size).alias("size")), "source-sizes")
    if weights is None:
        raw = F.pow(F.col("size").cast("double"), F.lit(exponent))
    else:
        raw = F.lit(0.0)
        for name, weight in weights.items():
            raw = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(weight))).otherwise(raw)
    sums = sizes.agg(F.sum(raw).alias("raw"), F.sum("size").alias("size")).first()
    share = raw / F.lit(sums["raw"] or 1.0)
    return sizes.select("source", "n_docs", "size", share.alias("weight"),
                        (share * F.lit(float(total or sums["size"] or 0)) / F.col("size")).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat every document by its source's rate (source, rate) and shuffle the copies.

    Returns the columns of `docs` and copy (from 1), which replaces a column of that name. A
    document may come out several times or not at all. NULL is a source like any other; a
    document whose source has no rate does not come out. Rows equal in doc_id and text get
    the same number of copies.
    """
    names = [c for c in docs.columns if c != "copy"]
    parts = F.ceil(F.col("rate") / MAX_MEAN).cast("int")
    steps = stored(rates.where("rate > 0").select(
        F.struct("source").alias("of"), parts.alias("parts"), poisson_steps(F.col("rate") / parts).alias("steps")),
        "source-steps")
    number = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")), F.lit(0),
        lambda n, i: n + F.size(F.filter("steps", lambda p: p <= uniform(F.lit(seed), i, F.col("id"), F.col("text_hash")))))
    rows = docs.select(F.struct(*names).alias("row"), F.struct("source").alias("of"),
                       F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    place = F.xxhash64(F.lit(seed), F.lit("place"), "id", "text_hash", "copy")
    copies = (rows.join(steps, "of").withColumn("copies", number).where("copies > 0")
              .select("row", "id", "text_hash", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    return (copies.select("row", "copy", place.alias("place")).repartition("place").sortWithinPartitions("place")
            .select("row.*", "copy"))
