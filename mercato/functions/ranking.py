"""Exact global ranks and equal-size buckets without a single-partition window.

`row_number()` or `ntile()` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the full (unique) sort key, sorted
inside each partition and materialised with a reliable checkpoint, so the range
bounds cannot change between the two passes below. The per-partition row counts
(one small row per partition) give each partition its starting offset, and a row's
rank is that offset plus its position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.checkpoints import reliable_checkpoint

_PID = "__rank_pid"
_POS = "__rank_pos"


def _partitions_for(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    conf = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return max(1, int(conf))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                      num_partitions: int | None = None, total_name: str | None = None) -> DataFrame:
    """Add `name`, numbering rows 1..n along `order`, which must be a total order;
    with `total_name`, also add n itself.

    The result reads checkpointed data, so callers may use it repeatedly. The
    per-partition counts and their running sums (one row per partition, so bounded
    by the partition count) are attached by a broadcast join; nothing is collected.
    """
    n_parts = _partitions_for(df, num_partitions)
    ranked = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn(_PID, F.spark_partition_id())
              # monotonically_increasing_id() = (partition << 33) + position in partition
              .withColumn(_POS, F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    stored = reliable_checkpoint(ranked)
    counts = stored.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).cast("long").alias("__off"))
    numbered = (stored.join(F.broadcast(offsets), _PID)
                .withColumn(name, F.col("__off") + F.col(_POS) + 1))
    if total_name:
        total = counts.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias(total_name))
        numbered = numbered.crossJoin(F.broadcast(total))
    return numbered.drop(_PID, _POS, "__off")


def bucket_of_rank(rank: Column, total: Column, buckets: int) -> Column:
    """Equal-size bucket of a 1-based rank: the first n mod k buckets take one extra row.

    With b = n div k, e = n mod k and c = e * (b + 1), rank r falls in bucket
    (r - 1) div (b + 1) + 1 when r <= c, else e + (r - 1 - c) div b + 1.
    This matches SQL NTILE(k) over the same order.
    """
    k = F.lit(buckets).cast("long")
    b = F.call_function("div", total, k)
    e = total % k
    c = e * (b + 1)
    first = F.call_function("div", rank - 1, b + 1) + 1
    rest = e + F.call_function("div", rank - 1 - c, F.when(b > 0, b)) + 1
    return F.when(rank <= c, first).otherwise(rest).cast("int")


def global_ntile(df: DataFrame, order: Sequence[Column], buckets: int, name: str,
                 num_partitions: int | None = None) -> DataFrame:
    """Add `name`: the NTILE(`buckets`) of each row along the total order `order`."""
    ranked = global_row_number(df, order, "__rank", num_partitions, total_name="__total")
    return (ranked.withColumn(name, bucket_of_rank(F.col("__rank"), F.col("__total"), buckets))
            .drop("__rank", "__total"))
