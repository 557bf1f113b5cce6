"""Reliable checkpoints in the folder the session names.

A checkpoint cuts a plan's lineage by writing its rows to `spark.checkpoint.dir`, a
folder the whole cluster shares, so lost executors never force a long recomputation
and sampled range bounds cannot change between two reads of the same data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` into the session's checkpoint folder and return the stored rows.

    When the SparkContext has no checkpoint folder yet, the session's
    `spark.checkpoint.dir` setting is applied to it; without either, Spark raises.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)
