"""Export of whole orders as JSON, for applications outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Keeps microseconds, and no zone that could shift them.
TIMESTAMPS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_json(records: DataFrame, path: str) -> DataFrame:
    """Write one JSON object per record and line to the new folder `path`, and return them read back.

    Every field is written, also if it is NULL. Reading fails on a damaged line instead of
    giving NULLs.
    """
    form = {"timestampNTZFormat": TIMESTAMPS, "lineSep": "\n"}
    records.write.options(**form).option("ignoreNullFields", False).json(path)
    return records.sparkSession.read.options(**form).option("mode", "FAILFAST").schema(records.schema).json(path)
