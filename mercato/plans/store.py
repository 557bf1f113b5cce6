"""Published tables with atomic version switches.

A published table is a folder holding immutable data folders and a commit log:

    <root>/data/<write id>/...      Parquet files, never modified after writing
    <root>/_log/<seq>.json          one file per commit, renamed into place whole

A commit lists the data paths that make up the table at that version, plus
free-form metadata (row counts, applied batch ids). Readers resolve the newest
commit once and read exactly its paths, so a reader sees a complete old or a
complete new version, never a mix, and older versions stay readable for readers
that started before a switch. Several tables published together are one commit of
a table group whose metadata names each table's folder (see
`mercato.plans.publish.rebuild_warehouse`).

Files go through the Hadoop FileSystem of the session, so the same code works on
local disk, HDFS or an object store.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class StoreError(RuntimeError):
    """A stored table cannot be read, written or committed as asked."""


#: Folders that this process has named; only they, and what is in them, are ever deleted.
_named_here: set[str] = set()


def named_here(path: str) -> bool:
    """Whether this process made `path` or a folder above it."""
    return any(path == p or path.startswith(f"{p}/") for p in _named_here)


def file_system(spark: SparkSession, path: str):
    """The session's Hadoop FileSystem for `path`, and the path as a Hadoop Path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the entries in a folder (empty when it does not exist)."""
    fs, p = file_system(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Create `path` holding `text`; fail if it already exists.

    The text is written under another name and then renamed, so `path` is there with all of
    its text or not at all, also when the writer dies.
    """
    folder, _, name = path.rpartition("/")
    fs, draft = file_system(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    _, final = file_system(spark, path)
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), sc._jsc.hadoopConfiguration())
    no_overwrite = sc._gateway.new_array(getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(final), no_overwrite)
    except Exception as e:  # the file exists: another commit took this slot
        fs.delete(draft, False)
        raise StoreError(f"commit slot taken: {path}") from e


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that this process has made; refuse any other."""
    if not named_here(path):
        raise StoreError(f"{path} was not made by this run and is not deleted")
    fs, p = file_system(spark, path)
    fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    """The UTF-8 text of a small file."""
    fs, p = file_system(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def work_root(spark: SparkSession) -> str:
    """The shared folder the session names for checkpoints; job output goes below it."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise StoreError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder for one run of a job."""
    path = f"{work_root(spark)}/mercato/{label}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
    _named_here.add(path)
    return path


def folder_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files in a folder."""
    fs, p = file_system(spark, path)
    return int(fs.getContentSummary(p).getLength())


def newest_rows(runs: Sequence[DataFrame], key: Sequence[str]) -> DataFrame:
    """Each key's row of the last run that holds it; keys are unique within a run, and NULLs are equal."""
    if len(runs) == 1:
        return runs[0]
    numbered = [run.select(*key, F.struct("*").alias("__row"), F.lit(i).alias("__run")) for i, run in enumerate(runs)]
    return reduce(DataFrame.unionAll, numbered).groupBy(*key).agg(F.max_by("__row", "__run").alias("__row")).select("__row.*")


def replace_rows(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """`old` with the rows of `new`, which replace rows of the same key; NULL key parts are equal.

    Spark broadcasts the new keys while they are few, so that the old rows stay in place.
    """
    return matching_rows(old, new, key, "left_anti").unionByName(new)


def matching_rows(rows: DataFrame, others: DataFrame, key: Sequence[str], how: str) -> DataFrame:
    """The `rows` whose key is ("left_semi") or is not ("left_anti") in `others`; NULL key parts are equal."""
    keys = others.select(*[F.col(k).alias(f"__k_{k}") for k in key])
    return rows.join(keys, [F.col(k).eqNullSafe(F.col(f"__k_{k}")) for k in key], how)


class VersionedTable:
    """One published table: immutable data folders plus an append-only commit log.

    A version whose metadata names `runs` (folders of rows that replace earlier ones by `key`) is
    read with these replacements made.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_dir(self) -> str:
        return f"{self.root}/_log"

    def new_data_path(self, folder: str = "data") -> str:
        path = f"{self.root}/{folder}/{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:12]}"
        _named_here.add(path)
        return path

    def commits(self) -> list[int]:
        return sorted(int(n.split(".")[0]) for n in list_names(self.spark, self.log_dir)
                      if n.endswith(".json") and n[0] != ".")

    def version(self, seq: int) -> dict:
        return json.loads(read_text(self.spark, f"{self.log_dir}/{seq:010d}.json"))

    def latest(self) -> dict | None:
        seqs = self.commits()
        return self.version(seqs[-1]) if seqs else None

    def commit(self, paths: Sequence[str], meta: dict | None = None, expected_seq: int | None = None,
               published_at: float | None = None) -> int:
        """Publish `paths` as the new version. With `expected_seq`, fail if another
        commit happened since that version was read (optimistic concurrency).
        `published_at` (seconds since 1970) defaults to now."""
        seqs = self.commits()
        current = seqs[-1] if seqs else 0
        if expected_seq is not None and current != expected_seq:
            raise StoreError(f"{self.root}: version moved from {expected_seq} to {current}")
        seq = current + 1
        body = {"seq": seq, "paths": list(paths), "meta": meta or {},
                "time": time.time() if published_at is None else published_at}
        write_text_once(self.spark, f"{self.log_dir}/{seq:010d}.json", json.dumps(body))
        return seq

    def read(self, version: dict | None = None) -> DataFrame:
        """The rows of the newest (or the given) version."""
        v = version or self.latest()
        if v is None:
            raise StoreError(f"{self.root}: nothing published yet")
        paths = v["paths"]
        schema_json = v["meta"].get("schema")
        reader = self.spark.read
        if schema_json:
            from pyspark.sql.types import StructType
            reader = reader.schema(StructType.fromJson(json.loads(schema_json)))
        if not paths:
            if not schema_json:
                raise StoreError(f"{self.root}: empty version without a schema")
            return self.spark.createDataFrame([], StructType.fromJson(json.loads(schema_json)))
        runs = v["meta"].get("runs")
        if not runs:
            return reader.parquet(*paths)
        key = v["meta"]["key"]
        changes = newest_rows([reader.parquet(run) for run in runs], key)
        return replace_rows(reader.parquet(*[p for p in paths if p not in runs]), changes, key)

    def write_version(self, df: DataFrame, meta: dict | None = None, writer=None,
                      expected_seq: int | None = None, extra_paths: Sequence[str] = ()) -> dict:
        """Write `df` to a new data folder and publish it (plus `extra_paths`)."""
        path = self.new_data_path()
        w = writer(df.write) if writer else df.write
        w.mode("error").parquet(path)
        m = dict(meta or {})
        m.setdefault("schema", df.schema.json())
        seq = self.commit([*extra_paths, path], m, expected_seq)
        return {"seq": seq, "paths": [*extra_paths, path], "meta": m}


def read_group_table(spark: SparkSession, root: str, name: str, version: dict | None = None) -> DataFrame:
    """One table of a group version published by a single commit."""
    v = version or VersionedTable(spark, root).latest()
    if v is None:
        raise StoreError(f"{root}: nothing published yet")
    entry = v["meta"]["tables"][name]
    from pyspark.sql.types import StructType
    return spark.read.schema(StructType.fromJson(json.loads(entry["schema"]))).parquet(entry["path"])

