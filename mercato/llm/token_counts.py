"""Token counts of texts through a persistent cache keyed by content and tokenizer digests."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.stored import BucketedTable, stored
from mercato.llm.tokens import load_tokenizer, tokenizer_version


def _digest():
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))


class TokenCountCache:
    """Counts of every text ever encoded, in a table below `root`, bucketed by digest."""

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.table = BucketedTable(spark, root, "digest BINARY, version STRING, n_tokens BIGINT", ("digest",), buckets)

    def count(self, docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
        """Token counts of `docs` (doc_id, text): one row per row, repeated rows included.

        Returns doc_id, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit). A NULL
        text counts as empty, with no tokens. Only texts that the cache lacks are encoded, each
        once, whole; their counts are appended. `tokenizer` is a file that every executor reads.
        Other columns are ignored.
        """
        version = tokenizer_version(tokenizer)
        cached = self.table.read().where(F.col("version") == version).select("digest", "n_tokens")
        keyed = stored(docs.select(
            "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
            _digest().alias("digest")), "text-digests")
        # one document stands for each text; coalesce() lets a NULL doc_id stand for one, too
        ids = F.coalesce(F.col("doc_id"), F.lit(-1)).alias("holder")
        digests = keyed.select("digest", ids).groupBy("digest").agg(F.min("holder").alias("holder"))
        misses = digests.join(cached.hint("merge"), "digest", "left_anti")

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            encoder = load_tokenizer(tokenizer)
            for batch in batches:
                counts = [len(encoder.encode(t.as_py() or "")) for t in batch["text"]]
                yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(counts, pa.int64())], ["digest", "n_tokens"])

        texts = docs.select("text", ids, _digest().alias("digest")).join(misses, ["holder", "digest"], "left_semi")
        counted = stored(texts.select("digest", "text").mapInArrow(encode, "digest BINARY, n_tokens BIGINT"), "counted")
        self.table.append(counted.dropDuplicates(["digest"]).withColumn("version", F.lit(version)))
        cached = self.table.read().where(F.col("version") == version).select("digest", "n_tokens")
        counts = stored(digests.join(cached.hint("merge"), "digest").select("digest", "n_tokens"), "token-counts")
        return keyed.join(counts, "digest").select(
            "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
