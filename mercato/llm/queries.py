"""The corpus operators applied to whole tables: (spark, folder of tables) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import class_lm, language_id
from mercato.llm.exact_dedup import DigestIndex
from mercato.llm.line_dedup import LineRuns, drop_repeated_lines
from mercato.llm.mixing import mix_sources, source_rates
from mercato.llm.ngram_join import similar_documents
from mercato.llm.packing import pack_documents
from mercato.llm.simhash import simhash_groups
from mercato.llm.token_counts import TokenCountCache
from mercato.llm.vector_search import top_k
from mercato.llm.warc import read_archives, write_archives
from mercato.plans.store import new_work_dir
from mercato.sources.raw import table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays, and whether it is that copy."""
    index = DigestIndex(spark, new_work_dir(spark, "digest-index"))
    return index.add(_table(spark, base_dir, "documents"), "documents")


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many lines other documents held before it, and what is left."""
    runs = LineRuns(spark, new_work_dir(spark, "line-runs"), fanout=3)
    left = drop_repeated_lines(_table(spark, base_dir, "documents"), runs, batches=4)
    return left.select("doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A training mix in which every source weighs by the square root of its size."""
    docs = _table(spark, base_dir, "documents")
    return mix_sources(docs, source_rates(docs))


def token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    cache = TokenCountCache(spark, new_work_dir(spark, "token-counts"))
    return cache.count(_table(spark, base_dir, "documents"), tokenizer_file(), limit=1024)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's tokens, cut and packed into sequences of 1024."""
    return pack_documents(_table(spark, base_dir, "documents"), tokenizer_file(), capacity=1024, end_id=2)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return top_k(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: one row per record."""
    path = new_work_dir(spark, "warc")
    write_archives(_table(spark, base_dir, "pages"), path, date="2024-01-01T00:00:00Z")
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, by a model that has seen two thirds of the labels."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language_id.train(docs.where(~held_out))
    return language_id.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is to a class-based model trained on six sevenths of them."""
    docs = _table(spark, base_dir, "documents")
    return class_lm.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents of which 85 % of the four-word shingles agree."""
    groups = similar_documents(_table(spark, base_dir, "documents"), n=4, threshold=0.85)
    return groups.select("doc_id", "n_shingles", "component_id")


def documents_by_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose 64-bit fingerprints differ in at most four bits."""
    return simhash_groups(_table(spark, base_dir, "documents"), n=4, radius=4)
