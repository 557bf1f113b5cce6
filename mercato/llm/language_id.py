"""Language identification by words first, then by ever shorter character n-grams.

A known word scores its log frequency in each language. For an unseen word, the longest
character n-grams that any training word had decide, down to single characters. Words and
n-grams are looked up by hash in sorted arrays, for a whole batch of texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from mercato.llm.words import LETTERS, TextSlice, text_slices

LONGEST = 4  # characters of the n-grams that are tried first
UNKNOWN = "und"


def _grams(texts: TextSlice, sums: np.ndarray, start: np.ndarray, end: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of the given words, and the number of the word each is from."""
    begins = np.append(np.flatnonzero((texts.data & 0xC0) != 0x80), len(texts.data))
    first, last = np.searchsorted(begins, start), np.searchsorted(begins, end)
    many = np.maximum(last - first - n + 1, 0)
    word = np.repeat(np.arange(len(start)), many)
    at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + first[word]
    return texts.hash_ranges(sums, begins[at], begins[at + n]), word


@dataclass
class LanguageModel:
    """Sorted hashes and log frequencies by language: of words at 0, of n-grams at n."""

    languages: list[str]
    hashes: list[np.ndarray]
    scores: list[np.ndarray]

    def _look_up(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.hashes[n]
        if not len(known):
            return np.zeros(len(hashes), int), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return at, known[at] == hashes

    def text_scores(self, texts: TextSlice) -> np.ndarray:
        """Log likelihood of each text in each language."""
        start, end, counts = texts.words(LETTERS)
        sums = texts.prefix_hashes()
        words = np.zeros((len(start), len(self.languages)))
        at, found = self._look_up(0, texts.hash_ranges(sums, start, end))
        words[found] = self.scores[0][at[found]]
        left = np.flatnonzero(~found)
        for n in range(LONGEST, 0, -1):
            if not len(left):
                break
            hashes, word = _grams(texts, sums, start[left], end[left], n)
            at, found = self._look_up(n, hashes)
            at, word = at[found], word[found]
            many = np.bincount(word, minlength=len(left))
            seen = many > 0
            for i in range(len(self.languages)):
                total = np.bincount(word, self.scores[n][at, i], minlength=len(left))
                words[left[seen], i] = total[seen] / many[seen]
            left = left[~seen]
        upto = np.vstack([np.zeros(len(self.languages)), np.cumsum(words, axis=0)])
        return upto[counts[1:]] - upto[counts[:-1]]


def train(docs: DataFrame, sample_rows: int = 20_000, min_count: int = 2) -> LanguageModel:
    """Fit a model to a sample of the labelled texts in `docs` (doc_id, text, lang).

    About `sample_rows` rows are read, spread evenly over the languages and drawn by a hash of
    doc_id, so that the model stays small enough for every task whatever the size of the
    corpus. Rows without text or lang are left out. Words and n-grams seen less than
    `min_count` times are forgotten.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], [np.zeros(0, np.uint64)] * (LONGEST + 1), [np.zeros((0, 0))] * (LONGEST + 1))
    share = F.lit(0.0)
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, sample_rows / len(sizes) / size).otherwise(share)
    drawn = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].to_numpy(zero_copy_only=False)
            for lang in np.unique(langs.astype(str)):
                for texts in text_slices(pc.utf8_lower(batch["text"].filter(pa.array(langs == lang)))):
                    start, end, _ = texts.words(LETTERS)
                    sums = texts.prefix_hashes()
                    for n in range(LONGEST + 1):
                        hashes = _grams(texts, sums, start, end, n)[0] if n else texts.hash_ranges(sums, start, end)
                        found, many = np.unique(hashes, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), n, np.int32)),
                             pa.array(found.view(np.int64)), pa.array(many)], ["lang", "n", "hash", "many"])

    counts = (drawn.select("lang", "text").mapInArrow(count, "lang STRING, n INT, hash BIGINT, many BIGINT")
              .groupBy("n", "hash").pivot("lang", languages).agg(F.sum("many")).na.fill(0))
    table = counts.where(sum(F.col(f"`{c}`") for c in languages) >= min_count).toArrow()
    kind, hashes = table["n"].to_numpy(), table["hash"].to_numpy().view(np.uint64)
    many = np.column_stack([table[2 + i].to_numpy() for i in range(len(languages))]).astype(float)
    model = LanguageModel(languages, [], [])
    for n in range(LONGEST + 1):
        own = np.flatnonzero(kind == n)
        own = own[np.argsort(hashes[own])]
        total = many[own].sum(axis=0)
        model.hashes.append(hashes[own])
        model.scores.append(np.log((many[own] + 0.1) / (total + 0.1 * len(own) + 1)))
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1) to `docs`, judging by the whole text alone.

    The prediction is the language in which the text is likeliest, its score the probability of
    that language among the model's. A text that is NULL or has no letter is `und`, with score
    0; so is every text if the model has no language. Ties go to the first language in
    alphabetical order. Columns with the two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "lang_score")]
    rows = docs.select(*names)
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("lang_score", DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            text = batch["text"]
            letters = pc.fill_null(pc.match_substring_regex(text, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            best, score = np.full(len(text), UNKNOWN, object), np.zeros(len(text))
            for texts in text_slices(pc.utf8_lower(text)) if model.languages else ():
                scores = model.text_scores(texts)
                chances = np.exp(scores - scores.max(axis=1, keepdims=True))
                part = slice(texts.first, texts.first + len(texts))
                best[part] = np.array(model.languages, object)[scores.argmax(axis=1)]
                score[part] = 1 / chances.sum(axis=1)
            best[~letters], score[~letters] = UNKNOWN, 0
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best, pa.string()), pa.array(score)],
                                             [*names, "lang_pred", "lang_score"])

    return rows.mapInArrow(predict, schema)
