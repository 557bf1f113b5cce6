"""Spelling variants: words one edit apart, grouped under their most frequent form.

Every word has a vector of how many of its letters fall into each letter group. The vectors
form a trie, one group a level. One edit adds a letter, takes one away or does both, so a
depth-first search may go once to a count one higher (surplus) and once to a count one lower
(deficit). The words at the leaves that it reaches are verified letter by letter.

The first levels of the trie deal the words over tasks: each word is a member of its own
branch and is looked up in all branches within the budget.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored

GROUPS = 16  # a letter's group is its code point modulo this
#: The groups by level, those of frequent letters first: e a s t i r n o l m p g h v z k.
LEVELS = (5, 1, 3, 4, 9, 2, 14, 15, 12, 13, 0, 7, 8, 6, 10, 11)
BRANCH_LEVELS = 4  # levels that deal words over tasks
BLOCK_WORDS = 1 << 15  # members, and words looked up, of a branch in one task
_DIGIT = 15  # bits for the count of one level in a branch's number
_TOGETHER = 1 << 16  # states of the search, and letters compared, at a time

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """doc_id and word for every run of the letters A-Z, a-z and U+00C0 to U+00FF in `docs` (doc_id, text).

    Only A-Z are lower-cased. NULL and empty texts give no row.
    """
    runs = F.regexp_extract_all(F.translate("text", _UPPER, _LOWER), F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


class WordTable:
    """Words as code points, each one higher than the letter's so that 0 ends a word."""

    def __init__(self, words: pa.Array):
        self.lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        text = "".join(words.to_pylist()).encode("utf-32-le", "surrogatepass")
        self.codes = np.append(np.frombuffer(text, np.uint32) + 1, np.zeros(1, np.uint32))

    def vectors(self) -> np.ndarray:
        """Letters of each word in the group of each level."""
        rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        counts = np.bincount(rows * GROUPS + (self.codes[:-1] - 1) % GROUPS, minlength=len(self.lengths) * GROUPS)
        return counts.reshape(-1, GROUPS)[:, LEVELS]

    def padded(self, rows: np.ndarray, width: int) -> np.ndarray:
        at = np.arange(width)
        return np.where(at < self.lengths[rows, None],
                        self.codes[np.minimum(self.begins[rows, None] + at, len(self.codes) - 1)], 0)

    def one_edit(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words `a` and `b` differ by exactly one inserted, deleted or replaced letter."""
        near = np.zeros(len(a), bool)
        swap = self.lengths[a] > self.lengths[b]
        a, b = np.where(swap, b, a), np.where(swap, a, b)
        rows = np.flatnonzero(self.lengths[b] - self.lengths[a] <= 1)
        rows = rows[np.argsort(self.lengths[b[rows]], kind="stable")]
        while len(rows):
            width = self.lengths[b[rows]] + 1
            part = max(1, int(np.searchsorted(width * np.arange(1, len(rows) + 1), _TOGETHER * 16)))
            now, rows, width = rows[:part], rows[part:], int(width[:part].max())
            short, long = self.padded(a[now], width), self.padded(b[now], width)
            differ = short != long
            first = differ.argmax(axis=1)
            # past the inserted letter, the longer word goes on as the shorter one does
            rest = (short[:, :-1] != long[:, 1:]) & (np.arange(width - 1) >= first[:, None])
            near[now] = np.where(self.lengths[a[now]] == self.lengths[b[now]], differ.sum(axis=1) == 1, ~rest.any(axis=1))
        return near


class CountTrie:
    """A trie over count vectors; the nodes of a level are numbered in order."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.lexsort(vectors.T[::-1])
        sorted_vectors = vectors[self.order]
        self.base = int(vectors.max(initial=0)) + 3
        self.keys = []
        node, new = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), bool)
        new[:1] = True
        for count in sorted_vectors.T:
            new[1:] |= count[1:] != count[:-1]
            self.starts = np.flatnonzero(new)
            self.keys.append(node[self.starts] * self.base + count[self.starts] + 1)
            node = np.cumsum(new) - 1
        self.ends = np.append(self.starts[1:], len(vectors))

    def search(self, vectors: np.ndarray):
        """Pairs of a vector's number and a member's that one surplus and one deficit can part."""
        every = np.arange(len(vectors))
        stack = [(0, every[i:i + _TOGETHER], np.zeros(len(every[i:i + _TOGETHER]), np.int64),
                  np.zeros(len(every[i:i + _TOGETHER]), np.int64)) for i in range(0, len(every), _TOGETHER)]
        while stack:
            level, of, node, spent = stack.pop()
            if level == len(self.keys):
                many = self.ends[node] - self.starts[node]
                within = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
                yield np.repeat(of, many), self.order[np.repeat(self.starts[node], many) + within]
                continue
            keys = self.keys[level]
            for change, cost in ((0, 0), (1, 1), (-1, 2)):
                may = np.flatnonzero(spent & cost == 0) if cost else slice(None)
                key = node[may] * self.base + vectors[of[may], level] + change + 1
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                found = keys[at] == key
                if found.any():
                    stack.append((level + 1, of[may][found], at[found], spent[may][found] | cost))


def near_words(tile: pa.Table) -> pa.Table:
    """The near words of a tile (word, n, member, own): word, near and near_n, each pair both ways.

    Pairs within a branch are met from both sides, so those of `own` words are given one way.
    """
    tile = tile.combine_chunks()
    words = WordTable(tile["word"].combine_chunks() if isinstance(tile["word"], pa.ChunkedArray) else tile["word"])
    vectors = words.vectors()
    is_member = tile["member"].to_numpy().astype(bool)
    own = tile["own"].to_numpy().astype(bool)
    members, wanted = np.flatnonzero(is_member), np.flatnonzero(~is_member)
    found = [np.zeros((2, 0), np.int64)]
    if len(members) and len(wanted):
        for a, b in CountTrie(vectors[members]).search(np.minimum(vectors[wanted], vectors[members].max() + 2)):
            a, b = wanted[a], members[b]
            near = words.one_edit(a, b)
            found.append(np.array([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    back = ~own[a]
    a, b = np.append(a, b[back]), np.append(b, a[back])
    return pa.table({"word": tile["word"].take(pa.array(a)), "near": tile["word"].take(pa.array(b)),
                     "near_n": tile["n"].take(pa.array(b))})


def _branches(batches):
    for batch in batches:
        counts = np.minimum(WordTable(batch["word"]).vectors()[:, :BRANCH_LEVELS], (1 << _DIGIT - 1) - 2)
        branch = counts @ (1 << _DIGIT * np.arange(BRANCH_LEVELS)[::-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(branch)], [*batch.schema.names, "branch"])


def _steps() -> list[int]:
    """From a branch to those within the budget, of each two opposite steps the positive one."""
    changes = [c for c in product((-1, 0, 1), repeat=BRANCH_LEVELS) if c.count(1) <= 1 and c.count(-1) <= 1]
    numbers = [sum(c << _DIGIT * i for i, c in enumerate(reversed(change))) for change in changes]
    return sorted(n for n in numbers if n >= 0)


def _near_pairs(counts: DataFrame) -> DataFrame:
    """word, near and near_n for all pairs of words in `counts` (word, n) that one edit parts."""
    dealt = stored(counts.mapInArrow(_branches, "word STRING, n BIGINT, branch BIGINT"), "word-branches")
    steps = F.explode(F.array(*[F.lit(s).cast("long") for s in _steps()])).alias("step")
    sizes = stored(dealt.groupBy("branch").agg(F.count("*").alias("members")), "branch-sizes")
    visits = sizes.select("branch", "members", steps).groupBy((F.col("branch") + F.col("step")).alias("branch")).agg(
        F.sum("members").alias("visits"))
    blocks = stored(sizes.join(visits, "branch").select(
        "branch", F.ceil(F.col("members") / BLOCK_WORDS).cast("int").alias("member_blocks"),
        F.ceil(F.col("visits") / BLOCK_WORDS).cast("int").alias("visit_blocks")), "branch-blocks")

    def block(of: str):
        return F.pmod(F.xxhash64("word"), F.col(of)).cast("int")

    def every(of: str):
        return F.explode(F.sequence(F.lit(0), F.col(of) - 1))

    members = dealt.join(blocks, "branch").select(
        "word", "n", "branch", F.lit(True).alias("member"), F.lit(False).alias("own"),
        block("member_blocks").alias("a"), every("visit_blocks").alias("b"))
    visitors = dealt.select("word", "n", "branch", steps).select(
        "word", "n", (F.col("branch") + F.col("step")).alias("branch"), (F.col("step") == 0).alias("own")).join(blocks, "branch").select(
        "word", "n", "branch", F.lit(False).alias("member"), "own", every("member_blocks").alias("a"), block("visit_blocks").alias("b"))
    return members.unionByName(visitors).groupBy("branch", "a", "b").applyInArrow(near_words, "word STRING, near STRING, near_n BIGINT")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form in a chain, for the words that have a form.

    Each pass doubles how far a word has followed its chain. Forms grow more frequent by a
    factor, so chains are short and have no circles.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(ahead, "root", "left").select("word", "root", "further"), "roots")
        roots = moved.select("word", F.coalesce("further", "root").alias("root"))
        if not moved.where("further IS NOT NULL").limit(1).count():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """Group the words of `words` (one row for each time a `word` occurs) by their usual spelling.

    Words of at least `min_length` characters that occur at least `min_count` times take part. Two
    are near if exactly one character inserted, deleted or replaced makes one the other. A
    word's form is its most frequent near word (ties: the first in code-point order), if that is
    at least `factor` times as frequent; its root is the last of the chain of forms.

    Returns word, n (times it occurs), form (or NULL), root (the word itself if it has no form),
    n_near (its near words) and form_n (the form's n, or NULL). NULL words are left out, other
    columns are ignored, and an empty table gives an empty one.
    """
    counts = stored(words.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
                    .where(F.col("n") >= min_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")
    near = _near_pairs(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = -F.col("best.n") >= factor * F.col("n")
    forms = stored(counts.join(near, "word", "left").select(
        "word", "n", F.when(is_form, F.col("best.near")).alias("form"), F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n")), "word-forms")
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select(
        "word", "n", "form", F.coalesce("root", "word").alias("root"), "n_near", "form_n")
