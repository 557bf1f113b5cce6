"""Spelling variants, SimHash groups and hard negatives against brute force, with odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from mercato.llm import spelling
from mercato.llm.hard_negatives import hard_negatives
from mercato.llm.hot_keys import join_lookup
from mercato.llm.simhash import fingerprint, near_rows, simhash_groups
from mercato.llm.spelling import letter_runs, spelling_variants

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(autouse=True, scope="module")
def importable(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(words, min_length=6, min_count=5, factor=5):
    """The expected rows, comparing all words with one another."""
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= min_length).items() if c >= min_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= factor * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, n[w], form[w], root(w), len(near[w]), n.get(form[w])) for w in n}


def made_up_words():
    rng = random.Random(3)
    out = []
    for _ in range(60):
        base = "".join(rng.choices("abcdeéìz", k=rng.randint(6, 9)))
        out += [base] * rng.choice([5, 30, 200])
        for _ in range(6):
            at, kind = rng.randrange(len(base)), rng.randrange(3)
            out += [base[:at] + ("" if kind == 0 else rng.choice("abé")) + base[at + (kind != 1):]] * rng.randint(4, 30)
    # a chain of forms, a tie, a very long word with and without its last letter
    out += ["chains"] * 625 + ["chainss"] * 125 + ["chainsss"] * 25 + ["chainssss"] * 5
    out += ["ztieaaa"] * 50 + ["ztiebbb"] * 50 + ["long" * 30000] * 6 + ["long" * 30000 + "e"] * 40
    return out + ["short"] * 9 + [None, ""]


def test_spelling_variants_match_brute_force(spark, monkeypatch):
    words = made_up_words()
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    expected = variants(words)
    assert any(r[2] for r in expected) and ("chainssss", 5, "chainsss", "chains", 1, 25) in expected
    assert {tuple(r) for r in spelling_variants(df).collect()} == expected
    # branches larger than a block are searched in tiles
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 7)
    rows = [tuple(r) for r in spelling_variants(df).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert spelling_variants(df.limit(0)).count() == 0


def test_letter_runs_lower_only_ascii(spark):
    texts = ["Über CAFÉ, naïve-x1y", None, "", "123 жук", "É" * 10]
    docs = spark.createDataFrame([(i, t, "a") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = sorted((r.doc_id, r.word) for r in letter_runs(docs).collect())
    assert found == sorted((i, m.translate(LOWER)) for i, t in enumerate(texts) for m in re.findall("[A-Za-zÀ-ÿ]+", t or ""))


def simhash(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(max(len(words) - n + 1, 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_brute_force(spark):
    rng = random.Random(4)
    some = ["".join(rng.choices("abcdeÉ ", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [None, "", " \n", "One", "one", "a  B\tc", "a b c d"] + [" ".join(rng.choices(some, k=40000))]
    for _ in range(15):
        base = rng.choices(some, k=rng.choice([30, 200, 400]))
        for edits in (0, 0, 1, 2, 4):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(some)
            texts.append(" ".join(near))
    rows = [(i + 10, t) for i, t in enumerate(texts)] + [(12, texts[2]), (None, "one"), (None, "only one without id")]
    prints = [simhash(t, 4) for _, t in rows]
    component = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 4:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    expected = sorted((str(doc), f"{p:016x}", str(min((r[0] for r, d in zip(rows, component) if d == c and r[0] is not None), default=None)))
                      for (doc, _), p, c in zip(rows, prints, component))
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component int")
    found = [tuple(r) for r in simhash_groups(docs, n=4, radius=4).collect()]
    assert sorted((str(d), f, str(c)) for d, f, c in found) == expected
    assert len({e[2] for e in expected}) < len(set(prints))  # different fingerprints are linked
    assert simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 4])
def test_bit_planes_give_the_same_links_as_counting_bits(radius):
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 700, dtype=np.uint64)
    for i in range(1, 700, 2):  # near an earlier one
        flips = rng.choice(64, rng.integers(0, 7), replace=False)
        prints[i] = prints[rng.integers(0, i)] ^ np.bitwise_or.reduce(np.uint64(1) << flips.astype(np.uint64), initial=np.uint64(0))
    root = near_rows(prints, np.full(700, 700), radius)
    expected = np.arange(700)
    for i in range(700):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= radius):
            old, new = sorted((expected[i], expected[j]), reverse=True)
            expected[expected == old] = new
    assert (root == expected).all()


def test_fingerprint_of_few_words():
    assert fingerprint(b"A b", 4) == fingerprint(b"a\x0bB ", 4) == xxhash.xxh64_intdigest(b"a b", 42)


def test_lookup_join_keeps_every_row_of_hot_and_rare_keys(spark):
    rows = spark.createDataFrame([(1, i) for i in range(3000)] + [(k, 0) for k in range(2, 2000)], "k int, v int")
    lookup = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("k").alias("same"))
    joined = join_lookup(rows, lookup, "k", "n")
    assert joined.columns == ["k", "v", "same"]
    assert sorted(map(tuple, joined.collect())) == sorted((r.k, r.v, r.k) for r in rows.collect())


def test_hard_negatives_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(4, 12))
    rows = [(i, (centres[i % 4] * rng.uniform(0.2, 2) + rng.normal(size=12) * 0.8).tolist(), i % 4 if i % 11 else (i + 1) % 4, 0) for i in range(400)]
    rows += [(400, None, 1, 0), (401, [float("nan")] * 12, 1, 0), (402, [None] + [1.0] * 11, 1, 0), (403, [1.0] * 12, None, 0),
             (404, [1.0, 2.0], 2, 0), (405, [0.0] * 12, 3, 0), (406, [], 3, 0), (500, [-9.0] * 12, 9, 0), rows[7], rows[20],
             (410, rows[20][1], rows[20][2], 0), (411, rows[21][1], rows[21][2], 0)]
    good = {r[0]: (np.pad(np.floor(256 * np.array(r[1], float)), (0, 12 - len(r[1]))).astype(int), r[2]) for r in rows
            if r[1] is not None and None not in r[1] and np.isfinite(r[1]).all() and r[2] is not None}
    expected = []
    for anchor in (a for a in good if a % 20 == 0):
        query, label = good[anchor]
        scores = sorted((-int(v @ query), i, own) for i, (v, own) in good.items() if i != anchor)
        for score, positive, _ in [s for s in scores if s[2] == label][:5]:
            wanted = [s for s in scores if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score][:10]
            expected += [(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(wanted, 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, block int")
    for block_rows, anchor_rows in ((16384, 256), (64, 5)):
        found = hard_negatives(df, F.col("vec_id") % 20 == 0, block_rows=block_rows, anchor_rows=anchor_rows)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert hard_negatives(df.limit(0), F.lit(True)).count() == 0
    with pytest.raises(Exception, match="too long"):
        hard_negatives(spark.createDataFrame([(1, [1e300], 1)], "vec_id long, embedding array<double>, label int"), F.lit(True)).count()
