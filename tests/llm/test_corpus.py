"""The corpus operators against brute force, on small made-up texts with odd rows."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from mercato.llm import class_lm, language_id, packing_plan
from mercato.llm.components import components
from mercato.llm.exact_dedup import DigestIndex
from mercato.llm.line_dedup import LineRuns, drop_repeated_lines
from mercato.llm.mixing import mix_sources, source_rates
from mercato.llm.ngram_join import Bands, _deal_keys, _may_repeat, _repeated_keys, part_keys, similar_documents
from mercato.llm.packing import cut_documents, pack_documents
from mercato.llm.partners import mark_partners
from mercato.llm.queries import tokenizer_file
from mercato.llm.token_counts import TokenCountCache
from mercato.llm.tokens import load_tokenizer
from mercato.llm.vector_search import top_k
from mercato.llm.warc import read_archives, write_archives

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(autouse=True, scope="module")
def importable(spark):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    spark.sparkContext.environment.setdefault("PYTHONPATH", root)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


def texts():
    rng = random.Random(5)
    some = ["".join(rng.choices("abcdeé", k=rng.randint(2, 6))) for _ in range(400)]
    out = [None, "", " \n\t", "One", "one", "A b", "x\x00y z w q", "line that repeats\nown line number one",
           "\tLINE that repeats \nshort\nshort\nown line number two", "line that repeats\nline that repeats"]
    for _ in range(12):
        base = rng.choices(some, k=rng.choice([6, 30, 200]))
        out.append(" ".join(base))
        for edits in (0, 1, 2, 8):
            near = list(base)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(some)
            out.append(" ".join(near))
    return [*out, " ".join(rng.choices(some, k=15000))]


def documents(spark, rows=None):
    """Texts with a repeated row, a NULL id and columns whose names operators use themselves."""
    rows = rows if rows is not None else [(i * 3, t, "en", f"s{i % 3}", 1) for i, t in enumerate(texts())]
    rows = [*rows, rows[-2], (None, "no id here", None, None, None)] if rows else rows
    return spark.createDataFrame(rows, DOCS).repartition(3).withColumn("row", F.lit(1)).withColumn("digest", F.lit("x"))


def ids_of(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_exact_duplicates_within_and_across_batches(spark, scratch):
    docs = documents(spark)
    index = DigestIndex(spark, f"{scratch}/digests")
    found = index.add(docs, "first").collect()
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    assert len(found) == docs.count()
    assert sum(r.kept for r in found) == len(groups)
    text = {hashlib.sha256(t.encode()).hexdigest(): t for t in groups}
    for r in found:
        own = groups[text[r.text_sha256]]
        assert r.group_size == len(own) and r.keep_id == max((i for i in own if i is not None), default=None)
    again = DigestIndex(spark, f"{scratch}/digests").add(docs, "first").collect()
    assert sorted(map(str, again)) == sorted(map(str, found))
    later = index.add(spark.createDataFrame([(10_000, "One"), (10_001, "new")], "doc_id long, text string"), "second")
    assert {(r.doc_id, r.kept) for r in later.collect()} == {(10_000, False), (10_001, True)}
    assert index.add(docs.where("false"), "none").count() == 0


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_stay_with_the_first_document(spark, scratch, batches):
    docs = documents(spark).withColumn("n_lines", F.lit("taken"))
    runs = LineRuns(spark, f"{scratch}/runs-{batches}", fanout=2)
    out = drop_repeated_lines(docs, runs, batches=batches)
    first = {}
    source = ids_of(docs)

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    order = [i for i in sorted(source, key=lambda i: math.inf if i is None else i)]
    for i in order:
        for line in (source[i] or "").split("\n"):
            first.setdefault(key(line), i)
    for r in out.collect():
        lines = (source[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == r.doc_id]
        assert (r.text or "") == "\n".join(kept) and (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
    assert batches == 1 or {r["level"] for r in runs.runs()} - {0}
    later = spark.createDataFrame([(1, "line that repeats\nfresh line of text")], "doc_id long, text string")
    assert drop_repeated_lines(later, runs).first().text == "fresh line of text"


def test_mix_follows_the_rates(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"),
                                    F.when(F.col("id") < 4000, "big").when(F.col("id") < 5900, "small").alias("source"))
    rates = source_rates(docs, {"big": 1, "small": 3, None: 1})
    rate = {r.source: r.rate for r in rates.collect()}
    assert rate["small"] == pytest.approx(0.6 * 6000 / 1900) and rate[None] == pytest.approx(12)
    mixed = mix_sources(docs, rates)
    counts = Counter(r.source for r in mixed.collect())
    for source, expected in (("big", 1200), ("small", 3600), (None, 1200)):
        assert abs(counts[source] - expected) < 5 * math.sqrt(expected)
    copies = Counter(Counter(r.doc_id for r in mixed.where("source = 'big'").collect()).values())
    assert copies[1] == pytest.approx(4000 * 0.3 * math.exp(-0.3), rel=0.15)
    assert sorted(mix_sources(docs, rates).collect(), key=str) == sorted(mixed.collect(), key=str)
    large = mix_sources(docs.where("doc_id < 50"), rates.withColumn("rate", F.lit(500.0))).count()
    assert abs(large - 25000) < 5 * math.sqrt(25000)
    assert mix_sources(docs.where("false"), source_rates(docs.where("false"))).count() == 0


def test_tokenizer_matches_its_library():
    from tokenizers import Tokenizer
    library, ours = Tokenizer.from_file(tokenizer_file()), load_tokenizer(tokenizer_file())
    rng = random.Random(1)
    parts = [" ", "  ", "\n", "a", "B", "'s", "é", "1", "!", "\t", "<|endoftext|>", "日", "​", " "]
    for text in ["", *("".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000))]:
        assert ours.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("blank", [" ", "\n", "\u00a0"])
def test_tokenizer_takes_long_runs_of_white_space(blank):
    from tokenizers import Tokenizer
    text = "a word" + blank * 1_000_000 + "and one more"
    ids = Tokenizer.from_file(tokenizer_file()).encode(text, add_special_tokens=False).ids
    assert load_tokenizer(tokenizer_file()).encode(text).tolist() == ids


def test_token_counts_are_cached(spark, scratch):
    docs = documents(spark)
    cache = TokenCountCache(spark, f"{scratch}/counts")
    found = cache.count(docs, tokenizer_file(), limit=50).collect()
    encoder, source = load_tokenizer(tokenizer_file()), ids_of(docs)
    assert len(found) == docs.count()
    for r in found:
        n = len(encoder.encode(source[r.doc_id] or ""))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((source[r.doc_id] or "").encode()), n, n > 50)
    stored = cache.table.read().count()
    assert stored == len({t or "" for t in source.values()})
    assert cache.count(docs, tokenizer_file()).count() == len(found) and cache.table.read().count() == stored


def test_packing_places_every_token_once(spark):
    docs = documents(spark)
    found = pack_documents(docs, tokenizer_file(), capacity=64, rounds=50).collect()
    encoder, source = load_tokenizer(tokenizer_file()), ids_of(docs)
    ids = {i: [*encoder.encode(t or "").tolist(), 2] for i, t in source.items()}
    for r in found:
        assert zlib.crc32(np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        assert r.length == 64 or r.piece == 0
    rows = Counter(r.doc_id for r in docs.collect())
    total = sum(len(ids[i]) * n for i, n in rows.items())
    assert sum(r.length for r in found) == total
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        assert [o for o, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.03 * total / 64 + 1
    assert pack_documents(docs.where("false"), tokenizer_file()).count() == 0
    assert cut_documents(docs.where("doc_id = 0"), tokenizer_file()).first().length == 1


def test_packing_plan_is_close_to_the_least():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 101, 3000), rng.integers(35, 60, 999), np.full(7, 100)):
        counts = Counter(lengths.tolist())
        plan = packing_plan.plan(counts, 100, rounds=200)
        placed = Counter()
        for pieces, times in plan:
            assert sum(n * k for n, k in pieces.items()) <= 100
            placed.update({n: k * times for n, k in pieces.items()})
        assert placed == counts
        least = max(math.ceil(lengths.sum() / 100), (lengths > 50).sum() + math.ceil((lengths == 50).sum() / 2),
                    math.ceil(len(lengths) / (100 // lengths.min())))
        assert sum(times for _, times in plan) <= 1.04 * least + 1


@pytest.mark.parametrize(("n", "threshold"), [(4, 0.85), (5, 0.8), (2, 0.5)])
def test_similar_documents_equal_brute_force(spark, n, threshold):
    docs = documents(spark)
    source = ids_of(docs)
    sets = {}
    for i, t in source.items():
        w = words(t)
        sets[i] = {tuple(w[k:k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    least = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a is not None and b is not None and sets[a]
             and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9]
    for _ in sets:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = similar_documents(docs, n, threshold).collect()
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), least[i]) for i, s in sets.items()}
    assert similar_documents(docs.where("false"), n, threshold).count() == 0


@pytest.mark.parametrize("n", [4, 5])
@pytest.mark.parametrize("text", ["two words", "now three words"])
def test_a_short_text_alone_is_a_group(spark, n, text):
    found = similar_documents(spark.createDataFrame([(7, text)], "doc_id long, text string"), n=n).collect()
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(7, 1, 7)]


@pytest.mark.parametrize("threshold", ["0.5", "0.8", "0.85"])
def test_sets_at_the_threshold_share_a_key(threshold):
    rng, threshold = np.random.default_rng(1), Fraction(threshold)
    bands = Bands(threshold)
    for size in [1, 2, 3, 5, 6, 9, 12, 30, 200, 700] * 20:
        grams = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
        left = grams[int(rng.integers(0, int((1 - threshold) * size) + 1)):]
        added = rng.integers(0, 1 << 63, int(len(left) / threshold) - size, np.uint64)
        pair = [np.sort(grams), np.sort(np.concatenate([left, added]))]
        if len(left) == size and not len(added):
            continue  # equal sets need no key
        keys, of = part_keys(np.concatenate(pair), np.cumsum([0, *map(len, pair)]), bands)
        assert set(keys[of == 0]) & set(keys[of == 1])


def test_only_keys_of_several_sets_are_shuffled(spark):
    keys = np.random.default_rng(1).integers(0, 1 << 64, 50_000, np.uint64)
    repeated = np.concatenate([keys[:500], [0, (1 << 64) - 1]]).astype(np.uint64)
    tasks = [np.concatenate([keys, repeated[500:]]), repeated[:300], repeated[300:]]
    rows = [row for task in tasks for row in _deal_keys(task).to_pylist()]
    bits = _repeated_keys(spark.createDataFrame(rows, "group INT, keys BINARY"))
    assert _may_repeat(repeated, bits).all()
    assert _may_repeat(keys[500:], bits).mean() < 0.01


def test_rows_without_partner_are_marked(spark):
    rows = spark.createDataFrame([(i, "x") for i in range(2000)] + [(None, "x"), (None, None)], "k long, s string")
    others = spark.createDataFrame([(i, "x") for i in range(0, 2000, 50)] + [(None, "x")], "k long, s string")
    marked = mark_partners(rows, others, "k", "s").collect()
    assert len(marked) == 2002
    expected = {(i, "x") for i in range(0, 2000, 50)} | {(None, "x")}
    found = {(r.k, r.s) for r in marked if r.may_match}
    assert expected <= found and len(found) <= len(expected) + 2
    assert not any(r.may_match for r in mark_partners(rows, others.limit(0), "k", "s").collect())


def test_components_equal_brute_force(spark):
    rng = random.Random(3)
    links = [(i, i + 1) for i in range(40)] + [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(200)]
    least = {x: x for a, b in links if a != b for x in (a, b)}
    for _ in least:
        for a, b in links:
            if a != b:
                least[a] = least[b] = min(least[a], least[b])
    found = components(spark.createDataFrame(links, "a long, b long").repartition(5))
    assert sorted(map(tuple, found.collect())) == sorted(least.items())
    assert "Coalesce" not in found._jdf.queryExecution().toString()  # no task takes the whole graph


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(0, 0.05, (150, 8)))]
    rows += [(200, rows[0][1]), (201, rows[0][1]), (202, None), (203, [1.0, None]), (204, [math.nan]), (205, []), (206, [900.0, -3.0]), (None, [1.0])]
    vectors = {i: np.floor(64 * np.array([*v, *[0.0] * (8 - len(v))])) for i, v in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    df = spark.createDataFrame([*rows, rows[5]], "vec_id long, embedding array<float>").withColumn("block", F.lit("x"))
    found = top_k(df, F.col("vec_id") % 5 == 0, k=7, block_rows=40)
    expected = set()
    for q in (i for i in vectors if i % 5 == 0):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q)[:7]
        expected |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)}
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k(df.where("false"), F.lit(True)).count() == 0
    # the queries meet every block: their copies grow with the square of the table, too much for one machine
    assert "Broadcast" not in found._jdf.queryExecution().toString()


def test_language_model_scores(spark):
    docs = documents(spark)
    held = F.col("doc_id") % 7 == 2
    found = class_lm.score(docs, held, classes=8).collect()
    assert len(found) == docs.count()
    source = [(r.doc_id, r.text) for r in docs.collect()]
    counts = Counter()
    for i, t in source:
        if i is None or i % 7 != 2:
            counts.update([*words(t), None])
    total, kinds = sum(counts.values()), len(counts)
    expected = {i: [*words(t), None] for i, t in source}
    for r in found:
        tokens = expected[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in tokens))
        assert r.score < 0
    assert class_lm.score(docs, F.lit(True), classes=8).count() == docs.count()
    assert class_lm.score(docs.where("false"), held, classes=8).count() == 0


def test_exchange_finds_the_classes_of_alternating_words():
    rng = np.random.default_rng(0)
    pairs = np.zeros((21, 21), int)
    np.add.at(pairs, (rng.integers(0, 10, 5000), rng.integers(10, 20, 5000)), 1)
    np.add.at(pairs, (rng.integers(10, 20, 5000), rng.integers(0, 10, 5000)), 1)
    of = class_lm.exchange_classes(pairs, 3)
    assert len(set(of[:10])) == len(set(of[10:20])) == 1 and of[0] != of[10]


@pytest.mark.parametrize("common", [2000, 1 << 20])
def test_less_frequent_words_have_their_own_class(spark, monkeypatch, common):
    """Words of one ending and number are told apart by what stands around them, joined or looked up."""
    monkeypatch.setattr(class_lm, "COMMON", common)
    rng = random.Random(8)
    # made-up words in the order a, q, b, p, a, ...; the less frequent ones all end in "ing"
    slots = {kind: [f"{kind}{i}" for i in range(260)] * 20 for kind in "aqbp"}
    for kind in "qp":
        slots[kind] += [f"{i}{kind}-ing" for i in range(50)] * 8
    for some in slots.values():
        rng.shuffle(some)
    cycles = [" ".join(c) for c in zip(*slots.values())]
    rows = [(i, " ".join(cycles[i * 10:i * 10 + 10])) for i in range(520)]
    left = Counter(w for _, t in rows for w in t.split())
    pairs = [(i, f"{i}q-ing", f"{i}p-ing") for i in range(50) if left[f"{i}q-ing"] == left[f"{i}p-ing"]]
    held = [(1000 + 2 * i + wrong, f"a0 {w} b0") for i, *both in pairs for wrong, w in enumerate(both)]
    docs = spark.createDataFrame(rows + held, "doc_id long, text string")
    found = {r.doc_id: r.score for r in class_lm.score(docs, F.col("doc_id") >= 1000, classes=8).collect()}
    better = [found[1000 + 2 * i] > found[1001 + 2 * i] + 0.5 for i, *_ in pairs]
    assert len(better) > 5 and sum(better) >= 0.9 * len(better)


def test_archives_round_trip(spark, scratch):
    html = [None, "", "a\r\nb\r\n\r\nWARC/1.1\r\n", "é" * 50, "\n", "\r", "x\r\r\n" * 9, "same", "same", "same", "\r\n" * 40]
    rows = [(i, None if i == 3 else f"http://x/é {i}\r\n", h) for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, rows[9], (None, None, "no id")], "page_id long, url string, html string").withColumn("record", F.lit(1))
    write_archives(pages, f"{scratch}/warc", "2024-01-01T00:00:00Z", chunk_bytes=7)
    chunks = read_archives(spark, f"{scratch}/warc").collect()
    last = [r for r in chunks if r.payload_digest]
    assert len(last) == pages.count()
    for r in last:
        payload = ("no id" if r.page_id is None else html[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        if r.record_type == "response":
            own = sorted((c.chunk, c.payload) for c in chunks if c.record == r.record and c.payload is not None)
            assert b"".join(p for _, p in own) == payload
    kinds = sorted((r.page_id, r.record_type, r.refers_to) for r in last if r.page_id in (0, 1, 7, 8, 9))
    assert kinds == [(0, "revisit", 1), (1, "response", None), (7, "revisit", 9), (8, "revisit", 9), (9, "response", None), (9, "revisit", 9)]
    write_archives(pages, f"{scratch}/all", "2024-01-01T00:00:00Z", min_revisit_bytes=5)
    assert read_archives(spark, f"{scratch}/all", payloads=False).where("record_type = 'revisit'").count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(6)
    sounds = {"aa": ["the", "ing", "and", "wh", "or"], "bb": ["der", "ung", "sch", "ü", "ein"]}
    rows = [(i, " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(12)), lang, None, None)
            for i in range(200) for lang in [rng.choice(["aa", "bb"])]]
    docs = spark.createDataFrame(rows, DOCS)
    model = language_id.train(docs.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(900, None), (901, "12 !?"), (902, ""), (903, "“”")], "doc_id long, text string")
    found = language_id.identify(docs.where("doc_id % 2 = 1").withColumn("lang_score", F.lit("x")), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found) and all(0 <= r.lang_score <= 1 for r in found)
    assert {r.lang_pred for r in language_id.identify(odd, model).collect()} == {"und"}
    assert language_id.identify(docs, language_id.train(docs.where("false"))).where("lang_pred != 'und'").count() == 0
