"""Near duplicates by SimHash: fingerprints of 64 bits that differ in few bits.

Of fingerprints within the radius, two of `radius` + 2 parts are equal, so each fingerprint
is put into one bucket per pair of parts. Inside buckets, fingerprints are stored as
vertical bit planes, 64 to a machine word. A comparison adds the differing bits of 64 pairs at
a time in carry-save counters, plane by plane, and gives words up once all their pairs exceed
the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.components import components
from mercato.llm.hot_keys import join_lookup
from mercato.llm.stored import stored

SEED = 42
BLOCK_ROWS = 1 << 14  # fingerprints of a bucket that are compared in one task
_TOGETHER = 1 << 15  # fingerprints compared, and shingles hashed, at a time
_PLANES = 8  # planes that are added before words are given up
_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: bytes, n: int) -> int:
    """The SimHash of a text's word n-grams, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)[:max(len(words) - n + 1, 1)]
    ends = ends[min(n, len(words)) - 1:]
    ones = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _TOGETHER):
        part = slice(i, i + _TOGETHER)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit b of every fingerprint in row b, with two words of zeros behind."""
    bits = np.zeros((-(-len(prints) // 64) * 64 + 128, 64), np.uint8)
    bits[:len(prints)] = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view("<u8")


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`root` after joining the groups of each `a` and `b`; a group's root is its smallest row."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def near_rows(prints: np.ndarray, ends: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first row that links within `radius` bits connect it with.

    Rows are compared with those behind them up to `ends`, where their bucket ends. Row i meets
    the row `shift` behind it by shifting the planes, for 64 shifts at a time.
    """
    n = len(prints)
    planes, rows, root = _planes(prints), np.arange(n), np.arange(n)
    digits = radius.bit_length()
    for far in range(n // 64 + 1):
        open_words = np.unique(np.flatnonzero(rows + max(64 * far, 1) < ends) // 64)
        if not len(open_words):
            break
        word, shift = np.tile(open_words, 64), np.repeat(np.arange(64, dtype=np.uint64), len(open_words))
        # counters[d] holds digit d of 64 counts, started so that a count beyond the radius overflows
        counters = [np.full(len(word), _ALL if ((1 << digits) - 1 - radius) >> d & 1 else 0, np.uint64) for d in range(digits)]
        beyond = np.zeros(len(word), np.uint64)
        for first in range(0, 64, _PLANES):
            for plane in planes[first:first + _PLANES]:
                behind = (plane[word + far] >> shift) | ((plane[word + far + 1] << np.uint64(1)) << (np.uint64(63) - shift))
                carry = plane[word] ^ behind
                for d in range(digits):
                    counters[d], carry = counters[d] ^ carry, counters[d] & carry
                beyond |= carry
            left = beyond != _ALL
            word, shift, beyond, counters = word[left], shift[left], beyond[left], [c[left] for c in counters]
            if not len(word):
                break
        near = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(near)
        a = 64 * word[at] + bit
        b = a + 64 * far + shift[at].astype(np.int64)
        inside = (b < n) & (a < b)
        root = _join(root, a[inside], b[inside])
    return root


def _bucket_links(radius: int):
    """Links (a, b) between the fingerprints of a partition (bucket, print) that is sorted by bucket."""
    def link(table: pa.Table) -> pa.RecordBatch:
        bucket, prints = table["bucket"].to_numpy(), table["print"].to_numpy()
        last = np.flatnonzero(np.append(bucket[1:] != bucket[:-1], True))
        ends = np.repeat(last + 1, np.diff(np.append(-1, last)))
        root = near_rows(prints.view(np.uint64), ends, radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[root[linked]])], ["a", "b"])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            waiting = batch if waiting is None else pa.concat_tables([waiting, batch])
            if len(waiting) < _TOGETHER:
                continue
            bucket = waiting["bucket"].to_numpy()
            others = np.flatnonzero(bucket != bucket[-1])
            if len(others):  # the last bucket may go on
                whole = int(others[-1]) + 1
                yield link(waiting.slice(0, whole))
                waiting = waiting.slice(whole)
        if waiting is not None and len(waiting):
            yield link(waiting)
    return links


def near_prints(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints `print` which differ in at most `radius` bits."""
    parts = radius + 2
    cuts = [64 * i // parts for i in range(parts + 1)]
    masks = [sum(1 << bit for i in two for bit in range(cuts[i], cuts[i + 1])) for two in combinations(range(parts), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.col("print").bitwiseAND(F.lit(m)).alias("bits"))
                                for i, m in enumerate(signed)])).alias("at")
    keyed = prints.select("print", pairs).select("print", F.xxhash64("at.pair", "at.bits").alias("bucket"))
    # the fingerprints of a large bucket are dealt into blocks, and every two blocks meet in a tile
    large = stored(keyed.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
                   .where("blocks > 1"), "large-buckets")
    own = F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int")
    tiles = F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(
        F.transform(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
                    lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other))))
    dealt = keyed.join(large, "bucket", "left").select("print", F.explode(tiles).alias("bucket"))
    return (dealt.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "print")
            .mapInArrow(_bucket_links(radius), "a BIGINT, b BIGINT"))


def simhash_groups(docs: DataFrame, n: int = 5, radius: int = 3) -> DataFrame:
    """Group the documents (doc_id, text) whose fingerprints a chain of near ones connects.

    Words are what white space separates, A-Z lower-cased. A fingerprint bit is 1 if it is set in
    over half of the hashes (XXH64) of the text's word n-grams, repeats included. A text with
    fewer than `n` words has them all as its only n-gram; NULL and texts without words have the
    fingerprint 0 and are linked like any other. Fingerprints are near if at most `radius` bits
    differ.

    Returns for every row doc_id, fingerprint (16 hexadecimal digits) and component_id (the
    smallest doc_id that it reaches, its own included; NULL if all are). Repeated rows are
    linked like other equal texts. Other columns are ignored.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", n) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "print"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    printed = stored(rows.mapInArrow(measure, "doc_id BIGINT, print BIGINT"), "fingerprints")
    distinct = stored(printed.groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")), "distinct-fingerprints")
    groups = components(near_prints(distinct.select("print"), radius))
    joined = stored(distinct.join(groups.select(F.col("node").alias("print"), "component"), "print", "left")
                    .select("print", "least", "n", F.coalesce("component", "print").alias("component")), "fingerprint-groups")
    smallest = stored(joined.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("prints")), "smallest")
    of_print = stored(join_lookup(joined.select("print", "n", "component"), smallest, "component", "prints")
                      .select("print", "n", "component_id"), "fingerprint-components")
    return join_lookup(printed, of_print, "print", "n").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
