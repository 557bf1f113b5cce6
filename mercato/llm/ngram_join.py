"""Documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

Equal sets are one node. Two different sets within the threshold differ in so few n-grams that,
when all n-grams are dealt by hash into more parts than that, some part is equal in both (see
`part_keys`). Most parts are in one set only; a first pass finds the others (see `_repeated_keys`),
and only these are shuffled. Sets that share a part form families; nothing outside a family can be
linked. A family is compared in tiles: its sets are split by size into bands, so that sets
of too unequal size never meet, and the bands into blocks of bounded size. In a tile, hashed
bitmaps bound the overlap of all pairs from above, and the pairs that are left and not yet
connected are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.components import components
from mercato.llm.partners import mark_partners
from mercato.llm.stored import stored
from mercato.llm.words import TextSlice, mix, text_slices, word_hashes

BITS = 1024
BLOCK_GRAMS = 1 << 20  # n-grams of the sets in one block of a tile: a set is sent to as many tiles as there are blocks
SPARE_PARTS = 0.25  # share of a set's parts that need not be looked up
SEEN_SETS = 1 << 18  # sets that a task remembers before it starts anew
SET_GRAMS = 128  # what a set costs besides its n-grams, for its bitmap and comparisons
KEY_GROUPS = 8  # leading bits of a key that tell in which group it is looked for
KEY_BITS = 27  # leading bits of a key that tell its place in the bitmap of repeated keys (16 MB)
KEYS_TOGETHER = 1 << 20  # keys that a task deals into groups at a time


def gram_sets(texts: TextSlice, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text, sorted, and where each text's begin.

    A text with fewer than `n` words has them all as its only n-gram.
    """
    words, counts = word_hashes(texts)
    grams = mix(words)
    for i in range(1, n):
        full = max(len(grams) - i, 0)
        grams[:full] = mix(grams[:full] * np.uint64(3) + words[i:])
    sets, sizes = [], [0]
    for a, b in zip(counts[:-1], counts[1:]):
        if b - a < n:
            own = mix(np.bitwise_xor.reduce(mix(words[a:b] + np.arange(1, b - a + 1, dtype=np.uint64)), keepdims=True)) if b > a else words[:0]
        else:
            own = np.sort(grams[a:b - n + 1])
            own = own[np.append(True, own[1:] != own[:-1])]
        sets.append(own)
        sizes.append(len(own))
    return np.concatenate(sets), np.cumsum(sizes)


def _set_ids(grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A hash of each set, never negative; 0 for an empty one."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)])
    ids = mix(sums[begins[1:]] - sums[begins[:-1]] + np.diff(begins).astype(np.uint64)) >> np.uint64(1)
    return np.where(np.diff(begins) > 0, np.maximum(ids, np.uint64(1)), np.uint64(0)).astype(np.int64)


class Bands:
    """Bands of set sizes, each from `low` to `high`; linked sets lie in the same or adjacent ones."""

    def __init__(self, threshold: Fraction):
        self.threshold = threshold
        self.low = [1]
        while self.low[-1] < 1 << 40:
            # sizes below low / threshold: their partners are in this band or the next
            self.low.append(max(self.low[-1] + 1, ceil(self.low[-1] / threshold)))
        self.low_array = np.array(self.low)
        self.parts: dict[int, tuple[int, int]] = {}

    def of(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.low_array, sizes, "right") - 1

    def parts_for(self, band: int) -> tuple[int, int]:
        """Number of parts, and how many of them can differ, if the smaller set is in `band`."""
        if band not in self.parts:
            differing = int((1 - self.threshold) / self.threshold * (self.low[band + 1] - 1))
            # without any differing n-gram, only equal sets are linked
            self.parts[band] = (ceil(differing / (1 - SPARE_PARTS)) + 3, differing) if differing else (0, 0)
        return self.parts[band]


def part_keys(grams: np.ndarray, begins: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which two linked sets share at least one, and the number of the set each is of.

    A set is dealt out as the smaller one of a pair, and again as the larger one, by the number
    of parts that the smaller one's band has. Only its largest parts give keys, one more than can
    differ. If all sets rank parts alike (by size, then by key), the first part that a pair
    has in common is among these in both. Small parts, which sets with a common passage often
    share by chance, are left out.
    """
    sizes = np.diff(begins)
    own = bands.of(np.maximum(sizes, 1))
    found, of = [], []
    for lower in (0, 1):
        band = own - lower
        parts, differing = np.array([bands.parts_for(b) if b >= 0 else (0, 0) for b in band]).reshape(-1, 2).T
        number = np.repeat(np.arange(len(sizes)), sizes)
        wanted = parts[number] > 0
        number, part_grams = number[wanted], grams[wanted]
        if not len(number):
            continue
        part = ((part_grams >> np.uint64(32)) * parts[number].astype(np.uint64)) >> np.uint64(32)
        start = np.flatnonzero(np.append(True, (part[1:] != part[:-1]) | (number[1:] != number[:-1])))
        many = np.diff(np.append(start, len(number)))
        number, part = number[start], part[start]
        key = mix(np.add.reduceat(mix(part_grams), start) + _part_place(part, band[number]))
        order = np.lexsort((key, -many, number))
        number, key = number[order], key[order]
        full = np.bincount(number, minlength=len(sizes))
        rank = np.arange(len(number)) - (np.cumsum(full) - full)[number]
        largest = rank <= differing[number]
        found.append(key[largest])
        of.append(number[largest])
        # a set with too few parts that hold something has empty ones among its largest
        for i in np.flatnonzero((parts > 0) & (sizes > 0) & (full <= differing)):
            taken = ((grams[begins[i]:begins[i + 1]] >> np.uint64(32)) * np.uint64(parts[i])) >> np.uint64(32)
            empty = np.setdiff1d(np.arange(parts[i], dtype=np.uint64), taken)
            found.append(np.sort(mix(_part_place(empty, band[i])))[:differing[i] + 1 - full[i]])
            of.append(np.full(len(found[-1]), i))
    return (np.concatenate(found), np.concatenate(of)) if found else (grams[:0], np.zeros(0, int))


def _part_place(part: np.ndarray, band: np.ndarray) -> np.ndarray:
    return part + (np.asarray(band).astype(np.uint64) << np.uint64(40)) + np.uint64(1)


def _deal_keys(keys: np.ndarray) -> pa.RecordBatch:
    """For each group the keys that belong there, by the 32 bits that follow the group's."""
    keys = np.sort(keys)
    edges = np.searchsorted(keys >> np.uint64(64 - KEY_GROUPS), np.arange((1 << KEY_GROUPS) + 1, dtype=np.uint64))
    rest = (keys >> np.uint64(32 - KEY_GROUPS)).astype(np.uint32)
    dealt = pa.Array.from_buffers(pa.binary(), 1 << KEY_GROUPS, [None, pa.py_buffer((4 * edges).astype(np.int32)), pa.py_buffer(rest)])
    full = pa.array(np.diff(edges) > 0)
    return pa.RecordBatch.from_arrays([pa.array(np.arange(1 << KEY_GROUPS, dtype=np.int32)).filter(full), dealt.filter(full)], ["group", "keys"])


def _mark_repeated(group: pa.Table) -> pa.Table:
    """The group's part of the bitmap, unless no key is repeated."""
    keys = np.sort(np.frombuffer(b"".join(group["keys"].to_pylist()), np.uint32))
    places = np.zeros(1 << (KEY_BITS - KEY_GROUPS), bool)
    places[keys[1:][keys[1:] == keys[:-1]] >> np.uint32(32 - KEY_BITS + KEY_GROUPS)] = True
    return pa.table({"group": group["group"][:1], "bits": pa.array([np.packbits(places).tobytes()])})[:int(places.any())]


def _repeated_keys(dealt: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit set for every key that occurs more than once.

    `dealt` has rows of `_deal_keys`: four bytes for a key, and not which set it is of. A few keys
    that occur once share a bit with others; they do no harm.
    """
    bits = np.zeros((1 << KEY_GROUPS, 1 << (KEY_BITS - KEY_GROUPS - 3)), np.uint8)
    for group, part in dealt.groupBy("group").applyInArrow(_mark_repeated, "group INT, bits BINARY").collect():
        bits[group] = np.frombuffer(part, np.uint8)
    return bits.ravel()


def _may_repeat(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = (keys >> np.uint64(64 - KEY_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a bitmap of how many of its n-grams fall on each bit, odd or even."""
    bits = (np.concatenate(sets) >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    odd = (np.bincount(rows * BITS + bits, minlength=len(sets) * BITS) & 1).astype(bool)
    return np.packbits(odd.reshape(-1, BITS), axis=1).view(np.uint64)


def link_tile(ids: np.ndarray, sets: list[np.ndarray], threshold: Fraction) -> list[tuple[int, int]]:
    """Links between the sets of a tile, as many as connect what is connected there.

    Returns each linked set with the smallest id that it reaches.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bitmaps = np.concatenate([_bitmaps(sets[i:i + 4096]) for i in range(0, len(sets), 4096)])
    up, down = threshold.numerator, threshold.denominator
    root = np.arange(len(sets))
    for i, grams in enumerate(sets):
        last = np.searchsorted(sizes, len(grams) * down // up, "right")
        other = i + 1 + np.flatnonzero(root[i + 1:last] != root[i])
        differing = np.bitwise_count(bitmaps[other] ^ bitmaps[i]).sum(axis=1, dtype=np.int64)
        both = len(grams) + sizes[other]
        overlap = (both - differing) // 2
        for j in other[overlap * down >= up * (both - overlap)]:
            if root[j] == root[i]:
                continue
            at = np.minimum(np.searchsorted(sets[j], grams), sizes[j] - 1)
            shared = int((sets[j][at] == grams).sum())
            if shared * down >= up * (len(grams) + int(sizes[j]) - shared):
                root[root == root[j]] = root[i]
    least = {r: int(ids[root == r].min()) for r in np.unique(root)}
    return [(int(a), least[r]) for a, r in zip(ids, root) if a != least[r]]


def _tiles(members: DataFrame, bands: Bands) -> DataFrame:
    """For every set (set_id, size) of a family, the tiles in which it is compared."""
    band = F.lit(0)
    cost = F.sum(F.col("size") + SET_GRAMS)
    totals = members.groupBy("family").agg(cost.alias("grams"))
    lows = F.lit([x for x in bands.low if x < 1 << 31])
    band = F.when(F.col("grams") <= BLOCK_GRAMS, 0).otherwise(F.size(F.filter(lows, lambda low: low <= F.col("size"))))
    banded = members.join(stored(totals, "family-sizes"), "family").select("family", "set_id", "size", band.alias("band"))
    banded = stored(banded, "banded-sets")
    blocks = banded.groupBy("family", "band").agg(F.ceil(cost / BLOCK_GRAMS).cast("int").alias("n"))
    blocks = stored(blocks.groupBy("family").agg(F.map_from_entries(F.collect_list(F.struct("band", "n"))).alias("blocks")), "family-blocks")

    def count(offset: int):
        return F.coalesce(F.try_element_at("blocks", F.col("band") + offset), F.lit(0))

    def pairs(offset: int, tile) -> DataFrame:
        return F.when(count(offset) > 0, F.transform(F.sequence(F.lit(0), F.greatest(count(offset), F.lit(1)) - 1), tile)) \
            .otherwise(F.array().cast("array<struct<band:int,a:int,b:int,up:int>>"))

    def tile(low, a, b, up):
        return F.struct(low.cast("int").alias("band"), a.cast("int").alias("a"), b.cast("int").alias("b"), F.lit(up).alias("up"))

    own, block = F.col("band"), F.col("block")
    return (banded.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("set_id"), count(0)).cast("int"))
            .select("family", "set_id", F.concat(
                pairs(0, lambda j: tile(own, F.least(block, j), F.greatest(block, j), 0)),
                pairs(1, lambda j: tile(own, block, j, 1)),
                pairs(-1, lambda j: tile(own - 1, j, block, 1))).alias("tiles")))


def similar_documents(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Group the documents (doc_id, text) that a chain of links connects.

    Words are what white space separates, A-Z lower-cased. Two documents are linked when their
    sets of distinct word n-grams have a Jaccard similarity of at least `threshold`. A text with
    fewer than `n` words has them all as its only n-gram; one without words is linked with
    nothing. Returns for every row doc_id, n_shingles (size of its set), component_id (the
    smallest doc_id it reaches, its own included; NULL if all are) and text_hash
    (xxhash64 of the text). Repeated rows are linked like other equal texts. Other columns
    are ignored.
    """
    threshold = Fraction(str(threshold))
    bands = Bands(threshold)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                grams, begins = gram_sets(texts, n)
                part = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], batch["text_hash"][part], pa.array(np.diff(begins)), pa.array(_set_ids(grams, begins))],
                    ["doc_id", "text_hash", "size", "set_id"])

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        seen: set[int] = set()  # a set that a task meets again gives the same keys
        for batch in batches:
            if len(seen) > SEEN_SETS:
                seen.clear()
            for texts in text_slices(batch["text"]):
                grams, begins = gram_sets(texts, n)
                ids = _set_ids(grams, begins)
                key, of = part_keys(grams, begins, bands)
                new = np.zeros(len(ids), bool)
                for i, x in enumerate(ids.tolist()):
                    new[i] = x not in seen
                    seen.add(x)
                keep = new[of]
                yield key[keep], ids[of[keep]]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, many = [], 0
        for key, _ in keys(batches):
            waiting.append(key)
            many += len(key)
            if many >= KEYS_TOGETHER:
                yield _deal_keys(np.concatenate(waiting))
                waiting, many = [], 0
        if many:
            yield _deal_keys(np.concatenate(waiting))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for key, set_id in keys(batches):
            keep = _may_repeat(key, bits)
            yield pa.RecordBatch.from_arrays([pa.array(key[keep].view(np.int64)), pa.array(set_id[keep])], ["key", "set_id"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    measured = stored(rows.mapInArrow(measure, "doc_id BIGINT, text_hash BIGINT, size BIGINT, set_id BIGINT"), "gram-sets")
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_keys(rows.select("text").mapInArrow(deal, "group INT, keys BINARY")))
    first = F.first("set_id").over(Window.partitionBy("key").orderBy("set_id")).alias("first")
    near = rows.select("text").mapInArrow(repeated, "key BIGINT, set_id BIGINT").select("set_id", first).where("set_id != first").distinct()
    families = components(near.select(F.col("set_id").alias("a"), F.col("first").alias("b")))
    shared.unpersist()

    sets = measured.where("set_id != 0").groupBy("set_id").agg(
        F.first("size").alias("size"), F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.min("doc_id").alias("least"))
    members = stored(sets.join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id"), "families")
    tiles = _tiles(members.select("family", "set_id", "size"), bands)
    wanted = stored(members.select("set_id", "holder").join(tiles, "set_id").select(
        F.col("holder.doc_id").alias("id"), F.col("holder.text_hash").alias("hash"), "family", "tiles"), "tiles")

    def reread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch["text"]):
                grams, begins = gram_sets(texts, n)
                part = slice(texts.first, texts.first + len(texts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_set_ids(grams, begins)), pa.array([grams[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:])], pa.binary()),
                     batch["family"][part], batch["tiles"][part]], ["set_id", "grams", "family", "tiles"])

    def link(tile: pa.Table) -> pa.Table:
        ids, at = np.unique(tile["set_id"].to_numpy(), return_index=True)
        grams = tile["grams"].take(pa.array(at)).to_pylist()
        links = link_tile(ids, [np.frombuffer(g, np.uint64) for g in grams], threshold)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    tile_type = "array<struct<band:int,a:int,b:int,up:int>>"
    holders = wanted.select(F.col("id").alias("doc_id"), F.col("hash").alias("text_hash"))
    texts = mark_partners(rows, holders, "doc_id", "text_hash").where("may_match").join(
        wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")))
    links = (texts.select("text", "family", "tiles")
             .mapInArrow(reread, f"set_id BIGINT, grams BINARY, family BIGINT, tiles {tile_type}")
             .select("set_id", "grams", "family", F.explode("tiles").alias("tile"))
             .groupBy("family", "tile").applyInArrow(link, "a BIGINT, b BIGINT"))
    groups = components(links).select(F.col("node").alias("set_id"), "component")

    grouped = members.select("set_id", "least").join(groups, "set_id")
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = groups.join(smallest, "component").select("set_id", "component_id")
    alone = sets.join(groups, "set_id", "left_anti").select("set_id", F.col("least").alias("component_id"))
    of_set = stored(linked.unionByName(alone), "set-components")
    nothing = measured.where("set_id = 0").withColumn("component_id", F.col("doc_id"))
    return measured.where("set_id != 0").join(of_set, "set_id").unionByName(nothing).select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", "text_hash")
