"""Brown class-based bigram language model, and the scores it gives to texts.

Every word has a class; a text's probability is that of its classes, each given the one before,
times that of each word given its class. Exchange clustering starts the classes: units (the
most frequent words each on their own, the others by their ending) move between classes as
long as that makes the training text likelier. Then every other word gets a class of its own:
the one that makes the classes before and after it likeliest, wherever it stands in the
training text. Only words that training has not seen keep the class of their ending.

All counts cover the whole training text and stay distributed. What the driver holds is
bounded by `UNITS` squared; what tasks look up in memory is the words with at least one in
`COMMON` of all tokens, of which there are at most that many. All other words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.stored import stored
from mercato.llm.words import NOT_WHITE_SPACE, TextSlice, text_slices

FREQUENT = 1024  # words that the exchange moves on their own
ENDINGS = 1023  # groups in which it moves the other words, by their last bytes
UNITS = FREQUENT + ENDINGS + 1  # the last is the end of a text
END = UNITS - 1
COMMON = 1 << 20


def _tokens(texts: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of each word, and for each text the number of words before it."""
    start, end, counts = texts.words(NOT_WHITE_SPACE)
    sums = texts.prefix_hashes()
    ending = texts.hash_ranges(sums, np.maximum(start, end - 3), end)
    return texts.hash_ranges(sums, start, end), FREQUENT + (ending % np.uint64(ENDINGS)).astype(np.int64), counts


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(known):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return at, known[at] == wanted


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: word (hash), many."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch["text"], 1 << 22):
                found, many = np.unique(_tokens(part)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(many)], ["word", "many"])

    return texts.select("text").mapInArrow(count, "word BIGINT, many BIGINT").groupBy("word").agg(F.sum("many").alias("many"))


def _units(part: TextSlice, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and unit of each word, and for each text the number of words before it."""
    words, units, counts = _tokens(part)
    order = np.argsort(frequent)
    at, own = _find(frequent[order], words)
    units[own] = order[at[own]]
    return words, units, counts


def _sequence(items: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """What stands for the words of several texts in a row, an end before the first and after each."""
    return np.concatenate([[end], np.insert(items.astype(np.int64), counts[1:], end)])


def _add_pairs(total: np.ndarray, row: np.ndarray) -> None:
    kinds = len(total)
    np.add(total, np.bincount(row[:-1] * kinds + row[1:], minlength=kinds * kinds).reshape(kinds, kinds), out=total)


def _pair_rows(total: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = total.ravel()
    pair = np.flatnonzero(total)
    for first in range(0, len(pair), 500_000):
        part = pair[first:first + 500_000]
        yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(total[part])], ["pair", "many"])


def _pair_matrix(pairs: DataFrame, kinds: int) -> np.ndarray:
    """The sum of all tasks' pairs (pair, many) as a matrix."""
    pairs = pairs.groupBy("pair").agg(F.sum("many").alias("many"))
    # one row for each first unit keeps the transfer small
    rows = pairs.groupBy((F.col("pair") / kinds).cast("int").alias("first")).agg(
        F.collect_list(F.pmod("pair", F.lit(kinds))).alias("second"), F.collect_list("many").alias("many"))
    matrix = np.zeros((kinds, kinds), np.int64)
    for row in rows.toLocalIterator():
        matrix[row["first"], row["second"]] = row["many"]
    return matrix


def count_unit_pairs(texts: DataFrame, frequent: np.ndarray) -> np.ndarray:
    """How often each unit follows each other one: a matrix of UNITS x UNITS."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((UNITS, UNITS), np.int64)
        for batch in batches:
            for part in text_slices(batch["text"]):
                _, units, counts = _units(part, shared.value)
                _add_pairs(total, _sequence(units, counts, END))
        yield from _pair_rows(total)

    return _pair_matrix(texts.select("text").mapInArrow(count, "pair INT, many BIGINT"), UNITS)


def likeliest_classes(before: np.ndarray, after: np.ndarray, own: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class of each word that makes the classes around it likeliest.

    before, after: how often each class stands there, a row for each word. own: the class in
    which `table`, how often each class follows each other one, has counted the word; there
    its own counts are left out. The last class, the end of a text, is no word's.
    """
    def log(x: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(x, 0) + 0.5)

    n, rows = before.sum(axis=1), np.arange(len(own))
    left, right = table.sum(axis=1), table.sum(axis=0)
    found = before @ log(table) + after @ log(table).T - n[:, None] * (log(left) + log(right))
    found[rows, own] = ((before * log(table.T[own] - before)).sum(axis=1) + (after * log(table[own] - after)).sum(axis=1)
                        - n * (log(left[own] - n) + log(right[own] - n)))
    return found[:, :-1].argmax(axis=1)


def place_words(texts: DataFrame, frequent: np.ndarray, of: np.ndarray, table: np.ndarray) -> DataFrame:
    """A class for every word that is not `frequent`: word, many (how often it occurs), class.

    of: the class of each unit; table: how often each of these classes follows each other one.
    """
    classes = len(table)
    shared = texts.sparkSession.sparkContext.broadcast((frequent, of, table))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, of, _ = shared.value
        for batch in batches:
            around = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int32)] * 3)]
            for part in text_slices(batch["text"]):
                words, units, counts = _units(part, frequent)
                row = _sequence(of[units], counts, classes - 1).astype(np.int32)
                at = np.arange(len(words)) + np.repeat(np.arange(len(part)), np.diff(counts)) + 1
                other = units >= FREQUENT
                at = at[other]
                around.append((words[other], row[at - 1], row[at], row[at + 1]))
            words, before, itself, after = map(np.concatenate, zip(*around))
            found, first, word = np.unique(words, return_index=True, return_inverse=True)
            place = np.concatenate([word * 2 * classes + before, (word * 2 + 1) * classes + after])
            place, many = np.unique(place, return_counts=True)
            word, place = np.divmod(place, 2 * classes)
            own = itself[first][word].astype(np.int64)
            for start in range(0, len(word), 500_000):
                part = slice(start, start + 500_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[word[part]].view(np.int64)), pa.array((own[part] * 2 * classes + place[part]).astype(np.int32)),
                     pa.array(many[part])], ["word", "place", "many"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, table = shared.value
        for batch in batches:
            for first in range(0, len(batch), 4096):
                part = batch.slice(first, 4096)
                word = np.repeat(np.arange(len(part)), part["places"].value_lengths().to_numpy())
                place, many = (part[c].flatten().to_numpy() for c in ("places", "counts"))
                own = np.zeros(len(part), np.int64)
                own[word] = place // (2 * classes)
                around = np.bincount(word * 2 * classes + place % (2 * classes), many, len(part) * 2 * classes).reshape(len(part), 2, classes)
                found = likeliest_classes(around[:, 0], around[:, 1], own, table)
                yield pa.RecordBatch.from_arrays([part["word"], pa.array(around[:, 0].sum(axis=1).astype(np.int64)), pa.array(found.astype(np.int32))],
                                                 ["word", "many", "class"])

    places = texts.select("text").mapInArrow(count, "word BIGINT, place INT, many BIGINT").repartition("word")
    return (places.groupBy("word", "place").agg(F.sum("many").alias("many"))
            .groupBy("word").agg(F.collect_list("place").alias("places"), F.collect_list("many").alias("counts"))
            .mapInArrow(choose, "word BIGINT, many BIGINT, class INT"))


def _encode(docs: DataFrame, common: np.ndarray, logs: np.ndarray, class_of: np.ndarray, endings: np.ndarray) -> DataFrame:
    """Each text as classes, with what the common words add to its score and its other words.

    The other words have the class of their ending for now, plus the number of classes.
    """
    classes = int(endings.max()) + 1
    shared = docs.sparkSession.sparkContext.broadcast((common, logs, class_of, endings))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, logs, class_of, endings = shared.value
        for batch in batches:
            for part in text_slices(batch["text"]):
                words, units, counts = _tokens(part)
                at, found = _find(common, words)
                row = endings[units] + classes
                row[found] = class_of[at[found]]
                row = row.astype("<u2")
                sums = np.zeros(len(words) + 1)
                np.cumsum(np.where(found, logs[at] if len(logs) else 0.0, 0.0), out=sums[1:])
                known = np.concatenate([[0], np.cumsum(found)])
                spans = list(zip(counts[:-1], counts[1:]))
                rows = slice(part.first, part.first + len(part))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c][rows] for c in ("row", "doc_id", "held_out")),
                     pa.array([row[a:b].tobytes() for a, b in spans], pa.binary()),
                     pa.array([words[a:b][~found[a:b]].tobytes() for a, b in spans], pa.binary()),
                     pa.array(sums[counts[1:]] - sums[counts[:-1]]), pa.array(known[counts[1:]] - known[counts[:-1]])],
                    ["row", "doc_id", "held_out", "classes", "rare", "common_log", "n_common"])

    return docs.mapInArrow(encode, "row BIGINT, doc_id BIGINT, held_out BOOLEAN, classes BINARY, rare BINARY, "
                                   "common_log DOUBLE, n_common BIGINT")


def _read_classes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The classes of several encoded texts, and for each text the number of words before it."""
    texts = texts.to_pylist()
    return np.frombuffer(b"".join(texts), "<u2").astype(np.int64), np.cumsum([0, *(len(t) // 2 for t in texts)])


def _join_rare(encoded: DataFrame, places: DataFrame, classes: int) -> DataFrame:
    """Encoded texts in which the other words have their own class, with rare_log and n_rare."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, counts = _read_classes(batch["classes"])
            at = np.flatnonzero(row >= classes)
            text = np.searchsorted(counts, at, "right") - 1
            word = np.frombuffer(b"".join(batch["rare"].to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(batch["row"].to_numpy()[text]), pa.array(at - counts[text]), pa.array(word)],
                                             ["row", "at", "word"])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, counts = _read_classes(batch["classes"])
            row %= classes
            found = batch["found"].flatten().to_numpy()
            many = batch["found"].value_lengths().fill_null(0).to_numpy()
            row[np.repeat(counts[:-1], many) + found // classes] = found % classes
            row = row.astype("<u2")
            own = pa.array([row[a:b].tobytes() for a, b in zip(counts[:-1], counts[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), own], [*kept, "classes"])

    kept = ["row", "doc_id", "held_out", "common_log", "n_common", "rare_log", "n_rare"]
    rare = (encoded.where(F.octet_length("rare") > 0).select("row", "classes", "rare")
            .mapInArrow(spread, "row BIGINT, at BIGINT, word BIGINT").join(places, "word")
            .groupBy("row").agg(F.sum(F.log10(F.col("many") + 1)).alias("rare_log"), F.count("*").alias("n_rare"),
                                F.collect_list(F.col("at") * classes + F.col("class")).alias("found")))
    return encoded.drop("rare").join(rare, "row", "left").mapInArrow(
        settle, "row BIGINT, doc_id BIGINT, held_out BOOLEAN, common_log DOUBLE, n_common BIGINT, rare_log DOUBLE, "
                "n_rare BIGINT, classes BINARY")


def count_class_pairs(encoded: DataFrame, classes: int) -> np.ndarray:
    """How often each class follows each other one."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((classes, classes), np.int64)
        for batch in batches:
            _add_pairs(total, _sequence(*_read_classes(batch["classes"]), classes - 1))
        yield from _pair_rows(total)

    return _pair_matrix(encoded.select("classes").mapInArrow(count, "pair INT, many BIGINT"), classes)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 5) -> np.ndarray:
    """A class for each unit, so that the classes' bigrams make the text likeliest.

    Units start in classes by frequency; then each in turn moves to the class in which the
    likelihood is highest, until a round moves none. The end of a text is a class of its own.
    """
    units = len(pairs)
    pairs = pairs.astype(float)
    often = pairs.sum(axis=0) + pairs.sum(axis=1)
    order = np.argsort(-often, kind="stable")
    order = order[(order != units - 1) & (often[order] > 0)]
    of = np.zeros(units, int)
    of[order] = np.arange(len(order)) % (classes - 1)
    of[-1] = classes - 1
    member = np.zeros((units, classes))
    member[np.arange(units), of] = 1
    table = member.T @ pairs @ member

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for u in order:
            before = of[u]
            self_pair = pairs[u, u]
            after_u, before_u = pairs[u] @ member, pairs[:, u] @ member
            after_u[before] -= self_pair
            before_u[before] -= self_pair
            table[before] -= after_u
            table[:, before] -= before_u
            table[before, before] -= self_pair
            left, right = table.sum(axis=1), table.sum(axis=0)
            n_left, n_right = after_u.sum() + self_pair, before_u.sum() + self_pair
            change = (gain(table + after_u) - gain(table)).sum(axis=1) + (gain(table + before_u[:, None]) - gain(table)).sum(axis=0)
            inner = np.diagonal(table)
            change += (gain(inner + after_u + before_u + self_pair) - gain(inner + after_u) - gain(inner + before_u) + gain(inner))
            change -= gain(left + n_left) - gain(left) + gain(right + n_right) - gain(right)
            change[-1] = -np.inf  # nothing joins the end
            best = int(change.argmax())
            if change[best] <= change[before] + 1e-9:
                best = before
            moved += best != before
            table[best] += after_u
            table[:, best] += before_u
            table[best, best] += self_pair
            member[u, before], member[u, best], of[u] = 0, 1, best
        if not moved:
            break
    return of


def score(docs: DataFrame, held_out, classes: int = 64) -> DataFrame:
    """Train on the texts of `docs` (doc_id, text) that are not `held_out`, and score all.

    Tokens are the words between white space, A-Z lower-cased, and one end per text; a NULL text
    is empty. Returns for every row doc_id, held_out, n_tokens, n_known (tokens that training
    has), train_tokens, base_score (unigram with add-one smoothing) and score, both log10
    probabilities of the whole text. If all rows are held out, every word is unknown. A NULL in
    `held_out` counts as false. Other columns are ignored.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                       held_out.alias("held_out"), "text")
    training = docs.where(~held_out)
    counts = stored(count_words(training), "word-counts")
    ends = training.count()
    total = counts.agg(F.coalesce(F.sum("many"), F.lit(0)).alias("n"), F.count("*").alias("kinds")).first()
    tokens, distinct = total["n"] + ends, total["kinds"] + (ends > 0)
    is_common = F.col("many") * COMMON >= tokens
    common = counts.where(is_common).toArrow()
    words, many = common["word"].to_numpy().view(np.uint64), common["many"].to_numpy()
    top = np.lexsort((words, -many))[:FREQUENT]
    frequent, often = words[top], many[top]

    pairs = count_unit_pairs(training, frequent)
    of = exchange_classes(pairs, classes)
    member = np.zeros((UNITS, classes))
    member[np.arange(UNITS), of] = 1
    places = stored(place_words(training, frequent, of, member.T @ pairs @ member), "word-classes")

    common = places.where(is_common).toArrow()
    words = np.concatenate([frequent, common["word"].to_numpy().view(np.uint64)])
    order = np.argsort(words)
    logs = np.log10(np.concatenate([often, common["many"].to_numpy()]) + 1.0)
    class_of = np.concatenate([of[:len(top)], common["class"].to_numpy()])
    encoded = stored(_encode(rows, words[order], logs[order], class_of[order], of), "encoded-texts")
    encoded = stored(_join_rare(encoded, places.where(~is_common), classes), "classed-texts")

    # how many different words each class has
    kinds = np.bincount(of[:len(top)], minlength=classes)
    kinds[-1] = 1
    for row in places.groupBy("class").count().collect():
        kinds[row["class"]] += row["count"]
    table = count_class_pairs(encoded.where("NOT held_out"), classes)
    steps = np.log10((table + 0.5) / (table.sum(axis=1, keepdims=True) + 0.5 * classes))
    # each class keeps room for one word that training has not seen
    steps -= np.log10(table.sum(axis=0) + kinds + 1)
    end_log = float(np.log10(ends + 1.0))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, counts = _read_classes(batch["classes"])
            row = _sequence(row, counts, classes - 1)
            sums = np.concatenate([[0.0], np.cumsum(steps[row[:-1], row[1:]])])
            begins = counts + np.arange(len(counts))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(np.diff(begins)), pa.array(np.diff(sums[begins]))],
                                             [*kept, "n_tokens", "path"])

    kept = ["doc_id", "held_out", "common_log", "n_common", "rare_log", "n_rare"]
    walked = encoded.mapInArrow(walk, "doc_id BIGINT, held_out BOOLEAN, common_log DOUBLE, n_common BIGINT, rare_log DOUBLE, "
                                      "n_rare BIGINT, n_tokens BIGINT, path DOUBLE")
    words_log = F.col("common_log") + F.coalesce("rare_log", F.lit(0.0)) + end_log
    return walked.select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (words_log - F.col("n_tokens") * float(np.log10(tokens + distinct + 1.0))).alias("base_score"),
        (words_log + F.col("path")).alias("score"))
