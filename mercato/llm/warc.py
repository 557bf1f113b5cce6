"""WARC archives written from, and read into, a table of payload chunks.

A payload is a run of rows (record, chunk, payload), so no task holds a whole one beyond the
value it was given; digests are carried from chunk to chunk. A response record stores its
payload as an HTTP message in chunked transfer coding: each row of the table is one chunk of
the message, ended by CR LF, which lets Spark's text files hold any bytes. Archives are
compressed, so that each is read from its beginning by one task.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.stored import stored

CHUNK_BYTES = 1 << 20
CHUNKS = ("record BIGINT, page_id BIGINT, url STRING, chunk INT, payload BINARY, "
          "payload_bytes BIGINT, payload_digest STRING, record_type STRING, refers_to BIGINT")
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
_NAMES = [c.split()[0] for c in CHUNKS.split(", ")]
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_TOGETHER = 4 << 20  # payload bytes in one batch of output


class _Digest:
    """Size and SHA-1 of a payload that comes in parts."""

    def __init__(self):
        self.size, self.sha1 = 0, hashlib.sha1()

    def add(self, part: bytes) -> None:
        self.size += len(part)
        self.sha1.update(part)

    def base32(self) -> str:
        return base64.b32encode(self.sha1.digest()).decode()


def _batches(rows: Iterator[tuple], types: list, names: list[str], payload: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + len(row[payload] or b"")
        if size > _TOGETHER:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Pages (page_id, url, html) as chunk rows; a payload's last row has its size and digest."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    last = F.greatest(F.lit(0), F.ceil(F.octet_length("html") / chunk_bytes) - 1).cast("int")
    chunks = (pages.select(F.monotonically_increasing_id().alias("record"), F.col("page_id").cast("long").alias("page_id"),
                           F.col("url").cast("string").alias("url"), html.alias("html"))
              .select("*", last.alias("last"), F.explode(F.sequence(F.lit(0), last)).alias("chunk"))
              .select("record", "page_id", "url", "chunk", F.col("chunk") == F.col("last"),
                      F.substring("html", F.col("chunk") * chunk_bytes + 1, F.lit(chunk_bytes))))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            so_far = _Digest()
            for batch in batches:
                for record, page, url, chunk, is_last, payload in zip(*(batch[i] for i in range(6))):
                    so_far.add(part := payload.as_py())
                    end = (so_far.size, so_far.base32()) if is_last.as_py() else (None, None)
                    yield record.as_py(), page.as_py(), url.as_py(), chunk.as_py(), part, *end, None, None
                    if is_last.as_py():
                        so_far = _Digest()
        yield from _batches(rows(), _TYPES, _NAMES, 4)

    return chunks.mapInArrow(digest, CHUNKS)


def _record_id(page_id: int | None, record: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{'' if record is None else record}>"


def _head(row: dict, date: str, chunk_bytes: int) -> bytes:
    """The record's header, and of a response also that of its HTTP message, without the last CR LF."""
    size = row["payload_bytes"]
    lines = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: {_record_id(row['page_id'], row['record'])}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {quote(row['url'] or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
             f"WARC-Payload-Digest: sha1:{row['payload_digest']}", f"WARC-Payload-Length: {size}",
             "Content-Type: application/http; msgtype=response"]
    if row["record_type"] == "revisit":
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {_record_id(row['refers_to'], None)}", "Content-Length: 0"]
        return "\r\n".join([*lines, ""]).encode()
    whole, rest = divmod(size, chunk_bytes)
    framed = size + whole * (len(f"{chunk_bytes:x}") + 4) + (len(f"{rest:x}") + 4 if rest else 0) + 5
    lines.append(f"Content-Length: {len(_HTTP) + 2 + framed}")
    return "\r\n".join([*lines, "", ""]).encode() + _HTTP


def write_archives(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record per page (page_id, url, html) into compressed archives below `path`.

    Of pages with equal payloads of at least `min_revisit_bytes`, the one with the largest page_id
    is stored as a response and the others as revisits of it; of repeated rows with that id,
    one is. Smaller payloads are all responses. A NULL html is an empty payload, a NULL
    page_id the smallest. Other columns are ignored.
    """
    chunks = stored(chunk_pages(pages, chunk_bytes), "warc-chunks")
    records = chunks.where("payload_digest IS NOT NULL").drop("chunk", "payload", "record_type", "refers_to")
    firsts = stored(records.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest", "payload_bytes")
                    .agg(F.max(F.struct("page_id", "record")).alias("first")), "warc-responses")
    is_copy = F.coalesce(F.col("record") != F.col("first.record"), F.lit(False))
    heads = records.join(firsts, ["payload_digest", "payload_bytes"], "left").select(
        "record", "page_id", "url", F.lit(-1).alias("chunk"), F.lit(None).cast("binary").alias("payload"), "payload_bytes",
        "payload_digest", F.when(is_copy, "revisit").otherwise("response").alias("record_type"),
        F.when(is_copy, F.col("first.page_id")).alias("refers_to"))
    rows = heads.unionByName(chunks).repartition("record").sortWithinPartitions("record", "chunk")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def lines():
            response = False
            for batch in batches:
                for row in map(dict, (zip(_NAMES, (v.as_py() for v in values)) for values in zip(*batch.columns))):
                    if row["chunk"] < 0:
                        response = row["record_type"] == "response"
                        yield (_head(row, date, chunk_bytes),)
                        if not response:
                            yield (b"\r\n",)
                        continue
                    if response and row["payload"]:
                        yield (b"%x\r\n" % len(row["payload"]) + row["payload"],)
                    if response and row["payload_digest"]:
                        yield (b"0\r\n",)
                        yield (b"\r\n",)
        yield from _batches(lines(), [pa.binary()], ["value"], 0)

    (rows.mapInArrow(write, "value BINARY").select(F.col("value").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip").text(path))


def _parse(lines: Iterator[bytes], payloads: bool) -> Iterator[tuple]:
    """Chunk rows of the records that `lines`, split at CR LF, hold."""
    for line in lines:
        if not line:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record begins with {line[:40]!r}")
        head = {}
        while line := next(lines):
            name, _, value = line.decode().partition(": ")
            head[name.lower()] = value
        page, record = (int(x) if x else None for x in head["warc-record-id"][10:-1].split(":"))
        kind, stated = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
        common = (record, page, head["warc-target-uri"])
        if kind == "revisit":
            refers = head["warc-refers-to"][10:-1].split(":")[0]
            yield *common, 0, None, int(head["warc-payload-length"]), stated, kind, int(refers) if refers else None
            continue
        while next(lines):
            pass
        found, chunk = _Digest(), 0
        while size := int(next(lines), 16):
            pieces = [next(lines)]
            read = len(pieces[0])
            while read < size:
                pieces.append(next(lines))
                read += 2 + len(pieces[-1])
            part = b"\r\n".join(pieces)
            found.add(part)
            if payloads:
                yield *common, chunk, part, None, None, kind, None
            chunk += 1
        if found.base32() != stated:
            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
        yield *common, chunk, None, found.size, found.base32(), kind, None


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunk rows of the archives below `path`.

    A record's last row has no payload but its size and digest; with `payloads` off, it is
    the only one. A revisit has the size and digest that its header states.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (v.as_py() for batch in batches for v in batch["value"])
        yield from _batches(_parse(lines, payloads), _TYPES, _NAMES, 4)

    text = spark.read.option("lineSep", "\r\n").text(path)
    return text.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, CHUNKS)
