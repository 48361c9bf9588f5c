"""Writes web pages as WARC records and reads such archives back.

A page becomes a response whose body is in chunked transfer framing.  A record that would be
longer than a segment continues in further records, which name the first one as their
origin.  A page with the same payload as an earlier one becomes a revisit without a body.
Archives are written by Spark's text writer, with the record separator as line separator,
so they go wherever Spark can write; reading uses its binary file source.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netweave.session import scratch_path

END = "\r\n\r\n"
CHUNK = 8_192
#: Payloads of fewer bytes are always stored in full.
LEAST_REVISITED = 100
RECORD = (
    "record_type string, page_id bigint, refers_to bigint, full_bytes bigint, full_digest string, "
    "origin string, segment int, total bigint, block binary"
)
PAGE = "page_id bigint, record_type string, refers_to bigint, full_bytes bigint, full_digest string, payload binary"


def _pieces(data: bytes, size: int) -> Iterator[bytes]:
    """Cuts UTF-8 text into pieces of about ``size`` bytes, between characters."""
    at = 0
    while at < len(data):
        end = at + size
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[at:end]
        at = end


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    return b"".join(b"%x\r\n%s\r\n" % (len(c), c) for c in _pieces(payload, CHUNK)) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; chunk extensions are ignored."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) != size or body[line + 2 + size : line + 4 + size] != b"\r\n":
            raise ValueError("a chunk of the transfer framing is cut short")
        at = line + 4 + size


def _records(row: dict, segment_bytes: int, date: str) -> Iterator[str]:
    """The WARC records of one page, without the empty lines that end them."""
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "about:blank")
    name = f"<urn:record:{row['record']}>"
    about = [f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha256:{row['digest']}", f"Payload-Length: {row['size']}"]
    if row["page_id"] is not None:
        about.append(f"Page-ID: {row['page_id']}")
    if row["refers_to"] is not None:
        about.append(f"Refers-To-Page-ID: {row['refers_to']}")
        kind, block = "revisit", b"HTTP/1.1 200 OK\r\n\r\n"
    else:
        kind = "response"
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(row["payload"].encode())
    segments = list(_pieces(block, segment_bytes))
    for number, part in enumerate(segments, 1):
        head = ["WARC/1.1", f"WARC-Type: {kind if number == 1 else 'continuation'}"]
        head.append(f"WARC-Record-ID: {name if number == 1 else f'{name[:-1]}:{number}>'}")
        head.append(f"WARC-Date: {date}")
        head += about if number == 1 else [f"WARC-Segment-Origin-ID: {name}"]
        if len(segments) > 1:
            head.append(f"WARC-Segment-Number: {number}")
            if number == len(segments):
                head.append(f"WARC-Segment-Total-Length: {len(block)}")
        yield "\r\n".join([*head, f"Content-Length: {len(part)}"]) + END + part.decode()


def archive_pages(
    pages: DataFrame, path: str | None = None, segment_bytes: int = 32_768, file_records: int = 1000, date: datetime | None = None
) -> str:
    """Writes ``page_id, url, html`` as gzipped WARC files and returns their folder.

    Among pages with equal payloads of at least :data:`LEAST_REVISITED` bytes the one with the
    smallest ``page_id`` is stored and the others refer to it.  Null html is empty.  Without
    ``path`` a new folder beside the session's intermediate tables is used.  Every record is dated
    ``date``, or with the time of this call.
    """
    stamp = (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    path = path or scratch_path(pages.sparkSession, "archive")
    hashed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload")).select(
        "*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").alias("size")
    )
    first = (
        hashed.where(F.col("size") >= LEAST_REVISITED)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    again = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    rows = hashed.join(first, "digest", "left").select(
        "page_id",
        "url",
        "digest",
        "size",
        F.when(again, F.col("first")).alias("refers_to"),
        F.when(~again, F.col("payload")).alias("payload"),
        F.monotonically_increasing_id().alias("record"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                found = [r for row in batch.slice(at, 100).to_pylist() for r in _records(row, segment_bytes, stamp)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["value"])

    rows.mapInArrow(run, "value string").write.option("lineSep", END).option(
        "maxRecordsPerFile", file_records
    ).text(path, compression="gzip")
    return path


def _parsed(data: bytes) -> Iterator[tuple]:
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        size = int(head["Content-Length"])
        block = data[end + 4 : end + 4 + size]
        at = end + 8 + size
        if len(block) != size or data[at - 4 : at] != b"\r\n\r\n":
            raise ValueError(f"record {head['WARC-Record-ID']} is cut short")
        number = lambda name: int(head[name]) if name in head else None
        yield (
            head["WARC-Type"], number("Page-ID"), number("Refers-To-Page-ID"), number("Payload-Length"),
            head.get("WARC-Payload-Digest", "").removeprefix("sha256:"),
            head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]),
            number("WARC-Segment-Number"), number("WARC-Segment-Total-Length"), block,
        )


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(n, kinds[k]) for n, k in (c.split() for c in ddl.split(", "))])


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Pages of an archive: ``page_id, record_type, refers_to, full_bytes, full_digest, payload``.

    Continued records are put together by their origin and segment number, and their length
    is verified.  ``full_bytes`` and ``full_digest`` are those that the archive states; a revisit
    has no payload of its own.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(RECORD)
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in _parsed(gzip.decompress(content.as_py())):
                    rows.append(row)
                    size += len(row[-1])
                    if size > 1 << 22:
                        yield _table(rows, schema)
                        rows, size = [], 0
                yield _table(rows, schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = _arrow(PAGE)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                rows = []
                for r in batch.slice(at, 100).to_pylist():
                    head, body = b"".join(r["blocks"]).split(b"\r\n\r\n", 1)
                    payload = unchunked(body) if b"Transfer-Encoding: chunked" in head else None
                    rows.append((r["page_id"], r["record_type"], r["refers_to"], r["full_bytes"], r["full_digest"], payload))
                yield _table(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(parse, RECORD)
    about = ["page_id", "record_type", "refers_to", "full_bytes", "full_digest"]
    single = records.where("segment is null").select(*about, F.array("block").alias("blocks"))
    parts = F.array_sort(F.collect_list(F.struct("segment", "block")))
    joined = (
        records.where("segment is not null")
        .groupBy("origin")
        .agg(
            parts.alias("parts"),
            F.max("total").alias("total"),
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in about],
        )
        .withColumn("blocks", F.col("parts.block"))
    )
    length = F.aggregate("blocks", F.lit(0).cast("bigint"), lambda n, b: n + F.octet_length(b))
    whole = (length == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    checked = F.when(F.coalesce(whole, F.lit(False)), F.col("blocks")).otherwise(
        F.raise_error(F.concat(F.lit("segments are missing of record "), F.col("origin")))
    )
    return single.unionByName(joined.select(*about, checked.alias("blocks"))).mapInArrow(decode, PAGE)
