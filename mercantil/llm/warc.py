"""Web pages to WARC archives and back.

Archives are written and read by Spark's own text writer and file reader, so
they can lie in any store, and a lost task leaves no half-written file.  A page
longer than one segment becomes a record and its continuations; reading
groups them by their origin, puts them in order, checks the total length and
undoes the chunked transfer framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import checkpointed, corpus_table
from .words import texts

#: The longest block of one record, in characters, and about how many bytes and at most how many rows a file holds.
SEGMENT_CHARS = 1 << 20
FILE_BYTES, RECORDS_A_FILE = 1 << 26, 2000
#: Records are read in batches of about so many bytes.
BATCH_BYTES = 1 << 24
ARCHIVED = "2024-01-01T00:00:00Z"
#: Stands for the id of a page that has none.
NO_PAGE = "none"
_HEAD_END = b"\r\n\r\n"
_CHUNK = 1 << 16


def payload_digests(pages: DataFrame) -> DataFrame:
    """Adds ``payload_bytes`` and ``payload_digest``, the bare base32 SHA-1 of the html in UTF-8; null is empty."""
    hexes = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))

    @F.pandas_udf("string")
    def base32(column):
        return column.map(lambda x: base64.b32encode(bytes.fromhex(x)).decode())

    return pages.select("page_id", "url", "html").withColumns({
        "payload_bytes": F.octet_length(F.coalesce("html", F.lit(""))).cast("long"), "payload_digest": base32(hexes)})


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, segment_chars: int = SEGMENT_CHARS) -> None:
    """Writes a record for each page: a response, or a revisit of the first page with the same payload.

    The page with the smallest page_id of those with one payload is the
    response.  Payloads of fewer than ``least_revisit_bytes`` are always
    responses.  Equal rows, pages that share an id and pages without one all get
    records of their own; a page without an id comes after all others.
    """
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(NO_PAGE)).alias("page")
    digested = payload_digests(pages)
    known = checkpointed(digested.select("page_id", page, "payload_bytes", "payload_digest").distinct())
    payload = ["payload_digest", "payload_bytes"]
    first = known.groupBy(*payload).agg(F.min("page_id").alias("first"))
    kinds = known.join(first, payload).select("page", *payload, F.expr(f"""
        if(page_id <=> first OR payload_bytes < {least_revisit_bytes}, NULL, first)""").alias("refers_to"))
    # The join has already put equal rows side by side.
    copy = F.row_number().over(Window.partitionBy("page", *payload).orderBy("payload_bytes"))
    records = digested.withColumn("page", page).join(kinds, ["page", *payload]).withColumn("copy", copy).mapInArrow(
        _records(segment_chars), "value string")
    mean = known.agg(F.avg("payload_bytes")).first()[0] or 0
    # Records end with two line breaks; the writer puts them after each row.
    records.write.option("lineSep", "\r\n\r\n").option(
        "maxRecordsPerFile", max(1, min(RECORDS_A_FILE, int(FILE_BYTES / (mean + 1))))).text(folder, compression="gzip")


def _records(segment_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(c).to_pylist() for c in ("page", "copy", "url", "payload_digest", "refers_to")}
            for block in texts(batch.column("html")):
                out = []
                for i, row in enumerate(block.rows):
                    page, copy, url, digest, refers_to = (values[row] for values in columns.values())
                    name = record_name(page, digest, copy)
                    out.extend(page_records(name, url, block.text(i).decode(), digest, refers_to, segment_chars))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])

    return run


def record_name(page: int | str, digest: str, copy: int = 1) -> str:
    """The id of a page's record; pages that share an id differ in the digest or are copies."""
    return f"<urn:page:{page}:{digest}{f':{copy}' if copy > 1 else ''}>"


def page_records(name: str, url: str | None, html: str, digest: str, refers_to: int | None,
                 segment_chars: int = SEGMENT_CHARS) -> Iterator[str]:
    """The record of a page, followed by its continuations if it is long; without their closing line breaks."""
    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    kind, more = "response", ""
    if refers_to is None:
        block = f"{status}Transfer-Encoding: chunked\r\n\r\n{_chunked(html)}"
    else:
        kind, block = "revisit", f"{status}\r\n"
        more = (f"WARC-Refers-To: {record_name(refers_to, digest)}\r\n"
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    target = re.sub(r"\s", "%20", url or "about:blank")
    parts = [block[i:i + segment_chars] for i in range(0, len(block), segment_chars)]
    for number, part in enumerate(parts, 1):
        if number == 1:
            head = (f"WARC-Type: {kind}\r\nWARC-Record-ID: {name}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
                    f"Content-Type: application/http;msgtype=response\r\n{more}")
        else:
            head = (f"WARC-Type: continuation\r\nWARC-Record-ID: {name[:-1]}/{number}>\r\n"
                    f"WARC-Segment-Origin-ID: {name}\r\n")
        if len(parts) > 1:
            head += f"WARC-Segment-Number: {number}\r\n"
            if number == len(parts):
                head += f"WARC-Segment-Total-Length: {len(block.encode())}\r\n"
        yield (f"WARC/1.1\r\n{head}WARC-Target-URI: {target}\r\nWARC-Date: {ARCHIVED}\r\n"
               f"Content-Length: {len(part.encode())}\r\n\r\n{part}")


def _chunked(text: str) -> str:
    parts = (text[i:i + _CHUNK] for i in range(0, len(text), _CHUNK))
    return "".join(f"{len(p.encode()):x}\r\n{p}\r\n" for p in parts) + "0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """Undoes the chunked transfer framing; extensions and trailers are ignored."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2:end + 2 + size])
        at = end + 2 + size
        if len(out[-1]) != size or body[at:at + 2] != b"\r\n":
            raise ValueError("a chunk is shorter or longer than it says")
        at += 2


def parse_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers, by lower-case name, and the block of each record, one at a time."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {version[:40]!r}")
        lines = iter(lambda: archive.readline().decode().rstrip("\r\n"), "")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        size = int(headers["content-length"])
        block = archive.read(size)
        if len(block) != size or archive.read(4) != _HEAD_END:
            raise ValueError(f"{headers['warc-record-id']} doesn't end where it says")
        yield headers, block


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(record_id, record_type, url, refers_to, digest, payload) of every record, continuations joined.

    A record whose segments are missing or don't add up to the stated length is an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    segments = files.mapInArrow(_segments, """origin string, number int, total long, record_type string, url string,
                                              refers_to string, digest string, block binary""")
    whole = segments.where("number = 0")
    parts = segments.where("number > 0").groupBy("origin").agg(
        F.max("total").alias("total"), *(F.max(c).alias(c) for c in ("record_type", "url", "refers_to", "digest")),
        F.array_sort(F.collect_list(F.struct("number", "block"))).alias("parts")).withColumn(
        "block", F.expr("aggregate(parts, cast('' AS binary), (all, p) -> concat(all, p.block))"))
    complete = F.expr("""if(octet_length(block) = total AND parts[size(parts) - 1].number = size(parts), block,
                            raise_error(concat('segments are missing of ', origin)))""")
    columns = ["origin", "record_type", "url", "refers_to", "digest", "block"]
    joined = whole.select(columns).union(parts.withColumn("block", complete).select(columns))
    return joined.mapInArrow(
        _payloads, "record_id string, record_type string, url string, refers_to string, digest string, payload binary")


_SEGMENT = pa.schema([("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()),
                      *((c, pa.string()) for c in ("record_type", "url", "refers_to", "digest")), ("block", pa.binary())])


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column("content"):
            packed = io.BytesIO(content.as_py())
            rows, size = [], 0
            for h, block in parse_records(gzip.open(packed) if packed.getbuffer()[:2] == b"\x1f\x8b" else packed):
                first = h["warc-type"] != "continuation"
                rows.append({
                    "origin": h["warc-record-id"] if first else h["warc-segment-origin-id"],
                    "number": int(h.get("warc-segment-number", 0)),
                    "total": int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None,
                    "record_type": h["warc-type"] if first else None, "url": h.get("warc-target-uri"),
                    "refers_to": h.get("warc-refers-to"), "digest": h.get("warc-payload-digest"), "block": block})
                size += len(block)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SEGMENT)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _SEGMENT)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = []
        for block in batch.column("block"):
            head, _, body = block.as_py().partition(_HEAD_END)
            payloads.append(dechunked(body) if b"transfer-encoding: chunked" in head.lower() else body)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("origin", "record_type", "url", "refers_to", "digest")), pa.array(payloads, pa.binary())],
            ["record_id", "record_type", "url", "refers_to", "digest", "payload"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all pages in the shared folder, reads them back, and tells what each record holds.

    Response payloads are measured and hashed anew; a revisit's are those of its response.
    """
    archive = f"{spark.conf.get('spark.checkpoint.dir')}/archives-{uuid.uuid4()}"
    write_archives(corpus_table(spark, folder, "pages"), archive)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads = [p.as_py() for p in batch.column("payload")]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(c) for c in ("record_id", "record_type", "refers_to", "digest")),
                pa.array([len(p) for p in payloads], pa.int64()),
                pa.array([base64.b32encode(hashlib.sha1(p).digest()).decode() for p in payloads], pa.string())],
                ["record_id", "record_type", "refers_to", "digest", "payload_bytes", "payload_digest"])

    page = lambda c: F.regexp_extract(c, r"urn:page:(-?\d+)", 1).try_cast("long")
    read = checkpointed(read_archives(spark, archive).mapInArrow(measured, """record_id string, record_type string,
        refers_to string, digest string, payload_bytes long, payload_digest string"""))
    read = read.withColumn("payload_digest", F.expr("""CASE WHEN record_type = 'revisit' OR digest = concat('sha1:', payload_digest)
        THEN payload_digest ELSE raise_error(concat('a payload was damaged: ', record_id)) END"""))
    sources = read.where("record_type = 'response'").select(
        F.col("record_id").alias("_source"), F.col("payload_bytes").alias("_bytes"), F.col("payload_digest").alias("_digest"))
    joined = read.join(sources, F.coalesce("refers_to", "record_id") == F.col("_source"), "left")
    return joined.select(page("record_id").alias("page_id"), F.col("_bytes").alias("payload_bytes"),
                         F.col("_digest").alias("payload_digest"), "record_type", page("refers_to").alias("refers_to"))
