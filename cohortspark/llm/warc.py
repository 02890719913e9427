"""WARC archives of web pages: a writer with revisit records, and a reader that salvages damaged files.

Spark's text writer stores the records: the two line ends that close a WARC record are its line
separator, so archives appear whole or not at all in any store that Spark can write.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortspark.session import written

CLOSE = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
VERSION = re.compile(rb"WARC/\d+\.\d+\r?\n")
#: Where a record can begin: a gzip member or a version line.
BEGIN = re.compile(rb"\x1f\x8b\x08|WARC/\d+\.\d+\r?\n")
#: Bytes of payload that leave a worker together.
BATCH_BYTES = 8 << 20


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response record, or a revisit record of ``original`` without the payload; CLOSE must follow."""
    block = HTTP_HEAD if original is not None else HTTP_HEAD + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        # Not in the standard, which allows further fields: tells a revisit's size without its original.
        "WARC-Payload-Length": str(len(payload)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": SAME_PAYLOAD}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block


class Found(NamedTuple):
    """A record, or a gap of quarantined bytes with the reason and no fields."""

    offset: int
    length: int
    fields: dict[str, str] | None
    block: bytes
    reason: str | None


def parse_record(data: bytes, at: int, compressed: bool = False) -> tuple[dict[str, str], bytes, int]:
    """Fields, block and end of the record at ``at``; ValueError says which check failed."""
    if data[at : at + 2] == b"\x1f\x8b" and not compressed:
        member = zlib.decompressobj(31)
        try:
            plain = member.decompress(data[at:] if at else data)
        except zlib.error:
            raise ValueError("damaged gzip member") from None
        if not member.eof:
            raise ValueError("gzip member is cut off")
        fields, block, end = parse_record(plain, 0, True)
        if end != len(plain):
            raise ValueError("gzip member holds more than a record")
        return fields, block, len(data) - len(member.unused_data)
    version = VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    head_end = data.find(CLOSE, version.end() - 2)
    if head_end < 0:
        raise ValueError("header is cut off")
    lines = data[version.end() : head_end].decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, sep, v in (line.partition(":") for line in lines) if sep}
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("no content length")
    start = head_end + len(CLOSE)
    end = start + int(fields["content-length"])
    if data[end : end + len(CLOSE)] != CLOSE:
        raise ValueError("record does not end where it says")
    block = data[start:end]
    digest = fields.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != sha1_base32(block):
        raise ValueError("block does not match its digest")
    return fields, block, end + len(CLOSE)


def salvage(data: bytes) -> Iterator[Found]:
    """All sound records of an archive, plain or gzip, and the byte gaps between them.

    After a failed check the next gzip member or version line that starts a sound record is
    sought, so damage costs only the records it touches.
    """
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            fields, block, end = parse_record(data, at)
        except ValueError as failed:
            if gap is None:
                gap, reason = at, str(failed)
            following = BEGIN.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield Found(gap, at - gap, None, b"", reason)
            gap = None
        yield Found(at, end - at, fields, block, None)
        at = end
    if gap is not None:
        yield Found(gap, len(data) - gap, None, b"", reason)


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z", records_per_file: int = 10_000) -> None:
    """Write a record per row of ``pages`` (``page_id, url, html``); a null html is an empty payload.

    Of equal payloads the one with the largest page_id is stored, the others revisit it.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = rows.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written first, so that Spark can split the join where one payload has very many pages.
    joined = rows.join(written(repeated, "repeated-payloads"), "digest", "left")

    def build(batches):
        for batch in batches:
            records, size = [], 0
            for page_id, url, data, original in zip(*batch.columns):
                page_id, original = page_id.as_py(), original.as_py()
                records.append(build_record(page_id, url.as_py(), data.as_py(), None if original == page_id else original, date))
                size += len(records[-1])
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                    records, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    records = joined.select("page_id", "url", "payload", "original").mapInArrow(build, "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", CLOSE.decode()).option("maxRecordsPerFile", records_per_file).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record and per quarantined gap of every archive in ``folder``.

    ``path, offset, length`` say where it lies.  A gap has a ``reason`` and nothing else.  The
    payload is what follows the HTTP header; a revisit has none, but its original's digest and length.
    """
    kinds = [("path", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("reason", pa.string()), ("record_type", pa.string()),
             ("record_id", pa.string()), ("refers_to", pa.string()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]

    def row(path: str, found: Found) -> tuple:
        if found.fields is None:
            return path, found.offset, found.length, found.reason, *[None] * 7
        name = found.fields.get
        kind = name("warc-type")
        payload = found.block.partition(CLOSE)[2] if name("content-type", "").startswith("application/http") else found.block
        if kind == "revisit":
            size = name("warc-payload-length", "")
            digest, size, payload = name("warc-payload-digest", "").removeprefix("sha1:"), int(size) if size.isdecimal() else None, None
        else:
            digest, size = sha1_base32(payload), len(payload)
        return path, found.offset, found.length, None, kind, name("warc-record-id"), name("warc-refers-to"), name("warc-target-uri"), digest, size, payload

    def read(batches):
        for batch in batches:
            for path, content in zip(*batch.columns):
                rows, size = [], 0
                for found in salvage(content.as_py()):
                    rows.append(row(path.as_py(), found))
                    size += found.length
                    if size > BATCH_BYTES:
                        yield table(rows)
                        rows, size = [], 0
                if rows:
                    yield table(rows)

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)], [n for n, _ in kinds])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(read, "path string, offset long, length long, reason string, record_type string, record_id string, "
                                  "refers_to string, url string, payload_digest string, payload_bytes long, payload binary")


def page_number(record_id: str):
    """The page_id that a record id of ``write_archives`` names."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).cast("long")
