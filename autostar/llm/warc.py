"""Web pages as WARC archives, in records of bounded size.

A payload longer than a chunk is written as WARC segments: a response record, then
continuation records that name it and their number. Both directions work on a table of
(page, chunk number) rows that carry the digest of the payload so far, so no step
holds a whole archive, and none builds a record from a whole payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autostar.sources.storage import delete_path, new_work_path

CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def _base32(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _record_id(page_id: int | str, number: int = 1) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'page {page_id} segment {number}')}>"


def _cuts(data: memoryview, size: int) -> Iterator[memoryview]:
    """Pieces of at most ``size`` bytes that never cut a UTF-8 character; one empty piece for no data."""
    at = 0
    while True:
        end = min(len(data), at + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end
        if at >= len(data):
            return


def _payload(batch: pa.RecordBatch, column: str, i: int) -> memoryview:
    value = batch.column(column)[i]
    return memoryview(value.as_buffer() if value.is_valid else b"").cast("B")


def _segments(page: dict, data: memoryview, chunk_bytes: int, date: str) -> Iterator[bytes]:
    """The WARC records of one page, each without the line end that closes it."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
    page_id, name = ("", f"without id {uuid.uuid4()}") if page["page_id"] is None else (page["page_id"], page["page_id"])
    common = f"WARC-Date: {date}\r\nWARC-Target-URI: {uri}\r\nPage-ID: {page_id}\r\n"
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    whole = f"WARC-Payload-Digest: sha1:{digest}\r\nPayload-Length: {page['payload_bytes']}\r\n"
    whole += "Content-Type: application/http;msgtype=response\r\n"
    revisit = page["refers_to"] is not None
    pieces = [data[:0]] if revisit else list(_cuts(data, chunk_bytes))
    for number, piece in enumerate(pieces, 1):
        head = f"WARC/1.1\r\nWARC-Record-ID: {_record_id(name, number)}\r\n{common}"
        block = _HTTP if number == 1 else b""
        if revisit:
            head += f"WARC-Type: revisit\r\n{whole}WARC-Profile: {_PROFILE}\r\n"
            head += f"WARC-Refers-To: {_record_id(page['refers_to'])}\r\nRefers-To-Page-ID: {page['refers_to']}\r\n"
        elif number == 1:
            head += f"WARC-Type: response\r\n{whole}"
        else:
            head += f"WARC-Type: continuation\r\nWARC-Segment-Origin-ID: {_record_id(name)}\r\n"
        if len(pieces) > 1:
            head += f"WARC-Segment-Number: {number}\r\n"
            if number == len(pieces):
                head += f"WARC-Segment-Total-Length: {len(_HTTP) + len(data)}\r\n"
        head += f"Content-Length: {len(block) + len(piece)}\r\n\r\n"
        yield b"".join((head.encode("utf-8"), block, piece, b"\r\n"))


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES, date: str | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files below ``path``.

    The payload is the html in UTF-8, a null one is empty. Of pages whose payloads are equal and
    have at least ``min_revisit_bytes`` bytes, that with the largest ``page_id`` is stored as response and
    the others as revisits of it; all shorter payloads are responses. Every row is archived once, also with a null
    ``page_id``; rows that repeat one have equal record ids. A null url becomes about:blank. Other columns
    are ignored; no pages make no records.
    """
    spark, work = pages.sparkSession, new_work_path(pages.sparkSession, "originals")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    rows = rows.select("*", F.octet_length("payload").cast("bigint").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"))
    same = ["payload_digest", "payload_bytes"]
    groups = rows.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy(*same)
    groups = groups.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1 and original is not null")
    groups.drop("n").write.parquet(work)
    other = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    rows = rows.join(spark.read.parquet(work), same, "left").withColumn("refers_to", F.when(other, F.col("original"))).drop("original")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            facts = batch.drop_columns(["payload"]).to_pylist()
            for i, page in enumerate(facts):
                for record in _segments(page, _payload(batch, "payload", i), chunk_bytes, date):
                    rows.append(record)
                    size += len(record)
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()).view(pa.string())], ["value"])
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()).view(pa.string())], ["value"])

    records = rows.mapInArrow(run, "value string")
    records.write.option("lineSep", "\r\n").option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").text(path)
    delete_path(spark, work)


def _page_id(fields: dict[str, str]) -> int | None:
    return int(fields["Page-ID"]) if fields["Page-ID"] else None


class _Reader:
    """Takes the lines of WARC files in turn and returns a chunk row at the end of each record."""

    def __init__(self):
        self.head: list[bytes] = []
        self.left = -1  # bytes of the block to come; -1 between records
        self.page: dict = {}

    def line(self, line: bytes) -> dict | None:
        if self.left < 0:
            if line not in (b"\r", b""):
                self.head.append(line)
                return None
            if not self.head:
                return None
            fields = dict(x.decode("utf-8").rstrip("\r").split(": ", 1) for x in self.head[1:])
            self.head, self.left, self.block = [], int(fields["Content-Length"]), []
            self.in_http = fields["WARC-Type"] != "continuation"
            if self.in_http:
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                other = fields.get("Refers-To-Page-ID")
                self.sha1, self.chunk, self.seen = hashlib.sha1(), 0, 0
                self.page = {"page_id": _page_id(fields), "record_type": fields["WARC-Type"], "refers_to": other and int(other)}
                self.whole = (int(fields["Payload-Length"]), digest)
            elif _page_id(fields) != self.page["page_id"]:
                raise ValueError(f"a continuation of page {fields['Page-ID']} does not follow its response")
            return self.end() if not self.left else None
        data = line + b"\n"
        part = data[: self.left]
        self.left -= len(part)
        if self.in_http:
            self.in_http = part != b"\r\n"
        else:
            self.block.append(part)
        return self.end() if not self.left else None

    def end(self) -> dict:
        self.left = -1
        payload = b"".join(self.block)
        self.sha1.update(payload)
        self.seen += len(payload)
        self.chunk += 1
        size, digest = self.seen, _base32(self.sha1)
        last = self.page["record_type"] == "revisit" or size == self.whole[0]
        if self.page["record_type"] == "revisit":
            size, digest = self.whole
        elif last and digest != self.whole[1]:
            raise ValueError(f"the payload of page {self.page['page_id']} does not have the digest in its header")
        return self.page | {"chunk": self.chunk, "is_last": last, "payload": payload, "payload_bytes": size, "payload_digest": digest}


_CHUNKS = "page_id bigint, record_type string, refers_to bigint, chunk int, is_last boolean, payload binary, payload_bytes bigint, payload_digest string"
_ARROW = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk", pa.int32()), ("is_last", pa.bool_()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The chunk rows of archives written by :func:`write_warc`.

    ``page_id`` and ``chunk`` (from 1) identify a row; ``payload`` is the chunk; ``payload_bytes``
    and ``payload_digest`` cover the payload up to its end, so those of the row with ``is_last`` are
    the page's. A revisit has one row without payload, with the figures of its full payload and, in
    ``refers_to``, the page that holds it. Payloads are checked against their headers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, size = _Reader(), [], 0
        for batch in batches:
            for value in batch.column(0):
                row = reader.line(value.as_py())
                if row:
                    rows.append(row)
                    size += len(row["payload"]) + 100
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW)

    # Gzipped files are never split, so every task sees whole records in order.
    lines = spark.read.schema("value string").option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(run, _CHUNKS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in a new folder of the work area, read the archives back and return a row per page:
    ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``."""
    path = new_work_path(pages.sparkSession, "warc")
    write_warc(pages, path)
    found = read_warc(pages.sparkSession, path).where("is_last")
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
