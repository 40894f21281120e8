"""Exact round trip of small invented pages through WARC files."""

from __future__ import annotations

import base64
import gzip
import hashlib
import glob

from autostar.llm.warc import archive_pages, read_warc, write_warc


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pages():
    htmls = ["<p>é</p>", None, "", "a\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "\n", "\r\n", "漢字🙂" * 700, "no end\r", "<p>é</p>", "x" * 5000, "\n\n\n" * 900]
    return [(i, None if i == 3 else f"http://a.example/{i} b\n", h, "x") for i, h in enumerate(htmls * 2)]


def test_round_trip(spark, tmp_path):
    rows = pages()
    table = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)
    path = str(tmp_path / "warc")
    write_warc(table, path, min_revisit_bytes=2, chunk_bytes=1000)
    payloads = {i: (h or "").encode() for i, _, h, _ in rows}
    last = {p: i for i, p in sorted(payloads.items())}
    chunks: dict = {}
    for r in read_warc(spark, path).collect():
        chunks.setdefault(r.page_id, {})[r.chunk] = r
        assert len(r.payload) <= 1000
    assert set(chunks) == set(payloads)
    for i, payload in payloads.items():
        parts = [chunks[i][k] for k in range(1, len(chunks[i]) + 1)]
        end = parts[-1]
        assert [p.is_last for p in parts] == [False] * (len(parts) - 1) + [True]
        assert (end.payload_bytes, end.payload_digest) == (len(payload), digest(payload))
        revisit = len(payload) >= 2 and last[payload] != i
        assert (end.record_type, end.refers_to) == (("revisit", last[payload]) if revisit else ("response", None))
        assert b"".join(p.payload for p in parts) == (b"" if revisit else payload)


def test_files_are_whole_records(spark, tmp_path):
    table = spark.createDataFrame(pages(), "page_id long, url string, html string, payload string").coalesce(1)
    write_warc(table, str(tmp_path / "warc"), chunk_bytes=1000)
    seen = 0
    for name in glob.glob(str(tmp_path / "warc" / "part-*")):
        data = gzip.open(name).read()
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(x.split(b": ", 1) for x in head.split(b"\r\n")[1:])
            size = int(fields[b"Content-Length"])
            assert head.startswith(b"WARC/1.1\r\n") and rest[size : size + 4] == b"\r\n\r\n"
            data, seen = rest[size + 4 :], seen + 1
    assert seen > 22


def test_empty_payloads_and_tables(spark):
    table = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, None, "x")], "page_id long, url string, html string")
    got = {r.page_id: (r.record_type, r.refers_to) for r in archive_pages(table).collect()}
    assert got == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None)}
    assert archive_pages(table.limit(0)).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = [(1, "u", "a")] * 3 + [(None, "u", "a"), (None, "u", "b"), (None, "v", "b"), (2, "u", "c")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = [(r.page_id, r.record_type, r.refers_to) for r in archive_pages(table).collect()]
    assert sorted(got, key=str) == sorted([(1, "response", None)] * 3 + [(None, "revisit", 1)] + [(None, "response", None)] * 2 + [(2, "response", None)], key=str)
