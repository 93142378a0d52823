"""WARC archives: round trips of made-up pages, and archives laid out as other writers do."""

from __future__ import annotations

import base64
import hashlib

import pytest

from lading.llm import web_archives

PAGES = [(5, "http://a.example/x?q=1", "<p>same</p>"), (3, "http://b.example/ü |", "<p>same</p>"),
         (9, None, "<p>same</p>"), (1, "http://[bad", None), (2, "", ""), (7, "http://c.example/", "é" * 400_000),
         (8, "a\r\nb: c", "WARC/1.1\r\n\r\n"), (3, "http://b.example/ü |", "<p>same</p>"),
         (None, "http://d.example/", "no id"), (None, "http://e.example/", "<p>same</p>")]


def frame(spark, rows):
    return spark.createDataFrame([(*row, "clashing") for row in rows],
                                 "capture_id bigint, url string, payload string, sha1 string")


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def test_captures_come_back_with_copies_as_revisits(spark):
    found = {tuple(r) for r in web_archives.archived_captures(frame(spark, PAGES)).collect()}
    first = {"<p>same</p>": 3, "": 1}
    expected = set()
    for i, _, html in PAGES:
        original = first.get(html or "", i)
        kind = "response" if original == i else "revisit"
        expected.add((i, len((html or "").encode()), digest(html), kind, None if original == i else original))
    assert found == expected


def test_small_payloads_are_written_in_full(spark):
    found = web_archives.archived_captures(frame(spark, PAGES), least_bytes=12).collect()
    assert {r.record_type for r in found} == {"response"}


def test_no_pages_give_no_captures(spark):
    assert web_archives.archived_captures(frame(spark, []).limit(0)).count() == 0


def test_payloads_and_requests_are_joined(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(web_archives, "ARCHIVE_BYTES", 1)
    files = web_archives.write_archives(frame(spark, PAGES[:6]).coalesce(1), scratch_dir)
    assert files.count() > 1
    rows = web_archives.assemble(web_archives.read_records(files)).collect()
    assert sorted(bytes(r.payload).decode() for r in rows if r.type == "response") == sorted(
        ["<p>same</p>", "", "é" * 400_000])
    assert all(len(r.requests) == len(r.metadata) == 1 for r in rows)
    assert {r.requests[0].head.split("\r\n")[0] for r in rows} >= {"GET /x?q=1 HTTP/1.1", "GET / HTTP/1.1"}


def plain(kind, name, block, *more):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def test_archives_of_other_writers(spark, scratch_dir):
    http = "Content-Type: application/http"
    request = plain("request", "urn:q", b"GET / HTTP/1.1\r\n\r\n", http)
    answer = plain("response", "urn:r", b"HTTP/1.1 200 OK\r\n\r\nbody", http, "WARC-Concurrent-To: <urn:q>")
    note = plain("metadata", "urn:m", b"k: v", "warc-concurrent-to: <urn:r>")
    stray = plain("metadata", "urn:s", b"k: v", "WARC-Concurrent-To: <urn:gone>")
    paths = [f"{scratch_dir}/{n}.warc" for n in ("a", "b", "cut")]
    for path, data in zip(paths, [plain("warcinfo", "urn:i", b"") + answer, note + request + stray, answer[:-12]]):
        with open(path, "wb") as out:
            out.write(data)
    named = spark.createDataFrame([(p,) for p in paths], "file string")
    row, = web_archives.assemble(web_archives.read_records(named.where("file not like '%cut%'"))).collect()
    assert (row.record_id, bytes(row.payload), row.requests[0].record_id, row.metadata[0].text) == (
        "<urn:r>", b"body", "<urn:q>", "k: v")
    with pytest.raises(Exception, match="breaks off"):
        web_archives.read_records(named).collect()
