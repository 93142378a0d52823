"""Write page captures to WARC archives, and put their records together again.

Each capture becomes three records: its request, its response and a metadata
record. The request and the metadata name the response as concurrent. Of
captures with equal payloads, the one with the smallest id keeps the payload,
and the others become ``revisit`` records that refer to it.

Reading goes by record. ``assemble`` joins records through their concurrent-to
identifiers, which may stand on either side and in other files, and returns one
nested row for each response or revisit.

A payload's copies are found by digest. Their ids are first reduced within
random parts of a digest, so that a payload on a third of all pages meets in no
single task. Tasks write archives of bounded size under new names, and only the
files of the attempt that counted are listed.

A null payload counts as empty and a null URL is left out of the headers. Rows
equal in id and payload form one capture. A capture without an id refers to the
smallest id with its payload, and is a response if there is none. An archive
that breaks off or holds other data raises ``ValueError``. Requests and metadata
without a response are left out of the assembled rows.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import time
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.session import fresh_dir, stored

#: Random parts in which the copies of a payload are counted first.
SALTS = 1024
#: Compressed bytes after which a task begins a new archive.
ARCHIVE_BYTES = 1 << 30
#: Payload bytes read at once, and records returned together.
READ_BYTES, RECORDS = 1 << 20, 1000
#: Characters that stay as they are in a URL written to a header line.
URL_SAFE = "".join(map(chr, range(33, 127)))

RECORD = ("type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
          "head string, text string, payload binary, payload_bytes bigint, payload_digest string")
ANSWERS = ("response", "revisit")


# Writing

def with_originals(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``captures`` with ``sha1`` and ``original``, the smallest id that has the same payload.

    ``original`` is null for a payload that occurs once or has under ``least_bytes`` bytes.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = captures.select("capture_id", "url", payload.alias("payload")).withColumns({
        "sha1": F.sha1("payload"), "salt": F.pmod(F.xxhash64("capture_id"), F.lit(SALTS))})
    some = rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1", "salt").agg(
        F.min("capture_id").alias("first"), F.count("*").alias("n"))
    copied = some.groupBy("sha1").agg(F.min("first").alias("original"), F.sum("n").alias("n")).where("n > 1")
    found = some.select("sha1", "salt").join(copied.drop("n"), "sha1")
    return rows.join(found.hint("shuffle_hash"), ["sha1", "salt"], "left").drop("salt")


def record(kind: str, record_id: str, date: str, block: bytes, **headers: str | None) -> bytes:
    """One record as a gzip member; underscores in header names stand for hyphens."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{record_id}>", f"WARC-Date: {date}",
             *[f"{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None],
             f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return (packer.compress("\r\n".join(lines).encode()) + packer.compress(block) + packer.compress(b"\r\n\r\n")
            + packer.flush())


def record_id(kind: str, capture: int | None, sha1: str) -> str:
    """The same identifier for the same capture and payload; a new one without a capture id."""
    return str(uuid.uuid4() if capture is None else uuid.uuid5(uuid.NAMESPACE_OID, f"{kind} {capture} {sha1}"))


def transaction(capture: int | None, url: str | None, payload: bytes, sha1: str, original: int | None,
                date: str) -> bytes:
    """The records of one capture."""
    revisit = original is not None and original != capture
    uri = None if url is None else quote(url, safe=URL_SAFE)
    try:
        parts = urlsplit(uri or "")
    except ValueError:
        parts = urlsplit("")
    target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    request = f"GET {target} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n".encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"captureId": capture, "refersToCaptureId": original if revisit else None}
    text = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None).encode()
    answer = record_id("response", capture, sha1)
    beside = {"WARC_Concurrent_To": f"<urn:uuid:{answer}>", "WARC_Target_URI": uri}
    about = {"WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
             "Content_Type": "application/http; msgtype=response"}
    if revisit:
        about |= {"WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  "WARC_Refers_To": f"<urn:uuid:{record_id('response', original, sha1)}>"}
    return b"".join([
        record("request", record_id("request", capture, sha1), date, request,
               Content_Type="application/http; msgtype=request", **beside),
        record("revisit" if revisit else "response", answer, date, head + (b"" if revisit else payload), **about),
        record("metadata", record_id("metadata", capture, sha1), date, text, Content_Type="application/warc-fields",
               **beside)])


def write_archives(captures: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``captures`` (``capture_id``, ``url``, ``payload``) to ``folder``; returns the archives' ``file`` names.

    ``folder`` is a path or URI that every executor reaches. Payloads under
    ``least_bytes`` bytes are always written in full.
    """
    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        date = time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())
        out, names = None, []
        try:
            for batch in batches:
                for row in zip(*[batch.column(c) for c in ("capture_id", "url", "payload", "sha1", "original")]):
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        names.append(f"captures-{uuid.uuid4().hex}.warc.gz")
                        out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                    out.write(transaction(*[value.as_py() for value in row], date))
        finally:
            if out is not None:
                out.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array([f"{folder}/{name}" for name in names], pa.string())})

    return stored(with_originals(captures, least_bytes).mapInArrow(write, "file string"), "archive-names")


# Reading

def head_lines(source: io.BufferedReader, left: int | None = None) -> tuple[list[bytes], int]:
    """Lines up to an empty one, and their length in bytes with it; at most ``left`` bytes are read."""
    lines, size = [], 0
    while left is None or size < left:
        line = source.readline() if left is None else source.readline(left - size)
        size += len(line)
        if line in (b"\r\n", b"\n", b""):
            break
        lines.append(line.rstrip(b"\r\n"))
    return lines, size


def named(lines: list[bytes]) -> dict[str, str]:
    """Header values by lower-case name, the first of each."""
    found: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found.setdefault(name.strip().lower(), value.strip())
    return found


def read_archive(source: io.BufferedReader, payloads: bool) -> Iterator[dict]:
    """The records of an uncompressed archive stream."""
    while True:
        lines, size = head_lines(source)
        if not size:
            return
        if not lines:
            continue
        headers = named(lines[1:])
        if not lines[0].startswith(b"WARC/") or not headers.get("content-length", "").isdecimal():
            raise ValueError("this is not a WARC record")
        kind, left = headers.get("warc-type"), int(headers["content-length"])
        row = {"type": kind, "record_id": headers.get("warc-record-id"), "date": headers.get("warc-date"),
               "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
               "target_uri": headers.get("warc-target-uri")}
        if headers.get("content-type", "").startswith("application/http"):
            http, size = head_lines(source, left)
            row["head"] = b"\r\n".join(http).decode("utf-8", "replace")
            left -= size
        sha1, n, kept = hashlib.sha1(), left, []
        while left:
            piece = source.read(min(left, READ_BYTES))
            if not piece:
                raise ValueError("the archive breaks off within a record")
            left -= len(piece)
            sha1.update(piece)
            if payloads or kind not in ANSWERS:
                kept.append(piece)
        if kind == "revisit":
            # Its payload was left out: the headers tell what it was.
            length = named(http[1:]).get("content-length", "") if "head" in row else ""
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
            row |= {"payload_bytes": int(length) if length.isdecimal() else None, "payload_digest": digest or None}
        else:
            row |= {"payload_bytes": n, "payload_digest": base64.b32encode(sha1.digest()).decode()}
            if kind == "response":
                row["payload"] = b"".join(kept) if payloads else None
            else:
                row["text"] = b"".join(kept).decode("utf-8", "replace")
        yield row


def read_records(files: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives named in ``file``, gzip-compressed or plain.

    Without ``payloads``, those of responses are read and measured but not returned.
    """
    names = [field.split()[0] for field in RECORD.split(", ")]
    types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
    schema = pa.schema([(name, types.get(name, pa.string())) for name in names])

    def read(batches):
        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, path = fs.FileSystem.from_uri(file)
                with store.open_input_stream(path, compression=None) as raw:
                    source = io.BufferedReader(raw, READ_BYTES)
                    if source.peek(2)[:2] == b"\x1f\x8b":
                        source = io.BufferedReader(gzip.GzipFile(fileobj=source), READ_BYTES)
                    rows, held = [], 0
                    try:
                        for row in read_archive(source, payloads):
                            rows.append(row)
                            held += len(row.get("payload") or b"")
                            if len(rows) >= RECORDS or held >= 16 * READ_BYTES:
                                yield pa.RecordBatch.from_pylist(rows, schema)
                                rows, held = [], 0
                    except (ValueError, EOFError, OSError, zlib.error) as problem:
                        raise ValueError(f"{file}: {problem}") from problem
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return files.repartition(max(1, files.count())).mapInArrow(read, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """One row for each response or revisit, with its ``requests`` and ``metadata`` as arrays."""
    answers = records.where(F.col("type").isin(*ANSWERS))
    others = records.where(F.col("type").isin("request", "metadata")).select(
        "type", "record_id", "concurrent_to", "date", "head", "text")
    # Some archives name the request in the response, not the other way round.
    links = answers.where("concurrent_to is not null").select(
        F.col("concurrent_to").alias("record_id"), F.col("record_id").alias("answer")).distinct()
    alone = others.where("concurrent_to is null").join(links, "record_id")
    joined = others.where("concurrent_to is not null").withColumn("answer", F.col("concurrent_to")).unionByName(alone)
    part = F.struct("record_id", "date", "head", "text")
    beside = joined.groupBy("answer").agg(
        F.array_sort(F.collect_set(F.when(F.col("type") == "request", part))).alias("requests"),
        F.array_sort(F.collect_set(F.when(F.col("type") == "metadata", part))).alias("metadata"))
    return (answers.dropDuplicates(["record_id"]).drop("text", "concurrent_to")
            .join(beside, F.col("record_id") == F.col("answer"), "left").drop("answer"))


def archived_captures(captures: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``captures`` to archives in a new shared folder, read them back and describe each capture.

    Returns ``capture_id``, ``payload_bytes``, ``payload_digest`` (base-32
    SHA-1), ``record_type`` and ``refers_to``, the capture that holds the payload of a revisit.
    """
    files = write_archives(captures, fresh_dir(captures.sparkSession, "archives"), least_bytes)
    # Requests, responses and metadata are looked up apart, so the archives are read only once.
    records = stored(read_records(files, payloads=False), "archive-records")
    fields = F.str_to_map(F.col("metadata")[0]["text"], F.lit("\r\n"), F.lit(": "))
    return assemble(records).withColumn("fields", fields).select(
        F.col("fields")["captureId"].cast("bigint").alias("capture_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("fields")["refersToCaptureId"].cast("bigint").alias("refers_to"))
