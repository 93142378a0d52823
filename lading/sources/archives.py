"""Zip archives as tables: entry listing, data-entry choice and line framing.

A zip cannot be split, so one archive is read by one Python task; the
parallelism comes from many archives spread over the scan's partitions.
Python only unzips and frames: it reads the central directory, picks the
data entry, streams it in bounded chunks and hands numbered lines back to
the JVM through Arrow. Everything after that (parsing, dedup, joins) is
native Spark.

Files come as rows with their bytes in ``content``, or as a listing without
that column. The task that frames a listed file opens it by its ``path``, or
where its ``location`` says, and reads it in pieces, so files that a plan has filtered out are never
opened and an archive may be larger than a binary column can hold.

The data entry of an archive is the first entry, in stored order, whose
name has no ``/`` and contains ``.csv`` in any case. An archive that is not
a complete zip is ``bad_archive``; one without such an entry is
``no_csv_entry``. The file's own name plays no part.
"""

from __future__ import annotations

import io
import re
import sys
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lading.session import stored

# Functions of this module run inside Python workers; ship them by value so
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_ARCHIVE = "bad_archive"
NO_CSV_ENTRY = "no_csv_entry"
LINE_TOO_LONG = "line_too_long"

# Lines handed back to the JVM per Arrow batch.
CHUNK_ROWS = 8192
_READ_BYTES = 1 << 20
# Data entries up to this size are unpacked once and held; larger ones are unpacked to check them, then to read them.
HELD_BYTES = 64 << 20

SCAN_FIELDS = [
    T.StructField("path", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("entry_bytes", T.LongType()),
    T.StructField("error", T.StringType()),
]

ENTRY_FIELDS = [
    T.StructField("path", T.StringType()),
    T.StructField("entry_no", T.IntegerType()),
    T.StructField("entry", T.StringType()),
    T.StructField("entry_bytes", T.LongType()),
    T.StructField("chosen", T.BooleanType()),
]

FRAME_FIELDS = [
    T.StructField("path", T.StringType()),
    T.StructField("entry", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("bad_utf8", T.BooleanType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("elapsed_s", T.DoubleType()),
]


def is_data_entry(name: str) -> bool:
    """True for a top-level entry whose name contains ``.csv`` in any case."""
    return "/" not in name and ".csv" in name.lower()


def open_file(path: str):
    """A seekable reader of the file at ``path``, a plain path or a file-system URI.

    A file that cannot be opened raises, so Spark tries the task again.
    """
    scheme, authority, name = re.fullmatch(r"(?:([\w+.-]+):)?(?://([^/]*))?(/.*)", path, re.S).groups()
    if scheme in (None, "file"):
        return open(name, "rb")
    store, root = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/")
    return store.open_input_file(root.rstrip("/") + name)


def file_source(row: dict):
    """A seekable reader of one file, from its bytes or its path."""
    return io.BytesIO(row["content"]) if "content" in row else open_file(row.get("location") or row["path"])


def scan_file(row: dict):
    """``(data, entries, chosen, error)`` for one file.

    The chosen entry is decompressed and its checksum verified, so a damaged
    archive is refused before any of its lines is used. ``data`` opens it.
    """
    source = file_source(row)
    try:
        zf = zipfile.ZipFile(source)
        infos = zf.infolist()
    except Exception:
        return None, [], None, BAD_ARCHIVE
    chosen = next((i for i in infos if is_data_entry(i.filename)), None)
    if chosen is None:
        return None, infos, None, NO_CSV_ENTRY
    try:
        with zf.open(chosen) as f:
            if chosen.file_size <= HELD_BYTES:
                held = f.read()
                return lambda: io.BytesIO(held), infos, chosen, None
            while f.read(_READ_BYTES):
                pass
    except Exception:
        return None, [], None, BAD_ARCHIVE
    return lambda: zf.open(chosen), infos, chosen, None


def _carried(row, carry: Sequence[str]) -> dict:
    return {c: row[c] for c in carry}


def _scan_batches(batches: Iterator[pd.DataFrame], carry: Sequence[str]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            r = row._asdict()
            _, _, chosen, error = scan_file(r)
            out.append({"path": r["path"],
                        "entry": chosen.filename if chosen else None,
                        "entry_bytes": chosen.file_size if chosen else None,
                        "error": error, **_carried(r, carry)})
        yield pd.DataFrame(out, columns=["path", "entry", "entry_bytes", "error", *carry])


def _entry_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for row in pdf.to_dict("records"):
            path = row["path"]
            _, infos, chosen, error = scan_file(row)
            if error == BAD_ARCHIVE:
                continue
            for n, info in enumerate(infos, start=1):
                out.append((path, n, info.filename, info.file_size, info is chosen))
        yield pd.DataFrame(out, columns=["path", "entry_no", "entry", "entry_bytes", "chosen"])


def _decode(raw: bytes) -> tuple[str, bool]:
    """UTF-8 text of ``raw`` with U+FFFD for invalid sequences, and whether any were."""
    try:
        return raw.decode("utf-8"), False
    except UnicodeDecodeError:
        return raw.decode("utf-8", errors="replace"), True


def numbered_lines(raws: Iterable[bytes], max_bytes: int) -> Iterator[dict]:
    """The frame columns of an entry's lines, which come with or without their LF."""
    for n, raw in enumerate(raws, start=1):
        raw = raw.removesuffix(b"\n")
        text, bad = _decode(raw)
        yield {"line_no": n, "line": text, "bad_utf8": bad, "error": LINE_TOO_LONG if len(raw) > max_bytes else None}


def framed_batches(batches: Iterator[pa.RecordBatch], frame: Callable[[dict], Iterator[dict]],
                   schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows that ``frame`` yields for each file, handed on in batches of bounded size.

    A row without ``line_no`` tells of an entry's outcome. It comes after the entry's lines,
    when all were handed on for parsing, and gets number 0 and the time since work on the entry began.
    """
    for row in (row for batch in batches for row in batch.to_pylist()):
        started, clock = datetime.now(timezone.utc), time.perf_counter()
        out = []
        for framed in frame(row):
            if "line_no" in framed:
                out.append(framed)
                if len(out) >= CHUNK_ROWS:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            else:
                out.append({"line_no": 0, "bad_utf8": False, "started_at": started,
                            "elapsed_s": time.perf_counter() - clock, **framed})
                started, clock = datetime.now(timezone.utc), time.perf_counter()
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)


def _data_entry_rows(row: dict, max_bytes: int, carry: Sequence[str]) -> Iterator[dict]:
    data, _, chosen, error = scan_file(row)
    same = {"path": row["path"], "entry": chosen.filename if chosen else None, **_carried(row, carry)}
    if chosen is not None:
        with data() as f:
            for line in numbered_lines(f, max_bytes):
                yield line | same
    yield {"error": error, **same}


def _carry_fields(df: DataFrame, carry: Sequence[str]) -> list[T.StructField]:
    return [df.schema[c] for c in carry]


def archive_columns(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return files.select("path", *[c for c in files.columns if c in ("content", "location")], *carry)


def unpack_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the ``content`` of ``files`` to ``folder`` and return their listing, with each file's ``location``.

    A plan over the listing moves no bytes: a task opens the files it needs.
    Names are new ones, so any path can be stored and a repeated task harms nothing.
    """
    others = [c for c in files.columns if c != "content"]

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        for pdf in batches:
            locations = []
            for content in pdf["content"]:
                name = uuid.uuid4().hex
                with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                    out.write(content)
                locations.append(f"{folder}/{name}")
            yield pdf[others].assign(location=locations)

    schema = T.StructType([*_carry_fields(files, others), T.StructField("location", T.StringType())])
    return stored(files.mapInPandas(write, schema), "file-listing")


def scan_archives(files: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per file: ``path, entry, entry_bytes, error`` plus ``carry`` columns."""
    carry = list(carry)
    schema = T.StructType(SCAN_FIELDS + _carry_fields(files, carry))
    return archive_columns(files, carry).mapInPandas(lambda it: _scan_batches(it, carry), schema)


def list_entries(files: DataFrame) -> DataFrame:
    """Every entry of every readable archive, in stored order, the chosen one marked."""
    return archive_columns(files).mapInPandas(_entry_batches, T.StructType(ENTRY_FIELDS))


def frame_archives(files: DataFrame, max_bytes: int = 256, carry: Sequence[str] = ()) -> DataFrame:
    """Numbered lines of each archive's data entry, plus one status row per file.

    Rows with ``line_no`` 0 carry the archive status (``error`` null, or
    ``bad_archive`` / ``no_csv_entry``), when work on it began and the seconds
    from then until its last line was handed on. Rows with ``line_no`` >= 1 are the
    entry's lines split on LF, decoded as UTF-8 with replacement (CR kept),
    with ``error`` ``line_too_long`` when the raw bytes exceed ``max_bytes``
    and ``bad_utf8`` when the raw bytes were not valid UTF-8.
    """
    carry = list(carry)
    schema = T.StructType(FRAME_FIELDS + _carry_fields(files, carry))
    arrow = to_arrow_schema(schema)
    return archive_columns(files, carry).mapInArrow(
        lambda it: framed_batches(it, lambda row: _data_entry_rows(row, max_bytes, carry), arrow), schema)


def status_rows(framed: DataFrame) -> DataFrame:
    return framed.where(F.col("line_no") == 0).drop("line", "bad_utf8")


def line_rows(framed: DataFrame) -> DataFrame:
    return framed.where(F.col("line_no") > 0)


def framed_after_header(framed: DataFrame) -> DataFrame:
    """Status rows and every line after line 1, for one pass over both."""
    return framed.where(F.col("line_no") != 1)
