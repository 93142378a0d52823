"""Activities that the regular import passes over, checked against archives read whole by plain Python."""

from __future__ import annotations

import io
import struct
import zipfile
import zlib

import pandas as pd
import pytest

import archive_oracle as O
from conftest import data_root
from lading.plans import leftovers
from lading.sources.leftovers import frame_skipped_entries, frame_truncated

LINES = b"id,name,time,obs\n" + b"".join(b"%d,Name %d,1-2-24 3:4:5,x\n" % (i, i * i) for i in range(2000))


def _lines(data: bytes, ended: bool) -> list[tuple[int, str]]:
    pieces = data.split(b"\n")
    last = pieces.pop()
    pieces += [last] if last and not ended else []
    return [(n, p.decode("utf-8", "replace")) for n, p in enumerate(pieces, start=1)]


def _zip(entries, method=zipfile.ZIP_DEFLATED, streamed=False) -> bytes:
    out = io.BytesIO()
    if streamed:
        # A writer that cannot seek stores an entry's sizes behind it.
        out.seekable, out.seek = lambda: False, None
        out.tell = lambda: (_ for _ in ()).throw(OSError())
    with zipfile.ZipFile(out, "w", method) as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return out.getvalue()


def _framed(spark, frame, files):
    rows = frame(spark.createDataFrame(files, "path string, content binary")).collect()
    lines, status = {}, {}
    for r in rows:
        key = (r.path, r.entry_no) if "entry_no" in r else r.path
        if r.line_no:
            lines.setdefault(key, []).append((r.line_no, r.line))
        else:
            status[key] = r.error
    return lines, status


@pytest.mark.parametrize("method, streamed", [(zipfile.ZIP_DEFLATED, False), (zipfile.ZIP_DEFLATED, True),
                                              (zipfile.ZIP_STORED, False)])
def test_truncated_archive_keeps_its_ended_lines(spark, method, streamed):
    # Made-up archives, cut off at different places.
    whole = _zip([("docs/a.csv", b"other\n"), ("readme", b"x" * 99), ("Data.CSV.txt", LINES + b"7,last"), ("b.csv", b"no\n")],
                 method, streamed)
    start = whole.index(b"Data.CSV.txt") + len("Data.CSV.txt")
    end = whole.index(b"PK", start)
    cuts = [0, 20, start - 3, start, start + 10, (start + end) // 2, end - 1, end, end + 40]
    lines, status = _framed(spark, frame_truncated, [(str(c), whole[:c]) for c in cuts])
    for cut in cuts:
        if cut < start:
            assert status[str(cut)] == "bad_archive" and str(cut) not in lines
            continue
        packed = whole[start:min(cut, end)]
        data = packed if method == zipfile.ZIP_STORED else zlib.decompressobj(-15).decompress(packed)
        assert status[str(cut)] is None
        assert lines.get(str(cut), []) == _lines(data, ended=cut < end)
    assert len(lines[str(end)]) == 2002 > len(lines[str((start + end) // 2)]) > 10


def test_damaged_data_is_not_recovered(spark):
    # Made-up archives: a wrong checksum, invalid packed data, an encrypted entry, leading bytes, no data entry.
    good = _zip([("a.csv", LINES)])
    wrong, encrypted, invalid = bytearray(good), bytearray(good), bytearray(good)
    wrong[14] ^= 1
    encrypted[6] |= 1
    invalid[35:60] = b"\xff" * 25
    files = {"wrong": wrong, "encrypted": encrypted, "invalid": invalid, "leading": b"x" + good, "none": _zip([("a.txt", b"1")]),
             "empty": b""}
    lines, status = _framed(spark, frame_truncated, [(n, bytes(c)) for n, c in files.items()])
    assert lines == {} and status == dict.fromkeys(files, "bad_archive")


def test_skipped_entries(spark):
    # Made-up archives; two entries share a name, and one is damaged.
    with pytest.warns(UserWarning, match="Duplicate name"):
        many = _zip([("in/x.CSV", b"h\n1"), ("a.csv", b"h\n"), ("b.csv", b"h\n2\n"), ("b.csv", b"h\n3\n"), ("x.csv/", b""),
                     ("x.csv/n.txt", b"h\n"), ("c.csv", b"")])
    damaged = _zip([("a.csv", b"h\n"), ("b.csv", b"damage me\n"), ("c.csv", b"h\n5\n")], zipfile.ZIP_STORED).replace(b"damage", b"xamage")
    lines, status = _framed(spark, frame_skipped_entries, [
        ("many", many), ("damaged", damaged), ("folder only", _zip([("in/a.csv", b"h\n4")])), ("one", _zip([("a.csv", LINES)])),
        ("cut", many[:-9]), ("empty", b"")])
    assert status == {("many", 1): None, ("many", 3): None, ("many", 4): None, ("many", 7): None, ("damaged", 2): "bad_entry",
                      ("damaged", 3): None, ("folder only", 1): None}
    assert {k: v[-1] for k, v in lines.items()} == {
        ("many", 1): (2, "1"), ("many", 3): (2, "2"), ("many", 4): (2, "3"), ("damaged", 3): (2, "5"), ("folder only", 1): (2, "4")}


def _skipped_lines(files: pd.DataFrame) -> list[tuple]:
    for path, content in zip(files["path"], files["content"]):
        zf = O.open_archive(content)
        chosen = next((i for i in zf.infolist() if "/" not in i.filename and ".csv" in i.filename.lower()), None) if zf else None
        for n, info in enumerate(zf.infolist() if zf else [], start=1):
            if info is not chosen and ".csv" in info.filename.split("/")[-1].lower():
                yield f"{path}#{n:09}", zf.read(info), False


def _cut_lines(files: pd.DataFrame) -> list[tuple]:
    """Only archives whose first entry is the data entry, with its sizes before it."""
    for path, content in zip(files["path"], files["content"]):
        content = bytes(content)
        if O.open_archive(content) is None and content.startswith(b"PK\x03\x04"):
            method, = struct.unpack_from("<H", content, 8)
            names, extra = struct.unpack_from("<2H", content, 26)
            assert b".csv" in content[30:30 + names].lower() and not content[6] & 8
            packed = content[30 + names + extra:]
            stream = zlib.decompressobj(-15)
            data = stream.decompress(packed) if method else packed
            yield path, data, not stream.eof


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, left", [(leftovers.import_skipped_entries, _skipped_lines),
                                       (leftovers.recover_truncated_archives, _cut_lines)])
def test_job_against_plain_reading(spark, size, job, left, scratch_dir):
    data_dir = data_root() / size
    if not data_dir.exists():
        pytest.skip(f"no {size} tables")
    files = O.landed(str(data_dir))
    con = O.connect(str(data_dir), files)
    framed = [(path, None, n, line, "line_too_long" if len(line.encode()) > 256 else None)
              for path, data, ended in left(files) for n, line in _lines(data, ended)]
    con.register("left_lines", pd.DataFrame(framed, columns=["path", "entry", "line_no", "line", "error"]).astype({"line_no": "int64"}))
    want = con.execute(f"""
        SELECT ACT_ID, USER_NAME, START_TIME, path FROM ({O.import_sql("left_lines")}) WHERE error IS NULL
        AND ACT_ID NOT IN (SELECT ACT_ID FROM activities_current) AND ACT_ID NOT IN (SELECT ACT_ID FROM ({O.NEW_ROWS}))
        QUALIFY row_number() OVER (PARTITION BY ACT_ID ORDER BY path, line_no) = 1""").fetchall()
    found = [(*r[:3], r.path + (f"#{r.entry_no:09}" if "entry_no" in r else ""))
             for r in job(spark, str(data_dir), scratch_dir).collect()]
    assert sorted(found) == sorted(want) != []
    before = spark.read.parquet(f"{scratch_dir}/activities").count()
    assert job(spark, str(data_dir), scratch_dir).count() == len(found)
    assert spark.read.parquet(f"{scratch_dir}/activities").count() == before
