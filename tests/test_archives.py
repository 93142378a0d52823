"""The archive jobs against a plain-Python reading of the same archives.

Each query runs over the whole ``landed_files`` table of a test size and is
compared, row for row, with ``archive_oracle``. Hand-made archives cover
the odd cases the tables may lack.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import archive_oracle as O
from compare import rows
from conftest import data_root
from lading.plans import archives
from lading.plans.archives import ArchiveImport
from lading.sources import archives as A

SIZES = ["sf0.001", "odd"]


def _dir(size: str) -> str:
    d = data_root() / size
    if not d.exists():
        pytest.skip(f"no {size} tables")
    return str(d)


def _same(df, expected):
    got = rows(tuple(r) for r in df.collect())
    want = rows(expected)
    assert got == want, f"missing {list(want - got)[:3]}, extra {list(got - want)[:3]}"


@pytest.mark.parametrize("size", SIZES)
def test_zip_csv_scan(spark, size):
    d = _dir(size)
    _same(archives.zip_csv_scan(spark, d), O.scan(O.landed(d)))


@pytest.mark.parametrize("size", SIZES)
def test_archive_entries(spark, size):
    d = _dir(size)
    _same(archives.archive_entries(spark, d), O.entries(O.landed(d)))


@pytest.mark.parametrize("size", SIZES)
def test_frame_lines(spark, size):
    d = _dir(size)
    _same(archives.frame_lines(spark, d), [r[:5] for r in O.frame(O.landed(d))])


@pytest.mark.parametrize("size", SIZES)
def test_utf8_repair_report(spark, size):
    d = _dir(size)
    bad: dict[str, list[int]] = {}
    for path, _, n, _, _, is_bad in O.frame(O.landed(d)):
        if is_bad:
            bad.setdefault(path, []).append(n)
    _same(archives.utf8_repair_report(spark, d), [(p, len(v), min(v)) for p, v in bad.items()])


@pytest.mark.parametrize("size", SIZES)
def test_isolate_failures(spark, size):
    d = _dir(size)
    _same(archives.isolate_failures(spark, d), [(p, e) for p, _, _, e in O.scan(O.landed(d)) if e])


@pytest.mark.parametrize("size", SIZES)
def test_import_activities(spark, size):
    d = _dir(size)
    _same(archives.import_activities(spark, d), O.connect(d).execute(O.NEW_ROWS).fetchall())


@pytest.mark.parametrize("size", SIZES)
def test_archive_line_rejects(spark, size):
    d = _dir(size)
    con = O.connect(d)
    want = con.execute("SELECT path, line_no, line, error FROM parsed_archive_lines "
                       "WHERE error IS NOT NULL").fetchall()
    _same(archives.archive_line_rejects(spark, d), want)


@pytest.mark.parametrize("size", SIZES)
def test_import_report_balances(spark, size):
    d = _dir(size)
    report = archives.import_report(spark, d).collect()
    loaded = archives.import_activities(spark, d).count()
    assert len(report) == len(O.landed(d))
    for r in report:
        assert r.lines_read == r.loaded + r.duplicates + r.rejected
        if r.status != "ok":
            assert r.lines_read == 0
    assert sum(r.loaded for r in report) == loaded
    con = O.connect(d)
    want = dict(con.execute("SELECT path, count(*) FROM parsed_archive_lines WHERE error IS NOT NULL "
                            "GROUP BY path").fetchall())
    assert {r.path: r.rejected for r in report if r.rejected} == want


@pytest.mark.parametrize("size", SIZES)
def test_batch_rows(spark, size):
    d = _dir(size)
    con = O.connect(d)
    want = con.execute("""
        WITH firsts AS (
            SELECT ACT_ID, path, line_no FROM parsed_archive_lines WHERE error IS NULL
            QUALIFY row_number() OVER (PARTITION BY ACT_ID ORDER BY path, line_no) = 1
        ), new AS (
            SELECT * FROM firsts WHERE ACT_ID NOT IN (SELECT ACT_ID FROM activities_current)
        )
        SELECT path, ((row_number() OVER (PARTITION BY path ORDER BY line_no) - 1) // 100)::INT AS batch_no
        FROM new
    """).df()
    expected = want.groupby(["path", "batch_no"]).size().reset_index().itertuples(index=False)
    _same(archives.batch_rows(spark, d), [tuple(r) for r in expected])


@pytest.mark.parametrize("size", SIZES)
def test_duplicate_archives(spark, size):
    d = _dir(size)
    _same(archives.duplicate_archives(spark, d), O.digests(O.landed(d)))


def test_second_run_adds_nothing(spark):
    d = _dir("sf0.001")
    files = archives._landed(spark, d)
    current = archives._current(spark, d)
    first = ArchiveImport(files, current).activities
    after = current.select("ACT_ID").unionByName(first.select("ACT_ID"))
    assert ArchiveImport(files, after).activities.count() == 0


def test_import_one_file(spark):
    d = _dir("sf0.001")
    files = O.landed(d)
    path = sorted(files["path"])[0]
    name = path.removeprefix("/data/import/")
    con = O.connect(d, files[files["path"] == path])
    _same(archives.import_one_file(spark, d, name), con.execute(O.NEW_ROWS).fetchall())
    assert archives.import_one_file(spark, d, "never-landed.zip").count() == 0
    assert archives.import_one_file(spark, d, "../" + name).count() == 0


# ---------------------------------------------------------------- hand-made archives

def _zip(entries: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", compression=zipfile.ZIP_DEFLATED) as zf:
        for name, data in entries:
            zf.writestr(name, data)
    return buf.getvalue()


HEADER = b"id,name,time_of_start,obs\n"
GOOD = _zip([("readme.txt", b"hello"), ("dir/a.csv", b"x"), ("DATA.CSV",
            HEADER + b"1,Ann,01-02-2020 10:00:00,a\r\n2,Bob,1-2-20 10:00:00,b\n"
            b"3,\xff\xfeCy,01-02-2020 10:00:00,c\n" + b"4,Dee,01-02-2020 10:00:00," + b"z" * 300 + b"\n"
            b"1,Late,01-02-2020 11:00:00,d\n5,Eve,13-40-2020 10:00:00,e\n6,Fay,01-02-2020 10:00:00,f")])
ODD_ARCHIVES = {
    "/data/import/good": GOOD,
    "/data/import/bak": _zip([("a.csv.bak", HEADER + b"7,Gus,01-02-2020 10:00:00,g\n\n")]),
    "/data/import/nocsv": _zip([("notes.txt", b"1,a,b,c\n")]),
    "/data/import/empty-zip": _zip([]),
    "/data/import/empty-entry": _zip([("e.csv", b"")]),
    "/data/import/truncated": GOOD[: len(GOOD) // 2],
    "/data/import/not-zip": b"id,name\n1,x\n",
}


@pytest.fixture(scope="module")
def odd_files(spark):
    t0 = dt.datetime(2024, 1, 1)
    pdf = pd.DataFrame({"path": list(ODD_ARCHIVES), "modified_at": [t0] * len(ODD_ARCHIVES),
                        "length": [len(v) for v in ODD_ARCHIVES.values()],
                        "content": [bytearray(v) for v in ODD_ARCHIVES.values()]})
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
                           T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])
    return pdf, spark.createDataFrame(pdf, schema)


def test_hand_made_scan_and_frame(odd_files):
    pdf, files = odd_files
    _same(A.scan_archives(files), O.scan(pdf))
    _same(A.list_entries(files), O.entries(pdf))
    _same(A.line_rows(A.frame_archives(files)).select("path", "entry", "line_no", "line", "error"),
          [r[:5] for r in O.frame(pdf)])
    errors = {r.path: r.error for r in A.scan_archives(files).collect()}
    assert errors["/data/import/truncated"] == "bad_archive"
    assert errors["/data/import/not-zip"] == "bad_archive"
    assert errors["/data/import/nocsv"] == "no_csv_entry"
    assert errors["/data/import/empty-zip"] == "no_csv_entry"
    assert errors["/data/import/bak"] is None


def test_hand_made_import(odd_files):
    pdf, files = odd_files
    run = ArchiveImport(files, None)
    got = {r.ACT_ID: (r.USER_NAME, r.START_TIME) for r in run.activities.collect()}
    assert got == {1: ("ann", "2020-01-02T10:00:00.000Z"), 2: ("bob", "2020-01-02T10:00:00.000Z"),
                   3: ("\ufffd\ufffdcy", "2020-01-02T10:00:00.000Z"),
                   6: ("fay", "2020-01-02T10:00:00.000Z"), 7: ("gus", "2020-01-02T10:00:00.000Z")}
    reasons = {(r.path, r.line_no): r.error for r in run.rejects.collect()}
    assert reasons[("/data/import/good", 5)] == "line_too_long"
    assert reasons[("/data/import/good", 7)] == "bad_timestamp"
    assert reasons[("/data/import/bak", 3)] == "too_few_fields"
    report = {r.path: r for r in run.report.collect()}
    assert report["/data/import/good"].duplicates == 1
    assert report["/data/import/not-zip"].status == "bad_archive"
    assert report["/data/import/empty-entry"].lines_read == 0
    assert {r.path for r in run.failures.collect()} == {
        "/data/import/nocsv", "/data/import/empty-zip", "/data/import/truncated", "/data/import/not-zip"}
    assert run.activities.where(F.col("ACT_ID").isNull()).count() == 0
