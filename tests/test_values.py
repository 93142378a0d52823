"""Imports of small made-up inputs, with results worked out by hand."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lading.plans import archives, cross_source, feed
from lading.sinks import tables
from lading.sources.tables import ACTIVITIES, FEED_LINES, LANDED_FILES

NOON = datetime(2024, 5, 1, 12)
LATER = datetime(2024, 5, 2, 12)


def _tables(spark, folder, files=(), lines=(), current=()):
    """Write the three input tables: ``files`` as (name, time, lines), ``lines`` as (file, time, lines)."""
    landed = []
    for name, at, text in files:
        raw = io.BytesIO()
        with zipfile.ZipFile(raw, "w") as z:
            z.writestr("data.csv", "\n".join(["header", *text]))
        landed.append((f"/data/import/{name}", at, len(raw.getvalue()), raw.getvalue()))
    rows = [(f, n, line, at) for f, at, text in lines for n, line in enumerate(["header", *text], 1)]
    for name, data, schema in (("landed_files", landed, LANDED_FILES), ("feed_lines", rows, FEED_LINES),
                               ("activities_current", [(i, "old", "t") for i in current], ACTIVITIES)):
        spark.createDataFrame(data, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted(map(tuple, df.collect()))


# New York: 2:30 on 10 March 2024 does not exist, 1:30 on 3 November 2024 occurs twice.
TIMES = {"1-2-24 3:4:5": "2024-01-02T08:04:05.000Z", "3-10-2024 2:30:0": None, "11-3-2024 1:30:0": "2024-11-03T05:30:00.000Z",
         "7-1-2024 0:0:0": "2024-07-01T04:00:00.000Z"}


def test_source_zone(spark, scratch_dir):
    lines = [f"{i},Ann,{t},x" for i, t in enumerate(TIMES)]
    d = _tables(spark, scratch_dir, [("a.zip", NOON, lines)], [("f", NOON, lines)])
    parsed = {r.time_text: (r.time_of_start, r.error) for r in feed.parse_with_source_zone(spark, d).collect()}
    assert parsed == {t: (utc, None if utc else "bad_timestamp") for t, utc in TIMES.items()}
    assert _rows(archives.import_activities_in_zone(spark, d)) == [
        (i, "ann", utc) for i, utc in enumerate(TIMES.values()) if utc]


def test_times_are_parsed_and_converted_once(spark, scratch_dir, capsys):
    d = _tables(spark, scratch_dir, [], [("f", NOON, ["1,Ann,1-2-24 3:4:5,x"])])
    feed.parse_with_source_zone(spark, d).explain()
    plan = capsys.readouterr().out
    assert plan.count("make_timestamp") == 1
    assert plan.count("convert_timezone(America/New_York, UTC") <= 2  # the time, and its way back


def test_first_source_wins(spark, scratch_dir):
    line = "{},{},1-2-24 3:4:5,x".format
    d = _tables(spark, scratch_dir,
                [("a.zip", NOON, [line(1, "Archive"), line(2, "Archive"), "bad"]), ("b.zip", LATER, [line(3, "Archive")])],
                [("f", NOON, [line(1, "Feed"), line(3, "Feed"), line(4, "Feed"), line(4, "Again"), line(9, "Feed")])], [9])
    t = "2024-01-02T03:04:05.000Z"
    assert _rows(cross_source.cross_source_dedup(spark, d)) == [
        (1, "archive", t, "archive"), (2, "archive", t, "archive"), (3, "feed", t, "feed"), (4, "feed", t, "feed")]


def test_days_build_on_each_other(spark, scratch_dir):
    line = "{},Ann,1-2-24 3:4:5,x".format
    d = _tables(spark, scratch_dir, [], [("a", NOON, [line(1), line(1), line(9)]), ("b", LATER, [line(1), line(2), "bad"])], [9])
    found = [(r.day.day, r.loaded, r.rejected, r.duplicates) for r in feed.daily_incremental_import(spark, d).collect()]
    assert sorted(found) == [(1, 1, 0, 2), (2, 1, 1, 1)]


def test_one_file_by_name(spark, scratch_dir):
    d = _tables(spark, scratch_dir, [(n, NOON, [f"{i},Ann,1-2-24 3:4:5,x"]) for i, n in enumerate(["a.zip", "b.zip"])])
    assert [archives.import_one_file(spark, d, n).select("ACT_ID").collect() for n in ("b.zip", "none", "../b.zip")] == [[(1,)], [], []]


def test_approximate_ids_are_close(spark, sf001):
    valid = feed.parse_records_query(spark, sf001).where("error is null")
    exact = {r.file_name: r.n for r in valid.rollup("file_name").agg(F.countDistinct("id").alias("n")).collect()}
    found = {r.file_name: r.approx_ids for r in feed.approx_distinct_ids(spark, sf001).collect()}
    assert found.keys() == exact.keys() and all(abs(found[f] - n) <= 0.05 * n for f, n in exact.items())


@pytest.mark.parametrize("block", [2, 3])
def test_keys_of_a_long_stream(spark, scratch_dir, monkeypatch, block):
    monkeypatch.setattr(tables, "KEY_BLOCK", block)
    target = f"{scratch_dir}/rows"
    batches = [[1, 2], [2, 3], [], [1, 4], [5], [5, 3, 6], [2, 6, 7]]
    for b, ids in enumerate(batches):
        for _ in range(1 + b % 2):  # every other batch is replayed
            tables.keyed_append_batch(spark, spark.createDataFrame([(i,) for i in ids], "ACT_ID bigint"), target, b)
    assert _rows(spark.read.parquet(target).select("ACT_ID", "batch_id")) == [
        (1, 0), (2, 0), (3, 1), (4, 3), (5, 4), (6, 5), (7, 6)]
