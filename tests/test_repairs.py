"""Jobs that mend the activity table, and the summaries of an import."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import archive_oracle as O
from compare import assert_same
from conftest import data_root
from lading.operators import bloom
from lading.plans import archives, commands, repairs, sql
from lading.plans.archives import ArchiveImport
from lading.plans.feed import FeedImport, headerless_files
from lading.sources.tables import read_table


def _feed(spark, rows):
    # Made-up lines: file, line number, text; files land in the order of their names.
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string").withColumn(
        "landed_at", F.timestamp_seconds(F.ascii("file_name")))


def _seen(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "ACT_ID bigint")


def test_salvage(spark):
    time, long = "1-2-24 3:4:5", "n" * 300
    lines = repairs.lenient_lines(_feed(spark, [
        ("a", 1, f"9,header,{time}"), ("a", 2, f"1,Ann,{time}"), ("a", 3, f"1,Late,{time},"), ("a", 4, f"2,Bob,{time},{long}"),
        ("a", 5, f"3,Cy,{time}"), ("a", 6, f"4,Dee,{time}"), ("a", 7, f"x,Eve,{time}"), ("a", 8, "5,Fay"), ("a", 9, ""),
        ("a", 10, f"6,Gus,13-40-24 1:1:1,{long}"), ("b", 2, f"3,Regular,{time},x"), ("b", 3, f"2,Later,{time}")]))
    found = repairs.salvage(lines, _seen(spark, 4)).select("id", "name", "reason").collect()
    assert sorted(map(tuple, found)) == [(1, "ann", "too_few_fields"), (2, "bob", "line_too_long")]
    stay = lines.where("error is not null").select("line_no", "reason").collect()
    assert sorted(map(tuple, stay)) == [(7, "too_few_fields"), (8, "too_few_fields"), (9, "too_few_fields"), (10, "line_too_long")]


def test_withdrawal_equals_import_of_the_other_files(spark, sf0001, scratch_dir, monkeypatch):
    monkeypatch.setattr(repairs, "fresh_dir", lambda spark, name: f"{scratch_dir}/{name}")
    repairs.withdraw_feed_files(spark, sf0001)
    feed, current = read_table(spark, sf0001, "feed_lines"), read_table(spark, sf0001, "activities_current")
    rest = feed.join(headerless_files(spark, sf0001), "file_name", "left_anti")
    want = current.unionByName(FeedImport(rest, current).activities)
    after = spark.read.parquet(f"{scratch_dir}/withdrawal/activities-after")
    assert sorted(map(tuple, after.collect())) == sorted(map(tuple, want.collect()))


def test_withdrawal_replaces_or_removes(spark):
    line = lambda name, i: f"{i},{name},1-2-24 3:4:5,x"
    job = FeedImport(_feed(spark, [("a", 2, line("Old", 1)), ("a", 3, line("Only", 2)), ("a", 4, line("Held", 3)),
                                   ("b", 2, line("New", 1)), ("b", 3, line("Else", 4)), ("c", 2, line("Last", 1))]), _seen(spark, 3))
    found = repairs.withdrawals(job, spark.createDataFrame([("a",), ("a",)], "file_name string"))
    rows = found.select("ACT_ID", "affected", "old.name", F.col("new.name").alias("new")).collect()
    assert sorted(map(tuple, rows)) == [(1, True, "old", "new"), (2, True, "only", None), (4, False, "else", "else")]


def test_lost_rows_are_those_marked_but_not_stored(spark, sf0001):
    current = read_table(spark, sf0001, "activities_current")
    job = lambda seen: ArchiveImport(read_table(spark, sf0001, "landed_files"), seen)
    new = O.connect(sf0001).execute(O.NEW_ROWS).fetchall()
    lost = sorted(r for r in new if r[0] % 2)
    marked = bloom.build(_seen(spark, *[r[0] for r in lost]), "ACT_ID", "id", 293, 7)
    found = repairs.lost_activities(job(current), marked)
    assert sorted(map(tuple, found.collect())) == lost != []
    after = current.select("ACT_ID").unionByName(found.select("ACT_ID"))
    assert repairs.lost_activities(job(after), marked).count() == 0
    assert repairs.lost_activities(job(current), marked.where("false")).count() == 0


def test_missed_files_are_announced_once(spark, scratch_dir):
    # Made-up listing and messages.
    names = ["/data/import/a.zip", "/data/import/b.zip", "/data/import/B.zip", "/data/import/sub/c.zip", "/other/d.zip", "/data/import/"]
    landed = spark.createDataFrame([(p, 7) for p in [*names, names[2]]], "path string, length bigint").withColumn(
        "modified_at", F.timestamp_millis(F.lit(1234)))
    events = spark.createDataFrame([('{"timestamp":1,"filename":"b.zip"}',), ('{"timestamp":0,"filename":"a.zip"}',), (None,)],
                                   "msg_value string")
    sent = commands.announce(spark, commands.missed_files(events, landed), scratch_dir + "/out")
    rows = sent.collect()
    assert sorted((r.filename, r.msg_value) for r in rows) == [
        (n, f'{{"timestamp":1234,"filename":"{n}"}}') for n in ("B.zip", "a.zip")]
    assert len({r.msg_key for r in rows}) == 2
    again = events.unionByName(sent.select("msg_value"))
    assert commands.missed_files(again, landed).count() == 0


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_user_summary(spark, size):
    data_dir = data_root() / size
    if not data_dir.exists():
        pytest.skip(f"no {size} tables")
    con = O.connect(str(data_dir))
    con.execute(f"CREATE VIEW all_activities AS SELECT * FROM activities_current UNION ALL {O.NEW_ROWS}")
    assert_same(archives.user_activity_summary(spark, str(data_dir)), con, sql.load("user_activity_summary"))


def test_throughput(spark, sf0001):
    row = archives.archive_import_throughput(spark, sf0001).first()
    assert row.rows_loaded == len(O.connect(sf0001).execute(O.NEW_ROWS).fetchall())
    assert row.elapsed_seconds > 0 and row.cores == 4
    assert row.rows_per_second_per_core == row.rows_loaded / (row.elapsed_seconds * 4)
