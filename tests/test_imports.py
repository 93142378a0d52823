"""Import runs: the tables they write, a second run, and hand-made odd input."""

from __future__ import annotations

import subprocess
import sys
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lading.functions import commands as C
from lading.plans.archives import zip_csv_scan
from lading.plans.commands import import_log, resolve_files
from lading.plans.feed import FeedImport, daily_incremental_import
from lading.sinks.runs import RunTables
from lading.sources.tables import read_table


def test_feed_is_scanned_once(spark, sf0001, scratch_dir, monkeypatch):
    job = FeedImport(read_table(spark, sf0001, "feed_lines"), None)
    job.prepare(scratch_dir)
    for table in (job.quarantine, job.activities, job.report):
        assert all(scratch_dir in f for f in table.inputFiles())


def test_import_log_tells_of_each_file(spark, sf0001, scratch_dir, caplog):
    start = datetime.now()
    caplog.set_level("INFO")
    found = import_log(spark, sf0001, scratch_dir).collect()
    end = datetime.now()
    status = {r.filename: r.status for r in resolve_files(spark, sf0001).collect()}
    errors = {r.path.split("/")[-1]: r.error for r in zip_csv_scan(spark, sf0001).collect()}
    assert {r.filename: r.outcome for r in found} == {
        name: "missing_file" if s == "missing_file" else errors[name] or "ok" for name, s in status.items()}
    assert len(found) == len(status)
    assert sum(r.rows_loaded for r in found) == RunTables(spark, scratch_dir).read("activities").count()
    assert all((r.elapsed_seconds == 0) == (r.outcome == "missing_file") for r in found)
    assert all(start <= r.started_at <= end for r in found)
    assert len({r.elapsed_seconds for r in found}) > 2
    logged = [r.getMessage() for r in caplog.records if "rows loaded" in r.getMessage()]
    assert {line.rsplit(": ", 1)[0] for line in logged} == set(status)
    again = import_log(spark, sf0001, scratch_dir)
    assert again.count() == 2 * len(found)


@pytest.mark.parametrize("value, error", [
    ('{"timestamp":1,"filename":"a"}', None),
    (' {"filename" : "a", "x": [1], "timestamp": 1 } ', None),
    ('{"timestamp":1,"filename":"a"} xyz', "not_json"),
    ('{"timestamp":1,"filename":"a"}, {"b":1}', "not_json"),
    ('{"timestamp":1,"filename":"a"}}', "not_json"),
    ('{"timestamp":1,"filename":"a","b":1,"b":2}', "not_json"),
    ('[{"timestamp":1,"filename":"a"}]', "not_json"),
    ("", "not_json"), (None, "not_json"),
    ('{"timestamp":1}', "missing_field"),
    ('{"timestamp":"1","filename":"a"}', "wrong_type"),
    ('{"timestamp":0,"filename":"a"}', "bad_timestamp"),
])
def test_command_errors(spark, value, error):
    # Made-up messages.
    row = spark.createDataFrame([(value,)], "v string").select(C.command_fields(F.col("v"))["error"])
    assert row.first()[0] == error


def test_day_with_only_header_lines_has_zeros(spark, scratch_dir):
    spark.sql("""SELECT file_name, line_no, line, timestamp(day) landed_at FROM VALUES
        ('a', 1L, 'id,name,time,obs', '2024-01-01'), ('b', 1L, 'id', '2024-01-02'), ('b', 2L, '7,Ann,1-2-24 3:4:5,x', '2024-01-02')
        AS t(file_name, line_no, line, day)""").write.parquet(f"{scratch_dir}/feed_lines.parquet")
    spark.createDataFrame([], "ACT_ID bigint, USER_NAME string, START_TIME string").write.parquet(
        f"{scratch_dir}/activities_current.parquet")
    found = sorted(map(tuple, daily_incremental_import(spark, scratch_dir).collect()))
    assert found == [(date(2024, 1, 1), 0, 0, 0), (date(2024, 1, 2), 1, 0, 0)]


def test_import_shuffles_lines_once(spark, sf0001, capsys):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        capsys.readouterr()
        FeedImport(read_table(spark, sf0001, "feed_lines"), read_table(spark, sf0001, "activities_current")).activities.explain()
        assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_plain_local_session_finds_a_shared_folder():
    code = ("from pyspark.sql import SparkSession; from lading.session import fresh_dir, stored\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "a, b = fresh_dir(s, 'a'), fresh_dir(s, 'b')\n"
            "assert a.rsplit('/', 1)[0] == b.rsplit('/', 1)[0] and stored(s.range(3), 'c').count() == 3")
    subprocess.run([sys.executable, "-c", code], check=True, timeout=120)
