"""Streaming jobs end with the same rows as their batch forms, also after a restart.

Each stream replays a whole table in several micro-batches; the batch
query over the same table (itself checked against reference SQL) is the
expected result. The restart runs stop right after a batch was written
and before its progress was recorded, then resume from the checkpoint.
"""

from __future__ import annotations

import json
import os
import time
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from compare import assert_same, duck, rows
from conftest import data_root
from lading.operators import bloom
from lading.plans import archives, commands, documents, feed, filters, sql, streams
from lading.sources.replay import file_stream, write_replay
from lading.sources.tables import FEED_LINES
from lading.streaming import jobs
from lading.streaming.keyed_state import settings
from lading.streaming.micro_batches import run_available


def _dir(size: str = "sf0.001") -> str:
    d = data_root() / size
    if not d.exists():
        pytest.skip(f"no {size} tables")
    return str(d)


def _same(got, want):
    g = rows(tuple(r) for r in got.collect())
    w = rows(tuple(r) for r in want.collect())
    assert g == w, f"missing {list(w - g)[:3]}, extra {list(g - w)[:3]}"


def test_replayed_file_is_read_by_several_tasks(spark, scratch_dir):
    rows = spark.range(300_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    write_replay(rows, f"{scratch_dir}/replay", ["id"], chunks=1)
    counted = spark.read.parquet(f"{scratch_dir}/replay").groupBy(F.spark_partition_id()).count()
    assert counted.count() > 1 and counted.agg(F.sum("count")).first()[0] == 300_000


def test_state_has_no_more_partitions_than_cores(spark, scratch_dir):
    write_replay(spark.range(100), f"{scratch_dir}/ids", ["id"], chunks=2)
    seen, before = [], spark.conf.get("spark.sql.shuffle.partitions")
    with settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        stream = file_stream(spark, f"{scratch_dir}/ids", spark.range(0).schema).dropDuplicates(["id"])
        assert run_available(stream, lambda batch, _: seen.append(
            (batch.count(), batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))), f"{scratch_dir}/checkpoint")
    assert sum(n for n, _ in seen) == 100 and {p for _, p in seen} == {"40"}
    parts = [d for d in os.listdir(f"{scratch_dir}/checkpoint/state/0") if d.isdigit()]
    assert len(parts) == spark.sparkContext.defaultParallelism < 40
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


@pytest.mark.parametrize("stop", [None, 2])
def test_stream_dedup(spark, stop):
    d = _dir()
    _same(streams.stream_dedup(spark, d, stop_after_batch=stop), feed.dedup_first_query(spark, d))


@pytest.mark.parametrize("stop", [None, 1])
def test_stream_import_feed_lines(spark, stop):
    d = _dir()
    _same(streams.stream_import_feed_lines(spark, d, stop_after_batch=stop), feed.import_feed_lines(spark, d))


def test_stream_dedup_on_odd_rows(spark):
    d = _dir("odd")
    _same(streams.stream_dedup(spark, d, chunks=5), feed.dedup_first_query(spark, d))


@pytest.mark.parametrize("size, chunks, stop", [("sf0.001", 8, None), ("sf0.001", 3, 1), ("odd", 5, 2)])
def test_stream_trace_duplicates(spark, size, chunks, stop):
    d = _dir(size)
    assert_same(streams.stream_trace_duplicates(spark, d, chunks, stop), duck(d), sql.load("duplicate_trace"))


def test_trace_of_a_line_read_again_needs_no_state_store(spark, scratch_dir):
    # Made-up lines: the second micro-batch brings lines 2 and 3 again.
    at = datetime(2024, 1, 1)
    lines = lambda *rows: spark.createDataFrame([("f", n, f"{i},{name},1-2-24 3:4:5,x", at) for n, i, name in rows], FEED_LINES)
    held = spark.createDataFrame([(7, "g", "2024-01-02T03:04:05.000Z")], "ACT_ID bigint, USER_NAME string, START_TIME string")
    write_replay(lines((2, 5, "a"), (3, 5, "b"), (4, 7, "g")), f"{scratch_dir}/feed", ["line_no"], None, 1, 1_700_000_000_000)
    write_replay(lines((2, 5, "a"), (3, 5, "b"), (5, 5, "a")), f"{scratch_dir}/feed", ["line_no"], None, 1, 1_700_000_100_000)
    trace = jobs.DuplicateTrace(scratch_dir, held)
    assert streams.StreamJob(f"{scratch_dir}/feed", FEED_LINES, trace, f"{scratch_dir}/checkpoint").run(spark)
    found = spark.read.parquet(trace.rows).orderBy("line_no").select("line_no", "ACT_ID", "held_line_no", "same_name", "same_start", "batch_id")
    assert [tuple(r) for r in found.collect()] == [(3, 5, 2, False, True, 0), (4, 7, None, True, True, 0), (5, 5, 2, True, True, 1)]
    assert not os.path.exists(f"{scratch_dir}/checkpoint/state")


def test_stream_bloom_dedup(spark, monkeypatch):
    d, add, adaptive = _dir(), jobs.BloomStream.add, []
    monkeypatch.setattr(jobs.BloomStream, "add", lambda job, batch, n: (
        adaptive.append(batch.sparkSession.conf.get("spark.sql.adaptive.enabled")), add(job, batch, n)))
    _same(streams.stream_bloom_dedup(spark, d, stop_after_batch=3), filters.dedup_bloom(spark, d))
    assert set(adaptive) == {"true"}


def test_filter_stream_sorts_only_ids_that_its_filter_does_not_report(spark, scratch_dir, monkeypatch):
    # Made-up lines: the second micro-batch brings id 5 again, a bad line and the new id 7.
    lines = lambda *rows: spark.createDataFrame(
        [("f", n, f"{i},a,1-2-24 3:4:5,x", datetime(2024, 1, 1)) for n, i in rows], FEED_LINES)
    write_replay(lines((2, 5), (3, 6), (4, 5)), f"{scratch_dir}/feed", ["line_no"], None, 1, 1_700_000_000_000)
    write_replay(lines((5, 5), (6, ""), (7, 7)), f"{scratch_dir}/feed", ["line_no"], None, 1, 1_700_000_100_000)
    first_to_set, add, sorted_ids, cached = bloom.first_to_set, jobs.BloomStream.add, [], []
    monkeypatch.setattr(bloom, "first_to_set", lambda rows, *args, **named: (
        sorted_ids.append(sorted(r.id for r in rows.collect())), first_to_set(rows, *args, **named))[1])
    monkeypatch.setattr(jobs.BloomStream, "add", lambda job, batch, n: (
        cached.append("InMemoryRelation" in batch._jdf.queryExecution().withCachedData().toString()), add(job, batch, n)))
    job = jobs.BloomStream(scratch_dir, spark.createDataFrame([], bloom.FILTER_SCHEMA))
    assert streams.StreamJob(f"{scratch_dir}/feed", FEED_LINES, job, f"{scratch_dir}/checkpoint").run(spark)
    assert sorted_ids == [[5, 6], [7]] and cached == [False, False]
    found = spark.read.parquet(job.rows).orderBy("ACT_ID").select("ACT_ID", "line_no", "batch_id")
    assert [tuple(r) for r in found.collect()] == [(5, 2, 0), (6, 3, 0), (7, 7, 1)]


def test_stream_dedup_by_expression(spark):
    d = _dir()
    _same(streams.stream_dedup_by_expression(spark, d, stop_after_batch=1),
          documents.dedup_by_expression_query(spark, d).select("doc_id"))


def test_command_stream_delivers_each_message_once(spark):
    d = _dir()
    got = streams.command_stream(spark, d, stop_after_batch=2)
    events = spark.read.parquet(f"{d}/upload_events.parquet")
    _same(got, commands.unique_messages(events).select(*got.columns))


def test_import_commands_when_found_rows_come_in_several_micro_batches(spark, monkeypatch):
    # The current activities then arrive with the first micro-batch only.
    monkeypatch.setattr(streams, "FOUND_FILES", 1)
    d = _dir()
    _same(streams.stream_import_commands(spark, d, chunks=3), commands.import_announced_files(spark, d))


@pytest.mark.parametrize("stop", [None, 1])
def test_stream_import_commands(spark, stop):
    d = _dir()
    _same(streams.stream_import_commands(spark, d, stop_after_batch=stop),
          commands.import_announced_files(spark, d))


def test_custom_handler_sees_every_message_once(spark):
    d = _dir()
    seen = []

    def handler(messages, batch_id):
        seen.append((batch_id, messages.count()))

    streams.stream_custom_handler(spark, d, handler=handler)
    events = spark.read.parquet(f"{d}/upload_events.parquet")
    assert sum(n for _, n in seen) == commands.unique_messages(events).count()
    assert [b for b, _ in seen] == sorted({b for b, _ in seen})
    summary = streams.stream_custom_handler(spark, d)
    assert summary.agg(F.sum("messages")).first()[0] == commands.unique_messages(events).count()


def test_stream_file_manifest(spark):
    d = _dir()
    got = streams.stream_file_manifest(spark, d, stop_after_batch=1).collect()
    want = {(r.filename, r.timestamp) for r in archives.file_manifest(spark, d).collect()}
    assert len(got) == len(want)
    assert {(r.filename, json.loads(r.msg_value)["timestamp"]) for r in got} == want
    assert all(json.loads(r.msg_value)["filename"] == r.filename for r in got)
    assert len({r.msg_key for r in got}) == len(got)


def test_throttled_load(spark, scratch_dir):
    d = _dir()
    job = f"{scratch_dir}/throttled"
    _same(archives.throttled_load(spark, d, job_dir=job), archives.import_activities(spark, d))
    written = spark.read.parquet(f"{job}/rows")
    per_batch = written.groupBy("batch_id").agg(F.countDistinct("group").alias("groups")).collect()
    assert max(r.groups for r in per_batch) <= 2
    per_group = written.groupBy("group").count().collect()
    assert max(r["count"] for r in per_group) <= 100
    groups = archives.batch_rows(spark, d).count()
    assert len(per_group) == groups
    assert len(per_batch) >= (groups + 1) // 2
