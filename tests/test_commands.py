"""The command-driven import over a live directory and over a table that holds the archives' bytes."""

from __future__ import annotations

import os
import re
import time
import zipfile

import pytest
from pyspark.sql import functions as F

from lading.plans import commands
from lading.streaming.jobs import ManifestStream

UUID4 = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}")


def _landing(folder: str) -> str:
    """A made-up import directory: two archives, and two files too large for a binary column."""
    os.makedirs(f"{folder}/in")
    for name, line in (("one file.zip", "1,Ann,1-2-24 3:4:5,x"), ("two.zip", "2,Bob,1-2-24 3:4:5,x")):
        with zipfile.ZipFile(f"{folder}/in/{name}", "w") as z:
            z.writestr("data.csv", f"id,name,time,obs\n{line}\n")
    for name in ("huge", "unannounced"):
        with open(f"{folder}/in/{name}", "wb") as f:
            f.truncate(3 << 30)
    return f"file:{folder}/in/"


def _events(spark, names):
    # Made-up messages, one per name.
    rows = [(0, i, None, f'{{"timestamp":1,"filename":"{n}"}}', i) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_key string, msg_value string, s bigint").select(
        "msg_partition", "msg_offset", "msg_key", "msg_value", F.timestamp_seconds("s").alias("msg_ts"))


@pytest.mark.parametrize("limit, join", [("10MB", "BroadcastHashJoin"), ("-1", "SortMergeJoin")])
def test_archive_bytes_move_only_for_a_large_list(spark, capsys, limit, join):
    landed = spark.createDataFrame([(f"/data/import/{n}", n.encode()) for n in "abc"], "path string, content binary")
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    for key in keys:
        spark.conf.set(key, limit)
    try:
        files = commands.CommandImport(_events(spark, ["a", "c", "zz"]), landed, None).archives.files
        capsys.readouterr()
        files.explain()
        assert join in capsys.readouterr().out
        assert sorted((r.path, bytes(r.content), r.arrival_offset) for r in files.collect()) == [
            ("/data/import/a", b"a", 0), ("/data/import/c", b"c", 1)]
    finally:
        for key in keys:
            spark.conf.unset(key)


def test_published_commands(spark, sf0001):
    start = time.time() * 1000
    stamps = commands.stamp_commands(spark, sf0001).collect()
    assert all(start - 1 <= r.stamped_at <= time.time() * 1000 for r in stamps)
    sent = commands.publish_landed_files(spark, sf0001).collect()
    files = spark.read.parquet(f"{sf0001}/landed_files.parquet").select("path", F.unix_millis("modified_at"), "length").collect()
    want = {(p.rsplit("/", 1)[1], f'{{"timestamp":{t},"filename":"{p.rsplit("/", 1)[1]}"}}', n) for p, t, n in files}
    assert {(r.filename, r.msg_value, r.length) for r in sent} == want
    keys = [r.msg_key for r in stamps + sent]
    assert len(set(keys)) == len(keys) == 2 * len(files) and all(map(UUID4.fullmatch, keys))


def test_replayed_batch_keeps_its_message_keys(spark, sf0001, scratch_dir):
    files = spark.read.parquet(f"{sf0001}/landed_files.parquet").drop("content")
    stream = ManifestStream(scratch_dir)
    sent = []
    for _ in range(2):
        stream(files, 0)
        sent.append(sorted(map(tuple, spark.read.parquet(stream.outbox).collect())))
    assert sent[0] == sent[1] and len(sent[0]) == files.count()
