"""Exact sets of ids, and the imports that ask them instead of their target."""

from __future__ import annotations

from pyspark.sql import functions as F

from lading.operators.id_set import drop_held, id_set
from lading.sinks.tables import keyed_append
from lading.streaming.jobs import FeedStream

EDGES = [-2**31, -32769, -32768, -1, 0, 1, 2, 32767, 32768, 32769, 65536, 2**31 - 1]


def test_set_holds_exactly_its_ids(spark):
    table = lambda ids: spark.createDataFrame([(i,) for i in ids], "k bigint")
    for i, one in enumerate(EDGES):
        held = id_set(table(EDGES[:i]), "k", id_set(table([*EDGES[i + 1:], None]), "k"))
        assert [r.k for r in drop_held(table([*EDGES, None]), "k", held).orderBy("k").collect()] == [None, one]


def test_append_with_a_set_does_not_read_the_target(spark, scratch_dir):
    rows = lambda first, last: spark.range(first, last).select(F.col("id").alias("ACT_ID"))
    rows(0, 10).write.parquet(f"{scratch_dir}/target")
    # The set lacks an id of the target, so a look at the target itself would show.
    assert keyed_append(spark, rows(5, 12), f"{scratch_dir}/target", held=id_set(rows(0, 9), "ACT_ID")) == 3


def test_feed_stream_keeps_its_ids_as_few_rows(spark, scratch_dir):
    # Made-up lines: the ids 1 to 2000 in each of two micro-batches, then a repeated one; one bad line comes twice.
    lines = spark.range(1, 2001).selectExpr(
        "'a' AS file_name", "id + 1 AS line_no", "concat(id, ',x,1-2-2024 03:04:05,n') AS line", "timestamp'2024-01-01' AS landed_at")
    bad = spark.sql("SELECT 'b' AS file_name, 2L AS line_no, 'no record' AS line, timestamp'2024-01-01' AS landed_at")
    job = FeedStream(scratch_dir, spark.createDataFrame([(7,)], "ACT_ID bigint"))
    for batch_id, batch in enumerate([lines.where("line_no < 1000"), lines, lines]):
        for _ in range(2):  # the second time as after a crash
            job(job.keyed(batch.unionByName(bad)), batch_id)
    written = spark.read.parquet(job.rows)
    assert written.count() == written.select("ACT_ID").distinct().count() == 1999 and not written.where("ACT_ID = 7").count()
    assert spark.read.parquet(job.rejects).count() == 1
    assert spark.read.parquet(job.ids).groupBy("batch_id").count().agg(F.max("count")).first()[0] == 1
