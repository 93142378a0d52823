"""Bring the activity tables of several service instances together in one.

Each instance imports the files announced on its own part of the command topic
and knows nothing of the others, so an id can be in several of their tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.operators.dedup import drop_seen, first_per_key
from lading.plans.commands import ARRIVAL, FOUND, CommandImport
from lading.plans.feed import to_activities
from lading.session import fresh_dir, scratch, stored
from lading.sinks.tables import keyed_append
from lading.sources.tables import read_table

ROW = ["USER_NAME", "START_TIME"]


def import_by_instance(run: CommandImport, folder: str) -> DataFrame:
    """What each instance's own import gives: ``instance`` and the activity columns.

    An instance is a partition of the command topic. A file that several
    instances import is opened once; its parsed lines then go to each of them.
    ``folder`` takes intermediate tables.
    """
    found = run.resolved.where(F.col("status") == FOUND).select("filename", "path")
    arrival = F.min(F.struct(F.unix_micros("msg_ts").alias(ARRIVAL[0]), F.col("msg_partition").alias(ARRIVAL[1]),
                             F.col("msg_offset").alias(ARRIVAL[2])))
    files = run.valid.join(found, "filename").groupBy(F.col("msg_partition").alias("instance"), "path").agg(arrival.alias("a"))
    run.prepare(folder)
    lines = run.archives.valid.select("path", "line_no", F.col("id").cast("bigint").alias("id"), "name", "time_of_start")
    # Written once, the list has a known size: Spark broadcasts it when it is small.
    lines = lines.join(stored(files.select("instance", "path", "a.*"), "instance-files", folder), "path")
    first = first_per_key(lines, ["instance", "id"], [*ARRIVAL, "line_no"], ["name", "time_of_start"])
    return to_activities(first, ["instance"])


def merge_tables(tables: DataFrame) -> DataFrame:
    """One row for each id of ``tables`` (activities with their ``instance``).

    ``instances`` counts the instances that hold the id, and ``conflicting`` tells
    whether their rows differ. The row of the lowest instance is taken. Rows are
    combined before the shuffle, in any order.
    """
    row = F.struct(*ROW)
    merged = tables.groupBy("ACT_ID").agg(
        F.min(F.struct("instance", *ROW)).alias("first"), F.count(F.lit(1)).cast("int").alias("instances"),
        (~F.min(row).eqNullSafe(F.max(row))).alias("conflicting"))
    return merged.select("ACT_ID", *[F.col(f"first.{c}").alias(c) for c in ROW], "instances", "conflicting")


def merge_node_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """New activities that the instances hold between them, appended to the current ones.

    ``folder`` (a new one by default) gets the table ``instances``, with a part for
    each of them, and ``activities``, which starts with the current activities.
    """
    folder = folder or fresh_dir(spark, "merged-instances")
    current = read_table(spark, data_dir, "activities_current")
    run = CommandImport(read_table(spark, data_dir, "upload_events"), read_table(spark, data_dir, "landed_files"), None)
    with scratch(spark, "instances") as between:
        rows = import_by_instance(run, between)
        rows.write.partitionBy("instance").parquet(f"{folder}/instances")
    tables = spark.read.schema(rows.schema).parquet(f"{folder}/instances")
    merged = stored(drop_seen(merge_tables(tables), current, "ACT_ID"), "merged", folder)
    keyed_append(spark, current, f"{folder}/activities")
    keyed_append(spark, merged.select("ACT_ID", *ROW), f"{folder}/activities")
    return merged
