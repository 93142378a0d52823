"""Jobs that mend the activity table after something went wrong.

``salvage`` loads rejected lines that were complete but for their note,
``withdrawals`` takes faulty files back out, and ``lost_activities`` finds
rows that were marked as seen but never stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import records as R
from lading.operators import bloom
from lading.operators.dedup import drop_seen, first_per_key
from lading.plans.archives import ArchiveImport
from lading.plans.feed import LINE_KEY, ORDER, FeedImport, headerless_files, skip_header, to_activities
from lading.plans.filters import SEEN
from lading.session import fresh_dir, stored
from lading.sinks.tables import keyed_append, keyed_replace
from lading.sources.tables import read_table

RECORD = ["name", "time_of_start"]


def lenient_lines(feed: DataFrame, max_bytes: int = R.MAX_LINE_BYTES) -> DataFrame:
    """Data lines parsed without need of a note or a length limit.

    ``error`` says why a line fails even so, and ``reason`` why the import
    rejects it; both are null for a line that the import takes.
    """
    line = F.col("line")
    strict = (F.when(F.octet_length(line) > max_bytes, F.lit(R.LINE_TOO_LONG))
              .when(F.size(R.split_fields(line)) < 4, F.lit(R.TOO_FEW_FIELDS)))
    parsed = R.with_record(skip_header(feed).withColumn("strict", strict), "line", least_fields=3)
    return parsed.withColumn("reason", F.coalesce("strict", "error")).drop("strict")


def salvage(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """The earliest salvaged line of each id that neither ``seen`` nor a regular line holds.

    ``lines`` comes from ``lenient_lines``. Regular lines rank before salvaged
    ones, so one minimum per id settles both questions.
    """
    usable = lines.where(F.col("error").isNull()).withColumns(
        {"id": F.col("id").cast("bigint"), "salvaged": F.col("reason").isNotNull()})
    first = first_per_key(usable, ["id"], ["salvaged", *ORDER], [*RECORD, "reason"])
    return drop_seen(first.where("salvaged"), seen.select(F.col("ACT_ID").alias("id")), "id")


def salvage_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines that only their note or length kept out, appended to a fresh table.

    The lines that stay rejected are written beside it, each once.
    """
    lines = lenient_lines(read_table(spark, data_dir, "feed_lines"))
    rows = salvage(lines, read_table(spark, data_dir, "activities_current"))
    found = stored(to_activities(rows, [F.col("reason").alias("error")]), "salvaged-lines")
    folder = fresh_dir(spark, "salvage")
    keyed_append(spark, found.drop("error"), f"{folder}/activities")
    (lines.where(F.col("error").isNotNull()).select(*LINE_KEY, "line", F.col("reason").alias("error"))
     .dropDuplicates(LINE_KEY).write.parquet(f"{folder}/rejects"))
    return found


def withdrawals(job: FeedImport, files: DataFrame) -> DataFrame:
    """What ``job`` loads for each id, and what it would load without ``files``.

    Returns ``ACT_ID``, ``old`` and ``new`` (name and time; ``new`` is null if
    no other file has the id) and ``affected``, whether ``old`` came from one
    of ``files`` (``file_name``).
    """
    gone = files.select("file_name").distinct().withColumn("gone", F.lit(True))
    lines = job.valid.select(F.col("id").cast("bigint").alias("ACT_ID"), *ORDER, *RECORD).join(gone, "file_name", "left")
    row = F.struct(*ORDER, *RECORD, "gone")
    first = lines.groupBy("ACT_ID").agg(F.min(row).alias("old"),
                                        F.min(F.when(F.col("gone").isNull(), row)).alias("new"))
    return drop_seen(first, job.seen, "ACT_ID").withColumn("affected", F.col("old.gone").isNotNull())


def withdraw_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the files without a header line back out of the activity table.

    The feed is first loaded into a fresh table that starts with the current
    activities. A second version of that table then has each affected row
    replaced by the id's next valid line, or removed.
    """
    current = read_table(spark, data_dir, "activities_current")
    faulty = stored(headerless_files(spark, data_dir).select("file_name"), "faulty-files")
    rows = stored(withdrawals(FeedImport(read_table(spark, data_dir, "feed_lines"), current), faulty), "withdrawals")
    folder = fresh_dir(spark, "withdrawal")
    columns = lambda row: ["ACT_ID", F.col(f"{row}.name").alias("USER_NAME"),
                           F.col(f"{row}.time_of_start").alias("START_TIME")]
    keyed_append(spark, current, f"{folder}/activities")
    keyed_append(spark, rows.select(*columns("old")), f"{folder}/activities")
    affected = rows.where("affected")
    keyed_replace(spark, f"{folder}/activities", affected.select("ACT_ID"),
                  affected.where(F.col("new").isNotNull()).select(*columns("new")), f"{folder}/activities-after")
    return affected.select(
        "ACT_ID", F.col("old.name").alias("OLD_USER_NAME"), F.col("old.time_of_start").alias("OLD_START_TIME"),
        F.col("new.name").alias("NEW_USER_NAME"), F.col("new.time_of_start").alias("NEW_START_TIME"))


def lost_activities(job: ArchiveImport, marked: DataFrame) -> DataFrame:
    """Rows that ``job`` would load but whose ids the filter ``marked`` reports as seen.

    An import that trusts the filter skips them for ever, be it after a crash
    between marking and storing or by a false positive.
    """
    return to_activities(bloom.contains(job.loaded, "id", marked).where("maybe_seen"))


def recover_lost_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows marked as seen but absent from the activities, appended to a fresh table."""
    job = ArchiveImport(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "activities_current"))
    marked = bloom.named(read_table(spark, data_dir, "seen_filters"), SEEN)
    target = f"{fresh_dir(spark, 'recovery')}/activities"
    keyed_append(spark, lost_activities(job, marked), target)
    return spark.read.parquet(target)
