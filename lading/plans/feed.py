"""Import of plain CSV export lines (``feed_lines``) into the activity table.

Line 1 of every file is dropped whatever it holds; each other line is parsed
by position; lines over the byte limit and lines that do not parse are
quarantined with a reason; per id the earliest valid line in landing order
``(landed_at, file_name, line_no)`` wins, and only ids absent from the
target are loaded. Lines read twice (same file and line number) are copies
and count once.

Every function below is a lazy DataFrame transform; nothing is collected.
The hot id is combined map-side by ``first_per_key`` before any shuffle.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lading.functions import records as R
from lading.operators import bloom
from lading.operators.dedup import drop_seen, drop_seen_by_filter, first_per_key
from lading.operators.id_set import id_set
from lading.plans.runs import run_import
from lading.session import fresh_dir, path_exists, stored
from lading.sinks.tables import keyed_append
from lading.sources.tables import ACTIVITIES, read_table

ORDER = ["landed_at", "file_name", "line_no"]
LINE_KEY = ["file_name", "line_no"]


def skip_header(feed: DataFrame) -> DataFrame:
    """All rows except line 1 of each file; copies stay copies."""
    return feed.where(F.col("line_no") != 1)


def parsed_lines(lines: DataFrame, source_tz: str = "UTC", max_bytes: int | None = None) -> DataFrame:
    """``lines`` with ``id, name, time_of_start, obs, error`` added."""
    return R.with_record(lines, "line", source_tz, max_bytes)


class FeedImport:
    """One run of the feed import against a target's seen ids.

    ``feed`` has the ``feed_lines`` columns, ``seen`` holds ``ACT_ID``.
    """

    def __init__(self, feed: DataFrame, seen: DataFrame | None, source_tz: str = "UTC",
                 max_bytes: int = R.MAX_LINE_BYTES):
        self.feed = feed
        self.seen = seen
        self.source_tz = source_tz
        self.max_bytes = max_bytes

    @cached_property
    def lines(self) -> DataFrame:
        """Every line (line 1 and copies included), parsed with the byte limit."""
        return parsed_lines(self.feed, self.source_tz, self.max_bytes)

    @cached_property
    def parsed(self) -> DataFrame:
        """Every data line (copies included)."""
        return skip_header(self.lines)

    def prepare(self, folder: str | None = None) -> None:
        """Parse the feed once; rows, quarantine and report then read the stored result.

        Only a rejected line keeps its text.
        """
        text = F.when(F.col("error").isNotNull(), F.col("line")).alias("line")
        self.lines = stored(self.lines.select(*ORDER, text, "id", "name", "time_of_start", "error"), "parsed-lines", folder)

    @cached_property
    def rejects(self) -> DataFrame:
        """One row per rejected line: file_name, line_no, line, error.

        Copies are equal rows, so the reject filter runs before the
        de-duplication and only rejected lines are shuffled.
        """
        return (self.parsed.where(F.col("error").isNotNull())
                .select("file_name", "line_no", "line", "error", "landed_at")
                .dropDuplicates(LINE_KEY))

    @cached_property
    def quarantine(self) -> DataFrame:
        """What an import sets aside: file, position, text and reason."""
        return self.rejects.select("file_name", "line_no", "line", "error")

    @cached_property
    def valid(self) -> DataFrame:
        """Valid lines, copies included."""
        return self.parsed.where(F.col("error").isNull())

    @cached_property
    def winners(self) -> DataFrame:
        """The earliest valid line of each id, with where it came from."""
        # As a bigint, the type of the target's key, the id is shuffled only once.
        valid = self.valid.withColumn("id", F.col("id").cast("bigint"))
        return first_per_key(valid, ["id"], ORDER, ["name", "time_of_start"])

    @cached_property
    def loaded(self) -> DataFrame:
        """Winners whose id the target does not hold yet."""
        w = self.winners
        if self.seen is None:
            return w
        return drop_seen(w, self.seen.select(F.col("ACT_ID").alias("id")), "id")

    @cached_property
    def activities(self) -> DataFrame:
        return to_activities(self.loaded)

    @cached_property
    def report(self) -> DataFrame:
        """Per file: lines read, loaded, duplicates, rejected and repeats.

        Copies of a line parse alike, so each line is parsed where it is
        read and only its position and a reject flag are shuffled to count
        copies (a hash aggregate, combined map-side), never the line text.
        """
        per_line = (self.lines.select(*LINE_KEY, F.col("error").isNotNull().alias("bad"))
                    .groupBy(*LINE_KEY)
                    .agg(F.count(F.lit(1)).alias("copies"), F.max("bad").alias("bad")))
        data = F.col("line_no") != 1
        counts = per_line.groupBy("file_name").agg(
            F.count_if(data).alias("lines_read"),
            F.count_if(data & F.col("bad")).alias("rejected"),
            F.count_if(data & ~F.col("bad")).alias("valid"),
            (F.sum("copies") - F.count(F.lit(1))).alias("repeats"),
        )
        loaded = self.loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
        return (counts.join(loaded, "file_name", "left")
                .select("file_name", "lines_read",
                        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
                        (F.col("valid") - F.coalesce("loaded", F.lit(0))).cast("bigint").alias("duplicates"),
                        "rejected", F.col("repeats").cast("bigint").alias("repeats")))

    #: No file's own time is known: a feed file is read by many tasks.
    logged = None

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        return {"report": self.report}


def to_activities(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Shape records into the target's columns; ``obs`` is not carried.

    ``extra`` names further columns kept after the three target columns.
    """
    return rows.select(F.col("id").cast("bigint").alias("ACT_ID"),
                       F.col("name").alias("USER_NAME"),
                       F.col("time_of_start").alias("START_TIME"), *(extra or []))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_lines")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities_current")


def _unique_data_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return skip_header(_feed(spark, data_dir)).dropDuplicates(LINE_KEY)


# ---------------------------------------------------------------- queries

def skip_header_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows without line 1 of each file, as read."""
    return skip_header(_feed(spark, data_dir)).select("file_name", "line_no", "line", "landed_at")


def split_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-split fields of each data line, trailing empty fields removed."""
    lines = _unique_data_lines(spark, data_dir)
    return lines.select("file_name", "line_no", R.split_fields(F.col("line")).alias("fields"))


def parse_int_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id text of each data line and its signed 32-bit value."""
    lines = _unique_data_lines(spark, data_dir)
    text = R.id_text(F.col("line"))
    return lines.select("file_name", "line_no", text.alias("id_text"), R.parse_id(text).alias("id"))


def _field_texts(spark: SparkSession, data_dir: str, i: int, name: str) -> DataFrame:
    fields = R.split_fields(F.col("line"))
    return (skip_header(_feed(spark, data_dir))
            .where(F.size(fields) > i)
            .select(R.field(fields, i).alias(name))
            .distinct())


def lower_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct name text and its lower-cased form."""
    names = _field_texts(spark, data_dir, 1, "name_text")
    return names.select("name_text", R.lower_name(F.col("name_text")).alias("name_lower"))


def parse_timestamp_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct start-time text and its wall-clock time, or null."""
    times = _field_texts(spark, data_dir, 2, "time_text")
    return R.computed_once(times, local_time=R.parse_local_time(F.col("time_text")))


def _valid_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return (parse_timestamp_query(spark, data_dir)
            .where(F.col("local_time").isNotNull()))


def to_utc_iso_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed start times printed as UTC ISO-8601 with milliseconds."""
    return _valid_times(spark, data_dir).select("time_text", R.iso_utc(F.col("local_time")).alias("time_of_start"))


def parse_with_source_zone(spark: SparkSession, data_dir: str, source_tz: str = "America/New_York") -> DataFrame:
    """Start times read as local times of ``source_tz``; skipped wall times are rejected."""
    times = R.computed_once(_valid_times(spark, data_dir), utc=R.local_to_utc(F.col("local_time"), source_tz))
    utc = F.col("utc")
    return times.select(
        "time_text",
        F.when(utc.isNotNull(), R.iso_utc(utc)).alias("time_of_start"),
        F.when(utc.isNull(), F.lit(R.BAD_TIMESTAMP)).alias("error"))


def parse_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed records of every data line, with the reason of each failure."""
    lines = _unique_data_lines(spark, data_dir)
    return parsed_lines(lines).select("file_name", "line_no", "id", "name", "time_of_start", "obs", "error")


def split_rejects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of the feed import: file, position, text and reason."""
    run = FeedImport(_feed(spark, data_dir), None)
    return stored(run.quarantine, "feed-rejects")


def project_activities_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid record in the target's three columns, without dedup."""
    lines = _unique_data_lines(spark, data_dir)
    return to_activities(parsed_lines(lines).where(F.col("error").isNull()))


def dedup_first_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record per id: its earliest valid line in landing order."""
    w = FeedImport(_feed(spark, data_dir), None).winners
    return w.select(F.col("id").cast("bigint").alias("ACT_ID"), F.col("name").alias("USER_NAME"),
                    F.col("time_of_start").alias("START_TIME"), "file_name", "line_no")


def dedup_against_seen_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines whose id the target does not hold (no dedup among them).

    A filter of the target's ids spares most new lines the comparison with them.
    """
    current = _current(spark, data_dir)
    size = bloom.size_for(max(1, current.count()))
    known = stored(bloom.build(current, "ACT_ID", "target", *size), "target-filter")
    valid = _unique_valid(spark, data_dir).select("file_name", "line_no", F.col("id").cast("bigint").alias("ACT_ID"))
    return drop_seen_by_filter(valid, current, known, "ACT_ID").select("file_name", "line_no", "ACT_ID")


def import_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """New activity rows from the feed, appended to a fresh table with quarantine and report."""
    job = FeedImport(_feed(spark, data_dir), _current(spark, data_dir))
    return run_import(spark, job, fresh_dir(spark, "feed-import"))


def feed_import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-file reconciliation: lines read = loaded + duplicates + rejected."""
    return FeedImport(_feed(spark, data_dir), _current(spark, data_dir)).report


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected feed lines per reason, with how many files each touches."""
    rejects = FeedImport(_feed(spark, data_dir), None).rejects
    return rejects.groupBy("error").agg(F.count(F.lit(1)).alias("lines"),
                                        F.countDistinct("file_name").alias("files"))


def worst_files(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The files with the most rejected lines, ranked (a top-k report)."""
    run = FeedImport(_feed(spark, data_dir), None)
    per_line = (run.parsed.select(*LINE_KEY, F.col("error").isNotNull().alias("bad"))
                .groupBy(*LINE_KEY).agg(F.max("bad").alias("bad")))
    per_file = per_line.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"),
                                                 F.count_if("bad").alias("rejected"))
    best = per_file.where(F.col("rejected") > 0).orderBy(F.desc("rejected"), F.asc("file_name")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("rejected"), F.asc("file_name")))
    return best.select(rank.cast("int").alias("rank"), "file_name", "lines_read", "rejected",
                       (F.col("rejected") / F.col("lines_read")).alias("reject_rate"))


def _unique_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid data lines, once each: ``file_name, line_no, landed_at, id, name, time_of_start``.

    Copies parse alike, so lines are parsed where they are read and only
    the valid ones, projected, are shuffled to drop copies.
    """
    lines = skip_header(_feed(spark, data_dir))
    valid = parsed_lines(lines, max_bytes=None).where(F.col("error").isNull())
    return (valid.select(*LINE_KEY, "landed_at", "id", "name", "time_of_start")
            .dropDuplicates(LINE_KEY))


def busiest_ids(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ids on the most valid lines, with their share of all valid lines."""
    per_file = _unique_valid(spark, data_dir).groupBy("id", "file_name").agg(F.count(F.lit(1)).alias("lines"))
    per_id = stored(per_file.groupBy("id").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("files")),
                    "lines-per-id")
    total = per_id.select(F.sum("lines")).scalar()
    best = per_id.orderBy(F.desc("lines"), F.asc("id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("lines"), F.asc("id")))
    return best.select(rank.cast("int").alias("rank"), F.col("id").cast("bigint").alias("ACT_ID"),
                       "lines", "files", (F.col("lines") / total).alias("share"))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids on two or more valid lines: spread over files, names and times.

    Lines that agree in all of these are counted first, because three distinct
    counts take each row four times.
    """
    alike = _unique_valid(spark, data_dir).groupBy("id", "file_name", "name", "time_of_start").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct(*ORDER)).alias("first"))
    per_id = alike.groupBy("id").agg(
        F.sum("lines").alias("lines"),
        F.countDistinct("file_name").alias("files"),
        F.countDistinct("name").alias("names"),
        F.countDistinct("time_of_start").alias("times"),
        F.min("first").alias("first"))
    return (per_id.where(F.col("lines") >= 2)
            .select(F.col("id").cast("bigint").alias("ACT_ID"), "lines", "files", "names", "times",
                    F.col("first.file_name").alias("first_file"),
                    F.col("first.line_no").alias("first_line_no"),
                    ((F.col("names") > 1) | (F.col("times") > 1)).alias("conflicting")))


def approx_distinct_ids(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct valid ids per file and overall."""
    valid = skip_header(_feed(spark, data_dir))
    valid = parsed_lines(valid).where(F.col("error").isNull())
    return (valid.rollup("file_name")
            .agg(F.approx_count_distinct("id", rsd).cast("double").alias("approx_ids")))


def _utc_day(ts):
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def import_by_day(spark: SparkSession, feed: DataFrame, target: str) -> DataFrame:
    """Import ``feed`` into the Parquet table ``target``, one landing day after another.

    Each day's new ids are appended before the next day is looked at. Returns
    per day with any file: rows loaded, rejected and duplicate. Lines are parsed
    once and stored by day; only days and counts reach the driver. The target's ids are
    kept as a set beside it, so a day's work does not grow with the target.
    """
    day = _utc_day(F.col("landed_at")).alias("day")
    keep = ["id", "name", "time_of_start", *ORDER]
    parsed = FeedImport(feed, None).parsed.select(day, "error", *keep)
    folder = fresh_dir(spark, "lines-by-day")
    parsed.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(folder)
    lines = spark.read.schema(parsed.schema).parquet(folder)
    # Copies of a line count once. Only its position and a flag are compared, so no line is sorted for that.
    positions = lines.groupBy("day", *LINE_KEY).agg(F.max(F.col("error").isNotNull()).alias("bad"))
    per_day = positions.groupBy("day").agg(F.count_if("bad").alias("rejected"), F.count_if(~F.col("bad")).alias("valid"))
    counts = feed.select(day).distinct().join(per_day, "day", "left").na.fill(0).orderBy("day").collect()
    held = id_set(spark.read.parquet(target) if path_exists(spark, target) else spark.createDataFrame([], ACTIVITIES), "ACT_ID")
    held = stored(held, "held-ids")
    done = []
    with ThreadPoolExecutor(1) as aside:
        for d in counts:
            loaded = 0
            if d["valid"]:
                valid = lines.where((F.col("day") == F.lit(d["day"])) & F.col("error").isNull()).withColumn("id", F.col("id").cast("bigint"))
                rows = to_activities(first_per_key(valid, ["id"], ORDER, keep[1:3]))
                # After a day the target holds each valid id of it, loaded now or before, so the next day's set needs no wait.
                after = aside.submit(stored, id_set(valid, "id", held), "held-ids")
                loaded = keyed_append(spark, rows, target, held=held)
                held = after.result()
            done.append((d["day"], loaded, d["rejected"], d["valid"] - loaded))
    return spark.createDataFrame(done, "day date, loaded bigint, rejected bigint, duplicates bigint")


def daily_incremental_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed import run day by day into a fresh table that starts with the current activities."""
    target = f"{fresh_dir(spark, 'daily-import')}/activities"
    keyed_append(spark, _current(spark, data_dir), target)
    return import_by_day(spark, _feed(spark, data_dir), target)


def activity_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newly loaded activities per UTC start day."""
    acts = FeedImport(_feed(spark, data_dir), _current(spark, data_dir)).activities
    return (acts.groupBy(F.substring("START_TIME", 1, 10).cast("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("activities")))


def headerless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose dropped line 1 is a valid record, so a data row is lost."""
    first = _feed(spark, data_dir).where(F.col("line_no") == 1).dropDuplicates(["file_name"])
    parsed = parsed_lines(first, max_bytes=R.MAX_LINE_BYTES)
    return parsed.where(F.col("error").isNull()).select("file_name", "line", "id")


def keyed_append_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target after appending the first valid row of each new id.

    The target is a fresh table that starts with the current activities.
    """
    target = f"{fresh_dir(spark, 'keyed-append')}/activities"
    keyed_append(spark, _current(spark, data_dir), target)
    keyed_append(spark, to_activities(FeedImport(_feed(spark, data_dir), None).winners), target)
    return spark.read.parquet(target)
