"""Import of landed zip archives into the activity table.

Each archive's data entry is framed into numbered lines (one Python pass per
archive, see ``lading.sources.archives``); line 1 is dropped; each other
line is parsed by native expressions; archive failures and bad lines are
quarantined with a reason; per id the earliest valid line in ``order``
(by default ``(path, line_no)``) wins, and only ids absent from the target
are loaded.

The single shuffle of the data path is the per-id ``min`` of
``first_per_key``, which is combined map-side, so a hot id costs one row
per map task. The seen-id anti-join reads only the target's key column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lading.functions import records as R
from lading.operators.dedup import drop_seen, first_per_key
from lading.plans.feed import to_activities
from lading.plans.runs import log_files, run_import
from lading.session import fresh_dir, scratch, stored
from lading.sinks import tables as sinks
from lading.sources import archives as A
from lading.sources.tables import read_table
from lading.streaming import throttle

ORDER = ["path", "line_no"]
OK = "ok"


class ArchiveImport:
    """One run of the archive import.

    ``files`` has ``path``, and ``content`` unless the files are to be opened
    where they lie; ``seen`` holds ``ACT_ID`` of rows already loaded, or is None.
    ``order`` lists the columns that rank lines for first-wins; any of them
    other than ``path`` and ``line_no`` must be columns of ``files`` and are
    carried through the framing step.
    """

    #: The columns that name one entry that is read.
    unit = ["path"]

    def __init__(self, files: DataFrame, seen: DataFrame | None, source_tz: str = "UTC",
                 max_bytes: int = R.MAX_LINE_BYTES, order: Sequence[str] = ORDER):
        self.files = files
        self.seen = seen
        self.source_tz = source_tz
        self.max_bytes = max_bytes
        self.order = list(order)
        self.carry = [c for c in self.order if c not in ("path", "line_no", "entry")]

    @cached_property
    def framed(self) -> DataFrame:
        return A.frame_archives(self.files, self.max_bytes, self.carry)

    @cached_property
    def status(self) -> DataFrame:
        """One row per file: ``path, entry, error`` (null error when readable), ``started_at`` and ``elapsed_s``."""
        return A.status_rows(self.framed).select(*self.unit, "entry", "error", "started_at", "elapsed_s")

    @cached_property
    def failures(self) -> DataFrame:
        """Files that cannot be imported, with their reason."""
        return self.status.where(F.col("error").isNotNull()).select(*self.unit, "error")

    @cached_property
    def parsed(self) -> DataFrame:
        """Every data line after line 1, parsed; the framing error comes first."""
        lines = A.line_rows(self.framed).where(F.col("line_no") > 1)
        lines = lines.select("path", "line_no", "line", *self.carry, F.col("error").alias("_frame_error"))
        return R.with_record(lines, "line", self.source_tz, None, prior_error="_frame_error").drop("_frame_error")

    @cached_property
    def rejects(self) -> DataFrame:
        """Rejected lines: ``path, line_no, line, error``."""
        return self.parsed.where(F.col("error").isNotNull()).select(*self.unit, "line_no", "line", "error")

    @cached_property
    def valid(self) -> DataFrame:
        return self.parsed.where(F.col("error").isNull())

    @cached_property
    def winners(self) -> DataFrame:
        """The earliest valid line of each id, with its path and line number."""
        keep = ["name", "time_of_start"] + [c for c in ORDER if c not in self.order]
        # As a bigint, the type of the target's key, the id is shuffled only once.
        valid = self.valid.withColumn("id", F.col("id").cast("bigint"))
        return first_per_key(valid, ["id"], self.order, keep)

    @cached_property
    def loaded(self) -> DataFrame:
        w = self.winners
        if self.seen is None:
            return w
        return drop_seen(w, self.seen.select(F.col("ACT_ID").alias("id")), "id")

    @cached_property
    def activities(self) -> DataFrame:
        return to_activities(self.loaded)

    @cached_property
    def report(self) -> DataFrame:
        """Per file: status and lines read, loaded, duplicate and rejected.

        Status and line counts come from one aggregation over a single
        framing pass (status rows and lines together), so the archives are
        unzipped twice for the report: once here and once for the loaded
        rows, which depend on every file through the per-id dedup.
        """
        rows = A.framed_after_header(self.framed)
        rows = rows.select(*self.unit, "line_no", "line", F.col("error").alias("_frame_error"))
        parsed = R.with_record(rows, "line", self.source_tz, None, prior_error="_frame_error")
        is_line = F.col("line_no") > 1
        counts = parsed.groupBy(*self.unit).agg(
            F.max(F.when(F.col("line_no") == 0, F.coalesce("_frame_error", F.lit(OK)))).alias("status"),
            F.count_if(is_line).alias("lines_read"),
            F.count_if(is_line & F.col("error").isNotNull()).alias("rejected"),
            F.count_if(is_line & F.col("error").isNull()).alias("valid"))
        loaded = self.loaded.groupBy(*self.unit).agg(F.count(F.lit(1)).alias("loaded"))
        zero = F.lit(0).cast("bigint")
        return (counts.join(loaded, self.unit, "left")
                .select(*self.unit, "status",
                        F.coalesce("lines_read", zero).alias("lines_read"),
                        F.coalesce("loaded", zero).alias("loaded"),
                        (F.coalesce("valid", zero) - F.coalesce("loaded", zero)).alias("duplicates"),
                        F.coalesce("rejected", zero).alias("rejected")))

    def prepare(self, folder: str | None = None) -> None:
        """Frame the archives once; rows, quarantine and report then read the stored lines."""
        self.framed = stored(self.framed, "framed-lines", folder)

    #: The report that tells of each file, and its columns for the log.
    logged = "report", ["path", "status", "loaded", "elapsed_s"]

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        """``report`` with when the work on each file began and how long it took."""
        times = self.status.select(*self.unit, "started_at", "elapsed_s")
        return {"report": self.report.join(times, self.unit)}

    @cached_property
    def quarantine(self) -> DataFrame:
        """What an import sets aside: bad archives (no line) and bad lines, with the reason."""
        bad_files = self.failures.select(*self.unit, F.lit(None).cast("bigint").alias("line_no"),
                                         F.lit(None).cast("string").alias("line"), "error")
        return self.rejects.unionByName(bad_files)


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activities_current")


def _run(spark: SparkSession, data_dir: str, **kw) -> ArchiveImport:
    return ArchiveImport(_landed(spark, data_dir), _current(spark, data_dir), **kw)


# ---------------------------------------------------------------- queries

def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load command (time, name) per landed file, with its size.

    The size is the listing's ``length``, so file contents are not read.
    """
    files = _landed(spark, data_dir)
    return files.select(F.substring_index("path", "/", -1).alias("filename"),
                        F.unix_millis("modified_at").alias("timestamp"),
                        F.col("length").cast("bigint").alias("length"))


def zip_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data entry of each landed archive, or why there is none."""
    return A.scan_archives(_landed(spark, data_dir))


def archive_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every readable archive; ``chosen`` marks the data entry."""
    return A.list_entries(_landed(spark, data_dir))


def frame_lines(spark: SparkSession, data_dir: str, max_bytes: int = R.MAX_LINE_BYTES) -> DataFrame:
    """Numbered UTF-8 lines of each data entry; long lines are marked."""
    framed = A.frame_archives(_landed(spark, data_dir), max_bytes)
    return A.line_rows(framed).select("path", "entry", "line_no", "line", "error")


def utf8_repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives with lines whose bytes were not UTF-8, with the first such line."""
    lines = A.line_rows(A.frame_archives(_landed(spark, data_dir)))
    return (lines.where("bad_utf8").groupBy("path")
            .agg(F.count(F.lit(1)).alias("bad_lines"), F.min("line_no").alias("first_line_no")))


def isolate_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives set aside as unreadable or without a data entry."""
    scan = A.scan_archives(_landed(spark, data_dir))
    return stored(scan.where(F.col("error").isNotNull()).select("path", "error"), "bad-archives")


def import_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """New activity rows from every landed archive, appended to a fresh table."""
    return run_import(spark, _run(spark, data_dir), fresh_dir(spark, "archive-import"))


def import_activities_in_zone(spark: SparkSession, data_dir: str,
                              source_tz: str = "America/New_York") -> DataFrame:
    """The archive import with start times read as local times of ``source_tz``."""
    return run_import(spark, _run(spark, data_dir, source_tz=source_tz), fresh_dir(spark, "archive-import"))


def archive_import_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per second and core of one archive import, timed until its last row is stored.

    Cores are counted as Spark's default parallelism: those of all executors,
    or a local session's worker threads.
    """
    job = _run(spark, data_dir)
    rows = run_import(spark, job, fresh_dir(spark, "archive-import")).count()
    cores = spark.sparkContext.defaultParallelism
    return spark.createDataFrame(
        [(rows, job.elapsed_s, cores, rows / (job.elapsed_s * cores))],
        "rows_loaded bigint, elapsed_seconds double, cores int, rows_per_second_per_core double")


def summarize_users(activities: DataFrame) -> DataFrame:
    """Activities, active UTC days and first and last start of each user name.

    Rows are counted by user and day first, so a user with very many rows is
    no burden to one task.
    """
    per_day = activities.groupBy("USER_NAME", F.substring("START_TIME", 1, 10).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.min("START_TIME").alias("first"), F.max("START_TIME").alias("last"))
    return per_day.groupBy("USER_NAME").agg(
        F.sum("n").alias("activities"), F.count("day").alias("active_days"),
        F.min("first").alias("first_start"), F.max("last").alias("last_start"))


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary by user of the current activities and those that the archives add."""
    job = _run(spark, data_dir)
    return summarize_users(job.seen.unionByName(job.activities))


def archive_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive import's quarantine of bad lines after line 1."""
    return stored(ArchiveImport(_landed(spark, data_dir), None).rejects, "archive-rejects")


def import_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive: status and lines read, loaded, duplicate and rejected.

    Each archive's outcome and time also go to the log.
    """
    job = _run(spark, data_dir)
    with scratch(spark, "import-report") as between:
        job.prepare(between)
        found = stored(job.reports["report"], "import-report")
    log_files(found.select(*job.logged[1]))
    return found.drop("started_at", "elapsed_s")


def batch_rows(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Insert groups of ``size`` loaded rows per file, in line order."""
    return insert_groups(_run(spark, data_dir).loaded, size)


def insert_groups(loaded: DataFrame, size: int = 100) -> DataFrame:
    """Group sizes of ``(path, batch_no)`` with ``batch_no = (n - 1) div size``.

    ``n`` is the row's rank by ``line_no`` within its path, so all groups of a
    file but its last are full, and the file's row count gives their sizes.
    """
    per_file = loaded.groupBy("path").agg(F.count(F.lit(1)).alias("n"))
    groups = per_file.select("path", "n", F.explode(F.expr(f"sequence(0L, (n - 1) div {size})")).alias("g"))
    return groups.select("path", F.col("g").cast("int").alias("batch_no"),
                         F.least(F.lit(size).cast("bigint"), F.col("n") - F.col("g") * size).alias("rows"))


def with_group_no(loaded: DataFrame, size: int = 100) -> DataFrame:
    """Each loaded row with the number of its insert group."""
    n = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
    return loaded.withColumn("batch_no", F.floor((n - 1) / size).cast("int"))


def duplicate_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files sharing a content digest, with the group's first path."""
    files = stored(_landed(spark, data_dir).select("path", "modified_at", F.md5("content").alias("digest")),
                   "archive-digests")
    groups = files.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("modified_at", "path"))["path"].alias("first_path"))
    return (files.join(groups.where(F.col("copies") > 1), "digest")
            .select("path", "digest", "copies", "first_path"))


def import_one_file(spark: SparkSession, data_dir: str, name: str | None = None,
                    import_dir: str = "/data/import/") -> DataFrame:
    """Import the single archive ``import_dir + name``; empty when it did not land.

    Without a ``name``, the first landed file by path is imported. A name that
    did not land is written to ``missing_files``.
    """
    files = _landed(spark, data_dir)
    if name is None:
        first = files.select(F.min("path")).first()[0] or ""
        name = first[len(import_dir):] if first.startswith(import_dir) else first
    if "/" in name:
        files = files.where(F.lit(False))
    else:
        files = files.where(F.col("path") == F.lit(import_dir + name))
    folder = fresh_dir(spark, "file-import")
    wanted = spark.range(1).select(F.lit(name).alias("filename"))
    wanted.join(files.select("path"), F.lit(True), "left_anti").write.parquet(f"{folder}/missing_files")
    return run_import(spark, ArchiveImport(files, _current(spark, data_dir)), folder)


def throttled_load(spark: SparkSession, data_dir: str, group_size: int = 100, groups_per_trigger: int = 2,
                   interval_s: float = 10.0, job_dir: str | None = None) -> DataFrame:
    """The archive import fed to the target at most ``groups_per_trigger`` groups per interval.

    Each file's new rows are cut into groups of ``group_size`` in line order
    (as ``batch_rows`` counts them), staged one file per group and streamed
    into the keyed activity table; the limit delays rows, it never drops
    them. Returns the rows the load appended.
    """
    job = job_dir or fresh_dir(spark, "throttled-load")
    grouped = with_group_no(_run(spark, data_dir).loaded, group_size)
    schema = throttle.stage_groups(to_activities(grouped, ["path", "batch_no"]), f"{job}/groups",
                                   ["path", "batch_no"])
    handler = throttle.ThrottledAppend(f"{job}/rows")
    throttle.run_throttled(spark, f"{job}/groups", schema, handler, f"{job}/checkpoint",
                           groups_per_trigger, interval_s)
    return sinks.read_batches(spark, handler.target).select("ACT_ID", "USER_NAME", "START_TIME")
