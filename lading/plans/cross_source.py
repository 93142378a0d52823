"""One activity import over both sources: landed archives and feed export lines.

Each source is read, framed and parsed by its own import (quarantining bad
archives and bad lines with a reason); their valid rows then compete for
each id in one order: landing time (``modified_at`` of an archive,
``landed_at`` of a feed file), then source (``archive`` before ``feed``),
then file and line number. The earliest row per id is loaded when the
target does not hold the id yet.

The two candidate sets are unioned before the per-id ``min``, so the whole
import has a single shuffle on the id, combined map-side, and one
anti-join on the target's key column.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import records as R
from lading.operators.dedup import drop_seen, first_per_key
from lading.plans.archives import ArchiveImport
from lading.plans.feed import FeedImport, to_activities
from lading.plans.runs import run_import
from lading.session import fresh_dir
from lading.sources.tables import read_table

ARCHIVE = "archive"
FEED = "feed"
ORDER = ["landed", "source", "file", "line_no"]


class CrossSourceImport:
    """Archives and feed lines imported together against one target."""

    def __init__(self, files: DataFrame, feed: DataFrame, seen: DataFrame | None,
                 source_tz: str = "UTC", max_bytes: int = R.MAX_LINE_BYTES):
        self.archives = ArchiveImport(files, None, source_tz, max_bytes,
                                      order=["modified_at", "path", "line_no"])
        self.feed = FeedImport(feed, None, source_tz, max_bytes)
        self.seen = seen

    @cached_property
    def candidates(self) -> DataFrame:
        """Valid rows of both sources in one layout."""
        cols = ["id", "name", "time_of_start"]
        a = self.archives.valid.select(*cols, F.col("modified_at").alias("landed"),
                                       F.lit(ARCHIVE).alias("source"), F.col("path").alias("file"),
                                       "line_no")
        f = self.feed.valid.select(*cols, F.col("landed_at").alias("landed"),
                                   F.lit(FEED).alias("source"), F.col("file_name").alias("file"),
                                   "line_no")
        return a.unionByName(f)

    @cached_property
    def loaded(self) -> DataFrame:
        winners = first_per_key(self.candidates.withColumn("id", F.col("id").cast("bigint")), ["id"], ORDER, ["name", "time_of_start"])
        if self.seen is None:
            return winners
        return drop_seen(winners, self.seen.select(F.col("ACT_ID").alias("id")), "id")

    @cached_property
    def activities(self) -> DataFrame:
        """New rows in the target's columns, plus the winning ``source``."""
        return to_activities(self.loaded, extra=["source"])

    @cached_property
    def quarantine(self) -> DataFrame:
        """Bad archives and bad lines of both sources: source, file, line_no, line, error."""
        bad_files = self.archives.failures.select(
            F.lit(ARCHIVE).alias("source"), F.col("path").alias("file"),
            F.lit(None).cast("bigint").alias("line_no"), F.lit(None).cast("string").alias("line"), "error")
        bad_archive_lines = self.archives.rejects.select(
            F.lit(ARCHIVE).alias("source"), F.col("path").alias("file"), "line_no", "line", "error")
        bad_feed_lines = self.feed.rejects.select(
            F.lit(FEED).alias("source"), F.col("file_name").alias("file"), "line_no", "line", "error")
        return bad_files.unionByName(bad_archive_lines).unionByName(bad_feed_lines)

    logged = None

    #: Counts by file are those of the two sources' own imports.
    reports: dict[str, DataFrame] = {}

    def prepare(self, folder: str | None = None) -> None:
        """Frame the archives and parse the feed once."""
        self.archives.prepare(folder)
        self.feed.prepare(folder)


def cross_source_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """New activities from archives and feed lines together, with the winning source."""
    run = CrossSourceImport(read_table(spark, data_dir, "landed_files"),
                            read_table(spark, data_dir, "feed_lines"),
                            read_table(spark, data_dir, "activities_current"))
    return run_import(spark, run, fresh_dir(spark, "cross-source-import"))
