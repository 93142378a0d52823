"""Activities in archives that the regular import passes over.

Two jobs load them after the regular import, into the same activity table, so
that a regular row wins over a late one: ``import_skipped_entries`` reads the CSV
entries that are not an archive's data entry, and ``recover_truncated_archives``
what arrived of archives whose upload broke off.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import records as R
from lading.plans.archives import ArchiveImport
from lading.plans.feed import to_activities
from lading.plans.runs import run_import
from lading.session import fresh_dir
from lading.sinks.runs import RunTables
from lading.sources.leftovers import frame_skipped_entries, frame_truncated
from lading.sources.tables import read_table


class SkippedEntriesImport(ArchiveImport):
    """The archive import over the other CSV entries; line 1 of each is dropped."""

    unit = ["path", "entry_no"]

    def __init__(self, files: DataFrame, seen: DataFrame | None, source_tz: str = "UTC",
                 max_bytes: int = R.MAX_LINE_BYTES):
        super().__init__(files, seen, source_tz, max_bytes, ["path", "entry_no", "line_no"])

    @cached_property
    def framed(self) -> DataFrame:
        return frame_skipped_entries(self.files, self.max_bytes)

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        """Adds ``origins``: each loaded activity with the entry that it came from."""
        return super().reports | {"origins": to_activities(self.loaded, self.unit)}


class TruncatedImport(ArchiveImport):
    """The archive import over files that lack their end."""

    @cached_property
    def framed(self) -> DataFrame:
        return frame_truncated(self.files, self.max_bytes)

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        """Adds ``origins``: each loaded activity with the file that it came from."""
        return super().reports | {"origins": to_activities(self.loaded, self.unit)}


def _import_regularly(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Run the regular import into ``folder``; returns the landed files and the current activities."""
    files, current = read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, "activities_current")
    run_import(spark, ArchiveImport(files, current), folder)
    return files, current


def import_skipped_entries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """New activities from CSV entries in folders or after the first one, with the entry each came from.

    They are appended to ``folder`` (a new one by default) after the regular import's.
    """
    folder = folder or fresh_dir(spark, "skipped-entries")
    files, current = _import_regularly(spark, data_dir, folder)
    run_import(spark, SkippedEntriesImport(files, current), folder, "skipped_")
    return RunTables(spark, folder).read("skipped_origins")


def recover_truncated_archives(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """New activities from what arrived of broken-off archives, with the file each came from.

    They are appended to ``folder`` (a new one by default) after the regular import's,
    whose report says which archives it could not read; only those are opened again.
    """
    folder = folder or fresh_dir(spark, "truncated-archives")
    files, current = _import_regularly(spark, data_dir, folder)
    bad = RunTables(spark, folder).read("report").where(F.col("status") == "bad_archive")
    run_import(spark, TruncatedImport(files.join(bad.select("path"), "path", "left_semi"), current), folder, "truncated_")
    return RunTables(spark, folder).read("truncated_origins")
