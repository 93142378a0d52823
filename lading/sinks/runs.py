"""Tables that grow by whole runs: a run's rows appear in all of them at once, or not at all.

A run writes its part of each table to ``TABLE/run=NAME`` and publishes them
by one marker file, ``published/NAME``, as its last step. Readers take only
published runs. A run that fails deletes what it wrote, and one that is killed
leaves parts that nobody reads, so neither leaves half a result.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.session import create_empty, delete_own, list_names, path_exists


class RunTables:
    """The tables under ``folder``, and one run that adds to them."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self.written: list[str] = []

    def published(self) -> list[str]:
        """Names of the published runs, oldest first."""
        return sorted(list_names(self.spark, f"{self.folder}/published"))

    def read(self, table: str) -> DataFrame | None:
        """All published rows of ``table``, or None if there are none."""
        runs = [run for run in self.published() if path_exists(self.spark, f"{self.folder}/{table}/run={run}")]
        if not runs:
            return None
        parts = [f"{self.folder}/{table}/run={run}" for run in runs]
        return self.spark.read.parquet(*parts)

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write this run's ``rows`` of ``table`` and return them as stored."""
        path = f"{self.folder}/{table}/run={self.run}"
        self.written.append(path)
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def write_new(self, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """``write`` for the rows whose ``keys`` no published run holds; null keys are equal."""
        before = self.read(table)
        if before is not None:
            known = before.select(*[F.col(k).alias(f"_{k}") for k in keys])
            same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
            rows = rows.join(known, same, "left_anti")
        return self.write(table, rows)

    def publish(self) -> None:
        """Make everything that this run wrote visible."""
        create_empty(self.spark, f"{self.folder}/published/{self.run}")

    def discard(self) -> None:
        """Delete what this run wrote."""
        for path in self.written:
            delete_own(self.spark, path)
