"""Replay a table as a stream of files, in a given order.

A backfill runs history through the same streaming job as live data. The
table is range-partitioned on ``chunk_by`` into ``chunks`` contiguous
slices, each written as one file sorted on ``order``; the files' modification
times are then set one second apart in slice order, because a file stream
source takes files oldest first. Rows with equal ``chunk_by`` values share a
slice, so choosing ``chunk_by = (landed_at, file_name)`` never splits a
file across micro-batches.

A file consists of many small row groups, so a micro-batch of few files is
still read by as many tasks as there are cores.

Only the write is a Spark job; the driver touches file metadata (one call
per slice), never rows.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Bytes of a row group, the least that one task can read: what Spark takes opening a file to cost.
ROW_GROUP = 4 << 20


def _data_files(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = [s.getPath() for s in fs.listStatus(path)
             if s.isFile() and s.getPath().getName().startswith("part-")]
    return fs, sorted(files, key=lambda p: p.getName())


def write_replay(df: DataFrame, folder: str, order: Sequence[str], chunk_by: Sequence[str] | None = None,
                 chunks: int = 8, start_ms: int | None = None) -> int:
    """Write ``df`` under ``folder`` as ``chunks`` ordered files; returns the file count.

    ``start_ms`` is the modification time of the first file (default: now).
    Later calls that append more slices pass a later ``start_ms``.
    """
    chunk_by = list(chunk_by or order)
    spark = df.sparkSession
    before = {p.getName() for p in _data_files(spark, folder)[1]} if _exists(spark, folder) else set()
    (df.repartitionByRange(chunks, *chunk_by).sortWithinPartitions(*order)
     .write.mode("append").option("parquet.block.size", ROW_GROUP).parquet(folder))
    fs, files = _data_files(spark, folder)
    new = [p for p in files if p.getName() not in before]
    base = start_ms if start_ms is not None else int(time.time() * 1000)
    for i, p in enumerate(new):
        fs.setTimes(p, base + 1000 * i, -1)
    return len(new)


def _exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    """The files of ``folder`` as a stream, oldest first, ``max_files`` per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files)
            .parquet(folder))
