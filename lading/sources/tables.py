"""Explicit schemas of the project's tables and readers that use them.

Every reader names its schema, so nothing is inferred from the files and a
schema drift fails at the scan instead of deep inside a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

LANDED_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

UPLOAD_EVENTS = T.StructType([
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

ACTIVITIES = T.StructType([
    T.StructField("ACT_ID", T.LongType()),
    T.StructField("USER_NAME", T.StringType()),
    T.StructField("START_TIME", T.StringType()),
])

FILTERS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("num_blocks", T.IntegerType()),
    T.StructField("num_hashes", T.IntegerType()),
    T.StructField("block", T.LongType()),
    T.StructField("bits", T.BinaryType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

SCHEMAS = {
    "feed_lines": FEED_LINES,
    "landed_files": LANDED_FILES,
    "upload_events": UPLOAD_EVENTS,
    "activities_current": ACTIVITIES,
    "seen_filters": FILTERS,
    "documents": DOCUMENTS,
    "events": EVENTS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the project's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
