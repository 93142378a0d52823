"""The import directory and the command topic as DataFrames, batch or stream.

``read_landing`` and ``stream_landing`` list an import directory with
Spark's binary-file source: ``path, modified_at, length``. No file is opened
for the listing. An import filters or joins it first, and its tasks then open
only the files that are left (see ``lading.sources.archives``).

``read_topic`` and ``stream_topic`` read a Kafka topic with the
``upload_events`` columns ``msg_partition, msg_offset, msg_key, msg_value,
msg_ts``; a stream starts from the earliest offset when its checkpoint
holds no progress. They need Spark's Kafka connector on the classpath.
``stream_command_folder`` is the offline form: JSON lines of the same
columns written to a folder, taken oldest file first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.sources.tables import UPLOAD_EVENTS


def _landed_columns(df: DataFrame) -> DataFrame:
    return df.select("path", F.col("modificationTime").alias("modified_at"),
                     F.col("length").cast("bigint").alias("length"))


def read_landing(spark: SparkSession, import_dir: str, recursive: bool = False) -> DataFrame:
    """Every file under ``import_dir``, by its listing.

    No name pattern is applied: landed files need not end in ``.zip``.
    """
    reader = spark.read.format("binaryFile")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return _landed_columns(reader.load(import_dir))


def stream_landing(spark: SparkSession, import_dir: str, max_files: int = 64) -> DataFrame:
    """Files landing in ``import_dir`` as a stream, oldest first, ``max_files`` per micro-batch."""
    df = (spark.readStream.format("binaryFile")
          .option("maxFilesPerTrigger", max_files)
          .option("latestFirst", "false")
          .load(import_dir))
    return _landed_columns(df)


def _topic_columns(df: DataFrame) -> DataFrame:
    return df.select(F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
                     F.col("key").cast("string").alias("msg_key"),
                     F.col("value").cast("string").alias("msg_value"),
                     F.col("timestamp").alias("msg_ts"))


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All messages of ``topic`` from the earliest to the latest offset."""
    df = (spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic).option("startingOffsets", "earliest")
          .option("endingOffsets", "latest").load())
    return _topic_columns(df)


def stream_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                 max_offsets: int | None = None) -> DataFrame:
    """``topic`` as a stream, from the earliest offset when no progress is stored."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", "earliest")
              .option("failOnDataLoss", "true"))
    if max_offsets is not None:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return _topic_columns(reader.load())


def stream_command_folder(spark: SparkSession, folder: str, max_files: int = 1) -> DataFrame:
    """Messages written as JSON lines under ``folder``, oldest file first."""
    return (spark.readStream.schema(UPLOAD_EVENTS).option("maxFilesPerTrigger", max_files)
            .json(folder))
