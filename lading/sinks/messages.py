"""Writers of keyed messages ``(msg_key, msg_value)``: a Kafka topic or a folder.

The folder form writes JSON lines with the two fields, which a stream or
batch reader takes back with ``read_folder``; the topic form needs Spark's
Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])


def publish(messages: DataFrame, folder: str | None = None, topic: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Append ``messages`` (``msg_key``, ``msg_value``) to ``topic`` or to ``folder``."""
    rows = messages.select("msg_key", "msg_value")
    if topic is not None:
        if bootstrap_servers is None:
            raise ValueError("a topic needs bootstrap_servers")
        (rows.withColumnRenamed("msg_key", "key").withColumnRenamed("msg_value", "value")
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("give a folder or a topic")
    rows.write.mode("append").json(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The messages written to a command folder."""
    return spark.read.schema(MESSAGE_SCHEMA).json(folder)
