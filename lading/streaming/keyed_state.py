"""The first row of each key over the life of a stream, kept in Spark's state store.

``first_ever`` is a streaming aggregation, so the keys seen so far live in the
state store and a micro-batch looks up only its own keys. It is combined
before the shuffle: a key on a third of all rows sends one row from each task.

A key's state is its first row with the time of the micro-batch that brought
it. An aggregation in update mode returns every key that the micro-batch
touched, and those whose first row came earlier are then left out. Spark keeps
a micro-batch's time with its progress, so a repeated one returns the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: State lives on disk beside the executors, and only its changes are copied to the checkpoint.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def use_state_store(spark: SparkSession) -> None:
    """Keep the state of streams started from now on in RocksDB."""
    for name, value in STATE_STORE.items():
        spark.conf.set(name, value)


def state_partitions(spark: SparkSession) -> int:
    """Partitions of a new stream's state: one for each core, or the session's shuffle partitions if these are fewer.

    Every micro-batch opens and commits each partition's stores, however few rows it has for them, so that
    time must not grow with the shuffle partitions that a large table calls for. A stream keeps the number of its first start.
    """
    return min(int(spark.conf.get(PARTITIONS)), spark.sparkContext.defaultParallelism)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """The session with ``values`` set, and afterwards with what it had."""
    before = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def held_rows(stream: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """The first row ever of each key that a micro-batch brings: ``keys``, ``order``, ``keep`` and ``is_new``.

    ``is_new`` tells whether this micro-batch brought that row. A row of an earlier
    micro-batch comes first whatever its ``order``, which ranks the rows of one
    micro-batch. To be run in update mode.
    """
    now = F.current_timestamp()
    first = stream.withColumn("arrived", now).groupBy(*keys).agg(
        F.min(F.struct("arrived", *order, *keep)).alias("first"))
    return first.select(*keys, *[F.col("first")[c].alias(c) for c in (*order, *keep)],
                        (F.col("first.arrived") == now).alias("is_new"))


def first_ever(stream: DataFrame, keys: Sequence[str], order: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Each key's first row (see ``held_rows``), only in the micro-batch that brings it."""
    return held_rows(stream, keys, order, keep).where("is_new").drop("is_new")
