"""Writers that keep a target table unique on its key.

``keyed_append`` is the batch form: rows whose key the target already holds
are dropped by an anti-join on the target's key column, and the rest is
appended; the table is created on first write. ``keyed_append_batch`` is the
replay-safe form for micro-batches: each batch owns the partition
``batch_id=N``, which a replay overwrites, and the anti-join only looks at
earlier batches, so a replayed batch never sees (and drops) its own rows.

``jdbc_keyed_append`` inserts into a database table that carries its own
primary key, in batches, failing the job when the database rejects a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lading.operators.id_set import drop_held
from lading.session import list_dirs, path_exists


def _new_rows(rows: DataFrame, existing: DataFrame | None, key: str) -> DataFrame:
    if existing is None:
        return rows
    return rows.join(existing.select(key), key, "left_anti")


def keyed_append(spark: SparkSession, rows: DataFrame, target: str, key: str = "ACT_ID",
                 held: DataFrame | None = None) -> int:
    """Append to the Parquet table ``target`` the rows whose ``key`` it lacks.

    ``rows`` must already be unique on ``key``. Returns the number of rows
    appended, measured while writing (no second pass). A caller that appends
    often can keep the target's integer keys as a set (see
    ``lading.operators.id_set``) and pass it as ``held``, so that the target is not read.
    """
    if held is not None:
        new = drop_held(rows, key, held)
    else:
        new = _new_rows(rows, spark.read.parquet(target) if path_exists(spark, target) else None, key)
    obs = Observation("keyed_append")
    new.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(target)
    return int(obs.get["rows"])


def keyed_replace(spark: SparkSession, target: str, gone: DataFrame, rows: DataFrame, new_target: str,
                  key: str = "ACT_ID") -> None:
    """Write ``target`` to ``new_target`` with the keys of ``gone`` removed and ``rows`` added.

    ``target`` stays as it is, so readers move to the new table only when it
    is complete.
    """
    kept = spark.read.parquet(target).join(gone.select(key), key, "left_anti")
    kept.unionByName(rows).write.parquet(new_target)


def keyed_append_batch(spark: SparkSession, rows: DataFrame, target: str, batch_id: int,
                       key: str | list[str] = "ACT_ID") -> int:
    """Write micro-batch ``batch_id`` of unique ``rows`` into ``target`` idempotently.

    Keys present in any earlier batch are dropped; the batch's own partition
    is replaced, so replaying a batch gives the same table.
    """
    keys = [key] if isinstance(key, str) else list(key)
    new = rows
    for earlier in earlier_keys(spark, target, batch_id, rows.select(*keys).schema):
        new = new.join(earlier, keys, "left_anti")
    obs = Observation(f"keyed_append_{batch_id}")
    counted = new.observe(obs, F.count(F.lit(1)).alias("rows"))
    write_batch_partition(counted, target, batch_id)
    return int(obs.get["rows"])


# Batches whose keys are gathered into one part of the key table.
KEY_BLOCK = 32


def earlier_keys(spark: SparkSession, target: str, batch_id: int, schema: T.StructType) -> list[DataFrame]:
    """Key columns of all batches before ``batch_id``, as up to two tables to join with.

    The first batch after each ``KEY_BLOCK`` batches copies their keys to the
    table ``{target}_keys``, in files of a good size. A batch therefore reads
    few files however long the stream has run. Like a batch, a block owns its
    partition, which a replay writes again.
    """
    table, block = f"{target}_keys", batch_id // KEY_BLOCK
    rows = earlier_batches(spark, target, batch_id, schema)
    if rows is not None and block and batch_id % KEY_BLOCK == 0:
        last = rows.where(F.col("batch_id") >= batch_id - KEY_BLOCK).drop("batch_id")
        (last.withColumn("block", F.lit(block - 1).cast("bigint")).hint("rebalance")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("block").parquet(table))
    found = []
    if any(d.startswith("block=") for d in list_dirs(spark, table)):
        keys = spark.read.schema(T.StructType([*schema, T.StructField("block", T.LongType())])).parquet(table)
        found.append(keys.where(F.col("block") < block).drop("block"))
    if rows is not None and batch_id % KEY_BLOCK:
        found.append(rows.where(F.col("batch_id") >= block * KEY_BLOCK).drop("batch_id"))
    return found


def write_batch_partition(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Replace partition ``batch_id=N`` of the Parquet table at ``folder`` with ``rows``.

    Only that partition is touched, so a replayed micro-batch overwrites its
    own earlier attempt and nothing else.
    """
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(folder))


def read_batches(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a batch-partitioned target, without the batch column."""
    return spark.read.parquet(target).drop("batch_id")


def _batch_ids(spark: SparkSession, folder: str) -> list[int]:
    return [int(d.split("=", 1)[1]) for d in list_dirs(spark, folder) if d.startswith("batch_id=")]


def earlier_batches(spark: SparkSession, folder: str, batch_id: int,
                    schema: T.StructType | None = None) -> DataFrame | None:
    """Rows written by batches before ``batch_id``, or None when there are none.

    ``schema`` names the columns to read, all by default.

    A batch that wrote no rows leaves no partition, so only the partition
    folders are listed before the table is read.
    """
    if not any(b < batch_id for b in _batch_ids(spark, folder)):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType([*schema, T.StructField("batch_id", T.LongType())]))
    return reader.parquet(folder).where(F.col("batch_id") < batch_id)


def has_batch(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether batch ``batch_id`` has written rows to ``folder``."""
    return batch_id in _batch_ids(spark, folder)


def batch_rows(spark: SparkSession, folder: str, batch_id: int, like: DataFrame) -> DataFrame:
    """Rows written by batch ``batch_id``, or no rows with the columns of ``like``."""
    if not has_batch(spark, folder, batch_id):
        return like.where(F.lit(False))
    return spark.read.parquet(folder).where(F.col("batch_id") == batch_id).drop("batch_id")


# Table definition of the relational activity target, keyed on ACT_ID.
ACTIVITIES_DDL = ("CREATE TABLE {table} (ACT_ID INTEGER NOT NULL PRIMARY KEY, "
                  "USER_NAME VARCHAR(4000), START_TIME VARCHAR(64))")


def _jdbc_execute_ddl(spark: SparkSession, url: str, sql: str) -> bool:
    """Run one DDL statement through the JDBC driver on the Spark driver.

    Returns False when the table already exists (the statement fails with
    SQL state X0Y32 on Derby, 42S01/42P07 elsewhere).
    """
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        stmt = conn.createStatement()
        try:
            stmt.execute(sql)
            return True
        except Exception as e:
            if any(s in str(e) for s in ("X0Y32", "42S01", "42P07", "already exists")):
                return False
            raise
        finally:
            stmt.close()
    finally:
        conn.close()


def create_activities_table(spark: SparkSession, url: str, table: str = "ACTIVITIES") -> bool:
    """Create the activity table with its primary key unless it exists; True when created."""
    return _jdbc_execute_ddl(spark, url, ACTIVITIES_DDL.format(table=table))


def read_database_keys(spark: SparkSession, url: str, table: str = "ACTIVITIES",
                       partitions: int = 16) -> DataFrame:
    """``ACT_ID`` of the database table, read in ``partitions`` key ranges.

    The key range comes from one ``MIN``/``MAX`` query run by the database,
    so no single task reads the whole key column of a large table.
    """
    bounds = (spark.read.format("jdbc").option("url", url)
              .option("query", f"SELECT MIN(ACT_ID) AS LO, MAX(ACT_ID) AS HI FROM {table}")
              .load().first())
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table).select(F.col("ACT_ID").cast("bigint").alias("ACT_ID"))
    keys = spark.read.jdbc(url, table, column="ACT_ID", lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions))
    return keys.select(F.col("ACT_ID").cast("bigint").alias("ACT_ID"))


def jdbc_keyed_append(spark: SparkSession, rows: DataFrame, url: str, table: str = "ACTIVITIES",
                      batch_size: int = 100, parallel: int = 2) -> int:
    """Insert the rows whose ``ACT_ID`` the database table lacks.

    The table is created with its primary key on first use. Inserts go in
    JDBC batches of ``batch_size`` over ``parallel`` connections, each
    connection's rows in one transaction; a rejected batch raises and fails
    the job (the primary key also refuses a row inserted concurrently).
    Returns the number of rows inserted.
    """
    create_activities_table(spark, url, table)
    existing = read_database_keys(spark, url, table)
    new = rows.join(existing, "ACT_ID", "left_anti").select(
        F.col("ACT_ID").cast("int").alias("ACT_ID"), "USER_NAME", "START_TIME")
    obs = Observation("jdbc_keyed_append")
    (new.observe(obs, F.count(F.lit(1)).alias("rows"))
     .write.mode("append")
     .option("batchsize", batch_size)
     .option("numPartitions", parallel)
     .option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, table))
    return int(obs.get["rows"])
