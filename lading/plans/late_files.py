"""Command-driven import in which each command waits for its file.

Commands and landings are two streams, each in time order, that are joined by
path. Spark's state store keeps the commands that still wait and the files that
nobody has announced yet, also across restarts. A command and a file meet if
the file lands before the command's wait is over, or was there first.

``import_when_landed`` reads both streams to the end of what has arrived. It
then imports the files that have met a command, each once, ranked by the time
at which both were there. That order does not depend on which stream was read
faster or how it was cut into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import commands as C
from lading.plans.archives import ArchiveImport
from lading.plans.commands import IMPORT_DIR, MESSAGE_KEY, validated
from lading.plans.runs import run_import
from lading.session import path_exists, stored
from lading.sinks.runs import RunTables
from lading.sinks.tables import read_batches, write_batch_partition
from lading.streaming.micro_batches import run_available

# A name that very many commands carry is spread over this many tasks.
SPREAD = 8
# How far a stream's rows may be out of order.
DISORDER = "10 minutes"
MESSAGE = [*MESSAGE_KEY, "msg_key", "msg_value", "msg_ts"]


def await_files(messages: DataFrame, landings: DataFrame, import_dir: str = IMPORT_DIR, wait: str = "24 hours",
                disorder: str = DISORDER) -> DataFrame:
    """The outcome of each message once it is settled, with ``error``, ``path`` and ``ready_at``.

    ``messages`` is a stream of command messages and ``landings`` one of files
    (``path, landed_at``). A bad command is settled at once, with its reason; a
    good one when its file is there (``path``), or with the error ``missing_file``
    when it has waited for longer than ``wait`` of the slower stream's time. Rows may
    come out of order by less than ``disorder``, which puts that error off as long.
    """
    # Every message moves the stream's time on, so the watermark stands before any filter.
    checked = validated(messages.withWatermark("msg_ts", disorder).dropDuplicates(MESSAGE_KEY))
    rejected = checked.where(F.col("error").isNotNull()).select(
        *MESSAGE, "error", F.lit(None).cast("string").alias("path"), F.lit(None).cast("timestamp").alias("ready_at"))
    # A name with a folder in it never names a landed file.
    wanted = F.when(~F.col("filename").contains("/"), F.concat(F.lit(import_dir), "filename"))
    commands = checked.where(F.col("error").isNull()).select(
        *MESSAGE, wanted.alias("wanted"), F.pmod(F.xxhash64(*MESSAGE_KEY), F.lit(SPREAD)).cast("int").alias("part"))
    files = landings.select("path", "landed_at").withWatermark("landed_at", disorder).withColumn(
        "file_part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    met = commands.join(files, (F.col("wanted") == F.col("path")) & (F.col("part") == F.col("file_part"))
                        & (F.col("landed_at") <= F.col("msg_ts") + F.expr(f"INTERVAL {wait}")), "left_outer")
    settled = met.select(*MESSAGE, F.when(F.col("path").isNull(), F.lit(C.MISSING_FILE)).alias("error"), "path",
                         F.greatest("landed_at", "msg_ts").alias("ready_at"))
    return settled.unionByName(rejected)


def import_when_landed(spark: SparkSession, messages: DataFrame, landings: DataFrame, files: DataFrame,
                       seen: DataFrame | None, folder: str, import_dir: str = IMPORT_DIR, wait: str = "24 hours",
                       stop_after_batch: int | None = None) -> DataFrame | None:
    """Import the announced files that have landed in time into ``folder``; returns the appended rows.

    ``files`` lists the landed files, as for ``ArchiveImport``. ``folder`` keeps the streams'
    progress and what is still waiting, so a later call goes on from there. Its table
    ``messages`` holds every settled message. With ``stop_after_batch`` the
    run ends there, as by a crash, and returns None.
    """
    settled = f"{folder}/messages"
    if not run_available(await_files(messages, landings, import_dir, wait),
                         lambda batch, batch_id: write_batch_partition(batch, settled, batch_id),
                         f"{folder}/checkpoint", stop_after_batch, "append"):
        return None
    ready = spark.createDataFrame([], "path string, ready_us bigint")
    if path_exists(spark, settled):
        ready = (read_batches(spark, settled).where(F.col("path").isNotNull())
                 .groupBy("path").agg(F.min(F.unix_micros("ready_at")).alias("ready_us")))
    done = RunTables(spark, folder).read("report")
    if done is not None:
        ready = ready.join(done.select("path"), "path", "left_anti")
    # Written once, the list has a known size: Spark broadcasts it when it is small.
    announced = files.join(stored(ready, "landed-announced-files"), "path")
    return run_import(spark, ArchiveImport(announced, seen, order=["ready_us", "path", "line_no"]), folder)
