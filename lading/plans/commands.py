"""The command topic: decode, validate, resolve and import announced files.

Messages arrive as ``upload_events`` rows; a message delivered twice has the
same ``(msg_partition, msg_offset)`` and counts once. A valid command names
a file relative to the import directory; it resolves only when the joined
path is a landed file exactly, and a name containing ``/`` never resolves,
so no command reaches outside the directory. Each resolved file is imported
once, ranked by its earliest valid message in arrival order
``(msg_ts, msg_partition, msg_offset)``.

Every step is a DataFrame transform. The listing side of the resolve join
reads only the ``path`` column, never file contents. Over a directory
listing only announced files are opened.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import commands as C
from lading.plans.archives import ArchiveImport
from lading.plans.runs import run_import
from lading.session import fresh_dir, stored
from lading.sinks import messages as M
from lading.sinks.runs import RunTables
from lading.sources.tables import read_table

MESSAGE_KEY = ["msg_partition", "msg_offset"]
IMPORT_DIR = "/data/import/"
FOUND = "found"
ARRIVAL = ["arrival_us", "arrival_partition", "arrival_offset"]


def unique_messages(events: DataFrame) -> DataFrame:
    """One row per ``(msg_partition, msg_offset)``; redeliveries are copies."""
    return events.dropDuplicates(MESSAGE_KEY)


def validated(messages: DataFrame) -> DataFrame:
    """Messages with ``timestamp``, ``filename``, ``decoded`` and ``error``."""
    parts = C.command_fields(F.col("msg_value"))
    return messages.select(*messages.columns, *[c.alias(n) for n, c in parts.items()])


def resolve(names: DataFrame, landed: DataFrame, import_dir: str = IMPORT_DIR) -> DataFrame:
    """``filename, path, status`` for each distinct ``filename`` of ``names``.

    Only the ``path`` column of the listing is read.
    """
    paths = landed.select("path").distinct()
    distinct = names.select("filename").distinct()
    candidate = F.when(~F.col("filename").contains("/"), F.concat(F.lit(import_dir), F.col("filename")))
    keyed = distinct.select("filename", candidate.alias("_candidate"))
    joined = keyed.join(paths, keyed["_candidate"] == paths["path"], "left")
    return joined.select("filename", "path",
                         F.when(F.col("path").isNotNull(), F.lit(FOUND))
                         .otherwise(F.lit(C.MISSING_FILE)).alias("status"))


class CommandImport:
    """One batch run of the command-driven import.

    ``landed`` is a directory listing (``path``), or a table that also holds
    the bytes of each file in ``content``.
    """

    def __init__(self, events: DataFrame, landed: DataFrame, seen: DataFrame | None,
                 import_dir: str = IMPORT_DIR, source_tz: str = "UTC", done: DataFrame | None = None):
        """``done`` lists ``path`` of files imported before; they are not opened again."""
        self.done = done
        self.events = events
        self.landed = landed
        self.seen = seen
        self.import_dir = import_dir
        self.source_tz = source_tz

    @cached_property
    def checked(self) -> DataFrame:
        return validated(unique_messages(self.events))

    @cached_property
    def valid(self) -> DataFrame:
        return self.checked.where(F.col("error").isNull())

    @cached_property
    def rejected(self) -> DataFrame:
        """Rejected messages with their reason."""
        return self.checked.where(F.col("error").isNotNull()).select(
            *MESSAGE_KEY, "msg_key", "msg_value", "msg_ts", "error")

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve(self.valid, self.landed, self.import_dir)

    @cached_property
    def missing(self) -> DataFrame:
        """Valid commands whose file never landed."""
        gone = self.resolved.where(F.col("status") == C.MISSING_FILE).select("filename")
        return self.valid.join(gone, "filename", "left_semi").select(*MESSAGE_KEY, "filename", "msg_ts")

    @cached_property
    def announced(self) -> DataFrame:
        """One row per resolved path with its earliest valid message's arrival order."""
        first = F.min(F.struct(F.unix_micros("msg_ts").alias("arrival_us"),
                               F.col("msg_partition").alias("arrival_partition"),
                               F.col("msg_offset").alias("arrival_offset")))
        per_name = self.valid.groupBy("filename").agg(first.alias("_a"))
        found = self.resolved.where(F.col("status") == FOUND).select("filename", "path")
        announced = (per_name.join(found, "filename")
                     .groupBy("path").agg(F.min("_a").alias("_a"))
                     .select("path", *[F.col(f"_a.{c}").alias(c) for c in ARRIVAL]))
        if self.done is not None:
            announced = announced.join(self.done.select("path"), "path", "left_anti")
        return announced

    @cached_property
    def archives(self) -> ArchiveImport:
        # Written once, the list has a known size: Spark broadcasts it when it is small, so that
        # a table's archive bytes stay where they are read.
        files = self.landed.join(stored(self.announced, "announced-files"), "path")
        return ArchiveImport(files, self.seen, self.source_tz, order=[*ARRIVAL, "line_no"])

    @property
    def activities(self) -> DataFrame:
        return self.archives.activities

    @property
    def loaded(self) -> DataFrame:
        return self.archives.loaded

    @loaded.setter
    def loaded(self, rows: DataFrame) -> None:
        self.archives.loaded = rows

    @property
    def quarantine(self) -> DataFrame:
        return self.archives.quarantine

    def prepare(self, folder: str | None = None) -> None:
        """Frame the announced archives once."""
        self.archives.prepare(folder)

    #: The report that tells of each file, and its columns for the log.
    logged = "log", ["filename", "outcome", "rows_loaded", "elapsed_seconds"]

    @cached_property
    def log(self) -> DataFrame:
        """Outcome, rows loaded, start and duration of each announced name's import."""
        files = self.archives.reports["report"].select("path", F.col("status").alias("outcome"), "loaded",
                                                       "started_at", "elapsed_s")
        return self.resolved.join(files, "path", "left").select(
            "filename", F.coalesce("outcome", F.lit(C.MISSING_FILE)).alias("outcome"),
            F.coalesce("loaded", F.lit(0).cast("bigint")).alias("rows_loaded"),
            F.coalesce("started_at", F.current_timestamp()).alias("started_at"),
            F.coalesce("elapsed_s", F.lit(0.0)).alias("elapsed_seconds"))

    @cached_property
    def reports(self) -> dict[str, DataFrame]:
        return self.archives.reports | {"rejected_messages": self.rejected, "missing_files": self.missing,
                                        "log": self.log}

    @cached_property
    def command_rejects(self) -> DataFrame:
        """Per reason: messages and their first and last broker times."""
        bad = self.rejected.select("error", "msg_ts")
        gone = self.missing.select(F.lit(C.MISSING_FILE).alias("error"), "msg_ts")
        return (bad.unionByName(gone).groupBy("error")
                .agg(F.count(F.lit(1)).alias("messages"), F.min("msg_ts").alias("first_msg_ts"),
                     F.max("msg_ts").alias("last_msg_ts")))


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_events")


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _run(spark: SparkSession, data_dir: str) -> CommandImport:
    return CommandImport(_events(spark, data_dir), _landed(spark, data_dir),
                         read_table(spark, data_dir, "activities_current"))


# ---------------------------------------------------------------- queries

def command_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message decoded with strict types, before the positive-time check."""
    return validated(unique_messages(_events(spark, data_dir))).select(
        *MESSAGE_KEY, "timestamp", "filename", "decoded")


def validate_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's command, or the reason it is rejected."""
    checked = validated(unique_messages(_events(spark, data_dir)))
    ok = F.col("error").isNull()
    rejected = checked.where(~ok).select(*MESSAGE_KEY, "msg_key", "msg_value", "msg_ts", "error")
    stored(rejected, "rejected-messages")
    return checked.select(*MESSAGE_KEY, F.when(ok, F.col("timestamp")).alias("timestamp"),
                          F.when(ok, F.col("filename")).alias("filename"), "error")


def command_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid command as canonical JSON text."""
    valid = _run(spark, data_dir).valid
    return valid.select(*MESSAGE_KEY, C.encode(F.col("timestamp"), F.col("filename")).alias("command_json"))


def resolve_files(spark: SparkSession, data_dir: str, import_dir: str = IMPORT_DIR) -> DataFrame:
    """Each announced file name resolved against the import directory listing."""
    run = _run(spark, data_dir)
    return resolve(run.valid, run.landed, import_dir)


def missing_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid commands naming files that never landed."""
    return _run(spark, data_dir).missing


def repeated_announcements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files named by two or more distinct valid commands."""
    valid = _run(spark, data_dir).valid
    return (valid.groupBy("filename")
            .agg(F.count(F.lit(1)).alias("announcements"), F.min("msg_ts").alias("first_msg_ts"),
                 F.max("msg_ts").alias("last_msg_ts"))
            .where(F.col("announcements") >= 2))


def command_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected commands and missing files per reason."""
    return _run(spark, data_dir).command_rejects


def stamp_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each landed file's name with a fresh message key and the current epoch ms."""
    return _landed(spark, data_dir).select(C.base_name(F.col("path")).alias("filename"),
                                           C.message_key().alias("msg_key"),
                                           C.now_millis().alias("stamped_at"))


def landed_commands(landed: DataFrame) -> DataFrame:
    """One keyed load command per landed file: filename, msg_key, msg_value, length."""
    name = C.base_name(F.col("path"))
    return landed.select(name.alias("filename"), C.message_key().alias("msg_key"),
                         C.encode(F.unix_millis("modified_at"), name).alias("msg_value"), "length")


def announce(spark: SparkSession, landed: DataFrame, out_dir: str | None = None,
             topic: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish a load command for each file of ``landed`` and return them as published.

    Random keys are drawn once: the stamped commands are written to
    ``out_dir/stamped`` first, then the messages are published from that
    table, so the returned rows and the topic carry the same keys.
    """
    out_dir = out_dir or fresh_dir(spark, "publish")
    landed_commands(landed).write.parquet(f"{out_dir}/stamped")
    stamped = spark.read.parquet(f"{out_dir}/stamped")
    M.publish(stamped, folder=None if topic else f"{out_dir}/messages", topic=topic,
              bootstrap_servers=bootstrap_servers)
    return stamped


def publish_landed_files(spark: SparkSession, data_dir: str, **where) -> DataFrame:
    """Announce every landed file; ``where`` says where to, as in ``announce``."""
    return announce(spark, _landed(spark, data_dir), **where)


def missed_files(events: DataFrame, landed: DataFrame, import_dir: str = IMPORT_DIR) -> DataFrame:
    """``path, modified_at, length`` of landed files that no valid command names.

    A path that a command cannot name (outside ``import_dir`` or below a
    folder in it) is left out. Redelivered messages name the same file, so
    only distinct names are compared, and no file content is read.
    """
    named = validated(events.select("msg_value")).where(F.col("error").isNull())
    paths = named.select(F.concat(F.lit(import_dir), "filename").alias("path")).distinct()
    name = F.substring("path", len(import_dir) + 1, 1 << 30)
    files = landed.where(F.col("path").startswith(import_dir) & (name != "") & ~name.contains("/"))
    latest = files.groupBy("path").agg(F.max(F.struct("modified_at", "length")).alias("f"))
    return latest.select("path", "f.*").join(paths, "path", "left_anti")


def reannounce_missed_files(spark: SparkSession, data_dir: str, **where) -> DataFrame:
    """Announce the landed files that no valid command names, so that they get imported after all."""
    missed = missed_files(_events(spark, data_dir), _landed(spark, data_dir))
    return announce(spark, missed, **where).drop("length")


def command_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    topic: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """Republish each distinct valid command, keyed as it came, in canonical JSON.

    Offline the messages go to a fresh command folder, which is read back.
    """
    valid = _run(spark, data_dir).valid
    out = valid.select("msg_key", C.encode(F.col("timestamp"), F.col("filename")).alias("msg_value"))
    if topic is not None:
        M.publish(out, topic=topic, bootstrap_servers=bootstrap_servers)
        return out
    folder = f"{out_dir or fresh_dir(spark, 'commands')}/messages"
    M.publish(out, folder=folder)
    return M.read_folder(spark, folder)


def import_announced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """New activity rows from the announced files, appended to a fresh table.

    Rejected messages and commands whose file never landed are written beside it.
    """
    return run_import(spark, _run(spark, data_dir), fresh_dir(spark, "command-import"))


def import_log(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Outcome and duration of every announced file's import, over all runs into ``folder`` (a new one by default).

    The time of a file is taken in the task that reads it: from opening the
    archive until its last line was handed on for parsing.
    """
    folder = folder or fresh_dir(spark, "command-import")
    run_import(spark, _run(spark, data_dir), folder)
    return RunTables(spark, folder).read("log")
