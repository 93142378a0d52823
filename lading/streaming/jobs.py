"""Streaming forms of the imports and deduplications, as micro-batch handlers.

What most jobs must remember about keys is in Spark's state store: their method
``keyed`` turns the source stream into one that holds each new key once (see
``lading.streaming.keyed_state``). The feed import, whose keys are 32-bit ids,
keeps them as bitmaps instead. A micro-batch therefore does not read the rows of
earlier ones, however long the stream has run, and state never expires. Only
the trace of duplicates, which tells of earlier rows, reads each id's first one.

The handler itself writes what the job emits into tables partitioned by
``batch_id`` under one job folder, beside the stream's checkpoint:

* ``rows``: the new rows;
* ``rejects``: the quarantine, with a reason per line or message;
* job-specific tables: imported files, saved filter versions, messages.

The source delivers in landing or arrival order, and of one micro-batch the
earliest row of a key wins, so the result equals that of one batch run over
all input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lading.functions import commands as C
from lading.functions import records as R
from lading.operators import bloom
from lading.operators.dedup import first_per_key, text_digest
from lading.operators.id_set import drop_held, id_set
from lading.plans.commands import MESSAGE_KEY, CommandImport, landed_commands
from lading.plans.feed import ORDER, FeedImport, to_activities
from lading.session import stored
from lading.sinks import messages as M
from lading.sinks.tables import batch_rows, earlier_batches, has_batch, keyed_append_batch, write_batch_partition
from lading.streaming.keyed_state import first_ever, settings

RECORD = ["name", "time_of_start"]


def with_held(rows: DataFrame, held: DataFrame | None) -> DataFrame:
    """``rows`` (with ``id``) and the keys ``ACT_ID`` of the stream ``held``, which have ``fed`` false.

    A target's keys so enter the state with the first micro-batch, in which they come first.
    """
    rows = rows.withColumn("fed", F.lit(True))
    if held is None:
        return rows
    return rows.unionByName(held.select(F.col("ACT_ID").alias("id"), F.lit(False).alias("fed")),
                            allowMissingColumns=True)


class FeedStream:
    """Streaming feed import: one row per id over the life of the stream.

    ``held`` is the target's table with ``ACT_ID`` (None for plain dedup). With
    ``keep_origin`` the emitted rows also carry ``file_name`` and ``line_no``
    of their line. The ids seen so far are a set of bitmaps (see
    ``lading.operators.id_set``): partition ``N`` of ``ids`` is the set after
    micro-batch ``N``, so a replayed one starts from the same set. A rejected
    line is set aside once, however often it is read.
    """

    def __init__(self, job_dir: str, held: DataFrame | None = None, keep_origin: bool = False,
                 source_tz: str = "UTC", max_bytes: int = R.MAX_LINE_BYTES):
        self.rows = f"{job_dir}/rows"
        self.rejects = f"{job_dir}/rejects"
        self.ids = f"{job_dir}/ids"
        self.held = held
        self.extra = ["file_name", "line_no"] if keep_origin else []
        self.source_tz = source_tz
        self.max_bytes = max_bytes

    def keyed(self, feed: DataFrame) -> DataFrame:
        """The parsed lines; only a rejected one keeps its text."""
        return FeedImport(feed, None, self.source_tz, self.max_bytes).parsed.select(
            F.col("id").cast("bigint").alias("id"), *ORDER, *RECORD, "error",
            F.when(F.col("error").isNotNull(), F.col("line")).alias("line"))

    def seen_before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The set of ids that the target or an earlier micro-batch holds."""
        empty = spark.createDataFrame([], "bucket bigint, bits binary")
        if batch_id > 0:
            return batch_rows(spark, self.ids, batch_id - 1, empty)
        return empty if self.held is None else stored(id_set(self.held, "ACT_ID"), "held-ids")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bad = F.col("error").isNotNull()
        rejects = batch.where(bad).select("file_name", "line_no", "line", "error").dropDuplicates(["file_name", "line_no"])
        keyed_append_batch(spark, rejects, self.rejects, batch_id, ["file_name", "line_no"])
        valid, seen = batch.where(~bad), self.seen_before(spark, batch_id)
        new = drop_held(first_per_key(valid, ["id"], ORDER, RECORD), "id", seen)
        write_batch_partition(to_activities(new, self.extra), self.rows, batch_id)
        write_batch_partition(id_set(valid, "id", seen), self.ids, batch_id)


class DuplicateTrace:
    """For each duplicate line of the feed, the row that already holds its id.

    ``held`` has the target's activities, which hold their ids before any line.
    Partition ``N`` of ``holders`` has the holder of each id that micro-batch
    ``N`` brought, and ``is_new`` where the micro-batch brought that too; partition -1 has
    the target's. Each micro-batch joins its ids, once each, with the earlier holders.
    Partition ``N`` of ``lines`` is the set of the lines read until then, so a
    line that is read again is not reported again.
    """

    LINE = ["file_name", "line_no"]

    def __init__(self, job_dir: str, held: DataFrame):
        self.rows = f"{job_dir}/rows"
        self.holders = f"{job_dir}/holders"
        self.lines = f"{job_dir}/lines"
        self.held = held

    def keyed(self, feed: DataFrame) -> DataFrame:
        return FeedImport(feed, None).valid.select(F.col("id").cast("bigint").alias("id"), *ORDER, *RECORD)

    def store_target(self, like: DataFrame) -> None:
        """Let the target's activities hold their ids, with no file or line."""
        held = first_per_key(self.held.select(F.col("ACT_ID").alias("id"), F.col("USER_NAME").alias("name"),
                                              F.col("START_TIME").alias("time_of_start")), ["id"], RECORD)
        no_line = [F.lit(None).cast(like.schema[c].dataType).alias(c) for c in self.LINE]
        write_batch_partition(held.select("id", *no_line, *RECORD, F.lit(True).alias("is_new")), self.holders, -1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A stream's session does not adapt plans. The joins here must, as one id may be on very many lines.
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.trace(batch, batch_id)

    def trace(self, batch: DataFrame, batch_id: int) -> None:
        spark, holder = batch.sparkSession, [*self.LINE, *RECORD]
        if batch_id == 0:
            self.store_target(batch)
        read = batch_rows(spark, self.lines, batch_id - 1, spark.createDataFrame([], "file_name string, bucket bigint, bits binary"))
        lines = drop_held(batch, "line_no", read, ["file_name"])
        first = first_per_key(lines, ["id"], ORDER, RECORD).select("id", F.struct(*holder).alias("first"))
        earlier = earlier_batches(spark, self.holders, batch_id)
        if earlier is None:
            found = first.withColumn("earlier", F.lit(None).cast(first.schema["first"].dataType))
        else:
            found = first.join(earlier.where("is_new").select("id", F.struct(*holder).alias("earlier")), "id", "left")
        write_batch_partition(found.select("id", F.coalesce("earlier", "first").alias("holder"), F.col("earlier").isNull().alias("is_new"))
                              .select("id", "holder.*", "is_new"), self.holders, batch_id)
        holders = batch_rows(spark, self.holders, batch_id, found.select("id", "first.*", F.lit(True).alias("is_new"))).select(
            "id", F.col("file_name").alias("held_file"), F.col("line_no").alias("held_line_no"),
            F.col("name").alias("held_name"), F.col("time_of_start").alias("held_start"))
        itself = F.col("held_file").eqNullSafe(F.col("file_name")) & F.col("held_line_no").eqNullSafe(F.col("line_no"))
        traced = lines.join(holders, "id").where(~itself).select(
            *self.LINE, F.col("id").alias("ACT_ID"), "held_file", "held_line_no",
            F.col("name").eqNullSafe(F.col("held_name")).alias("same_name"),
            F.col("time_of_start").eqNullSafe(F.col("held_start")).alias("same_start"))
        write_batch_partition(traced.dropDuplicates(self.LINE), self.rows, batch_id)
        write_batch_partition(id_set(batch, "line_no", read, ["file_name"]), self.lines, batch_id)


class DigestStream:
    """Streaming expression dedup: a document whose exact text was seen is not emitted."""

    def __init__(self, job_dir: str):
        self.rows = f"{job_dir}/rows"

    def keyed(self, docs: DataFrame) -> DataFrame:
        digest = F.coalesce(text_digest(F.col("text")), F.lit("null"))
        return first_ever(docs.select(digest.alias("digest"), "doc_id"), ["digest"], ["doc_id"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, self.rows, batch_id)


class BloomStream:
    """Streaming lossy dedup whose state is a filter saved after every batch.

    Version ``N`` of the filter is the state before batch ``N``; batch ``N``
    reads it, keeps the rows the filter does not report (``first_to_set``)
    and writes version ``N + 1``. A replayed batch reads the same version and
    overwrites the same output, so a restart from the latest saved version
    gives the same rows and filter.
    """

    #: Only the first lines are read again, and these are stored.
    reads_once = True

    def __init__(self, job_dir: str, start: DataFrame, name: str = "id"):
        self.rows = f"{job_dir}/rows"
        self.store = bloom.FilterStore(f"{job_dir}/filters")
        self.start = start
        self.name = name

    def filter_at(self, spark: SparkSession, version: int) -> DataFrame | None:
        """The saved filter before batch ``version``; the start filter before batch 0."""
        if version == 0:
            return self.start
        return self.store.load(spark, self.name, version)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        done = self.store.versions(spark, self.name)
        return self.store.load(spark, self.name, done[-1]) if done else self.start

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # A stream's session does not adapt plans; here that would cut few rows into very many tasks.
        with settings(batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            self.add(batch, batch_id)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self.filter_at(spark, batch_id)
        params = bloom.parameters(before)
        # An id that the filter reports adds nothing to it, so its line is left out before the sort and the bits.
        rows = stored(bloom.drop_reported(FeedImport(batch, None).winners, "id", before, params), "first-lines")
        kept, updated = bloom.first_to_set(rows, "id", ["landed_at", "file_name", "line_no"], before, params=params)
        write_batch_partition(to_activities(kept, ["file_name", "line_no"]), self.rows, batch_id)
        self.store.save_version(spark, updated.withColumn("name", F.lit(self.name)), self.name, batch_id + 1)


class CommandBatches:
    """Message handling shared by the command-topic jobs.

    A message delivered again, with a ``(msg_partition, msg_offset)`` known to
    the state store, is dropped. Each batch's new messages are written to
    ``messages``, read back, and passed to ``handler`` before the batch's
    progress is recorded.
    """

    def __init__(self, job_dir: str, handler=None):
        self.messages = f"{job_dir}/messages"
        self.handler = handler

    def keyed(self, messages: DataFrame) -> DataFrame:
        return messages.dropDuplicates(MESSAGE_KEY)

    def new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        write_batch_partition(batch, self.messages, batch_id)
        return batch_rows(batch.sparkSession, self.messages, batch_id, batch)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.new_messages(batch, batch_id)
        if self.handler is not None:
            self.handler(fresh, batch_id)


class CommandImportStream(CommandBatches):
    """Streaming command-driven import: each announced file is read once.

    ``listing`` says which files have landed, without their bytes, so a batch
    opens only the files that it imports. The first valid line of each id in a
    batch goes to ``found``, from where ``NewActivities`` takes it.
    ``imported`` holds the paths read by each batch, and ``rejects`` bad
    commands, missing files, bad archives and bad lines, each with a reason.
    """

    def __init__(self, job_dir: str, listing: DataFrame, import_dir: str = "/data/import/", source_tz: str = "UTC"):
        super().__init__(job_dir)
        self.found = f"{job_dir}/found"
        self.rejects = f"{job_dir}/rejects"
        self.imported = f"{job_dir}/imported"
        self.listing = listing
        self.import_dir = import_dir
        self.source_tz = source_tz

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = self.new_messages(batch, batch_id)
        run = CommandImport(fresh, self.listing, None, self.import_dir, self.source_tz,
                            done=earlier_batches(spark, self.imported, batch_id))
        archives = run.archives
        archives.prepare()
        text = F.lit(None).cast("string")
        line_no = F.lit(None).cast("bigint")
        bad_commands = run.rejected.select(
            F.lit("command").alias("kind"), F.concat_ws(":", *MESSAGE_KEY).alias("source"),
            line_no.alias("line_no"), F.col("msg_value").alias("text"), "error")
        missing = run.missing.select(
            F.lit("command").alias("kind"), F.concat_ws(":", *MESSAGE_KEY).alias("source"),
            line_no.alias("line_no"), F.col("filename").alias("text"), F.lit(C.MISSING_FILE).alias("error"))
        bad_files = archives.failures.select(
            F.lit("archive").alias("kind"), F.col("path").alias("source"), line_no.alias("line_no"),
            text.alias("text"), "error")
        bad_lines = archives.rejects.select(
            F.lit("line").alias("kind"), F.col("path").alias("source"), "line_no",
            F.col("line").alias("text"), "error")
        write_batch_partition(bad_commands.unionByName(missing).unionByName(bad_files).unionByName(bad_lines),
                              self.rejects, batch_id)
        write_batch_partition(run.announced.select("path"), self.imported, batch_id)
        if not has_batch(spark, self.found, batch_id):
            write_batch_partition(archives.winners.select("id", *RECORD), self.found, batch_id)


class NewActivities:
    """Second half of the command-driven import: new ids among the rows found, each once.

    Its source are the batches of ``found``; a batch that was found earlier
    wins. ``held`` is a stream of the target's ``ACT_ID``.
    """

    def __init__(self, job_dir: str, held: DataFrame | None = None):
        self.rows = f"{job_dir}/rows"
        self.held = held

    def keyed(self, found: DataFrame) -> DataFrame:
        return first_ever(with_held(found, self.held), ["id"], ["fed", "batch_id"], RECORD).where("fed")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(to_activities(batch), self.rows, batch_id)


class ManifestStream:
    """Publishes one keyed load command per newly landed file.

    The stamped commands (fresh random keys) are written to ``stamped``
    first and published from there, so the returned rows and the messages
    carry the same keys. A replayed batch finds its stamped commands and
    publishes them again with the keys they had, so a reader can drop repeats.
    """

    def __init__(self, job_dir: str, topic: str | None = None, bootstrap_servers: str | None = None):
        self.stamped = f"{job_dir}/stamped"
        self.outbox = f"{job_dir}/messages"
        self.topic = topic
        self.bootstrap_servers = bootstrap_servers

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commands = landed_commands(batch)
        if not has_batch(spark, self.stamped, batch_id):
            write_batch_partition(commands, self.stamped, batch_id)
        stamped = batch_rows(spark, self.stamped, batch_id, commands)
        if self.topic is not None:
            M.publish(stamped, topic=self.topic, bootstrap_servers=self.bootstrap_servers)
        else:
            write_batch_partition(stamped.select("msg_key", "msg_value"), self.outbox, batch_id)
