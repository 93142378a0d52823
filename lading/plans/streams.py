"""Streaming jobs over the project's tables, each run to the end of its input.

A live deployment points these handlers at the import directory
(``lading.sources.landing.stream_landing``), the command topic
(``stream_topic``) or a feed landing folder. Here each job replays its
table as a stream of ordered files (``lading.sources.replay``), so the same
micro-batch code runs over the whole table, and returns what the job wrote.

Every job keeps its keys in the stream's state store or in a table of its own, and writes tables
partitioned by ``batch_id`` under one job folder beside the stream's
checkpoint, so a stopped job resumes from its recorded progress (``stop_after_batch`` stops one right after a batch
was written and before its progress was recorded, as a crash there would).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lading.operators import bloom
from lading.plans.commands import MESSAGE_KEY, validated
from lading.plans.feed import ORDER as FEED_ORDER
from lading.session import fresh_dir, path_exists
from lading.sinks.tables import earlier_batches, write_batch_partition
from lading.sources import tables as S
from lading.sources.archives import unpack_files
from lading.sources.replay import file_stream, write_replay
from lading.streaming import jobs
from lading.streaming.micro_batches import Handler, run_available

# Micro-batches a replayed table is cut into.
DEFAULT_CHUNKS = 8

# Arrival order of command messages.
MESSAGE_ORDER = ["msg_ts", *MESSAGE_KEY]

# A batch id above every real one, to read all written batches.
_ALL_BATCHES = 1 << 62

ACTIVITY_COLUMNS = ["ACT_ID", "USER_NAME", "START_TIME"]
ORIGIN_COLUMNS = [*ACTIVITY_COLUMNS, "file_name", "line_no"]


# Rows that the command-driven import found, by batch, and the files of them read in one micro-batch.
FOUND = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                      T.StructField("time_of_start", T.StringType()), T.StructField("batch_id", T.LongType())])
FOUND_FILES = 64


@dataclass
class StreamJob:
    """A file-fed micro-batch job: source folder, handler and checkpoint."""

    source: str
    schema: T.StructType
    handler: Handler
    checkpoint: str
    max_files: int = 1

    def run(self, spark: SparkSession, stop_after_batch: int | None = None) -> bool:
        """Run until the input is consumed (True) or stopped on request (False)."""
        stream = file_stream(spark, self.source, self.schema, self.max_files)
        if hasattr(self.handler, "keyed"):
            stream = self.handler.keyed(stream)
        return run_available(stream, self.handler, self.checkpoint, stop_after_batch)

    def run_with_restart(self, spark: SparkSession, stop_after_batch: int | None) -> None:
        """Run, stopping after ``stop_after_batch`` if given, then resume to the end."""
        if not self.run(spark, stop_after_batch):
            self.run(spark)


def replay_table(df: DataFrame, folder: str, order: Sequence[str], chunk_by: Sequence[str] | None = None,
                 chunks: int = DEFAULT_CHUNKS) -> tuple[str, int]:
    """Write ``df`` under ``folder`` as files in ``order``, to be read in ``chunks`` micro-batches.

    There are about as many files as tasks that read ``df``, so files keep
    their size as the table grows. Returns ``folder`` and the files of one
    micro-batch.
    """
    per_batch = -(-df.rdd.getNumPartitions() // chunks)
    write_replay(df, folder, order, chunk_by, chunks * per_batch)
    return folder, per_batch


def _emitted(spark: SparkSession, folder: str, schema: T.StructType, cols: Sequence[str]) -> DataFrame:
    """Everything the job's batches wrote to ``folder``, or no rows of ``schema``."""
    written = earlier_batches(spark, folder, _ALL_BATCHES)
    if written is None:
        return spark.createDataFrame([], schema).select(*cols)
    return written.select(*cols)


_ACTIVITY_SCHEMA = T.StructType([
    T.StructField("ACT_ID", T.LongType()), T.StructField("USER_NAME", T.StringType()),
    T.StructField("START_TIME", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType())])


def _held(spark: SparkSession, data_dir: str, job_dir: str) -> DataFrame:
    """The ids of the current activities as a stream that delivers them all at once."""
    held = S.read_table(spark, data_dir, "activities_current").select("ACT_ID")
    held.write.mode("overwrite").parquet(f"{job_dir}/held")
    return spark.readStream.schema(held.schema).parquet(f"{job_dir}/held")


def _feed_job(spark: SparkSession, data_dir: str, name: str, handler_for: Callable[[str], Handler],
              chunk_by: Sequence[str], chunks: int, job_dir: str | None) -> tuple[StreamJob, Handler]:
    job = job_dir or fresh_dir(spark, name)
    source, per_batch = replay_table(S.read_table(spark, data_dir, "feed_lines"), f"{job}/source", FEED_ORDER,
                                     chunk_by, chunks)
    handler = handler_for(job)
    return StreamJob(source, S.FEED_LINES, handler, f"{job}/checkpoint", per_batch), handler


def _command_job(spark: SparkSession, data_dir: str, name: str, handler_for: Callable[[str], Handler],
                 chunks: int, job_dir: str | None) -> tuple[StreamJob, Handler]:
    job = job_dir or fresh_dir(spark, name)
    source, per_batch = replay_table(S.read_table(spark, data_dir, "upload_events"), f"{job}/source",
                                     MESSAGE_ORDER, None, chunks)
    handler = handler_for(job)
    return StreamJob(source, S.UPLOAD_EVENTS, handler, f"{job}/checkpoint", per_batch), handler


# ---------------------------------------------------------------- queries

def stream_dedup(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                 stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Each valid feed id emitted once over the life of the stream, earliest line first.

    Micro-batches may split a file; the ids seen so far are kept as bitmaps beside the rows.
    """
    job, handler = _feed_job(spark, data_dir, "stream-dedup",
                             lambda d: jobs.FeedStream(d, keep_origin=True),
                             FEED_ORDER, chunks, job_dir)
    job.run_with_restart(spark, stop_after_batch)
    return _emitted(spark, handler.rows, _ACTIVITY_SCHEMA, ORIGIN_COLUMNS)


def stream_import_feed_lines(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                             stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """The feed import as a stream of whole files: new ids appended once each.

    Bad lines go to the job's ``rejects`` table with their reason.
    """
    job, handler = _feed_job(spark, data_dir, "stream-feed-import",
                             lambda d: jobs.FeedStream(d, S.read_table(spark, data_dir, "activities_current")),
                             ["landed_at", "file_name"], chunks, job_dir)
    job.run_with_restart(spark, stop_after_batch)
    return _emitted(spark, handler.rows, _ACTIVITY_SCHEMA, ACTIVITY_COLUMNS)


_TRACE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("ACT_ID", T.LongType()), T.StructField("held_file", T.StringType()),
    T.StructField("held_line_no", T.LongType()), T.StructField("same_name", T.BooleanType()),
    T.StructField("same_start", T.BooleanType())])


def stream_trace_duplicates(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                            stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Each duplicate feed line as it arrives, with the row that holds its id.

    ``same_name`` and ``same_start`` tell whether dropping the line loses anything.
    The held file and line are null where a current activity holds the id.
    """
    job, handler = _feed_job(spark, data_dir, "duplicate-trace",
                             lambda d: jobs.DuplicateTrace(d, S.read_table(spark, data_dir, "activities_current")),
                             FEED_ORDER, chunks, job_dir)
    job.run_with_restart(spark, stop_after_batch)
    return _emitted(spark, handler.rows, _TRACE_SCHEMA, _TRACE_SCHEMA.names)


def stream_bloom_dedup(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                       stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Lossy stream dedup whose state is the stored filter ``id``, saved after every batch."""
    start = bloom.named(S.read_table(spark, data_dir, "seen_filters"), "id")
    job, handler = _feed_job(spark, data_dir, "stream-bloom-dedup",
                             lambda d: jobs.BloomStream(d, start),
                             FEED_ORDER, chunks, job_dir)
    job.run_with_restart(spark, stop_after_batch)
    return _emitted(spark, handler.rows, _ACTIVITY_SCHEMA, ORIGIN_COLUMNS)


def stream_dedup_by_expression(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                               stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Documents streamed in ``doc_id`` order; a text already seen is never emitted again."""
    job_dir = job_dir or fresh_dir(spark, "stream-digest")
    texts = S.read_table(spark, data_dir, "documents").select("doc_id", "text")
    source, per_batch = replay_table(texts, f"{job_dir}/source", ["doc_id"], None, chunks)
    handler = jobs.DigestStream(job_dir)
    job = StreamJob(source, texts.schema, handler, f"{job_dir}/checkpoint", per_batch)
    job.run_with_restart(spark, stop_after_batch)
    schema = T.StructType([T.StructField("doc_id", T.LongType())])
    return _emitted(spark, handler.rows, schema, ["doc_id"])


def command_stream(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                   stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Every command message delivered once, as stored by the stream's batches."""
    job, handler = _command_job(spark, data_dir, "command-stream", lambda d: jobs.CommandBatches(d),
                                chunks, job_dir)
    job.run_with_restart(spark, stop_after_batch)
    cols = [f.name for f in S.UPLOAD_EVENTS.fields]
    return _emitted(spark, handler.messages, S.UPLOAD_EVENTS, cols)


class BatchSummary:
    """A caller handler: per micro-batch, its new messages split into commands and rejects."""

    def __init__(self, job_dir: str):
        self.summary = f"{job_dir}/summary"

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        checked = validated(messages)
        row = checked.agg(F.count(F.lit(1)).alias("messages"),
                          F.count_if(F.col("error").isNull()).alias("commands"),
                          F.count_if(F.col("error").isNotNull()).alias("rejected"),
                          F.min("msg_ts").alias("first_msg_ts"), F.max("msg_ts").alias("last_msg_ts"))
        write_batch_partition(row, self.summary, batch_id)


def stream_custom_handler(spark: SparkSession, data_dir: str, handler: Handler | None = None,
                          chunks: int = DEFAULT_CHUNKS, job_dir: str | None = None) -> DataFrame:
    """Run a caller's handler on each micro-batch of new command messages.

    The handler gets ``(messages, batch_id)`` after redeliveries are removed
    and before the batch's progress is recorded. Without one, ``BatchSummary``
    runs, and its per-batch table is returned.
    """
    job_dir = job_dir or fresh_dir(spark, "command-handler")
    summary = BatchSummary(job_dir)
    job, _ = _command_job(spark, data_dir, "command-handler",
                          lambda d: jobs.CommandBatches(d, handler or summary), chunks, job_dir)
    job.run(spark)
    if handler is not None:
        cols = [f.name for f in S.UPLOAD_EVENTS.fields]
        return _emitted(spark, f"{job_dir}/messages", S.UPLOAD_EVENTS, cols)
    return spark.read.parquet(summary.summary).select(
        "batch_id", "messages", "commands", "rejected", "first_msg_ts", "last_msg_ts")


def stream_file_manifest(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                         stop_after_batch: int | None = None, job_dir: str | None = None,
                         topic: str | None = None, bootstrap_servers: str | None = None) -> DataFrame:
    """One keyed load command per landed file, published as files are seen."""
    job_dir = job_dir or fresh_dir(spark, "manifest-stream")
    listing = S.read_table(spark, data_dir, "landed_files").drop("content")
    source, per_batch = replay_table(listing, f"{job_dir}/source", ["modified_at", "path"], None, chunks)
    handler = jobs.ManifestStream(job_dir, topic, bootstrap_servers)
    job = StreamJob(source, listing.schema, handler, f"{job_dir}/checkpoint", per_batch)
    job.run_with_restart(spark, stop_after_batch)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in ("filename", "msg_key", "msg_value")])
    return _emitted(spark, handler.stamped, schema, ["filename", "msg_key", "msg_value"])


def stream_import_commands(spark: SparkSession, data_dir: str, chunks: int = DEFAULT_CHUNKS,
                           stop_after_batch: int | None = None, job_dir: str | None = None) -> DataFrame:
    """Each announced file imported once as its command arrives; new ids appended.

    Bad commands, missing files, bad archives and bad lines go to the job's
    ``rejects`` table; ``imported`` records which batch imported each file.
    """
    job_dir = job_dir or fresh_dir(spark, "command-import")
    listing = unpack_files(S.read_table(spark, data_dir, "landed_files"), f"{job_dir}/files")
    job, handler = _command_job(spark, data_dir, "command-import",
                                lambda d: jobs.CommandImportStream(d, listing), chunks, job_dir)
    job.run_with_restart(spark, stop_after_batch)
    if not path_exists(spark, handler.found):
        return spark.createDataFrame([], _ACTIVITY_SCHEMA).select(*ACTIVITY_COLUMNS)
    new = jobs.NewActivities(job_dir, _held(spark, data_dir, job_dir))
    StreamJob(handler.found, FOUND, new, f"{job_dir}/checkpoint-rows", FOUND_FILES).run_with_restart(
        spark, stop_after_batch)
    return _emitted(spark, new.rows, _ACTIVITY_SCHEMA, ACTIVITY_COLUMNS)


def resume_import_after_stop(spark: SparkSession, data_dir: str, stop_after_batch: int = 1,
                             chunks: int = DEFAULT_CHUNKS, job_dir: str | None = None) -> DataFrame:
    """The command-driven stream stopped after a written but unrecorded batch, then resumed."""
    return stream_import_commands(spark, data_dir, chunks, stop_after_batch, job_dir)

