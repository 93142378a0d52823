"""Running a micro-batch job to the end of its input, with stop and restart.

Each job below is a ``foreachBatch`` handler. Spark records a micro-batch's
offsets before the handler runs and its commit only after the handler
returns, so progress is recorded only after the batch is written. Every
handler writes its output into partition ``batch_id=N`` with a dynamic
overwrite (see ``lading.sinks.tables``): a batch replayed after a crash
rewrites the same partition and adds nothing.

``run_available`` drives a stream with ``Trigger.AvailableNow``: every file
present at start is consumed, cut into micro-batches by the source's rate
limit, and the query ends. A restart with the same checkpoint folder goes
on from the recorded progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lading.streaming.keyed_state import PARTITIONS, settings, state_partitions, use_state_store

Handler = Callable[[DataFrame, int], None]


class StopRequested(RuntimeError):
    """Raised by a handler to stop the stream after a batch was written.

    The batch's commit is not recorded, so a restart replays it.
    """


def run_available(stream: DataFrame, handler: Handler, checkpoint: str,
                  stop_after_batch: int | None = None, output_mode: str = "update") -> bool:
    """Run ``handler`` on every micro-batch of ``stream`` until its input is consumed.

    With ``stop_after_batch`` the run stops right after the handler of that
    batch has written its output and before its progress is recorded, as a
    crash there would. Returns True when the input was consumed, False when
    the run was stopped on request. A micro-batch is cached for its handler,
    unless that has ``reads_once`` set.
    """
    state = {"stopped": False}
    spark = stream.sparkSession
    own = {PARTITIONS: spark.conf.get(PARTITIONS)}

    def each(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch may claim a sort order on columns that Spark has replaced, and then cannot be cached.
        # A projection with a column of its own passes on only an order that its columns have.
        held = batch.withColumn("_batch_id", F.lit(batch_id))
        if not getattr(handler, "reads_once", False):
            held.persist()
        try:
            # Only the state has few partitions; what the handler runs is dealt out as in the caller's session.
            with settings(batch.sparkSession, own):
                handler(held.drop("_batch_id"), batch_id)
        finally:
            held.unpersist()
        if stop_after_batch is not None and batch_id >= stop_after_batch and not state["stopped"]:
            state["stopped"] = True
            raise StopRequested(f"stop requested after batch {batch_id}")

    use_state_store(spark)
    with settings(spark, {PARTITIONS: str(state_partitions(spark))}):
        query = (stream.writeStream.foreachBatch(each).outputMode(output_mode)
                 .option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True)
                 .start())
    try:
        query.awaitTermination()
    except StreamingQueryException as e:
        if state["stopped"] and "StopRequested" in str(e):
            return False
        raise
    return True
