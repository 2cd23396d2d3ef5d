"""Triggers, checkpointing and idempotent restarts for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger settings for a streaming job.

    A job triggers every ``interval``, or at its own default interval, until it is stopped.
    With ``drain``, it processes the available data and terminates. When restarted with the same
    ``checkpoint``, it resumes from its saved offsets and state.
    """

    checkpoint: str
    interval: str | None = None
    drain: bool = False

    def stage(self, name: str) -> Run:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def writer(self, stream: DataFrame, default_interval: str) -> DataStreamWriter:
        """Return a stream writer configured with this run's checkpoint and trigger."""
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint)
        if self.drain:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval or default_interval)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    run: Run,
    default_interval: str = "60 seconds",
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, label)`` for every micro-batch.

    A batch retried after a failure keeps its label, which makes writes to tables and folder topics
    idempotent. A ``stateful`` stream runs in update mode and emits only the changed groups.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id}-{batch_id:010d}"
        if not stateful:
            handler(batch, label)
            return
        # State is only committed once the whole batch is computed, so force it even if ``handler`` would skip it.
        try:
            if batch.persist().count():
                handler(batch, label)
        finally:
            batch.unpersist()

    writer = run.writer(stream, default_interval).outputMode(
        "update" if stateful else "append"
    )
    return writer.foreachBatch(process_batch).start()
