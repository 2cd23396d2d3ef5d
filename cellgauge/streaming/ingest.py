"""Streaming job that ingests counter CSV files and publishes counter messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellgauge.operators.messages import encode_counters
from cellgauge.sources import files
from cellgauge.sources.counter_files import read_counter_files
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.topics import Topic
from cellgauge.streaming.runner import Run, start_foreach_batch


def start_ingest(
    spark: SparkSession,
    landing_path: str,
    topic: Topic,
    quarantine: BatchLog,
    run: Run,
    max_files: int | None = None,
) -> StreamingQuery:
    """Publish a message for each valid line of the files in ``landing_path``, and quarantine invalid lines.

    ``max_files`` per batch and the trigger interval control the ingestion rate.
    """

    def ingest_batch(lines_df: DataFrame, label: str) -> None:
        try:
            lines_df.persist()
            rejected_df = lines_df.where("rejected_line IS NOT NULL")
            quarantine.append(rejected_df.select("file_name", "rejected_line"), label)
            accepted_df = encode_counters(lines_df.where("rejected_line IS NULL"))
            topic.publish(accepted_df.withColumnRenamed("file_name", "origin"), label)
        finally:
            lines_df.unpersist()

    files.make_folder(spark, landing_path)
    lines_df = read_counter_files(spark, landing_path, stream=True, max_files=max_files)
    return start_foreach_batch(
        lines_df, ingest_batch, run, default_interval="10 seconds"
    )
