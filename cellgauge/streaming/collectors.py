"""Streaming collectors that write every message of a topic to the hourly-partitioned store behind a dashboard."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.time import hour_label, in_range, to_epoch_ms
from cellgauge.operators.messages import (
    decode_anomalies,
    decode_kpis,
    with_event_time,
    with_location,
)
from cellgauge.schemas import MESSAGE_SCHEMA, to_ddl
from cellgauge.streaming.runner import Run

DocumentTransform = Callable[[DataFrame], DataFrame]


def kpi_documents(messages_df: DataFrame) -> DataFrame:
    """Convert KPI messages to the store schema: raw payload, decoded fields, event time and map location."""
    return with_location(with_event_time(decode_kpis(messages_df)))


def anomaly_documents(messages_df: DataFrame) -> DataFrame:
    """Convert anomaly messages to the store schema: raw payload, decoded fields and event time."""
    return with_event_time(decode_anomalies(messages_df))


def archived_kpi_documents(reports: DataFrame) -> DataFrame:
    """Convert previously decoded KPI reports to the store schema. The raw payload is unavailable and reads as null."""
    messages_df = reports.withColumnsRenamed(
        {"report_id": "msg_id", "indexed_at": "received_at"}
    )
    return with_location(with_event_time(messages_df))


def start_collector(
    messages_df: DataFrame, transform: DocumentTransform, path: str, config: Run
) -> StreamingQuery:
    """Start a streaming query that appends every message, including malformed ones, to a Parquet store.

    Output is partitioned by arrival hour, then by event hour, regardless of how late a message arrives.
    Spark's file sink logs the files of each batch, so restarts neither lose nor duplicate rows.
    """
    partition_cols = {
        "index_hour": hour_label(to_epoch_ms("received_at")),
        "event_hour": hour_label("start_time"),
    }
    documents_df = transform(messages_df).withColumns(partition_cols)
    return (
        config.writer(documents_df, "30 seconds")
        .format("parquet")
        .partitionBy(*partition_cols)
        .start(path)
    )


def read_store(
    spark: SparkSession,
    transform: DocumentTransform,
    path: str,
    start: int | None = None,
    end: int | None = None,
) -> DataFrame:
    """Read a collector's store. If bounds are given, prune partitions and filter to event times in ``[start, end)``."""
    schema = transform(spark.createDataFrame([], to_ddl(MESSAGE_SCHEMA))).schema
    documents_df = spark.read.schema(
        schema.add("index_hour", "string").add("event_hour", "string")
    ).parquet(path)
    if start is not None:
        documents_df = documents_df.where(
            F.col("event_hour") >= hour_label(F.lit(start))
        )
    if end is not None:
        documents_df = documents_df.where(
            F.col("event_hour") <= hour_label(F.lit(end - 1))
        )
    return documents_df.where(in_range("start_time", start, end))


def as_reports(documents_df: DataFrame) -> DataFrame:
    """Add the ``report_id`` and ``indexed_at`` column aliases that the report queries expect."""
    return documents_df.withColumns(
        {"report_id": F.col("msg_id"), "indexed_at": F.col("received_at")}
    )
