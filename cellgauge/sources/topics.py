"""Message topics backed by Kafka, or by a folder when no broker is available.

Both provide ``msg_id``, ``received_at`` and ``payload``. Revisions of a row are
ordered by ``received_at``, with ``msg_id`` as the tiebreaker.
"""

from __future__ import annotations

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.schemas import MESSAGE_SCHEMA
from cellgauge.sources import files
from cellgauge.sources.logs import BatchLog

_PARTITION_BITS = 16
_BATCH_NAME_PATTERN = re.compile(r"(?:(?P<number>\d{20})-)?(?P<label>.*)")


class Topic(Protocol):
    """Interface for the topics that jobs consume from and publish to."""

    def subscribe(self) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Publish each row's ``payload`` and optional ``origin``. ``label`` identifies the batch."""


class FolderTopic:
    """A folder-backed topic with exactly-once publishing: batches with a duplicate label are ignored.

    Subscribers read at most ``max_files`` files per micro-batch, regardless of backlog size.
    """

    def __init__(
        self, spark: SparkSession, path: str, max_files: int | None = None
    ) -> None:
        self._max_files = max_files
        self._log = BatchLog(spark, path, {**MESSAGE_SCHEMA, "origin": "string"})

    def subscribe(self) -> DataFrame:
        """Stream messages from the beginning of the topic."""
        return self._log.stream(self._max_files).select(*MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        """Read all messages published so far, including their ``origin``."""
        return self._log.read()

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Publish a batch atomically. Batch timestamps strictly increase, even if the clock moves backwards."""
        matches = filter(
            None,
            map(
                _BATCH_NAME_PATTERN.fullmatch,
                files.list_names(self._log.spark, self._log.path),
            ),
        )
        timestamps_by_label = {
            match["label"]: int(match["number"] or 0) for match in matches
        }
        if label in timestamps_by_label:
            return
        timestamp_us = max(
            max(timestamps_by_label.values(), default=0) + 1, time.time_ns() // 1000
        )
        envelope = {
            "msg_id": F.xxhash64(F.lit(label), F.monotonically_increasing_id()),
            "received_at": F.timestamp_micros(F.lit(timestamp_us)),
            "origin": _origin_column(messages_df),
        }
        self._log.append(
            messages_df.withColumns(envelope), f"{timestamp_us:020d}-{label}"
        )


@dataclass
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    ``options`` holds credentials and any other connector options, such as
    ``kafka.sasl.jaas.config``, ``maxOffsetsPerTrigger`` or ``minPartitions``.
    """

    spark: SparkSession
    servers: str
    name: str
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def subscribe(self) -> DataFrame:
        """Stream the messages. A job with a checkpoint resumes from its checkpointed offsets."""
        return self._load(self.spark.readStream, self.starting_offsets)

    def read(self) -> DataFrame:
        """Read all messages retained by the broker."""
        return self._load(self.spark.read, "earliest")

    def publish(self, messages_df: DataFrame, label: str) -> None:
        """Publish a batch to Kafka. ``label`` is unused."""
        self._connect(to_kafka_records(messages_df).write).option(
            "topic", self.name
        ).save()

    def _connect(self, reader_or_writer):
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        return reader_or_writer.format("kafka").options(**options)

    def _load(self, reader, offsets: str) -> DataFrame:
        records_df = (
            self._connect(reader)
            .options(subscribe=self.name, startingOffsets=offsets)
            .load()
        )
        return from_kafka_records(records_df)


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. IDs are unique and increase within each partition."""
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records with no key and with ``origin`` as a header."""
    origin = _origin_column(messages_df).cast("binary")
    header = F.struct(F.lit("origin").alias("key"), origin.alias("value"))
    headers = F.when(origin.isNotNull(), F.array(header))
    return messages_df.select(F.col("payload").alias("value"), headers.alias("headers"))


def _origin_column(messages_df: DataFrame) -> Column:
    return (
        F.col("origin")
        if "origin" in messages_df.columns
        else F.lit(None).cast("string")
    )
