"""Deployment configuration: table, topic and store locations, and the services that connect them.

By default, all data is stored in folders under one root. A settings file can override this::

    root = "s3a://network/kpis"

    [folders]
    landing = "s3a://exports/counters"

    [tables.catalog]
    url = "jdbc:postgresql://db/network"
    name = "kpi_catalog"
    options = { user = "kpis", password = "${CATALOG_PASSWORD}" }

    [topics.counters]
    servers = "broker:9092"
    name = "counters"
"""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from string import Template
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellgauge.detectors.supplied import block_mean_autoencoder
from cellgauge.jobs.kpi_table import RUNNING_KPI, kpi_table
from cellgauge.jobs.training import forest_table, history_table
from cellgauge.operators.messages import decode_counters
from cellgauge.schemas import (
    CATALOG_SCHEMA,
    INVENTORY_SCHEMA,
    KPI_SCHEMA,
    READING_SCHEMA,
    Schema,
)
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.tables import DatabaseTable, FolderTable, Table
from cellgauge.sources.topics import FolderTopic, KafkaTopic, Topic
from cellgauge.streaming import collectors, kpis, monitors
from cellgauge.streaming.ingest import start_ingest
from cellgauge.streaming.runner import Run
from cellgauge.streaming.scoring import (
    PREDICTION_SCHEMA,
    stream_anomalies,
    stream_pretrained_anomalies,
)
from cellgauge.streaming.service import StreamingService

# The stages of each service, upstream first.
SERVICES = {
    "ingest": ("ingest",),
    "kpis": ("kpis",),
    "scoring": ("scoring",),
    "kpi-collector": ("kpi_collector",),
    "anomaly-collector": ("anomaly_collector",),
    "chain": ("ingest", "kpis", "scoring", "kpi_collector", "anomaly_collector"),
    "supplied-scoring": ("supplied_scoring",),
    "live-kpis": ("live_kpis",),
    "bounded-kpis": ("bounded_kpis", "refused_readings"),
    "running-kpis": ("running_kpis",),
    "latest-kpis": ("latest_kpis",),
    "severity": ("severity",),
    "outages": ("outages",),
    "sequence-errors": ("sequence_errors",),
}

# Factories for the keyed tables. Each takes a SparkSession and a folder path.
KEYED_TABLES = {
    "kpi_table": kpi_table,
    "running_kpis": partial(kpi_table, schema=RUNNING_KPI),
    "live_kpis": partial(kpi_table, schema=RUNNING_KPI),
    "bounded_kpis": partial(kpi_table, schema=KPI_SCHEMA),
    "latest_kpis": partial(kpi_table, schema=kpis.LATEST_KPI_SCHEMA),
    "history": history_table,
    "models": forest_table,
    "severity": monitors.severity_table,
    "coverage": monitors.coverage_table,
    "live_points": monitors.point_table,
    "sequence_errors": monitors.error_table,
}

_PRIMARY_KEYS = {"catalog": "kpi_id", "inventory": "ne_id"}
_DOCUMENT_BUILDERS = {
    "kpi_store": collectors.kpi_documents,
    "anomaly_store": collectors.anomaly_documents,
}


@dataclass
class Deployment:
    """Storage locations and settings for a deployment. ``ingest`` and ``scoring`` hold those jobs' options.

    Each micro-batch reads at most ``topic_files_per_batch`` files from a folder topic.
    ``supplied_model`` is the pretrained classifier used by the ``supplied-scoring`` service.
    """

    spark: SparkSession
    root: str
    folders: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)
    topics: Mapping[str, Mapping[str, Any]] = field(default_factory=dict, repr=False)
    ingest: Mapping[str, Any] = field(default_factory=dict)
    scoring: Mapping[str, Any] = field(default_factory=dict)
    log_scores: bool = False
    topic_files_per_batch: int | None = 1000
    sequence_model: Any = field(default_factory=block_mean_autoencoder)
    supplied_model: Any = None

    @classmethod
    def from_toml(cls, spark: SparkSession, path: str) -> Deployment:
        """Load a TOML settings file, expanding ``${NAME}`` in values from environment variables."""
        with open(path, "rb") as settings_file:
            return cls(spark, **_expand_env_vars(tomllib.load(settings_file)))

    def folder(self, name: str) -> str:
        """Return the folder path of a table, topic, store or log."""
        return self.folders.get(name, f"{self.root}/{name}")

    def table(self, name: str, schema: Schema | None = None) -> Table:
        """Return a JDBC or folder table that is read or overwritten in full."""
        if name in self.tables:
            settings = {"primary_key": _PRIMARY_KEYS.get(name), **self.tables[name]}
            return DatabaseTable(self.spark, schema=schema, **settings)
        return FolderTable(self.spark, self.folder(name), schema)

    def keyed_table(self, name: str) -> FolderTable:
        """Return the named table from ``KEYED_TABLES``."""
        return KEYED_TABLES[name](self.spark, self.folder(name))

    def topic(self, name: str) -> Topic:
        """Return the ``counters``, ``kpis`` or ``anomalies`` topic."""
        if name in self.topics:
            return KafkaTopic(self.spark, **self.topics[name])
        return FolderTopic(self.spark, self.folder(name), self.topic_files_per_batch)

    def reports(
        self, store: str, start: int | None = None, end: int | None = None
    ) -> DataFrame:
        """Read the collected reports from ``kpi_store`` or ``anomaly_store``, optionally for a time range."""
        documents_df = collectors.read_store(
            self.spark, _DOCUMENT_BUILDERS[store], self.folder(store), start, end
        )
        return collectors.as_reports(documents_df)

    @property
    def catalog(self) -> Table:
        """The KPI catalog."""
        return self.table("catalog", CATALOG_SCHEMA)

    @property
    def inventory(self) -> Table:
        """The network element inventory."""
        return self.table("inventory", INVENTORY_SCHEMA)

    @property
    def history(self) -> FolderTable:
        """The KPI history used to train detectors."""
        return self.keyed_table("history")

    @property
    def models(self) -> FolderTable:
        """The saved Isolation Forest models."""
        return self.keyed_table("models")

    @property
    def running_kpis(self) -> FolderTable:
        """The KPI table that incremental loads and backfills are merged into."""
        return self.keyed_table("running_kpis")

    @property
    def verdicts(self) -> BatchLog:
        """The log of scores for the published anomaly flags, written if ``log_scores`` is set."""
        return BatchLog(self.spark, self.folder("verdicts"), PREDICTION_SCHEMA)

    def service(
        self, name: str, interval: str | None = None, drain: bool = False
    ) -> StreamingService:
        """Build the named service from ``SERVICES`` without starting it."""
        stages = {stage: getattr(self, f"_start_{stage}") for stage in SERVICES[name]}
        return StreamingService(
            self.spark, name, stages, Run(self.folder("checkpoints"), interval, drain)
        )

    def _messages(self, topic: str) -> DataFrame:
        return self.topic(topic).subscribe()

    def _readings(self) -> DataFrame:
        return decode_counters(self._messages("counters")).select(*READING_SCHEMA)

    def _start_ingest(self, config: Run) -> StreamingQuery:
        landing_path = self.folder("landing")
        quarantine = BatchLog(self.spark, self.folder("rejected_lines"))
        return start_ingest(
            self.spark,
            landing_path,
            self.topic("counters"),
            quarantine,
            config,
            **self.ingest,
        )

    def _start_kpis(self, config: Run) -> StreamingQuery:
        messages_df = self._messages("counters")
        return kpis.stream_kpis(
            messages_df, self.catalog, self.inventory, self.topic("kpis"), config
        )

    def _start_scoring(self, config: Run) -> StreamingQuery:
        topic = self.topic("anomalies")
        prediction_log = self.verdicts if self.log_scores else None
        return stream_anomalies(
            self._messages("kpis"),
            self.models,
            topic,
            config,
            prediction_log,
            **self.scoring,
        )

    def _start_supplied_scoring(self, config: Run) -> StreamingQuery:
        if self.supplied_model is None:
            raise ValueError("supplied-scoring needs a model")
        series_filters = self.scoring.get("ne_ids"), self.scoring.get("kpi_names")
        messages_df = self._messages("kpis")
        topic = self.topic("anomalies")
        return stream_pretrained_anomalies(
            messages_df, self.supplied_model, topic, config, *series_filters
        )

    def _start_live_kpis(self, config: Run) -> StreamingQuery:
        messages_df = self._messages("counters")
        sums_table = self.keyed_table("live_kpis")
        return kpis.stream_live_kpis(
            messages_df,
            self.catalog,
            self.inventory,
            sums_table,
            self.topic("kpis"),
            config,
        )

    def _start_kpi_collector(self, config: Run) -> StreamingQuery:
        return self._collect("kpis", "kpi_store", config)

    def _start_anomaly_collector(self, config: Run) -> StreamingQuery:
        return self._collect("anomalies", "anomaly_store", config)

    def _collect(self, topic: str, store: str, config: Run) -> StreamingQuery:
        return collectors.start_collector(
            self._messages(topic), _DOCUMENT_BUILDERS[store], self.folder(store), config
        )

    def _start_bounded_kpis(self, config: Run) -> StreamingQuery:
        table = self.keyed_table("bounded_kpis")
        quarantine = BatchLog(self.spark, self.folder("refused_readings"))
        return kpis.stream_bounded_kpis(
            self._readings(), self.catalog, table, quarantine, config
        )

    def _start_refused_readings(self, config: Run) -> StreamingQuery:
        quarantine = BatchLog(self.spark, self.folder("refused_readings"))
        return kpis.stream_rejected_readings(self._readings(), quarantine, config)

    def _start_running_kpis(self, config: Run) -> StreamingQuery:
        return kpis.stream_running_kpis(
            self._readings(), self.catalog, self.running_kpis, config
        )

    def _start_latest_kpis(self, config: Run) -> StreamingQuery:
        return kpis.stream_latest_kpis(
            self._messages("kpis"), self.keyed_table("latest_kpis"), config
        )

    def _start_severity(self, config: Run) -> StreamingQuery:
        return monitors.stream_severity(
            self._messages("anomalies"), self.keyed_table("severity"), config
        )

    def _start_outages(self, config: Run) -> StreamingQuery:
        return monitors.stream_outages(
            self._readings(), self.keyed_table("coverage"), config
        )

    def _start_sequence_errors(self, config: Run) -> StreamingQuery:
        points = self.keyed_table("live_points")
        errors = self.keyed_table("sequence_errors")
        monitors.seed_points(self.history.read(), points)
        return monitors.stream_window_errors(
            self._messages("kpis"), self.sequence_model, points, errors, config
        )


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return Template(value).substitute(os.environ) if isinstance(value, str) else value
