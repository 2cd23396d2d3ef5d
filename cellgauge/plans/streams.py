"""Run the streaming jobs over archived feeds until all input is processed.

Each function returns the output its job published or stored. For jobs that update earlier
output, the feed is replayed in two deliveries, with a job restart between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.deployment import Deployment
from cellgauge.detectors.supplied import block_mean_autoencoder, range_rule
from cellgauge.functions.time import epoch_ms
from cellgauge.jobs.kpi_table import kpi_table
from cellgauge.jobs.training import save_forests
from cellgauge.operators.messages import decode
from cellgauge.operators.ranking import get_latest_records
from cellgauge.schemas import (
    ANOMALY_SCHEMA,
    ENRICHED_KPI_SCHEMA,
    KPI_SCHEMA,
    KPI_KEY,
    MESSAGE_ORDER,
    Schema,
)
from cellgauge.sources.counter_files import land_counter_files
from cellgauge.sources.datasets import (
    dataset_path,
    dataset_table,
    read_dataset,
    stream_dataset,
)
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.topics import FolderTopic, Topic
from cellgauge.sources.workspace import create_scratch_folder
from cellgauge.streaming import collectors, kpis, monitors
from cellgauge.streaming.replay import (
    StreamReplay,
    delivery_number,
    compute_delivery_boundaries,
)
from cellgauge.streaming.runner import Run
from cellgauge.streaming.scoring import stream_anomalies, stream_pretrained_anomalies

RESTART_AT = epoch_ms("2025-03-22 09:30")
_NUM_DELIVERIES = 2

Job = Callable[[DataFrame, Run], StreamingQuery]


def _make_drain_config(spark: SparkSession) -> Run:
    return Run(create_scratch_folder(spark), drain=True)


def _replay_dataset(spark: SparkSession, data_dir: str, name: str, *jobs: Job) -> None:
    """Replay a dataset through the jobs one delivery at a time; each job resumes from its own checkpoint."""
    boundaries = compute_delivery_boundaries(
        read_dataset(spark, data_dir, name), _NUM_DELIVERIES
    )
    replay = StreamReplay(
        read_dataset(spark, data_dir, name, spread=True),
        create_scratch_folder(spark),
        boundaries,
    )
    configs = [_make_drain_config(spark) for _ in jobs]
    for _ in replay:
        for query in [
            job(replay.stream(), config)
            for job, config in zip(jobs, configs, strict=True)
        ]:
            query.awaitTermination()


def _make_kpi_job(spark: SparkSession, data_dir: str, topic: Topic) -> Job:
    catalog = dataset_table(spark, data_dir, "kpi_catalog")
    inventory = dataset_table(spark, data_dir, "element_inventory")
    return lambda messages_df, config: kpis.stream_kpis(
        messages_df, catalog, inventory, topic, config
    )


def _read_latest_revisions(topic: Topic, schema: Schema) -> DataFrame:
    published_df = decode(topic.read(), schema).select(*schema, *MESSAGE_ORDER)
    return get_latest_records(published_df, KPI_KEY, MESSAGE_ORDER).select(*schema)


def _collect(
    spark: SparkSession,
    data_dir: str,
    name: str,
    transform: collectors.DocumentTransform,
) -> DataFrame:
    store_dir = create_scratch_folder(spark)
    messages_df = stream_dataset(spark, data_dir, name)
    collectors.start_collector(
        messages_df, transform, store_dir, _make_drain_config(spark)
    ).awaitTermination()
    return collectors.read_store(spark, transform, store_dir)


def ingest_counter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest the counter files, and return each message with its source file name."""
    deployment = Deployment(spark, create_scratch_folder(spark))
    land_counter_files(
        read_dataset(spark, data_dir, "counter_files", spread=True),
        deployment.folder("landing"),
    )
    deployment.service("ingest", drain=True).start()
    return (
        deployment.topic("counters")
        .read()
        .select(F.col("origin").alias("file_name"), "payload")
    )


def stream_counter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job on the counter messages and return the latest revision of each row."""
    topic = FolderTopic(spark, create_scratch_folder(spark))
    _replay_dataset(
        spark, data_dir, "counter_messages", _make_kpi_job(spark, data_dir, topic)
    )
    return _read_latest_revisions(topic, ENRICHED_KPI_SCHEMA)


def stream_kpis_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the KPI job at ``RESTART_AT`` and return the latest revisions published by each run."""
    messages_df = read_dataset(spark, data_dir, "counter_messages", spread=True)
    replay = StreamReplay(messages_df, create_scratch_folder(spark), [RESTART_AT])
    config = _make_drain_config(spark)
    run_dfs = []
    for run_no in replay:
        topic = FolderTopic(spark, create_scratch_folder(spark))
        _make_kpi_job(spark, data_dir, topic)(
            replay.stream(), config
        ).awaitTermination()
        run_dfs.append(
            _read_latest_revisions(topic, KPI_SCHEMA).select(
                F.lit(run_no).alias("run_no"), "*"
            )
        )
    first_run_df, second_run_df = run_dfs
    return first_run_df.unionByName(second_run_df)


def stream_kpis_bounded_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI job with one hour of allowed lateness after each window ends, and read its output table."""
    catalog = dataset_table(spark, data_dir, "kpi_catalog")
    table = kpi_table(spark, create_scratch_folder(spark), KPI_SCHEMA)
    quarantine = BatchLog(spark, create_scratch_folder(spark))
    _replay_dataset(
        spark,
        data_dir,
        "counter_readings",
        lambda df, config: kpis.stream_bounded_kpis(
            df, catalog, table, quarantine, config
        ),
        lambda df, config: kpis.stream_rejected_readings(df, quarantine, config),
    )
    return table.read()


def stream_latest_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the KPI messages into a table of latest revisions, and read it."""
    table = kpi_table(spark, create_scratch_folder(spark), kpis.LATEST_KPI_SCHEMA)
    _replay_dataset(
        spark,
        data_dir,
        "kpi_messages",
        lambda df, config: kpis.stream_latest_kpis(df, table, config),
    )
    return table.read().select(*KPI_SCHEMA, "city_name", "msg_id", "n_messages")


def stream_anomaly_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the KPI history, score the KPI messages, and return the logged predictions."""
    deployment = Deployment(spark, create_scratch_folder(spark))
    messages_df = stream_dataset(spark, data_dir, "kpi_messages")
    save_forests(read_dataset(spark, data_dir, "kpi_history"), deployment.models)
    query = stream_anomalies(
        messages_df,
        deployment.models,
        deployment.topic("anomalies"),
        _make_drain_config(spark),
        deployment.verdicts,
    )
    query.awaitTermination()
    return deployment.verdicts.read().select(
        "msg_id", *ANOMALY_SCHEMA, "score", "cutoff"
    )


def stream_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job without a score log and decode the published messages."""
    deployment = Deployment(spark, create_scratch_folder(spark))
    messages_df = stream_dataset(spark, data_dir, "kpi_messages")
    save_forests(read_dataset(spark, data_dir, "kpi_history"), deployment.models)
    stream_anomalies(
        messages_df,
        deployment.models,
        deployment.topic("anomalies"),
        _make_drain_config(spark),
    ).awaitTermination()
    return decode(deployment.topic("anomalies").read(), ANOMALY_SCHEMA).select(
        *ANOMALY_SCHEMA
    )


def stream_supplied_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the KPI messages against the range (0, 1,000,000] and return predictions with their source message IDs."""
    topic = FolderTopic(spark, create_scratch_folder(spark))
    messages_df = stream_dataset(spark, data_dir, "kpi_messages")
    stream_pretrained_anomalies(
        messages_df, range_rule(0, 1_000_000), topic, _make_drain_config(spark)
    ).awaitTermination()
    return decode(topic.read(), ANOMALY_SCHEMA).select(
        F.col("origin").cast("bigint").alias("msg_id"), *ANOMALY_SCHEMA
    )


def stream_supplied_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplied model's predictions with only the payload fields that anomaly topic consumers receive."""
    return stream_supplied_model_scoring(spark, data_dir).drop("msg_id")


def collect_kpi_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the KPI collector, and read its hourly store."""
    stored_df = _collect(spark, data_dir, "kpi_messages", collectors.kpi_documents)
    return stored_df.select(
        "msg_id", "index_hour", "start_time_ts", *ENRICHED_KPI_SCHEMA, "location"
    )


def collect_anomaly_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the anomaly collector, and read its hourly store."""
    stored_df = _collect(
        spark, data_dir, "anomaly_messages", collectors.anomaly_documents
    )
    return stored_df.select("msg_id", "index_hour", "start_time_ts", *ANOMALY_SCHEMA)


def counter_files_to_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from counter files to both stores and return the latest prediction per KPI key."""
    dimension_paths = {
        "catalog": dataset_path(data_dir, "kpi_catalog"),
        "inventory": dataset_path(data_dir, "element_inventory"),
    }
    deployment = Deployment(
        spark,
        create_scratch_folder(spark),
        dimension_paths,
        scoring={"keep_unnamed": True},
        log_scores=True,
    )
    save_forests(read_dataset(spark, data_dir, "kpi_history"), deployment.models)
    archive_df = read_dataset(
        spark, data_dir, "counter_files", spread=True
    ).withColumnRenamed("landed_at", "received_at")
    delivery_col = delivery_number(
        compute_delivery_boundaries(archive_df, _NUM_DELIVERIES)
    )
    for delivery_no in range(1, _NUM_DELIVERIES + 1):
        land_counter_files(
            archive_df.where(delivery_col == delivery_no), deployment.folder("landing")
        )
        deployment.service("chain", drain=True).start()
    columns = [*KPI_SCHEMA, "city_name", "location_id", "score", "cutoff", "anomaly"]
    return get_latest_records(
        deployment.verdicts.read().select(*columns, *MESSAGE_ORDER),
        KPI_KEY,
        MESSAGE_ORDER,
    ).select(columns)


def stream_anomaly_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the anomaly messages over six-hour sliding windows per KPI and city, and read the result."""
    severity_table = monitors.severity_table(spark, create_scratch_folder(spark))
    _replay_dataset(
        spark,
        data_dir,
        "anomaly_messages",
        lambda df, config: monitors.stream_severity(df, severity_table, config),
    )
    return severity_table.read()


def stream_feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track gaps of at least one hour in the counter readings and return those not filled by late data."""
    coverage_table = monitors.coverage_table(spark, create_scratch_folder(spark))
    _replay_dataset(
        spark,
        data_dir,
        "counter_readings",
        lambda df, config: monitors.stream_outages(df, coverage_table, config),
    )
    return monitors.read_outages(coverage_table)


def stream_sequence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the KPI messages with an hourly-mean autoencoder and return its reconstruction errors."""
    point_table = monitors.point_table(spark, create_scratch_folder(spark))
    error_table = monitors.error_table(spark, create_scratch_folder(spark))
    monitors.seed_points(read_dataset(spark, data_dir, "kpi_history"), point_table)
    _replay_dataset(
        spark,
        data_dir,
        "kpi_messages",
        lambda df, config: monitors.stream_window_errors(
            df, block_mean_autoencoder(), point_table, error_table, config
        ),
    )
    return error_table.read()
