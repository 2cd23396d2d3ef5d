"""Plans that maintain and analyze the stored KPI and anomaly reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.detectors import peers
from cellgauge.functions.time import epoch_ms
from cellgauge.jobs.stores import export_history, republish, restate_reports
from cellgauge.operators import alarms, reports
from cellgauge.operators.messages import with_event_time
from cellgauge.schemas import (
    ANOMALY_SCHEMA,
    ATTRIBUTE_SCHEMA,
    ENRICHED_KPI_SCHEMA,
    HISTORY_SCHEMA,
    KPI_REPORT_SCHEMA,
)
from cellgauge.sources.datasets import read_dataset
from cellgauge.sources.history_csv import read_kpi_history
from cellgauge.sources.hourly import read_hourly, write_hourly
from cellgauge.sources.tables import create_scratch_table
from cellgauge.sources.topics import FolderTopic
from cellgauge.sources.workspace import create_scratch_folder


def republish_kpi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every stored KPI report as a message."""
    kpi_reports = read_dataset(spark, data_dir, "kpi_reports", spread=True)
    return republish(
        kpi_reports,
        ENRICHED_KPI_SCHEMA,
        FolderTopic(spark, create_scratch_folder(spark)),
        "republished",
    )


def republish_anomaly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every stored anomaly report as a message."""
    anomaly_reports = read_dataset(spark, data_dir, "anomaly_reports", spread=True)
    return republish(
        anomaly_reports,
        ANOMALY_SCHEMA,
        FolderTopic(spark, create_scratch_folder(spark)),
        "republished",
    )


def read_hourly_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI reports partitioned by event hour, then read a time range spanning four partitions."""
    output_dir = create_scratch_folder(spark)
    write_hourly(read_dataset(spark, data_dir, "kpi_reports"), output_dir)
    reports_in_range = read_hourly(
        spark,
        output_dir,
        KPI_REPORT_SCHEMA,
        epoch_ms("2025-03-18 10:20"),
        epoch_ms("2025-03-18 13:40"),
    )
    return with_event_time(reports_in_range).select(
        "report_id",
        "event_hour",
        "start_time_ts",
        "ne_id",
        "kpi_name",
        "kpi_value",
        "city_name",
    )


def export_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the final value of every window as history CSV and read it back."""
    output_dir = create_scratch_folder(spark)
    export_history(read_dataset(spark, data_dir, "kpi_reports"), output_dir)
    return read_kpi_history(spark, output_dir)


def reenrich_kpi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the KPI reports with current inventory attributes and return each with its change count."""
    table = create_scratch_table(spark)
    inventory = read_dataset(spark, data_dir, "element_inventory")
    restate_reports(read_dataset(spark, data_dir, "kpi_reports"), inventory, table)
    return table.read().select(
        "report_id", *HISTORY_SCHEMA, *ATTRIBUTE_SCHEMA, "listed", "n_changed"
    )


def kpi_revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much superseded revisions bias each city's mean compared with using only final values."""
    return reports.compute_revision_bias(read_dataset(spark, data_dir, "kpi_reports"))


def approx_kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each KPI's percentiles for the map colour scale, per region and network-wide."""
    return reports.estimate_map_percentiles(
        read_dataset(spark, data_dir, "kpi_reports")
    )


def sleeping_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each element's downlink load per window with its city's, flagging idle elements with active peers."""
    return peers.detect_sleeping_elements(
        read_dataset(spark, data_dir, "kpi_reports"), "DL_DATA_VOLUME"
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each series' consecutive anomalous windows into episodes."""
    return alarms.find_anomaly_episodes(
        read_dataset(spark, data_dir, "anomaly_reports")
    )


def anomaly_hotspot_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by anomaly count for each region and day."""
    return alarms.find_hotspot_sites(read_dataset(spark, data_dir, "anomaly_reports"))


def anomaly_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each alarm to an incident by correlating alarms that are close in time and location."""
    inventory = read_dataset(spark, data_dir, "element_inventory")
    return alarms.correlate_incidents(
        read_dataset(spark, data_dir, "anomaly_reports"), inventory
    )
