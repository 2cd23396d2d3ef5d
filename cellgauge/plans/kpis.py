"""Plans that compute KPIs and feed audits from the stored counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.functions.time import epoch_ms, to_epoch_ms
from cellgauge.jobs.kpi_table import (
    RUNNING_KPI,
    build_kpi_table,
    delivery_outcomes,
    kpi_table,
    merge_counters,
)
from cellgauge.operators import feed_audits, rollups
from cellgauge.operators.kpis import (
    ELEMENT_WINDOW_KEY,
    match_counters,
    compute_operand_sums,
)
from cellgauge.operators.messages import decode_counters
from cellgauge.schemas import COUNTER_SCHEMA
from cellgauge.sources.datasets import read_dataset
from cellgauge.sources.workspace import create_scratch_folder

COUNTER_PERIOD = (epoch_ms("2025-03-21 18:00"), epoch_ms("2025-03-22 06:00"))
LATE_DELIVERY_FROM = epoch_ms("2025-03-22 03:00")


def _read_counters_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    readings = read_dataset(spark, data_dir, "counter_readings")
    return readings, read_dataset(spark, data_dir, "kpi_catalog")


def batch_counter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of all enabled 15-minute KPIs, enriched with element attributes."""
    table = kpi_table(spark, create_scratch_folder(spark))
    inventory = read_dataset(spark, data_dir, "element_inventory")
    build_kpi_table(*_read_counters_and_catalog(spark, data_dir), inventory, table)
    return table.read()


def merge_late_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the KPIs of an initial batch, merge in late-arriving counters, and return the merge outcomes."""
    readings, catalog = _read_counters_and_catalog(spark, data_dir)
    table = kpi_table(spark, create_scratch_folder(spark), RUNNING_KPI)
    is_late = to_epoch_ms("received_at") >= LATE_DELIVERY_FROM
    merge_counters(readings.where(~is_late), catalog, table, "first")
    merge_counters(readings.where(is_late), catalog, table, "late")
    return delivery_outcomes(table, "late")


def decode_counter_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every counter message into a typed reading, flagging malformed messages."""
    messages = read_dataset(spark, data_dir, "counter_messages", spread=True)
    return decode_counters(messages).select(
        "msg_id", "readable", *COUNTER_SCHEMA, "event_time"
    )


def kpi_operand_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numerator and denominator sums for every 15-minute KPI."""
    return compute_operand_sums(
        match_counters(
            *_read_counters_and_catalog(spark, data_dir), gather_by=ELEMENT_WINDOW_KEY
        )
    )


def kpi_time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly and daily KPIs per element."""
    return rollups.roll_up_by_time(*_read_counters_and_catalog(spark, data_dir))


def kpi_area_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly KPIs at city, province, region and network level."""
    inventory = read_dataset(spark, data_dir, "element_inventory")
    return rollups.roll_up_by_area(
        *_read_counters_and_catalog(spark, data_dir), inventory
    )


def kpi_extreme_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten elements for each rate KPI."""
    inventory = read_dataset(spark, data_dir, "element_inventory")
    return rollups.find_top_and_bottom_elements(
        *_read_counters_and_catalog(spark, data_dir), inventory
    )


def kpi_zero_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count KPI rows by cause, separating measured zeros from zeros due to missing data."""
    return feed_audits.count_zero_causes(*_read_counters_and_catalog(spark, data_dir))


def unmatched_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters that match no enabled formula, with the reason for each."""
    readings = read_dataset(spark, data_dir, "counter_readings")
    return feed_audits.find_unmatched_counters(
        readings, read_dataset(spark, data_dir, "kpi_catalog")
    )


def element_feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag elements with no readings, missing windows or no inventory record during ``COUNTER_PERIOD``."""
    readings = read_dataset(spark, data_dir, "counter_readings")
    inventory = read_dataset(spark, data_dir, "element_inventory")
    return feed_audits.check_feed_completeness(readings, inventory, *COUNTER_PERIOD)


def repeated_readings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and conflicting readings per element."""
    return feed_audits.count_duplicate_readings(
        read_dataset(spark, data_dir, "counter_readings")
    )


def counter_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's arrival delay, measured from the end of each reading's window."""
    return feed_audits.profile_lateness(
        read_dataset(spark, data_dir, "counter_readings")
    )


def approx_reporting_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct reporting elements and counter series per vendor, hour and day."""
    return feed_audits.estimate_reporting_elements(
        read_dataset(spark, data_dir, "counter_readings")
    )


def approx_heavy_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: elements that produce a disproportionate share of their vendor's readings."""
    return feed_audits.find_heavy_hitters(
        read_dataset(spark, data_dir, "counter_readings")
    )
