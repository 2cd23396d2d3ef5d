"""Profiling and preprocessing queries for the time series in the KPI history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.time import from_epoch_ms
from cellgauge.operators import profile, series
from cellgauge.operators.groups import GroupedRows
from cellgauge.operators.sequences import sliding_sequences
from cellgauge.sources.datasets import read_dataset
from cellgauge.sources.history_csv import read_kpi_history, write_kpi_history
from cellgauge.sources.tables import create_scratch_table
from cellgauge.sources.workspace import checkpoint_rows, create_scratch_folder

_POINT_COLUMNS = ("pos", "start_time", "kpi_value")


def _read_series(spark: SparkSession, data_dir: str) -> GroupedRows:
    return series.to_series(read_dataset(spark, data_dir, "kpi_history"))


def profile_kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI history to CSV, read it back, and profile each series."""
    csv_dir = create_scratch_folder(spark)
    write_kpi_history(
        read_dataset(spark, data_dir, "kpi_history", spread=True), csv_dir
    )
    return profile.profile_series(
        series.to_series(checkpoint_rows(read_kpi_history(spark, csv_dir)))
    )


def series_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins over the value range of each series."""
    return profile.histogram(_read_series(spark, data_dir))


def series_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each series and write the outliers to a scratch table."""
    flagged_series = profile.mark_outliers(_read_series(spark, data_dir)).pinned()
    create_scratch_table(spark).replace(
        flagged_series.where(F.col("side") != 0).select("start_time", "kpi_value").rows
    )
    return profile.compute_box_stats(flagged_series)


def series_head_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest 5% of each series for a trend preview."""
    head = series.take_earliest_fraction(_read_series(spark, data_dir))
    return head.select(
        "pos", from_epoch_ms("start_time").alias("start_time_ts"), "kpi_value"
    ).rows


def series_interpolate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in each series using time-based linear interpolation."""
    return (
        series.interpolate_time(_read_series(spark, data_dir))
        .select(*_POINT_COLUMNS, "origin")
        .rows
    )


def series_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each point to a chronological train, validation or test split."""
    split_series = series.split_chronologically(
        series.number_points(_read_series(spark, data_dir))
    )
    return split_series.select(*_POINT_COLUMNS, "split_name").rows


def series_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each preprocessed point using its series' training statistics."""
    scaled_series = series.standardize(
        series.prepare_series(read_dataset(spark, data_dir, "kpi_history"))
    )
    return scaled_series.select(
        *_POINT_COLUMNS, "split_name", "train_mean", "train_std", "z"
    ).rows


def series_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sliding windows of 96 consecutive values after dropping nulls."""
    return sliding_sequences(
        series.number_points(series.drop_null_values(_read_series(spark, data_dir)))
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals of missing data in each series."""
    return profile.gaps(_read_series(spark, data_dir))


def series_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly weekday and weekend profiles for each series."""
    return profile.compute_daily_profile(_read_series(spark, data_dir))


def series_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily busy hour of each traffic series using a sliding window."""
    catalog_df = read_dataset(spark, data_dir, "kpi_catalog")
    return profile.find_busy_hours(
        read_dataset(spark, data_dir, "kpi_history"), catalog_df
    )


def series_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between the training and recent values of each series."""
    return profile.drift(_read_series(spark, data_dir))
