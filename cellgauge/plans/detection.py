"""Plans that train, apply and evaluate anomaly detectors on the KPI history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.detectors import (
    clipping,
    evaluation,
    forest,
    linear,
    lof,
    reconstruction,
    seasonal,
    shapes,
    supplied,
)
from cellgauge.jobs import training
from cellgauge.operators.series import (
    TEST,
    TRAIN,
    VALIDATION,
    in_split,
    prepare_series,
    standardize,
    to_series,
)
from cellgauge.sources.datasets import read_dataset
from cellgauge.sources.tables import create_scratch_table
from cellgauge.sources.workspace import create_scratch_folder
from cellgauge.streaming.scoring import prepare_scoring_input

TRAFFIC_KPI = "DL_DATA_VOLUME"
_POINT_COLUMNS = ("pos", "start_time", "kpi_value")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "kpi_history")


def train_series_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and validate an Isolation Forest for every series."""
    model_table = training.forest_table(spark, create_scratch_folder(spark))
    return training.train_forests(
        _read_history(spark, data_dir), model_table, create_scratch_table(spark)
    )


def counters_to_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a KPI history from the stored counters, then fit, save and validate an Isolation Forest per series."""
    readings, catalog = (
        read_dataset(spark, data_dir, name)
        for name in ("counter_readings", "kpi_catalog")
    )
    history_table = training.history_table(spark, create_scratch_folder(spark))
    model_table = training.forest_table(spark, create_scratch_folder(spark))
    return training.train_from_counters(
        readings, catalog, create_scratch_folder(spark), history_table, model_table
    )


def refresh_series_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the history, then merge in the KPI messages and refit the affected series."""
    history_table = training.history_table(spark, create_scratch_folder(spark))
    model_table = training.forest_table(spark, create_scratch_folder(spark))
    history_table.replace(_read_history(spark, data_dir))
    training.save_forests(history_table.read(), model_table)
    return training.refresh_forests(
        read_dataset(spark, data_dir, "kpi_messages", spread=True),
        history_table,
        model_table,
    )


def forest_point_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each point with the score and anomaly flag from its series' Isolation Forest."""
    scored = forest.fit_and_score(
        prepare_series(_read_history(spark, data_dir)).drop("n_rows")
    )
    return (
        scored.where(F.col("cutoff").isNotNull())
        .select(*_POINT_COLUMNS, "score", "cutoff", "anomaly")
        .rows
    )


def forest_alarm_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value ranges that each series' Isolation Forest flags as anomalous."""
    train_points = prepare_series(_read_history(spark, data_dir)).where(in_split(TRAIN))
    return forest.alarm_ranges(forest.fit_isolation_forest(train_points))


def forest_contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forest's cutoff and alarms at contamination rates of 1, 2, 5 and 10%."""
    points = prepare_series(_read_history(spark, data_dir)).where(~in_split(TEST))
    return forest.sweep_contamination(
        forest.fit_and_score(points.select("pos", "kpi_value", "split_name"))
    )


def lof_training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a Local Outlier Factor model for every series, and read it back."""
    table = create_scratch_table(spark)
    table.replace(
        lof.fit_lof(
            prepare_series(_read_history(spark, data_dir))
            .where(in_split(TRAIN))
            .select(*_POINT_COLUMNS)
        ).rows
    )
    return table.read()


def lof_novelty_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Local Outlier Factor of each validation point against the training points."""
    points = (
        prepare_series(_read_history(spark, data_dir))
        .where(~in_split(TEST))
        .select(*_POINT_COLUMNS, "split_name")
    )
    return (
        lof.fit_and_score(points)
        .where(F.col("cutoff").isNotNull())
        .drop("split_name")
        .rows
    )


def point_error_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation points with a point autoencoder that clips z-scores to [-2, 2]."""
    points = standardize(prepare_series(_read_history(spark, data_dir)))
    points = points.where(in_split(VALIDATION) & F.col("train_varies")).select(
        *_POINT_COLUMNS, "z"
    )
    reconstructed = reconstruction.reconstruct(points, supplied.clipping_autoencoder())
    return reconstruction.point_error_anomalies(reconstructed).rows


def sequence_error_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one-day validation windows with a sequence autoencoder that reconstructs them as hourly means."""
    segments = reconstruction.training_strips(
        standardize(prepare_series(_read_history(spark, data_dir)))
    )
    reconstructed = reconstruction.reconstruct_windows(
        segments, supplied.block_mean_autoencoder()
    )
    return reconstruction.sequence_error_anomalies(reconstructed).rows


def linear_autoencoder_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one-day validation windows using their series' top eight principal components."""
    return linear.detect_linear_anomalies(
        standardize(prepare_series(_read_history(spark, data_dir)))
    ).rows


def lstm_autoencoder_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation points with an LSTM autoencoder trained on their series."""
    return training.train_point_autoencoders(
        _read_history(spark, data_dir), create_scratch_table(spark)
    )


def conv_autoencoder_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score one-day validation windows with a convolutional autoencoder trained on their series."""
    return training.train_sequence_autoencoders(
        _read_history(spark, data_dir), create_scratch_table(spark)
    )


def compare_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the anomaly counts and agreement of four detectors on each series' validation points."""
    model = supplied.clipping_autoencoder()
    return training.compare_on_validation(
        _read_history(spark, data_dir), model, create_scratch_table(spark)
    )


def planted_spike_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each point detector's recall on synthetic spikes and outages injected into the test split."""
    points = (
        standardize(prepare_series(_read_history(spark, data_dir)))
        .where(~in_split(VALIDATION))
        .pinned()
    )
    return evaluation.evaluate_synthetic_recall(points, supplied.clipping_autoencoder())


def seasonal_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score validation points against the training baseline for the same hour of day."""
    return seasonal.detect_seasonal_anomalies(
        prepare_series(_read_history(spark, data_dir))
    )


def sigma_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation after removing three-sigma outliers."""
    return clipping.sigma_clip(to_series(_read_history(spark, data_dir)))


def daily_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign elements to four clusters by daily traffic profile and save the centroids."""
    assignments, centroids = shapes.cluster_profiles(
        shapes.compute_daily_profiles(_read_history(spark, data_dir), TRAFFIC_KPI)
    )
    create_scratch_table(spark).replace(centroids)
    return assignments


def select_scoring_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scoring columns from the traffic messages of elements present in the KPI history."""
    messages = read_dataset(spark, data_dir, "kpi_messages", spread=True)
    return prepare_scoring_input(
        messages, ne_ids=_read_history(spark, data_dir), kpi_names=[TRAFFIC_KPI]
    )


def score_with_supplied_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every KPI report with a supplied model that flags values outside (0, 1000000]."""
    reports = read_dataset(spark, data_dir, "kpi_reports")
    reports = reports.select(
        "report_id", "start_time", "ne_id", "kpi_name", "kpi_value"
    )
    return supplied.score_with(reports, supplied.range_rule(0, 1_000_000))
