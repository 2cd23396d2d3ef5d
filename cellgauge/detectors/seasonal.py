"""Flag values that are anomalous for their hour of day, which value-only detectors miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.time import hour_of_day
from cellgauge.operators.groups import GroupedRows
from cellgauge.operators.series import VALIDATION, in_split, with_training_moments

_TOLERANCE = 1e-9


def detect_seasonal_anomalies(points: GroupedRows, sigmas: float = 3.0) -> DataFrame:
    """Return the validation points, flagging those that deviate from the training mean for their hour of day."""
    hourly_groups = with_training_moments(
        points.subdivide(hour=hour_of_day("start_time"))
    )
    is_anomaly = (
        F.abs(F.col("kpi_value") - F.col("train_mean"))
        > sigmas * F.col("train_std") + _TOLERANCE
    )
    return hourly_groups.where(in_split(VALIDATION)).rows.select(
        *points.keys,
        "pos",
        "start_time",
        "kpi_value",
        F.col("n_train").alias("n_baseline"),
        F.col("train_mean").alias("baseline_mean"),
        F.col("train_std").alias("baseline_std"),
        F.coalesce(is_anomaly, F.lit(False)).alias("anomaly"),
    )
