"""Clean, interpolate, split and standardize all KPI series at once.

Each series is one group of a ``GroupedRows``, so these steps chain without recomputing group
sizes. Together they cost one shuffle and one sort unless a series is oversized.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.groups import (
    GroupedRows,
    WindowScan,
    next_non_null,
    group_sum,
    row_position,
    previous_non_null,
)
from cellgauge.operators.joins import join_lookup
from cellgauge.schemas import SERIES_KEY
from cellgauge.sources.workspace import checkpoint_rows

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

ValueFilter = Collection[str] | DataFrame | None


def select_series(
    kpis: DataFrame, ne_ids: ValueFilter = None, kpi_names: ValueFilter = None
) -> DataFrame:
    """Filter rows by element and KPI name. ``None`` matches everything, including nulls.

    Each filter is a collection of values, or a DataFrame of any size that has the column.
    """
    for column, allowed_values in (("kpi_name", kpi_names), ("ne_id", ne_ids)):
        if isinstance(allowed_values, DataFrame):
            kpis = join_lookup(
                kpis,
                checkpoint_rows(allowed_values.select(column).distinct()),
                [column],
                "left_semi",
            )
        elif allowed_values is not None:
            kpis = kpis.where(F.col(column).isin(list(allowed_values)))
    return kpis


def clean_points(history: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Select keys, time and value, dropping rows with a null key or time. NaN and infinities become null."""
    value = F.col("kpi_value").cast("double")
    valid_points = history.where(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "start_time"))
    )
    return valid_points.select(
        *keys, "start_time", F.when(F.abs(value) < math.inf, value).alias("kpi_value")
    )


def to_series(history: DataFrame, keys: Sequence[str] = SERIES_KEY) -> GroupedRows:
    """Clean the history and group it into series. Duplicate rows and null values are kept."""
    return GroupedRows.measure(clean_points(history, keys), keys)


def drop_null_values(series: GroupedRows) -> GroupedRows:
    """Drop points whose ``kpi_value`` is null."""
    return series.where(F.col("kpi_value").isNotNull())


def number_points(series: GroupedRows, **scans: WindowScan) -> GroupedRows:
    """Add the 1-based ``pos``, ordered by time and then value with nulls last, and the series' ``n_rows``."""
    order_by = ["start_time", F.coalesce("kpi_value", F.lit(math.inf))]
    return series.scan(
        order_by, pos=row_position(), n_rows=group_sum(F.lit(1)), **scans
    )


def take_earliest_fraction(series: GroupedRows, fraction: float = 0.05) -> GroupedRows:
    """Return the earliest ``fraction`` of each series, rounding the row count down."""
    decimal_fraction = F.lit(fraction).cast("decimal(13,12)")
    return number_points(series).where(
        F.col("pos") <= F.col("n_rows") * decimal_fraction
    )


def interpolate_time(series: GroupedRows) -> GroupedRows:
    """Number the points and fill null values by linear interpolation over time.

    ``origin`` records each value's source: ``measured``, ``interpolated``, ``held``
    (forward-filled after the last value) or ``missing`` (left null before the first value).
    """
    value = F.col("kpi_value")
    time = F.col("start_time")
    point = F.when(
        value.isNotNull(), F.struct(time.alias("time"), value.alias("value"))
    )
    numbered = number_points(
        series, before=previous_non_null(point), after=next_non_null(point)
    )
    prev_point = F.col("before")
    next_point = F.col("after")
    weighted_delta = (next_point["value"] - prev_point["value"]) * (
        time - prev_point["time"]
    )
    interpolated = prev_point["value"] + weighted_delta / (
        next_point["time"] - prev_point["time"]
    )
    origin = (
        F.when(value.isNotNull(), "measured")
        .when(prev_point.isNull(), "missing")
        .when(next_point.isNull(), "held")
        .otherwise("interpolated")
    )
    filled = numbered.with_columns(
        kpi_value=F.coalesce(value, interpolated, prev_point["value"]), origin=origin
    )
    return filled.drop("before", "after")


def split_chronologically(
    numbered: GroupedRows, train_percent: int = 70
) -> GroupedRows:
    """Add ``split_name``, assigning the earliest ``train_percent`` of each series to training.

    The rest is split evenly between validation and test. Training and validation sizes are rounded down.
    """
    n_train = F.expr(f"n_rows * {int(train_percent)} DIV 100")
    n_validation = F.shiftright(F.col("n_rows") - n_train, 1)
    pos = F.col("pos")
    split_name = (
        F.when(pos <= n_train, TRAIN)
        .when(pos <= n_train + n_validation, VALIDATION)
        .otherwise(TEST)
    )
    return numbered.with_columns(split_name=split_name)


def in_split(*split_names: str) -> Column:
    """Return a predicate that matches rows in any of the given splits."""
    return F.col("split_name").isin(*split_names)


def prepare_series(history: DataFrame, keys: Sequence[str] = SERIES_KEY) -> GroupedRows:
    """Build the input for every detector: clean, interpolate and split the series, then drop leading nulls."""
    return drop_null_values(
        split_chronologically(interpolate_time(to_series(history, keys)))
    ).drop("origin")


def with_training_moments(points: GroupedRows) -> GroupedRows:
    """Add ``n_train``, ``train_mean``, the sample standard deviation ``train_std`` and ``train_varies``."""
    train_value = F.when(in_split(TRAIN), F.col("kpi_value"))
    with_stats = points.with_totals(
        n_train=F.count(train_value),
        train_mean=F.avg(train_value),
        train_std=F.stddev_samp(train_value),
        _least=F.min(train_value),
        _greatest=F.max(train_value),
    )
    # Use exact moments for constant training values, since summation can introduce rounding error.
    has_variance = F.coalesce(F.col("_least") < F.col("_greatest"), F.lit(False))
    return with_stats.with_columns(
        train_mean=F.when(has_variance, F.col("train_mean")).otherwise(F.col("_least")),
        train_std=F.col("train_std") * has_variance.cast("int"),
        train_varies=has_variance,
    ).drop("_least", "_greatest")


def standardize(points: GroupedRows) -> GroupedRows:
    """Add the training moments and the z-score ``z``, which is null unless the training values vary."""
    return with_training_moments(points).with_columns(z=z_score())


def z_score() -> Column:
    """Return the z-score of ``kpi_value``, using the columns added by ``with_training_moments``."""
    scaled = F.try_divide(F.col("kpi_value") - F.col("train_mean"), F.col("train_std"))
    return F.when(F.col("train_varies"), scaled)
