"""Profile KPI series: counts, summary statistics, distribution, gaps and drift. All results are exact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.exact import percentage
from cellgauge.functions.time import (
    DAY_MS,
    HOUR_MS,
    WINDOW_MS,
    hour_of_day,
    is_weekend,
    period_start,
)
from cellgauge.operators.catalog import filter_enabled_kpis
from cellgauge.operators.groups import (
    GroupedRows,
    group_sum,
    per_part,
    previous_non_null,
    running_sum,
)
from cellgauge.operators.percentiles import percentile, rank_values, with_percentiles
from cellgauge.operators.series import (
    TRAIN,
    split_chronologically,
    clean_points,
    in_split,
    drop_null_values,
    number_points,
    select_series,
)
from cellgauge.schemas import SERIES_KEY

_FENCE_TOLERANCE = 1e-9


def _count_aggregates() -> dict[str, Column]:
    n_rows = F.count("*")
    n_nulls = n_rows - F.count("kpi_value")
    null_pct = percentage(n_nulls, n_rows, 2).cast("decimal(5,2)")
    return {"n_rows": n_rows, "n_nulls": n_nulls, "null_pct": null_pct}


def _time_span_aggregates() -> dict[str, Column]:
    return {"first_time": F.min("start_time"), "last_time": F.max("start_time")}


def _summary_aggregates() -> dict[str, Column]:
    return {
        "mean_value": F.avg("kpi_value"),
        "std_value": F.stddev_samp("kpi_value"),
        "min_value": F.min("kpi_value"),
        "q1": percentile("kpi_value", 25),
        "median_value": percentile("kpi_value", 50),
        "q3": percentile("kpi_value", 75),
        "max_value": F.max("kpi_value"),
    }


def summarize_series(series: GroupedRows) -> DataFrame:
    """Return the row count, non-null count and time span of each series."""
    return series.aggregate(
        n_rows=F.count("*"), n_values=F.count("kpi_value"), **_time_span_aggregates()
    )


def summarize_nulls(series: GroupedRows) -> DataFrame:
    """Return the count and percentage of null values per series."""
    return series.aggregate(**_count_aggregates())


def has_nulls(series: GroupedRows) -> DataFrame:
    """Flag series that contain null values, as a check after interpolation."""
    return series.aggregate(has_nulls=F.bool_or(F.col("kpi_value").isNull()))


def describe_series(series: GroupedRows) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each series."""
    return rank_values(series, "kpi_value").aggregate(
        n_values=F.count("kpi_value"), **_summary_aggregates()
    )


def profile_series(series: GroupedRows) -> DataFrame:
    """Compute counts, time span and summary statistics in one pass.

    ``nulls_remain`` flags series with leading nulls, which interpolation cannot fill.
    """
    first_non_null_time = F.min(
        F.when(F.col("kpi_value").isNotNull(), F.col("start_time"))
    )
    nulls_remain = ~first_non_null_time.eqNullSafe(F.min("start_time"))
    ranked = rank_values(series, "kpi_value")
    return ranked.aggregate(
        **_count_aggregates(),
        **_time_span_aggregates(),
        **_summary_aggregates(),
        nulls_remain=nulls_remain,
    )


@per_part
def histogram(series: GroupedRows, bins: int = 30) -> DataFrame:
    """Count values in equal-width bins over each series' range, including empty bins.

    The last bin includes its upper edge, and a constant series gets a range of 1.
    """
    with_range = drop_null_values(series).join_totals(
        lo=F.min("kpi_value"), hi=F.max("kpi_value")
    )
    lo = F.col("lo")
    hi = F.col("hi")
    bin_no = F.col("bin_no")
    padding = F.when(lo == hi, 0.5).otherwise(0.0)
    assigned_bin = F.least(
        F.lit(bins - 1),
        F.floor(F.try_divide(bins * (F.col("kpi_value") - lo), hi - lo)),
    )
    padded = with_range.subdivide(lo=lo - padding, hi=hi + padding)
    non_empty_bins = padded.subdivide(bin_no=assigned_bin.cast("int")).aggregate(
        n_values=F.count("*")
    )
    counts = F.map_from_entries(F.collect_list(F.struct("bin_no", "n_values")))
    bin_counts = padded.using(non_empty_bins).aggregate(counts=counts)
    return bin_counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        *series.keys,
        "bin_no",
        (lo + bin_no * (hi - lo) / bins).alias("bin_low"),
        (lo + (bin_no + 1) * (hi - lo) / bins).alias("bin_high"),
        F.zeroifnull(F.try_element_at("counts", bin_no)).alias("n_values"),
    )


def mark_outliers(series: GroupedRows, whis: float = 1.5) -> GroupedRows:
    """Add the quartiles and ``side``: -1 below the lower IQR fence, 1 above the upper, otherwise 0."""
    quartiles = with_percentiles(
        drop_null_values(series), "kpi_value", q1=25, median_value=50, q3=75
    )
    value = F.col("kpi_value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    side = (
        F.when(value < q1 - whis * (q3 - q1) - _FENCE_TOLERANCE, -1)
        .when(value > q3 + whis * (q3 - q1) + _FENCE_TOLERANCE, 1)
        .otherwise(0)
    )
    return quartiles.with_columns(side=side)


def compute_box_stats(marked: GroupedRows) -> DataFrame:
    """Compute box plot statistics from the output of ``mark_outliers``. Whiskers never end inside the box."""
    side = F.col("side")
    inlier_value = F.when(side == 0, F.col("kpi_value"))
    return marked.aggregate(
        n_values=F.count("*"),
        q1=F.max("q1"),
        median_value=F.max("median_value"),
        q3=F.max("q3"),
        low_whisker=F.least(F.min(inlier_value), F.max("q1")),
        high_whisker=F.greatest(F.max(inlier_value), F.max("q3")),
        n_low_outliers=F.count_if(side < 0),
        n_high_outliers=F.count_if(side > 0),
    )


def compute_daily_profile(series: GroupedRows) -> DataFrame:
    """Compute the mean and percentiles per hour of day, separately for weekdays and weekends."""
    by_hour = drop_null_values(series).subdivide(
        weekend=is_weekend("start_time"), hour_of_day=hour_of_day("start_time")
    )
    return rank_values(by_hour, "kpi_value").aggregate(
        n_values=F.count("*"),
        mean_value=F.avg("kpi_value"),
        p05=percentile("kpi_value", 5),
        median_value=percentile("kpi_value", 50),
        p95=percentile("kpi_value", 95),
    )


@per_part
def gaps(series: GroupedRows, window_ms: int = WINDOW_MS) -> DataFrame:
    """Find runs of missing or null windows between two covered windows (those with a non-null value).

    Missing windows are never materialized. Existing windows are grouped by the preceding covered
    window, so each group holds a gap's null windows and the covered window that ends it.
    """
    window = F.col("window")
    windows = series.spread().select(
        period_start("start_time", window_ms).alias("window"),
        F.col("kpi_value").isNotNull().alias("covered"),
    )
    covered_window = F.when(F.col("covered"), window)
    lagged = windows.scan(
        [window, ~F.col("covered")],
        gap_start=previous_non_null(covered_window + window_ms),
        last=previous_non_null(window),
    )
    # Deduplicate to the first row per window. Covered rows sort first, so they take precedence.
    lagged = lagged.where(~F.col("last").eqNullSafe(window))
    # Most covered windows directly follow another one and belong to no gap, so filter them out early.
    gap_windows = lagged.where(
        F.expr("gap_start IS NOT NULL AND (gap_start < window OR NOT covered)")
    )
    candidate_gaps = gap_windows.subdivide(gap_start=F.col("gap_start")).aggregate(
        gap_end=F.max(covered_window),
        n_null_windows=F.count_if(covered_window.isNull()),
    )
    n_windows = F.expr(f"(gap_end - gap_start) DIV {window_ms}").alias("n_windows")
    closed_gaps = candidate_gaps.where("gap_end IS NOT NULL")
    return closed_gaps.select(
        *series.keys, "gap_start", "gap_end", n_windows, "n_null_windows"
    )


def find_busy_hours(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find each day's four consecutive windows with the highest sum, for additive (``simple``) KPIs.

    A day has at most 96 windows, so group size is bounded regardless of data volume.
    """
    additive_kpis = filter_enabled_kpis(catalog).where(F.col("unit") == "simple")
    points = select_series(
        clean_points(history).where("kpi_value IS NOT NULL"), kpi_names=additive_kpis
    )
    windows = points.groupBy(*SERIES_KEY, period_start("start_time").alias("window"))
    windows = windows.agg(F.max("kpi_value").alias("value"))
    windows = windows.withColumn("day_start", period_start("window", DAY_MS))
    day_spec = Window.partitionBy(*SERIES_KEY, "day_start").orderBy("window")
    max_offset = HOUR_MS // WINDOW_MS - 1
    is_contiguous = (
        F.lead("window", max_offset).over(day_spec)
        == F.col("window") + max_offset * WINDOW_MS
    )
    hour_sum = sum(
        (F.lead("value", i + 1).over(day_spec) for i in range(max_offset)),
        F.col("value"),
    )
    rolling_sums = windows.withColumn("hour_sum", F.when(is_contiguous, hour_sum))
    daily_peaks = rolling_sums.groupBy(*SERIES_KEY, "day_start").agg(
        F.max_by("window", F.struct("hour_sum", -F.col("window"))).alias("busy_start"),
        F.max("hour_sum").alias("busy_value"),
        F.sum("value").alias("day_total"),
    )
    return daily_peaks.where(F.col("busy_value").isNotNull())


@per_part
def drift(series: GroupedRows) -> DataFrame:
    """Compare each series' recent values with its training values.

    ``ks_distance`` is the two-sample Kolmogorov-Smirnov statistic, and
    ``outside_share`` is the fraction of recent values outside the training range.
    """
    points = drop_null_values(split_chronologically(number_points(series)))
    value = F.col("kpi_value")
    train_count = F.col("train")
    recent_count = F.col("recent")
    value_counts = points.subdivide(kpi_value=value).aggregate(
        train=F.count_if(in_split(TRAIN)), recent=F.count_if(~in_split(TRAIN))
    )
    cumulative_counts = series.using(value_counts).scan(
        ["kpi_value"],
        train_seen=running_sum(train_count),
        recent_seen=running_sum(recent_count),
        all_train=group_sum(train_count),
        all_recent=group_sum(recent_count),
    )
    is_out_of_range = F.expr("train_seen = 0 OR train_seen - train = all_train")
    return cumulative_counts.where(
        F.expr("all_train > 0 AND all_recent > 0")
    ).aggregate(
        n_train=F.sum(train_count),
        n_recent=F.sum(recent_count),
        train_mean=F.sum(value * train_count) / F.sum(train_count),
        recent_mean=F.sum(value * recent_count) / F.sum(recent_count),
        ks_distance=F.expr(
            "max(abs(train_seen / all_train - recent_seen / all_recent))"
        ),
        outside_share=F.sum(F.when(is_out_of_range, recent_count).otherwise(0))
        / F.sum(recent_count),
    )
