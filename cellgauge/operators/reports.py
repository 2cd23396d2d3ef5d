"""Queries over the append-only KPI store, in which a window may have several revisions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.exact import mean
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.ranking import get_latest_records
from cellgauge.schemas import HISTORY_SCHEMA, KPI_KEY, POINT_KEY, REPORT_ORDER
from cellgauge.sources.workspace import checkpoint_rows

_SKETCH_ACCURACY = 2000


def get_final_history(reports: DataFrame) -> DataFrame:
    """Return the latest revision of each point, in the history schema used for training."""
    points = reports.where(" AND ".join(f"{name} IS NOT NULL" for name in POINT_KEY))
    points = points.select(*POINT_KEY, *REPORT_ORDER, F.col("kpi_value").cast("double"))
    return get_latest_records(points, POINT_KEY, REPORT_ORDER).select(*HISTORY_SCHEMA)


def compute_revision_bias(reports: DataFrame) -> DataFrame:
    """Compare the dashboard mean (all revisions) with the mean of final revisions, per KPI and city."""
    valid_reports = reports.where("start_time IS NOT NULL AND kpi_name IS NOT NULL")
    valid_reports = valid_reports.select(
        *KPI_KEY, *REPORT_ORDER, "city_name", "kpi_value"
    )
    final_reports = get_latest_records(
        valid_reports, KPI_KEY, REPORT_ORDER
    ).withColumnRenamed("kpi_value", "final_value")
    combined = valid_reports.unionByName(final_reports, allowMissingColumns=True)
    city_stats = combined.groupBy("kpi_name", "city_name").agg(
        F.count("kpi_value").alias("n_reports"),
        mean(F.sum("kpi_value"), F.count("kpi_value")).alias("shown_mean"),
        F.count("final_value").alias("n_final"),
        mean(F.sum("final_value"), F.count("final_value")).alias("final_mean"),
    )
    return city_stats.where(F.col("n_reports") > 0)


def estimate_map_percentiles(
    reports: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of every KPI per region and network-wide, with a rank error within 0.05%.

    Spark's sketch stores doubles, and many large decimals can round to the same double. A second
    pass therefore counts the values around each estimate to map it back to a reported decimal value.
    """
    group_cols = ("area_level", "comunity_name", "kpi_name")
    valid_reports = reports.where("kpi_name IS NOT NULL AND kpi_value IS NOT NULL")
    areas = F.expr("stack(2, 'region', comunity_name, 'network', NULL)").alias(
        *group_cols[:2]
    )
    values = valid_reports.select(areas, "kpi_name", "kpi_value").select(
        F.struct(*group_cols).alias("area"), "kpi_value"
    )
    value = F.col("kpi_value")
    double_value = F.col("kpi_value").cast("double")
    sketch = F.percentile_approx(
        double_value, [p / 100 for p in percents], _SKETCH_ACCURACY
    )
    estimates = checkpoint_rows(
        values.groupBy("area").agg(
            F.count("*").alias("n_values"), sketch.alias("estimates")
        )
    )

    # Values between two estimates share one bucket, whose null kpi_value sorts before the upper estimate.
    band = F.size(
        F.filter("estimates", lambda estimate: estimate < double_value)
    ).alias("band")
    candidate = F.when(F.array_contains("estimates", double_value), value).alias(
        "kpi_value"
    )
    buckets = (
        join_lookup(values, estimates, ["area"])
        .groupBy(*estimates.columns, band, candidate)
        .count()
    )
    buckets = buckets.withColumn(
        "rank",
        F.sum("count").over(Window.partitionBy("area").orderBy("band", "kpi_value")),
    )

    def resolve_estimate(i: int, percent: int) -> Column:
        matching_value = F.when(double_value == F.col("estimates")[i], value)
        at_or_above_rank = F.when(
            100 * F.col("rank") >= percent * F.col("n_values"), matching_value
        )
        return F.struct(
            F.lit(percent).alias("pct"),
            F.coalesce(F.min(at_or_above_rank), F.max(matching_value)).alias(
                "estimate"
            ),
        )

    resolved = buckets.groupBy("area", "n_values").agg(
        F.array(*starmap(resolve_estimate, enumerate(percents))).alias("found")
    )
    return resolved.select("area.*", "n_values", F.inline("found")).select(
        *group_cols, "pct", "n_values", "estimate"
    )
