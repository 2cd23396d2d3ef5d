"""Data quality audits for the counter feed: dropped, duplicate, late and missing readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions.time import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WINDOW_MS,
    in_range,
    period_start,
    to_epoch_ms,
)
from cellgauge.operators.catalog import explode_kpi_operands
from cellgauge.operators.groups import GroupedRows, group_sum, running_sum
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.kpis import ELEMENT_WINDOW_KEY, match_counters
from cellgauge.schemas import KPI_KEY, SUM_TYPE
from cellgauge.sources.workspace import checkpoint_rows

_READING_KEY = (
    "ne_id",
    "ne_type",
    "counter_code",
    "vendor_name",
    "granularity",
    "start_time",
)

# Theta sketches of 2**14 hashes are exact up to that many items and accurate to within 0.8% above it.
_HLL_LG_CONFIG_K = 14
# A frequent-items sketch of this size has a count error below 0.1% of its input size.
_MAX_TRACKED_ELEMENTS = 4096


def find_unmatched_counters(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the counters that no enabled formula uses, with the reason and the number of dropped readings."""
    counter_keys = ["vendor_name", "counter_code"]
    operands = explode_kpi_operands(catalog.withColumnRenamed("vendor", "vendor_name"))
    usage = operands.groupBy(*counter_keys).agg(
        F.bool_or(F.col("enabled").eqNullSafe(True)).alias("used")
    )
    known_vendors = operands.select(
        "vendor_name", F.lit(True).alias("known_vendor")
    ).distinct()
    unmatched = join_lookup(readings, usage, counter_keys).where(
        ~F.col("used").eqNullSafe(True)
    )
    unmatched_stats = unmatched.groupBy(*counter_keys, "used").agg(
        F.count("*").alias("n_readings"),
        F.count_distinct("ne_id").alias("n_elements"),
        F.max("received_at").alias("last_received"),
    )
    reason = (
        F.when(
            F.col("vendor_name").isNull() | F.col("counter_code").isNull(),
            "missing_key",
        )
        .when(F.col("known_vendor").isNull(), "unknown_vendor")
        .when(F.col("used").isNotNull(), "not_enabled")
        .otherwise("unknown_counter")
    )
    return unmatched_stats.join(known_vendors, "vendor_name", "left").select(
        *counter_keys,
        reason.alias("reason"),
        "n_readings",
        "n_elements",
        "last_received",
    )


def count_zero_causes(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count rows per vendor, KPI and cause, separating measured values from zeros due to missing data."""
    value = F.col("counter_value").cast("decimal(28,0)")
    is_numerator = F.col("is_numerator")
    kpis = match_counters(readings, catalog, gather_by=ELEMENT_WINDOW_KEY).groupBy(
        *KPI_KEY
    )
    kpis = kpis.agg(
        F.sum(F.when(is_numerator, value)).alias("num"),
        F.sum(F.when(~is_numerator, value)).alias("den"),
    )
    is_rate = F.col("unit").eqNullSafe("rate")
    is_simple = F.col("unit").eqNullSafe("simple")
    cause = (
        F.when(~is_rate & ~is_simple, "unknown_unit")
        .when(is_rate & F.col("den").isNull(), "no_denominator")
        .when(is_rate & (F.col("den") == 0), "zero_denominator")
        .when(F.col("num").isNull(), "no_numerator")
        .when(F.col("num") == 0, "measured_zero")
        .otherwise("nonzero")
    )
    group_keys = ("vendor_name", "kpi_name")
    cause_counts = kpis.groupBy(*group_keys, cause.alias("cause")).agg(
        F.count("*").alias("n_kpi_rows")
    )
    total_rows = F.sum("n_kpi_rows").over(Window.partitionBy(*group_keys))
    return cause_counts.withColumn("share", F.col("n_kpi_rows") / total_rows)


def check_feed_completeness(
    readings: DataFrame, inventory: DataFrame, start: int, end: int
) -> DataFrame:
    """Classify each element as ``unlisted``, ``silent``, ``incomplete`` or ``complete`` for a period."""
    period_readings = readings.where(
        F.col("ne_id").isNotNull() & in_range("start_time", start, end)
    )
    # Pack the windows into 64-bit bitmaps, one bit each, so that few rows per element are shuffled.
    window_index = f"((start_time - {start - start % WINDOW_MS}) DIV {WINDOW_MS})"
    bitmaps = period_readings.groupBy("ne_id", F.expr(f"{window_index} DIV 64")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST({window_index} % 64 AS int))")).alias(
            "windows"
        ),
        F.min("granularity").alias("granularity"),
        F.max("start_time").alias("last_time"),
    )
    element_stats = bitmaps.groupBy("ne_id").agg(
        F.sum(F.bit_count("windows")).alias("n_windows"),
        F.min("granularity").alias("granularity"),
        F.max("last_time").alias("last_time"),
    )

    def count_periods(length_ms: int) -> int:
        return (end - 1) // length_ms - start // length_ms + 1

    n_windows = F.zeroifnull("n_windows")
    n_expected = F.when(F.col("granularity") == 60, count_periods(HOUR_MS)).otherwise(
        count_periods(WINDOW_MS)
    )
    status = (
        F.when(F.col("listed").isNull(), "unlisted")
        .when(n_windows == 0, "silent")
        .when(n_windows < n_expected, "incomplete")
        .otherwise("complete")
    )
    return element_stats.join(
        inventory.withColumn("listed", F.lit(True)), "ne_id", "full"
    ).select(
        "ne_id",
        status.alias("feed_status"),
        n_windows.alias("n_windows"),
        n_expected.alias("n_expected"),
        "last_time",
        "operative_state",
        "city_name",
    )


def count_duplicate_readings(readings: DataFrame) -> DataFrame:
    """Count exact duplicates and value conflicts for each element with duplicate reading keys."""
    value_counts = readings.groupBy(*_READING_KEY, "counter_value").count()
    n_duplicates = F.col("count") - 1
    duplicate_total = F.when(
        n_duplicates > 0, F.col("counter_value").cast("decimal(19,0)") * n_duplicates
    )
    key_stats = value_counts.groupBy(*_READING_KEY).agg(
        F.sum("count").alias("n_readings"),
        F.sum(n_duplicates).alias("n_copies"),
        F.sum(duplicate_total).alias("copied_total"),
        F.count("counter_value").alias("n_values"),
    )
    element_stats = key_stats.groupBy("ne_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum("n_copies").alias("n_copies"),
        F.zeroifnull(F.sum("copied_total")).cast(SUM_TYPE).alias("copied_total"),
        F.count_if(F.col("n_values") > 1).alias("n_conflicting_slots"),
        F.count("*").alias("n_slots"),
    )
    return element_stats.where(F.col("n_readings") > F.col("n_slots")).drop("n_slots")


def profile_lateness(readings: DataFrame) -> DataFrame:
    """Compute exact arrival delay percentiles per feed, measured from the end of each reading's window."""
    feed_keys = ("vendor_name", "granularity")
    arrival_ms = to_epoch_ms("received_at")
    delay = F.col("delay")
    count = F.col("count")
    delay_counts = (
        readings.where(F.col("start_time").isNotNull())
        .groupBy(
            *feed_keys,
            (arrival_ms - period_start("start_time") - WINDOW_MS).alias("delay"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(arrival_ms < F.col("start_time")).alias("n_future"),
        )
    )
    cumulative = GroupedRows.measure(checkpoint_rows(delay_counts), feed_keys).scan(
        ["delay"], seen=running_sum(count), n=group_sum(count)
    )
    percentile_conditions = {
        f"p{p}_ms": F.col("seen") * 100 >= F.col("n") * p for p in (50, 95, 99)
    }
    late_conditions = {
        f"n_over_{minutes}_min": delay > minutes * MINUTE_MS for minutes in (15, 60)
    }
    return cumulative.aggregate(
        n_readings=F.sum(count),
        **{
            name: F.min(F.when(condition, delay))
            for name, condition in percentile_conditions.items()
        },
        max_ms=F.max(delay),
        **{
            name: F.sum(F.when(condition, count).otherwise(0))
            for name, condition in late_conditions.items()
        },
        n_future=F.sum("n_future"),
    )


def estimate_reporting_elements(readings: DataFrame) -> DataFrame:
    """Estimate the number of distinct elements and counter series per vendor, by hour and by day.

    Sketches are built once per hour, and daily estimates come from the union of the hourly sketches.
    """
    sketch_keys = {
        "n_elements": F.xxhash64("ne_id"),
        "n_series": F.xxhash64("ne_id", "counter_code"),
    }
    hourly_sketches = (
        readings.where(
            "ne_id IS NOT NULL AND counter_code IS NOT NULL AND start_time IS NOT NULL"
        )
        .groupBy(period_start("start_time", HOUR_MS).alias("hour"), "vendor_name")
        .agg(
            F.count("*").alias("n_readings"),
            *(
                F.theta_sketch_agg(key, _HLL_LG_CONFIG_K).alias(name)
                for name, key in sketch_keys.items()
            ),
        )
    )
    period_sketches = hourly_sketches.withColumn(
        "day", period_start("hour", DAY_MS)
    ).unpivot(
        ["vendor_name", "n_readings", *sketch_keys],
        ["hour", "day"],
        "grain",
        "period_start",
    )
    return period_sketches.groupBy("grain", "period_start", "vendor_name").agg(
        F.sum("n_readings").alias("n_readings"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _HLL_LG_CONFIG_K)).alias(
                name
            )
            for name in sketch_keys
        ),
    )


def find_heavy_hitters(readings: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the elements whose estimated share of their vendor's readings exceeds ``min_share``.

    Each task shuffles one fixed-size sketch per vendor, regardless of the number of elements.
    """
    k = int(1 / min_share) + 1
    vendor_stats = (
        readings.where("vendor_name IS NOT NULL AND ne_id IS NOT NULL")
        .groupBy("vendor_name")
        .agg(
            F.count("*").alias("n_vendor"),
            F.expr(f"approx_top_k(ne_id, {k}, {max(k, _MAX_TRACKED_ELEMENTS)})").alias(
                "leaders"
            ),
        )
    )
    candidates = vendor_stats.select(
        "vendor_name", "n_vendor", F.inline("leaders").alias("ne_id", "n_estimated")
    )
    heavy_hitters = candidates.where(
        F.col("n_estimated") > min_share * F.col("n_vendor")
    )
    return heavy_hitters.select("vendor_name", "ne_id", "n_vendor", "n_estimated")
