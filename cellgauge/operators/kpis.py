"""Compute KPIs from counter readings.

Readings are joined to the operands of the enabled formulas and summed per operand, so any
number of KPIs costs one scan and one shuffle. Sums are exact decimals. A KPI row has only a
few readings, so map-side aggregation would hold most of a task's input in memory. Batch input
is therefore repartitioned by element and window first, with a partition count based on its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.exact import kpi_value
from cellgauge.functions.time import WINDOW_MS, period_start
from cellgauge.operators.catalog import (
    NUMERATOR,
    filter_enabled_kpis,
    explode_kpi_operands,
)
from cellgauge.operators.inventory import enrich_with_inventory
from cellgauge.operators.joins import join_lookup
from cellgauge.schemas import KPI_SCHEMA, KPI_KEY
from cellgauge.session import compute_task_count

SUM_COLUMNS = ("numerator_sum", "denominator_sum")
ELEMENT_WINDOW_KEY = ("ne_id", "start_time")


def match_counters(
    readings: DataFrame,
    catalog: DataFrame,
    window_ms: int = WINDOW_MS,
    carry: Sequence[str] = (),
    gather_by: Sequence[str] = (),
) -> DataFrame:
    """Join timestamped readings to the enabled formulas, returning one row per reading and operand.

    Counter code and vendor must both match exactly. ``start_time`` is truncated to the start of
    the reading's window. The join adds the KPI name, category, unit, ``is_numerator``
    and the catalog columns named in ``carry``.

    With ``gather_by``, batch input is counted and repartitioned by these columns, so a ``groupBy``
    that includes them needs no further shuffle and little memory. Streams are not repartitioned.
    """
    operands = explode_kpi_operands(filter_enabled_kpis(catalog)).select(
        "counter_code",
        F.col("vendor").alias("vendor_name"),
        (F.col("operand") == NUMERATOR).alias("is_numerator"),
        "kpi_name",
        "category",
        "unit",
        *carry,
    )
    timestamped = readings.where(F.col("start_time").isNotNull())
    timestamped = timestamped.withColumn(
        "start_time", period_start("start_time", window_ms)
    )
    if gather_by and not readings.isStreaming:
        timestamped = timestamped.repartition(
            compute_task_count(readings.sparkSession, readings.count()), *gather_by
        )
    return join_lookup(timestamped, operands, ["counter_code", "vendor_name"], "inner")


def operand_sum_aggregates() -> list[Column]:
    """Return aggregate expressions for the numerator and denominator sums of matched readings.

    A sum is null only if every row in the group belongs to that operand and has a null value.
    """
    value = F.col("counter_value").cast("decimal(28,0)")
    is_numerator = F.col("is_numerator")
    return [
        F.sum(F.when(is_numerator, value).otherwise(0)).alias("numerator_sum"),
        F.sum(F.when(~is_numerator, value).otherwise(0)).alias("denominator_sum"),
    ]


def rollup_sum_aggregates() -> list[Column]:
    """Return aggregate expressions that roll ``operand_sum_aggregates`` up to a coarser grain."""
    return [F.sum(name).alias(name) for name in SUM_COLUMNS]


def compute_operand_sums(matched: DataFrame) -> DataFrame:
    """Compute the numerator and denominator sums and their row counts per KPI key."""
    return matched.groupBy(*KPI_KEY).agg(
        *operand_sum_aggregates(),
        F.count_if("is_numerator").alias("n_numerator"),
        F.count_if(~F.col("is_numerator")).alias("n_denominator"),
    )


def with_kpi_value(sums: DataFrame) -> DataFrame:
    """Add ``kpi_value``, computed from ``unit`` and the two operand sums."""
    return sums.withColumn(
        "kpi_value", kpi_value(F.col("unit"), *map(F.col, SUM_COLUMNS))
    )


def compute_window_kpis(
    readings: DataFrame, catalog: DataFrame, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Compute every enabled KPI per element and window. Streaming queries keep the sums as state."""
    sums = (
        match_counters(readings, catalog, window_ms, gather_by=ELEMENT_WINDOW_KEY)
        .groupBy(*KPI_KEY)
        .agg(*operand_sum_aggregates())
    )
    return with_kpi_value(sums).select(*KPI_SCHEMA)


def compute_kpis(
    readings: DataFrame,
    catalog: DataFrame,
    inventory: DataFrame,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Run ``compute_window_kpis``, then add inventory attributes. Aggregating first keeps the join small."""
    return enrich_with_inventory(
        compute_window_kpis(readings, catalog, window_ms), inventory
    )
