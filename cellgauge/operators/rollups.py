"""Roll KPIs up to coarser grains. Rates are recomputed from summed counters, never averaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.time import DAY_MS, HOUR_MS, WINDOW_MS, period_start
from cellgauge.operators.inventory import (
    enrich_with_inventory,
    select_inventory_attributes,
)
from cellgauge.operators.kpis import (
    ELEMENT_WINDOW_KEY,
    SUM_COLUMNS,
    match_counters,
    rollup_sum_aggregates,
    operand_sum_aggregates,
    with_kpi_value,
)
from cellgauge.operators.ranking import top_n
from cellgauge.session import compute_task_count

_KPI_GROUP_COLUMNS = ("kpi_name", "category", "unit")
_AREA_COLUMNS = ("comunity_name", "province_name", "city_name")


def roll_up_by_time(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute hourly and daily KPIs per element, with the number of contributing 15-minute windows."""
    # A bitmask with one bit per quarter hour counts distinct windows without a second shuffle.
    quarter_bit = F.expr(
        f"shiftleft(1, CAST(pmod(start_time, {HOUR_MS}) DIV {WINDOW_MS} AS int))"
    )
    with_hour = readings.withColumn("hour", period_start("start_time", HOUR_MS))
    hourly_sums = (
        match_counters(with_hour, catalog, gather_by=["ne_id", "hour"])
        .groupBy("hour", "ne_id", *_KPI_GROUP_COLUMNS)
        .agg(
            *operand_sum_aggregates(),
            F.bit_count(F.bit_or(quarter_bit)).alias("n_windows"),
        )
        .withColumn("day", period_start("hour", DAY_MS))
    )
    keys = ("grain", "period_start", "ne_id", *_KPI_GROUP_COLUMNS)
    period_sums = hourly_sums.unpivot(
        ["ne_id", *_KPI_GROUP_COLUMNS, *SUM_COLUMNS, "n_windows"],
        ["hour", "day"],
        *keys[:2],
    )
    period_sums = period_sums.repartition(
        compute_task_count(readings.sparkSession, readings.count()),
        "ne_id",
        "period_start",
    )
    period_sums = period_sums.groupBy(*keys).agg(
        *rollup_sum_aggregates(), F.sum("n_windows").alias("n_windows")
    )
    return with_kpi_value(period_sums).select(*keys, "kpi_value", "n_windows")


def roll_up_by_area(
    readings: DataFrame, catalog: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Compute hourly KPIs at city, province, region and network level, across vendors.

    Each element belongs to one city, so after aggregating to one row per element,
    distinct element counts are additive across levels, like the counters.
    """
    hourly_keys = ("hour_start", *_KPI_GROUP_COLUMNS)
    matched = match_counters(readings, catalog, HOUR_MS, gather_by=ELEMENT_WINDOW_KEY)
    element_sums = (
        matched.withColumnRenamed("start_time", "hour_start")
        .groupBy("ne_id", *hourly_keys)
        .agg(*operand_sum_aggregates())
    )
    city_sums = enrich_with_inventory(element_sums, inventory, _AREA_COLUMNS).groupBy(
        *_AREA_COLUMNS, *hourly_keys
    )
    city_sums = city_sums.agg(
        *rollup_sum_aggregates(), F.count("ne_id").alias("n_elements")
    )
    area_level = (
        F.when(F.grouping("city_name") == 0, "city")
        .when(F.grouping("province_name") == 0, "province")
        .when(F.grouping("comunity_name") == 0, "region")
        .otherwise("network")
    )
    grouping_sets = [
        [*_AREA_COLUMNS[:depth], *hourly_keys]
        for depth in range(len(_AREA_COLUMNS) + 1)
    ]
    area_sums = city_sums.groupingSets(grouping_sets, *_AREA_COLUMNS, *hourly_keys).agg(
        area_level.alias("area_level"),
        *rollup_sum_aggregates(),
        F.sum("n_elements").alias("n_elements"),
    )
    return with_kpi_value(area_sums).select(
        "area_level", *_AREA_COLUMNS, *hourly_keys, "kpi_value", "n_elements"
    )


def find_top_and_bottom_elements(
    readings: DataFrame, catalog: DataFrame, inventory: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top and bottom ``n`` elements for each rate KPI over all readings, with their rank.

    Ties go to the element with the larger denominator, whose rate is more reliable.
    """
    rate_kpis = catalog.where((F.col("unit") == "rate") & F.col("kpi_name").isNotNull())
    matched = match_counters(readings.where(F.col("ne_id").isNotNull()), rate_kpis)
    sums = matched.groupBy("kpi_name", "unit", "ne_id").agg(*operand_sum_aggregates())
    element_rates = with_kpi_value(sums.where(F.col("denominator_sum") > 0))
    with_side = element_rates.withColumn(
        "side", F.explode(F.lit(["highest", "lowest"]))
    )
    sort_key = F.when(F.col("side") == "highest", -F.col("kpi_value")).otherwise(
        F.col("kpi_value")
    )
    ranked = top_n(
        with_side,
        ["kpi_name", "side"],
        [sort_key, -F.col("denominator_sum"), F.col("ne_id")],
        n,
    )
    location_cols = ("city_name", "location_id")
    return ranked.join(
        select_inventory_attributes(inventory, location_cols), "ne_id", "left"
    ).select(
        "kpi_name",
        "side",
        "place",
        "ne_id",
        "kpi_value",
        "denominator_sum",
        *location_cols,
    )
