"""Detect anomalies by comparing each element with its peers in the same city, without a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.time import period_start
from cellgauge.operators.groups import GroupedRows
from cellgauge.operators.percentiles import with_percentiles
from cellgauge.operators.ranking import get_latest_records
from cellgauge.schemas import REPORT_ORDER
from cellgauge.sources.workspace import checkpoint_rows

_PEER_KEY = ("window_start", "province_name", "city_name")
_TOLERANCE = 1e-9


def detect_sleeping_elements(
    reports_df: DataFrame, kpi_name: str, threshold: float = 0.1
) -> DataFrame:
    """Flag windows in which an element still reports a traffic KPI but carries almost no traffic.

    Return one row per element and window, using the latest revision. ``load_ratio`` is the value
    divided by the element's own median (``usual_value``), making large and small elements comparable.
    An element is ``sleeping`` if its ratio is below ``threshold * peer_ratio``, where ``peer_ratio``
    is the city's median ratio in that window, so low night-time traffic raises no alarm.

    Reports without a city have no peers and are never flagged. Null and negative values are
    excluded, as are elements whose median is 0. Medians are exact.
    """
    latest_df = checkpoint_rows(_get_latest_loads(reports_df, kpi_name))
    ratios_df = with_percentiles(
        GroupedRows.measure(latest_df, ["ne_id"]), "load", usual_value=50
    ).rows.where("usual_value > 0")
    ratios_df = ratios_df.withColumn("load_ratio", F.try_divide("load", "usual_value"))
    ratios_df = ratios_df.withColumn(
        "placed_ratio", F.when(F.col("city_name").isNotNull(), F.col("load_ratio"))
    )

    peer_groups = GroupedRows.measure(latest_df, _PEER_KEY).using(
        ratios_df.drop("load")
    )
    peer_stats = with_percentiles(
        peer_groups, "placed_ratio", peer_ratio=50
    ).with_totals(n_peers=F.count("placed_ratio"))
    is_sleeping = F.col("load_ratio") < threshold * F.col("peer_ratio") - _TOLERANCE
    metric_columns = ("kpi_value", "usual_value", "load_ratio", "n_peers", "peer_ratio")
    return peer_stats.rows.select(
        "ne_id",
        *_PEER_KEY,
        *metric_columns,
        F.coalesce(is_sleeping, F.lit(False)).alias("sleeping"),
    )


def _get_latest_loads(reports_df: DataFrame, kpi_name: str) -> DataFrame:
    traffic_df = reports_df.where(F.col("kpi_name") == kpi_name).where(
        "ne_id IS NOT NULL AND start_time IS NOT NULL"
    )
    windowed_df = traffic_df.withColumn("window_start", period_start("start_time"))
    windowed_df = windowed_df.select("ne_id", *_PEER_KEY, "kpi_value", *REPORT_ORDER)
    latest_df = get_latest_records(
        windowed_df, ["ne_id", "window_start"], REPORT_ORDER
    ).drop(*REPORT_ORDER)
    return latest_df.where("kpi_value >= 0").withColumn(
        "load", F.col("kpi_value").cast("double")
    )
