"""Aggregate anomalous reports into episodes, hotspots and incidents for network operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.functions import geo
from cellgauge.functions.time import DAY_MS, WINDOW_MS, period_start
from cellgauge.operators.components import connected_components
from cellgauge.operators.groups import GroupedRows, row_position
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.proximity import cube_index, find_connected_cubes
from cellgauge.operators.ranking import get_latest_records, top_n
from cellgauge.schemas import POINT_KEY, REPORT_ORDER, SERIES_KEY
from cellgauge.sources.workspace import checkpoint_rows


def get_latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return the latest report per series and window, with ``start_time`` truncated to the window start."""
    valid_reports = reports.where(
        " AND ".join(f"{name} IS NOT NULL" for name in POINT_KEY)
    )
    windowed = valid_reports.withColumn("start_time", period_start("start_time"))
    projected = windowed.select(
        *POINT_KEY, *REPORT_ORDER, "kpi_value", "anomaly", *columns
    )
    return get_latest_records(projected, POINT_KEY, REPORT_ORDER).drop(*REPORT_ORDER)


def find_anomaly_episodes(reports: DataFrame) -> DataFrame:
    """Find runs of consecutive anomalous windows in each series.

    Uses gaps and islands: time and row position advance together within a run, so their difference identifies it.
    """
    anomalies = checkpoint_rows(get_latest_reports(reports).where("anomaly"))
    numbered = GroupedRows.measure(anomalies, SERIES_KEY).scan(
        ["start_time"], pos=row_position()
    )
    runs = numbered.subdivide(run=F.col("start_time") - F.col("pos") * WINDOW_MS)
    return runs.aggregate(
        episode_start=F.min("start_time"),
        episode_end=F.max("start_time") + WINDOW_MS,
        n_windows=F.count("*"),
        min_value=F.min("kpi_value"),
        max_value=F.max("kpi_value"),
    ).drop("run")


def find_hotspot_sites(reports: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` sites by anomaly count for each region and day."""
    latest_reports = get_latest_reports(reports, "comunity_name", "location_id")
    latest_reports = latest_reports.where(
        "kpi_value IS NOT NULL AND comunity_name IS NOT NULL AND location_id IS NOT NULL"
    )
    day = period_start("start_time", DAY_MS).alias("day_start")
    site_stats = latest_reports.groupBy(day, "comunity_name", "location_id").agg(
        F.count("*").alias("n_reports"),
        F.count_if("anomaly").alias("n_anomalies"),
        F.count_distinct(F.when(F.col("anomaly"), F.col("ne_id"))).alias("n_elements"),
    )
    group_keys = ["day_start", "comunity_name"]
    n_anomalies = F.col("n_anomalies")
    ranked = top_n(
        site_stats.where(n_anomalies > 0),
        group_keys,
        [-n_anomalies, F.col("location_id")],
        n,
    )
    anomaly_share = (n_anomalies / F.col("n_reports")).alias("anomaly_share")
    return ranked.select(
        *group_keys,
        "place",
        "location_id",
        "n_reports",
        "n_anomalies",
        "n_elements",
        anomaly_share,
    )


def correlate_incidents(
    reports: DataFrame, inventory: DataFrame, radius_km: float = 3.0
) -> DataFrame:
    """Assign each alarm to an incident, identified by the incident's earliest alarm.

    An alarm is a (network element, window) pair with an anomalous report. Alarms in the same or
    adjacent windows are linked if they belong to the same element or are within ``radius_km``.
    Each connected component of the resulting graph is an incident.
    """
    max_chord_km = geo.chord_km(radius_km)
    alarms = checkpoint_rows(_locate_alarms(reports, inventory, max_chord_km))
    # Alarms with the same place and window are all linked, so collapse them into one node. Node ids are
    # assigned in place order to preserve locality during graph contraction.
    nodes = alarms.select("place", "slot").distinct().orderBy("place", "slot")
    nodes = checkpoint_rows(nodes.withColumn("node", F.monotonically_increasing_id()))
    alarms = join_lookup(alarms, nodes, ["place", "slot"], "inner")

    next_window = nodes.select(
        "place", (F.col("slot") - 1).alias("slot"), F.col("node").alias("b")
    )
    temporal_edges = nodes.join(next_window, ["place", "slot"]).select(
        F.col("node").alias("a"), "b"
    )
    spatial_edges = find_connected_cubes(
        alarms.where("point IS NOT NULL"), max_chord_km
    )
    labelled_alarms = join_lookup(
        alarms,
        connected_components(temporal_edges.unionByName(spatial_edges)),
        ["node"],
    )
    incident = F.coalesce("component", "node").alias("incident")
    return _add_incident_summaries(
        checkpoint_rows(labelled_alarms.select("ne_id", "window_start", incident))
    )


def _add_incident_summaries(labelled_alarms: DataFrame) -> DataFrame:
    element_stats = labelled_alarms.groupBy("incident", "ne_id").agg(
        F.min("window_start").alias("first"), F.count("*").alias("n")
    )
    summaries = element_stats.groupBy("incident").agg(
        F.min("first").alias("incident_start"),
        F.min(F.struct("first", "ne_id"))["ne_id"].alias("incident_ne_id"),
        F.sum("n").alias("n_alarms"),
        F.count("*").alias("n_elements"),
    )
    return join_lookup(labelled_alarms, checkpoint_rows(summaries), ["incident"]).drop(
        "incident"
    )


def _locate_alarms(
    reports: DataFrame, inventory: DataFrame, max_chord_km: float
) -> DataFrame:
    """Return distinct alarms. ``place`` is the element's grid cube, or its id if it has no valid position."""
    anomalies = reports.where(
        "anomaly AND ne_id IS NOT NULL AND start_time IS NOT NULL"
    )
    alarms = anomalies.select(
        "ne_id", period_start("start_time").alias("window_start")
    ).distinct()
    is_placeholder = (F.col("latitude") == 0) & (F.col("longitude") == 0)
    positions = inventory.where(geo.is_within_bounds(geo.WORLD) & ~is_placeholder)
    located_alarms = join_lookup(
        alarms,
        positions.select("ne_id", geo.cartesian_point().alias("point")),
        ["ne_id"],
    )
    cube_key = cube_index("point", max_chord_km).cast("string")
    element_key = F.concat(F.lit("element "), "ne_id")
    location_key = F.when(F.col("point").isNotNull(), cube_key).otherwise(element_key)
    return located_alarms.withColumns(
        {"place": location_key, "slot": F.expr(f"window_start DIV {WINDOW_MS}")}
    )
