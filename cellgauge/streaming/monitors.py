"""Streaming monitors that maintain tables of anomaly severity, feed outages and reconstruction errors."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.detectors.reconstruction import reconstruct_windows, window_errors
from cellgauge.functions.time import (
    DAY_MS,
    HOUR_MS,
    WINDOW_MS,
    from_epoch_ms,
    period_start,
)
from cellgauge.operators.dashboard import anomaly_tiles
from cellgauge.operators.groups import (
    GroupedRows,
    next_non_null,
    group_sum,
    preceding_max,
)
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.messages import decode_anomalies, get_latest_points
from cellgauge.operators.ranking import get_latest_records, top_n
from cellgauge.operators.sequences import DAY_STEPS, cut_strips
from cellgauge.operators.series import clean_points, number_points
from cellgauge.schemas import (
    HISTORY_SCHEMA,
    KPI_VALUE_TYPE,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    POINT_KEY,
    SERIES_KEY,
    to_ddl,
)
from cellgauge.session import compute_task_count
from cellgauge.sources.tables import FolderTable
from cellgauge.sources.workspace import checkpoint_rows
from cellgauge.streaming.runner import Run, start_foreach_batch

_TILE_KEY_SCHEMA = {
    "range_start": "bigint",
    "kpi_name": "string",
    "city_name": "string",
}
_TILE_SCHEMA = {
    **_TILE_KEY_SCHEMA,
    "n_reports": "bigint",
    "min_value": KPI_VALUE_TYPE,
    "mean_value": "double",
    "max_value": KPI_VALUE_TYPE,
    "n_anomalies": "bigint",
    "severity": "string",
}
_COVERAGE_INTERVAL_SCHEMA = {
    "ne_id": "string",
    "heard_from": "bigint",
    "heard_until": "bigint",
    "heard_again": "bigint",
}
_POINT_SCHEMA = {
    **HISTORY_SCHEMA,
    **{name: MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER},
}
_TAIL_POINT_SCHEMA = {
    name: dtype for name, dtype in _POINT_SCHEMA.items() if name not in SERIES_KEY
}
_TAIL_SCHEMA = {
    **{name: HISTORY_SCHEMA[name] for name in SERIES_KEY},
    "tail": f"array<struct<{to_ddl(_TAIL_POINT_SCHEMA)}>>",
}


def severity_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table of anomaly tiles maintained by ``stream_severity``."""
    return FolderTable(spark, path, _TILE_SCHEMA, keys=tuple(_TILE_KEY_SCHEMA))


def stream_severity(
    messages: DataFrame, tiles: FolderTable, run: Run, hours: int = 6
) -> StreamingQuery:
    """Upsert anomaly tiles per KPI and city over sliding windows that start on each hour."""
    scored = decode_anomalies(messages).where(
        "start_time IS NOT NULL AND kpi_name IS NOT NULL"
    )
    hour_start = period_start("start_time", HOUR_MS)
    range_starts = F.sequence(
        F.try_subtract(hour_start, F.lit((hours - 1) * HOUR_MS)),
        hour_start,
        F.lit(HOUR_MS),
    )
    tile_updates = anomaly_tiles(
        scored.withColumn("range_start", F.explode(range_starts)), tiles.keys
    )
    return start_foreach_batch(
        tile_updates, tiles.upsert, run, default_interval="30 seconds", stateful=True
    )


def coverage_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table of reporting intervals per network element; ``heard_again`` is the next interval's start."""
    return FolderTable(
        spark, path, _COVERAGE_INTERVAL_SCHEMA, keys=("ne_id", "heard_from")
    )


def read_outages(coverage: FolderTable) -> DataFrame:
    """Return the gaps between each network element's coverage intervals."""
    return (
        coverage.read()
        .where("heard_again IS NOT NULL")
        .selectExpr(
            "ne_id",
            "heard_until AS outage_start",
            "heard_again AS outage_end",
            f"(heard_again - heard_until) DIV {WINDOW_MS} AS n_windows",
        )
    )


def stream_outages(
    readings: DataFrame,
    coverage: FolderTable,
    run: Run,
    min_gap_ms: int = HOUR_MS,
    max_delay_ms: int = 48 * HOUR_MS,
) -> StreamingQuery:
    """Track outages per network element, updating or retracting them as late readings arrive.

    A gap can only shrink, so gaps shorter than ``min_gap_ms`` are discarded immediately.
    The table therefore holds one row per element and outage, however long the feed runs.
    """

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming = checkpoint_rows(
            batch.distinct().withColumn("heard_until", F.col("heard_from") + WINDOW_MS)
        )
        if not coverage.exists():
            coverage.replace(_merge_intervals(incoming, min_gap_ms), label)
            return
        existing = checkpoint_rows(
            coverage.read().join(
                incoming.select("ne_id").distinct(), "ne_id", "left_semi"
            )
        )
        merged = checkpoint_rows(
            _merge_intervals(
                incoming.unionByName(existing.drop("heard_again")), min_gap_ms
            )
        )
        obsolete = existing.join(merged, list(coverage.keys), "left_anti")
        coverage.upsert(merged.subtract(existing), label, retract=obsolete)

    arrival_us = F.unix_micros("received_at")
    start_us = F.unix_micros(from_epoch_ms("start_time"))
    is_valid = F.col("ne_id").isNotNull() & start_us.between(
        arrival_us - 1000 * max_delay_ms, arrival_us
    )
    windows = readings.where(is_valid).select(
        "ne_id", period_start("start_time").alias("heard_from")
    )
    return start_foreach_batch(windows, process_batch, run)


def _merge_intervals(intervals: DataFrame, min_gap_ms: int) -> DataFrame:
    """Merge each network element's intervals that overlap or are less than ``min_gap_ms`` apart."""
    interval_end = F.col("heard_until")
    prev_max_end = F.col("reach")
    by_element = GroupedRows.measure(intervals, ["ne_id"]).with_totals(
        last=F.max(interval_end)
    )
    with_prev_end = by_element.scan(["heard_from"], reach=preceding_max(interval_end))
    interval_starts = with_prev_end.where(
        prev_max_end.isNull() | (F.col("heard_from") - prev_max_end >= min_gap_ms)
    )
    with_next_start = interval_starts.scan(
        ["heard_from"], next=next_non_null(F.struct("heard_from", "reach"))
    )
    return with_next_start.select(
        "heard_from",
        F.coalesce("next.reach", "last").alias("heard_until"),
        F.col("next.heard_from").alias("heard_again"),
    ).rows


def point_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table with one value per series and timestamp. Points seeded from history have no message id."""
    return FolderTable(
        spark, path, _POINT_SCHEMA, keys=POINT_KEY, time_column="start_time"
    )


def error_table(spark: SparkSession, path: str) -> FolderTable:
    """Return the table of errors written by ``stream_window_errors``, keyed by each window's last point."""
    schema = {
        **{name: HISTORY_SCHEMA[name] for name in (*POINT_KEY, "kpi_value")},
        "mae": "double",
    }
    return FolderTable(spark, path, schema, keys=POINT_KEY)


def seed_points(history: DataFrame, points: FolderTable) -> None:
    """Initialize the point table from historical data, unless it already exists."""
    if not points.exists():
        cleaned = (
            clean_points(history)
            .dropna()
            .withColumn("day", period_start("start_time", DAY_MS))
        )
        # Duplicate points are rare, so partial aggregation before the shuffle would only waste memory.
        partitioned = cleaned.repartition(
            compute_task_count(points.spark, history.count()), *SERIES_KEY, "day"
        )
        deduplicated = partitioned.groupBy(*POINT_KEY, "day").agg(
            F.max("kpi_value").alias("kpi_value")
        )
        points.replace(
            deduplicated.withColumns(dict.fromkeys(MESSAGE_ORDER, F.lit(None)))
        )


def stream_window_errors(
    messages: DataFrame,
    model: Any,
    points: FolderTable,
    errors: FolderTable,
    run: Run,
    steps: int = DAY_STEPS,
) -> StreamingQuery:
    """Upsert a sequence autoencoder's reconstruction error for the window ending at each message's point.

    The last two windows of points per series are cached in a small tail table, which is the only table
    an on-time batch reads. A point too late for that cache triggers a read of the full point table
    and recomputes all later windows of its series.
    """
    keys, tail_size = list(SERIES_KEY), 2 * steps
    tails = FolderTable(
        points.spark, f"{points.path}/_tails-{tail_size}", _TAIL_SCHEMA, keys=SERIES_KEY
    )
    if not tails.exists():
        tails.replace(_collect_series_tails(points.read(), tail_size))

    def read_required_points(earliest: DataFrame) -> DataFrame:
        """Read the stored points needed to recompute the windows and tail of each affected series."""
        affected = checkpoint_rows(earliest.join(tails.read().hint("merge"), keys))
        n_preceding = F.size(
            F.filter("tail", lambda point: point["start_time"] < F.col("since"))
        )
        is_on_time = (n_preceding >= steps - 1) | (F.size("tail") < tail_size)
        recent = affected.where(is_on_time).select(*keys, F.inline("tail"))
        late_series = affected.where(~is_on_time).drop("tail")
        if late_series.isEmpty():
            return recent
        stored = join_lookup(points.read(), late_series, keys, "inner")
        lookback = top_n(
            stored.where("start_time < since"), keys, [-F.col("start_time")], tail_size
        )
        return recent.unionByName(
            lookback.select(*_POINT_SCHEMA).union(
                stored.where("start_time >= since").select(*_POINT_SCHEMA)
            )
        )

    def process_batch(batch: DataFrame, label: str) -> None:
        incoming = checkpoint_rows(get_latest_points(batch))
        earliest = checkpoint_rows(
            incoming.groupBy(*keys).agg(F.min("start_time").alias("since"))
        )
        merged = get_latest_records(
            read_required_points(earliest).unionByName(incoming),
            POINT_KEY,
            MESSAGE_ORDER,
        )
        merged = checkpoint_rows(join_lookup(merged, earliest, keys, "inner"))
        n_before = group_sum((F.col("start_time") < F.col("since")).cast("int"))
        numbered = number_points(
            GroupedRows.measure(merged, SERIES_KEY), n_before=n_before
        )
        # Windows that end before the earliest incoming point are unchanged.
        strips = cut_strips(
            numbered.where(F.col("pos") > F.col("n_before") - steps + 1),
            "kpi_value",
            steps,
        )
        windows = window_errors(reconstruct_windows(strips, model, steps))
        windows = windows.select(F.col("end_time").alias("start_time"), "mae").rows
        streamed_points = merged.where("msg_id IS NOT NULL AND start_time >= since")
        errors.upsert(windows.join(streamed_points, list(POINT_KEY)), label)
        points.upsert(
            streamed_points.join(incoming, list(POINT_KEY), "left_semi"), label
        )
        tails.upsert(_collect_series_tails(merged, tail_size), label)

    return start_foreach_batch(
        messages, process_batch, run, default_interval="30 seconds"
    )


def _collect_series_tails(points: DataFrame, tail_size: int) -> DataFrame:
    latest_points = top_n(points, SERIES_KEY, [-F.col("start_time")], tail_size)
    return latest_points.groupBy(*SERIES_KEY).agg(
        F.collect_list(F.struct(*_TAIL_POINT_SCHEMA)).alias("tail")
    )
