"""Queries for the KPI and anomaly dashboards.

Panels count every report, including revisions. ``within`` lists additional grouping
columns: a panel is computed for each combination of their values in a single query.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.functions import geo
from cellgauge.functions.exact import mean_desc_sort_keys, mean
from cellgauge.functions.time import WINDOW_MS, in_range, period_start
from cellgauge.operators.ranking import top_n
from cellgauge.sources.workspace import checkpoint_rows

OTHER = "Other"
_TOP_N = 10
KPI_CONTROLS = ("category", "kpi_name", "city_name", "location_id", "ne_id")
ANOMALY_CONTROLS = ("category", "kpi_name", "ne_id", "city_name")


@dataclass(frozen=True)
class View:
    """A dashboard's filter selections and its time range ``[start, end)`` in epoch ms.

    A control with no selection matches every value, including null.
    """

    choices: Mapping[str, Collection[str]] = field(default_factory=dict)
    start: int | None = None
    end: int | None = None

    def accepts(self, controls: Collection[str]) -> Column:
        """Return a predicate for reports that match the selections of all the given controls."""
        predicates = (
            F.col(name).isin(list(self.choices[name]))
            for name in controls
            if self.choices.get(name)
        )
        return reduce(lambda left, right: left & right, predicates, F.lit(True))

    def covers(self) -> Column:
        """Return a predicate for reports in the time range."""
        return in_range("start_time", self.start, self.end)

    def buckets(self, interval_ms: int) -> range:
        """Return the start times of the epoch-aligned buckets that overlap the time range."""
        if self.start is None or self.end is None:
            raise ValueError("a trend needs a view with a start and an end")
        return range(self.start - self.start % interval_ms, self.end, interval_ms)


def filter_by_view(reports: DataFrame, view: View) -> DataFrame:
    """Return the reports with a non-null value that match the view's filters and time range."""
    return reports.where(
        F.col("kpi_value").isNotNull() & view.covers() & view.accepts(view.choices)
    )


def _drop_incomplete(reports: DataFrame, *columns: str) -> DataFrame:
    return reports.where(
        " AND ".join(f"{name} IS NOT NULL" for name in ("kpi_value", *columns))
    )


def _mean_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_reports"),
        mean(F.sum("kpi_value"), F.count("*")).alias("mean_value"),
    ]


def _subtotal_aggregates() -> list[Column]:
    return [F.count("*").alias("n_reports"), F.sum("kpi_value").alias("total")]


def _n_anomalies() -> Column:
    return F.count_if("anomaly").alias("n_anomalies")


def kpi_average(reports: DataFrame) -> DataFrame:
    """Return one row with the report count and mean value. The mean is null if there are no reports."""
    return _drop_incomplete(reports).agg(*_mean_aggregates())


def top_groups(
    reports: DataFrame,
    by: str = "city_name",
    n: int = _TOP_N,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``n`` groups by mean value, with the rest rolled up into one ``Other`` row."""
    totals = (
        _drop_incomplete(reports, *within, by)
        .groupBy(*within, by)
        .agg(*_subtotal_aggregates())
    )
    return _roll_up_others(totals, totals, by, n, within)


def kpi_trend(
    reports: DataFrame,
    view: View,
    by: str = "ne_id",
    n: int = _TOP_N,
    within: Sequence[str] = (),
    interval_ms: int = WINDOW_MS,
) -> DataFrame:
    """Compute the mean per bucket for the ``top_groups`` of the view's full range, including empty buckets."""
    filtered = _drop_incomplete(filter_by_view(reports, view), *within, by)
    subtotals = filtered.groupBy(
        *within, by, period_start("start_time", interval_ms).alias("bucket_start")
    )
    subtotals = subtotals.agg(*_subtotal_aggregates())
    totals = subtotals.groupBy(*within, by).agg(*_sum_aggregates())
    series = _roll_up_others(subtotals, totals, by, n, within, "bucket_start")
    return _fill_buckets(
        series, [*within, "place", by, "is_other"], view.buckets(interval_ms)
    )


def _roll_up_others(
    subtotals: DataFrame,
    totals: DataFrame,
    by: str,
    n: int,
    within: Sequence[str],
    *extra_keys: str,
) -> DataFrame:
    """Roll up groups outside the top ``n``. Both inputs are pre-aggregated, so large groups cause no skew."""
    sort_keys = [*mean_desc_sort_keys(F.col("total"), F.col("n_reports")), F.col(by)]
    top_ranked = top_n(totals, within, sort_keys, n).select(*within, by, "place")
    is_other = F.col("place").isNull()
    grouped = subtotals.join(top_ranked, [*within, by], "left").groupBy(
        *within,
        F.coalesce("place", F.lit(n + 1)).alias("place"),
        F.when(is_other, OTHER).otherwise(F.col(by)).alias(by),
        is_other.alias("is_other"),
        *extra_keys,
    )
    n_reports = F.sum("n_reports")
    return grouped.agg(
        n_reports.alias("n_reports"),
        mean(F.sum("total"), n_reports).alias("mean_value"),
    )


def _fill_buckets(
    df: DataFrame, series_keys: Sequence[str], buckets: range
) -> DataFrame:
    """Fill the missing buckets of each series with zero counts and a null mean."""
    measures = [
        name for name in df.columns if name not in (*series_keys, "bucket_start")
    ]
    if series_keys:
        # Explode each populated bucket to cover the gap up to the next one, which avoids a join.
        window = Window.partitionBy(*series_keys).orderBy("occupied")
        populated_bucket = F.col("occupied")
        spans = df.withColumnRenamed("bucket_start", "occupied").select(
            "*",
            F.when(F.row_number().over(window) == 1, buckets.start)
            .otherwise(populated_bucket)
            .alias("first"),
            (
                F.coalesce(F.lead(populated_bucket).over(window), F.lit(buckets.stop))
                - 1
            ).alias("last"),
        )
        filled = spans.withColumn(
            "bucket_start", F.explode(F.sequence("first", "last", F.lit(buckets.step)))
        )
        filled = filled.withColumns(
            {
                m: F.when(F.col("bucket_start") == populated_bucket, F.col(m))
                for m in measures
            }
        )
    else:
        time_spine = df.sparkSession.range(buckets.start, buckets.stop, buckets.step, 1)
        filled = time_spine.toDF("bucket_start").join(df, "bucket_start", "left")
    count_cols = [name for name in measures if name != "mean_value"]
    return filled.select(*series_keys, "bucket_start", *measures).fillna(0, count_cols)


def geo_grid_average(
    reports: DataFrame, zooms: Sequence[int], within: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean value and centroid of the reports in each non-empty map tile, at each zoom level.

    Reports are aggregated once at the highest zoom level, then rolled up into coarser tiles.
    """
    max_zoom = max(zooms)
    x, y = geo.map_tile(max_zoom)
    geolocated = _drop_incomplete(reports, *within).where(
        geo.is_within_bounds(geo.WORLD)
    )
    tiles = geolocated.groupBy(*within, x.alias("x"), y.alias("y")).agg(
        *_subtotal_aggregates(),
        *(F.sum(name).alias(name) for name in ("latitude", "longitude")),
    )
    n_reports = F.sum("n_reports")
    tile_coords = (
        F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    )
    return (
        tiles.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(*within, "zoom", *tile_coords)
        .agg(
            n_reports.alias("n_reports"),
            mean(F.sum("total"), n_reports).alias("mean_value"),
            (F.sum("latitude") / n_reports).alias("centre_lat"),
            (F.sum("longitude") / n_reports).alias("centre_lon"),
        )
    )


def sites_in_bounds(reports: DataFrame, bounds: geo.Bounds) -> DataFrame:
    """Return the reporting sites inside a viewport. A site reported at two positions produces two rows."""
    visible = _drop_incomplete(reports, "location_id").where(
        geo.is_within_bounds(bounds)
    )
    return visible.groupBy("location_id", "latitude", "longitude").agg(
        F.count("*").alias("n_reports"), F.count_distinct("ne_id").alias("n_elements")
    )


def map_layers(
    reports: DataFrame, view: View, zoom: int, viewport: geo.Bounds = geo.WORLD
) -> DataFrame:
    """Compute the count, mean and centroid of visible reports for both map layers in one scan and one shuffle.

    ``layer`` is ``cell`` for a non-empty tile and ``site`` for a site within a tile.
    A report with a null ``location_id`` counts only towards the ``cell`` layer.
    """
    x, y = geo.map_tile(zoom)
    visible = filter_by_view(reports, view).where(
        geo.is_within_bounds(geo.WORLD) & geo.is_within_bounds(viewport)
    )
    cell_keys = ["tile_x", "tile_y"]
    site_keys = ["tile_x", "tile_y", "location_id"]
    layers = (
        visible.withColumns({"tile_x": x, "tile_y": y})
        .groupingSets([cell_keys, site_keys], *site_keys)
        .agg(
            F.when(F.grouping("location_id") == 1, "cell")
            .otherwise("site")
            .alias("layer"),
            *_mean_aggregates(),
            F.avg("latitude").alias("centre_lat"),
            F.avg("longitude").alias("centre_lon"),
        )
    )
    filtered = layers.where("layer = 'cell' OR location_id IS NOT NULL")
    return filtered.select(
        "layer", *site_keys, "n_reports", "mean_value", "centre_lat", "centre_lon"
    )


def control_options(
    reports: DataFrame, controls: Sequence[str], view: View
) -> DataFrame:
    """List the options of cascading controls in one scan, filtering each by the preceding controls."""
    option_structs = (
        F.struct(
            F.lit(name).alias("control"),
            F.when(view.accepts(controls[:i]), F.col(name)).alias("option_value"),
            F.col(name).isin(list(view.choices.get(name, ()))).alias("chosen"),
        )
        for i, name in enumerate(controls)
    )
    options = (
        _drop_incomplete(reports)
        .where(view.covers())
        .select(F.inline(F.array(*option_structs)))
    )
    option_counts = (
        options.where("option_value IS NOT NULL")
        .groupBy("control", "option_value", "chosen")
        .count()
    )
    return option_counts.select(
        "control", "option_value", F.col("count").alias("n_reports"), "chosen"
    )


def anomaly_severity(n_anomalies: Column) -> Column:
    """Classify an anomaly count as ``low`` (below 5), ``medium`` (below 10) or ``high``."""
    return (
        F.when(n_anomalies < 5, "low")
        .when(n_anomalies < 10, "medium")
        .otherwise("high")
    )


def anomaly_tiles(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the five tile metrics and severity per key, including null keys. Streams keep the metrics as state."""
    n_reports, mean_value = _mean_aggregates()
    min_value = F.min("kpi_value").alias("min_value")
    max_value = F.max("kpi_value").alias("max_value")
    tiles = (
        _drop_incomplete(scored)
        .groupBy(*keys)
        .agg(n_reports, min_value, mean_value, max_value, _n_anomalies())
    )
    return tiles.withColumn("severity", anomaly_severity(F.col("n_anomalies")))


def anomaly_summary(scored: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Compute the report count, min, mean and max value, anomaly count and severity."""
    return anomaly_tiles(_drop_incomplete(scored, *within), within)


def anomaly_trend(
    scored: DataFrame,
    view: View,
    within: Sequence[str] = (),
    interval_ms: int = WINDOW_MS,
) -> DataFrame:
    """Compute the mean value and anomaly count per bucket in the view's range, including empty buckets."""
    filtered = _drop_incomplete(filter_by_view(scored, view), *within)
    grouped = filtered.groupBy(
        *within, period_start("start_time", interval_ms).alias("bucket_start")
    )
    return _fill_buckets(
        grouped.agg(*_mean_aggregates(), _n_anomalies()),
        within,
        view.buckets(interval_ms),
    )


def anomaly_markers(scored: DataFrame, view: View) -> DataFrame:
    """Count network-wide anomalies per timestamp in the view's range, ignoring its filter controls."""
    return (
        scored.where(F.col("anomaly") & view.covers())
        .groupBy("start_time")
        .agg(_n_anomalies())
    )


def kpi_dashboard(
    reports: DataFrame, view: View, zoom: int = 8, viewport: geo.Bounds = geo.WORLD
) -> DataFrame:
    """Build all KPI dashboard panels as one table: ``average``, ``city``, ``trend`` and ``map``.

    The reports are scanned and pre-aggregated once, and every panel is derived from those subtotals.
    ``zoom`` and ``viewport`` apply only to the map.
    """
    tile = F.when(
        geo.is_within_bounds(geo.WORLD) & geo.is_within_bounds(viewport),
        F.concat_ws("/", *geo.map_tile(zoom)),
    )
    group_keys = (
        "ne_id",
        "city_name",
        tile.alias("tile"),
        period_start("start_time").alias("bucket_start"),
    )
    subtotals = checkpoint_rows(
        filter_by_view(reports, view).groupBy(*group_keys).agg(*_subtotal_aggregates())
    )

    def sum_by(by: str, *extra_keys: str) -> DataFrame:
        return (
            subtotals.withColumnRenamed(by, "label")
            .where("label IS NOT NULL")
            .groupBy("label", *extra_keys)
            .agg(*_sum_aggregates())
        )

    series = _roll_up_others(
        sum_by("ne_id", "bucket_start"),
        sum_by("ne_id"),
        "label",
        _TOP_N,
        (),
        "bucket_start",
    )
    panels = _union_panels(
        average=_with_mean(subtotals.agg(*_sum_aggregates())),
        city=_roll_up_others(
            sum_by("city_name"), sum_by("city_name"), "label", _TOP_N, ()
        ),
        trend=_fill_buckets(
            series, ["place", "label", "is_other"], view.buckets(WINDOW_MS)
        ),
        map=_with_mean(sum_by("tile")),
    )
    panels = panels.fillna({"is_other": False})
    return panels.select(
        "panel", "label", "is_other", "bucket_start", "n_reports", "mean_value"
    )


def build_anomaly_dashboard(scored: DataFrame, view: View) -> DataFrame:
    """Build all anomaly dashboard panels as one table in a single scan: ``tiles``, ``trend`` and ``marker``."""
    filtered_value = F.when(view.accepts(view.choices), F.col("kpi_value"))
    by_time = scored.where(view.covers()).groupBy("start_time")
    by_time = checkpoint_rows(
        by_time.agg(
            F.count(filtered_value).alias("n_reports"),
            F.sum(filtered_value).alias("total"),
            F.min(filtered_value).alias("min_value"),
            F.max(filtered_value).alias("max_value"),
            F.count_if(F.col("anomaly") & filtered_value.isNotNull()).alias(
                "n_anomalies"
            ),
            F.count_if("anomaly").alias("n_marked"),
        )
    )
    min_max = F.min("min_value").alias("min_value"), F.max("max_value").alias(
        "max_value"
    )
    tiles = by_time.agg(
        *_sum_aggregates(),
        *min_max,
        F.zeroifnull(F.sum("n_anomalies")).alias("n_anomalies"),
    )
    bucket_totals = (
        by_time.where("n_reports > 0")
        .groupBy(period_start("start_time").alias("bucket_start"))
        .agg(*_sum_aggregates())
    )
    trend = _fill_buckets(_with_mean(bucket_totals), (), view.buckets(WINDOW_MS))
    return _union_panels(
        tiles=_with_mean(tiles).withColumn(
            "severity", anomaly_severity(F.col("n_anomalies"))
        ),
        trend=trend.withColumnRenamed("bucket_start", "point_time"),
        marker=by_time.where("n_marked > 0").selectExpr(
            "start_time AS point_time", "n_marked AS n_anomalies"
        ),
    ).select(
        "panel",
        "point_time",
        "n_reports",
        "min_value",
        "mean_value",
        "max_value",
        "n_anomalies",
        "severity",
    )


def _sum_aggregates() -> list[Column]:
    return [
        F.zeroifnull(F.sum("n_reports")).alias("n_reports"),
        F.sum("total").alias("total"),
    ]


def _with_mean(totals: DataFrame) -> DataFrame:
    return totals.withColumn(
        "mean_value", mean(F.col("total"), F.col("n_reports"))
    ).drop("total")


def _union_panels(**panels: DataFrame) -> DataFrame:
    labelled = (df.withColumn("panel", F.lit(name)) for name, df in panels.items())
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), labelled
    )
