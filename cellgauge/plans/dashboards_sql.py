"""DuckDB SQL for the dashboard queries."""

from cellgauge.plans.kpis_sql import time_range_sql, period_start_sql

MEAN_AGGREGATES = "count(kpi_value) AS n_reports, avg(kpi_value) AS mean_value"
TILE_AGGREGATES = """
    count(*) AS n_reports, min(kpi_value) AS min_value, avg(kpi_value) AS mean_value,
    max(kpi_value) AS max_value, count(*) FILTER (anomaly) AS n_anomalies,
    CASE WHEN n_anomalies >= 10 THEN 'high' WHEN n_anomalies >= 5 THEN 'medium' ELSE 'low' END AS severity
"""

_NON_NULL_KPI_FILTER = (
    "category IS NOT NULL AND kpi_name IS NOT NULL AND kpi_value IS NOT NULL"
)
_TRAFFIC_FILTER = (
    "kpi_value IS NOT NULL AND category = 'Traffic' AND kpi_name = 'DL_DATA_VOLUME'"
)
_VALID_COORDINATES_FILTER = "abs(latitude) <= 90 AND abs(longitude) <= 180"
_SELECTED_VALUES = {
    "category": "'Traffic'",
    "kpi_name": "'DL_DATA_VOLUME'",
    "city_name": "'Velmorra'",
}


def _tile_index_sql(normalized_coord: str, zoom: str) -> str:
    return f"CAST(greatest(0, least(pow(2, {zoom}) - 1, floor({normalized_coord} * pow(2, {zoom})))) AS int)"


def _tile_x_sql(zoom: str) -> str:
    return _tile_index_sql("(CAST(longitude AS double) + 180) / 360", zoom)


def _tile_y_sql(zoom: str) -> str:
    return _tile_index_sql(
        "(1 - asinh(tan(radians(CAST(latitude AS double)))) / pi()) / 2", zoom
    )


def _time_buckets_sql(start: str, end: str) -> str:
    return f"unnest(range(epoch_ms(TIMESTAMP '{start}'), epoch_ms(TIMESTAMP '{end}'), 900000))"


def _ranked_reports_sql(reports: str, by: str) -> str:
    """Build a subquery that ranks each report's ``by`` group by descending mean value within its KPI.

    Groups outside the top ten are labelled 'Other'.
    """
    return f"""(
        SELECT category, kpi_name, CAST(least(standing, 11) AS int) AS place, standing > 10 AS is_other,
               CASE WHEN standing > 10 THEN 'Other' ELSE {by} END AS label,
               {period_start_sql()} AS bucket_start, kpi_value
        FROM {reports} JOIN (
            SELECT category, kpi_name, {by}, row_number() OVER (
                PARTITION BY category, kpi_name
                ORDER BY total // n DESC, total % n * 1000000000000000000 // n DESC, {by}
            ) AS standing
            FROM (SELECT category, kpi_name, {by}, CAST(sum(kpi_value) * 1000 AS hugeint) AS total,
                         count(*) AS n
                  FROM {reports} WHERE {by} IS NOT NULL GROUP BY 1, 2, 3)
        ) USING (category, kpi_name, {by})
    )"""


def _trend_lines_sql(reports: str, start: str, end: str) -> str:
    group_columns = "category, kpi_name, place, label, is_other"
    ranked = _ranked_reports_sql(reports, "ne_id")
    return f"""(
        SELECT {group_columns}, bucket_start, {MEAN_AGGREGATES}
        FROM (SELECT *, {_time_buckets_sql(start, end)} AS bucket_start FROM (SELECT DISTINCT {group_columns} FROM {ranked}))
        LEFT JOIN {ranked} USING ({group_columns}, bucket_start) GROUP BY ALL
    )"""


def _control_options_sql(dashboard: str, *controls: str) -> list[str]:
    statements = []
    predicate = "kpi_value IS NOT NULL"
    for control in controls:
        statements.append(
            f"""
            SELECT '{dashboard}' AS dashboard, '{control}' AS control, {control} AS option_value,
                   count(*) AS n_reports, coalesce({control} = {_SELECTED_VALUES.get(control, "NULL")}, false) AS chosen
            FROM {dashboard}_reports WHERE {predicate} AND {control} IS NOT NULL GROUP BY {control}"""
        )
        if control in _SELECTED_VALUES:
            predicate += f" AND {control} = {_SELECTED_VALUES[control]}"
    return statements


KPI_PANELS = f"""
WITH shown AS (FROM kpi_reports WHERE {_TRAFFIC_FILTER} AND {time_range_sql("2025-03-18 09:05:00", "2025-03-18 15:05:00")})
SELECT 'average' AS panel, CAST(NULL AS varchar) AS label, false AS is_other,
       CAST(NULL AS bigint) AS bucket_start, {MEAN_AGGREGATES} FROM shown
UNION ALL
SELECT 'city', label, is_other, NULL, {MEAN_AGGREGATES} FROM {_ranked_reports_sql("shown", "city_name")} GROUP BY 2, 3
UNION ALL
SELECT 'trend', label, is_other, bucket_start, n_reports, mean_value
FROM {_trend_lines_sql("shown", "2025-03-18 09:00:00", "2025-03-18 15:05:00")}
UNION ALL
SELECT 'map', {_tile_x_sql("8")} || '/' || {_tile_y_sql("8")}, false, NULL, {MEAN_AGGREGATES}
FROM shown WHERE {_VALID_COORDINATES_FILTER} GROUP BY 2
"""

ANOMALY_PANELS = f"""
WITH in_range AS (FROM anomaly_reports WHERE {time_range_sql("2025-03-20", "2025-03-21")}),
shown AS (SELECT *, {period_start_sql()} AS bucket FROM in_range WHERE {_TRAFFIC_FILTER} AND city_name = 'Velmorra')
SELECT 'tiles' AS panel, CAST(NULL AS bigint) AS point_time, {TILE_AGGREGATES} FROM shown
UNION ALL BY NAME
SELECT 'trend' AS panel, bucket AS point_time, {MEAN_AGGREGATES}
FROM (SELECT {_time_buckets_sql("2025-03-20", "2025-03-21")} AS bucket) LEFT JOIN shown USING (bucket) GROUP BY 2
UNION ALL BY NAME
SELECT 'marker' AS panel, start_time AS point_time, count(*) AS n_anomalies
FROM in_range WHERE anomaly GROUP BY 2
"""

FILTERED_REPORTS = f"""
SELECT report_id, epoch_ms(start_time) AS start_time_ts, category, kpi_name, city_name, location_id, ne_id,
       kpi_value
FROM kpi_reports
WHERE {_TRAFFIC_FILTER} AND city_name IN ('Velmorra', 'Quindarel', 'Ostrevín', 'Brañolde')
  AND {time_range_sql("2025-03-18 09:00:00", "2025-03-18 15:00:00")}
"""

CONTROL_OPTIONS = " UNION ALL ".join(
    _control_options_sql(
        "kpi", "category", "kpi_name", "city_name", "location_id", "ne_id"
    )
    + _control_options_sql("anomaly", "category", "kpi_name", "ne_id", "city_name")
)

TOP_CITIES = f"""
WITH shown AS (FROM kpi_reports WHERE {_NON_NULL_KPI_FILTER})
SELECT category, kpi_name, place, label AS city_name, is_other, {MEAN_AGGREGATES}
FROM {_ranked_reports_sql("shown", "city_name")} GROUP BY ALL
"""

ELEMENT_TRENDS = f"""
WITH shown AS (FROM kpi_reports WHERE {_NON_NULL_KPI_FILTER} AND {time_range_sql("2025-03-18 08:00:00", "2025-03-18 16:00:00")})
SELECT category, kpi_name, place, label AS ne_id, bucket_start, n_reports, mean_value
FROM {_trend_lines_sql("shown", "2025-03-18 08:00:00", "2025-03-18 16:00:00")}
"""

MAP_GRID = f"""
SELECT category, kpi_name, zoom, {_tile_x_sql("zoom")} AS tile_x, {_tile_y_sql("zoom")} AS tile_y, {MEAN_AGGREGATES},
       avg(CAST(latitude AS double)) AS centre_lat, avg(CAST(longitude AS double)) AS centre_lon
FROM (SELECT *, unnest([6, 8, 10, 12]) AS zoom FROM kpi_reports WHERE {_NON_NULL_KPI_FILTER} AND {_VALID_COORDINATES_FILTER})
GROUP BY ALL
"""

MAP_LAYERS = f"""
WITH shown AS (
    SELECT {_tile_x_sql("10")} AS tile_x, {_tile_y_sql("10")} AS tile_y, location_id, kpi_value,
           CAST(latitude AS double) AS lat, CAST(longitude AS double) AS lon
    FROM kpi_reports
    WHERE {_TRAFFIC_FILTER} AND {time_range_sql("2025-03-18 10:00:00", "2025-03-18 12:00:00")}
      AND lat BETWEEN 38 AND 45 AND lon BETWEEN -18 AND -9
), layered AS (
    SELECT 'cell' AS layer, * REPLACE (NULL AS location_id) FROM shown
    UNION ALL
    SELECT 'site', * FROM shown WHERE location_id IS NOT NULL
)
SELECT layer, tile_x, tile_y, location_id, {MEAN_AGGREGATES}, avg(lat) AS centre_lat, avg(lon) AS centre_lon
FROM layered GROUP BY ALL
"""

VISIBLE_SITES = """
SELECT location_id, latitude, longitude, count(*) AS n_reports, count(DISTINCT ne_id) AS n_elements
FROM kpi_reports
WHERE kpi_value IS NOT NULL AND location_id IS NOT NULL
  AND CAST(latitude AS double) BETWEEN 31.95216 AND 45.08904
  AND CAST(longitude AS double) BETWEEN -16.875 AND 11.25
GROUP BY ALL
"""

ELEMENT_TILES = f"""
SELECT category, kpi_name, ne_id, {TILE_AGGREGATES}
FROM anomaly_reports WHERE {_NON_NULL_KPI_FILTER} AND ne_id IS NOT NULL GROUP BY 1, 2, 3
"""

ANOMALY_TRENDS = f"""
WITH shown AS (
    SELECT *, {period_start_sql()} AS bucket_start FROM anomaly_reports
    WHERE {_NON_NULL_KPI_FILTER} AND {time_range_sql("2025-03-19 12:00:00", "2025-03-21")}
), spine AS (
    SELECT *, {_time_buckets_sql("2025-03-19 12:00:00", "2025-03-21")} AS bucket_start
    FROM (SELECT DISTINCT category, kpi_name FROM shown)
)
SELECT category, kpi_name, bucket_start, {MEAN_AGGREGATES}, count(*) FILTER (anomaly) AS n_anomalies
FROM spine LEFT JOIN shown USING (category, kpi_name, bucket_start) GROUP BY ALL
"""
