"""DuckDB SQL equivalents of the stored report queries."""

from cellgauge.plans.kpis_sql import (
    KPI_KEY_COLUMNS,
    time_range_sql,
    encode_json_sql,
    period_start_sql,
)
from cellgauge.schemas import (
    ANOMALY_SCHEMA,
    ATTRIBUTE_SCHEMA,
    ENRICHED_KPI_SCHEMA,
    Schema,
)

_NON_NULL_KEY_FILTER = (
    "ne_id IS NOT NULL AND kpi_name IS NOT NULL AND start_time IS NOT NULL"
)
_ORDER_BY_LATEST = "ORDER BY indexed_at DESC, report_id DESC"
_LATEST_ANOMALY_REPORTS = f"""(
    SELECT *, {period_start_sql()} AS slot FROM anomaly_reports WHERE {_NON_NULL_KEY_FILTER}
    QUALIFY row_number() OVER (PARTITION BY ne_id, kpi_name, slot {_ORDER_BY_LATEST}) = 1
)"""


def _messages(table_name: str, schema: Schema) -> str:
    n_fields = " + ".join(f"CAST({name} IS NOT NULL AS int)" for name in schema)
    payload = encode_json_sql(schema, start_time=period_start_sql(step=1000))
    return f"SELECT report_id, {n_fields} AS n_fields, {payload} AS payload FROM {table_name}"


KPI_MESSAGES = _messages("kpi_reports", ENRICHED_KPI_SCHEMA)

ANOMALY_MESSAGES = _messages("anomaly_reports", ANOMALY_SCHEMA)

REPORTS_IN_RANGE = f"""
SELECT report_id, strftime(epoch_ms(start_time), '%Y.%m.%d.%H') AS event_hour,
       epoch_ms(start_time) AS start_time_ts, ne_id, kpi_name, kpi_value, city_name
FROM kpi_reports WHERE {time_range_sql("2025-03-18 10:20:00", "2025-03-18 13:40:00")}
"""

FINAL_HISTORY = f"""
SELECT start_time, ne_id, kpi_name, CAST(kpi_value AS double) AS kpi_value
FROM kpi_reports WHERE {_NON_NULL_KEY_FILTER}
QUALIFY row_number() OVER (PARTITION BY start_time, ne_id, kpi_name {_ORDER_BY_LATEST}) = 1
"""

_N_CHANGED = " + ".join(
    f"CAST(r.{name} IS DISTINCT FROM i.{name} AS int)" for name in ATTRIBUTE_SCHEMA
)

RESTATED_REPORTS = f"""
SELECT report_id, start_time, r.ne_id, kpi_name, kpi_value, i.* EXCLUDE (ne_id),
       i.ne_id IS NOT NULL AS listed, {_N_CHANGED} AS n_changed
FROM kpi_reports r LEFT JOIN element_inventory i ON r.ne_id = i.ne_id
"""

REVISION_BIAS = f"""
SELECT kpi_name, city_name, count(*) AS n_reports, avg(kpi_value) AS shown_mean,
       count(*) FILTER (is_final) AS n_final, avg(kpi_value) FILTER (is_final) AS final_mean
FROM (
    SELECT *, row_number() OVER (PARTITION BY {KPI_KEY_COLUMNS} {_ORDER_BY_LATEST}) = 1 AS is_final
    FROM kpi_reports WHERE start_time IS NOT NULL AND kpi_name IS NOT NULL
)
WHERE kpi_value IS NOT NULL GROUP BY ALL
"""

EPISODES = f"""
WITH flagged AS (
    SELECT *, lag(slot) OVER (PARTITION BY ne_id, kpi_name ORDER BY slot)
              IS DISTINCT FROM slot - 900000 AS opens
    FROM {_LATEST_ANOMALY_REPORTS} WHERE anomaly
), counted AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ne_id, kpi_name ORDER BY slot) AS episode
    FROM flagged
)
SELECT ne_id, kpi_name, min(slot) AS episode_start, max(slot) + 900000 AS episode_end,
       count(*) AS n_windows, min(kpi_value) AS min_value, max(kpi_value) AS max_value
FROM counted GROUP BY ne_id, kpi_name, episode
"""

HOTSPOT_SITES = f"""
WITH sites AS (
    SELECT {period_start_sql(step=86_400_000)} AS day_start, comunity_name, location_id, count(*) AS n_reports,
           count(*) FILTER (anomaly) AS n_anomalies, count(DISTINCT ne_id) FILTER (anomaly) AS n_elements
    FROM {_LATEST_ANOMALY_REPORTS}
    WHERE kpi_value IS NOT NULL AND comunity_name IS NOT NULL AND location_id IS NOT NULL GROUP BY ALL
)
SELECT day_start, comunity_name, CAST(row_number() OVER (
           PARTITION BY day_start, comunity_name ORDER BY n_anomalies DESC, location_id) AS int) AS place,
       location_id, n_reports, n_anomalies, n_elements, n_anomalies / n_reports AS anomaly_share
FROM sites WHERE n_anomalies > 0 QUALIFY place <= 10
"""

# Build edges by pairwise haversine comparison of alarms in the same or adjacent windows, then find connected components.
INCIDENTS = f"""
WITH RECURSIVE positions AS (
    SELECT ne_id, radians(CAST(latitude AS double)) AS lat, radians(CAST(longitude AS double)) AS lon
    FROM element_inventory
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
), alarms AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY window_start, ne_id) AS id
    FROM (SELECT DISTINCT ne_id, {period_start_sql()} AS window_start FROM anomaly_reports
          WHERE anomaly AND ne_id IS NOT NULL AND start_time IS NOT NULL)
    LEFT JOIN positions USING (ne_id)
), links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b
    FROM alarms a JOIN alarms b ON b.window_start BETWEEN a.window_start - 900000 AND a.window_start + 900000
    WHERE a.ne_id = b.ne_id
       OR pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)
          <= pow(sin(3 / 6371 / 2), 2)
), reached AS (
    SELECT a AS id, a AS source FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, source FROM reached JOIN links ON a = id WHERE b > source
), members AS (
    SELECT id, min(source) AS source FROM reached GROUP BY id
)
SELECT a.ne_id, a.window_start, s.window_start AS incident_start, s.ne_id AS incident_ne_id,
       count(*) OVER (PARTITION BY source) AS n_alarms,
       count(DISTINCT a.ne_id) OVER (PARTITION BY source) AS n_elements
FROM members m JOIN alarms a ON a.id = m.id JOIN alarms s ON s.id = m.source
"""

SLEEPING_ELEMENTS = f"""
WITH finals AS (
    SELECT ne_id, {period_start_sql()} AS window_start, province_name, city_name, kpi_value
    FROM kpi_reports WHERE {_NON_NULL_KEY_FILTER} AND kpi_name = 'DL_DATA_VOLUME'
    QUALIFY row_number() OVER (PARTITION BY ne_id, window_start {_ORDER_BY_LATEST}) = 1
), usual AS (
    SELECT *, median(CAST(kpi_value AS double)) OVER (PARTITION BY ne_id) AS usual_value
    FROM finals WHERE kpi_value >= 0
), rated AS (
    SELECT *, CAST(kpi_value AS double) / usual_value AS load_ratio FROM usual WHERE usual_value > 0
), compared AS (
    SELECT *, count(city_name) OVER peers AS n_peers,
           CASE WHEN city_name IS NOT NULL THEN median(load_ratio) OVER peers END AS peer_ratio
    FROM rated WINDOW peers AS (PARTITION BY window_start, province_name, city_name)
)
SELECT *, coalesce(load_ratio < 0.1 * peer_ratio - 1e-9, false) AS sleeping FROM compared
"""
