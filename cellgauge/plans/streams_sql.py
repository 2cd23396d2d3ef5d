"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from cellgauge.plans.dashboards_sql import TILE_AGGREGATES
from cellgauge.plans.detection_sql import BLOCK_MEAN_ERROR
from cellgauge.plans.kpis_sql import (
    KPI_COLUMNS,
    KPI_KEY_COLUMNS,
    decode_messages_sql,
    encode_json_sql,
    enrich_kpis_sql,
    period_start_sql,
    aggregate_kpis_sql,
    match_counters_sql,
)
from cellgauge.schemas import (
    ANOMALY_SCHEMA,
    COUNTER_SCHEMA,
    ENRICHED_KPI_SCHEMA,
    HISTORY_SCHEMA,
)

_MESSAGE_MATCHES = match_counters_sql(
    decode_messages_sql("counter_messages", COUNTER_SCHEMA)
)
_STORE_COLUMNS = """
    msg_id, strftime(epoch_ms(epoch_ms(received_at)), '%Y.%m.%d.%H') AS index_hour,
    epoch_ms(start_time) AS start_time_ts, * EXCLUDE (msg_id, received_at, readable)
"""

_FIELD_CASTS = ", ".join(
    f"TRY_CAST(fields[{i}] AS {dtype}) AS {name}"
    for i, (name, dtype) in enumerate(COUNTER_SCHEMA.items(), 1)
)
_VALID_INTEGERS_FILTER = " AND ".join(
    f"(fields[{i}] IS NULL OR regexp_full_match(fields[{i}], '[-+]?[0-9]+') AND {name} IS NOT NULL)"
    for i, (name, dtype) in enumerate(COUNTER_SCHEMA.items(), 1)
    if dtype != "string"
)
_FILE_READINGS = rf"""(
    WITH lines AS (
        SELECT file_name, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line FROM counter_files
    ), parsed AS (
        SELECT file_name, [
            nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
            FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
        ] AS fields
        FROM lines WHERE line <> ''
    )
    SELECT * FROM (SELECT *, {_FIELD_CASTS} FROM parsed) WHERE len(fields) = 7 AND {_VALID_INTEGERS_FILTER}
)"""

COUNTER_MESSAGES = f"SELECT file_name, {encode_json_sql(COUNTER_SCHEMA)} AS payload FROM {_FILE_READINGS}"

KPIS_FROM_FILES = enrich_kpis_sql(
    aggregate_kpis_sql(match_counters_sql(_FILE_READINGS))
)

KPIS_FROM_MESSAGES = enrich_kpis_sql(aggregate_kpis_sql(_MESSAGE_MATCHES))

KPIS_PER_RUN = f"""
WITH fed AS (
    SELECT *, received_at >= TIMESTAMPTZ '2025-03-22 09:30:00+00' AS later FROM {_MESSAGE_MATCHES}
), first_run AS (
    FROM fed WHERE NOT later
), second_run AS (
    FROM fed QUALIFY bool_or(later) OVER (PARTITION BY {KPI_KEY_COLUMNS})
)
SELECT 1 AS run_no, * FROM ({aggregate_kpis_sql("first_run")}) UNION ALL SELECT 2, * FROM ({aggregate_kpis_sql("second_run")})
"""

TIMELY_KPIS = aggregate_kpis_sql(
    f"(FROM {match_counters_sql()} WHERE epoch_ms(received_at) - start_time BETWEEN 0 AND 75 * 60000 - 1)"
)

LATEST_KPIS = f"""
SELECT {KPI_COLUMNS}, city_name, msg_id, count(*) OVER (PARTITION BY {KPI_KEY_COLUMNS}) AS n_messages
FROM {decode_messages_sql("kpi_messages", ENRICHED_KPI_SCHEMA)} WHERE start_time IS NOT NULL AND kpi_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {KPI_KEY_COLUMNS} ORDER BY received_at DESC, msg_id DESC) = 1
"""

KPI_STORE = f"""
SELECT {_STORE_COLUMNS},
       CASE WHEN abs(latitude) <= 90 AND abs(longitude) <= 180
            THEN {{'lat': latitude, 'lon': longitude}} END AS location
FROM {decode_messages_sql("kpi_messages", ENRICHED_KPI_SCHEMA)}
"""

ANOMALY_STORE = f"SELECT {_STORE_COLUMNS} FROM {decode_messages_sql('anomaly_messages', ANOMALY_SCHEMA)}"

SEVERITY_TILES = f"""
SELECT {period_start_sql(step=3_600_000)} - hours_back * 3600000 AS range_start, kpi_name, city_name, {TILE_AGGREGATES}
FROM (SELECT *, unnest(range(6)) AS hours_back FROM {decode_messages_sql("anomaly_messages", ANOMALY_SCHEMA)})
WHERE start_time IS NOT NULL AND kpi_name IS NOT NULL AND kpi_value IS NOT NULL GROUP BY 1, 2, 3
"""

OUTAGES = f"""
SELECT ne_id, slot + 900000 AS outage_start, lead(slot) OVER w AS outage_end,
       (lead(slot) OVER w - slot) // 900000 - 1 AS n_windows
FROM (
    SELECT DISTINCT ne_id, {period_start_sql()} AS slot FROM counter_readings
    WHERE ne_id IS NOT NULL AND epoch_us(received_at) - start_time * 1000 BETWEEN 0 AND 48 * 3600000000
)
WINDOW w AS (PARTITION BY ne_id ORDER BY slot) QUALIFY n_windows >= 4
"""

LIVE_WINDOW_ERRORS = f"""
WITH points AS (
    FROM (FROM {decode_messages_sql("kpi_messages", HISTORY_SCHEMA)} UNION ALL BY NAME FROM kpi_history)
    WHERE ne_id IS NOT NULL AND kpi_name IS NOT NULL AND start_time IS NOT NULL AND isfinite(kpi_value)
    QUALIFY row_number() OVER (PARTITION BY ne_id, kpi_name, start_time
                               ORDER BY received_at DESC NULLS LAST, msg_id DESC, kpi_value DESC) = 1
), days AS (
    SELECT *, list(kpi_value) OVER (PARTITION BY ne_id, kpi_name ORDER BY start_time ROWS 95 PRECEDING) AS vs
    FROM points
)
SELECT ne_id, kpi_name, start_time, kpi_value, {BLOCK_MEAN_ERROR} AS mae
FROM days WHERE msg_id IS NOT NULL AND len(vs) = 96
"""

RANGE_FLAGS_BY_MESSAGE = f"""
SELECT * EXCLUDE (received_at, readable)
       REPLACE ({period_start_sql(step=1000)} AS start_time, coalesce(kpi_value <= 0 OR kpi_value > 1000000, false) AS anomaly)
FROM {decode_messages_sql("kpi_messages", ANOMALY_SCHEMA)}
WHERE ne_id IS NOT NULL AND kpi_name IS NOT NULL
"""

RANGE_FLAGGED_MESSAGES = f"SELECT * EXCLUDE (msg_id) FROM ({RANGE_FLAGS_BY_MESSAGE})"
