"""DuckDB SQL for the KPI and feed queries, plus shared SQL fragments."""

from __future__ import annotations

from cellgauge.schemas import (
    ATTRIBUTE_SCHEMA,
    COUNTER_SCHEMA,
    KPI_SCHEMA,
    KPI_KEY,
    Schema,
    to_wire_name,
)

KPI_KEY_COLUMNS = ", ".join(KPI_KEY)
KPI_COLUMNS = ", ".join(KPI_SCHEMA)
ATTRIBUTE_COLUMNS = ", ".join(ATTRIBUTE_SCHEMA)

_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_TYPES = {
    "string": "'VARCHAR'",
    "boolean": "'BOOLEAN'",
    "int": _JSON_INTEGER_TYPES,
    "bigint": _JSON_INTEGER_TYPES,
}


def period_start_sql(time_expr: str = "start_time", step: int = 900_000) -> str:
    """Build an expression that floors an epoch timestamp to a multiple of ``step`` milliseconds."""
    return f"({time_expr} - (({time_expr} % {step}) + {step}) % {step})"


def time_range_sql(start: str, end: str) -> str:
    """Build a predicate that checks whether ``start_time`` is in the UTC range ``[start, end)``."""
    return f"start_time >= epoch_ms(TIMESTAMP '{start}') AND start_time < epoch_ms(TIMESTAMP '{end}')"


def decode_messages_sql(messages: str, schema: Schema) -> str:
    """Build a subquery that parses JSON message payloads into typed columns."""
    fields = []
    for name, data_type in schema.items():
        path = f"'$.{to_wire_name(name)}'"
        allowed_types = _JSON_TYPES.get(data_type, f"{_JSON_INTEGER_TYPES}, 'DOUBLE'")
        value = f"TRY_CAST(json_extract_string(body, {path}) AS {data_type})"
        fields.append(
            f"CASE WHEN json_type(body, {path}) IN ({allowed_types}) THEN {value} END AS {name}"
        )
    return f"""(
        SELECT msg_id, received_at, coalesce(json_type(body) = 'OBJECT', false) AS readable,
               {", ".join(fields)}
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS body FROM {messages})
    )"""


def encode_json_sql(schema: Schema, **overrides: str) -> str:
    """Build an expression that serializes a row as a JSON object, omitting null fields."""
    fields = []
    for name, data_type in schema.items():
        value = (
            f"to_json({name})" if data_type == "string" else overrides.get(name, name)
        )
        fields.append(f"""'"{to_wire_name(name)}":' || CAST({value} AS varchar)""")
    return f"""'{{' || concat_ws(',', {", ".join(fields)}) || '}}'"""


def match_counters_sql(
    readings: str = "counter_readings", catalog: str = "kpi_catalog"
) -> str:
    """Build a subquery that joins readings to enabled KPI formulas.

    The result has one row per reading and matching operand, with ``start_time`` floored to the window start.
    """
    operand_queries = (
        f"""SELECT r.* REPLACE ({period_start_sql("r.start_time")} AS start_time), c.*, '{operand}' AS side
        FROM {readings} r JOIN {catalog} c ON r.counter_code = c.counter_{operand} AND r.vendor_name = c.vendor
        WHERE c.enabled AND r.start_time IS NOT NULL"""
        for operand in ("num", "den")
    )
    return f"({' UNION ALL '.join(operand_queries)})"


def operand_sum_sql(operand: str, predicate: str = "true") -> str:
    """Build an aggregate that sums one operand over ``match_counters_sql`` rows."""
    return f"sum(CASE WHEN side = '{operand}' THEN counter_value ELSE 0 END) FILTER ({predicate})"


def kpi_value_sql(predicate: str = "true") -> str:
    """Build the KPI value aggregate over ``match_counters_sql`` rows, using 128-bit integer arithmetic."""
    numerator = operand_sum_sql("num", predicate)
    denominator = operand_sum_sql("den", predicate)
    return f"""CAST(CAST(CASE
        WHEN unit = 'simple' THEN 1000 * {numerator}
        WHEN unit = 'rate' AND {denominator} <> 0
            THEN sign({numerator}) * sign({denominator}) * ((1000000 * abs({numerator}) // abs({denominator}) + 5) // 10)
        ELSE 0 END AS decimal(34,0)) * 0.001 AS decimal(38,3))"""


def aggregate_kpis_sql(matched_counters: str) -> str:
    """Build a query that aggregates ``match_counters_sql`` rows into KPI rows."""
    return f"""SELECT {KPI_COLUMNS}
    FROM (SELECT {KPI_KEY_COLUMNS}, {kpi_value_sql()} AS kpi_value FROM {matched_counters} GROUP BY {KPI_KEY_COLUMNS})"""


def enrich_kpis_sql(kpis: str) -> str:
    """Build a query that left-joins KPI rows to their element's inventory attributes."""
    return f"SELECT k.*, {ATTRIBUTE_COLUMNS} FROM ({kpis}) k LEFT JOIN element_inventory USING (ne_id)"


ENRICHED_KPIS = enrich_kpis_sql(aggregate_kpis_sql(match_counters_sql()))

MERGED_KPIS = f"""
SELECT {KPI_COLUMNS}, previous_value, outcome
FROM (
    SELECT {KPI_KEY_COLUMNS}, {kpi_value_sql()} AS kpi_value,
           CASE WHEN bool_or(early) THEN {kpi_value_sql("early")} END AS previous_value,
           CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'revised'
                ELSE 'inserted' END AS outcome
    FROM (SELECT *, received_at < TIMESTAMPTZ '2025-03-22 03:00:00+00' AS early FROM {match_counters_sql()})
    GROUP BY {KPI_KEY_COLUMNS}
)
"""

DECODED_COUNTERS = f"""
SELECT * EXCLUDE (received_at), epoch_ms({period_start_sql(step=1000)}) AS event_time
FROM {decode_messages_sql("counter_messages", COUNTER_SCHEMA)}
"""

OPERAND_SUMS = f"""
SELECT {KPI_KEY_COLUMNS},
       CAST({operand_sum_sql("num")} AS decimal(38,0)) AS numerator_sum,
       CAST({operand_sum_sql("den")} AS decimal(38,0)) AS denominator_sum,
       count(*) FILTER (side = 'num') AS n_numerator, count(*) FILTER (side = 'den') AS n_denominator
FROM {match_counters_sql()} GROUP BY ALL
"""

TIME_ROLLUP = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, {period_start_sql(step=step)} AS period_start, ne_id, kpi_name, category, unit,
           {kpi_value_sql()} AS kpi_value, count(DISTINCT start_time) AS n_windows
    FROM {match_counters_sql()} GROUP BY 2, 3, 4, 5, 6
    """ for grain, step in (("hour", 3_600_000), ("day", 86_400_000)))

AREA_ROLLUP = f"""
SELECT ['network', 'region', 'province', 'city'][depth + 1] AS area_level,
       CASE WHEN depth > 0 THEN comunity_name END AS comunity_name,
       CASE WHEN depth > 1 THEN province_name END AS province_name,
       CASE WHEN depth > 2 THEN city_name END AS city_name,
       {period_start_sql(step=3_600_000)} AS hour_start, kpi_name, category, unit,
       {kpi_value_sql()} AS kpi_value, count(DISTINCT ne_id) AS n_elements
FROM (SELECT *, unnest(range(4)) AS depth FROM {match_counters_sql()} LEFT JOIN element_inventory USING (ne_id))
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
"""

EXTREME_ELEMENTS = f"""
WITH rates AS (
    SELECT kpi_name, ne_id, {kpi_value_sql()} AS kpi_value,
           CAST({operand_sum_sql("den")} AS decimal(38,0)) AS denominator_sum
    FROM {match_counters_sql()} WHERE unit = 'rate' AND kpi_name IS NOT NULL AND ne_id IS NOT NULL
    GROUP BY kpi_name, ne_id, unit HAVING denominator_sum > 0
), ranked AS (
    SELECT *, 'highest' AS side, row_number() OVER (
        PARTITION BY kpi_name ORDER BY kpi_value DESC, denominator_sum DESC, ne_id) AS place FROM rates
    UNION ALL
    SELECT *, 'lowest', row_number() OVER (
        PARTITION BY kpi_name ORDER BY kpi_value, denominator_sum DESC, ne_id) FROM rates
)
SELECT kpi_name, side, CAST(place AS int) AS place, ne_id, kpi_value, denominator_sum,
       city_name, location_id
FROM ranked LEFT JOIN element_inventory USING (ne_id) WHERE place <= 10
"""

ZERO_CAUSES = f"""
WITH causes AS (
    SELECT vendor_name, kpi_name, CASE
        WHEN unit IS NULL OR unit NOT IN ('simple', 'rate') THEN 'unknown_unit'
        WHEN unit = 'rate' AND count(counter_value) FILTER (side = 'den') = 0 THEN 'no_denominator'
        WHEN unit = 'rate' AND {operand_sum_sql("den")} = 0 THEN 'zero_denominator'
        WHEN count(counter_value) FILTER (side = 'num') = 0 THEN 'no_numerator'
        WHEN {operand_sum_sql("num")} = 0 THEN 'measured_zero' ELSE 'nonzero' END AS cause
    FROM {match_counters_sql()} GROUP BY {KPI_KEY_COLUMNS}
)
SELECT vendor_name, kpi_name, cause, count(*) AS n_kpi_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY vendor_name, kpi_name) AS share
FROM causes GROUP BY 1, 2, 3
"""

UNMATCHED_COUNTERS = """
WITH counters AS (
    SELECT vendor_name, counter_code, count(*) AS n_readings, count(DISTINCT ne_id) AS n_elements,
           make_timestamp(epoch_us(max(received_at))) AS last_received
    FROM counter_readings GROUP BY ALL
), used AS (
    SELECT *, (SELECT bool_or(enabled IS TRUE) FROM kpi_catalog
               WHERE vendor = vendor_name AND counter_code IN (counter_num, counter_den)) AS is_on
    FROM counters
)
SELECT vendor_name, counter_code, CASE
    WHEN vendor_name IS NULL OR counter_code IS NULL THEN 'missing_key'
    WHEN NOT EXISTS (FROM kpi_catalog WHERE vendor = vendor_name) THEN 'unknown_vendor'
    WHEN NOT is_on THEN 'not_enabled' ELSE 'unknown_counter' END AS reason,
    n_readings, n_elements, last_received
FROM used WHERE is_on IS NOT TRUE
"""

FEED_COMPLETENESS = f"""
WITH feeds AS (
    SELECT ne_id, count(DISTINCT {period_start_sql()}) AS heard, min(granularity) AS finest,
           max(start_time) AS last_time
    FROM counter_readings
    WHERE ne_id IS NOT NULL AND {time_range_sql("2025-03-21 18:00:00", "2025-03-22 06:00:00")} GROUP BY ne_id
), joined AS (
    SELECT *, i.ne_id IS NULL AS unlisted, CASE WHEN finest = 60 THEN 12 ELSE 48 END AS n_expected
    FROM feeds FULL JOIN element_inventory i USING (ne_id)
)
SELECT ne_id,
       CASE WHEN unlisted THEN 'unlisted' WHEN heard IS NULL THEN 'silent'
            WHEN heard < n_expected THEN 'incomplete' ELSE 'complete' END AS feed_status,
       coalesce(heard, 0) AS n_windows, n_expected, last_time, operative_state, city_name
FROM joined
"""

REPEATED_READINGS = """
WITH marked AS (
    SELECT ne_id, counter_value, count(*) OVER slot AS in_slot, row_number() OVER slot = 1 AS opens,
           min(counter_value) OVER slot < max(counter_value) OVER slot AS conflicts,
           row_number() OVER (PARTITION BY ne_id, ne_type, counter_code, vendor_name, granularity,
                                           start_time, counter_value) > 1 AS is_copy
    FROM counter_readings
    WINDOW slot AS (PARTITION BY ne_id, ne_type, counter_code, vendor_name, granularity, start_time)
)
SELECT ne_id, count(*) AS n_readings, count(*) FILTER (is_copy) AS n_copies,
       CAST(coalesce(sum(counter_value) FILTER (is_copy), 0) AS decimal(38,0)) AS copied_total,
       count(*) FILTER (opens AND conflicts) AS n_conflicting_slots
FROM marked GROUP BY ne_id HAVING max(in_slot) > 1
"""

LATENESS_PROFILE = f"""
WITH delays AS (
    SELECT *, epoch_ms(received_at) - {period_start_sql()} - 900000 AS delay
    FROM counter_readings WHERE start_time IS NOT NULL
)
SELECT vendor_name, granularity, count(*) AS n_readings,
       list_sort(list(delay))[(count(*) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(delay))[(count(*) * 95 + 99) // 100] AS p95_ms,
       list_sort(list(delay))[(count(*) * 99 + 99) // 100] AS p99_ms, max(delay) AS max_ms,
       count(*) FILTER (delay > 900000) AS n_over_15_min,
       count(*) FILTER (delay > 3600000) AS n_over_60_min,
       count(*) FILTER (epoch_ms(received_at) < start_time) AS n_future
FROM delays GROUP BY 1, 2
"""
