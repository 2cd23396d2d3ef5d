"""DuckDB queries for the anomaly detectors that can be expressed in SQL."""

from cellgauge.plans.kpis_sql import decode_messages_sql, period_start_sql
from cellgauge.plans.series_sql import SERIES_CTES
from cellgauge.schemas import ENRICHED_KPI_SCHEMA

# Mean absolute error when each of the 96 values in ``vs`` is reconstructed as the mean of its block of four.
BLOCK_MEAN_ERROR = """list_avg([
    abs(vs[i + 1] - (vs[i // 4 * 4 + 1] + vs[i // 4 * 4 + 2] + vs[i // 4 * 4 + 3] + vs[i // 4 * 4 + 4]) / 4)
    FOR i IN range(96)
])"""

# Brute-force Local Outlier Factor: compare every point with every training point in its series.
_LOF_CTES = f"""
WITH {SERIES_CTES}, train AS (
    SELECT *, count(*) OVER (PARTITION BY ne_id, kpi_name) AS n_train
    FROM prepared WHERE split_name = 'train' QUALIFY n_train > 1
), nearest AS (
    SELECT ne_id, kpi_name, p.pos, min({{
        'distance': abs(p.kpi_value - t.kpi_value), 'value': t.kpi_value, 'other': t.pos
    }}, 20)[:max(n_train) - 1] AS found
    FROM prepared p JOIN train t USING (ne_id, kpi_name)
    WHERE p.pos <> t.pos AND p.split_name <> 'test' GROUP BY ALL
), neighbours AS MATERIALIZED (
    SELECT ne_id, kpi_name, pos, unnest(found, recursive := true) FROM nearest
), reaches AS (
    SELECT ne_id, kpi_name, pos AS other, max(distance) AS k_distance FROM neighbours GROUP BY 1, 2, 3
), densities AS (
    SELECT ne_id, kpi_name, pos, max(distance) AS k_distance,
           1 / (1e-10 + avg(greatest(r.k_distance, distance))) AS density
    FROM neighbours JOIN reaches r USING (ne_id, kpi_name, other) GROUP BY 1, 2, 3
), around AS (
    SELECT ne_id, kpi_name, pos, avg(density) AS usual
    FROM neighbours JOIN (SELECT * RENAME (pos AS other) FROM densities) USING (ne_id, kpi_name, other)
    GROUP BY ALL
), factors AS (
    SELECT *, usual / density AS lof,
           quantile_cont(CASE WHEN split_name = 'train' THEN usual / density END, 0.95)
               OVER (PARTITION BY ne_id, kpi_name) AS cutoff
    FROM prepared JOIN densities USING (ne_id, kpi_name, pos) JOIN around USING (ne_id, kpi_name, pos)
)"""

TRAINING_OUTLIER_FACTORS = f"""{_LOF_CTES}
SELECT ne_id, kpi_name, pos, start_time, kpi_value, k_distance, density, lof, cutoff,
       lof > cutoff * (1 + 1e-9) AS anomaly
FROM factors WHERE split_name = 'train'
"""

VALIDATION_OUTLIER_FACTORS = f"""{_LOF_CTES}
SELECT ne_id, kpi_name, pos, start_time, kpi_value, lof, cutoff, lof > cutoff * (1 + 1e-9) AS anomaly
FROM factors WHERE split_name = 'validation'
"""

POINT_ERRORS = f"""
WITH {SERIES_CTES}
SELECT ne_id, kpi_name, pos, start_time, kpi_value, z, greatest(-2, least(2, z)) AS reconstruction,
       pow(z - reconstruction, 2) AS squared_error, squared_error > 0.05 AS anomaly
FROM scaled WHERE split_name = 'validation' AND z IS NOT NULL
"""

WINDOW_ERRORS = f"""
WITH {SERIES_CTES}, days AS (
    SELECT *, max(start_time) OVER w AS end_time, list(z) OVER w AS vs
    FROM scaled WHERE z IS NOT NULL AND split_name <> 'test'
    WINDOW w AS (PARTITION BY ne_id, kpi_name, split_name ORDER BY pos
                 ROWS BETWEEN CURRENT ROW AND 95 FOLLOWING)
), errors AS (
    SELECT * EXCLUDE (vs), {BLOCK_MEAN_ERROR} AS mae FROM days WHERE len(vs) = 96
), limits AS (
    SELECT ne_id, kpi_name, max(mae) AS threshold FROM errors WHERE split_name = 'train' GROUP BY ALL
)
SELECT ne_id, kpi_name, pos, start_time, end_time, mae, threshold, mae > threshold + 1e-9 AS anomaly
FROM errors JOIN limits USING (ne_id, kpi_name) WHERE split_name = 'validation'
"""

SEASONAL_DEVIATIONS = f"""
WITH {SERIES_CTES}, timed AS (
    SELECT *, hour(epoch_ms(start_time)) AS hour_of_day FROM prepared
), usual AS (
    SELECT ne_id, kpi_name, hour_of_day, count(*) AS n, avg(kpi_value) AS baseline_mean,
           stddev_samp(kpi_value) AS baseline_std
    FROM timed WHERE split_name = 'train' GROUP BY ALL
)
SELECT ne_id, kpi_name, pos, start_time, kpi_value, coalesce(n, 0) AS n_baseline, baseline_mean, baseline_std,
       coalesce(abs(kpi_value - baseline_mean) > 3 * baseline_std + 1e-9, false) AS anomaly
FROM timed LEFT JOIN usual USING (ne_id, kpi_name, hour_of_day) WHERE split_name = 'validation'
"""

CLIPPED_BASELINES = f"""
WITH RECURSIVE {SERIES_CTES}, kept AS (
    SELECT ne_id, kpi_name, kpi_value, 0 AS step FROM known
    UNION ALL
    SELECT ne_id, kpi_name, kpi_value, step + 1 FROM (
        SELECT *, abs(kpi_value - avg(kpi_value) OVER w) > 3 * stddev_pop(kpi_value) OVER w + 1e-9
                  AND min(kpi_value) OVER w < max(kpi_value) OVER w AS stray
        FROM kept WINDOW w AS (PARTITION BY ne_id, kpi_name)
    ) QUALIFY bool_or(stray) OVER (PARTITION BY ne_id, kpi_name) AND NOT stray
)
SELECT ne_id, kpi_name, max(count(*)) OVER w AS n_values, count(*) AS n_kept, step AS n_rounds,
       avg(kpi_value) AS mean_value, stddev_pop(kpi_value) AS std_value,
       min(kpi_value) AS min_value, max(kpi_value) AS max_value
FROM kept GROUP BY ne_id, kpi_name, step
WINDOW w AS (PARTITION BY ne_id, kpi_name) QUALIFY step = max(step) OVER w
"""

SCORING_INPUT = f"""
SELECT msg_id, epoch_ms({period_start_sql(step=1000)}) AS event_time, ne_id, ne_type, vendor_name, kpi_name, kpi_value,
       category, ne_name, comunity_name, province_name, city_name, location_id
FROM {decode_messages_sql("kpi_messages", {**ENRICHED_KPI_SCHEMA, "kpi_value": "float"})}
WHERE kpi_name = 'DL_DATA_VOLUME' AND ne_id IN (SELECT ne_id FROM kpi_history)
"""

RANGE_VERDICTS = """
SELECT report_id, start_time, ne_id, kpi_name, kpi_value,
       CASE WHEN kpi_value <= 0 OR kpi_value > 1000000 THEN -1 WHEN kpi_value > 0 THEN 1 END AS prediction,
       coalesce(prediction = -1, false) AS anomaly
FROM kpi_reports
"""
