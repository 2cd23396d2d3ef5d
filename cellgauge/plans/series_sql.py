"""DuckDB SQL equivalents of the time series queries."""

from cellgauge.plans.kpis_sql import period_start_sql

# Shared CTEs that transform the raw KPI history into standardized points.
SERIES_CTES = """
points AS (
    SELECT ne_id, kpi_name, start_time, CASE WHEN isfinite(kpi_value) THEN kpi_value END AS kpi_value
    FROM kpi_history WHERE ne_id IS NOT NULL AND kpi_name IS NOT NULL AND start_time IS NOT NULL
), known AS (
    FROM points WHERE kpi_value IS NOT NULL
), numbered AS (
    SELECT *, count(*) OVER (PARTITION BY ne_id, kpi_name) AS n,
           row_number() OVER (PARTITION BY ne_id, kpi_name ORDER BY start_time, kpi_value NULLS LAST) AS pos
    FROM points
), split AS (
    SELECT *, CASE WHEN pos <= 7 * n // 10 THEN 'train'
                   WHEN pos <= 7 * n // 10 + (n - 7 * n // 10) // 2 THEN 'validation'
                   ELSE 'test' END AS split_name,
           CASE WHEN kpi_value IS NOT NULL THEN start_time END AS known_time
    FROM numbered
), bracketed AS (
    SELECT *, lag(kpi_value IGNORE NULLS) OVER w AS v0, lag(known_time IGNORE NULLS) OVER w AS t0,
           lead(kpi_value IGNORE NULLS) OVER w AS v1, lead(known_time IGNORE NULLS) OVER w AS t1
    FROM split WINDOW w AS (PARTITION BY ne_id, kpi_name ORDER BY pos)
), filled AS (
    SELECT ne_id, kpi_name, pos, start_time,
           coalesce(kpi_value, v0 + (v1 - v0) * (start_time - t0) / (t1 - t0), v0) AS kpi_value, split_name,
           CASE WHEN known_time IS NOT NULL THEN 'measured' WHEN v0 IS NULL THEN 'missing'
                WHEN v1 IS NULL THEN 'held' ELSE 'interpolated' END AS origin
    FROM bracketed
), prepared AS (
    SELECT * EXCLUDE (origin) FROM filled WHERE origin <> 'missing'
), moments AS (
    SELECT ne_id, kpi_name, avg(kpi_value) AS train_mean, stddev_samp(kpi_value) AS train_std,
           min(kpi_value) < max(kpi_value) AS varies
    FROM prepared WHERE split_name = 'train' GROUP BY ALL
), scaled AS (
    SELECT * EXCLUDE (varies), CASE WHEN varies THEN (kpi_value - train_mean) / train_std END AS z
    FROM prepared LEFT JOIN moments USING (ne_id, kpi_name)
)"""

PROFILES = f"""
WITH {SERIES_CTES}
SELECT ne_id, kpi_name, count(*) AS n_rows, count(*) - count(kpi_value) AS n_nulls,
       CAST((100000 * n_nulls // n_rows + 5) // 10 * 0.01 AS decimal(5,2)) AS null_pct,
       min(start_time) AS first_time, max(start_time) AS last_time,
       avg(kpi_value) AS mean_value, stddev_samp(kpi_value) AS std_value, min(kpi_value) AS min_value,
       quantile_cont(kpi_value, 0.25) AS q1, quantile_cont(kpi_value, 0.5) AS median_value,
       quantile_cont(kpi_value, 0.75) AS q3, max(kpi_value) AS max_value,
       bool_or(kpi_value IS NULL AND v0 IS NULL) AS nulls_remain
FROM bracketed GROUP BY 1, 2
"""

HISTOGRAMS = f"""
WITH {SERIES_CTES}, ranges AS (
    SELECT ne_id, kpi_name, CASE WHEN min(kpi_value) = max(kpi_value) THEN 0.5 ELSE 0 END AS margin,
           min(kpi_value) - margin AS lo, max(kpi_value) + margin AS hi
    FROM known GROUP BY 1, 2
), counts AS (
    SELECT ne_id, kpi_name, least(29, floor(30 * (kpi_value - lo) / (hi - lo))) AS bin, count(*) AS n
    FROM known JOIN ranges USING (ne_id, kpi_name) GROUP BY ALL
)
SELECT ne_id, kpi_name, CAST(bin AS int) AS bin_no, lo + bin * (hi - lo) / 30 AS bin_low,
       lo + (bin + 1) * (hi - lo) / 30 AS bin_high, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range(30)) AS bin FROM ranges) LEFT JOIN counts USING (ne_id, kpi_name, bin)
"""

BOX_STATS = f"""
WITH {SERIES_CTES}, quartiles AS (
    SELECT ne_id, kpi_name, quantile_cont(kpi_value, 0.25) AS q1,
           quantile_cont(kpi_value, 0.5) AS median_value, quantile_cont(kpi_value, 0.75) AS q3
    FROM known GROUP BY ALL
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) - kpi_value > 1e-9 AS low, kpi_value - (q3 + 1.5 * (q3 - q1)) > 1e-9 AS high
    FROM known JOIN quartiles USING (ne_id, kpi_name)
)
SELECT ne_id, kpi_name, count(*) AS n_values, q1, median_value, q3,
       least(q1, min(kpi_value) FILTER (NOT low AND NOT high)) AS low_whisker,
       greatest(q3, max(kpi_value) FILTER (NOT low AND NOT high)) AS high_whisker,
       count(*) FILTER (low) AS n_low_outliers, count(*) FILTER (high) AS n_high_outliers
FROM fenced GROUP BY ne_id, kpi_name, q1, median_value, q3
"""

EARLIEST_POINTS = f"""
WITH {SERIES_CTES}
SELECT ne_id, kpi_name, pos, epoch_ms(start_time) AS start_time_ts, kpi_value
FROM numbered WHERE pos <= n // 20
"""

INTERPOLATED_POINTS = f"WITH {SERIES_CTES} SELECT * EXCLUDE (split_name) FROM filled"

SPLIT_POINTS = f"WITH {SERIES_CTES} SELECT ne_id, kpi_name, pos, start_time, kpi_value, split_name FROM split"

STANDARDIZED_POINTS = f"WITH {SERIES_CTES} SELECT * FROM scaled"

SEQUENCES = f"""
WITH {SERIES_CTES}, ordered AS (
    SELECT *, row_number() OVER (PARTITION BY ne_id, kpi_name ORDER BY start_time, kpi_value) AS pos
    FROM known
)
SELECT ne_id, kpi_name, pos, start_time, max(start_time) OVER w AS end_time,
       list(kpi_value) OVER w AS kpi_values
FROM ordered
WINDOW w AS (PARTITION BY ne_id, kpi_name ORDER BY pos ROWS BETWEEN CURRENT ROW AND 95 FOLLOWING)
QUALIFY count(*) OVER w = 96
"""

GAPS = f"""
WITH {SERIES_CTES}, slots AS (
    SELECT ne_id, kpi_name, {period_start_sql()} AS slot, count(kpi_value) > 0 AS covered FROM points GROUP BY ALL
), holes AS (
    SELECT ne_id, kpi_name, slot + 900000 AS gap_start,
           lead(slot) OVER (PARTITION BY ne_id, kpi_name ORDER BY slot) AS gap_end
    FROM slots WHERE covered
)
SELECT *, (gap_end - gap_start) // 900000 AS n_windows,
       (SELECT count(*) FROM slots s WHERE s.ne_id = h.ne_id AND s.kpi_name = h.kpi_name
            AND slot >= gap_start AND slot < gap_end) AS n_null_windows
FROM holes h WHERE gap_end > gap_start
"""

DAILY_PROFILES = f"""
WITH {SERIES_CTES}
SELECT ne_id, kpi_name, isodow(epoch_ms(start_time)) > 5 AS weekend,
       CAST(hour(epoch_ms(start_time)) AS int) AS hour_of_day, count(*) AS n_values,
       avg(kpi_value) AS mean_value, quantile_cont(kpi_value, 0.05) AS p05,
       quantile_cont(kpi_value, 0.5) AS median_value, quantile_cont(kpi_value, 0.95) AS p95
FROM known GROUP BY ALL
"""

BUSY_HOURS = f"""
WITH {SERIES_CTES}, slots AS (
    SELECT ne_id, kpi_name, {period_start_sql(step=86_400_000)} AS day_start, {period_start_sql()} AS slot, max(kpi_value) AS v
    FROM known WHERE kpi_name IN (SELECT kpi_name FROM kpi_catalog WHERE enabled AND unit = 'simple')
    GROUP BY ALL
), hours AS (
    SELECT *, sum(v) OVER (PARTITION BY ne_id, kpi_name, day_start) AS day_total,
           list(v) OVER (PARTITION BY ne_id, kpi_name, day_start ORDER BY slot
                         RANGE BETWEEN CURRENT ROW AND 2700000 FOLLOWING) AS four
    FROM slots
)
SELECT ne_id, kpi_name, day_start, slot AS busy_start,
       four[1] + four[2] + four[3] + four[4] AS busy_value, day_total
FROM hours WHERE len(four) = 4
QUALIFY row_number() OVER (PARTITION BY ne_id, kpi_name, day_start ORDER BY busy_value DESC, slot) = 1
"""

DRIFT = f"""
WITH {SERIES_CTES}, sides AS (
    SELECT ne_id, kpi_name, kpi_value, CASE WHEN split_name = 'train' THEN kpi_value END AS past,
           CASE WHEN split_name <> 'train' THEN kpi_value END AS recent
    FROM split WHERE kpi_value IS NOT NULL
), shares AS (
    SELECT *, count(past) OVER up_to / nullif(count(past) OVER whole, 0)
              - count(recent) OVER up_to / nullif(count(recent) OVER whole, 0) AS difference,
           recent NOT BETWEEN min(past) OVER whole AND max(past) OVER whole AS outside
    FROM sides
    WINDOW whole AS (PARTITION BY ne_id, kpi_name), up_to AS (PARTITION BY ne_id, kpi_name ORDER BY kpi_value)
)
SELECT ne_id, kpi_name, count(past) AS n_train, count(recent) AS n_recent, avg(past) AS train_mean,
       avg(recent) AS recent_mean, max(abs(difference)) AS ks_distance,
       avg(CAST(outside AS int)) AS outside_share
FROM shares WHERE difference IS NOT NULL GROUP BY 1, 2
"""
