"""Check that each built-in query with a SQL equivalent matches the DuckDB result of that SQL."""

import pytest

from cellgauge.plans import (
    dashboards,
    dashboards_sql,
    detection,
    detection_sql,
    dimensions,
    dimensions_sql,
    kpis,
    kpis_sql,
    reports,
    reports_sql,
    series,
    series_sql,
    streams,
    streams_sql,
)
from tests.support import LOW_LIMITS_CONF, assert_matches_sql, configured

SQL_BY_QUERY = {
    kpis.batch_counter_kpis: kpis_sql.ENRICHED_KPIS,
    kpis.merge_late_counters: kpis_sql.MERGED_KPIS,
    kpis.decode_counter_messages: kpis_sql.DECODED_COUNTERS,
    kpis.kpi_operand_sums: kpis_sql.OPERAND_SUMS,
    kpis.kpi_time_rollup: kpis_sql.TIME_ROLLUP,
    kpis.kpi_area_rollup: kpis_sql.AREA_ROLLUP,
    kpis.kpi_extreme_elements: kpis_sql.EXTREME_ELEMENTS,
    kpis.kpi_zero_causes: kpis_sql.ZERO_CAUSES,
    kpis.unmatched_counter_audit: kpis_sql.UNMATCHED_COUNTERS,
    kpis.element_feed_completeness: kpis_sql.FEED_COMPLETENESS,
    kpis.repeated_readings_audit: kpis_sql.REPEATED_READINGS,
    kpis.counter_lateness_profile: kpis_sql.LATENESS_PROFILE,
    dimensions.load_kpi_catalog: dimensions_sql.CATALOG_OPERANDS,
    dimensions.load_element_inventory: dimensions_sql.LOADED_INVENTORY,
    dimensions.upsert_element_inventory: dimensions_sql.MERGED_INVENTORY,
    series.profile_kpi_history: series_sql.PROFILES,
    series.series_histogram: series_sql.HISTOGRAMS,
    series.series_box_stats: series_sql.BOX_STATS,
    series.series_head_fraction: series_sql.EARLIEST_POINTS,
    series.series_interpolate: series_sql.INTERPOLATED_POINTS,
    series.series_split: series_sql.SPLIT_POINTS,
    series.series_standardize: series_sql.STANDARDIZED_POINTS,
    series.series_sequences: series_sql.SEQUENCES,
    series.series_gaps: series_sql.GAPS,
    series.series_daily_profile: series_sql.DAILY_PROFILES,
    series.series_busy_hour: series_sql.BUSY_HOURS,
    series.series_drift: series_sql.DRIFT,
    detection.lof_training_scores: detection_sql.TRAINING_OUTLIER_FACTORS,
    detection.lof_novelty_scores: detection_sql.VALIDATION_OUTLIER_FACTORS,
    detection.point_error_anomalies: detection_sql.POINT_ERRORS,
    detection.sequence_error_anomalies: detection_sql.WINDOW_ERRORS,
    detection.seasonal_baseline_anomalies: detection_sql.SEASONAL_DEVIATIONS,
    detection.sigma_clipped_baseline: detection_sql.CLIPPED_BASELINES,
    detection.select_scoring_input: detection_sql.SCORING_INPUT,
    detection.score_with_supplied_model: detection_sql.RANGE_VERDICTS,
    dashboards.kpi_dashboard_refresh: dashboards_sql.KPI_PANELS,
    dashboards.anomaly_dashboard_refresh: dashboards_sql.ANOMALY_PANELS,
    dashboards.dashboard_filtered_reports: dashboards_sql.FILTERED_REPORTS,
    dashboards.dashboard_control_options: dashboards_sql.CONTROL_OPTIONS,
    dashboards.top_cities_by_kpi: dashboards_sql.TOP_CITIES,
    dashboards.element_kpi_trend: dashboards_sql.ELEMENT_TRENDS,
    dashboards.kpi_map_grid: dashboards_sql.MAP_GRID,
    dashboards.kpi_map_from_store: dashboards_sql.MAP_LAYERS,
    dashboards.sites_in_viewport: dashboards_sql.VISIBLE_SITES,
    dashboards.anomaly_tiles_by_element: dashboards_sql.ELEMENT_TILES,
    dashboards.anomaly_trend: dashboards_sql.ANOMALY_TRENDS,
    reports.republish_kpi_reports: reports_sql.KPI_MESSAGES,
    reports.republish_anomaly_reports: reports_sql.ANOMALY_MESSAGES,
    reports.read_hourly_range: reports_sql.REPORTS_IN_RANGE,
    reports.export_kpi_history: reports_sql.FINAL_HISTORY,
    reports.reenrich_kpi_reports: reports_sql.RESTATED_REPORTS,
    reports.kpi_revision_bias: reports_sql.REVISION_BIAS,
    reports.sleeping_elements: reports_sql.SLEEPING_ELEMENTS,
    reports.anomaly_episodes: reports_sql.EPISODES,
    reports.anomaly_hotspot_sites: reports_sql.HOTSPOT_SITES,
    reports.anomaly_incidents: reports_sql.INCIDENTS,
    streams.ingest_counter_files: streams_sql.COUNTER_MESSAGES,
    streams.stream_counter_kpis: streams_sql.KPIS_FROM_MESSAGES,
    streams.stream_kpis_resume: streams_sql.KPIS_PER_RUN,
    streams.stream_kpis_bounded_lateness: streams_sql.TIMELY_KPIS,
    streams.stream_latest_kpi_table: streams_sql.LATEST_KPIS,
    streams.collect_kpi_messages: streams_sql.KPI_STORE,
    streams.collect_anomaly_messages: streams_sql.ANOMALY_STORE,
    streams.stream_supplied_scoring: streams_sql.RANGE_FLAGGED_MESSAGES,
    streams.stream_supplied_model_scoring: streams_sql.RANGE_FLAGS_BY_MESSAGE,
    streams.stream_anomaly_severity: streams_sql.SEVERITY_TILES,
    streams.stream_feed_outages: streams_sql.OUTAGES,
    streams.stream_sequence_errors: streams_sql.LIVE_WINDOW_ERRORS,
}

SIZE_SENSITIVE_QUERIES = [
    kpis.batch_counter_kpis,
    kpis.counter_lateness_profile,
    series.profile_kpi_history,
    series.series_histogram,
    series.series_box_stats,
    series.series_standardize,
    series.series_sequences,
    series.series_gaps,
    series.series_drift,
    detection.lof_novelty_scores,
    detection.sequence_error_anomalies,
    detection.seasonal_baseline_anomalies,
    detection.sigma_clipped_baseline,
    detection.select_scoring_input,
    reports.reenrich_kpi_reports,
    reports.sleeping_elements,
    streams.stream_counter_kpis,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize(
    "query", SIZE_SENSITIVE_QUERIES, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_with_split_keys_and_no_broadcast(
    spark, data_dir, query
):
    with configured(spark, LOW_LIMITS_CONF):
        assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)
