"""Tests for loading the stored history from CSV files and counters."""

import math

import numpy as np
import pytest
from cellgauge.plans import detection, kpis_sql, series_sql
from cellgauge.schemas import HISTORY_SCHEMA, IMPORTED_HISTORY_SCHEMA
from tests.network import catalog
from tests.support import assert_matches_sql, collect_tuples

HEADER = "startTime,neId,kpiName,kpiValue"


def write_landing_files(landing_dir, **contents):
    landing_dir.mkdir()
    for name, content in contents.items():
        (landing_dir / f"{name} 100%.csv").write_bytes(content.encode())
    return str(landing_dir)


def test_counters_to_models_summarizes_every_series(spark, data_dir):
    summary_df = detection.counters_to_models(spark, data_dir).drop(
        "cutoff", "train_anomalies", "validation_anomalies"
    )

    expected_sql = f"""
        WITH kpi_history AS (
            SELECT * REPLACE (kpi_value::varchar::double AS kpi_value) FROM ({kpis_sql.ENRICHED_KPIS})
        ), {series_sql.SERIES_CTES}
        SELECT ne_id, kpi_name, count(*) AS n_points, count(kpi_value) FILTER (split_name = 'train') AS n_train,
               count(kpi_value) FILTER (split_name = 'validation') AS n_validation,
               count(kpi_value) FILTER (split_name = 'test') AS n_test,
               avg(kpi_value) FILTER (split_name = 'train') AS train_mean, n_train >= 2 AS has_model
        FROM filled GROUP BY 1, 2
    """
    assert_matches_sql(summary_df, expected_sql, data_dir)
