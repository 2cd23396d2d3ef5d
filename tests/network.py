"""Test data builders for a small synthetic network: formulas, readings, messages and KPI histories."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from cellgauge.functions.time import WINDOW_MS
from cellgauge.plans.series_sql import STANDARDIZED_POINTS
from cellgauge.schemas import (
    CATALOG_SCHEMA,
    HISTORY_SCHEMA,
    READING_SCHEMA,
    to_wire_name,
)
from tests.support import make_df, run_sql


def ms_to_datetime(ms: int) -> datetime:
    return datetime.fromtimestamp(ms / 1000, UTC)


def make_formula(
    name: str,
    numerator: str,
    denominator: str | None = None,
    unit: str = "simple",
    **overrides,
) -> dict:
    return {
        "kpi_name": name,
        "counter_num": numerator,
        "counter_den": denominator,
        "unit": unit,
        **overrides,
    }


def catalog(spark: SparkSession, formulas: Sequence[dict]) -> DataFrame:
    rows = [{"kpi_id": i, **row} for i, row in enumerate(formulas)]
    return make_df(spark, CATALOG_SCHEMA, rows, vendor="Acme", enabled=True)


def make_reading(
    code: str | None, value: int | None, time: int | None = 0, **overrides
) -> dict:
    defaults = {"ne_id": "E1", "vendor_name": "Acme"}
    return {
        **defaults,
        "counter_code": code,
        "counter_value": value,
        "start_time": time,
        **overrides,
    }


def make_readings_df(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    return make_df(spark, READING_SCHEMA, rows, received_at=ms_to_datetime(0))


def make_payload(fields: Mapping) -> str:
    return json.dumps({to_wire_name(name): value for name, value in fields.items()})


def history(spark: SparkSession, **series: Sequence[float | None]) -> DataFrame:
    """Build a history of KPI ``V`` with one 15-minute series per keyword argument, using the keyword as ``ne_id``."""
    rows = [
        {
            "ne_id": ne_id,
            "start_time": i * WINDOW_MS,
            "kpi_value": None if value is None else float(value),
        }
        for ne_id, values in series.items()
        for i, value in enumerate(values)
    ]
    return make_df(spark, HISTORY_SCHEMA, rows, kpi_name="V")


def to_pandas(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def expected_prepared_points(data_dir: str) -> pd.DataFrame:
    """Return the gap-filled, split and standardized history, computed without Spark."""
    points = run_sql(STANDARDIZED_POINTS, data_dir).to_pandas()
    return points.sort_values(["ne_id", "kpi_name", "pos"], ignore_index=True)
