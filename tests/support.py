"""Helpers to build small inputs and to compare results."""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from cellgauge.schemas import Schema, to_ddl
from cellgauge.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY, build_session
from cellgauge.sources.datasets import DATASET_SCHEMAS

# Lower the limits so that a few thousand rows exercise the code paths for skewed keys and large tables.
LOW_LIMITS_CONF = {TASK_ROWS_KEY: "150", BROADCAST_BYTES_KEY: "0"}


def create_local_session() -> SparkSession:
    """Create a local session in a time zone far from UTC, since results must not depend on the time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("cellgauge-tests", "local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_df(
    spark: SparkSession, schema: Schema, rows: Sequence[Mapping], **defaults
) -> DataFrame:
    """Build a DataFrame from partial rows, filling missing columns from ``defaults`` or with null."""
    values = [tuple({**defaults, **row}.get(name) for name in schema) for row in rows]
    return spark.createDataFrame(values, to_ddl(schema))


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    collected = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in DATASET_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                conn.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(rows: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(rows.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only doubles are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_for_comparison(actual)
    expected = _normalize_for_comparison(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} is null in other rows"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col).equals(
                pc.list_value_length(expected_col)
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        if actual_col.type == pa.float64():
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            mismatch_mask = pc.not_equal(actual_col, expected_col)
            assert (
                actual.filter(mismatch_mask)[:3].to_pylist()
                == expected.filter(mismatch_mask)[:3].to_pylist()
            ), name


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Flatten structs, cast timestamps to epoch microseconds, and sort rows with doubles as the last sort keys."""
    table = table.flatten()
    for i, field in enumerate(table.schema):
        if pa.types.is_timestamp(field.type):
            table = table.set_column(
                i, field.name, table[i].cast(pa.timestamp("us")).cast(pa.int64())
            )
    sort_fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    sort_fields.sort(key=lambda field: field.type == pa.float64())
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
