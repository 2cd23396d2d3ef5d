from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cellgauge.functions.time import DAY_MS, WINDOW_MS
from cellgauge.jobs.kpi_table import (
    RUNNING_KPI,
    backfill_formulas,
    build_kpi_table,
    delivery_outcomes,
    kpi_table,
    merge_counters,
)
from cellgauge.operators.catalog import set_formulas_enabled
from cellgauge.operators.kpis import compute_kpis, compute_window_kpis
from cellgauge.schemas import INVENTORY_SCHEMA, KPI_SCHEMA
from tests.network import catalog, make_formula, make_reading, make_readings_df
from tests.support import make_df, collect_tuples


def test_kpi_values_match_hand_computed_cases(spark):
    cases = {
        "ratio of sums": ("rate", [1, 2], [4, 5], "33.333"),
        "no denominator": ("rate", [7], [], "0"),
        "zero denominator": ("rate", [7], [3, -3], "0"),
        "half away from zero": ("rate", [-1], [1600], "-0.063"),
        "not capped": ("rate", [5], [2], "250"),
        "null numerator beside a denominator": ("rate", [None], [2], "0"),
        "unknown unit": ("gauge", [7], [1], "0"),
        "repeats add up": ("simple", [4, 4, None], [], "8"),
        "only nulls": ("simple", [None], [], None),
        "beyond 64 bits": ("simple", [2**63 - 1] * 3, [], str(3 * (2**63 - 1))),
    }
    formulas = [
        make_formula(name, f"{name} n", f"{name} d", unit)
        for name, (unit, *_) in cases.items()
    ]
    readings = [
        make_reading(f"{name} n", value)
        for name, (_, values, _, _) in cases.items()
        for value in values
    ]
    readings += [
        make_reading(f"{name} d", value)
        for name, (_, _, values, _) in cases.items()
        for value in values
    ]

    result_df = compute_window_kpis(
        make_readings_df(spark, readings), catalog(spark, formulas)
    )

    assert dict(collect_tuples(result_df, "kpi_name", "kpi_value")) == {
        name: value and Decimal(value) for name, (*_, value) in cases.items()
    }


def test_formula_matching_is_exact_and_window_end_is_exclusive(spark):
    formulas = [
        make_formula("V", "a", ""),
        make_formula("off", "a", enabled=False),
        make_formula("unset", "a", enabled=None),
    ]
    readings = [
        make_reading("a", 1, WINDOW_MS - 1),
        make_reading("a", 2, WINDOW_MS),
        make_reading("a", 4, -1),
    ]
    readings += [
        make_reading("", 8, 2 * WINDOW_MS),
        make_reading("A", 16),
        make_reading(None, 32),
        make_reading("a", 64, None),
    ]
    readings += [make_reading("a", 128, vendor_name="other")]

    result_df = compute_window_kpis(
        make_readings_df(spark, readings), catalog(spark, formulas)
    )

    assert collect_tuples(result_df, "start_time", "kpi_value") == [
        (-WINDOW_MS, 4),
        (0, 1),
        (WINDOW_MS, 2),
        (2 * WINDOW_MS, 0),
    ]


def test_preserves_rows_for_elements_missing_from_inventory(spark, sizing):
    readings = [make_reading("a", 1, ne_id=ne_id) for ne_id in ("E1", "e1", None)]
    inventory_df = make_df(
        spark,
        INVENTORY_SCHEMA,
        [{"ne_id": "E1", "city_name": "Town"}, {"ne_id": "silent"}],
    )

    result_df = compute_kpis(
        make_readings_df(spark, readings),
        catalog(spark, [make_formula("V", "a")]),
        inventory_df,
    )

    assert collect_tuples(result_df, "ne_id", "city_name") == [
        (None, None),
        ("E1", "Town"),
        ("e1", None),
    ]


def test_rebuild_overwrites_existing_table(spark, tmp_path):
    table = kpi_table(spark, str(tmp_path))
    catalog_df = catalog(spark, [make_formula("V", "a")])

    for day in (0, 1):
        readings_df = make_readings_df(spark, [make_reading("a", 5, day * DAY_MS)])
        build_kpi_table(
            readings_df, catalog_df, make_df(spark, INVENTORY_SCHEMA, []), table
        )

    assert collect_tuples(table.read(), "start_time", "kpi_value") == [(DAY_MS, 5)]


@pytest.fixture
def running(spark, tmp_path):
    return kpi_table(spark, str(tmp_path), RUNNING_KPI)


def test_merge_is_idempotent_and_writes_only_affected_rows(spark, tmp_path, running):
    catalog_df = catalog(spark, [make_formula("R", "n", "d", "rate")])
    first_batch = [
        make_reading("n", 1, ne_id=None),
        make_reading("d", 4, ne_id=None),
        make_reading("d", 1, DAY_MS),
    ]
    late_batch = [make_reading("n", 2, ne_id=None), make_reading("n", 1, WINDOW_MS)]

    merge_counters(make_readings_df(spark, first_batch), catalog_df, running, "first")
    for _ in range(2):
        merge_counters(make_readings_df(spark, late_batch), catalog_df, running, "late")

    assert collect_tuples(
        delivery_outcomes(running, "late"),
        "start_time",
        "kpi_value",
        "previous_value",
        "outcome",
    ) == [
        (0, 75, 25, "revised"),
        (WINDOW_MS, 0, None, "inserted"),
        (DAY_MS, 0, 0, "kept"),
    ]
    (output_path,) = tmp_path.glob("*-late")
    assert spark.read.parquet(str(output_path)).count() == 2


def test_backfill_matches_full_recompute_with_new_catalog(spark, running):
    old_catalog_df = catalog(
        spark,
        [
            make_formula("V", "a"),
            make_formula("V", "b", enabled=False),
            make_formula("W", "a", enabled=False),
        ],
    )
    is_newly_enabled = F.col("kpi_id") > 0
    new_catalog_df = set_formulas_enabled(old_catalog_df, is_newly_enabled, True)
    readings_df = make_readings_df(
        spark,
        [make_reading("a", 1), make_reading("b", 2), make_reading("a", 4, WINDOW_MS)],
    )
    merge_counters(readings_df, old_catalog_df, running, "first")

    for label in ("backfill", "backfill", "once-more"):
        backfill_formulas(readings_df, new_catalog_df, is_newly_enabled, running, label)
        assert collect_tuples(running.read(), *KPI_SCHEMA) == collect_tuples(
            compute_window_kpis(readings_df, new_catalog_df)
        )

    assert collect_tuples(
        running.read().where("delivery = 'first'"), "kpi_name", "start_time"
    ) == [("V", WINDOW_MS)]
