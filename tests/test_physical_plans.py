"""Regression tests for the physical plan properties that keep queries efficient at scale."""

import re

import pytest

from cellgauge.operators.kpis import compute_kpis
from cellgauge.operators.messages import decode_kpis
from cellgauge.plans import dashboards, detection, kpis, series
from cellgauge.session import TASK_ROWS_KEY, get_shuffle_partitions
from cellgauge.sources.datasets import read_dataset
from tests.support import configured


@pytest.fixture
def explain(spark, capsys):
    def get_physical_plan(df):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_compute_kpis_uses_one_scan_and_one_shuffle(spark, data_dir, explain):
    dataset_names = ("counter_readings", "kpi_catalog", "element_inventory")

    plan = explain(
        compute_kpis(*(read_dataset(spark, data_dir, name) for name in dataset_names))
    )

    assert (
        count_shuffles(plan),
        plan.count("BroadcastHashJoin"),
        plan.count("counter_readings.parquet"),
    ) == (1, 2, 1)
    assert "partial_sum" in plan and "received_at" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [kpis.kpi_time_rollup, kpis.kpi_area_rollup, kpis.approx_reporting_elements],
)
def test_rollups_scan_counters_once(spark, data_dir, explain, query):
    assert explain(query(spark, data_dir)).count("counter_readings.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        series.series_standardize,
        series.series_sequences,
        series.series_drift,
        detection.seasonal_baseline_anomalies,
    ],
)
def test_series_steps_share_one_shuffle(spark, data_dir, explain, query):
    assert count_shuffles(explain(query(spark, data_dir))) == 1


def test_dashboard_filters_are_pushed_down(spark, data_dir, explain):
    plan = explain(dashboards.dashboard_filtered_reports(spark, data_dir))

    assert count_shuffles(plan) == 0 and "ne_name" not in plan
    for pushed_filter in (
        "EqualTo(category,Traffic)",
        "In(city_name",
        "GreaterThanOrEqual(start_time",
    ):
        assert pushed_filter in plan


def test_rankings_apply_partial_limit_before_shuffle(spark, data_dir, explain):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        explain(dashboards.top_cities_by_kpi(spark, data_dir)),
    )


def test_payload_is_parsed_once_when_filtered(spark, data_dir, explain):
    decoded_df = decode_kpis(read_dataset(spark, data_dir, "kpi_messages"))

    assert (
        explain(decoded_df.where("ne_id = 'A' AND kpi_value > 1")).count("from_json")
        == 1
    )


@pytest.fixture
def assert_bounded_tasks(spark, data_dir, explain):
    """Assert bounded task memory: no aggregation precedes the first shuffle, whose partition count scales with rows."""

    def check_plan(query):
        with configured(spark, {TASK_ROWS_KEY: "20"}):
            plan = explain(query(spark, data_dir))
        *_, first_shuffle = re.finditer(
            r"\bExchange hashpartitioning\(.*, (\d+)\)", plan
        )
        assert "Aggregate" not in plan[first_shuffle.end() :] and int(
            first_shuffle[1]
        ) > get_shuffle_partitions(spark)

    return check_plan


def test_operand_sums_have_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks(kpis.kpi_operand_sums)


def test_series_gaps_use_one_shuffle_without_map_side_aggregation(
    spark, data_dir, explain
):
    plan = explain(series.series_gaps(spark, data_dir))

    assert (
        count_shuffles(plan) == 1 and "Aggregate" not in plan.partition("Exchange ")[2]
    )


def test_zero_causes_have_bounded_task_size(assert_bounded_tasks):
    assert_bounded_tasks(kpis.kpi_zero_causes)


@pytest.mark.parametrize("query", [kpis.kpi_time_rollup, kpis.kpi_area_rollup])
def test_rollups_have_bounded_task_size(assert_bounded_tasks, query):
    assert_bounded_tasks(query)
