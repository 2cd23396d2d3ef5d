"""Test that sketch-based queries stay within their error bounds on inputs too large for exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from cellgauge.functions.time import HOUR_MS
from cellgauge.plans.kpis import approx_heavy_elements, approx_reporting_elements
from cellgauge.plans.reports import approx_kpi_percentiles
from tests.support import run_sql, collect_tuples


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    """Write a skewed synthetic feed: three elements send 10%, 2.1% and 0.9% of the rows, and 60,000 send the rest."""
    feed_dir = tmp_path_factory.mktemp("feed")
    spark.range(0, 200_000, 1, 7).selectExpr(
        """CASE WHEN id % 1000 < 100 THEN 'hub' WHEN id % 1000 < 121 THEN '' WHEN id % 1000 < 130 THEN 'light'
                WHEN id % 1000 > 130 THEN string(pmod(hash(id), 60000)) END AS ne_id""",
        "string(id % 3) AS counter_code",
        "if(id < 199000, 'Acme', NULL) AS vendor_name",
        f"id DIV 90000 * {HOUR_MS} AS start_time",
    ).write.parquet(str(feed_dir / "counter_readings.parquet"))
    return str(feed_dir)


def test_approx_heavy_elements_finds_heavy_hitters(spark, feed):
    total = 199 * 999

    assert collect_tuples(approx_heavy_elements(spark, feed)) == [
        ("Acme", "", total, pytest.approx(199 * 21, abs=total / 1000)),
        ("Acme", "hub", total, pytest.approx(199 * 100, abs=total / 1000)),
    ]


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, feed, tmp_path
):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}', start_time // {step} * {step}, vendor_name, count(*), count(DISTINCT ne_id),
                   count(DISTINCT (ne_id, counter_code))
            FROM counter_readings WHERE ne_id IS NOT NULL GROUP BY ALL"""
        for grain, step in (("hour", HOUR_MS), ("day", 24 * HOUR_MS))
    )
    expected = [tuple(row.values()) for row in run_sql(exact_sql, feed).to_pylist()]
    readings_df = spark.read.parquet(f"{feed}/counter_readings.parquet")
    readings_df.union(readings_df).repartition(3).write.parquet(
        str(tmp_path / "counter_readings.parquet")
    )

    result_df = approx_reporting_elements(spark, feed)

    assert {row[:4]: row[4:] for row in collect_tuples(result_df)} == {
        row[:4]: pytest.approx(row[4:], rel=0.03) for row in expected
    }
    duplicated_result_df = approx_reporting_elements(spark, str(tmp_path))
    assert collect_tuples(duplicated_result_df.drop("n_readings")) == collect_tuples(
        result_df.drop("n_readings")
    )


def test_approx_percentiles_are_input_values_within_rank_error(spark, tmp_path):
    reports_df = spark.range(0, 60_000, 1, 5).selectExpr(
        "if(id % 20 = 0, 'huge', 'usual') AS kpi_name",
        "CASE WHEN id < 3 THEN 'tiny' WHEN id % 3 = 0 THEN 'north' END AS comunity_name",
        "CAST(pmod(hash(id), 9999) * 0.001 + if(id % 20 = 0, 100000000000000000, 0) AS decimal(38,3)) AS kpi_value",
    )
    reports_df.write.parquet(str(tmp_path / "kpi_reports.parquet"))
    groups = defaultdict(list)
    for value, name, region in collect_tuples(
        reports_df, "kpi_value", "kpi_name", "comunity_name"
    ):
        groups["region", region, name].append(value)
        groups["network", None, name].append(value)

    actual = collect_tuples(approx_kpi_percentiles(spark, str(tmp_path)))

    assert len(actual) == 5 * len(groups)
    for *group_key, pct, n, estimate in actual:
        values = groups[tuple(group_key)]
        tolerance = 0.001 * n + 1
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert n == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n * pct / 100 <= max_rank + tolerance
