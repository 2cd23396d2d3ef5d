import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cellgauge.functions.time import MINUTE_MS, WINDOW_MS
from cellgauge.operators import profile, series
from cellgauge.operators.series import to_series
from cellgauge.schemas import HISTORY_SCHEMA
from tests.network import history, to_pandas
from tests.support import make_df, collect_tuples


def test_interpolation_is_weighted_by_elapsed_time(spark):
    points = zip(
        (0, 15, 30, 75, 90), (None, 10.0, math.nan, 50.0, math.inf), strict=True
    )
    rows = [
        {"start_time": minute * MINUTE_MS, "kpi_value": value}
        for minute, value in points
    ]

    filled = series.interpolate_time(
        to_series(make_df(spark, HISTORY_SCHEMA, rows, ne_id="A", kpi_name="V"))
    )

    assert collect_tuples(filled.rows, "pos", "kpi_value", "origin") == [
        (1, None, "missing"),
        (2, 10, "measured"),
        (3, 20, "interpolated"),
        (4, 50, "measured"),
        (5, 50, "held"),
    ]
    assert collect_tuples(profile.has_nulls(filled), "has_nulls") == [(True,)]


def test_interpolation_across_partitions_matches_pandas(spark, sizing):
    values = [None] * 50 + [3.0] + [None] * 700 + [9.5, None, 1.0] + [None] * 300

    filled = series.interpolate_time(to_series(history(spark, A=values, B=[None, 7.0])))

    expected = pd.Series(values, dtype=float).interpolate()
    np.testing.assert_allclose(
        to_pandas(filled.rows, "ne_id", "pos").kpi_value, [*expected, np.nan, 7.0]
    )


def test_split_sizes(spark):
    points = to_series(history(spark, one=[1], ten=range(10), more=range(101)))

    split = series.split_chronologically(series.number_points(points))

    sizes = (
        split.rows.groupBy("ne_id")
        .pivot("split_name", ["train", "validation", "test"])
        .count()
    )
    assert collect_tuples(sizes) == [
        ("more", 70, 15, 16),
        ("one", None, None, 1),
        ("ten", 7, 1, 2),
    ]


def test_earliest_fraction_avoids_floating_point_error(spark):
    head = series.take_earliest_fraction(
        to_series(history(spark, A=range(100), B=range(3))), 0.29
    )

    assert collect_tuples(head.rows.groupBy("ne_id").count()) == [("A", 29)]


def test_summary_statistics_for_small_series(spark):
    points = to_series(history(spark, A=[1, 2, None, 4, 8, None], B=[None]))

    assert collect_tuples(profile.summarize_series(points), "n_rows", "n_values") == [
        (1, 0),
        (6, 4),
    ]
    assert collect_tuples(profile.summarize_nulls(points), "n_nulls", "null_pct") == [
        (1, 100),
        (2, Decimal("33.33")),
    ]
    assert collect_tuples(
        profile.describe_series(points), "q1", "median_value", "q3", "std_value"
    ) == [
        (None, None, None, None),
        (1.75, 3, 5, pytest.approx(3.0957, abs=1e-4)),
    ]


def test_histograms_match_numpy(spark):
    values = {
        "noisy": np.random.default_rng(1).gamma(2, size=500),
        "constant": np.full(5, 7.0),
    }

    histograms = to_pandas(
        profile.histogram(to_series(history(spark, **values))), "bin_no"
    )

    for ne_id, bins in histograms.groupby("ne_id"):
        counts, edges = np.histogram(values[ne_id], 30)
        assert list(bins.n_values) == list(counts)
        np.testing.assert_allclose([*bins.bin_low, bins.bin_high.iloc[-1]], edges)


def test_box_plot_whiskers_are_clamped_to_quartiles(spark):
    box = profile.compute_box_stats(
        profile.mark_outliers(to_series(history(spark, A=[0, 100, 100, 100])))
    )

    assert collect_tuples(
        box, "q1", "low_whisker", "high_whisker", "n_low_outliers"
    ) == [(75, 75, 100, 1)]


def test_decades_long_gap_is_reported_as_single_row(spark):
    points = [
        (0, 1.0),
        (7, None),
        (7, None),
        (2_000_000, 1.0),
        (2_000_001, 1.0),
        (2_000_002, None),
    ]
    rows = [
        {"start_time": window * WINDOW_MS, "kpi_value": value}
        for window, value in points
    ]

    gaps = profile.gaps(
        to_series(make_df(spark, HISTORY_SCHEMA, rows, ne_id="A", kpi_name="V"))
    )

    assert collect_tuples(gaps, "gap_start", "n_windows", "n_null_windows") == [
        (WINDOW_MS, 1_999_999, 1)
    ]


def test_select_series_filters_by_list_or_dataframe(spark):
    df = make_df(
        spark,
        HISTORY_SCHEMA,
        [{"ne_id": ne_id} for ne_id in ("A", "a", "B", None)],
        kpi_name="V",
    )

    assert collect_tuples(series.select_series(df), "ne_id") == [
        (None,),
        ("A",),
        ("B",),
        ("a",),
    ]
    assert collect_tuples(series.select_series(df, ["A"], ["V"]), "ne_id") == [("A",)]
    assert collect_tuples(
        series.select_series(df, history(spark, B=[1, 2])), "ne_id"
    ) == [("B",)]
