import math
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from cellgauge.operators.series import number_points, prepare_series, to_series
from cellgauge.plans import detection
from cellgauge.schemas import MESSAGE_SCHEMA, SERIES_KEY
from tests.network import catalog, history, expected_prepared_points, to_pandas
from tests.support import collect_tuples

KEYS = list(SERIES_KEY)
NORMAL_SAMPLES = np.random.default_rng(3).normal(100, 10, 600)


def average_path_length(n):
    return n - 1 if n <= 2 else 2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n


def reference_anomaly_score(values, x, n_trees=1500):
    """Score one value on newly sampled trees using the published isolation forest algorithm."""
    rng = np.random.default_rng(0)
    sample_size = min(256, len(values))
    path_lengths = []
    for _ in range(n_trees):
        node = rng.choice(values, sample_size, replace=False)
        depth = 0
        while depth < math.ceil(math.log2(sample_size)) and node.min() < node.max():
            split_value = rng.uniform(node.min(), node.max())
            node = node[(node <= split_value) == (x <= split_value)]
            depth = depth + 1
        path_lengths.append(depth + average_path_length(len(node)))
    return 2 ** (-np.mean(path_lengths) / average_path_length(sample_size))


def test_training_scoring_and_contamination_sweep_are_consistent(spark, data_dir):
    points = expected_prepared_points(data_dir)
    scores = to_pandas(detection.forest_point_scores(spark, data_dir), *KEYS, "pos")
    models = to_pandas(
        detection.train_series_forests(spark, data_dir), *KEYS
    ).set_index(KEYS)
    sweep = to_pandas(
        detection.forest_contamination_sweep(spark, data_dir),
        *KEYS,
        "contamination_pct"
    )

    columns = [*KEYS, "pos", "start_time", "kpi_value"]
    pd.testing.assert_frame_equal(scores[columns], points[columns])
    by_series = scores.assign(part=points.split_name).groupby(KEYS)
    for row in sweep.itertuples():
        series_scores = by_series.get_group((row.ne_id, row.kpi_name))
        train, validation = (
            series_scores.score[series_scores.part == split]
            for split in ("train", "validation")
        )
        assert row.cutoff == pytest.approx(
            np.percentile(train, 100 - row.contamination_pct)
        )
        assert (row.n_train, row.n_validation) == (len(train), len(validation))
        assert (
            row.train_anomalies
            == sum(train > row.cutoff)
            <= math.ceil(len(train) * row.contamination_pct / 100)
        )
        assert row.validation_anomalies == sum(validation > row.cutoff)
    sweep_at_5_pct = (
        sweep[sweep.contamination_pct == 5]
        .set_index(KEYS)
        .drop(columns="contamination_pct")
    )
    pd.testing.assert_frame_equal(
        models.drop(columns="n_test"), sweep_at_5_pct, check_exact=True
    )
    assert list(models.cutoff) == list(by_series.cutoff.max())


def test_alarm_ranges_contain_exactly_the_anomalous_points(spark, data_dir):
    ranges_df = detection.forest_alarm_ranges(spark, data_dir).fillna(
        {"above": -math.inf, "up_to": math.inf}
    )
    scores_df = detection.forest_point_scores(spark, data_dir)

    in_range_df = scores_df.join(ranges_df, KEYS).where(
        "above < kpi_value AND kpi_value <= up_to"
    )

    assert collect_tuples(in_range_df, *KEYS, "pos") == collect_tuples(
        scores_df.where("anomaly"), *KEYS, "pos"
    )


def test_refresh_starts_from_trained_models(spark, data_dir):
    refreshed_df = detection.refresh_series_forests(spark, data_dir)

    previous_cutoffs = collect_tuples(
        refreshed_df.where("outcome <> 'added'"), *KEYS, "previous_cutoff"
    )
    assert previous_cutoffs == collect_tuples(
        detection.train_series_forests(spark, data_dir), *KEYS, "cutoff"
    )
    assert refreshed_df.where(
        "(outcome = 'kept') <> (n_new = 0) OR NOT cutoff BETWEEN 0 AND 1"
    ).isEmpty()
