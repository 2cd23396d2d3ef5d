import numpy as np
import pytest

from cellgauge.detectors.lof import fit_lof, score_lof
from cellgauge.operators.series import to_series
from tests.network import history, to_pandas

RNG = np.random.default_rng(5)
TRAINING_SETS = {
    "smooth": RNG.normal(size=500),
    "ties": RNG.integers(0, 60, 400).astype(float),
    "flood": np.concatenate([np.zeros(350), RNG.random(40), np.full(21, 100.0)]),
    "few": np.array([1.0, 2.0, 4.0]),
    "twenty": np.arange(20.0) ** 2,
    "twenty_one": np.arange(21.0) ** 2,
    "single": np.array([1.0]),
}
NOVELTY_VALUES = np.concatenate([np.arange(-3, 64, 0.5), np.full(200, 1e6)])


def brute_force_lof(train, novelty_values, k=20):
    """Compute local outlier factors for training and novelty values from the full distance matrix."""

    def find_neighbours(distances):
        indices = np.array(
            [np.lexsort([train, row])[: min(k, len(train) - 1)] for row in distances]
        )
        return indices, np.take_along_axis(distances, indices, axis=1)

    def reachability_density(indices, distances):
        return 1 / (
            1e-10 + np.maximum(train_knn[1][indices, -1], distances).mean(axis=1)
        )

    train_knn = find_neighbours(
        np.abs(train[:, None] - train) + np.diag(np.full(len(train), np.inf))
    )
    novelty_knn = find_neighbours(np.abs(novelty_values[:, None] - train))
    return [
        reachability_density(*train_knn)[knn[0]].mean(axis=1)
        / reachability_density(*knn)
        for knn in (train_knn, novelty_knn)
    ]


def test_distance_ties_from_rounding_prefer_smaller_value(spark, sizing):
    train = np.append(TRAINING_SETS["smooth"], 1e18)
    outliers = np.array([1e15, 1e16, 1e18, -1e18])

    model = fit_lof(to_series(history(spark, A=train))).pinned()
    scored = score_lof(to_series(history(spark, A=outliers)), model)

    for actual, expected in zip(
        (model, scored), brute_force_lof(train, outliers), strict=True
    ):
        np.testing.assert_allclose(
            to_pandas(actual.rows, "start_time").lof, expected, rtol=1e-9
        )


def test_lof_matches_brute_force(spark, sizing):
    model = fit_lof(to_series(history(spark, **TRAINING_SETS))).pinned()
    scored = score_lof(
        to_series(history(spark, **dict.fromkeys(TRAINING_SETS, NOVELTY_VALUES))), model
    )

    fitted_by_series = dict(list(to_pandas(model.rows, "start_time").groupby("ne_id")))
    scored_by_series = dict(list(to_pandas(scored.rows, "start_time").groupby("ne_id")))
    assert set(fitted_by_series) == set(TRAINING_SETS) - {"single"}
    assert (
        scored_by_series["single"].lof.isna().all()
        and not scored_by_series["single"].anomaly.any()
    )
    for name in fitted_by_series:
        training_lof, novelty_lof = brute_force_lof(TRAINING_SETS[name], NOVELTY_VALUES)
        cutoff = np.percentile(training_lof, 95)
        np.testing.assert_allclose(fitted_by_series[name].lof, training_lof, rtol=1e-9)
        np.testing.assert_allclose(scored_by_series[name].lof, novelty_lof, rtol=1e-9)
        assert list(scored_by_series[name].cutoff.unique()) == [pytest.approx(cutoff)]
        assert list(scored_by_series[name].anomaly) == list(
            novelty_lof > cutoff * (1 + 1e-9)
        )
