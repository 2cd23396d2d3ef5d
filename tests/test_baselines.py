import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellgauge.detectors.clipping import sigma_clip
from cellgauge.detectors.shapes import cluster_profiles, compute_daily_profiles
from cellgauge.operators.series import to_series
from cellgauge.plans.detection import daily_shape_clusters
from tests.network import history, to_pandas
from tests.support import collect_tuples


def reference_clip_stats(values):
    inliers, n_iterations = values, 0
    while (
        is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-9
    ).any():
        inliers = inliers[~is_outlier]
        n_iterations = n_iterations + 1
    return (
        len(values),
        len(inliers),
        n_iterations,
        inliers.mean(),
        inliers.std(),
        inliers.min(),
        inliers.max(),
    )


def test_sigma_clip_matches_reference(spark, sizing):
    rng = np.random.default_rng(2)
    values = {
        "heavy tails": rng.standard_cauchy(2500),
        "one at a time": np.concatenate([np.zeros(30), 10.0 ** np.arange(60)]),
        "ends constant": np.concatenate([np.full(700, 0.1), rng.random(20) + 5]),
        "far from zero": 1e9 + rng.standard_t(3, 600),
        "single": np.array([4.0]),
    }

    actual = sigma_clip(to_series(history(spark, empty=[None], **values)))

    assert {row[0]: row[2:] for row in collect_tuples(actual)} == {
        # Doubles near 1e9 are about 1e-7 apart, so means of that magnitude may differ in the least significant bits.
        name: pytest.approx(reference_clip_stats(series), abs=1e-9, rel=1e-15)
        for name, series in values.items()
    }


def make_profiles_df(spark, profiles):
    rows = [
        (f"E{i:02d}", list(map(float, profile))) for i, profile in enumerate(profiles)
    ]
    return spark.createDataFrame(rows, "ne_id string, profile array<double>")


def within_cluster_sse(profiles, labels):
    return sum(
        ((profiles[labels == c] - profiles[labels == c].mean(axis=0)) ** 2).sum()
        for c in set(labels)
    )


def test_clustering_converges_to_near_optimal_sse(spark):
    profiles = np.random.default_rng(4).dirichlet(np.ones(24), 8)

    assignments, centroids = cluster_profiles(make_profiles_df(spark, profiles))

    actual = to_pandas(assignments, "ne_id")
    centroids = dict(collect_tuples(centroids))
    labels = actual.cluster_id.to_numpy()
    optimal_sse = min(
        within_cluster_sse(profiles, np.array([0, *rest]))
        for rest in itertools.product(range(4), repeat=7)
    )
    assert within_cluster_sse(profiles, labels) <= 1.1 * optimal_sse
    assert (
        list(actual.groupby("cluster_id").ne_id.min()) == sorted(centroids)
        and len(centroids) == 4
    )
    for cluster_id, centroid in centroids.items():
        np.testing.assert_allclose(
            centroid, profiles[labels == cluster_id].mean(axis=0)
        )
    min_distances = np.linalg.norm(
        profiles[:, None] - list(centroids.values()), axis=2
    ).min(axis=1)
    np.testing.assert_allclose(actual.distance, min_distances, atol=1e-12)


def test_clusters_do_not_depend_on_partitioning(spark):
    profiles = make_profiles_df(
        spark, np.random.default_rng(6).dirichlet(np.ones(24), 40)
    )

    first, second = (
        cluster_profiles(df)[0]
        for df in (profiles.coalesce(1), profiles.repartition(3))
    )

    assert collect_tuples(first, "ne_id", "cluster_id") == collect_tuples(
        second, "ne_id", "cluster_id"
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    assignments, _ = cluster_profiles(
        make_profiles_df(spark, np.eye(24)[[0, 1, 0, 1, 1]])
    )

    assert collect_tuples(assignments.groupBy("cluster_id").count()) == [
        ("E00", 2),
        ("E01", 3),
    ]
    assert all(df.isEmpty() for df in cluster_profiles(make_profiles_df(spark, [])))


def test_daily_profiles_require_complete_day_with_positive_total(spark):
    actual = compute_daily_profiles(
        history(spark, whole=[2] * 96, partial=[2] * 92, idle=[0] * 96), "V"
    )

    assert collect_tuples(actual) == [("whole", pytest.approx([1 / 24] * 24))]


def test_dataset_traffic_profiles_sum_to_one(spark, data_dir):
    sums = daily_shape_clusters(spark, data_dir).select(
        F.aggregate("profile", F.lit(0.0), lambda acc, x: acc + x)
    )

    assert {round(total, 9) for (total,) in sums.collect()} == {1}
