"""Cluster elements by daily profile, so that similar cells can share a detector.

Uses k-means with k-means++ seeding (Arthur and Vassilvitskii, 2007). Random draws come from
hashes of the element ids, so unlike MLlib's they do not depend on how rows are
partitioned. Multiple restarts share each pass over the data, and a pass collects
only one vector of sums per restart and centroid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.detectors.tasks import Columns, transform_batches
from cellgauge.functions.time import hour_of_day
from cellgauge.operators.series import clean_points
from cellgauge.sources.workspace import checkpoint_rows

_HOURS = 24
_CONVERGENCE_TOLERANCE = 1e-12
_ITERATIONS_BEFORE_PRUNING = 5
_SEED_CANDIDATE_SCHEMA = "restart bigint, speed double, shape array<double>"


def compute_daily_profiles(history_df: DataFrame, kpi_name: str) -> DataFrame:
    """Compute ``profile``, the hourly means normalized to sum to 1, for elements with values in all 24 hours."""
    points_df = clean_points(history_df.where(F.col("kpi_name") == kpi_name)).where(
        "kpi_value IS NOT NULL"
    )
    hourly = points_df.groupBy("ne_id", hour_of_day("start_time").alias("hour"))
    hourly = hourly.agg(F.avg("kpi_value").alias("mean"))
    means = F.sort_array(F.collect_list(F.struct("hour", "mean")))["mean"]
    daily_df = hourly.groupBy("ne_id").agg(means.alias("means"))
    daily_df = daily_df.withColumn(
        "total", F.aggregate("means", F.lit(0.0), lambda acc, x: acc + x)
    )
    complete_df = daily_df.where((F.size("means") == _HOURS) & (F.col("total") > 0))
    return complete_df.select(
        "ne_id",
        F.transform("means", lambda mean: mean / F.col("total")).alias("profile"),
    )


def cluster_profiles(
    profiles_df: DataFrame, k: int = 4, restarts: int = 32, seed: int = 327
) -> tuple[DataFrame, DataFrame]:
    """Return the elements with ``cluster_id`` and ``distance``, and the clusters with their ``centre``.

    A cluster's id is its smallest ``ne_id``. There are ``k`` clusters, or one per distinct profile if fewer.
    """
    profiles_df = checkpoint_rows(profiles_df)
    centroids = _refine_centroids(
        profiles_df, _init_centroids(profiles_df, k, restarts, seed)
    )

    def assign_clusters(batch: pa.Table) -> Columns:
        sq_distances = _squared_distances(_to_matrix(batch, "profile"), centroids)
        return {
            "cluster": sq_distances.argmin(axis=1),
            "distance": np.sqrt(sq_distances.min(axis=1)),
        }

    assignments_df = checkpoint_rows(
        transform_batches(
            profiles_df, assign_clusters, {"cluster": "int", "distance": "double"}
        )
    )
    centroid = F.lit(centroids.tolist()).cast("array<array<double>>")[F.col("cluster")]
    clusters_df = assignments_df.groupBy("cluster").agg(
        F.min("ne_id").alias("cluster_id"), centroid.alias("centre")
    )
    # Safe to broadcast: there are at most ``k`` cluster ids.
    labelled_df = assignments_df.join(
        F.broadcast(clusters_df.drop("centre")), "cluster"
    )
    return labelled_df.select(
        "ne_id", "profile", "cluster_id", "distance"
    ), clusters_df.drop("cluster")


def _init_centroids(
    profiles_df: DataFrame, k: int, restarts: int, seed: int
) -> np.ndarray:
    """Sample initial centroids, weighted by squared distance to the nearest one already chosen.

    The result has shape ``(restart, centroid, hour)``.
    """
    centroids = np.empty((restarts, 0, _HOURS))

    def sample_candidates(batch: pa.Table) -> dict:
        """Sample one profile per restart: the one with the smallest exponential draw, using its weight as the rate."""
        points = _to_matrix(batch, "profile")
        uniform = (_to_matrix(batch, "draws").T % 2**52 + 0.5) / 2**52
        weights = (
            [
                _squared_distances(points, restart_centroids).min(axis=1)
                for restart_centroids in centroids
            ]
            if centroids.size
            else 1.0
        )
        priorities = weights / -np.log(uniform)
        selected = priorities.argmax(axis=1)
        return {
            "restart": range(restarts),
            "speed": priorities.max(axis=1),
            "shape": list(points[selected]),
        }

    for centroid_index in range(k):
        draws = F.expr(
            f"transform(sequence(1, {restarts}), i -> xxhash64(ne_id, i, {centroid_index}, {seed}))"
        )
        candidates_df = _summarize_batches(
            profiles_df.withColumn("draws", draws),
            sample_candidates,
            _SEED_CANDIDATE_SCHEMA,
        )
        samples = (
            candidates_df.where("speed > 0")
            .groupBy("restart")
            .agg(F.max_by("shape", "speed"))
            .collect()
        )
        if len(samples) < restarts:
            break
        centroids = np.concatenate(
            [centroids, [[profile] for _, profile in sorted(samples)]], axis=1
        )
    return centroids


def _refine_centroids(profiles_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm on all restarts at once, pruning the worst until the best converges."""
    k = centroids.shape[1]
    iteration = 0
    best_error = np.inf

    def compute_partial_sums(batch: pa.Table) -> dict:
        """Compute each cluster's profile sum, member count and sum of squared errors."""
        points, sums = _to_matrix(batch, "profile"), []
        for restart_centroids in centroids:
            sq_distances = _squared_distances(points, restart_centroids)
            terms = np.column_stack(
                [points, np.ones(len(points)), sq_distances.min(axis=1)]
            )
            sums.extend((sq_distances.argmin(axis=1) == np.arange(k)[:, None]) @ terms)
        return {"slot": range(len(sums)), "vector": sums}

    while k:
        partial_sums_df = _summarize_batches(
            profiles_df, compute_partial_sums, "slot bigint, vector array<double>"
        )
        sum_rows = (
            partial_sums_df.select("slot", F.posexplode("vector"))
            .groupBy("slot", "pos")
            .sum("col")
            .collect()
        )
        sums = np.array([total for _, _, total in sorted(sum_rows)]).reshape(
            len(centroids), k, -1
        )
        sizes = sums[..., _HOURS, None]
        errors = sums[..., -1].sum(axis=1)
        new_centroids = np.divide(
            sums[..., :_HOURS], sizes, out=centroids.copy(), where=sizes > 0
        )
        # Rank restarts with empty clusters last. Compare in float32 so summation order does not break ties.
        ranking = np.lexsort([errors.astype(np.float32), (sizes == 0).sum(axis=(1, 2))])
        best = ranking[0]
        # A real reassignment always lowers the error; any other is rounding noise and could cycle forever.
        stalled = iteration > _ITERATIONS_BEFORE_PRUNING and errors[best] >= best_error
        if stalled or np.allclose(
            new_centroids[best],
            centroids[best],
            rtol=_CONVERGENCE_TOLERANCE,
            atol=_CONVERGENCE_TOLERANCE,
        ):
            return new_centroids[best]
        iteration = iteration + 1
        best_error = errors[best]
        centroids = (
            new_centroids
            if iteration < _ITERATIONS_BEFORE_PRUNING
            else new_centroids[ranking[: len(ranking) // 2 + 1]]
        )
    return centroids[0]


def _summarize_batches(
    profiles_df: DataFrame, summarize: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(summarize(pa.Table.from_batches([batch])))

    return profiles_df.mapInArrow(summarize_partition, schema)


def _to_matrix(batch: pa.Table, column_name: str) -> np.ndarray:
    return (
        batch[column_name]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(batch.num_rows, -1)
    )


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)
