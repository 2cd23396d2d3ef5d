"""Local Outlier Factor (Breunig et al., 2000) on the KPI value, one model per series.

In one dimension, the ``k`` nearest neighbours of a value lie within ``k`` ranks of it, so no
pairwise join is needed. A series too large for one task is sharded by rank range, and each shard
overlaps the adjacent ones just enough to give exact results. Floating-point rounding can make many
distant values tie on distance; in that case a shard also fetches the first rows of the tied run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.detectors.forest import normal_percent
from cellgauge.detectors.tasks import (
    Columns,
    transform_groups,
    extend_paired,
    to_double_array,
)
from cellgauge.operators.groups import (
    GroupedRows,
    next_non_null,
    per_part,
    row_position,
    running_sum,
)
from cellgauge.operators.percentiles import array_percentile, with_percentiles
from cellgauge.operators.series import TRAIN, in_split
from cellgauge.sources.workspace import checkpoint_rows

N_NEIGHBOURS = 20
# Keeps the density finite when a value repeats more than ``k`` times.
_DENSITY_FLOOR = 1e-10
_CUTOFF_TOLERANCE = 1e-9
_FITTED_SCHEMA = {
    "k_distance": "double",
    "density": "double",
    "lof": "double",
    "cutoff": "double",
}
_SCORED_SCHEMA = {"lof": "double", "cutoff": "double"}
_MODEL_COLUMNS = ("kpi_value", "k_distance", "density", "cutoff")


@per_part
def fit_lof(
    train: GroupedRows, k: int = N_NEIGHBOURS, contamination: float = 0.05
) -> GroupedRows:
    """Fit LOF and return each training point with ``k_distance``, ``density``, ``lof`` and ``cutoff``.

    Series with a single training point have no model.
    """
    cutoff_percentile = normal_percent(contamination)
    shard_size = train.task_rows

    def fit_group(group: pa.Table) -> Columns:
        values = to_double_array(group, "kpi_value")
        if len(values) < 2:
            return {}
        order = np.argsort(values)
        fitted = _fit_sorted(values[order], k, cutoff_percentile)
        return {name: fitted[name][np.argsort(order)] for name in _FITTED_SCHEMA}

    def fit_shard(group: pa.Table) -> Columns:
        if not (fitted := fit_group(group)):
            return {}
        order = np.argsort(to_double_array(group, "rank"))
        sorted_values = to_double_array(group, "kpi_value")[order]
        ranks = to_double_array(group, "rank")[order]
        indices = np.arange(len(order))
        neighbours, _ = _find_nearest_neighbours(
            sorted_values, sorted_values, indices, indices + 1, min(k, len(indices) - 1)
        )
        is_required = ranks // shard_size == group["shard"][0].as_py()
        is_required[neighbours[is_required]] = True
        lower_bounds = np.where(
            is_required,
            _find_unresolved_ties(sorted_values, ranks, sorted_values, neighbours),
            np.nan,
        )
        return {**fitted, "floor": lower_bounds[np.argsort(order)]}

    def fit_shards(df: DataFrame) -> DataFrame:
        return transform_groups(
            df, [*train.keys, "shard"], fit_shard, {**_FITTED_SCHEMA, "floor": "double"}
        )

    if train.fit_in_memory:
        model = train.using(
            transform_groups(train.rows, train.keys, fit_group, _FITTED_SCHEMA)
        )
    else:
        # A point's LOF depends on neighbours up to three hops away.
        overlap = 3 * k
        ranked = train.scan(["kpi_value"], rank=row_position()).pinned()
        shard_ids = F.expr(
            f"sequence(greatest(rank - {overlap}, 0) DIV {shard_size}, (rank + {overlap}) DIV {shard_size})"
        )
        fitted_df = _resolve_ties(
            fit_shards, ranked.rows.withColumn("shard", F.explode(shard_ids)), ranked, k
        )
        deduplicated_df = fitted_df.where(f"rank DIV {shard_size} = shard").drop(
            "rank", "shard", "cutoff"
        )
        model = with_percentiles(
            train.using(deduplicated_df).pinned(), "lof", cutoff=cutoff_percentile
        )
    return _flag_anomalies(model.where(F.col("lof").isNotNull()))


@per_part
def score_lof(
    points: GroupedRows, model: GroupedRows, k: int = N_NEIGHBOURS
) -> GroupedRows:
    """Add ``lof``, ``cutoff`` and ``anomaly``, scoring new points against training points only.

    The neighbour count is the same as in training: ``min(k, n - 1)`` for a series with ``n`` training points.
    """

    def score_group(group: pa.Table, model_table: pa.Table) -> Columns:
        model_table = model_table.sort_by("kpi_value")
        return _score(
            {name: to_double_array(model_table, name) for name in _MODEL_COLUMNS},
            to_double_array(group, "kpi_value"),
            k,
        )

    def score_shard(group: pa.Table, model_table: pa.Table) -> Columns:
        sorted_values, ranks = (
            to_double_array(model_table.sort_by("rank"), name)
            for name in ("kpi_value", "rank")
        )
        values = to_double_array(group, "kpi_value")
        positions = np.searchsorted(sorted_values, values)
        neighbours, _ = _find_nearest_neighbours(
            sorted_values, values, positions, positions, min(k, len(sorted_values) - 1)
        )
        return {
            **score_group(group, model_table),
            "floor": _find_unresolved_ties(sorted_values, ranks, values, neighbours),
        }

    model_points = points.counterpart(model).select(*_MODEL_COLUMNS)
    if points.fit_in_memory and model_points.fit_in_memory:
        scored_df = extend_paired(
            points.rows, model_points.rows, points.keys, score_group, _SCORED_SCHEMA
        )
    else:
        sharded_df, candidates_df, ranked = _shard_by_value(points, model_points, k)
        added_schema = {**_SCORED_SCHEMA, "floor": "double"}
        score_shards = partial(
            extend_paired,
            sharded_df,
            by=[*points.keys, "shard"],
            kernel=score_shard,
            added=added_schema,
        )
        scored_df = _resolve_ties(score_shards, candidates_df, ranked, k)
    return _flag_anomalies(points.using(scored_df.drop("shard")))


@per_part
def fit_and_score(
    points: GroupedRows, k: int = N_NEIGHBOURS, contamination: float = 0.05
) -> GroupedRows:
    """Fit on each series' training split and score the remaining points, discarding the model."""
    is_training = in_split(TRAIN)
    if not points.fit_in_memory:
        points = points.pinned()
        model = fit_lof(points.where(is_training).select("kpi_value"), k, contamination)
        return score_lof(points.where(~is_training), model, k)

    def fit_and_score_group(group: pa.Table) -> Columns:
        values = to_double_array(group, "kpi_value")
        is_new = to_double_array(group, "_training") == 0
        if (~is_new).sum() < 2:
            return {}
        model = _fit_sorted(np.sort(values[~is_new]), k, normal_percent(contamination))
        columns = {name: np.full(len(values), np.nan) for name in _SCORED_SCHEMA}
        for name, result in _score(model, values[is_new], k).items():
            columns[name][is_new] = result
        return columns

    scored_df = transform_groups(
        points.with_columns(_training=is_training).rows,
        points.keys,
        fit_and_score_group,
        _SCORED_SCHEMA,
    )
    return _flag_anomalies(
        points.using(scored_df.where(~is_training).drop("_training"))
    )


def _shard_by_value(
    points: GroupedRows, model_points: GroupedRows, k: int
) -> tuple[DataFrame, DataFrame, GroupedRows]:
    """Shard new points by value range, sorting them together with the training points.

    Return the sharded points, each shard's candidate neighbours, and all ranked training points.
    """
    keys = list(points.keys)
    packed_df = model_points.select(
        "kpi_value", F.struct(*_MODEL_COLUMNS).alias("trained")
    ).rows
    combined = GroupedRows(
        points.rows.unionByName(packed_df, allowMissingColumns=True),
        points.keys,
        points.largest + model_points.largest,
        points.total + model_points.total,
    )
    is_training = F.col("trained").isNotNull()
    ranked = combined.scan(
        ["kpi_value"], place=row_position(), rank=running_sum(is_training.cast("int"))
    )
    ranked = ranked.pinned().rows
    new_df = ranked.where(~is_training).withColumn(
        "shard", F.expr(f"place DIV {points.task_rows}")
    )
    rank_bounds_df = new_df.groupBy(*keys, "shard").agg(
        F.min("rank").alias("low"), F.max("rank").alias("high")
    )
    # Include one extra rank so that a shard at either end is not mistaken for a short series.
    required_ranks_df = rank_bounds_df.withColumn(
        "rank", F.explode(F.sequence(F.col("low") - k, F.col("high") + k + 1))
    )
    train_df = ranked.where(is_training).select(*keys, "rank", "trained.*")
    candidates_df = required_ranks_df.drop("low", "high").join(
        train_df, [*keys, "rank"]
    )
    return (
        new_df.select(*points.rows.columns, "shard"),
        candidates_df,
        model_points.using(train_df),
    )


def _resolve_ties(
    compute_shards: Callable[[DataFrame], DataFrame],
    candidates_df: DataFrame,
    ranked: GroupedRows,
    k: int,
) -> DataFrame:
    """Run ``compute_shards``, adding missing training rows to ``candidates_df`` until all ties are resolved."""
    keys = list(ranked.keys)
    while True:
        result_df = checkpoint_rows(compute_shards(candidates_df))
        lower_bounds_df = result_df.where("floor IS NOT NULL").select(
            *keys, "shard", F.col("floor").alias("kpi_value")
        )
        if lower_bounds_df.isEmpty():
            return result_df.drop("floor")
        combined_df = lower_bounds_df.distinct().unionByName(
            ranked.select("kpi_value", "rank").rows, allowMissingColumns=True
        )
        run_starts_df = (
            ranked.using(combined_df, growth=2)
            .scan(["kpi_value", "rank"], start=next_non_null(F.col("rank")))
            .rows
        )
        # Fetch the first k rows of the tied run, plus the rows their densities depend on.
        required_ranks = F.explode(
            F.sequence(F.col("start") - 2 * k, F.col("start") + 3 * k)
        ).alias("rank")
        fetched_df = (
            run_starts_df.where("rank IS NULL")
            .select(*keys, "shard", required_ranks)
            .join(ranked.rows, [*keys, "rank"])
        )
        candidates_df = checkpoint_rows(
            candidates_df.unionByName(fetched_df).dropDuplicates(
                [*keys, "shard", "rank"]
            )
        )


def _find_unresolved_ties(
    sorted_values: np.ndarray,
    ranks: np.ndarray,
    queries: np.ndarray,
    neighbours: np.ndarray,
) -> np.ndarray:
    """Find queries whose lowest neighbour may tie on distance with rows outside the shard.

    Return the smallest value at the same distance for those queries, and NaN for the rest.
    """
    lowest = neighbours.min(axis=1)
    at_boundary = (np.diff(ranks, prepend=0) > 1)[lowest] & (
        sorted_values[lowest] < queries
    )
    query = queries[at_boundary]
    boundary = sorted_values[lowest[at_boundary]]
    low = boundary - 2 * np.spacing(query - boundary)
    high = boundary
    while np.any((low < (mid := low / 2 + high / 2)) & (mid < high)):
        is_tied = query - mid == query - boundary
        low = np.where(is_tied, low, mid)
        high = np.where(is_tied, mid, high)
    lower_bounds = np.full(len(queries), np.nan)
    lower_bounds[at_boundary] = np.where(high < boundary, high, np.nan)
    return lower_bounds


def _flag_anomalies(scored: GroupedRows) -> GroupedRows:
    exceeds_cutoff = F.col("lof") > F.col("cutoff") * (1 + _CUTOFF_TOLERANCE)
    return scored.with_columns(anomaly=F.coalesce(exceeds_cutoff, F.lit(False)))


def _fit_sorted(
    sorted_values: np.ndarray, k: int, cutoff_percentile: float
) -> dict[str, np.ndarray]:
    ranks = np.arange(len(sorted_values))
    neighbours, distance = _find_nearest_neighbours(
        sorted_values, sorted_values, ranks, ranks + 1, min(k, len(sorted_values) - 1)
    )
    k_distance = distance.max(axis=1)
    density = _local_reachability_density(k_distance[neighbours], distance)
    lof = density[neighbours].mean(axis=1) / density
    cutoff = np.full(len(sorted_values), array_percentile(lof, cutoff_percentile))
    return {
        "kpi_value": sorted_values,
        "k_distance": k_distance,
        "density": density,
        "lof": lof,
        "cutoff": cutoff,
    }


def _score(model: dict[str, np.ndarray], values: np.ndarray, k: int) -> Columns:
    sorted_values = model["kpi_value"]
    ranks = np.searchsorted(sorted_values, values)
    neighbours, distance = _find_nearest_neighbours(
        sorted_values, values, ranks, ranks, min(k, len(sorted_values) - 1)
    )
    lof = model["density"][neighbours].mean(axis=1) / _local_reachability_density(
        model["k_distance"][neighbours], distance
    )
    return {"lof": lof, "cutoff": np.full(len(values), model["cutoff"][0])}


def _find_nearest_neighbours(
    sorted_values: np.ndarray,
    queries: np.ndarray,
    left_end: np.ndarray,
    right_start: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest neighbours.

    Candidates are ``sorted_values[:left_end]`` and ``sorted_values[right_start:]``. The j-th value
    to the left is a neighbour if and only if the (k + 1 - j)-th to the right is not, so ``k``
    comparisons determine the set. Ties are broken in favour of the smaller (left) value.
    """
    left = left_end[:, None] - k + np.arange(k)
    right = right_start[:, None] + np.arange(k)
    left_distance = queries[:, None] - sorted_values.take(left, mode="clip")
    right_distance = sorted_values.take(right, mode="clip") - queries[:, None]
    use_left = (left >= 0) & (
        (right >= len(sorted_values)) | (left_distance <= right_distance)
    )
    neighbours = np.where(use_left, left, right)
    distance = np.where(use_left, left_distance, right_distance)

    # Distinct values far from the query can round to the same distance. Prefer the smallest here too.
    leftmost = left_end - use_left.sum(axis=1)
    left_radius = queries - sorted_values.take(leftmost, mode="clip")
    run_start = leftmost
    for stride in 2 ** np.arange(len(sorted_values).bit_length())[::-1]:
        is_tied = (run_start >= stride) & (
            queries - sorted_values.take(run_start - stride, mode="clip") == left_radius
        )
        run_start = run_start - stride * is_tied
    return (
        neighbours
        - (use_left & (distance == left_radius[:, None]))
        * (leftmost - run_start)[:, None],
        distance,
    )


def _local_reachability_density(
    neighbour_k_distance: np.ndarray, distance: np.ndarray
) -> np.ndarray:
    return 1 / (
        _DENSITY_FLOOR + np.maximum(neighbour_k_distance, distance).mean(axis=1)
    )
