"""Estimate each series' baseline mean and standard deviation by iterative sigma clipping.

Clipping only removes values from the tails. A series too large for one task is therefore sorted
into blocks once, and a task receives only the two outer blocks and the moments of the inner ones.
It clips until convergence; another pass is needed only if a bound moves into the inner blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.detectors.tasks import (
    Columns,
    extend_paired,
    to_double_array,
    reduce_groups,
    to_vectors,
)
from cellgauge.operators.groups import GroupedRows, per_part, row_position
from cellgauge.operators.series import drop_null_values
from cellgauge.sources.workspace import checkpoint_rows

_TOLERANCE = 1e-9
_BASELINE_SCHEMA = {
    "n_values": "bigint",
    "n_kept": "bigint",
    "n_rounds": "int",
    "mean_value": "double",
    "std_value": "double",
    "min_value": "double",
    "max_value": "double",
}
_CLIP_RESULT_SCHEMA = {**_BASELINE_SCHEMA, "low": "double", "high": "double"}


class _ClipState(NamedTuple):
    """Iteration state for a series. Values outside ``[low, high]`` are excluded."""

    n_values: int
    n_rounds: int = 0
    low: float = -math.inf
    high: float = math.inf


class _InnerMoments(NamedTuple):
    """Moments of the inner blocks. Sums are relative to a nearby ``pivot`` for numerical stability."""

    n: int = 0
    pivot: float = 0.0
    sum: float = 0.0
    squares: float = 0.0
    extremes: Sequence[float] = ()


@per_part
def sigma_clip(series: GroupedRows, sigmas: float = 3.0) -> DataFrame:
    """Return per-series statistics after iteratively removing outliers.

    An outlier lies more than ``sigmas`` standard deviations from the mean. All-null series are omitted.
    """
    values = drop_null_values(series).select("kpi_value")
    if not values.fit_in_memory:
        return _clip_iteratively(
            _build_sorted_blocks(values), list(series.keys), sigmas
        )

    def clip_in_memory(group: pa.Table) -> dict:
        return _clip(
            np.sort(to_double_array(group, "kpi_value")),
            _InnerMoments(),
            _ClipState(group.num_rows),
            sigmas,
        )

    return reduce_groups(values.rows, series.keys, clip_in_memory, _BASELINE_SCHEMA)


def _build_sorted_blocks(values: GroupedRows) -> DataFrame:
    ranked = values.scan(["kpi_value"], rank=row_position())
    blocks_df = ranked.subdivide(
        block=F.expr(f"rank DIV {values.task_rows}")
    ).aggregate(
        values=F.collect_list("kpi_value"),
        n=F.count("*"),
        least=F.min("kpi_value"),
        greatest=F.max("kpi_value"),
    )
    return checkpoint_rows(
        blocks_df.selectExpr(
            "*",
            "aggregate(values, 0D, (so_far, v) -> so_far + (v - least)) AS sum",
            "aggregate(values, 0D, (so_far, v) -> so_far + (v - least) * (v - least)) AS squares",
        )
    )


def _clip_iteratively(
    blocks_df: DataFrame, keys: list[str], sigmas: float
) -> DataFrame:
    block_stats_df = checkpoint_rows(blocks_df.drop("values"))
    initial_state = (
        F.lit(value).alias(name) for name, value in _ClipState._field_defaults.items()
    )
    active_df = block_stats_df.groupBy(*keys).agg(
        F.sum("n").alias("n_values"), *initial_state
    )
    converged_dfs = []
    while not converged_dfs or not active_df.isEmpty():
        in_range_df = block_stats_df.join(active_df, keys).where(
            "greatest >= low AND least <= high"
        )
        block_range_df = in_range_df.groupBy(*keys).agg(
            F.min("block").alias("first"), F.max("block").alias("last")
        )
        active_blocks_df = checkpoint_rows(in_range_df.join(block_range_df, keys))
        outer_df = blocks_df.join(
            active_blocks_df.where("block IN (first, last)"),
            [*keys, "block"],
            "left_semi",
        )
        state_df = active_df.select(
            *keys, F.struct(*_ClipState._fields).alias("progress")
        )
        state_df = state_df.join(
            _compute_inner_moments(active_blocks_df, keys), keys, "left"
        )
        results_df = checkpoint_rows(
            extend_paired(
                state_df,
                outer_df,
                keys,
                partial(_clip_outer_blocks, sigmas),
                _CLIP_RESULT_SCHEMA,
            )
        )
        converged_dfs.append(
            results_df.where("n_kept IS NOT NULL").select(*keys, *_BASELINE_SCHEMA)
        )
        active_df = results_df.where("n_kept IS NULL").select(
            *keys, *_ClipState._fields
        )
    return reduce(DataFrame.unionByName, converged_dfs)


def _compute_inner_moments(active_blocks_df: DataFrame, keys: list[str]) -> DataFrame:
    pivots_df = active_blocks_df.where("block = (first + last) DIV 2").select(
        *keys, F.col("least").alias("pivot")
    )
    inner_df = active_blocks_df.where("first < block AND block < last").join(
        pivots_df, keys
    )
    moments_df = inner_df.groupBy(*keys, "pivot").agg(
        F.sum("n").alias("n"),
        F.expr("sum(sum + n * (least - pivot))").alias("sum"),
        F.expr(
            "sum(squares + 2 * sum * (least - pivot) + n * pow(least - pivot, 2))"
        ).alias("squares"),
        F.array(F.min("least"), F.max("greatest")).alias("extremes"),
    )
    return moments_df.select(*keys, F.struct(*_InnerMoments._fields).alias("inner"))


def _clip_outer_blocks(
    sigmas: float, state_table: pa.Table, outer_blocks: pa.Table
) -> Columns:
    (row,) = state_table.to_pylist()
    values = np.sort(np.concatenate(to_vectors(outer_blocks, "values")))
    result = _clip(
        values,
        _InnerMoments(**(row["inner"] or {})),
        _ClipState(**row["progress"]),
        sigmas,
    )
    return {name: [value] for name, value in result.items()}


def _clip(
    values: np.ndarray, inner: _InnerMoments, state: _ClipState, sigmas: float
) -> dict:
    """Return the baseline on convergence, or the updated state if a bound moves into the inner blocks."""
    n_values, n_rounds, low, high = state
    while all(low <= extreme <= high for extreme in inner.extremes):
        values = values[(low <= values) & (values <= high)]
        values_with_extremes = np.concatenate([values, inner.extremes])
        min_value = values_with_extremes.min()
        max_value = values_with_extremes.max()
        mean, std = (
            (min_value, 0.0)
            if min_value == max_value
            else _compute_mean_std(values, inner)
        )
        max_deviation = sigmas * std + _TOLERANCE
        if not (min_value < mean - max_deviation or max_value > mean + max_deviation):
            baseline = (
                n_values,
                len(values) + inner.n,
                n_rounds,
                mean,
                std,
                min_value,
                max_value,
            )
            return dict(zip(_BASELINE_SCHEMA, baseline, strict=True))
        low, high, n_rounds = (
            max(low, mean - max_deviation),
            min(high, mean + max_deviation),
            n_rounds + 1,
        )
    return _ClipState(n_values, n_rounds, low, high)._asdict()


def _compute_mean_std(values: np.ndarray, inner: _InnerMoments) -> tuple[float, float]:
    """Return the mean and population standard deviation of ``values`` and the inner blocks combined."""
    n = len(values) + inner.n
    offsets = values - inner.pivot
    shift = (offsets.sum() + inner.sum) / n
    sum_squares = (
        np.sum((offsets - shift) ** 2)
        + inner.squares
        - 2 * shift * inner.sum
        + inner.n * shift**2
    )
    return inner.pivot + shift, np.sqrt(max(sum_squares, 0) / n)
