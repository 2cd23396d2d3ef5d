"""Exact percentiles by rank, without holding a group's values in memory.

A percentile ``p`` of ``n`` values is interpolated linearly at the zero-based rank
``(n - 1) * p / 100``. Null values are ignored.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.operators.groups import GroupedRows, group_sum, running_sum


def rank_values(groups: GroupedRows, value_col: str) -> GroupedRows:
    """Add the 1-based ``value_rank`` and the non-null count ``n_ranked`` that ``percentile`` requires."""
    non_null_flag = F.col(value_col).isNotNull().cast("int")
    return groups.scan(
        [value_col],
        value_rank=running_sum(non_null_flag),
        n_ranked=group_sum(non_null_flag),
    )


def percentile(value_col: str, percent: float) -> Column:
    """Return an aggregate expression for one percentile over the output of ``rank_values``."""
    return _interpolate(*_percentile_bounds(value_col, percent))


def with_percentiles(
    groups: GroupedRows, value_col: str, **percents: float
) -> GroupedRows:
    """Add each group's percentiles as columns on all of its rows."""
    temp_cols = {
        name: [f"_{name}_{suffix}" for suffix in ("below", "above", "share")]
        for name in percents
    }
    aggregates = {}
    for name, percent in percents.items():
        aggregates.update(
            zip(temp_cols[name], _percentile_bounds(value_col, percent), strict=True)
        )
    with_bounds = rank_values(groups, value_col).with_totals(**aggregates)
    percentile_exprs = {
        name: _interpolate(*map(F.col, temp_cols[name])) for name in percents
    }
    return with_bounds.with_columns(**percentile_exprs).drop(
        "value_rank", "n_ranked", *aggregates
    )


def array_percentile(
    values: np.ndarray, percent: float, counts: np.ndarray | None = None
) -> float:
    """Compute an array's percentile, bit-identical to ``percentile``. ``counts`` are frequency weights."""
    order = np.argsort(values)
    cumulative_counts = (
        np.arange(1, len(values) + 1) if counts is None else np.cumsum(counts[order])
    )
    rank = (cumulative_counts[-1] - 1) * float(percent) / 100
    lower, upper = values[
        order[
            np.searchsorted(cumulative_counts, [np.floor(rank), np.ceil(rank)], "right")
        ]
    ]
    return float(_interpolate(lower, upper, rank - np.floor(rank)))


def _percentile_bounds(value_col: str, percent: float) -> tuple[Column, Column, Column]:
    target_rank = (F.col("n_ranked") - 1) * float(percent) / 100
    rank = F.col("value_rank") - 1
    return (
        F.max(F.when(rank == F.floor(target_rank), F.col(value_col))),
        F.max(F.when(rank == F.ceil(target_rank), F.col(value_col))),
        F.max(target_rank - F.floor(target_rank)),
    )


def _interpolate(lower, upper, fraction):
    return lower + (upper - lower) * fraction
