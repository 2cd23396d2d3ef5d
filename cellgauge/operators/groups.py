"""Window calculations that stay parallel under data skew.

A standard window sorts an entire group in one task. ``GroupedRows`` measures group
sizes once and uses standard windows unless a group is too large for one task. In that
case, it range-partitions the rows into evenly sized blocks, runs the same windows per
block, and corrects each block with a one-row summary of the others. Both strategies
give the same result. If only a few groups are oversized, they are isolated from the
regular groups so that only they incur the cost of the blockwise scan.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce, wraps
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cellgauge.functions.exact import add_known
from cellgauge.operators.joins import join_null_safe, join_lookup
from cellgauge.operators.ranking import with_row_id
from cellgauge.session import get_shuffle_partitions, task_rows, compute_task_count
from cellgauge.sources.workspace import checkpoint_rows, materialize_as_parquet

_MAX_ISOLATED_GROUPS = 64
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


class WindowScan(NamedTuple):
    """An ordered window calculation on ``value`` that can be evaluated blockwise.

    ``over_rows`` is the window function. ``summarize`` reduces a block to one value,
    ``over_blocks`` uses those summaries to compute each block's carry from the other
    blocks, and ``combine`` merges that carry into the block's local results.
    """

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    over_blocks: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _make_window_aggregate(aggregate: Callable[[str], Column], frame_end: int):
    return lambda name, window: aggregate(name).over(
        window.rowsBetween(_FIRST, frame_end)
    )


def _nearest_non_null(
    value: Column, function_name: str, boundary_agg: Callable[[Column, Column], Column]
) -> WindowScan:
    def get_adjacent_value(name: str, window: WindowSpec) -> Column:
        return F.expr(f"{function_name}(`{name}`) IGNORE NULLS").over(window)

    def get_boundary_value(column: Column, order: Column) -> Column:
        return boundary_agg(column, F.when(column.isNotNull(), order))

    return WindowScan(
        value, get_adjacent_value, get_boundary_value, get_adjacent_value, F.coalesce
    )


def running_sum(value: Column) -> WindowScan:
    """Build a scan for the cumulative sum up to and including the current row."""
    return WindowScan(
        value,
        _make_window_aggregate(F.sum, 0),
        lambda v, _: F.sum(v),
        _make_window_aggregate(F.sum, -1),
        add_known,
    )


def group_sum(value: Column) -> WindowScan:
    """Build a scan for the sum over the entire group."""
    unbounded_sum = _make_window_aggregate(F.sum, _LAST)
    return WindowScan(
        value,
        unbounded_sum,
        lambda v, _: F.sum(v),
        unbounded_sum,
        lambda local, total: F.coalesce(total, local),
    )


def row_position() -> WindowScan:
    """Build a scan for the 1-based row number."""
    return running_sum(F.lit(1))


def preceding_max(value: Column) -> WindowScan:
    """Build a scan for the maximum over the preceding rows."""
    prefix_max = _make_window_aggregate(F.max, -1)
    return WindowScan(value, prefix_max, lambda v, _: F.max(v), prefix_max, F.greatest)


def previous_non_null(value: Column) -> WindowScan:
    """Build a scan for the nearest non-null value before the current row."""
    return _nearest_non_null(value, "lag", F.max_by)


def next_non_null(value: Column) -> WindowScan:
    """Build a scan for the nearest non-null value after the current row."""
    return _nearest_non_null(value, "lead", F.min_by)


def per_part(func: Callable) -> Callable:
    """Decorate a per-group operator to run separately on regular and oversized groups and union the results."""

    @wraps(func)
    def wrapper(groups: GroupedRows, /, *args, **kwargs):
        if not groups.parts:
            return func(groups, *args, **kwargs)
        regular, oversized = (func(part, *args, **kwargs) for part in groups.parts)
        return (
            regular.beside(oversized)
            if isinstance(regular, GroupedRows)
            else regular.unionByName(oversized)
        )

    return wrapper


@dataclass(frozen=True, eq=False)
class GroupedRows:
    """A DataFrame with its grouping keys and upper bounds on group size and total row count.

    ``parts`` holds the regular and the oversized groups when they are processed separately.
    A part's ``member`` predicate matches its keys. ``n_tasks``, if set, is the parallelism of a scan.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    largest: int
    total: int
    parts: tuple[GroupedRows, ...] = ()
    member: Column | None = None
    n_tasks: int | None = None

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str]) -> GroupedRows:
        """Create an instance by counting the rows per group in a pass over the key columns."""
        group_sizes = df.groupBy(*keys).count()
        size = F.col("count")
        exceeds_limit = size > task_rows(df.sparkSession)
        max_size, total, max_regular_size, n_oversized = group_sizes.agg(
            F.max(size),
            F.sum(size),
            F.max(F.when(~exceeds_limit, size)),
            F.count_if(exceeds_limit),
        ).collect()[0]
        all_groups = cls(df, tuple(keys), max_size or 0, total or 0)
        if not max_regular_size or not 0 < n_oversized <= _MAX_ISOLATED_GROUPS:
            return all_groups
        oversized_keys = group_sizes.where(exceeds_limit).collect()
        is_oversized = reduce(
            or_,
            (
                reduce(and_, (F.col(k).eqNullSafe(row[k]) for k in keys))
                for row in oversized_keys
            ),
        )
        regular = replace(
            all_groups,
            rows=df.where(~is_oversized),
            largest=max_regular_size,
            member=~is_oversized,
        )
        return regular.beside(
            replace(all_groups, rows=df.where(is_oversized), member=is_oversized)
        )

    def beside(self, oversized: GroupedRows) -> GroupedRows:
        """Union these regular groups with the oversized groups, keeping both as ``parts``."""
        combined = self.rows.unionByName(oversized.rows)
        return replace(oversized, rows=combined, parts=(self, oversized), member=None)

    def own(self, df: DataFrame) -> DataFrame:
        """Filter a DataFrame with the same key columns by this part's ``member`` predicate, if any."""
        return df if self.member is None else df.where(self.member)

    def counterpart(self, other: GroupedRows) -> GroupedRows:
        """Return the subset of ``other`` that corresponds to this part. Both must have the same key columns."""
        matching = (part for part in other.parts if part.member is self.member)
        return next(matching, None) or other.using(self.own(other.rows))

    @property
    def task_rows(self) -> int:
        """Maximum number of rows from one group that a task may hold in memory."""
        return task_rows(self.rows.sparkSession)

    @property
    def fit_in_memory(self) -> bool:
        """True if every group is small enough to pass to Python in a single batch."""
        return self.largest <= self.task_rows

    @property
    def skewed(self) -> bool:
        """True if the largest group exceeds both the task row limit and the average shuffle partition size."""
        avg_partition_rows = self.total / get_shuffle_partitions(self.rows.sparkSession)
        return not self.fit_in_memory and self.largest > avg_partition_rows

    def using(self, df: DataFrame, growth: int = 1) -> GroupedRows:
        """Apply the same grouping to a derived DataFrame with at most ``growth`` rows per input row."""
        return replace(
            self,
            rows=df,
            largest=self.largest * growth,
            total=self.total * growth,
            parts=(),
        )

    @per_part
    def transform(
        self, func: Callable[[DataFrame], DataFrame], growth: int = 1
    ) -> GroupedRows:
        """Apply ``func`` to the rows. Unlike ``using``, this keeps the parts separate."""
        return self.using(func(self.rows), growth)

    @per_part
    def where(self, condition: Column) -> GroupedRows:
        """Filter the rows by ``condition``."""
        return self.using(self.rows.where(condition))

    @per_part
    def select(self, *columns: Column | str) -> GroupedRows:
        """Select the grouping keys and the given columns."""
        return self.using(self.rows.select(*self.keys, *columns))

    @per_part
    def with_columns(self, **columns: Column) -> GroupedRows:
        """Add or replace columns."""
        return self.using(self.rows.withColumns(columns))

    @per_part
    def drop(self, *columns: str) -> GroupedRows:
        """Drop the given columns."""
        return self.using(self.rows.drop(*columns))

    @per_part
    def subdivide(self, **columns: Column) -> GroupedRows:
        """Add columns and append them to the grouping keys."""
        return replace(self.with_columns(**columns), keys=(*self.keys, *columns))

    @per_part
    def pinned(self) -> GroupedRows:
        """Checkpoint the rows so they can be reused without recomputation."""
        return self.using(checkpoint_rows(self.rows))

    @per_part
    def stashed(self) -> GroupedRows:
        """Materialize the rows as Parquet, which takes far less space than ``pinned`` for many narrow rows."""
        return self.using(materialize_as_parquet(self.rows))

    @per_part
    def spread(self) -> GroupedRows:
        """Set the scan parallelism so that each task processes a bounded number of rows."""
        return replace(
            self, n_tasks=compute_task_count(self.rows.sparkSession, self.total)
        )

    @per_part
    def aggregate(self, **aggregates: Column) -> DataFrame:
        """Aggregate to one row per group."""
        return self.rows.groupBy(*self.keys).agg(
            *(a.alias(name) for name, a in aggregates.items())
        )

    @per_part
    def with_totals(self, **aggregates: Column) -> GroupedRows:
        """Add group-level aggregates as columns on every row."""
        if self.skewed:
            return self.join_totals(**aggregates)
        window = Window.partitionBy(*self.keys)
        return self.with_columns(
            **{name: aggregate.over(window) for name, aggregate in aggregates.items()}
        )

    @per_part
    def join_totals(self, **aggregates: Column) -> GroupedRows:
        """Like ``with_totals``, but use a join, reading the rows twice instead of co-locating each group."""
        # Wrapping the keys in a struct makes the join null-safe.
        join_key = F.struct(*self.keys).alias("_key")
        totals = checkpoint_rows(
            self.aggregate(**aggregates).select(join_key, *aggregates)
        )
        joined = join_lookup(
            self.rows.select("*", join_key), totals, ["_key"], balanced=not self.skewed
        )
        return self.using(joined.drop("_key"))

    @per_part
    def scan(self, order: Sequence[Column | str], **scans: WindowScan) -> GroupedRows:
        """Add one column per scan, with each group's rows sorted ascending by ``order``."""
        if self.skewed:
            return self.using(_scan_in_blocks(self.rows, self.keys, order, scans))
        # The windows need a shuffle anyway. Repartitioning first keeps their input columns out of it,
        # and leaves the rows distributed across all partitions for downstream models.
        repartitioned = self.rows.repartition(
            self.n_tasks or get_shuffle_partitions(self.rows.sparkSession), *self.keys
        )
        return self.using(_scan_with_windows(repartitioned, self.keys, order, scans))


def _scan_with_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scans: dict[str, WindowScan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    inputs = {f"_{name}": scan.value for name, scan in scans.items()}
    results = {name: scan.over_rows(f"_{name}", window) for name, scan in scans.items()}
    return df.withColumns(inputs).withColumns(results).drop(*inputs)


def _scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    scans: dict[str, WindowScan],
) -> DataFrame:
    n_blocks = get_shuffle_partitions(df.sparkSession)
    # Use a row id as a tiebreaker so that long runs of equal sort keys are also split across blocks.
    range_partitioned = with_row_id(df, "_block").repartitionByRange(
        n_blocks, *keys, *order, "_block"
    )
    # Range boundaries are sampled, so the blocks must be checkpointed before they are used twice.
    blocks = checkpoint_rows(
        range_partitioned.withColumn("_block", F.spark_partition_id())
    )
    block_keys = [*keys, "_block"]

    summaries = blocks.groupBy(*block_keys).agg(
        *(
            scan.summarize(scan.value, F.struct(*order)).alias(name)
            for name, scan in scans.items()
        )
    )
    block_window = Window.partitionBy(*keys).orderBy("_block")
    carry_cols = {
        f"_carried_{name}": scan.over_blocks(name, block_window)
        for name, scan in scans.items()
    }
    carries = summaries.withColumns(
        {
            **carry_cols,
            "_spans": _make_window_aggregate(F.count, _LAST)("_block", block_window),
        }
    )
    # Only groups that cross a block boundary need a correction, so at most two rows per block are broadcast.
    carries = F.broadcast(
        carries.where(F.col("_spans") > 1).select(*block_keys, *carry_cols)
    )

    # Partition by block id to get one task per block; hash partitioning would distribute them unevenly.
    local_results = _scan_with_windows(
        blocks.repartitionById(n_blocks, "_block"), block_keys, order, scans
    )
    joined = join_null_safe(local_results, carries, block_keys, "left")
    corrected = {
        name: scan.combine(F.col(name), F.col(f"_carried_{name}"))
        for name, scan in scans.items()
    }
    return joined.withColumns(corrected).drop("_block", *carry_cols)
