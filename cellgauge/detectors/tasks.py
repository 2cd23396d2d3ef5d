"""Run NumPy kernels over bounded-size shards of series and their models using Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellgauge.operators.groups import GroupedRows, per_part
from cellgauge.operators.ranking import with_row_id
from cellgauge.schemas import Schema, to_ddl
from cellgauge.session import get_shuffle_partitions

Columns = Mapping[str, np.ndarray | pa.Array | list]


def to_double_array(table: pa.Table, column_name: str) -> np.ndarray:
    """Convert a numeric column to a float64 array, with NaN for null."""
    return table[column_name].to_numpy().astype(np.float64, copy=False)


def to_vectors(table: pa.Table, column_name: str) -> list[np.ndarray]:
    """Convert an array column to one NumPy array per row."""
    return [scalar.values.to_numpy() for scalar in table[column_name]]


def repartition_groups(
    rows: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    """Distribute groups across all shuffle partitions and return the rows and their grouping columns.

    Models are compute-heavy relative to their input size, so adaptive query execution (AQE) must not
    coalesce the partitions by byte size. The shards of a series are assigned to partitions round-robin.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    if "shard" not in by:
        return rows.repartition(n_partitions, *by), list(by)
    series_hash = F.hash(*(name for name in by if name != "shard"))
    partition_id = F.pmod(series_hash + F.col("shard"), F.lit(n_partitions)).cast("int")
    return rows.withColumn("_task", partition_id).repartitionById(
        n_partitions, "_task"
    ), [*by, "_task"]


def repartition_and_group(rows: DataFrame, by: Sequence[str]) -> GroupedData:
    """Repartition the rows with ``repartition_groups``, then group them."""
    repartitioned_df, group_keys = repartition_groups(rows, by)
    return repartitioned_df.groupBy(*group_keys)


def _build_output_schemas(
    rows: DataFrame, passthrough_columns: Sequence[str], added: Schema
) -> tuple[StructType, pa.Schema]:
    input_types = dict(rows.dtypes)
    schema = StructType.fromDDL(
        to_ddl({**{name: input_types[name] for name in passthrough_columns}, **added})
    )
    return schema, to_arrow_schema(schema)


def _build_output_table(
    input_table: pa.Table, added: Columns | None, schema: pa.Schema
) -> pa.Table:
    """Combine input and added columns to match ``schema``. Missing columns and added NaNs become null."""
    columns = []
    for field in schema:
        if added and field.name in added:
            columns.append(pa.array(added[field.name], field.type, from_pandas=True))
        elif field.name in input_table.column_names:
            columns.append(input_table[field.name].cast(field.type))
        else:
            columns.append(pa.nulls(input_table.num_rows, field.type))
    return pa.table(columns, schema=schema)


def reduce_groups(
    rows: DataFrame,
    by: Sequence[str],
    kernel: Callable[[pa.Table], Mapping],
    added: Schema,
) -> DataFrame:
    """Aggregate each group to one row using ``kernel``. Each group must fit in memory."""
    schema, arrow_schema = _build_output_schemas(rows, by, added)

    def apply_kernel(group: pa.Table) -> pa.Table:
        row = {name: [value] for name, value in kernel(group).items()}
        return _build_output_table(group.slice(0, 1), row, arrow_schema)

    return repartition_and_group(rows, by).applyInArrow(apply_kernel, schema)


def transform_groups(
    rows: DataFrame,
    by: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    added: Schema,
) -> DataFrame:
    """Add the columns that ``kernel`` computes for each group. Each group must fit in memory."""
    schema, arrow_schema = _build_output_schemas(rows, rows.columns, added)

    def apply_kernel(group: pa.Table) -> pa.Table:
        return _build_output_table(group, kernel(group), arrow_schema)

    return repartition_and_group(rows, by).applyInArrow(apply_kernel, schema)


def transform_batches(
    rows: DataFrame, kernel: Callable[[pa.Table], Columns], added: Schema
) -> DataFrame:
    """Add the columns that ``kernel`` computes for each batch of rows, without a shuffle."""
    schema, arrow_schema = _build_output_schemas(rows, rows.columns, added)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from _build_output_table(
                table, kernel(table), arrow_schema
            ).to_batches()

    return rows.mapInArrow(apply_kernel, schema)


def extend_paired(
    rows: DataFrame,
    other_df: DataFrame,
    by: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    added: Schema,
) -> DataFrame:
    """Cogroup ``rows`` with ``other_df`` (e.g. models) and add the columns that ``kernel`` computes.

    The added columns are null for unmatched groups. Groups on both sides must fit in memory.
    """
    schema, arrow_schema = _build_output_schemas(rows, rows.columns, added)

    def apply_kernel(group: pa.Table, other_group: pa.Table) -> pa.Table:
        if not group.num_rows:
            return arrow_schema.empty_table()
        return _build_output_table(
            group,
            kernel(group, other_group) if other_group.num_rows else None,
            arrow_schema,
        )

    # Re-alias the columns to avoid ambiguous references when both sides share the same lineage.
    other_df = other_df.select(*(F.col(name).alias(name) for name in other_df.columns))
    return (
        repartition_and_group(rows, by)
        .cogroup(repartition_and_group(other_df, by))
        .applyInArrow(apply_kernel, schema)
    )


def shard_with_models(
    points: GroupedRows, models_df: DataFrame
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return the points, their one-row models, and the keys that cogroup them into bounded-size groups.

    A series too large for one task is split into shards, with the model replicated to each.
    Shards come from an existing ``pos`` or ``shard`` column, or otherwise from a hash of the row id.
    """
    keys = list(points.keys)
    models_df = points.own(models_df)
    if points.fit_in_memory:
        return points.rows, models_df, keys
    if "pos" in points.rows.columns:
        points = points.with_columns(shard=F.expr(f"pos DIV {points.task_rows}"))
    elif "shard" not in points.rows.columns:
        shard = F.pmod(F.xxhash64("shard"), F.ceil(F.col("_size") / points.task_rows))
        sized_df = with_row_id(points.with_totals(_size=F.count("*")).rows, "shard")
        points = points.using(sized_df).with_columns(shard=shard).drop("_size").pinned()
    replicated_models_df = (
        points.rows.select(*keys, "shard")
        .distinct()
        .join(models_df.hint("merge"), keys)
    )
    return points.rows, replicated_models_df, [*keys, "shard"]


@per_part
def apply_models(
    points: GroupedRows,
    models_df: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    added: Schema,
) -> GroupedRows:
    """Add the columns that ``kernel(points, model)`` computes. Models are shuffled once per shard, not per point."""
    scored_df = extend_paired(*shard_with_models(points, models_df), kernel, added)
    return points.using(scored_df.select(*points.rows.columns, *added))


def sum_vectors(rows: DataFrame, keys: Sequence[str], column_name: str) -> DataFrame:
    """Sum an array column element-wise per key, with no limit on group size."""
    element_sums_df = (
        rows.select(*keys, F.posexplode(column_name))
        .groupBy(*keys, "pos")
        .agg(F.sum("col").alias("col"))
    )
    sorted_sums = F.sort_array(F.collect_list(F.struct("pos", "col")))
    return element_sums_df.groupBy(*keys).agg(sorted_sums["col"].alias(column_name))
