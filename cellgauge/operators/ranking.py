"""Deduplication and top-N selection per group. Rows are reduced map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order_by``. Null keys are treated as equal."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return (
        df.groupBy(*keys)
        .agg(latest.alias("_row"))
        .select(*keys, "_row.*")
        .select(df.columns)
    )


def with_row_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique row id without a shuffle, so that even duplicate rows can go to different partitions.

    Sorting first keeps the ids deterministic across task retries.
    """
    return df.sortWithinPartitions(F.xxhash64(*df.columns)).withColumn(
        id_col, F.monotonically_increasing_id()
    )


def top_n(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group by ascending ``order_by``, with the 1-based rank in ``place``."""
    if partition_by:
        rank = F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return df.withColumn("place", rank).where(F.col("place") <= n)
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*df.columns).alias("row")
    )
    top_entries = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return top_entries.select(F.posexplode("entries")).select(
        "col.row.*", (F.col("pos") + 1).alias("place")
    )
