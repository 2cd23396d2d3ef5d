"""Join helpers that handle large lookup tables and skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

from cellgauge.operators.ranking import with_row_id
from cellgauge.session import get_broadcast_threshold, get_shuffle_partitions, task_rows
from cellgauge.sources.workspace import checkpoint_rows

_FIELD_BYTES = 16
_BLOOM_FILTER_WORDS = 1 << 20


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join. Supports inner and left-sided join types."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's in-memory size by scanning its rows rather than relying on file sizes."""
    row_bytes = F.lit(_FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += F.zeroifnull(F.octet_length(field.name))
        elif not isinstance(field.dataType, AtomicType):
            row_bytes += F.zeroifnull(F.octet_length(F.to_json(field.name)))
    return df.agg(F.sum(row_bytes)).collect()[0][0] or 0


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    balanced: bool = False,
) -> DataFrame:
    """Join facts to a lookup table that has few rows per key.

    The lookup is scanned first to measure its size, so checkpoint it if it is expensive to compute.
    It is broadcast if it is small enough. Otherwise both sides are shuffled and hot keys are salted.
    Detecting hot keys takes a pass over the facts; set ``balanced`` to skip it when there are none.
    Streams cannot be counted in advance, so join each micro-batch instead if a stream has hot keys.
    """
    if measure_size_bytes(lookup) <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(F.broadcast(lookup), list(keys), how)
    if balanced or facts.isStreaming:
        return facts.join(lookup.hint("merge"), list(keys), how)
    return _salted_join(facts, lookup, list(keys), how)


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup`` and rows whose key is not.

    The lookup keys are broadcast as a Bloom filter of bounded size. Key types must match on both sides.
    """
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BLOOM_FILTER_WORDS)).alias(
        "_word"
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = checkpoint_rows(
        lookup.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    joined = df.select("*", word_index).join(F.broadcast(bloom_filter), "_word", "left")
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined.where(might_match).select(df.columns), joined.where(
        ~might_match
    ).select(df.columns)


def anti_join_null_safe(
    df: DataFrame, exclusions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe anti-join, shuffling only the rows that may match ``exclusions``."""
    if measure_size_bytes(exclusions) <= get_broadcast_threshold(df.sparkSession):
        return join_null_safe(df, F.broadcast(exclusions), keys, "left_anti")
    candidates, unmatched = split_by_bloom_filter(df, exclusions, keys)
    return unmatched.unionByName(
        join_null_safe(candidates, exclusions.hint("merge"), keys, "left_anti")
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    hot_keys = F.broadcast(_find_hot_keys(facts, keys))
    facts, lookup = (
        join_null_safe(side, hot_keys, keys, "left")
        for side in (with_row_id(facts, "_salt"), lookup)
    )
    n_salts = F.coalesce("_salts", F.lit(1))
    facts = facts.withColumn("_salt", F.pmod(F.xxhash64("_salt"), n_salts)).drop(
        "_salts"
    )
    lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("_salts")
    return facts.join(lookup.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Return hot keys and their salt counts, capped at the partition count as further keys fit an average partition."""
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    max_task_rows = task_rows(facts.sparkSession)
    key_counts = facts.groupBy(*keys).count().where(F.col("count") > max_task_rows)
    n_salts = F.least(F.ceil(F.col("count") / max_task_rows), F.lit(n_partitions))
    return checkpoint_rows(
        key_counts.orderBy(F.desc("count"))
        .limit(n_partitions)
        .select(*keys, n_salts.alias("_salts"))
    )
