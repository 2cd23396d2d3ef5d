import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellgauge.operators import groups
from cellgauge.operators.groups import GroupedRows
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.percentiles import array_percentile, percentile, rank_values
from cellgauge.operators.ranking import get_latest_records, top_n
from tests.network import to_pandas
from tests.support import LOW_LIMITS_CONF, configured, collect_tuples

NO_COALESCING = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame with a null key in half of the rows and long runs of null values."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "id",
        "CASE WHEN id % 2 = 1 THEN id % 14 END AS key",
        "CASE WHEN id % 1000 BETWEEN 100 AND 400 THEN double(pmod(hash(id), 50)) END AS value",
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_scans_match_pandas(lopsided, sizing):
    value = F.col("value")
    grouped = GroupedRows.measure(lopsided, ["key"])
    scanned = grouped.with_totals(top=F.max(value)).scan(
        ["id"],
        pos=groups.row_position(),
        so_far=groups.running_sum(value),
        total=groups.group_sum(value),
        before=groups.previous_non_null(value),
        after=groups.next_non_null(value),
        record=groups.preceding_max(value),
    )

    assert grouped.skewed == (sizing == "cramped")
    for _, actual in to_pandas(scanned.rows, "id").groupby("key", dropna=False):
        expected = actual[["id", "key", "value"]].assign(
            top=actual.value.max(),
            pos=range(1, len(actual) + 1),
            so_far=actual.value.cumsum().ffill(),
            total=actual.value.sum(),
            before=actual.value.ffill().shift(),
            after=actual.value.bfill().shift(-1),
            record=actual.value.cummax().ffill().shift(),
        )
        pd.testing.assert_frame_equal(actual, expected)


def test_row_numbering_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, 1, 1).selectExpr(
        "'hot' AS key", "id * 0 AS time"
    )

    with configured(spark, LOW_LIMITS_CONF | NO_COALESCING):
        numbered_df = (
            GroupedRows.measure(duplicates_df, ["key"])
            .scan(["time"], pos=groups.row_position())
            .pinned()
            .rows
        )
        assert max_partition_fraction(numbered_df) < 0.2
        assert collect_tuples(numbered_df, "pos") == [(pos,) for pos in range(1, 4001)]


def test_percentiles_are_exact(lopsided, sizing):
    percents = (0, 5, 50, 97.5, 100)
    ranked = rank_values(GroupedRows.measure(lopsided, ["key"]), "value")

    result_df = ranked.aggregate(
        found=F.array(*(percentile("value", p) for p in percents)),
        all=F.collect_list("value"),
    )

    for row in result_df.collect():
        assert row.found == [array_percentile(np.array(row.all), p) for p in percents]
        assert row.found == pytest.approx(np.percentile(row.all, percents))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_join_lookup_matches_standard_join(spark, lopsided, sizing, how):
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key bigint, name string",
    )

    assert collect_tuples(
        join_lookup(lopsided, lookup_df, ["key"], how)
    ) == collect_tuples(lopsided.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "detail", ["id", "0 AS id"], ids=["different rows", "identical rows"]
)
def test_join_lookup_distributes_hot_key_when_table_is_too_large_to_broadcast(
    spark, detail
):
    facts_df = spark.range(6000).selectExpr(detail, "if(id % 10 = 0, id, 1) AS key")
    lookup_df = spark.range(6000).selectExpr("id AS key", "string(id) AS name")

    with configured(spark, LOW_LIMITS_CONF | NO_COALESCING):
        assert max_partition_fraction(facts_df.join(lookup_df, "key")) > 0.9
        assert (
            max_partition_fraction(join_lookup(facts_df, lookup_df, ["key"], "inner"))
            < 0.4
        )


def test_latest_records_and_top_n_preserve_entire_rows(spark):
    df = spark.createDataFrame(
        [(None, 1, "a"), (None, 2, None), ("k", 3, "c")], "key string, n int, v string"
    )

    assert collect_tuples(get_latest_records(df, ["key"], ["n"])) == [
        (None, 2, None),
        ("k", 3, "c"),
    ]
    assert collect_tuples(top_n(df, [], [-F.col("n")], 2), "place", "n") == [
        (1, 3),
        (2, 2),
    ]
    assert collect_tuples(top_n(df, ["key"], [F.col("n")], 1), "v") == [("a",), ("c",)]
