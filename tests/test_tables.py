import pytest
from pyspark.sql import functions as F

from cellgauge.functions.time import DAY_MS
from cellgauge.jobs.dimensions import (
    InvalidDimensionError,
    load_inventory,
    upsert_inventory,
    write_dimension,
)
from cellgauge.operators.joins import split_by_bloom_filter
from cellgauge.schemas import CATALOG_SCHEMA, INVENTORY_SCHEMA, SUBMISSION_SCHEMA
from cellgauge.sources import workspace
from cellgauge.sources.tables import DatabaseTable, FolderTable, create_scratch_table
from tests.network import catalog, make_formula
from tests.support import make_df, collect_tuples

SCHEMA = {"key": "string", "time": "bigint", "value": "int"}


def rows(spark, *values):
    return make_df(spark, SCHEMA, [dict(zip(SCHEMA, row)) for row in values])


@pytest.fixture
def table(spark, tmp_path):
    return FolderTable(
        spark,
        str(tmp_path),
        SCHEMA,
        keys=("key", "time"),
        time_column="time",
        fold_every=2,
    )


def test_upserts_retractions_and_compaction(spark, table):
    table.upsert(rows(spark, ("a", 0, 1), (None, None, 1), ("b", DAY_MS, 1)))
    table.upsert(
        rows(spark, (None, None, 2), ("c", 0, 2)),
        "second",
        retract=rows(spark, ("b", DAY_MS)),
    )
    table.upsert(rows(spark, ("b", DAY_MS, 3)), retract=rows(spark, ("c", 0)))
    table.upsert(rows(spark, ("d", 0, 4)), retract=rows(spark, ("a", 0)))
    expected = [(None, None, 2), ("b", DAY_MS, 3), ("d", 0, 4)]
    assert (collect_tuples(table.read()), len(table.superseded())) == (expected, 2)

    table.upsert(rows(spark))
    assert (collect_tuples(table.read()), len(table.superseded())) == (expected, 6)

    table.compact()
    table.upsert(rows(spark, ("a", 0, 99)), "second")
    assert (collect_tuples(table.read()), len(table.superseded())) == (expected, 8)


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(rows(spark, ("a", 0, 1)))
    failing_df = rows(spark, ("a", 0, 2)).withColumn(
        "value", F.raise_error("executor lost")
    )

    with pytest.raises(Exception, match="executor lost"):
        table.upsert(failing_df, "retried")
    assert collect_tuples(table.read()) == [("a", 0, 1)]

    table.upsert(rows(spark, ("a", 0, 2)), "retried")
    assert collect_tuples(table.read()) == [("a", 0, 2)]


def test_stored_row_lookup_prunes_day_partitions(spark, tmp_path, table):
    table.replace(rows(spark, ("a", 5, 1), ("a", None, 2), ("a", DAY_MS, 3)))
    # Corrupt this day's partition so that the test fails if it is read.
    for file in tmp_path.glob("*/event_day=1970-01-02/*.parquet"):
        file.write_bytes(b"x" * file.stat().st_size)

    result = table.with_stored(rows(spark, ("a", 5), ("a", None), ("new", 5)))

    assert collect_tuples(result, "key", "time", "stored.value") == [
        ("a", None, 2),
        ("a", 5, 1),
        ("new", 5, None),
    ]
    sparse_keys = rows(spark, *(("a", 5 + 2 * day * DAY_MS) for day in range(300)))
    assert collect_tuples(
        table.with_stored(sparse_keys).dropna(subset="stored"), "time"
    ) == [(5,)]


def test_table_auto_compacts_when_changes_reach_size_threshold(spark, table):
    table.compact_from_bytes = 1
    table.replace(rows(spark, ("a", 0, 1), ("b", 0, 1)))

    for _ in range(2):
        table.upsert(rows(spark, ("b", 0, 2)), "once")

    assert (collect_tuples(table.read()), len(table.superseded())) == (
        [("a", 0, 1), ("b", 0, 2)],
        2,
    )


def test_plain_parquet_can_be_read_and_upserted(spark, tmp_path, table):
    rows(spark, ("a", 0, 1), ("b", 0, 1)).write.mode("append").parquet(str(tmp_path))

    table.upsert(rows(spark, ("b", 0, 2)))

    assert collect_tuples(table.read()) == [("a", 0, 1), ("b", 0, 2)]


def test_scratch_space_and_checkpoints_use_shared_folder(spark):
    shared_folder = workspace.get_shared_folder(spark)

    assert workspace.create_scratch_folder(spark).startswith(
        workspace.get_shared_folder(spark)
    )
    assert workspace.create_scratch_folder(spark) != workspace.create_scratch_folder(
        spark
    )
    assert shared_folder in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    ("bad", "reason"),
    [
        ({"kpi_id": None}, "no_key"),
        ({"kpi_id": 0}, "repeated_key"),
        ({"unit": "x" * 256}, "too_long"),
    ],
)
def test_invalid_formula_fails_entire_load(spark, bad, reason):
    target = create_scratch_table(spark, CATALOG_SCHEMA)

    with pytest.raises(InvalidDimensionError, match=reason):
        write_dimension(
            catalog(spark, [make_formula("V", "a"), {**make_formula("W", "b"), **bad}]),
            target,
            "kpi_id",
        )

    assert not target.exists()


@pytest.fixture
def submissions(spark):
    elements = [
        ("A", "x" * 256),
        ("A", "📶" * 255),
        ("A", None),
        (None, "x" * 256),
        ("a", "lower"),
    ]
    records = [
        {"submission_id": i, "ne_id": ne_id, "ne_name": name}
        for i, (ne_id, name) in enumerate(elements)
    ]
    return make_df(spark, SUBMISSION_SCHEMA, records)


def test_every_submission_is_stored_or_quarantined(spark, submissions):
    target = create_scratch_table(spark)
    quarantine = create_scratch_table(spark)

    load_inventory(submissions, target, quarantine)

    assert collect_tuples(target.read(), "submission_id") == [(1,), (4,)]
    assert collect_tuples(quarantine.read(), "submission_id", "reason") == [
        (0, "too_long"),
        (2, "repeated_key"),
        (3, "no_key"),
    ]


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an in-memory Derby database embedded in Spark's JVM (no server or open port)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


def test_catalog_round_trips_through_database(spark, database):
    formulas = catalog(
        spark,
        [make_formula("Señal", "a", ""), make_formula(" W", "b", None, enabled=None)],
    )
    target = DatabaseTable(
        spark, database, "formulas", CATALOG_SCHEMA, limit_text=False
    )

    for _ in range(2):
        write_dimension(formulas, target, "kpi_id")

    assert target.read().dtypes == formulas.dtypes
    assert collect_tuples(target.read()) == collect_tuples(formulas)


def test_submissions_are_upserted_into_database(spark, database):
    defaults = {
        name: "text" for name, dtype in INVENTORY_SCHEMA.items() if dtype == "string"
    }
    target = DatabaseTable(spark, database, "inventory", INVENTORY_SCHEMA)
    target.replace(
        make_df(spark, INVENTORY_SCHEMA, [{"ne_id": "A"}, {"ne_id": "B"}], **defaults)
    )
    records = [
        {"submission_id": 1, "ne_id": "B", "ne_name": "new"},
        {"submission_id": 2, "ne_id": "C"},
    ]

    upsert_inventory(
        make_df(spark, SUBMISSION_SCHEMA, records, **defaults),
        target,
        create_scratch_table(spark),
    )

    assert collect_tuples(target.read(), "ne_id", "ne_name") == [
        ("A", "text"),
        ("B", "new"),
        ("C", "text"),
    ]


def test_database_table_is_unchanged_after_write_failure_or_key_violation(
    spark, database
):
    target = DatabaseTable(spark, database, "guarded", SCHEMA, primary_key="key")
    target.replace(rows(spark, ("a", 0, 1)))

    with pytest.raises(Exception, match="executor lost"):
        target.replace(
            rows(spark, ("b", 0, 2)).withColumn("value", F.raise_error("executor lost"))
        )
    with pytest.raises(Exception, match="duplicate key"):
        target.replace(rows(spark, ("b", 0, 2), ("b", 1, 3)))

    assert collect_tuples(target.read()) == [("a", 0, 1)]


@pytest.mark.parametrize("key", ["key", "time"])
def test_range_partitioned_read_includes_rows_added_later(spark, database, key):
    target = DatabaseTable(
        spark, database, "ranged", SCHEMA, primary_key=key, rows_per_task=9
    )
    initial_rows = [(f"{'aB'[i % 2]}'s {i}", i - 20, i) for i in range(45)]
    target.replace(rows(spark, *initial_rows))

    partitioned_df = target.read()

    assert collect_tuples(partitioned_df) == sorted(initial_rows)
    assert collect_tuples(
        partitioned_df.groupBy(F.spark_partition_id()).count(), "count"
    ) == [(6,), (9,), (10,), (10,), (10,)]
    assert collect_tuples(partitioned_df.where("value = 3")) == [initial_rows[3]]
    updated_rows = [*initial_rows, ("", -99, 0), ("zz", 99, 0)]
    target.replace(rows(spark, *updated_rows))
    assert collect_tuples(partitioned_df) == sorted(updated_rows)


def test_range_partitioned_read_preserves_null_and_duplicate_keys(spark, database):
    source_df = rows(
        spark, *(("a", time, 0) for time in [None, None, 1, *[2] * 7, 3, 4, 5, 6])
    )
    DatabaseTable(spark, database, "loose", SCHEMA).replace(source_df)

    partitioned_df = DatabaseTable(
        spark, database, "loose", SCHEMA, primary_key="time", rows_per_task=2
    ).read()

    assert collect_tuples(partitioned_df) == collect_tuples(source_df)


def test_bloom_filter_does_not_change_table_results(spark, table, sizing):
    table.sift_from_bytes = 0
    table.replace(rows(spark, ("a", 0, 1), (None, None, 1), ("b", 5, 1), ("c", 5, 1)))
    table.upsert(
        rows(spark, (None, None, 2), ("b", 5, 2), ("b", DAY_MS, 2)),
        retract=rows(spark, ("a", 0)),
    )

    result = table.with_stored(
        rows(spark, (None, None), ("a", 0), ("b", DAY_MS), ("c", 5))
    )

    assert collect_tuples(table.read()) == [
        (None, None, 2),
        ("b", 5, 2),
        ("b", DAY_MS, 2),
        ("c", 5, 1),
    ]
    assert [row[2] for row in collect_tuples(result, *table.keys, "stored.value")] == [
        2,
        None,
        2,
        1,
    ]


def test_bloom_filter_excludes_unmatched_rows_from_join(spark):
    candidate_df, unmatched_df = split_by_bloom_filter(
        spark.range(10_000), spark.range(0, 10_000, 100), ["id"]
    )

    assert unmatched_df.where("id % 100 = 0").isEmpty()
    assert candidate_df.count() == 10_000 - unmatched_df.count() < 110
