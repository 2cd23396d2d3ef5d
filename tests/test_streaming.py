"""Tests for late data, restarts and replayed batches. Each step restarts the job from its checkpoint."""

import itertools
import os
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from cellgauge.functions.time import DAY_MS, HOUR_MS, MINUTE_MS, WINDOW_MS
from cellgauge.jobs.kpi_table import RUNNING_KPI, kpi_table
from cellgauge.operators.messages import decode_anomalies, decode_kpis
from cellgauge.schemas import (
    INVENTORY_SCHEMA,
    KPI_SCHEMA,
    MESSAGE_SCHEMA,
    READING_SCHEMA,
)
from cellgauge.session import TASK_ROWS_KEY, get_shuffle_partitions
from cellgauge.sources.counter_files import land_counter_files
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.tables import create_scratch_table
from cellgauge.sources.topics import FolderTopic
from cellgauge.streaming import collectors, kpis, monitors
from cellgauge.streaming.ingest import start_ingest
from cellgauge.streaming.replay import StreamReplay
from cellgauge.streaming.runner import Run, start_foreach_batch
from cellgauge.streaming.scoring import stream_pretrained_anomalies
from tests.network import (
    catalog,
    make_formula,
    history,
    ms_to_datetime,
    make_payload,
    make_reading,
)
from tests.support import configured, make_df, collect_tuples
from tests.test_files import HEADER


class StreamSource:
    """A streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.log = BatchLog(spark, str(folder / "feed"), schema)
        self.ids = itertools.count()

    def send(self, *rows):
        self.log.append(
            make_df(self.spark, self.log.schema, rows).coalesce(1), str(next(self.ids))
        )
        return self.log.stream()

    def send_messages(self, *records, at=0):
        rows = (
            {
                "msg_id": next(self.ids),
                "received_at": ms_to_datetime(at),
                "payload": make_payload(r),
            }
            for r in records
        )
        return self.send(*rows)


def crash_after(target, method_name):
    """Patch a method so its next call completes and then raises, before the batch is committed."""
    original_method = getattr(target, method_name)

    def call_then_raise(*args, **kwargs):
        setattr(target, method_name, original_method)
        original_method(*args, **kwargs)
        raise RuntimeError("crash")

    setattr(target, method_name, call_then_raise)
    return pytest.raises(StreamingQueryException, match="crash")


def corrupt_parquet_files(folder, pattern):
    """Corrupt the matching Parquet files so that any job that reads them fails."""
    files = list(Path(folder).glob(f"{pattern}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"x" * file.stat().st_size)


@pytest.fixture
def run(tmp_path):
    return Run(str(tmp_path / "checkpoint"), drain=True)


@pytest.fixture
def messages(spark, tmp_path):
    return StreamSource(spark, tmp_path, MESSAGE_SCHEMA)


@pytest.fixture
def readings(spark, tmp_path):
    return StreamSource(spark, tmp_path, READING_SCHEMA)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def formulas(spark):
    table = create_scratch_table(spark)
    table.replace(catalog(spark, [make_formula("V", "a")]))
    return table


def test_ingest_respects_rate_limit_and_resumes_after_crash(spark, tmp_path, out, run):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(5):
        (landing / f"{i}.csv").write_text(f"{HEADER}\nE{i},,a,1,,,\nbroken\n")
    topic = FolderTopic(spark, out)
    quarantine = BatchLog(spark, str(tmp_path / "rejected"))

    with crash_after(topic, "publish"):
        start_ingest(
            spark, str(landing), topic, quarantine, run, max_files=2
        ).awaitTermination()
    start_ingest(
        spark, str(landing), topic, quarantine, run, max_files=2
    ).awaitTermination()

    assert collect_tuples(topic.read(), "origin", "payload") == [
        (f"{i}.csv", f'{{"neId":"E{i}","counterCode":"a","counterValue":1}}')
        for i in range(5)
    ]
    assert collect_tuples(quarantine.read()) == [
        (f"{i}.csv", "broken") for i in range(5)
    ]
    assert len(list(Path(out).iterdir())) == 3


def test_late_reading_updates_window_exactly_once_across_crashes(
    spark, messages, formulas, out, run
):
    topic = FolderTopic(spark, out)
    inventory = create_scratch_table(spark)

    def run_step(city, stream):
        inventory.replace(
            make_df(spark, INVENTORY_SCHEMA, [{"ne_id": "E1", "city_name": city}])
        )
        kpis.stream_kpis(stream, formulas, inventory, topic, run).awaitTermination()

    run_step(
        "Old",
        messages.send_messages(make_reading("a", 10), make_reading("a", 1, 9 * DAY_MS)),
    )
    with crash_after(topic, "publish"):
        run_step("New", messages.send_messages(make_reading("a", 5)))
    run_step("New", messages.send_messages(make_reading("a", 1)))
    run_step("Idle", messages.log.stream())

    published = collect_tuples(
        decode_kpis(topic.read()), "received_at", "start_time", "kpi_value", "city_name"
    )
    assert [row[1:] for row in published] == [
        (0, 10, "Old"),
        (9 * DAY_MS, 1, "Old"),
        (0, 15, "New"),
        (0, 16, "New"),
    ]


def test_live_kpis_pick_up_dimension_updates_and_recover_from_crashes(
    spark, tmp_path, messages, out, run
):
    formulas = create_scratch_table(spark)
    inventory = create_scratch_table(spark)
    topic = FolderTopic(spark, out)
    sums = kpi_table(spark, str(tmp_path / "sums"), RUNNING_KPI)
    sums.fold_every = 2

    def run_step(counter_code, city, *records):
        formulas.replace(catalog(spark, [make_formula("V", counter_code)]))
        inventory.replace(
            make_df(spark, INVENTORY_SCHEMA, [{"ne_id": "E1", "city_name": city}])
        )
        stream = messages.send_messages(*records) if records else messages.log.stream()
        kpis.stream_live_kpis(
            stream, formulas, inventory, sums, topic, run
        ).awaitTermination()

    run_step("a", "Old", make_reading("unknown", 1))
    run_step(
        "a",
        "Old",
        make_reading("a", 10),
        make_reading("b", 200),
        make_reading("a", 1, 9 * DAY_MS),
    )
    with crash_after(sums, "upsert"):
        run_step("b", "New", make_reading("a", 3000), make_reading("b", 5))
    with crash_after(topic, "publish"):
        run_step("a", "New")
    run_step("a", "Idle", make_reading("b", 40000))

    published = collect_tuples(
        decode_kpis(topic.read()), "received_at", "start_time", "kpi_value", "city_name"
    )
    assert [row[1:] for row in published] == [
        (0, 10, "Old"),
        (9 * DAY_MS, 1, "Old"),
        (0, 15, "New"),
    ]


def test_closed_windows_are_evicted_and_watermark_ignores_future_events(
    spark, tmp_path, readings, formulas, out, run
):
    table = kpi_table(spark, out, KPI_SCHEMA)
    quarantine = BatchLog(spark, str(tmp_path / "refused"))
    window_close_ms = 75 * MINUTE_MS

    def run_step(*records):
        stream = readings.send(
            *(
                make_reading("a", value, event_ms, received_at=ms_to_datetime(at))
                for value, event_ms, at in records
            )
        )
        query = kpis.stream_bounded_kpis(stream, formulas, table, quarantine, run)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert (
        run_step(
            (1, 0, 0),
            (2, HOUR_MS, HOUR_MS),
            (4, 365 * DAY_MS, HOUR_MS),
            (8, None, HOUR_MS),
        )
        == 2
    )
    assert (
        run_step(
            (16, 0, window_close_ms - 1), (32, 0, window_close_ms), (64, DAY_MS, DAY_MS)
        )
        == 1
    )
    # The first reading arrived on time but is processed after its window has closed.
    assert run_step((128, 0, 5), (256, DAY_MS, DAY_MS)) == 1

    kpis.stream_rejected_readings(
        readings.log.stream(), quarantine, run.stage("refused")
    ).awaitTermination()
    assert collect_tuples(table.read(), "start_time", "kpi_value") == [
        (0, 17),
        (HOUR_MS, 2),
        (DAY_MS, 320),
    ]
    expected_rejected = [
        (4, "early"),
        (8, "no_time"),
        (32, "late"),
        (128, "window_closed"),
    ]
    assert (
        collect_tuples(quarantine.read(), "counter_value", "reason")
        == expected_rejected
    )


def test_active_query_picks_up_catalog_updates_and_preserves_sums(
    spark, tmp_path, readings, formulas, out
):
    table = kpi_table(spark, out, RUNNING_KPI)
    records = (make_reading("a", 1), make_reading("b", 10))
    query = kpis.stream_running_kpis(
        readings.send(*records), formulas, table, Run(str(tmp_path / "c"), "0 seconds")
    )
    try:
        query.processAllAvailable()
        formulas.replace(
            catalog(
                spark,
                [
                    make_formula("V", "a", enabled=False),
                    make_formula("V", "b"),
                    make_formula("W", "a"),
                ],
            )
        )
        readings.send(*records)
        # Wait twice: the first call may return based on a file listing that began before the rows were sent.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_tuples(table.read(), "kpi_name", "kpi_value") == [
        ("V", 11),
        ("W", 1),
    ]


def test_keeps_latest_revision_regardless_of_order_and_replay_is_idempotent(
    spark, messages, out, run
):
    table = kpi_table(spark, out, kpis.LATEST_KPI_SCHEMA)

    def run_step(value, at):
        stream = messages.send_messages(
            {"start_time": 1, "kpi_name": "V", "kpi_value": value}, {}, at=at
        )
        kpis.stream_latest_kpis(stream, table, run).awaitTermination()
        return collect_tuples(table.read(), "kpi_value", "n_messages")

    assert run_step(1, at=50) == [(1, 1)]
    with crash_after(table, "upsert"):
        run_step(None, at=60)
    assert run_step(3, at=40) == [(None, 3)]


def test_collector_stores_all_messages_by_arrival_hour(spark, messages, out, run):
    records = [
        {"start_time": 5, "latitude": 1.0, "longitude": 2.0},
        {"latitude": 91.0, "longitude": 2.0},
    ]

    for hour, record in enumerate(records):
        stream = messages.send_messages(record, at=(hour + 3) * HOUR_MS)
        collectors.start_collector(
            stream, collectors.kpi_documents, out, run
        ).awaitTermination()

    stored = collectors.read_store(spark, collectors.kpi_documents, out)
    assert collect_tuples(
        stored, "index_hour", "payload", "location", "location_text"
    ) == [
        ("1970.01.01.03", make_payload(records[0]), (1.0, 2.0), "1.0,2.0"),
        ("1970.01.01.04", make_payload(records[1]), None, None),
    ]


def test_late_readings_split_shorten_and_retract_outages(spark, readings, out, run):
    coverage = monitors.coverage_table(spark, out)

    def run_step(*windows):
        stream = readings.send(
            *(
                make_reading("a", 1, w * WINDOW_MS, received_at=ms_to_datetime(DAY_MS))
                for w in windows
            )
        )
        monitors.stream_outages(stream, coverage, run).awaitTermination()
        outages = collect_tuples(
            monitors.read_outages(coverage), "outage_start", "n_windows"
        )
        return [(start // WINDOW_MS, length) for start, length in outages]

    assert run_step(10, 14, 30) == [(15, 15)]
    assert run_step(0, 20) == [(1, 9), (15, 5), (21, 9)]
    with crash_after(coverage, "upsert"):
        run_step(17, 29)
    assert run_step(4, 8, 999) == [(21, 8)]


def test_ingest_publishes_late_file_with_old_modification_time(
    spark, tmp_path, out, run
):
    topic = FolderTopic(spark, out)
    quarantine = BatchLog(spark, str(tmp_path / "rejected"))
    landing = tmp_path / "in"
    landing.mkdir()

    for name, day in [("fresh.csv", 20_000), ("old.csv", 19_992)]:
        (landing / name).write_text(f"{HEADER}\nE1,,a,1,,,\n")
        os.utime(landing / name, (day * 86400, day * 86400))
        start_ingest(spark, str(landing), topic, quarantine, run).awaitTermination()

    assert collect_tuples(topic.read(), "origin") == [("fresh.csv",), ("old.csv",)]


def test_folder_topic_rate_limits_backlog(spark, out, run):
    topic = FolderTopic(spark, out, max_files=2)
    batch_sizes = []
    topic.publish(
        spark.range(0, 5, 1, 5).selectExpr("string(id) AS payload"), "backlog"
    )

    start_foreach_batch(
        topic.subscribe(), lambda batch, _: batch_sizes.append(batch.count()), run
    ).awaitTermination()

    assert batch_sizes == [2, 2, 1]


def test_pretrained_model_publishes_scores_exactly_once_across_crash(
    spark, messages, out, run
):
    class Estimator:
        def predict(self, samples):
            return np.where(samples[:, 0] > 10, -1, 1)

    def run_step(*values):
        stream = messages.send_messages(
            *({"ne_id": "A", "kpi_name": "V", "kpi_value": value} for value in values)
        )
        stream_pretrained_anomalies(stream, Estimator(), topic, run).awaitTermination()

    topic = FolderTopic(spark, out)
    with crash_after(topic, "publish"):
        run_step(1, 11)
    run_step(None, 12)

    expected = [(None, False), (1, False), (11, True), (12, True)]
    assert (
        collect_tuples(decode_anomalies(topic.read()), "kpi_value", "anomaly")
        == expected
    )


def test_hourly_read_prunes_partitions_and_includes_late_reports(
    spark, messages, out, run
):
    messages.send_messages(
        {"start_time": HOUR_MS - 1},
        {"start_time": HOUR_MS},
        {"start_time": 2 * HOUR_MS},
    )
    stream = messages.send_messages({"start_time": HOUR_MS + 1}, at=DAY_MS)
    collectors.start_collector(
        stream, collectors.kpi_documents, out, run
    ).awaitTermination()
    corrupt_parquet_files(out, "*/event_hour=1970.01.01.0[02]")

    result = collectors.read_store(
        spark, collectors.kpi_documents, out, HOUR_MS, 2 * HOUR_MS
    )

    assert collect_tuples(result, "start_time", "index_hour") == [
        (HOUR_MS, "1970.01.01.00"),
        (HOUR_MS + 1, "1970.01.02.00"),
    ]


def test_window_state_size_is_independent_of_element_count(
    spark, tmp_path, readings, formulas, out, run
):
    table = kpi_table(spark, out, KPI_SCHEMA)
    quarantine = BatchLog(spark, str(tmp_path / "refused"))

    def run_step(value, ne_ids):
        stream = readings.send(
            *(
                make_reading("a", value, ne_id=ne_id, received_at=ms_to_datetime(0))
                for ne_id in ne_ids
            )
        )
        query = kpis.stream_bounded_kpis(stream, formulas, table, quarantine, run)
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    assert run_step(1, ["A", "B", None]) == 1
    with crash_after(table, "upsert"):
        run_step(10, ["A"])
    assert run_step(100, ["A", None]) == 1

    assert collect_tuples(table.read(), "ne_id", "kpi_value") == [
        (None, 101),
        ("A", 111),
        ("B", 1),
    ]


def test_replay_splits_batches_without_sorting(spark, out, run):
    records = [
        make_reading("a", value, received_at=at)
        for value, at in enumerate([ms_to_datetime(20), None, ms_to_datetime(9)])
    ]
    status_store = spark._jsparkSession.sharedState().statusStore()
    batches = []

    replay = StreamReplay(make_df(spark, READING_SCHEMA, records), out, [10, 20])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = status_store.executionsList().last().physicalPlanDescription()
    for _ in replay:
        query = start_foreach_batch(
            replay.stream(),
            lambda batch, _: batches.append(collect_tuples(batch, "counter_value")),
            run,
        )
        query.awaitTermination()

    assert "WriteFiles" in plan and "Sort" not in plan
    assert batches == [[(1,), (2,)], [(0,)]]


def test_running_kpis_scale_partitions_to_batch_size_and_read_input_once(
    spark, readings, formulas, out, run
):
    table = kpi_table(spark, out, RUNNING_KPI)
    stream = readings.send(*(make_reading("a", 1, ne_id=f"E{i}") for i in range(200)))

    with configured(spark, {TASK_ROWS_KEY: "1"}):
        query = kpis.stream_running_kpis(stream, formulas, table, run)
        query.awaitTermination()

    assert query.lastProgress.numInputRows == table.read().count() == 200
    assert len(table.read().inputFiles()) > get_shuffle_partitions(spark)


def test_model_does_not_rescore_unchanged_windows(spark, tmp_path, messages, out, run):
    def model(windows):
        if not windows.reshape(len(windows), -1).any(axis=1).all():
            raise ValueError("an unchanged window")
        return np.zeros_like(windows)

    points = monitors.point_table(spark, str(tmp_path / "points"))
    errors = monitors.error_table(spark, out)
    monitors.seed_points(history(spark, A=[0] * 20), points)
    stream = messages.send_messages(
        {"ne_id": "A", "kpi_name": "V", "start_time": 20 * WINDOW_MS, "kpi_value": 8}
    )

    monitors.stream_window_errors(
        stream, model, points, errors, run, 4
    ).awaitTermination()

    assert collect_tuples(errors.read(), "start_time", "mae") == [(20 * WINDOW_MS, 2)]


def test_landed_files_share_one_folder_and_preserve_names(spark, tmp_path, out, run):
    topic = FolderTopic(spark, out)
    quarantine = BatchLog(spark, str(tmp_path / "rejected"))
    landing = tmp_path / "in"
    names = ["../up.csv", "_a b+%41*.csv", "twice.gz", "twice.gz"]
    archive = spark.createDataFrame(
        [(name, f"{HEADER}\nE1,,a,1,,,") for name in names], ["file_name", "content"]
    )

    land_counter_files(archive.coalesce(1), str(landing))
    start_ingest(spark, str(landing), topic, quarantine, run).awaitTermination()

    assert collect_tuples(topic.read(), "origin") == [(name,) for name in names]
    assert len(list(landing.glob("*/*"))) == 1


def test_ingest_coalesces_small_files(spark, tmp_path, out, run):
    topic = FolderTopic(spark, out)
    quarantine = BatchLog(spark, str(tmp_path / "rejected"))
    landing = tmp_path / "in"
    max_output_files = max(
        get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
    )
    landing.mkdir()
    for i in range(3 * max_output_files):
        (landing / f"{i}.csv").write_text(f"{HEADER}\nE{i},,a,1,,,\n")

    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        start_ingest(spark, str(landing), topic, quarantine, run).awaitTermination()

    assert topic.read().count() == 3 * max_output_files and quarantine.read().isEmpty()
    assert len(topic.read().inputFiles()) <= max_output_files
