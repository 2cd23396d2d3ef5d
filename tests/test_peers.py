from decimal import Decimal

from cellgauge.detectors.peers import detect_sleeping_elements
from cellgauge.functions.time import WINDOW_MS
from cellgauge.schemas import KPI_REPORT_SCHEMA
from tests.network import ms_to_datetime
from tests.support import make_df, collect_tuples


def make_load_reports(ne_id, *values, **overrides):
    decimals = (None if value is None else Decimal(value) for value in values)
    return [
        {"ne_id": ne_id, "start_time": i * WINDOW_MS, "kpi_value": value, **overrides}
        for i, value in enumerate(decimals)
    ]


def judge(spark, *series):
    rows = [
        {"report_id": i, **row}
        for i, row in enumerate(row for rows in series for row in rows)
    ]
    return detect_sleeping_elements(
        make_df(
            spark,
            KPI_REPORT_SCHEMA,
            rows,
            kpi_name="V",
            city_name="X",
            indexed_at=ms_to_datetime(0),
        ),
        "V",
    )


def test_flags_sleeping_element_only_when_city_peers_are_busy(spark, sizing):
    result_df = judge(
        spark,
        make_load_reports("small", 100, 100, 100, 1, 1),
        make_load_reports("medium", 500, 500, 500, 500, 5),
        make_load_reports("large", 9000, 9000, 9000, 9000, 90),
        make_load_reports("nowhere", 100, 100, 100, 0, 0, city_name=None),
    )

    actual = collect_tuples(
        result_df.where("sleeping"),
        "ne_id",
        "window_start",
        "load_ratio",
        "n_peers",
        "peer_ratio",
    )
    assert actual == [("small", 3 * WINDOW_MS, 0.01, 3, 1.0)]
    assert set(
        collect_tuples(
            result_df.where("city_name IS NULL"), "n_peers", "peer_ratio", "sleeping"
        )
    ) == {(0, None, False)}


def test_uses_latest_revisions_and_excludes_idle_elements(spark):
    result_df = judge(
        spark,
        make_load_reports("A", 1, 1, 1, 1),
        make_load_reports("A", 10, None, -1, 30),
        make_load_reports("idle", 0, 0, 0, 5),
    )

    assert collect_tuples(
        result_df, "ne_id", "kpi_value", "usual_value", "n_peers"
    ) == [("A", 10, 20.0, 1), ("A", 30, 20.0, 1)]
    assert judge(spark).isEmpty()
