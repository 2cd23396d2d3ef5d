import numpy as np
import pytest
from pyspark.sql import functions as F

from cellgauge.functions.time import WINDOW_MS
from cellgauge.operators.alarms import find_anomaly_episodes
from cellgauge.operators.components import connected_components
from cellgauge.plans.reports import anomaly_incidents
from cellgauge.plans.reports_sql import INCIDENTS
from cellgauge.schemas import ANOMALY_REPORT_SCHEMA, INVENTORY_SCHEMA
from tests.network import ms_to_datetime
from tests.support import assert_matches_sql, make_df, collect_tuples

DEGREES_PER_KM = 1 / 111.195


def test_connected_components_handles_long_chains_and_star_graph(spark, sizing):
    chain_edges = [(i, i + 1) for i in range(1500) if i != 700]
    star_edges = [(5000, 5001 + i) for i in range(500)]
    edges_df = spark.createDataFrame(
        [*chain_edges, *star_edges, (9000, 9001), (9001, 9000)], "a bigint, b bigint"
    )
    hashed_edges_df = edges_df.select(
        F.xxhash64("a").alias("a"), F.xxhash64("b").alias("b")
    )

    sizes_df = connected_components(hashed_edges_df).groupBy("component").count()

    assert collect_tuples(sizes_df, "count") == [(2,), (501,), (701,), (800,)]


def check_incidents(spark, input_dir, coordinates, alarms):
    """Assert that incidents match the all-pairs reference SQL and return the alarm count of each incident."""
    inventory_rows = [
        {"ne_id": f"E{i}", "latitude": lat, "longitude": lon}
        for i, (lat, lon) in enumerate(coordinates)
    ]
    anomaly_rows = [
        {"ne_id": f"E{i}", "start_time": int(window_index) * WINDOW_MS + 7}
        for i, window_index in alarms
    ]
    make_df(spark, INVENTORY_SCHEMA, inventory_rows).write.parquet(
        f"{input_dir}/element_inventory.parquet"
    )
    make_df(spark, ANOMALY_REPORT_SCHEMA, anomaly_rows, anomaly=True).write.parquet(
        f"{input_dir}/anomaly_reports.parquet"
    )
    incidents_df = anomaly_incidents(spark, str(input_dir))
    assert_matches_sql(incidents_df, INCIDENTS, str(input_dir))
    return [
        size
        for size, *_ in collect_tuples(
            incidents_df.select(
                "n_alarms", "incident_start", "incident_ne_id"
            ).distinct()
        )
    ]


def test_incidents_match_sql_for_random_and_edge_case_coordinates(
    spark, tmp_path, sizing
):
    rng = np.random.default_rng(8)
    coordinates = ([41.0, 2.0] + rng.normal(0, 6 * DEGREES_PER_KM, (90, 2))).tolist()
    coordinates += [(10.0, 179.999), (10.0, -179.999), (89.999, 0.0), (89.999, 170.0)]
    coordinates += [(0.0, 0.0), (0.0, 0.0), (0.001, 0.0), (None, 2.0), (401.0, 2.0)]
    alarms = [*rng.integers(0, [102, 25], (500, 2)), *((i, -1) for i in range(90, 102))]

    assert len(check_incidents(spark, tmp_path, coordinates, alarms)) > 50


@pytest.mark.parametrize(("closest_km", "sizes"), [(2.99, [302]), (3.01, [151, 151])])
def test_clusters_merge_only_when_closest_pair_is_within_radius(
    spark, tmp_path, closest_km, sizes
):
    offsets = np.random.default_rng(9).uniform(0.02, 0.15, (150, 2))
    positions_km = np.concatenate(
        [-offsets, [[0, 0], [closest_km, 0]], offsets + [closest_km, 0]]
    )
    coordinates = ([40.0, 3.0] + positions_km * DEGREES_PER_KM).tolist()

    assert (
        check_incidents(
            spark, tmp_path, coordinates, [(i, i > 150) for i in range(302)]
        )
        == sizes
    )


def test_no_alarms_produce_no_incidents(spark, tmp_path):
    assert check_incidents(spark, tmp_path, [(1.0, 1.0)], []) == []


def test_revision_or_gap_ends_episode(spark):
    flags = [
        (0, True),
        (1, True),
        (2, True),
        (2, False),
        (3, False),
        (3, True),
        (5, True),
        (6, None),
        (7, True),
    ]
    rows = [
        {"report_id": i, "start_time": w * WINDOW_MS, "anomaly": flag}
        for i, (w, flag) in enumerate(flags)
    ]

    episodes_df = find_anomaly_episodes(
        make_df(
            spark,
            ANOMALY_REPORT_SCHEMA,
            rows,
            ne_id="A",
            kpi_name="V",
            indexed_at=ms_to_datetime(0),
        )
    )

    assert [
        (start // WINDOW_MS, n)
        for start, n in collect_tuples(episodes_df, "episode_start", "n_windows")
    ] == [
        (0, 2),
        (3, 1),
        (5, 1),
        (7, 1),
    ]
