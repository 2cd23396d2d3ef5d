import json
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from cellgauge.cli import main
from cellgauge.deployment import Deployment
from cellgauge.functions.time import HOUR_MS
from cellgauge.operators.messages import decode_anomalies, decode_kpis
from cellgauge.plans import streams
from cellgauge.schemas import ANOMALY_SCHEMA, ENRICHED_KPI_SCHEMA, INVENTORY_SCHEMA
from cellgauge.sources import topics
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.tables import DatabaseTable
from cellgauge.sources.topics import FolderTopic, KafkaTopic
from cellgauge.streaming.monitors import read_outages
from cellgauge.streaming.runner import Run
from cellgauge.streaming.service import StreamingService
from tests.network import (
    catalog,
    make_formula,
    history,
    make_payload,
    make_reading,
    to_pandas,
)
from tests.support import make_df, collect_tuples
from tests.test_files import HEADER


def wait_for(condition):
    deadline = time.monotonic() + 90
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_service_is_monitored_and_stopped_via_checkpoint_folder(spark, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    service = deployment.service("ingest", interval="200 milliseconds")
    remote = deployment.service("ingest")
    service.heartbeat_seconds = 0.2
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(f"{HEADER}\nE1,,a,1,,,\n")
    assert (remote.status()["state"], remote.stop()) == ("stopped", False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(service.start)
        try:
            wait_for(lambda: remote.status().get("stages", {}).get("ingest"))
            for conflicting_service in (remote, deployment.service("chain")):
                with pytest.raises(RuntimeError, match="ingest is already running"):
                    conflicting_service.start()
        finally:
            assert remote.stop()
        future.result()

    assert remote.status()["state"] == "stopped"
    assert deployment.topic("counters").read().count() == 1
    assert not spark.streams.active


def test_killed_service_is_reported_lost_and_can_restart(spark, tmp_path):
    service = StreamingService(
        spark,
        "idle",
        {},
        Run(str(tmp_path)),
        heartbeat_seconds=0.5,
        lost_after_seconds=3,
    )
    heartbeat = tmp_path / "_services" / "idle" / "heartbeat.json"
    heartbeat.parent.mkdir(parents=True)
    stale = json.dumps({"state": "running", "instance": "old", "time": 0})

    # The second heartbeat is truncated to simulate a process killed mid-write.
    for text in (stale, stale[:9]):
        heartbeat.write_text(text)
        assert service.status()["state"] == "lost"

    heartbeat.write_text(
        json.dumps({"state": "running", "instance": "old", "time": time.time()})
    )
    service.start()
    assert service.status()["instance"] != "old"


def test_stage_failure_stops_other_stages(spark, tmp_path):
    service_without_catalog = Deployment(spark, str(tmp_path)).service("chain")

    with pytest.raises(AnalysisException, match="catalog"):
        service_without_catalog.start()

    assert service_without_catalog.status()["state"] == "failed"
    assert not spark.streams.active


def test_config_sets_locations_and_reads_credentials_from_environment(
    spark, tmp_path, monkeypatch
):
    # The hosts and password are placeholders; no connections are opened.
    monkeypatch.setenv("CATALOG_PASSWORD", "hunter2")
    (tmp_path / "site.toml").write_text("""
        root = "/data"
        folders = { inventory = "/elsewhere" }
        topics.kpis = { servers = "broker:9092", name = "metrics" }
        [tables.catalog]
        url = "jdbc:postgresql://db/network"
        name = "formulas"
        options = { password = "${CATALOG_PASSWORD}" }
    """)

    deployment = Deployment.from_toml(spark, str(tmp_path / "site.toml"))

    assert isinstance(
        deployment.catalog, DatabaseTable
    ) and deployment.catalog.options == {"password": "hunter2"}
    assert deployment.catalog.primary_key == "kpi_id"
    assert isinstance(deployment.topic("kpis"), KafkaTopic) and isinstance(
        deployment.topic("counters"), FolderTopic
    )
    assert (deployment.inventory.path, deployment.models.path) == (
        "/elsewhere",
        "/data/models",
    )
    assert "hunter2" not in repr(deployment) + repr(deployment.catalog)


def test_bounded_kpi_and_outage_services_use_live_arrival_times(spark, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    now = int(time.time() * 1000)
    deployment.catalog.replace(catalog(spark, [make_formula("V", "a")]))
    payloads = [
        (make_payload(make_reading("a", hours, now - hours * HOUR_MS)),)
        for hours in (0, 3)
    ]
    deployment.topic("counters").publish(
        spark.createDataFrame(payloads, "payload string"), "first"
    )

    for name in ("bounded-kpis", "outages"):
        deployment.service(name, drain=True).start()

    assert collect_tuples(
        deployment.keyed_table("bounded_kpis").read(), "kpi_value"
    ) == [(0,)]
    assert collect_tuples(
        BatchLog(spark, deployment.folder("refused_readings")).read(),
        "counter_value",
        "reason",
    ) == [(3, "late")]
    assert collect_tuples(
        read_outages(deployment.keyed_table("coverage")), "n_windows"
    ) == [(11,)]


def test_cli_supplied_model_scores_live_kpis(spark, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    service_args = ["--root", str(tmp_path), "service"]
    deployment.catalog.replace(catalog(spark, [make_formula("V", "a")]))
    deployment.inventory.replace(make_df(spark, INVENTORY_SCHEMA, []))
    payloads = [
        (make_payload(make_reading("a", value, ne_id=str(value))),) for value in (-3, 4)
    ]
    deployment.topic("counters").publish(
        spark.createDataFrame(payloads, "payload string"), "first"
    )

    main([*service_args, "live-kpis", "start", "--drain"])
    with pytest.raises(ValueError, match="needs a model"):
        main([*service_args, "supplied-scoring", "start", "--drain"])
    for _ in range(2):
        main(
            [
                *service_args,
                "supplied-scoring",
                "start",
                "--drain",
                "--model",
                "numpy:sign",
            ]
        )

    predictions = decode_anomalies(deployment.topic("anomalies").read())
    expected = decode_kpis(deployment.topic("kpis").read()).selectExpr(
        "string(msg_id)", "kpi_value", "kpi_value < 0"
    )
    assert (
        collect_tuples(predictions, "origin", "kpi_value", "anomaly")
        == collect_tuples(expected)
        and predictions.count() == 2
    )
