"""Streaming jobs that score KPI messages and publish anomaly messages."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.detectors.forest import flag_with_forests, score_arrivals
from cellgauge.detectors.supplied import score_with
from cellgauge.functions.time import SECOND_MS, from_epoch_ms, period_start
from cellgauge.operators.messages import decode, encode_anomalies
from cellgauge.operators.series import ValueFilter, select_series
from cellgauge.schemas import (
    ANOMALY_SCHEMA,
    KPI_SCHEMA,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    SERIES_KEY,
)
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.tables import Table
from cellgauge.sources.topics import Topic
from cellgauge.streaming.runner import Run, start_foreach_batch

_SCORING_INPUT_SCHEMA = {
    name: dtype for name, dtype in ANOMALY_SCHEMA.items() if name != "anomaly"
}

# Prediction log columns: enough to trace an anomaly flag back to its KPI row and its cause.
PREDICTION_SCHEMA = {
    **{name: MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER},
    **ANOMALY_SCHEMA,
    **KPI_SCHEMA,
    "score": "double",
    "cutoff": "double",
}


def prepare_scoring_input(
    messages: DataFrame, ne_ids: ValueFilter = None, kpi_names: ValueFilter = None
) -> DataFrame:
    """Decode the selected series' messages for an external scorer, with ``kpi_value`` as a 32-bit float."""
    selected = select_series(
        decode(messages, {**_SCORING_INPUT_SCHEMA, "kpi_value": "float"}),
        ne_ids,
        kpi_names,
    )
    event_time = from_epoch_ms("start_time", whole_seconds=True).alias("event_time")
    return selected.select(
        "msg_id",
        event_time,
        *(name for name in _SCORING_INPUT_SCHEMA if name != "start_time"),
    )


def stream_anomalies(
    messages: DataFrame,
    models: Table,
    topic: Topic,
    run: Run,
    prediction_log: BatchLog | None = None,
    ne_ids: ValueFilter = None,
    kpi_names: ValueFilter = None,
    keep_unnamed: bool = False,
) -> StreamingQuery:
    """Classify each message with its series' saved forest and publish it, whether or not it is anomalous.

    Models are reloaded for each batch, so retraining needs no restart. Flagging reads only a few
    numbers per model. With ``prediction_log``, full models are read in place to log each score too,
    and messages are published from that log so that a retry sends the same flags.
    Messages without an element id or KPI name are dropped, or published as normal with ``keep_unnamed``.
    """

    def flag_batch(batch: DataFrame, label: str) -> None:
        topic.publish(encode_anomalies(flag_with_forests(batch, models.read())), label)

    def score_batch(batch: DataFrame, label: str) -> None:
        try:
            prediction_log.append(score_arrivals(batch.persist(), models.read()), label)
        finally:
            batch.unpersist()
        topic.publish(encode_anomalies(prediction_log.read(label)), label)

    selected = _decode_selected_kpis(messages, ne_ids, kpi_names, keep_unnamed)
    return start_foreach_batch(
        selected,
        score_batch if prediction_log else flag_batch,
        run,
        default_interval="30 seconds",
    )


def stream_pretrained_anomalies(
    messages: DataFrame,
    model: Any,
    topic: Topic,
    run: Run,
    ne_ids: ValueFilter = None,
    kpi_names: ValueFilter = None,
) -> StreamingQuery:
    """Score each message of the selected series with a single pretrained model and publish it.

    The model can be anything ``detectors.supplied`` accepts. Messages without a value are published
    as normal, and those without an element id or KPI name are dropped. Each output message
    carries the input's ``msg_id`` as its ``origin``, outside the payload.
    """
    scored = score_with(_decode_selected_kpis(messages, ne_ids, kpi_names), model)
    scored = scored.withColumn("origin", F.col("msg_id").cast("string"))
    return start_foreach_batch(
        encode_anomalies(scored), topic.publish, run, default_interval="30 seconds"
    )


def _decode_selected_kpis(
    messages: DataFrame,
    ne_ids: ValueFilter,
    kpi_names: ValueFilter,
    keep_unnamed: bool = False,
) -> DataFrame:
    fields = {**_SCORING_INPUT_SCHEMA, **KPI_SCHEMA}
    selected = select_series(decode(messages, fields), ne_ids, kpi_names).select(
        *MESSAGE_ORDER, *fields
    )
    selected = selected if keep_unnamed else selected.dropna(subset=list(SERIES_KEY))
    return selected.withColumn("start_time", period_start("start_time", SECOND_MS))
