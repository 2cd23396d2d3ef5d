"""Streaming KPI jobs. They reuse the batch operators, so their results match a batch run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellgauge.functions.time import (
    HOUR_MS,
    WINDOW_MS,
    from_epoch_ms,
    period_start,
    to_epoch_ms,
)
from cellgauge.jobs.kpi_table import merge_counters
from cellgauge.operators.catalog import filter_enabled_kpis, explode_kpi_operands
from cellgauge.operators.inventory import enrich_with_inventory
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.kpis import (
    ELEMENT_WINDOW_KEY,
    SUM_COLUMNS,
    match_counters,
    rollup_sum_aggregates,
    operand_sum_aggregates,
    compute_window_kpis,
    with_kpi_value,
)
from cellgauge.operators.messages import decode_counters, decode_kpis, encode_kpis
from cellgauge.schemas import (
    COUNTER_SCHEMA,
    ENRICHED_KPI_SCHEMA,
    KPI_SCHEMA,
    KPI_KEY,
    MESSAGE_SCHEMA,
    MESSAGE_ORDER,
    SUM_TYPE,
)
from cellgauge.sources.logs import BatchLog
from cellgauge.sources.tables import FolderTable, Table
from cellgauge.sources.topics import Topic
from cellgauge.sources.workspace import checkpoint_rows
from cellgauge.streaming.runner import Run, start_foreach_batch

LATEST_KPI_SCHEMA = {
    **ENRICHED_KPI_SCHEMA,
    **{name: MESSAGE_SCHEMA[name] for name in MESSAGE_ORDER},
    "n_messages": "bigint",
}
_RUNNING_SUMS_SCHEMA = {
    **{name: KPI_SCHEMA[name] for name in KPI_KEY},
    **dict.fromkeys(SUM_COLUMNS, SUM_TYPE),
    "revised": "boolean",
}


def stream_kpis(
    messages_df: DataFrame, catalog: Table, inventory: Table, topic: Topic, run: Run
) -> StreamingQuery:
    """Publish a revision of every KPI row affected by each micro-batch of counter messages.

    Late readings always update their window, so state is never evicted; for an unbounded
    feed, see ``stream_bounded_kpis``. The inventory is reloaded for each batch, as is a
    database-backed catalog. A folder-backed catalog is read only at startup; use
    ``stream_live_kpis`` to pick up changes to it.
    """

    def publish_batch(kpis_df: DataFrame, label: str) -> None:
        topic.publish(
            encode_kpis(enrich_with_inventory(kpis_df, inventory.read())), label
        )

    kpis_df = compute_window_kpis(decode_counters(messages_df), catalog.read())
    return start_foreach_batch(
        kpis_df, publish_batch, run, default_interval="60 seconds", stateful=True
    )


def stream_live_kpis(
    messages_df: DataFrame,
    catalog: Table,
    inventory: Table,
    sums_table: FolderTable,
    topic: Topic,
    run: Run,
) -> StreamingQuery:
    """Publish KPI revisions, picking up catalog and inventory changes while the job runs.

    Each reading is matched once, against the catalog as of its batch, and its contribution remains if
    the formula is later disabled. Messages carry the attributes as of publish time; a catalog or inventory
    change alone publishes nothing. Running sums are stored in the ``RUNNING_KPI`` table ``sums_table``,
    and messages are built from the stored rows, so that a retry sends the same values.
    """

    def publish_batch(readings_df: DataFrame, label: str) -> None:
        _merge_batch(readings_df, catalog, sums_table, label)
        topic.publish(
            encode_kpis(
                enrich_with_inventory(sums_table.written(label), inventory.read())
            ),
            label,
        )

    return start_foreach_batch(
        decode_counters(messages_df).select(*COUNTER_SCHEMA),
        publish_batch,
        run,
        default_interval="60 seconds",
    )


def classify_arrival(readings_df: DataFrame, grace_ms: int) -> DataFrame:
    """Add a ``reason`` column: ``no_time``, ``early``, ``late``, or null if the window was open on arrival."""
    window_start = period_start("start_time")
    arrival_time = to_epoch_ms("received_at")
    reason = (
        F.when(window_start.isNull(), "no_time")
        .when(arrival_time < window_start, "early")
        .when(arrival_time >= window_start + WINDOW_MS + grace_ms, "late")
    )
    return readings_df.withColumn("reason", reason)


def stream_bounded_kpis(
    readings_df: DataFrame,
    catalog: Table,
    table: FolderTable,
    quarantine: BatchLog,
    run: Run,
    grace_ms: int = HOUR_MS,
) -> StreamingQuery:
    """Compute KPIs with bounded state, closing each window ``grace_ms`` after its end.

    Each reading is accepted based on its own arrival time, so batching cannot change the
    result and future-dated readings never advance the watermark. As long as readings are
    processed in arrival order, the watermark only evicts windows that accept no more readings.
    An accepted reading processed after its window was evicted, for example from a lagging
    partition, goes to ``quarantine`` with the reason ``window_closed``.
    Every revision is upserted, so the table also includes open windows.

    Spark's state store holds one row per open window, regardless of network size. Running
    sums are carried between batches in a table, and those of closed windows are dropped.
    """
    formulas_df = catalog.read()
    sums_table = FolderTable(
        table.spark, f"{run.checkpoint}/running_sums", _RUNNING_SUMS_SCHEMA
    )
    operands_df = explode_kpi_operands(filter_enabled_kpis(formulas_df)).select(
        "counter_code", F.col("vendor").alias("vendor_name")
    )
    # The latest window can end up to one window length in the future.
    delay_ms = grace_ms + WINDOW_MS
    window_start = period_start("start_time")

    def aggregate_readings(on_time_df: DataFrame) -> DataFrame:
        matched_df = match_counters(
            on_time_df, formulas_df, gather_by=ELEMENT_WINDOW_KEY
        )
        return (
            matched_df.groupBy(*KPI_KEY)
            .agg(*operand_sum_aggregates())
            .withColumn("revised", F.lit(True))
        )

    def compute_running_sums(on_time_df: DataFrame, earliest_start: float) -> DataFrame:
        latest_start = (
            sums_table.read().agg(F.max("start_time")).first()[0]
            if sums_table.exists()
            else None
        )
        if latest_start is None:
            return aggregate_readings(on_time_df)
        retained_df = sums_table.read().where(
            F.col("start_time") >= min(earliest_start, latest_start - delay_ms)
        )
        merged_df = retained_df.withColumn("revised", F.lit(False)).unionByName(
            aggregate_readings(on_time_df.where(window_start <= latest_start))
        )
        merged_df = merged_df.groupBy(*KPI_KEY).agg(
            *rollup_sum_aggregates(), F.bool_or("revised").alias("revised")
        )
        return merged_df.unionByName(
            aggregate_readings(on_time_df.where(window_start > latest_start))
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        windows_df = checkpoint_rows(
            batch_df.where("n_readings > 0").select(
                (to_epoch_ms("window_end") - WINDOW_MS).alias("opens")
            )
        )
        incoming_df = batch_df.where("n_readings IS NULL").select(
            *readings_df.columns, window_start.alias("opens")
        )
        # Every matched reading is counted in its window, unless the watermark has closed that window.
        late_df = join_lookup(
            incoming_df.join(F.broadcast(windows_df), "opens", "anti"),
            operands_df,
            operands_df.columns,
            "left_semi",
        )
        quarantine.append(
            late_df.select(
                *readings_df.columns, F.lit("window_closed").alias("reason")
            ),
            label,
        )
        if not sums_table.has(label):
            earliest_start = windows_df.agg(F.min("opens")).first()[0]
            on_time_df = incoming_df.join(F.broadcast(windows_df), "opens", "semi")
            sums_table.replace(
                compute_running_sums(
                    on_time_df, math.inf if earliest_start is None else earliest_start
                ),
                label,
            )
        table.upsert(with_kpi_value(sums_table.written(label).where("revised")), label)

    accepted_df = (
        classify_arrival(readings_df, grace_ms)
        .where("reason IS NULL")
        .select(*readings_df.columns)
    )
    watermarked_df = accepted_df.withColumn(
        "window_end", from_epoch_ms(window_start + WINDOW_MS)
    )
    watermarked_df = watermarked_df.withWatermark(
        "window_end", f"{delay_ms} milliseconds"
    )
    counts_df = (
        match_counters(watermarked_df, formulas_df)
        .groupBy("window_end")
        .agg(F.count("*").alias("n_readings"))
    )
    return start_foreach_batch(
        counts_df.unionByName(accepted_df, allowMissingColumns=True),
        process_batch,
        run,
        stateful=True,
    )


def stream_rejected_readings(
    readings_df: DataFrame, quarantine: BatchLog, run: Run, grace_ms: int = HOUR_MS
) -> StreamingQuery:
    """Quarantine the readings that ``stream_bounded_kpis`` rejects on arrival, with the rejection reason."""
    rejected_df = classify_arrival(readings_df, grace_ms).where("reason IS NOT NULL")
    return start_foreach_batch(rejected_df, quarantine.append, run)


def stream_running_kpis(
    readings_df: DataFrame, catalog: Table, table: FolderTable, run: Run
) -> StreamingQuery:
    """Maintain running KPIs, matching each micro-batch against the current catalog.

    The running sums are kept in a ``RUNNING_KPI`` table instead of Spark's state store,
    so memory stays bounded even though readings may be arbitrarily late.
    """
    return start_foreach_batch(
        readings_df,
        lambda batch_df, label: _merge_batch(batch_df, catalog, table, label),
        run,
    )


def _merge_batch(
    readings_df: DataFrame, catalog: Table, table: FolderTable, label: str
) -> None:
    """Merge a batch into the table, caching the readings so that counting and summing them scans the source once."""
    try:
        merge_counters(readings_df.persist(), catalog.read(), table, label)
    finally:
        readings_df.unpersist()


def stream_latest_kpis(
    messages_df: DataFrame, table: FolderTable, run: Run
) -> StreamingQuery:
    """Upsert the latest revision of each row in the KPI stream into a table with ``LATEST_KPI_SCHEMA``."""
    value_columns = [name for name in ENRICHED_KPI_SCHEMA if name not in KPI_KEY]
    revision_columns = [*MESSAGE_ORDER, *value_columns]

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        updates_df = batch_df.groupBy(*KPI_KEY).agg(
            F.max(F.struct(*revision_columns)).alias("new"), F.count("*").alias("n")
        )
        stored_revision = F.when(
            F.col("stored").isNotNull(),
            F.struct(*(f"stored.{name}" for name in revision_columns)),
        )
        merged_df = table.with_stored(checkpoint_rows(updates_df)).withColumn(
            "winner", F.greatest("new", stored_revision)
        )
        n_messages = F.col("n") + F.zeroifnull("stored.n_messages")
        table.upsert(
            merged_df.select(*KPI_KEY, "winner.*", n_messages.alias("n_messages")),
            label,
        )

    kpis_df = decode_kpis(messages_df).where(
        "start_time IS NOT NULL AND kpi_name IS NOT NULL"
    )
    return start_foreach_batch(
        kpis_df.select(*KPI_KEY, *revision_columns), upsert_batch, run
    )
