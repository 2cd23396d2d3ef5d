"""Build the KPI table from stored counters and update it incrementally."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.exact import add_known
from cellgauge.operators.joins import join_null_safe
from cellgauge.operators.kpis import (
    ELEMENT_WINDOW_KEY,
    SUM_COLUMNS,
    compute_kpis,
    match_counters,
    operand_sum_aggregates,
    with_kpi_value,
)
from cellgauge.schemas import (
    ENRICHED_KPI_SCHEMA,
    KPI_SCHEMA,
    KPI_KEY,
    KPI_VALUE_TYPE,
    SUM_TYPE,
    Schema,
)
from cellgauge.sources.tables import FolderTable, Table
from cellgauge.sources.workspace import materialize_as_parquet

# KPI schema plus the state needed for incremental updates and the delivery that last updated each row.
RUNNING_KPI = {
    **KPI_SCHEMA,
    **dict.fromkeys(SUM_COLUMNS, SUM_TYPE),
    "previous_value": KPI_VALUE_TYPE,
    "revision": "int",
    "delivery": "string",
}


def kpi_table(
    spark: SparkSession, path: str, schema: Schema = ENRICHED_KPI_SCHEMA
) -> FolderTable:
    """Return a table with one row per KPI key, partitioned by day."""
    return FolderTable(spark, path, schema, keys=KPI_KEY, time_column="start_time")


def build_kpi_table(
    readings_df: DataFrame,
    catalog_df: DataFrame,
    inventory_df: DataFrame,
    target: Table,
) -> None:
    """Compute all enabled KPIs, enrich them with element attributes and overwrite ``target``."""
    target.replace(compute_kpis(readings_df, catalog_df, inventory_df))


def merge_counters(
    readings_df: DataFrame, catalog_df: DataFrame, table: FolderTable, delivery_id: str
) -> None:
    """Merge a batch of new or late-arriving readings into a ``RUNNING_KPI`` table.

    Idempotent per ``delivery_id``. Only the affected hours are read, and only the affected rows are written.
    """
    if table.has(delivery_id):
        return
    sums_df = (
        match_counters(readings_df, catalog_df, gather_by=ELEMENT_WINDOW_KEY)
        .groupBy(*KPI_KEY)
        .agg(*operand_sum_aggregates())
    )
    merged_df = table.with_stored(
        materialize_as_parquet(sums_df) if table.exists() else sums_df
    )
    updated_sums = {
        name: add_known(F.col(name), F.col("stored")[name]) for name in SUM_COLUMNS
    }
    _upsert_revisions(table, merged_df.withColumns(updated_sums), delivery_id)


def backfill_formulas(
    readings_df: DataFrame,
    catalog_df: DataFrame,
    formula_filter: Column,
    table: FolderTable,
    delivery_id: str,
) -> None:
    """Backfill a ``RUNNING_KPI`` table for the newly enabled catalog formulas matching ``formula_filter``.

    Each affected row is recomputed from scratch, including any other formulas for the same KPI.
    """
    if table.has(delivery_id):
        return
    join_keys = ["kpi_name", "category", "vendor", "unit"]
    flagged_df = catalog_df.withColumn(
        "is_new", F.coalesce(formula_filter, F.lit(False))
    )
    affected_df = join_null_safe(
        flagged_df,
        flagged_df.where("is_new").select(*join_keys),
        join_keys,
        "left_semi",
    )
    matched_df = match_counters(
        readings_df, affected_df, carry=["is_new"], gather_by=ELEMENT_WINDOW_KEY
    )
    sums_df = (
        matched_df.groupBy(*KPI_KEY)
        .agg(*operand_sum_aggregates(), F.bool_or("is_new").alias("fed"))
        .where("fed")
    )
    _upsert_revisions(
        table, table.with_stored(materialize_as_parquet(sums_df)), delivery_id
    )


def delivery_outcomes(table: FolderTable, delivery_id: str) -> DataFrame:
    """Return each KPI row with its outcome in the table's latest delivery: ``kept``, ``inserted`` or ``revised``."""
    is_unchanged = F.col("delivery") != delivery_id
    return table.read().select(
        *KPI_SCHEMA,
        F.when(is_unchanged, F.col("kpi_value"))
        .otherwise(F.col("previous_value"))
        .alias("previous_value"),
        F.when(is_unchanged, "kept")
        .when(F.col("revision") == 1, "inserted")
        .otherwise("revised")
        .alias("outcome"),
    )


def _upsert_revisions(table: FolderTable, sums_df: DataFrame, delivery_id: str) -> None:
    updates_df = with_kpi_value(sums_df).withColumns(
        {
            "previous_value": F.col("stored.kpi_value"),
            "revision": F.zeroifnull("stored.revision") + 1,
            "delivery": F.lit(delivery_id),
        }
    )
    table.upsert(updates_df, delivery_id)
