"""Plans that load the KPI catalog and element inventory dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellgauge.jobs.dimensions import load_inventory, upsert_inventory, write_dimension
from cellgauge.operators.catalog import filter_enabled_kpis, explode_kpi_operands
from cellgauge.schemas import (
    ATTRIBUTE_SCHEMA,
    CATALOG_SCHEMA,
    INVENTORY_SCHEMA,
    SUBMISSION_SCHEMA,
)
from cellgauge.sources.datasets import read_dataset
from cellgauge.sources.tables import FolderTable, create_scratch_table


def load_kpi_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the catalog, then return the counters required by its enabled formulas."""
    table = create_scratch_table(spark, CATALOG_SCHEMA)
    write_dimension(read_dataset(spark, data_dir, "kpi_catalog"), table, "kpi_id")
    operands = explode_kpi_operands(filter_enabled_kpis(table.read()))
    return operands.select(
        "kpi_id", "operand", "counter_code", "kpi_name", "category", "vendor", "unit"
    )


def load_element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the submissions into an empty inventory table and return its rows."""
    table = create_scratch_table(spark, SUBMISSION_SCHEMA)
    load_inventory(
        read_dataset(spark, data_dir, "inventory_submissions"),
        table,
        create_scratch_table(spark),
    )
    return table.read().select("ne_id", "submission_id", *ATTRIBUTE_SCHEMA)


def upsert_element_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the inventory, upsert the submissions, and return each row with its merge outcome."""
    initial_table = create_scratch_table(spark, INVENTORY_SCHEMA)
    initial_table.replace(read_dataset(spark, data_dir, "element_inventory"))
    table = FolderTable(
        spark,
        initial_table.path,
        {**INVENTORY_SCHEMA, "outcome": "string", "submission_id": "bigint"},
    )
    upsert_inventory(
        read_dataset(spark, data_dir, "inventory_submissions"),
        table,
        create_scratch_table(spark),
    )
    return table.read()
