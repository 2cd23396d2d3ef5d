"""The element inventory: input validation and enrichment of KPI rows with element attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.joins import join_lookup
from cellgauge.schemas import ATTRIBUTE_SCHEMA, MAX_TEXT_LENGTH


def select_inventory_attributes(
    inventory: DataFrame, columns: Sequence[str] = tuple(ATTRIBUTE_SCHEMA)
) -> DataFrame:
    """Select the element id and the given attribute columns, all eleven by default."""
    return inventory.select("ne_id", *columns)


def enrich_with_inventory(
    kpis: DataFrame,
    inventory: DataFrame,
    columns: Sequence[str] = tuple(ATTRIBUTE_SCHEMA),
) -> DataFrame:
    """Left-join element attributes onto aggregated rows. Elements missing from the inventory get nulls.

    Each element has one row per KPI and period regardless of its reading count, so there are no hot keys.
    """
    attributes = select_inventory_attributes(inventory, columns)
    return join_lookup(kpis, attributes, ["ne_id"], balanced=True).select(
        *kpis.columns, *columns
    )


def refresh_inventory_attributes(reports: DataFrame, inventory: DataFrame) -> DataFrame:
    """Overwrite the reports' attributes with current inventory values, and add ``listed`` and ``n_changed``."""
    current_attributes = inventory.select(
        "ne_id",
        F.lit(True).alias("listed"),
        *(F.col(a).alias(f"new_{a}") for a in ATTRIBUTE_SCHEMA),
    )
    select_exprs = (
        f"new_{name} AS {name}" if name in ATTRIBUTE_SCHEMA else name
        for name in reports.columns
    )
    n_changed = " + ".join(
        f"CAST(NOT ({a} <=> new_{a}) AS int)" for a in ATTRIBUTE_SCHEMA
    )
    return join_lookup(reports, current_attributes, ["ne_id"]).selectExpr(
        *select_exprs, "listed IS NOT NULL AS listed", f"{n_changed} AS n_changed"
    )


def rejection_reason(df: DataFrame, key: str) -> Column:
    """Return a dimension row's rejection reason: ``no_key``, ``too_long``, or null if the row is valid."""
    lengths = [F.length(name) for name, dtype in df.dtypes if dtype == "string"]
    is_too_long = F.greatest(F.lit(0), *lengths) > MAX_TEXT_LENGTH
    return F.when(F.col(key).isNull(), "no_key").when(is_too_long, "too_long")
