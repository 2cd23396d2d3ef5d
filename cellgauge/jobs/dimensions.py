"""Create and maintain the KPI catalog and the element inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.inventory import rejection_reason
from cellgauge.operators.joins import join_lookup
from cellgauge.operators.ranking import get_latest_records
from cellgauge.schemas import ATTRIBUTE_SCHEMA, INVENTORY_SCHEMA
from cellgauge.sources.tables import Table
from cellgauge.sources.workspace import checkpoint_rows

_MAX_ERROR_EXAMPLES = 5


class InvalidDimensionError(ValueError):
    """Raised when rows violate the primary key constraint or text length limit. Nothing is written."""


def write_dimension(df: DataFrame, target: Table, key: str) -> None:
    """Validate ``df`` and overwrite ``target`` with it. If any row is invalid, raise without writing."""
    violation = F.coalesce(
        F.min(rejection_reason(df, key)), F.when(F.count("*") > 1, "repeated_key")
    )
    invalid_df = (
        df.groupBy(key).agg(violation.alias("problem")).where("problem IS NOT NULL")
    )
    if examples := invalid_df.take(_MAX_ERROR_EXAMPLES):
        raise InvalidDimensionError(
            "; ".join(f"{key} {value!r}: {reason}" for value, reason in examples)
        )
    target.replace(df)


def load_inventory(submissions_df: DataFrame, target: Table, quarantine: Table) -> None:
    """Overwrite the inventory with each element's first valid submission and quarantine the rest."""
    validated_df = submissions_df.withColumn(
        "reason", rejection_reason(submissions_df, "ne_id")
    )
    first_valid_df = (
        validated_df.where("reason IS NULL")
        .groupBy("ne_id")
        .agg(F.min("submission_id").alias("first"))
    )
    duplicate_reason = F.when(F.col("submission_id") > F.col("first"), "repeated_key")
    classified_df = join_lookup(
        validated_df, checkpoint_rows(first_valid_df), ["ne_id"]
    ).withColumn("reason", F.coalesce("reason", duplicate_reason))
    quarantine.replace(classified_df.where("reason IS NOT NULL").drop("first"))
    target.replace(
        classified_df.where("reason IS NULL").select(
            "ne_id", "submission_id", *ATTRIBUTE_SCHEMA
        )
    )


def upsert_inventory(
    submissions_df: DataFrame, target: Table, quarantine: Table
) -> None:
    """Upsert each element's latest valid submission into the inventory and quarantine invalid ones.

    If its schema includes them, the table also records each element's ``outcome``
    (``inserted``, ``updated``, ``confirmed`` or ``kept``) and the applied ``submission_id``.
    """
    validated_df = submissions_df.withColumn(
        "reason", rejection_reason(submissions_df, "ne_id")
    )
    quarantine.replace(validated_df.where("reason IS NOT NULL"))
    attributes = F.struct(*ATTRIBUTE_SCHEMA)
    valid_df = validated_df.where("reason IS NULL").select(
        "ne_id", "submission_id", attributes.alias("new")
    )
    existing_df = (
        target.read().select(*INVENTORY_SCHEMA).select("ne_id", attributes.alias("old"))
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old == new, "confirmed")
        .otherwise("updated")
    )
    merged_df = existing_df.join(
        get_latest_records(valid_df, ["ne_id"], ["submission_id"]), "ne_id", "full"
    )
    merged_df = merged_df.withColumns(
        {"current": F.coalesce(new, old), "outcome": outcome}
    )
    target.replace(merged_df.select("ne_id", "current.*", "outcome", "submission_id"))
