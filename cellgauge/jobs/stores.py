"""Jobs that republish, export and restate the stored reports used by the dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellgauge.operators.inventory import refresh_inventory_attributes
from cellgauge.operators.messages import encode, field_count
from cellgauge.operators.reports import get_final_history
from cellgauge.schemas import Schema
from cellgauge.sources.history_csv import write_kpi_history
from cellgauge.sources.tables import Table
from cellgauge.sources.topics import Topic
from cellgauge.sources.workspace import checkpoint_rows


def republish(
    reports_df: DataFrame, schema: Schema, topic: Topic, label: str
) -> DataFrame:
    """Publish one message per report, and return ``report_id``, ``n_fields`` and ``payload``."""
    encoded_df = encode(reports_df, schema, whole_seconds=True)
    messages_df = checkpoint_rows(
        encoded_df.select("report_id", field_count(schema).alias("n_fields"), "payload")
    )
    topic.publish(messages_df, label)
    return messages_df


def export_history(reports_df: DataFrame, output_dir: str) -> None:
    """Export the final value of every window as CSV for training, with one directory per KPI."""
    write_kpi_history(get_final_history(reports_df), output_dir, per_kpi=True)


def restate_reports(
    reports_df: DataFrame, inventory_df: DataFrame, target: Table
) -> None:
    """Rewrite all reports with the current inventory attributes."""
    target.replace(refresh_inventory_attributes(reports_df, inventory_df))
