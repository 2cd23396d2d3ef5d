"""Copy the datasets and inject synthetic data quality issues: nulls, duplicates and a hot key."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from cellgauge.sources.datasets import DATASET_SCHEMAS

NON_NULLABLE_COLUMNS = {
    "kpi_id",
    "submission_id",
    "msg_id",
    "report_id",
    "received_at",
    "indexed_at",
}


def write_dirty_copy(source: str, target: Path) -> str:
    rng = np.random.default_rng(7)
    for name in DATASET_SCHEMAS:
        table = pq.read_table(f"{source}/{name}.parquet")
        if name in ("counter_readings", "kpi_history"):
            table = _inject_duplicates(table, rng)
        if name != "counter_files":
            key_columns = {"ne_id"} if name == "element_inventory" else set()
            table = _inject_nulls(table, NON_NULLABLE_COLUMNS | key_columns, rng)
        pq.write_table(
            table.take(rng.permutation(table.num_rows)), target / f"{name}.parquet"
        )
    return str(target)


def _inject_duplicates(table: pa.Table, rng: np.random.Generator) -> pa.Table:
    """Duplicate about 5% of the rows and add 400 copies of one row to create a hot key."""
    n = table.num_rows
    return table.take(
        np.concatenate(
            [np.arange(n), rng.integers(0, n, n // 20), np.full(400, n // 3)]
        )
    )


def _inject_nulls(
    table: pa.Table, excluded_columns: set[str], rng: np.random.Generator
) -> pa.Table:
    for i, name in enumerate(table.column_names):
        if name not in excluded_columns:
            column_with_nulls = pc.if_else(
                rng.random(table.num_rows) < 0.02, None, table[name]
            )
            table = table.set_column(i, name, column_with_nulls)
    return table
