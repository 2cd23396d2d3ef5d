"""DuckDB SQL for the catalog and inventory loads."""

from cellgauge.plans.kpis_sql import ATTRIBUTE_COLUMNS
from cellgauge.schemas import ATTRIBUTE_SCHEMA, INVENTORY_SCHEMA

_TEXT_LENGTH_EXPRS = ", ".join(
    f"length({name})"
    for name, data_type in INVENTORY_SCHEMA.items()
    if data_type == "string"
)
_VALID_SUBMISSIONS = f"inventory_submissions WHERE ne_id IS NOT NULL AND greatest({_TEXT_LENGTH_EXPRS}) <= 255"
_UNCHANGED_CONDITION = " AND ".join(
    f"w.{name} IS NOT DISTINCT FROM i.{name}" for name in ATTRIBUTE_SCHEMA
)

CATALOG_OPERANDS = """
SELECT kpi_id, 'Num' AS operand, counter_num AS counter_code, kpi_name, category, vendor, unit
FROM kpi_catalog WHERE enabled
UNION ALL
SELECT kpi_id, 'Den', counter_den, kpi_name, category, vendor, unit FROM kpi_catalog WHERE enabled
"""

LOADED_INVENTORY = f"""
SELECT ne_id, submission_id, {ATTRIBUTE_COLUMNS} FROM {_VALID_SUBMISSIONS}
QUALIFY row_number() OVER (PARTITION BY ne_id ORDER BY submission_id) = 1
"""

MERGED_INVENTORY = f"""
WITH winners AS (
    FROM {_VALID_SUBMISSIONS} QUALIFY row_number() OVER (PARTITION BY ne_id ORDER BY submission_id DESC) = 1
)
SELECT w.* EXCLUDE (submission_id),
       CASE WHEN i.ne_id IS NULL THEN 'inserted' WHEN {_UNCHANGED_CONDITION} THEN 'confirmed'
            ELSE 'updated' END AS outcome,
       submission_id
FROM winners w LEFT JOIN element_inventory i ON w.ne_id = i.ne_id
UNION ALL
SELECT *, 'kept', NULL FROM element_inventory ANTI JOIN winners USING (ne_id)
"""
