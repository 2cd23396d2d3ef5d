"""Schema and key definitions.

A schema is an ordered mapping from column name to Spark type. Tables use these
names; messages and CSV headers use their camelCase form. ``start_time`` is
always in epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Mapping

Schema = Mapping[str, str]

KPI_VALUE_TYPE = "decimal(38,3)"
SUM_TYPE = "decimal(38,0)"
MAX_TEXT_LENGTH = 255

COUNTER_SCHEMA = {
    "ne_id": "string",
    "ne_type": "string",
    "counter_code": "string",
    "counter_value": "bigint",
    "vendor_name": "string",
    "granularity": "int",
    "start_time": "bigint",
}

CATALOG_SCHEMA = {
    "kpi_id": "bigint",
    "kpi_name": "string",
    "counter_num": "string",
    "counter_den": "string",
    "category": "string",
    "vendor": "string",
    "unit": "string",
    "enabled": "boolean",
}

# ``comunity_name`` is the region; the spelling matches the source feeds.
ATTRIBUTE_SCHEMA = {
    "ne_name": "string",
    "ne_manufacturer": "string",
    "ne_model": "string",
    "operative_state": "string",
    "comunity_name": "string",
    "province_name": "string",
    "city_name": "string",
    "postal_code": "string",
    "location_id": "string",
    "latitude": "float",
    "longitude": "float",
}

INVENTORY_SCHEMA = {"ne_id": "string", **ATTRIBUTE_SCHEMA}
SUBMISSION_SCHEMA = {"submission_id": "bigint", **INVENTORY_SCHEMA}

KPI_SCHEMA = {
    "start_time": "bigint",
    "ne_id": "string",
    "ne_type": "string",
    "vendor_name": "string",
    "granularity": "int",
    "kpi_name": "string",
    "kpi_value": KPI_VALUE_TYPE,
    "category": "string",
    "unit": "string",
}

ENRICHED_KPI_SCHEMA = {**KPI_SCHEMA, **ATTRIBUTE_SCHEMA}

ANOMALY_SCHEMA = {
    "start_time": "bigint",
    "ne_id": "string",
    "ne_type": "string",
    "vendor_name": "string",
    "kpi_name": "string",
    "kpi_value": KPI_VALUE_TYPE,
    "category": "string",
    "ne_name": "string",
    "comunity_name": "string",
    "province_name": "string",
    "city_name": "string",
    "location_id": "string",
    "anomaly": "boolean",
}

HISTORY_SCHEMA = {
    "start_time": "bigint",
    "ne_id": "string",
    "kpi_name": "string",
    "kpi_value": "double",
}
IMPORTED_HISTORY_SCHEMA = {**HISTORY_SCHEMA, "source_header": "string"}
MESSAGE_SCHEMA = {"msg_id": "bigint", "received_at": "timestamp", "payload": "string"}
READING_SCHEMA = {**COUNTER_SCHEMA, "received_at": "timestamp"}
COUNTER_FILE_SCHEMA = {
    "file_name": "string",
    "landed_at": "timestamp",
    "content": "string",
}
KPI_REPORT_SCHEMA = {
    "report_id": "bigint",
    "indexed_at": "timestamp",
    **ENRICHED_KPI_SCHEMA,
}
ANOMALY_REPORT_SCHEMA = {
    "report_id": "bigint",
    "indexed_at": "timestamp",
    **ANOMALY_SCHEMA,
}

KPI_KEY = tuple(name for name in KPI_SCHEMA if name != "kpi_value")
SERIES_KEY = ("ne_id", "kpi_name")
POINT_KEY = (*SERIES_KEY, "start_time")

# Ordering columns for deduplication: the latest revision of a row sorts highest.
MESSAGE_ORDER = ("received_at", "msg_id")
REPORT_ORDER = ("indexed_at", "report_id")


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def to_wire_name(column: str) -> str:
    """Convert a column name to camelCase for messages and CSV headers, e.g. ``ne_id`` to ``neId``."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)
