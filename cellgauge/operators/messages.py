"""Encode and decode counter, KPI and anomaly JSON messages in batch and streaming queries."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.geo import geo_point
from cellgauge.functions.time import SECOND_MS, from_epoch_ms, period_start
from cellgauge.operators.ranking import get_latest_records
from cellgauge.schemas import (
    ANOMALY_SCHEMA,
    COUNTER_SCHEMA,
    ENRICHED_KPI_SCHEMA,
    HISTORY_SCHEMA,
    KPI_VALUE_TYPE,
    MESSAGE_ORDER,
    POINT_KEY,
    Schema,
    to_wire_name,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode(messages: DataFrame, schema: Schema) -> DataFrame:
    """Parse ``payload``, adding a ``readable`` flag and one typed column per schema field.

    A payload is readable if it is exactly one well-formed JSON object. A field that is
    missing, has the wrong JSON type or overflows becomes null without affecting the
    others. Field names are case-sensitive, and unknown fields are ignored.
    """
    fields_ddl = ", ".join(f"{to_wire_name(name)}: variant" for name in schema)
    # Spark ignores text after the first JSON value. An array ending in a sentinel makes such text an error.
    # The sentinel is the payload's hash, so a payload cannot spoof it.
    sentinel = F.xxhash64("payload")
    wrapped = F.concat(
        F.lit("["),
        _truncate_long_numbers("payload"),
        F.lit(',{"endOfPayload":'),
        sentinel,
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped,
        f"array<struct<{fields_ddl}, endOfPayload: bigint>>",
        _STRICT_JSON_OPTIONS,
    )
    # The generator blocks predicate pushdown, so each payload is parsed only once.
    df = messages.withColumn("_json", F.explode_outer(F.array(parsed)))
    is_well_formed = (F.size("_json") == 2) & (
        F.get("_json", 1)["endOfPayload"] == sentinel
    )
    df = df.withColumn("_json", F.when(is_well_formed, F.get("_json", 0)))
    cast_exprs = (
        f"{_cast_variant_sql('_json.' + to_wire_name(name), dtype)} AS {name}"
        for name, dtype in schema.items()
    )
    return df.selectExpr(
        *messages.columns, "_json IS NOT NULL AS readable", *cast_exprs
    )


def _truncate_long_numbers(payload_col: str) -> Column:
    """Truncate digit sequences in long payloads to 320 digits, leaving JSON strings unchanged.

    The parser fails on numbers of 1,000 characters, and no type distinguishes more than 320 digits.
    """
    truncated = F.regexp_replace(
        payload_col, r'("(?:[^"\\]++|\\.)*+"?)|(\d{320})\d++', "$1$2"
    )
    return F.when(F.octet_length(payload_col) > 1000, truncated).otherwise(
        F.col(payload_col)
    )


def _cast_variant_sql(variant: str, dtype: str) -> str:
    """Return SQL that casts a variant to ``dtype``, yielding null if its JSON type does not match."""
    if dtype == "string":
        # Any JSON value can be cast to string, but only a string can be cast to binary.
        return f"CAST(try_cast({variant} AS binary) AS string)"
    if dtype == "boolean":
        type_check = "= 'BOOLEAN'"
    elif dtype in ("int", "bigint"):
        type_check = "= 'BIGINT'"
    else:
        type_check = "RLIKE '^(BIGINT|DECIMAL|DOUBLE)'"
    return f"CASE WHEN schema_of_variant({variant}) {type_check} THEN try_cast({variant} AS {dtype}) END"


def decode_counters(messages: DataFrame) -> DataFrame:
    """Decode counter messages and add ``event_time``, truncated to whole seconds."""
    readings = decode(messages, COUNTER_SCHEMA)
    return readings.withColumn(
        "event_time", from_epoch_ms("start_time", whole_seconds=True)
    )


def decode_kpis(messages: DataFrame, value_type: str = KPI_VALUE_TYPE) -> DataFrame:
    """Decode the 20 fields of KPI messages. ``value_type`` may also be ``float`` or ``double``."""
    return decode(messages, {**ENRICHED_KPI_SCHEMA, "kpi_value": value_type})


def decode_anomalies(messages: DataFrame) -> DataFrame:
    """Decode the 13 fields of anomaly messages."""
    return decode(messages, ANOMALY_SCHEMA)


def get_latest_points(messages: DataFrame) -> DataFrame:
    """Decode KPI messages into history points, keeping the latest finite value per series and time."""
    points = (
        decode(messages, HISTORY_SCHEMA)
        .select(*HISTORY_SCHEMA, *MESSAGE_ORDER)
        .dropna()
    )
    return get_latest_records(
        points.where(F.abs("kpi_value") < math.inf), POINT_KEY, MESSAGE_ORDER
    )


def encode(df: DataFrame, schema: Schema, whole_seconds: bool = False) -> DataFrame:
    """Serialize the schema's fields, in order, to a JSON ``payload`` column, omitting nulls."""
    fields = {name: F.col(name).cast(dtype) for name, dtype in schema.items()}
    if whole_seconds:
        fields["start_time"] = period_start("start_time", SECOND_MS)
    record = F.struct(
        *(value.alias(to_wire_name(name)) for name, value in fields.items())
    )
    return df.withColumn("payload", F.to_json(record, {"ignoreNullFields": "true"}))


def encode_counters(readings: DataFrame) -> DataFrame:
    """Encode readings as counter messages."""
    return encode(readings, COUNTER_SCHEMA)


def encode_kpis(kpis: DataFrame) -> DataFrame:
    """Encode KPI messages, truncating ``start_time`` to whole seconds."""
    return encode(kpis, ENRICHED_KPI_SCHEMA, whole_seconds=True)


def encode_anomalies(scored: DataFrame) -> DataFrame:
    """Encode all scored rows, anomalous or not, truncating ``start_time`` to whole seconds."""
    return encode(scored, ANOMALY_SCHEMA, whole_seconds=True)


def field_count(schema: Schema) -> Column:
    """Count the non-null fields that ``encode`` writes for a row."""
    return F.expr(" + ".join(f"CAST({name} IS NOT NULL AS int)" for name in schema))


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``start_time_ts``, the millisecond-precision timestamp that dashboards plot."""
    return df.withColumn("start_time_ts", from_epoch_ms("start_time"))


def with_location(df: DataFrame) -> DataFrame:
    """Add the geo point ``location`` and its ``"lat,lon"`` text. Both are null without valid coordinates."""
    location_text = F.concat(geo_point()["lat"], F.lit(","), geo_point()["lon"])
    return df.withColumns({"location": geo_point(), "location_text": location_text})
