"""A Parquet store partitioned by UTC event hour, for time range queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.time import HOUR_MS, epoch_ms, hour_label, in_range
from cellgauge.schemas import Schema, to_ddl
from cellgauge.sources import files

_HOUR_PREFIX = "event_hour="


def write_hourly(
    reports_df: DataFrame, folder: str, time_column: str = "start_time"
) -> None:
    """Write reports partitioned by ``event_hour``, superseding only the partitions present in the input.

    Reports with a null time go to a separate partition. Adaptive query execution splits
    skewed hours across tasks and coalesces small ones into few files.
    """
    hourly_df = reports_df.withColumn("event_hour", hour_label(time_column)).hint(
        "rebalance", "event_hour"
    )
    files.publish_run(
        reports_df.sparkSession,
        folder,
        hourly_df.write.partitionBy("event_hour").parquet,
    )


def read_hourly(
    spark: SparkSession,
    folder: str,
    schema: Schema,
    start: int | None = None,
    end: int | None = None,
    time_column: str = "start_time",
) -> DataFrame:
    """Read reports in ``[start, end)`` from the latest version of each overlapping hourly partition."""
    latest_partitions = {
        name: f"{run_path}/{name}"
        for run_path in files.list_runs(spark, folder)
        for name in files.list_names(spark, run_path)
        if name.startswith(_HOUR_PREFIX)
        and _overlaps(name.removeprefix(_HOUR_PREFIX), start, end)
    }
    stored_schema = {**schema, "event_hour": "string"}
    if not latest_partitions:
        return spark.createDataFrame([], to_ddl(stored_schema))
    reports_df = (
        spark.read.schema(to_ddl(stored_schema))
        .option("basePath", folder)
        .parquet(*latest_partitions.values())
    )
    return reports_df.where(in_range(F.col(time_column), start, end)).select(
        *stored_schema
    )


def _overlaps(partition_value: str, start: int | None, end: int | None) -> bool:
    if not partition_value[0].isdigit():
        return start is None and end is None
    hour_start = epoch_ms(datetime.strptime(partition_value, "%Y.%m.%d.%H").isoformat())
    return (start is None or start < hour_start + HOUR_MS) and (
        end is None or hour_start < end
    )
