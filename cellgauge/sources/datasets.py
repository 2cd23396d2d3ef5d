"""Read named Parquet datasets from a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge import schemas
from cellgauge.sources import files
from cellgauge.sources.tables import FolderTable

_SMALL_DATASET_MAX_FILES = 3
_SMALL_DATASET_MAX_BYTES = 16 << 20

DATASET_SCHEMAS = {
    "kpi_catalog": schemas.CATALOG_SCHEMA,
    "element_inventory": schemas.INVENTORY_SCHEMA,
    "inventory_submissions": schemas.SUBMISSION_SCHEMA,
    "counter_readings": schemas.READING_SCHEMA,
    "counter_messages": schemas.MESSAGE_SCHEMA,
    "counter_files": schemas.COUNTER_FILE_SCHEMA,
    "kpi_history": schemas.HISTORY_SCHEMA,
    "kpi_messages": schemas.MESSAGE_SCHEMA,
    "anomaly_messages": schemas.MESSAGE_SCHEMA,
    "kpi_reports": schemas.KPI_REPORT_SCHEMA,
    "anomaly_reports": schemas.ANOMALY_REPORT_SCHEMA,
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the path to a dataset, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def dataset_table(spark: SparkSession, data_dir: str, name: str) -> FolderTable:
    """Return a ``FolderTable`` backed by the dataset."""
    return FolderTable(spark, dataset_path(data_dir, name), DATASET_SCHEMAS[name])


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a dataset.

    Set ``spread`` before expensive per-row work to repartition a small dataset across all cores;
    a few small files would otherwise use only one or two. Larger datasets are not shuffled.
    """
    df = spark.read.schema(schemas.to_ddl(DATASET_SCHEMAS[name])).parquet(
        dataset_path(data_dir, name)
    )
    if spread and _is_small(df, dataset_path(data_dir, name)):
        # Row IDs are deterministic for a file scan, so a retried task assigns rows to the same partitions.
        return df.repartition(
            spark.sparkContext.defaultParallelism, F.monotonically_increasing_id()
        )
    return df


def stream_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset in place as a stream, repartitioning it across all cores if it is small."""
    # The file stream source only accepts a single file when its path is a glob pattern.
    glob_pattern = dataset_path(data_dir, "{" + name + "}")
    stream_df = (
        files.build_file_stream_reader(spark)
        .schema(schemas.to_ddl(DATASET_SCHEMAS[name]))
        .parquet(glob_pattern)
    )
    if _is_small(read_dataset(spark, data_dir, name), dataset_path(data_dir, name)):
        return stream_df.repartition(spark.sparkContext.defaultParallelism)
    return stream_df


def _is_small(df: DataFrame, path: str) -> bool:
    return (
        len(df.inputFiles()) <= _SMALL_DATASET_MAX_FILES
        and files.size(df.sparkSession, path) <= _SMALL_DATASET_MAX_BYTES
    )
