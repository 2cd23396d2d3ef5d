"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from cellgauge.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured by ``spark.checkpoint.dir``.

    It may be unset only in local mode, which falls back to a temporary folder that is deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="cellgauge-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty temporary folder in the shared folder. It is deleted when the application exits."""
    return files.make_temp_folder(spark, get_shared_folder(spark), "cellgauge")


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage with a reliable checkpoint."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. For many narrow rows, this uses far less space than ``checkpoint_rows``."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
