"""File and directory utilities for the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

_RUN_FOLDER_PATTERN = re.compile(r"run=\d+")
_MAX_FILE_AGE = "1000000d"


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a stream reader limited to ``max_files`` per batch. Unlike Spark's default, it never skips old files."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path, or ``None`` if the path is only accessible through Hadoop."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files in a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as a single string; a Py4J call per path is slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising ``FileExistsError`` if the target exists or the rename fails."""
    fs, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"cannot rename {source} to {target}")


def publish_folder(
    spark: SparkSession, parent: str, name: str, write_fn: Callable[[str], None]
) -> None:
    """Publish a folder atomically by calling ``write_fn`` on a hidden staging path and then renaming it."""
    staging_path = f"{parent}/_writing-{uuid.uuid4().hex}"
    write_fn(staging_path)
    rename(spark, staging_path, f"{parent}/{name}")


def list_runs(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths of the folders committed by ``publish_run``, oldest first."""
    return [
        f"{parent}/{name}"
        for name in list_names(spark, parent)
        if _RUN_FOLDER_PATTERN.fullmatch(name)
    ]


def publish_run(
    spark: SparkSession, parent: str, write_fn: Callable[[str], None]
) -> None:
    """Publish the next numbered run folder, leaving earlier runs unchanged."""
    run_numbers = (
        int(run_path.rpartition("=")[2]) for run_path in list_runs(spark, parent)
    )
    publish_folder(
        spark, parent, f"run={max(run_numbers, default=0) + 1:010d}", write_fn
    )


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
