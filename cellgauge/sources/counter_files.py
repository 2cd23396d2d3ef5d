"""Read and write the counter CSV files that exporters deliver to a landing directory."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from pathlib import Path
from urllib.parse import unquote, unquote_plus

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.schemas import COUNTER_SCHEMA, to_ddl
from cellgauge.session import get_shuffle_partitions
from cellgauge.sources import files

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "malformed",
}


def read_counter_files(
    spark: SparkSession,
    landing_dir: str,
    stream: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """Parse each non-empty, non-header line into ``file_name``, the counter fields, and ``rejected_line``.

    Lines end in LF or CRLF. ``rejected_line`` is null for valid lines and holds the raw text of
    lines that do not have exactly seven fields or have an invalid value in an integer field.
    ``max_files`` limits the files per micro-batch when streaming. Large files are split across
    tasks. Lines are read as text because Spark's CSV source silently drops or splits some of them.
    """
    reader = files.build_file_stream_reader(spark, max_files) if stream else spark.read
    raw_df = reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
    if stream:
        # Spark packs only a few dozen files per partition, however small; coalesce to avoid many tiny downstream tasks.
        raw_df = raw_df.coalesce(
            max(
                get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
            )
        )
    lines_df = raw_df.where(F.col("line") != "").mapInArrow(
        _drop_header_lines, "file_name string, line string"
    )

    string_schema = to_ddl(dict.fromkeys([*COUNTER_SCHEMA, "malformed"], "string"))
    # The generator blocks predicate pushdown, so each line is parsed only once.
    parsed_fields = F.inline_outer(
        F.array(F.from_csv("line", string_schema, _CSV_OPTIONS))
    )
    invalid_type_conditions = (
        f"{name} IS NOT NULL AND (try_cast({name} AS {dtype}) IS NULL OR {name} RLIKE '[^0-9+-]')"
        for name, dtype in COUNTER_SCHEMA.items()
        if dtype != "string"
    )
    is_rejected = F.expr(
        " OR ".join(["malformed IS NOT NULL", *invalid_type_conditions])
    )
    parsed_df = lines_df.select("file_name", "line", parsed_fields)
    return parsed_df.select(
        "file_name",
        *(F.col(name).try_cast(dtype) for name, dtype in COUNTER_SCHEMA.items()),
        F.when(is_rejected, F.col("line")).alias("rejected_line"),
    )


def land_counter_files(archive_df: DataFrame, landing_dir: str) -> None:
    """Unpack archived ``(file_name, content)`` rows and publish the files atomically to a landing directory.

    On a mounted file system, each task writes to its own directory. Otherwise Spark writes one
    partition directory per file name, since it cannot name output files; this is much slower.
    """
    spark = archive_df.sparkSession
    files_df = archive_df.select(
        F.concat(F.url_encode("file_name"), F.lit(".d")).alias("file"), "content"
    )

    def write_files(target_dir: str) -> None:
        if mounted_path := files.get_mounted_path(spark, target_dir):
            _unpack_in_tasks(files_df, Path(mounted_path))
        else:
            files_df.write.partitionBy("file").text(target_dir)

    files.publish_run(spark, landing_dir, write_files)


def _unpack_in_tasks(files_df: DataFrame, target_dir: Path) -> None:
    """Write files to a hidden staging directory per task attempt, then commit only the attempts Spark accepts."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = f"unpacked-{uuid.uuid4().hex}"
        (target_dir / f"_{attempt_id}").mkdir()
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"], batch["content"], strict=True)
        )
        for index, (name, content) in enumerate(rows):
            (
                target_dir / f"_{attempt_id}" / f"{index}-{name.as_py() or '.d'}"
            ).write_bytes(content.as_py() or b"")
        yield pa.record_batch({"attempt": [attempt_id]})

    target_dir.mkdir(parents=True)
    # Escape "*" so readers do not interpret it as a glob wildcard.
    escaped_df = files_df.select(
        F.replace("file", F.lit("*"), F.lit("%2A")).alias("file"),
        F.col("content").cast("binary"),
    )
    for (attempt_id,) in escaped_df.mapInArrow(
        write_partition, "attempt string"
    ).collect():
        (target_dir / f"_{attempt_id}").rename(target_dir / attempt_id)


def _drop_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the first line of each file's first block and add the source file name.

    Column expressions cannot identify this header line in a streaming query.
    """
    seen_paths: set[str] = set()
    for batch in batches:
        encoded_paths = batch["path"].dictionary_encode()
        paths, path_indices = (
            encoded_paths.dictionary.to_pylist(),
            encoded_paths.indices.to_numpy(),
        )
        first_block_indices = np.flatnonzero(batch["block_start"].to_numpy() == 0)
        is_data_line = np.ones(len(batch), bool)
        for row_index in first_block_indices[
            np.unique(path_indices[first_block_indices], return_index=True)[1]
        ]:
            is_data_line[row_index] = paths[path_indices[row_index]] in seen_paths
            seen_paths.add(paths[path_indices[row_index]])
        file_names = pa.array(
            [_parse_file_name(path) for path in paths], pa.string()
        ).take(path_indices)
        yield pa.record_batch({"file_name": file_names, "line": batch["line"]}).filter(
            is_data_line
        )


def _parse_file_name(uri: str) -> str:
    """Return the file name from a URI, decoding the original name for files written by ``land_counter_files``."""
    *_, parent_dir, name = map(unquote, uri.split("/"))
    if re.fullmatch(r"unpacked-[0-9a-f]{32}", parent_dir):
        return unquote_plus(name.partition("-")[2].removesuffix(".d"))
    partition_match = name.startswith("part-") and re.fullmatch(
        r"file=(.*)\.d", parent_dir
    )
    return unquote_plus(unquote(partition_match[1])) if partition_match else name
