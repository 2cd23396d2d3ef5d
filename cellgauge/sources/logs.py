"""An append-only log of Parquet batches, used for quarantines, score logs and folder topics."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellgauge.schemas import Schema, to_ddl
from cellgauge.sources import files


@dataclass
class BatchLog:
    """A log with one subfolder per batch. Appends are atomic and idempotent by label."""

    spark: SparkSession
    path: str
    schema: Schema | None = None

    def append(self, df: DataFrame, label: str) -> None:
        """Append a batch, unless one with this label already exists."""
        if not files.exists(self.spark, f"{self.path}/{label}"):
            df = df.select(*self.schema) if self.schema else df
            files.publish_folder(self.spark, self.path, label, df.write.parquet)

    def read(self, label: str = "") -> DataFrame:
        """Read all committed batches, or only the batch with the given label."""
        return self._load(self.spark.read, f"{self.path}/{label}")

    def stream(self, max_files: int | None = None) -> DataFrame:
        """Stream the log from the beginning, up to ``max_files`` files per micro-batch. Requires a schema."""
        return self._load(
            files.build_file_stream_reader(self.spark, max_files), self.path
        )

    def _load(self, reader, path: str) -> DataFrame:
        files.make_folder(self.spark, self.path)
        reader = reader.schema(to_ddl(self.schema)) if self.schema else reader
        return reader.option("recursiveFileLookup", True).parquet(path)
