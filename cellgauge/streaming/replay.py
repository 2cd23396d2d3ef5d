"""Replay archived rows to a streaming job in arrival order to reprocess a period."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.functions.time import to_epoch_ms
from cellgauge.sources import files


def compute_delivery_boundaries(rows: DataFrame, n_deliveries: int) -> list[int]:
    """Return the arrival times that split the rows into deliveries of roughly equal size."""
    quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
    return (
        rows.agg(
            F.percentile_approx(to_epoch_ms("received_at"), quantiles, 100)
        ).collect()[0][0]
        or []
    )


def delivery_number(boundaries: Sequence[int]) -> Column:
    """Return the 1-based delivery number for a row's arrival time. Null arrival times map to 1."""
    return sum(
        (
            F.when(to_epoch_ms("received_at") >= boundary, 1).otherwise(0)
            for boundary in boundaries
        ),
        F.lit(1),
    )


class StreamReplay:
    """Split rows into deliveries by ``received_at`` and feed them to a stream one at a time.

    ``boundaries`` are the epoch milliseconds at which a new delivery begins.
    Each iteration moves one delivery into the stream's source directory and yields its 1-based number.
    """

    def __init__(self, rows: DataFrame, folder: str, boundaries: Sequence[int]) -> None:
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = f"{folder}/waiting"
        self._arrived = f"{folder}/arrived"
        self._n_deliveries = len(boundaries) + 1
        # One scan per delivery needs no buffering, whereas a single partitioned write would sort each task's input.
        for number in range(1, self._n_deliveries + 1):
            delivery_df = rows.where(delivery_number(boundaries) == number)
            if not delivery_df.isEmpty():
                delivery_df.write.parquet(f"{self._waiting}/delivery={number}")
        files.make_folder(self._spark, self._arrived)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame of the delivered rows."""
        reader = files.build_file_stream_reader(self._spark).schema(self._schema)
        return reader.option("recursiveFileLookup", True).parquet(self._arrived)

    def __iter__(self) -> Iterator[int]:
        for number in range(1, self._n_deliveries + 1):
            delivery_path = f"{self._waiting}/delivery={number}"
            if files.exists(self._spark, delivery_path):
                files.rename(self._spark, delivery_path, f"{self._arrived}/{number}")
            yield number
