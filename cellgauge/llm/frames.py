"""DataFrame plumbing that the corpus operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellgauge.llm.arrays import lengths_to_offsets
from cellgauge.sources.workspace import create_scratch_folder

SLICE_BYTES = 1 << 19

# Findings travel under these two columns. Rows that agree on both have the same findings.
ROW_KEY = ["id_hash", "text_hash"]

# Rows may be megabytes long, so the writer has to check its buffers' size from the first row on.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}


def row_key() -> list[Column]:
    """The ``ROW_KEY`` columns of a document. Neither is ever null."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def text_or_empty() -> Column:
    """The text, with null as empty."""
    return F.coalesce("text", F.lit(""))


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, even where ``use`` reads it inside a loop over an array."""
    return F.transform(F.array(value), use)[0]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Change settings for the work inside the block."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows as a table in the shared folder and read them from there.

    The table outlives any executor. The shuffles that led to it are released
    at once, so a job needs disk for its largest step and not for their sum.
    Store an aggregate before joining it back to its rows: only then can adaptive execution split a hot key.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def join_annotations(
    docs: DataFrame, findings: DataFrame, key: list[Column]
) -> DataFrame:
    """Add the columns of ``findings``, which has one row per key at most. Adaptive execution splits hot keys."""
    on = docs.select(*key).columns
    found = [name for name in findings.columns if name not in on]
    keyed = docs.drop(*found).select(F.struct("*").alias("_document"), *key)
    # Findings grow with the corpus, and their compressed size would invite an oversized broadcast.
    return keyed.join(findings.hint("merge"), on, "left").select("_document.*", *found)


def slice_by_bytes(column: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a string or binary column into runs of at most ``n_bytes``; a longer value gets a run to itself."""
    bounds = lengths_to_offsets(pc.binary_length(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + n_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def annotate(
    rows: DataFrame,
    schema: str,
    compute: Callable[..., Mapping],
    *inputs: str,
    n_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives row by row from Arrow arrays of the inputs.

    ``compute`` sees ``slices`` of the first input, which bounds the memory that it needs.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = pa.schema(to_arrow_type(fields))

    def in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slice_by_bytes(batch.field(0), n_bytes):
                yield pa.record_batch(
                    compute(*batch[part].flatten()), arrow_schema
                ).to_struct_array()

    in_slices.__name__ = compute.__name__
    result = F.arrow_udf(in_slices, fields)(F.struct(*inputs))
    return rows.withColumns({name: result[name] for name in fields.names})


def broadcast_with_class(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its class, since executors need not have this package."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    """Unpickles as the value that it wraps."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
