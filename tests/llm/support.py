"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_data_dir

Document = tuple[int | None, str | None]

# Extra columns whose names collide with those the operators use or return.
CONFLICTING_COLUMNS = (
    "_document document row size count digest anchor start length offset kept node text_hash id_hash n_bytes "
    "n_words n_tokens token_ids component_id removed_lines removed_spans pii_spans trusted site block a.b"
).split()


def make_random_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, duplicate rows and ids, extreme ids, rare characters and a text over 1 MB."""
    rng = random.Random(0)
    duplicate_text = make_random_text(rng, 120)
    shared_text = make_random_text(rng, 120)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\v\f\r "),
        (None, None),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, make_random_text(rng, 40)),
        (9005, make_random_text(rng, 40)),
        (None, shared_text),
        (2**63 - 1, shared_text),
        (None, make_random_text(rng, 30)),
        (-(2**63), "É é \x00 \U0001f600 İ. ß\u0085x \x1c y\r\n"),
        (9006, make_random_text(rng, 200_000, vocabulary=50_000)),
    ]


def make_corpus(
    spark: SparkSession, documents: Sequence[tuple], *extra_columns: str
) -> DataFrame:
    """Build a three-partition DataFrame of ``(doc_id, text, ...)`` rows plus all ``CONFLICTING_COLUMNS``."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            **dict.fromkeys(extra_columns, pa.string()),
        }
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in documents], schema
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
    )


def words_of(text: str | None, lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def load_dataset(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_data_dir(scale)}/{name}.parquet")


def load_documents(scale: str = "sf0.001") -> list[Document]:
    return [
        (row["doc_id"], row["text"])
        for row in load_dataset("documents", scale).to_pylist()
    ]


def run_sql(sql: str, scale: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register("documents", load_dataset("documents", scale))
        return connection.sql(sql).to_arrow_table()
