"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. It receives the previous stage's output, read
back from Parquet, and all but the last preserve their input columns. Null, empty and duplicate rows
are handled as documented by each operator; documents without text are dropped in the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm.frames import materialize
from cellgauge.llm.line_dedup import remove_boilerplate
from cellgauge.llm.near_duplicates import drop_near_duplicates
from cellgauge.llm.packing import chunk_documents, pack_chunks
from cellgauge.llm.pii import mask_personal_data
from cellgauge.llm.quality import fit_log_ratios, evaluate_quality
from cellgauge.llm.queries import WORD_TOKENIZER, read_corpus, read_trusted_ids
from cellgauge.llm.token_ids import get_tokenizer_path


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or dissimilar to the trusted documents."""
    log_ratios = fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    return (
        evaluate_quality(_wrap_documents(docs, "text"), log_ratios)
        .where("kept")
        .select("document.*")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that appear in many sources.

    A document with only such lines is a widely copied text: its first copy is kept intact and the rest are dropped.
    """
    cleaned = remove_boilerplate(
        _wrap_documents(docs, "doc_id", "source", "text"), spare_one_copy=True
    )
    cleaned = cleaned.where((F.size("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    updated_document = F.col("document").withField("text", F.col("text"))
    return _recompute_n_chars(
        cleaned.select(updated_document.alias("document")).select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Mask PII (addresses and account, card and phone numbers) with placeholders. No rows are dropped."""
    return _recompute_n_chars(mask_personal_data(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Chunk the documents and return each chunk's token ids, checksum and position in a packed sequence."""
    packed = pack_chunks(chunk_documents(docs, get_tokenizer_path(WORD_TOKENIZER)))
    return packed.withColumn("ids_crc32", F.crc32("token_ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result in the shared directory."""
    docs = read_corpus(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def _wrap_documents(docs: DataFrame, *input_columns: str) -> DataFrame:
    """Select an operator's inputs plus the full row as a struct, so its output cannot overwrite the original columns."""
    return docs.select(*input_columns, F.struct("*").alias("document"))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
