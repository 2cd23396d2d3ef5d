"""Queries that run the corpus operators with production settings on a directory of Parquet datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.llm import bpe
from cellgauge.llm.exact_dedup import DedupStream
from cellgauge.llm.language_model import score_documents
from cellgauge.llm.line_dedup import remove_boilerplate
from cellgauge.llm.main_text import extract_main_text
from cellgauge.llm.near_duplicates import group_near_duplicates
from cellgauge.llm.packing import chunk_documents, pack_chunks
from cellgauge.llm.pii import find_personal_data
from cellgauge.llm.quality import fit_log_ratios, evaluate_quality
from cellgauge.llm.repeated_passages import remove_repeated_passages
from cellgauge.llm.token_ids import get_tokenizer_path
from cellgauge.sources.datasets import dataset_path
from cellgauge.sources.workspace import create_scratch_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# PII kinds that are reported regardless of the surrounding context.
_BASE_KINDS = ("email", "ip", "card", "phone")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``pages`` dataset."""
    return spark.read.parquet(dataset_path(data_dir, name))


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ids of documents labelled as high quality and not labelled as toxic."""
    return (
        read_corpus(spark, data_dir, "labels")
        .where("quality = 1 AND toxic IS DISTINCT FROM 1")
        .select("doc_id")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dataset as a stream, returning each document's duplicate group and its retained document."""
    stream = DedupStream(
        spark, dataset_path(data_dir, "documents"), create_scratch_folder(spark)
    )
    return stream.catch_up().withColumnRenamed("digest", "text_sha256")


def boilerplate_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, returning each document's text and removed line count."""
    cleaned = remove_boilerplate(read_corpus(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", F.size("removed_lines").cast("long").alias("n_removed_lines")
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and decoded text."""
    decoded = bpe.round_trip(
        read_corpus(spark, data_dir), get_tokenizer_path(BYTE_TOKENIZER)
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return decoded.select("doc_id", "n_tokens", *digests)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte passages, and compute a digest of the remaining bytes."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to the trusted documents, and filter flags."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    scored_docs = evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *count_columns, "base_failed", "kept", "log_ratio"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a trigram model of all other documents."""
    return score_documents(read_corpus(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences, returning each chunk's position and token id checksum."""
    chunks = chunk_documents(
        read_corpus(spark, data_dir), get_tokenizer_path(WORD_TOKENIZER)
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )
