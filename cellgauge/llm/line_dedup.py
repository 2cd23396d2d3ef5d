"""Remove boilerplate lines that occur across many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.llm.frames import ROW_KEY, join_annotations, let, row_key, materialize

MIN_SITES = 10
SKETCH_BITS = 12

# Sketch estimates within this many standard errors of the threshold fall back to an exact count.
_MARGIN_STD_ERRORS = 6
_WHITESPACE = " \t\v\f\r"


def remove_boilerplate(
    docs: DataFrame,
    site_column: str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_one_copy: bool = False,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` distinct sites from ``text``.

    Adds ``removed_lines``, their zero-based line numbers. Lines are split on line feeds, trimmed of
    whitespace and compared by 64-bit hash. Repeats within a site do not affect the count, so neither
    do duplicate rows. All documents with a null site count as one site.

    Blank lines are preserved. Null text stays null, and text that is all boilerplate becomes empty.
    This also applies to articles copied across many sites. With ``spare_one_copy``, each such text
    is left intact in the rows with its lowest ``doc_id`` (nulls last).
    """
    lines = materialize(_hash_lines(docs, site_column))
    boilerplate = _find_boilerplate_hashes(lines, min_sites, sketch_bits)
    removals = lines.join(boilerplate, "line_hash", "semi").groupBy(*ROW_KEY)
    removed_lines_agg = F.sort_array(F.collect_set("line_number")).alias(
        "removed_lines"
    )
    removals = materialize(
        removals.agg(
            removed_lines_agg,
            F.min("doc_id").alias("doc_id"),
            F.min("n_lines").alias("n_lines"),
        )
    )
    if spare_one_copy:
        removals = removals.join(
            _find_first_emptied_docs(removals).hint("merge"), ROW_KEY, "anti"
        )

    def join_remaining_lines(all_lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "removed_lines"
        )
        return F.array_join(F.transform(line_numbers, lambda i: all_lines[i]), "\n")

    cleaned_text = F.when(F.isnull("removed_lines"), F.col("text")).otherwise(
        let(F.split("text", "\n"), join_remaining_lines)
    )
    removed_lines = F.coalesce("removed_lines", F.array().cast("array<int>"))
    annotated_docs = join_annotations(
        docs, removals.select(*ROW_KEY, "removed_lines"), row_key()
    )
    return annotated_docs.withColumns(
        {"text": cleaned_text, "removed_lines": removed_lines}
    )


def _hash_lines(docs: DataFrame, site_column: str) -> DataFrame:
    # Compute row keys in a separate projection, or Spark would rehash the whole text for each exploded line.
    hashes = F.transform(
        F.split("text", "\n"),
        lambda line: F.xxhash64(F.btrim(line, F.lit(_WHITESPACE))),
    )
    blank_hash = F.xxhash64(F.lit(""))
    keyed_docs = docs.select(
        *row_key(), "doc_id", F.col(site_column).alias("site"), hashes.alias("hashes")
    )
    keyed_docs = keyed_docs.withColumn(
        "n_lines", F.size(F.array_remove("hashes", blank_hash))
    )
    lines = keyed_docs.select(
        "*", F.posexplode_outer("hashes").alias("line_number", "line_hash")
    ).drop("hashes")
    return lines.where(F.col("line_hash") != blank_hash)


def _find_first_emptied_docs(removals: DataFrame) -> DataFrame:
    """Return the row key of the document with the lowest ``doc_id`` for each text that is all boilerplate."""
    emptied_docs = removals.where(F.size("removed_lines") == F.col("n_lines"))
    first_id_hash = F.min_by("id_hash", F.struct(F.isnull("doc_id"), "doc_id"))
    return emptied_docs.groupBy("text_hash").agg(first_id_hash.alias("id_hash"))


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return the hashes of lines that occur on at least ``min_sites`` distinct sites.

    Each task reduces a line's sites to one HyperLogLog sketch of bounded size, and the aggregation
    merges the sketches. Exact distinct counts are computed only for estimates near the threshold.
    """
    margin = 1 + min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(1 << sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("site"), sketch_bits))
    approx_counts = lines.groupBy("line_hash").agg(estimate.alias("n_sites"))
    approx_counts = materialize(
        approx_counts.where(F.col("n_sites") >= min_sites - margin)
    )

    is_above_margin = F.col("n_sites") > min_sites + margin
    borderline_lines = lines.select("line_hash", "site").join(
        approx_counts.where(~is_above_margin), "line_hash", "semi"
    )
    confirmed_lines = (
        borderline_lines.distinct()
        .groupBy("line_hash")
        .count()
        .where(F.col("count") >= min_sites)
    )
    return materialize(
        approx_counts.where(is_above_margin)
        .select("line_hash")
        .union(confirmed_lines.select("line_hash"))
    )
