"""Find near-duplicate documents with an exact Jaccard self-join on word shingles.

Signature trees verify every link (pair of similar texts). Spark partitions the texts into trees of
bounded size and joins two trees only if they may contain a link:

1. Prune texts that have too many exclusive shingles to reach the similarity threshold.
2. Sort each remaining text's shingles from rare to common. Linked texts must share a prefix shingle.
3. Assign each text to the ``family`` of its anchor, the most typical text containing one of its prefix
   shingles. Split families by text size into buckets (the ``grove`` column), and buckets into trees.
4. Join each tree with itself and its anchor. This resolves a typical group of near-duplicates
   of any size in linear time.
5. Join across trees for texts that share a prefix shingle and are not yet known to be connected.

Shingles are compared by 64-bit hashes. No step drops a link or caps the number of matches per text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellgauge.llm.arrays import lengths_to_offsets, mark_run_starts, pack_lists
from cellgauge.llm.frames import (
    ROW_KEY,
    annotate,
    join_annotations,
    row_key,
    materialize,
)
from cellgauge.llm.signature_trees import SimilarPairs, join_similar_sets
from cellgauge.llm.words import TextBuffer, hash_ngrams
from cellgauge.operators.components import connected_components, label_components

_TEXT_KEY = ["text_hash", "n_bytes"]
# Step 1 samples this many percentage points more than the share of exclusive shingles a linked text may have.
_SPARE_PROBE_PERCENT = 5


@dataclass(frozen=True)
class Similarity:
    """Similarity settings. Two texts are linked if their shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is ``words`` consecutive words, ASCII-lowercased. A shorter text is a single shingle, and a text
    without words has none. ``tree_shingles`` is the target number of shingles per tree and does not affect results.
    """

    words: int = 5
    percent: int = 80
    tree_shingles: int = 1 << 18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be 1 to 100 percent"
            )


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the row's connected component.

    Null or wordless texts are never linked, even to each other. Links depend only on the text,
    so duplicate rows are linked and rows that only share an id are not. Rows with a null id are
    linked as usual, and ``component_id`` is null only if every id in the component is null.
    """
    groups = _groups(docs, similarity).select(
        *_TEXT_KEY, F.col("size").alias("n_shingles"), "component_id"
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return join_annotations(docs, groups, _text_key()).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each ``group_near_duplicates`` group.

    Ties are broken by text hash. Rows with the same id and text are deduplicated.
    """
    representatives = _groups(docs, similarity).where("leads")
    # Each wordless row is its own group, so matching on the text key is enough for those rows.
    keys_to_keep = representatives.select(
        *_TEXT_KEY,
        F.when(F.col("size") > 0, F.xxhash64("component_id")).alias("keeper"),
    )
    keyed_docs = docs.select(
        F.struct("*").alias("document"), *row_key(), _text_key()[1]
    )
    retained_docs = keyed_docs.join(keys_to_keep, _TEXT_KEY).where(
        F.coalesce("keeper", "id_hash") == F.col("id_hash")
    )
    return (
        retained_docs.select("document", *ROW_KEY)
        .dropDuplicates(ROW_KEY)
        .select("document.*")
    )


def similar_pairs(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return every similar pair of distinct texts as ``(doc_id, other_id, overlap, jaccard)``.

    Each text is identified by the minimum id of its exact duplicates, and ``doc_id`` is the smaller id of the pair.
    Large near-duplicate groups produce very many pairs; ``group_near_duplicates`` avoids listing them.
    """

    def score_pairs(rows: pa.Table, links: SimilarPairs) -> pa.Table:
        ids = rows["first_id"]
        sizes = rows["size"].to_numpy()
        jaccard = links.overlap / (
            sizes[links.left] + sizes[links.right] - links.overlap
        )
        pair_ids = {"a": ids.take(links.left), "b": ids.take(links.right)}
        return pa.table({**pair_ids, "overlap": links.overlap, "jaccard": jaccard})

    texts = _deduplicate_texts(docs, similarity)
    routes = _route_for_all_pairs(texts, similarity)
    pairs = _join_tree_pairs(
        routes,
        texts,
        similarity,
        score_pairs,
        "a long, b long, overlap long, jaccard double",
    )
    min_id = F.least("a", "b")
    other_id = F.when(F.col("a") == min_id, F.col("b")).otherwise(F.col("a"))
    return pairs.select(
        min_id.alias("doc_id"), other_id.alias("other_id"), "overlap", "jaccard"
    )


def count_links(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Add ``n_links``, the number of other rows linked to a row, and ``first_id``, the minimum id with the same text.

    ``first_id`` identifies the row's text in ``similar_pairs``. Identical texts and duplicate rows
    count as links, and null or wordless texts have none. Links are aggregated per tree pair rather
    than emitted, but every pair of trees in a near-duplicate group still has to be joined.
    """

    def count_neighbours(rows: pa.Table, links: SimilarPairs) -> pa.Table:
        src = np.concatenate([links.left, links.right])
        dst = np.concatenate([links.right, links.left])
        n_linked = np.bincount(src, rows["n_copies"].to_numpy()[dst], len(rows))
        return pa.table({"node": rows["node"], "n_linked": n_linked.astype(np.int64)})

    texts = _deduplicate_texts(docs, similarity)
    routes = _route_for_all_pairs(texts, similarity)
    copy_counts = materialize(
        docs.groupBy(*_text_key()).agg(F.count("*").alias("n_copies"))
    )
    texts = texts.join(copy_counts.hint("merge"), _TEXT_KEY)
    link_counts = _join_tree_pairs(
        routes, texts, similarity, count_neighbours, "node long, n_linked long"
    )
    texts = texts.join(
        link_counts.groupBy("node").agg(F.sum("n_linked").alias("n_linked")),
        "node",
        "left",
    )
    n_links = F.when(
        F.col("size") > 0, F.zeroifnull("n_linked") + F.col("n_copies") - 1
    ).otherwise(0)
    return join_annotations(
        docs,
        materialize(texts.select(*_TEXT_KEY, "first_id", n_links.alias("n_links"))),
        _text_key(),
    )


def _groups(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's ``size``, ``component_id`` and whether it is the component's representative (``leads``)."""
    texts = _deduplicate_texts(docs, similarity)
    prefixes = _select_prefix_shingles(texts, similarity)

    local_edges = materialize(
        _join_tree_pairs(
            _route_to_own_tree(prefixes, similarity),
            texts,
            similarity,
            _spanning_edges,
            "a long, b long",
        )
    )
    anchored = local_edges.select(
        F.col("a").alias("node"),
        F.col("b").alias("family"),
        F.lit(True).alias("anchored"),
    )
    is_anchored = F.isnotnull("anchored") | (F.col("node") == F.col("family"))
    prefixes = materialize(
        prefixes.join(anchored, ["node", "family"], "left").withColumn(
            "settled", is_anchored
        )
    )
    cross_edges = _join_tree_pairs(
        _visits_between_trees(prefixes, similarity),
        texts,
        similarity,
        _spanning_edges,
        "a long, b long",
    )

    components = connected_components(local_edges.union(materialize(cross_edges)))
    members = texts.drop("shingles").join(components, "node", "left")
    members = members.withColumn("component", F.coalesce("component", "node"))
    sort_key = F.struct(F.isnull("first_id"), "first_id", *_TEXT_KEY)
    members = members.join(
        materialize(members.groupBy("component").agg(F.min(sort_key).alias("leader"))),
        "component",
    )
    is_representative = (sort_key == F.col("leader")).alias("leads")
    return materialize(
        members.select(
            *_TEXT_KEY,
            "size",
            F.col("leader.first_id").alias("component_id"),
            is_representative,
        )
    )


def _text_key() -> list[Column]:
    return [
        F.xxhash64("text").alias("text_hash"),
        F.zeroifnull(F.octet_length("text")).alias("n_bytes"),
    ]


def _with_shingles(rows: DataFrame, n_words: int, percent: int = 100) -> DataFrame:
    """Replace ``text`` with its distinct shingle count and the shingles in the lowest ``percent`` of the hash range."""
    max_hash = np.uint64((2**64 - 1) * min(percent, 100) // 100)

    def compute_shingles(column: pa.Array) -> dict:
        words = TextBuffer.of(column, lower=True).words()
        ngrams = hash_ngrams(words.hashes, n_words)
        sizes = []
        samples = []
        for start, n in zip(
            lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
        ):
            shingles = (
                ngrams[start : start + n - n_words + 1]
                if n >= n_words
                else hash_ngrams(words.hashes[start : start + n], n)
            )
            shingles = np.sort(shingles)
            shingles = shingles[mark_run_starts(shingles)]
            sizes.append(len(shingles))
            samples.append(shingles[: shingles.searchsorted(max_hash, "right")])
        offsets = lengths_to_offsets([len(shingles) for shingles in samples])
        return {
            "size": sizes,
            "shingles": pack_lists(np.concatenate(samples).view(np.int64), offsets),
        }

    return annotate(
        rows, "size long, shingles array<long>", compute_shingles, "text"
    ).drop("text")


def _count_exclusive_shingles(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's ``size`` and ``n_private``, a lower bound on the number of shingles exclusive to it."""
    probe_percent = 100 - similarity.percent + _SPARE_PROBE_PERCENT
    texts = _with_shingles(
        docs.select(*_text_key(), "text"), similarity.words, probe_percent
    )
    # Append a sentinel shingle unique to each text so that every text appears in the result.
    probes = F.array_append("shingles", F.xxhash64(*_TEXT_KEY))
    by_shingle = texts.select(
        *_TEXT_KEY, "size", F.explode_outer(probes).alias("shingle")
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        *(F.min(name).alias(name) for name in (*_TEXT_KEY, "size")),
        F.max("text_hash").alias("last"),
    )
    exclusive_by_text = by_shingle.where(F.col("text_hash") == F.col("last")).groupBy(
        *_TEXT_KEY
    )
    return exclusive_by_text.agg(
        F.min("size").alias("size"), (F.count("*") - 1).alias("n_private")
    )


def _deduplicate_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's minimum id, ``size`` and ``node`` id, plus its ``shingles`` if it may have a link.

    Texts with a smaller share of exclusive shingles get lower node ids, so they are chosen as anchors.
    """
    exclusive_counts = materialize(_count_exclusive_shingles(docs, similarity))
    texts = docs.groupBy(*_text_key()).agg(
        F.min("doc_id").alias("first_id"), F.first("text").alias("text")
    )
    is_candidate = 100 * F.col("n_private") <= (100 - similarity.percent) * F.col(
        "size"
    )
    rarity = F.floor(127 * F.col("n_private") / F.greatest("size", F.lit(1)))
    texts = texts.join(exclusive_counts, _TEXT_KEY).select(
        *_TEXT_KEY,
        "first_id",
        F.col("size").alias("full_size"),
        (F.shiftleft(rarity, 56) + F.monotonically_increasing_id()).alias("node"),
        F.when(is_candidate, F.col("text")).alias("text"),
    )
    return materialize(
        _with_shingles(texts, similarity.words)
        .drop("size")
        .withColumnRenamed("full_size", "size")
    )


def _select_prefix_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``(node, size, circle, reach, family)`` for shingles that could be the rarest shared by two linked texts.

    Shingles with the same posting list collapse into one group (``circle``), with one row per text. ``reach`` counts
    the text's shingles in this group and all more frequent ones, which bounds the overlap of a pair first matching here.
    """
    postings = texts.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("n_holders"),
        F.bit_xor(F.xxhash64("node")).alias("circle"),
        F.min("node").alias("anchor"),
    )
    shared_postings = postings.join(
        materialize(shingle_stats.where("n_holders > 1")), "shingle"
    )
    shingle_groups = shared_postings.groupBy("node", "size", "n_holders", "circle")
    shingle_groups = shingle_groups.agg(
        F.count("*").alias("n_shingles"), F.min("anchor").alias("anchor")
    )

    node_window = Window.partitionBy("node")
    max_overlap = F.sum("n_shingles").over(
        node_window.orderBy(F.desc("n_holders"), "circle")
    )
    prefixes = shingle_groups.withColumn("reach", max_overlap).where(
        100 * F.col("reach") >= similarity.percent * F.col("size")
    )
    return materialize(
        prefixes.select(
            "node",
            "size",
            "circle",
            "reach",
            F.min("anchor").over(node_window).alias("family"),
        )
    )


def _bucket_key(is_anchored: Column) -> Column:
    size_class = F.ceil(F.log2("size")).cast("int")
    return F.struct(
        "family", size_class.alias("scale"), is_anchored.alias("settled")
    ).alias("grove")


def _count_trees_per_bucket(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the number of trees each bucket needs. Small sets count as 512 shingles to bound the leaves per tree."""
    weight = F.least(
        F.pow(2, F.greatest("grove.scale", F.lit(9))) / similarity.tree_shingles,
        F.lit(1.0),
    )
    return (
        members.groupBy("grove")
        .count()
        .select("grove", F.ceil(F.col("count") * weight).alias("n_trees"))
    )


def _tree_key(bucket_col: str, tree_number: Column) -> Column:
    return F.struct(F.col(bucket_col).alias("grove"), tree_number.alias("number"))


def _own_tree_key() -> Column:
    return _tree_key("grove", F.pmod(F.xxhash64("node"), F.col("n_trees"))).alias("own")


def _explode_tree_numbers() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("n_trees") - 1)).alias("number")


def _route_to_own_tree(early: DataFrame, similarity: Similarity) -> DataFrame:
    """Route each text to its own tree, and replicate each anchor to every tree in its family."""
    members = early.select("node", _bucket_key(F.lit(False))).distinct()
    tree_counts = materialize(_count_trees_per_bucket(members, similarity))
    member_routes = (
        members.where("node <> grove.family")
        .join(tree_counts, "grove")
        .select("node", _own_tree_key())
    )
    anchor_routes = tree_counts.select("grove", _explode_tree_numbers()).select(
        "grove.family", _tree_key("grove", F.col("number"))
    )
    return member_routes.union(anchor_routes).withColumn("other", F.col("own"))


def _visits_between_trees(early: DataFrame, similarity: Similarity) -> DataFrame:
    """Route each text to the trees of every bucket that may contain a match it is not already connected to."""
    early = early.select(
        "node", "size", "circle", "reach", _bucket_key(F.col("settled"))
    )
    tree_counts = materialize(
        _count_trees_per_bucket(early.select("node", "grove").distinct(), similarity)
    )
    bucket_stats = early.groupBy("circle", F.col("grove").alias("target"))
    bucket_stats = bucket_stats.agg(
        F.max("reach").alias("most_reach"), F.min("size").alias("least_size")
    )

    percent = similarity.percent
    overlap_filter = (100 + percent) * F.least("reach", "most_reach") >= percent * (
        F.col("size") + F.col("least_size")
    )
    size_filter = (
        F.pow(2, F.abs(F.col("grove.scale") - F.col("target.scale")) - 1) * percent
        <= 100
    )
    already_connected = F.expr(
        "grove.settled AND target.settled AND grove.family = target.family"
    )
    candidates = early.join(bucket_stats, "circle").where(
        overlap_filter & size_filter & ~already_connected
    )
    candidates = candidates.select("node", "grove", "target").distinct()
    candidates = candidates.join(tree_counts, "grove").select(
        "node", _own_tree_key(), "target"
    )
    candidates = candidates.join(
        tree_counts.toDF("target", "n_trees"), "target"
    ).select("*", _explode_tree_numbers())
    return candidates.select(
        "node", "own", _tree_key("target", F.col("number")).alias("other")
    )


def _route_for_all_pairs(texts: DataFrame, similarity: Similarity) -> DataFrame:
    return _visits_between_trees(
        _select_prefix_shingles(texts, similarity).withColumn("settled", F.lit(False)),
        similarity,
    )


def _join_tree_pairs(
    routes: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    build_output: Callable[[pa.Table, SimilarPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Group the routed texts by tree pair, run the similarity join on each group, and pass the links to ``build_output``."""

    def join_group(rows: pa.Table) -> pa.Table:
        tokens = rows["shingles"].combine_chunks().flatten().to_numpy()
        on_right = None if rows["on_right"].null_count else rows["on_right"].to_numpy()
        return build_output(
            rows,
            join_similar_sets(
                tokens, rows["size"].to_numpy(), similarity.percent, on_right
            ),
        )

    own_tree = F.col("own")
    other_tree = F.col("other")
    pair_key = (
        F.struct(F.least(own_tree, other_tree), F.greatest(own_tree, other_tree))
        .cast("string")
        .alias("meeting")
    )
    routes = routes.select(
        "node",
        pair_key,
        F.when(own_tree != other_tree, own_tree > other_tree).alias("on_right"),
    )
    shingle_sets = (
        texts.where(F.size("shingles") > 0)
        .drop(*_TEXT_KEY)
        .withColumn("first_id", F.col("first_id").cast("long"))
    )
    return (
        routes.join(shingle_sets, "node")
        .groupBy("meeting")
        .applyInArrow(join_group, schema)
    )


def _spanning_edges(rows: pa.Table, links: SimilarPairs) -> pa.Table:
    """Reduce the links to one edge from each linked text to the minimum node in its local connected component."""
    nodes, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
    roots = nodes[
        label_components(node_idx[links.left], node_idx[links.right], len(nodes))
    ]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
