"""Distributed connected components using iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.operators.joins import join_lookup
from cellgauge.session import get_shuffle_partitions, task_rows
from cellgauge.sources.workspace import checkpoint_rows

# An edge is only two integers, so a task can hold many more edges than typical rows.
_EDGES_PER_TASK_ROW = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edges ``(a, b)``. All ids are 64-bit integers.

    In each iteration, tasks find the local components of their bounded edge partitions,
    every node is assigned to one of its local components, and the edges between components
    form the next, smaller graph. Leaders are chosen in pseudorandom order, so even a long
    chain shrinks by a constant fraction per iteration. Edges are range-partitioned by id,
    so the first iteration is more effective when neighbouring nodes have similar ids.
    """
    edges = checkpoint_rows(edges.select("a", "b").where("a <> b"))
    mappings = []
    while (n_edges := edges.count()) or not mappings:
        n_partitions = _choose_num_partitions(edges.sparkSession, n_edges)
        partitioned_edges = edges.repartitionByRange(n_partitions, "a", "b")
        mappings.append(
            checkpoint_rows(_select_leaders(partitioned_edges, seed=len(mappings)))
        )
        if n_partitions == 1:
            break
        for endpoint in ("a", "b"):
            edges = _remap_nodes(edges, endpoint, mappings[-1])
        sorted_endpoints = [
            F.least("a", "b").alias("a"),
            F.greatest("a", "b").alias("b"),
        ]
        edges = checkpoint_rows(
            edges.where("a <> b").select(sorted_endpoints).distinct()
        )

    labels = mappings.pop()
    while mappings:
        labels = checkpoint_rows(_remap_nodes(mappings.pop(), "component", labels))
    return labels


def _choose_num_partitions(spark: SparkSession, n_edges: int) -> int:
    """Return the shuffle partition count, lowered for a small graph or raised to fit task memory."""
    n_by_row_limit = math.ceil(n_edges / task_rows(spark))
    return max(
        1,
        min(n_by_row_limit, get_shuffle_partitions(spark)),
        math.ceil(n_by_row_limit / _EDGES_PER_TASK_ROW),
    )


def _remap_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_next")
    )
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, F.coalesce("_next", column))
        .drop("_next")
    )


def _select_leaders(partitioned_edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash across its partition-local components."""
    hashed_edges = partitioned_edges.withColumns(
        {f"{endpoint}_lot": F.xxhash64(endpoint, F.lit(seed)) for endpoint in "ab"}
    )
    candidates = hashed_edges.mapInArrow(
        _find_local_leaders, "node bigint, leader bigint, lot bigint"
    )
    return candidates.groupBy("node").agg(F.min_by("leader", "lot").alias("component"))


def _find_local_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    edges = pa.Table.from_batches(batches)
    # Index the nodes from 0 in hash order. Hashing a single integer is collision-free.
    hashes, first_indices, endpoint_indices = np.unique(
        np.concatenate([edges["a_lot"], edges["b_lot"]]),
        return_index=True,
        return_inverse=True,
    )
    nodes = np.concatenate([edges["a"], edges["b"]])[first_indices]
    leader_indices = label_components(*np.split(endpoint_indices, 2), len(nodes))
    yield pa.record_batch(
        {"node": nodes, "leader": nodes[leader_indices], "lot": hashes[leader_indices]}
    )


def label_components(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label nodes 0 to ``n_nodes - 1`` with their component's smallest node, using hooking and pointer jumping."""
    root = np.arange(n_nodes)
    while np.any(root[src] != root[dst]):
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while np.any(root != root[root]):
            root = root[root]
    return root
