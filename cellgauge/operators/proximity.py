"""Find grid cells with points that are close in space and time, without an all-pairs join.

Space is divided into cubes small enough that all points in a cube are within the maximum
distance of each other. Two neighbouring cubes are connected if any point in one is within that
distance of any point in the other. A small sample per cube nearly always decides this. Only
unresolved pairs with a cube that fills its sample are subdivided and checked again. The result
is exact, and the cost of a dense area depends on its number of occupied cubes.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellgauge.operators.joins import join_lookup
from cellgauge.operators.ranking import top_n
from cellgauge.sources.workspace import checkpoint_rows

# Beyond this subdivision level, double precision can no longer distinguish distances.
_FINEST_LEVEL = 40


def cube_index(point_col: str, max_distance: float, level: int = 0) -> Column:
    """Return the ``(x, y, z)`` index of a point's cube. At level 0, the cube's diagonal is ``max_distance``."""
    side_length = max_distance / math.sqrt(3)
    return F.struct(
        *(
            F.floor(F.col(point_col)[axis] / side_length * 2**level).alias(axis)
            for axis in "xyz"
        )
    )


def find_connected_cubes(
    points: DataFrame, max_distance: float, sample_size: int = 24
) -> DataFrame:
    """Return node pairs ``(a, b)`` in different cubes that have two points within ``max_distance``.

    ``points`` must have ``point``, the integer time ``slot``, and ``node``, an id shared by
    all points in the same slot and level-0 cube. Only equal or adjacent slots are paired.
    """
    points = points.select("node", "slot", "point").distinct()
    squared_distance_sql = " + ".join(
        f"(p.{axis} - q.{axis}) * (p.{axis} - q.{axis})" for axis in "xyz"
    )
    is_linked = F.expr(
        f"exists(a_points, p -> exists(b_points, q -> {squared_distance_sql} <= {max_distance**2!r}D))"
    )
    is_dense = F.greatest(F.size("a_points"), F.size("b_points")) >= sample_size

    pairs = _find_neighbour_pairs(
        checkpoint_rows(_sample_occupied_cubes(points, max_distance, 0, sample_size))
    )
    edges = None
    for level in range(1, _FINEST_LEVEL + 1):
        evaluated = pairs.select(
            "a",
            "b",
            "a_cube",
            "b_cube",
            is_linked.alias("linked"),
            is_dense.alias("crowded"),
        )
        evaluated = checkpoint_rows(evaluated)
        new_edges = evaluated.where("linked").select("a", "b")
        edges = new_edges if edges is None else edges.unionByName(new_edges.distinct())
        unresolved = evaluated.where("crowded AND NOT linked").drop("linked", "crowded")
        if level > 1:
            # After subdivision a node pair has many cube pairs, and a single edge resolves them all.
            unresolved = checkpoint_rows(
                unresolved.join(new_edges, ["a", "b"], "left_anti")
            )
        if unresolved.isEmpty():
            break
        nodes = unresolved.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        points = checkpoint_rows(join_lookup(points, nodes, ["node"], "left_semi"))
        pairs = _subdivide_pairs(
            unresolved,
            checkpoint_rows(
                _sample_occupied_cubes(points, max_distance, level, sample_size)
            ),
            level,
        )
    return edges


def _sample_occupied_cubes(
    points: DataFrame, max_distance: float, level: int, sample_size: int
) -> DataFrame:
    """Return each occupied cube with a hash-based sample of up to ``sample_size`` points."""
    keys = ["node", "slot", "cube"]
    indexed = points.withColumn("cube", cube_index("point", max_distance, level))
    sampled = top_n(indexed, keys, [F.xxhash64("point"), F.col("point")], sample_size)
    return sampled.groupBy(*keys).agg(F.collect_list("point").alias("points"))


def _rename_for_join_side(cubes: DataFrame, side: str) -> DataFrame:
    return cubes.withColumnsRenamed(
        {"node": side, "cube": f"{side}_cube", "points": f"{side}_points"}
    )


def _find_neighbour_pairs(cubes: DataFrame) -> DataFrame:
    """Return level-0 candidate pairs. Neighbours are computed once per distinct cube, not per slot."""
    offsets = [
        list(offset)
        for offset in itertools.product(range(-2, 3), repeat=3)
        if offset > (0, 0, 0)
    ]
    distinct_cubes = cubes.select("cube").distinct()
    neighbour = F.struct(
        *(
            (F.col("cube")[axis] + F.col("step")[i]).alias(axis)
            for i, axis in enumerate("xyz")
        )
    )
    offsets_array = F.from_json(F.lit(str(offsets)), "array<array<int>>")
    candidates = distinct_cubes.withColumn("step", F.explode(offsets_array))
    candidates = candidates.select(
        F.col("cube").alias("a_cube"), neighbour.alias("b_cube")
    )
    adjacent = candidates.join(
        _rename_for_join_side(distinct_cubes, "b"), "b_cube", "left_semi"
    )
    slots = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    left_side = (
        _rename_for_join_side(cubes, "a")
        .join(adjacent, "a_cube")
        .withColumn("slot", slots)
    )
    return left_side.join(_rename_for_join_side(cubes, "b"), ["b_cube", "slot"])


def _subdivide_pairs(pairs: DataFrame, cubes: DataFrame, level: int) -> DataFrame:
    """Replace both cubes of each pair with their occupied child cubes, pruning pairs that are too far apart."""
    parent = F.struct(
        *(F.shiftright(F.col("cube")[axis], 1).alias(axis) for axis in "xyz")
    )
    children = cubes.withColumn("parent", parent).drop("slot")
    for side in "ab":
        pairs = pairs.withColumnRenamed(f"{side}_cube", "parent")
        pairs = pairs.join(
            _rename_for_join_side(children, side), [side, "parent"]
        ).drop("parent")
    squared_gap_sql = " + ".join(
        f"pow(greatest(abs(a_cube.{axis} - b_cube.{axis}) - 1, 0), 2)" for axis in "xyz"
    )
    return pairs.where(F.expr(squared_gap_sql) <= 3.0 * 4**level)
