"""Evaluate detectors without labels, using detector agreement and synthetic anomalies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.detectors import lof
from cellgauge.detectors.forest import fit_isolation_forest, flag_with_forests
from cellgauge.detectors.linear import detect_linear_anomalies
from cellgauge.detectors.reconstruction import point_error_anomalies, reconstruct
from cellgauge.operators.groups import GroupedRows
from cellgauge.operators.series import TEST, TRAIN, in_split, z_score
from cellgauge.sources.workspace import checkpoint_rows

POINT_DETECTORS = ("forest", "lof", "point")
DETECTORS = (*POINT_DETECTORS, "sequence")

# Multiplier applied to the test values in each scenario.
SCENARIOS = {"none": 1.0, "surge": 4.0, "outage": 0.0}


def select_anomalous_points(scored: GroupedRows) -> DataFrame:
    """Return the series keys, position, time and value of each point flagged as anomalous."""
    return scored.where(F.col("anomaly")).select("pos", "start_time", "kpi_value").rows


def run_point_detectors(standardized: GroupedRows, point_model: Any) -> GroupedRows:
    """Return the held-out points with the anomaly flags ``forest``, ``lof`` and ``point``.

    The detectors reuse the same training points, so materialize ``standardized`` with ``pinned()`` first.
    """
    keys = standardized.keys
    forests_df = checkpoint_rows(
        fit_isolation_forest(standardized.where(in_split(TRAIN))).select(
            *keys, "cutoff", "edges"
        )
    )
    scored = lof.fit_and_score(standardized).with_columns(lof=F.col("anomaly"))
    scored = scored.drop("cutoff", "anomaly").pinned()
    scored = scored.using(
        flag_with_forests(scored.rows, forests_df, keys)
    ).with_columns(forest=F.col("anomaly"))
    scored = point_error_anomalies(reconstruct(scored, point_model)).with_columns(
        point=F.col("anomaly")
    )
    return scored.using(
        scored.rows.select(*standardized.rows.columns, *POINT_DETECTORS)
    )


def flag_validation_points(standardized: GroupedRows, point_model: Any) -> DataFrame:
    """Return the validation points flagged by each of the four detectors, named in the ``detector`` column.

    An anomalous window is attributed to its first point. Materialize ``standardized`` with ``pinned()`` first.
    """
    keys = list(standardized.keys)
    point_cols = ["pos", "start_time", "kpi_value"]
    points = standardized.where(~in_split(TEST)).select(*point_cols, "split_name", "z")
    windows = detect_linear_anomalies(standardized).where(F.col("anomaly"))
    windows = windows.select("pos", F.col("anomaly").alias("sequence"))
    predictions_df = run_point_detectors(points, point_model).rows.join(
        windows.rows, [*keys, "pos"], "left"
    )
    unpivoted_df = predictions_df.unpivot(
        [*keys, *point_cols], DETECTORS, "detector", "anomaly"
    )
    return unpivoted_df.where("anomaly").drop("anomaly")


def count_detector_flags(
    flagged_df: DataFrame, keys: Sequence[str], detectors: Sequence[str] = DETECTORS
) -> DataFrame:
    """Count the points flagged by each, any and multiple detectors, for every series with an anomaly."""
    points_df = flagged_df.groupBy(*keys, "pos").agg(
        F.collect_set("detector").alias("by")
    )
    return points_df.groupBy(*keys).agg(
        *(
            F.count_if(F.array_contains("by", name)).alias(f"{name}_anomalies")
            for name in detectors
        ),
        F.count("*").alias("flagged_by_any"),
        F.count_if(F.size("by") > 1).alias("flagged_by_several"),
    )


def evaluate_synthetic_recall(
    standardized: GroupedRows,
    point_model: Any,
    scenarios: Mapping[str, float] = SCENARIOS,
) -> DataFrame:
    """Scale all test values by each scenario's multiplier and count how many each point detector flags.

    The detectors reuse the unscaled training points, so materialize ``standardized`` with ``pinned()`` first.
    """
    non_constant = standardized.where(F.col("train_varies") & in_split(TRAIN, TEST))
    factors = F.map_from_arrays(F.lit(list(scenarios)), F.lit(list(scenarios.values())))
    scenario_cols = F.explode_outer(F.when(in_split(TEST), factors)).alias(
        "scenario", "factor"
    )
    synthetic = non_constant.transform(
        lambda df: df.select("*", scenario_cols), growth=len(scenarios)
    )
    synthetic = synthetic.with_columns(
        kpi_value=F.col("kpi_value") * F.coalesce("factor", F.lit(1.0))
    )
    synthetic = synthetic.select(
        "scenario", "split_name", "pos", "kpi_value", z_score().alias("z")
    )
    scored = run_point_detectors(synthetic, point_model).subdivide(
        scenario=F.col("scenario")
    )
    detection_counts = {f"{name}_found": F.count_if(name) for name in POINT_DETECTORS}
    return scored.aggregate(n_test=F.count("*"), **detection_counts)
