"""Per-series linear autoencoder (PCA) using the leading principal components of one-day windows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellgauge.detectors.reconstruction import (
    ERRORS,
    sequence_error_anomalies,
    strip_errors,
    strip_windows,
    training_strips,
)
from cellgauge.detectors.tasks import (
    Columns,
    apply_models,
    reduce_groups,
    sum_vectors,
    to_vectors,
)
from cellgauge.operators.groups import GroupedRows
from cellgauge.operators.sequences import DAY_STEPS
from cellgauge.operators.series import TRAIN, in_split
from cellgauge.sources.workspace import checkpoint_rows

_MODEL_SCHEMA = {"centre": "array<double>", "components": "array<double>"}


def fit_sequence_reconstructor(
    segments: GroupedRows, n_components: int = 8, window_size: int = DAY_STEPS
) -> DataFrame:
    """Fit a PCA model per series: the mean window ``centre`` and ``n_components`` orthonormal ``components``.

    Fitting needs only the windows' second moments. These are additive, so a large series is
    aggregated per shard and only a ``window_size`` by ``window_size`` matrix is ever decomposed.
    """
    keys = segments.keys

    def compute_moments(group: pa.Table) -> np.ndarray:
        """Compute the count, sums and cross products in one Gram matrix by appending a column of ones."""
        augmented = (
            np.column_stack([w, np.ones(len(w))])
            for w in strip_windows(group, window_size)
        )
        return sum(windows.T @ windows for windows in augmented).ravel()

    def fit_pca(moment_sums: np.ndarray) -> dict:
        means = moment_sums.reshape(window_size + 1, window_size + 1) / moment_sums[-1]
        centre = means[-1, :-1]
        _, eigenvectors = np.linalg.eigh(means[:-1, :-1] - np.outer(centre, centre))
        return {
            "centre": centre,
            "components": eigenvectors[:, -n_components:].T.ravel(),
        }

    fits_in_task = F.col("n_rows") <= segments.task_rows
    small_df = segments.where(fits_in_task).select("values").rows
    small_models_df = reduce_groups(
        small_df, keys, lambda group: fit_pca(compute_moments(group)), _MODEL_SCHEMA
    )
    if segments.fit_in_memory:
        return small_models_df
    large_df = segments.where(~fits_in_task).select("shard", "values").rows
    shard_sums_df = reduce_groups(
        large_df,
        [*keys, "shard"],
        lambda g: {"sums": compute_moments(g)},
        {"sums": "array<double>"},
    )
    sums_df = sum_vectors(shard_sums_df, keys, "sums")
    large_models_df = reduce_groups(
        sums_df, keys, lambda group: fit_pca(*to_vectors(group, "sums")), _MODEL_SCHEMA
    )
    return checkpoint_rows(small_models_df.unionByName(large_models_df))


def add_reconstruction_errors(
    segments: GroupedRows, models_df: DataFrame
) -> GroupedRows:
    """Add the reconstruction ``errors`` from projecting each window onto its series' principal components."""

    def compute_errors(group: pa.Table, model: pa.Table) -> Columns:
        (centre,), (components,) = to_vectors(model, "centre"), to_vectors(
            model, "components"
        )
        basis = components.reshape(-1, len(centre))
        return strip_errors(
            group, lambda w: centre + (w - centre) @ basis.T @ basis, len(centre)
        )

    return apply_models(segments, models_df, compute_errors, ERRORS)


def detect_linear_anomalies(
    standardized: GroupedRows, n_components: int = 8, window_size: int = DAY_STEPS
) -> GroupedRows:
    """Fit on the training windows and flag validation windows whose error exceeds the maximum training error."""
    segments = training_strips(standardized, window_size).pinned()
    models_df = fit_sequence_reconstructor(
        segments.where(in_split(TRAIN)), n_components, window_size
    )
    return sequence_error_anomalies(add_reconstruction_errors(segments, models_df))
