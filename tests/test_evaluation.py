import numpy as np
import pandas as pd
from cellgauge.plans import detection
from cellgauge.schemas import SERIES_KEY
from tests.network import expected_prepared_points, to_pandas
from tests.support import collect_tuples

KEYS = list(SERIES_KEY)


def test_comparison_counts_match_individual_detectors(spark, data_dir):
    detectors = {
        "forest_anomalies": detection.forest_point_scores,
        "lof_anomalies": detection.lof_novelty_scores,
        "point_anomalies": detection.point_error_anomalies,
        "sequence_anomalies": detection.linear_autoencoder_anomalies,
    }
    points = (
        expected_prepared_points(data_dir)
        .query("split_name == 'validation'")
        .set_index([*KEYS, "pos"])[[]]
    )
    for name, query in detectors.items():
        points[name] = points.index.isin(
            collect_tuples(query(spark, data_dir).where("anomaly"), *KEYS, "pos")
        )
    votes = points.sum(axis=1)
    points = points.assign(
        n_validation=True, flagged_by_any=votes > 0, flagged_by_several=votes > 1
    )

    actual = to_pandas(detection.compare_detectors(spark, data_dir), *KEYS).set_index(
        KEYS
    )

    pd.testing.assert_frame_equal(actual, points.groupby(KEYS).sum(), check_like=True)
    assert actual.flagged_by_several.sum() > 0
