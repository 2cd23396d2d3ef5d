import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from cellgauge.detectors.linear import detect_linear_anomalies
from cellgauge.operators.series import prepare_series, standardize, to_series
from cellgauge.plans import detection
from cellgauge.plans.detection_sql import POINT_ERRORS, WINDOW_ERRORS
from tests.network import history, to_pandas
from tests.support import assert_matches_sql, collect_tuples


def generate_daily_series(n, seed=0):
    return (
        100
        + 40 * np.sin(np.arange(n) * 2 * np.pi / 96)
        + np.random.default_rng(seed).normal(0, 3, n)
    )


def test_linear_autoencoder_matches_svd(spark, sizing):
    values = generate_daily_series(1000)
    values[820:830] = 0
    points = standardize(
        prepare_series(
            history(spark, A=values, constant=[1] * 1000, short=values[:140])
        )
    )

    actual = to_pandas(detect_linear_anomalies(points).rows, "pos")

    z = (values - values[:700].mean()) / values[:700].std(ddof=1)
    train = sliding_window_view(z[:700], 96)
    validation = sliding_window_view(z[700:850], 96)
    train_mean = train.mean(axis=0)
    residual_basis = np.linalg.svd(train - train_mean)[2][8:]
    errors = [
        np.abs((windows - train_mean) @ residual_basis.T @ residual_basis).mean(axis=1)
        for windows in (train, validation)
    ]
    assert list(actual.pos) == list(range(701, 756))
    np.testing.assert_allclose(actual.mae, errors[1], rtol=1e-8)
    np.testing.assert_allclose(actual.threshold, errors[0].max(), rtol=1e-8)
    assert actual.anomaly[actual.pos + 95 > 823].all()


@pytest.fixture(params=[{}, {"shard_windows": 1100}], ids=["one shard", "two shards"])
def sharding(request):
    return request.param


@pytest.mark.parametrize(
    ("query", "sql", "columns"),
    [
        (detection.lstm_autoencoder_anomalies, POINT_ERRORS, ("kpi_value", "z")),
        (detection.conv_autoencoder_anomalies, WINDOW_ERRORS, ("end_time",)),
        (detection.linear_autoencoder_anomalies, WINDOW_ERRORS, ("end_time",)),
    ],
    ids=["recurrent", "convolutional", "linear"],
)
def test_trained_autoencoders_score_every_validation_point_or_window(
    spark, data_dir, query, sql, columns
):
    columns = ("ne_id", "kpi_name", "pos", "start_time", *columns)

    scored = query(spark, data_dir).dropna().select(*columns)

    assert_matches_sql(scored, f"SELECT {', '.join(columns)} FROM ({sql})", data_dir)
