import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from cellgauge.functions import geo, time
from cellgauge.functions.exact import mean_desc_sort_keys, percentage
from tests.support import collect_tuples


def test_percentage_is_exact_for_any_magnitude_and_sign(spark):
    rng = random.Random(1)
    pairs = [
        (1, 1600),
        (-1, 1600),
        (1, -1600),
        (1, 3),
        (0, 5),
        (2**70 + 1, 7),
        (4_999_999, 10**12),
    ]
    for _ in range(300):
        numerator, denominator = (
            rng.randint(-(10 ** rng.randint(1, 24)), 10 ** rng.randint(1, 24))
            for _ in "pw"
        )
        pairs.append((numerator, denominator or 1))
    df = spark.createDataFrame(
        [tuple(map(Decimal, p)) for p in pairs], "p decimal(38,0), w decimal(38,0)"
    )

    for numerator, denominator, actual in df.select(
        "*", percentage(F.col("p"), F.col("w"), 3)
    ).collect():
        exact = Fraction(100_000 * int(numerator), int(denominator))
        rounded = int(abs(exact) + Fraction(1, 2)) * (-1 if exact < 0 else 1)
        assert Fraction(actual) * 1000 == rounded


def test_means_sort_correctly_beyond_double_precision(spark):
    groups = [
        ("333333333.334", 10**12 + 1),
        ("333333333.333", 10**12 - 2),
        ("0.001", 3),
        ("-5.000", 3),
    ]
    groups += [("100000000000000000000.001", 1), ("100000000000000000000.002", 1)]
    df = spark.createDataFrame(
        [(Decimal(t), n) for t, n in groups], "total decimal(38,3), n bigint"
    )

    sorted_rows = df.orderBy(*mean_desc_sort_keys(F.col("total"), F.col("n"))).collect()

    means = [Fraction(total) / n for total, n in sorted_rows]
    assert means == sorted(set(means), reverse=True)


def test_date_parts_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamps = [
        "2025-03-15 23:59:59.999",
        "2025-03-17 00:00",
        "1969-12-31 23:59:59.999",
    ]
    df = spark.createDataFrame(
        [(time.epoch_ms(timestamp),) for timestamp in timestamps], "t bigint"
    )

    result_df = df.select(
        time.hour_label("t"),
        time.hour_of_day("t"),
        time.is_weekend("t"),
        F.col("t") - time.period_start("t"),
    )

    assert collect_tuples(result_df) == [
        ("1969.12.31.23", 23, False, 899_999),
        ("2025.03.15.23", 23, True, 899_999),
        ("2025.03.17.00", 0, False, 0),
    ]


def test_epoch_conversion_preserves_or_floors_milliseconds_and_returns_null_on_overflow(
    spark,
):
    df = spark.createDataFrame([(-1,), (1999,), (2**63 - 1,), (-(2**63),)], "t bigint")

    result_df = df.select(
        time.to_epoch_ms(time.from_epoch_ms("t")),
        time.to_epoch_ms(time.from_epoch_ms("t", whole_seconds=True)),
        time.to_epoch_ms(time.from_epoch_ms("t"), whole_seconds=True),
    )

    assert collect_tuples(result_df) == [(None, None, None)] * 2 + [
        (-1, -1000, -1000),
        (1999, 1000, 1000),
    ]
    assert time.epoch_ms("1970-01-01T01:00+01:00") == 0


def test_tiles_are_clamped_at_poles_and_antimeridian(spark):
    df = spark.createDataFrame(
        [(90.0, -180.0), (-90.0, 180.0), (0.0, 0.0)], "latitude float, longitude float"
    )

    assert collect_tuples(df.select(*geo.map_tile(3))) == [(0, 0), (4, 4), (7, 7)]


def test_bounds_can_cross_antimeridian(spark):
    df = spark.createDataFrame(
        [(0.0, 175.0), (0.0, -175.0), (0.0, 0.0)], "latitude float, longitude float"
    )

    in_bounds_df = df.where(
        geo.is_within_bounds(geo.Bounds(south=-1, west=170, north=1, east=-170))
    )

    assert collect_tuples(in_bounds_df, "longitude") == [(-175.0,), (175.0,)]
