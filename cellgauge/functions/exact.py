"""Exact arithmetic for cases where doubles and plain decimal division lose precision.

Spark keeps only six decimal places when dividing two high-precision decimals. These helpers
subtract the remainder first, so that every division is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellgauge.schemas import KPI_VALUE_TYPE, SUM_TYPE


def percentage(numerator: Column, denominator: Column, scale: int) -> Column:
    """Compute ``100 * numerator / denominator`` for integers to ``scale`` places, rounding half away from zero."""
    scale_factor = 10**scale
    numerator = numerator.cast(SUM_TYPE)
    denominator = denominator.cast(SUM_TYPE)
    dividend = F.abs(numerator) * (200 * scale_factor) + F.abs(denominator)
    divisor = F.abs(denominator) * 2
    magnitude = ((dividend - dividend % divisor) / (divisor * scale_factor)).cast(
        f"decimal(38,{scale})"
    )
    return F.when((numerator < 0) == (denominator < 0), magnitude).otherwise(-magnitude)


def kpi_value(unit: Column, numerator: Column, denominator: Column) -> Column:
    """Compute the KPI value: the numerator for ``simple``, a percentage for ``rate``, and 0 otherwise."""
    return (
        F.when(unit == "simple", numerator.cast(KPI_VALUE_TYPE))
        .when(
            (unit == "rate") & (denominator != 0), percentage(numerator, denominator, 3)
        )
        .otherwise(F.lit(0).cast(KPI_VALUE_TYPE))
    )


def add_known(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def mean(total: Column, count: Column) -> Column:
    """Compute the mean from an exact sum as a double; ``avg`` would limit a decimal to seven places."""
    return F.try_divide(total.cast("double"), count)


def mean_desc_sort_keys(total: Column, count: Column) -> list[Column]:
    """Return keys that, sorted ascending, put KPI means in exact descending order."""
    negated_thousandths = (total * -1000).cast(SUM_TYPE)
    remainder = F.pmod(negated_thousandths, count)
    return [
        (negated_thousandths - remainder) / count,
        remainder.cast("decimal(38,24)") / count,
    ]
