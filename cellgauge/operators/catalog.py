"""The KPI catalog: one formula per row, naming a numerator and a denominator counter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERATOR, DENOMINATOR = "Num", "Den"


def filter_enabled_kpis(catalog: DataFrame) -> DataFrame:
    """Return the enabled formulas. A null flag is treated as disabled."""
    return catalog.where(F.col("enabled"))


def explode_kpi_operands(catalog: DataFrame) -> DataFrame:
    """Unpivot each formula into two rows with ``operand`` and ``counter_code``, keeping null codes."""
    operand_labels = {"counter_num": NUMERATOR, "counter_den": DENOMINATOR}
    id_cols = [name for name in catalog.columns if name not in operand_labels]
    renamed = catalog.withColumnsRenamed(operand_labels)
    return renamed.unpivot(
        id_cols, list(operand_labels.values()), "operand", "counter_code"
    )


def set_formulas_enabled(
    catalog: DataFrame, condition: Column, enabled: bool
) -> DataFrame:
    """Set the ``enabled`` flag on the formulas that match ``condition``."""
    return catalog.withColumn(
        "enabled", F.when(condition, enabled).otherwise(F.col("enabled"))
    )
