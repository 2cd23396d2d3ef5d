"""SparkSession defaults, plus the task size and broadcast threshold settings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.cellgauge.taskRows"
BROADCAST_BYTES_KEY = "spark.cellgauge.broadcastBytes"

_KEYS_PER_TASK = 10

# None of these settings affect results. Those in _STARTUP_CONF can only be set before Spark starts.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB because the aggregation state for a large network does not fit in executor heap memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "cellgauge",
    master: str | None = None,
    conf: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, use the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def task_rows(spark: SparkSession) -> int:
    """Return the number of rows per key a task processes at once; the default covers a year of 15-minute intervals."""
    return int(spark.conf.get(TASK_ROWS_KEY, "40000"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured table size, in bytes, eligible for broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(64 << 20)))


def compute_task_count(spark: SparkSession, n_rows: int) -> int:
    """Compute the number of shuffle tasks needed to keep rows per task bounded at any input size."""
    return max(
        get_shuffle_partitions(spark), -(-n_rows // (_KEYS_PER_TASK * task_rows(spark)))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
