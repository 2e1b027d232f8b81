"""Spark session configuration tuned for these jobs. The jobs also run on any other session."""

import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE chooses broadcast joins from runtime sizes, and otherwise splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # String checks are CPU-intensive per byte, so even small shuffles benefit from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Constraint propagation has no benefit here, and its cost is quadratic in the column count.
    "spark.sql.constraintPropagation.enabled": "false",
    # Share generated code between query planning and tasks, and cache it across queries.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
)
_SMALL_PARTITION_BYTES = 8 << 20
_SMALL_PARTITION_ROWS = 50_000


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    settings = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    builder = SparkSession.builder.appName("tidecheck").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            elif value != settings[key]:
                spark.conf.set(key, value)


def limit_partition_size(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily limit scan and join partition sizes for an input of ``row_count`` rows.

    Spark sizes partitions by compressed bytes, and repetitive rows can expand tenfold or more
    when sorted. Existing settings for smaller or more partitions are preserved.
    """
    settings = {
        key: min(_parse_byte_size(spark.conf.get(key)), _SMALL_PARTITION_BYTES)
        for key in _PARTITION_SIZE_KEYS
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), row_count // _SMALL_PARTITION_ROWS
    )
    return using_settings(spark, {key: str(value) for key, value in settings.items()})


def _parse_byte_size(size: str) -> int:
    number, unit = re.match(r"(\d+)([kmgtp]?)", size.strip().lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit or "b")
