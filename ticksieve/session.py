"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings don't affect results; they speed up runs and reduce leftover files.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Sketches are grouped by pair or by exchange and hour. Above this many groups, tasks fall back
    # to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A micro-batch uses a few dozen generated classes, which the default 100-entry cache soon evicts.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Spark sorts a task's rows before a partitioned write unless it can keep one file open per
# partition. With these settings, a task sorts its remaining rows only if it exceeds the writer limit.
_CONCURRENT_WRITER_SETTINGS = {
    # With planned writes disabled, the limit is read only once, so other threads can safely change it.
    "spark.sql.optimizer.plannedWrite.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Sorting trades takes about 15 times their Parquet size in memory.
_MAX_SPLIT_BYTES = 32 * 2**20


def is_local(master: str) -> bool:
    """Return whether ``master`` runs Spark in single-process local mode."""
    return master == "local" or master.startswith("local[")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("ticksieve").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent file writers so partitioned writes skip the sort."""
    return overridden(spark, _CONCURRENT_WRITER_SETTINGS)


def limit_split_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the input split size at what a task can comfortably sort.

    A lower session limit is preserved, and Parquet row groups are never split.
    """
    config_key = "spark.sql.files.maxPartitionBytes"
    current_limit = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    return overridden(
        spark,
        {config_key: _MAX_SPLIT_BYTES} if current_limit > _MAX_SPLIT_BYTES else {},
    )
