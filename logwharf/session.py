"""SparkSession setup and context managers for config overrides and caching."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Spark's default, INT96, has no column statistics, which prevents data skipping for timestamp filters.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}

# Each open file buffers a compressed row group, so at this limit a task falls back to sorting its remaining rows.
MAX_OPEN_FILES = 8


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a UTC session with the web UI disabled. Master and resources are left to ``spark-submit``."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **PARQUET_TIMESTAMP_SETTINGS,
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**defaults, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` and unpersist it on exit. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings and restore their previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def partitioned_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers and prevent AQE from coalescing a small write into one task.

    By default a task sorts its rows by output partition, buffering them uncompressed, even if there is only one.
    Small writes are dominated by file creation, and more tasks create the same files in parallel.
    """
    settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    return overridden(spark, settings)
