"""SparkSession setup with the configuration the jobs expect."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join when the build side's partitions fit this threshold, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike legacy INT96, this type has column statistics, so a refresh can skip files by landed_at.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading the ICU tables takes seconds per executor, and only headers and event types are lowercased.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording each expression's Python call site slows down the planning of every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(name: str = "footfall", **settings: str) -> SparkSession:
    """Get or create the SparkSession.

    The master, connectors, credentials and ``spark.checkpoint.dir`` come from the cluster configuration.
    """
    return (
        SparkSession.builder.appName(name)
        .config(map=SESSION_SETTINGS | settings)
        .getOrCreate()
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings. The overrides also affect other threads sharing the session."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)
