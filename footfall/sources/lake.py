"""The event lake: append-only Parquet partitioned by event type.

Producers can send any event type, and one that is not a valid directory name would permanently block the landing
stream. Such events go to a shared overflow partition, and their original type is stored in a separate column.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    octet_length,
    regexp_count,
    when,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.schemas import LAKE_EVENT_SCHEMA, TEXT, build_schema
from footfall.sources.files import read_parquet, stream_parquet
from footfall.sources.storage import Location

OVERFLOW_PARTITION = "__OVERFLOW__"

# Directory names are limited to 255 bytes, and Spark percent-encodes each of these characters as three bytes.
_MAX_TYPE_BYTES = 255 - len("event_type=")
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f"#%'*/:=?\[\\\]^{\x7f]"""

# Reserved names: Spark's null partition, the overflow partition, and Hadoop's suffix for in-progress copies.
_RESERVED_TYPES = ("__HIVE_DEFAULT_PARTITION__", OVERFLOW_PARTITION)
_HIDDEN_SUFFIX = "._COPYING_"

# Partition discovery puts the partition column last. A stream that starts on an empty lake must use the same order.
_FILE_SCHEMA = StructType(
    [field for field in LAKE_EVENT_SCHEMA if field.name != "event_type"]
)
_STORED_EVENT_SCHEMA = build_schema(_FILE_SCHEMA, overflow_type=TEXT, event_type=TEXT)


def read_lake(spark: SparkSession, path: str, *metadata_columns: Column) -> DataFrame:
    """Read all events in the lake, plus any ``metadata_columns`` derived from Spark's ``_metadata``.

    The event type is read from the partition path, so an empty type is returned as null.
    """
    stored_df = read_parquet(spark, path, _STORED_EVENT_SCHEMA).select(
        *LAKE_EVENT_SCHEMA.names, "overflow_type", *metadata_columns
    )
    if Location(spark, f"{path}/event_type={OVERFLOW_PARTITION}").exists():
        # Scan the overflow partition separately so that filters on event_type can still prune partitions.
        is_overflow = col("event_type").eqNullSafe(OVERFLOW_PARTITION)
        stored_df = stored_df.filter(~is_overflow).union(
            _restore_event_type(stored_df.filter(is_overflow))
        )
    return stored_df.drop("overflow_type")


def stream_lake(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream events from the lake as new files arrive."""
    return _restore_event_type(
        stream_parquet(spark, path, _STORED_EVENT_SCHEMA, **options)
    ).select(*LAKE_EVENT_SCHEMA.names)


def to_lake_schema(events: DataFrame) -> DataFrame:
    """Project events to the lake schema, setting ``landed_at`` to the current time if the column is missing."""
    if "landed_at" not in events.columns:
        events = events.withColumn("landed_at", current_timestamp())
    return events.select(*LAKE_EVENT_SCHEMA.names)


def to_storage_schema(events: DataFrame) -> DataFrame:
    """Convert events to the storage schema, routing unsafe ``event_type`` values to the overflow partition."""
    event_type = col("event_type")
    escaped_bytes = octet_length(event_type) + 2 * regexp_count(
        event_type, lit(_ESCAPED_CHARS_PATTERN)
    )
    is_too_long = (3 * octet_length(event_type) > _MAX_TYPE_BYTES) & (
        escaped_bytes > _MAX_TYPE_BYTES
    )
    is_overflow = (
        is_too_long
        | event_type.contains("\0")
        | event_type.isin(*_RESERVED_TYPES)
        | event_type.endswith(_HIDDEN_SUFFIX)
    )
    return to_lake_schema(events).withColumns(
        {
            "event_type": when(is_overflow, OVERFLOW_PARTITION).otherwise(event_type),
            "overflow_type": when(is_overflow, event_type),
        }
    )


def lake_writer(events: DataFrame, path: str) -> DataStreamWriter:
    """Return a streaming writer that appends events to the lake exactly once."""
    lake = Location(events.sparkSession, path)
    if not _has_file_sink_metadata(lake) and any(
        name.startswith("event_type=") for name in lake.names_backwards()
    ):
        raise ValueError(
            f"A batch job wrote the lake at {path}; a stream's file log would hide those files"
        )
    return (
        to_storage_schema(events)
        .writeStream.format("parquet")
        .partitionBy("event_type")
        .option("path", lake.uri)
    )


def write_lake(events: DataFrame, path: str, append: bool = False) -> None:
    """Write a batch of events to a new lake, or ``append`` to an existing one. Rows are not repartitioned by type."""
    lake = Location(events.sparkSession, path)
    if _has_file_sink_metadata(lake):
        raise ValueError(
            f"A stream writes the lake at {path}; readers would not see files that a batch job adds"
        )
    to_storage_schema(events).write.mode("append" if append else "error").partitionBy(
        "event_type"
    ).parquet(lake.uri)


def _has_file_sink_metadata(lake: Location) -> bool:
    """Check for a streaming file sink metadata log. If one exists, readers see only the files listed in it."""
    return (lake / "_spark_metadata").exists()


def _restore_event_type(stored_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("event_type", coalesce("overflow_type", "event_type"))
