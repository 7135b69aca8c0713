"""Event log backed by a Kafka topic or a directory. Both return records with ``schemas.LOG_RECORD_SCHEMA``."""

import hashlib
import uuid
from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, xxhash64
from pyspark.sql.types import ArrayType

from footfall.functions.clock import to_epoch_ms, to_utc
from footfall.schemas import BYTES, LOG_RECORD_SCHEMA, TEXT, build_schema
from footfall.sources.files import read_parquet, stream_parquet
from footfall.sources.storage import Location

EARLIEST = "earliest"
LATEST = "latest"

# Producer settings that preserve per-user ordering and prevent the loss of acknowledged records.
PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}

_STORED_RECORD_SCHEMA = build_schema(
    LOG_RECORD_SCHEMA, headers=ArrayType(build_schema(key=TEXT, value=BYTES))
)


class EventLog(Protocol):
    """An ordered, partitioned log of keyed records."""

    def read(self) -> DataFrame:
        """Read all retained records, including their ``headers``."""

    def stream(self, start: str | None = None) -> DataFrame:
        """Read the records as a streaming DataFrame.

        A query without a checkpoint begins at ``start``: ``earliest``, ``latest`` or an ISO ``sent_at`` timestamp.
        """

    def publish(self, records_df: DataFrame, cursor: str = "") -> None:
        """Append rows of ``key``, ``value`` and ``headers``, preserving order within each task.

        ``cursor`` is the batch's idempotency key, which lets logs that track their batches skip duplicates.
        """


class KafkaLog:
    """Event log backed by a Kafka topic. Requires Spark's Kafka connector.

    Streams start at ``latest`` by default, and publishing is at-least-once. ``options`` are passed through to the
    connector, e.g. ``kafka.security.protocol`` or ``maxOffsetsPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topic: str,
        options: Mapping[str, str] | None = None,
    ):
        self._spark = spark
        self._topic = topic
        self._options = {
            "kafka.bootstrap.servers": bootstrap_servers,
            **(options or {}),
        }

    def source_options(self, start: str) -> dict[str, str]:
        """Return the Kafka reader options, which skip offsets lost to retention and split large partitions."""
        if start in (EARLIEST, LATEST):
            start_options = {"startingOffsets": start}
        else:
            start_options = {
                "startingTimestamp": str(to_epoch_ms(start)),
                "startingOffsetsByTimestampStrategy": LATEST,
            }
        return {
            "subscribe": self._topic,
            **start_options,
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(self._spark.sparkContext.defaultParallelism),
            **self._options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka writer options."""
        return {"topic": self._topic, **PRODUCER_OPTIONS, **self._options}

    def read(self) -> DataFrame:
        return from_kafka_rows(
            self._spark.read.format("kafka")
            .options(**self.source_options(EARLIEST))
            .load()
        )

    def stream(self, start: str | None = None) -> DataFrame:
        options = self.source_options(start or LATEST)
        return from_kafka_rows(
            self._spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, records_df: DataFrame, cursor: str = "") -> None:
        records_df.select("key", "value", "headers").write.format("kafka").options(
            **self.sink_options()
        ).save()


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the log record schema."""
    return kafka_df.select(
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("log_offset"),
        col("timestamp").alias("sent_at"),
        "key",
        "value",
        "headers",
    )


class FolderLog:
    """Event log backed by Parquet files, for archived topics or environments without a broker.

    Archived records keep their partition and offset. For published records, each file is a partition and the row
    index is the offset. Each batch is committed with one rename, so publishing is exactly-once if renames are atomic.
    """

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        self._spark = spark
        self._root = Location(spark, path)
        self._options = {"recursiveFileLookup": "true", **(options or {})}

    def read(self) -> DataFrame:
        return self._positioned(
            read_parquet(
                self._spark, self._root.uri, _STORED_RECORD_SCHEMA, **self._options
            )
        )

    def stream(self, start: str | None = None) -> DataFrame:
        if start == LATEST:
            raise ValueError(
                "A folder log has no latest offset; start it at its first record or at a time"
            )
        records_df = self._positioned(
            stream_parquet(
                self._spark, self._root.uri, _STORED_RECORD_SCHEMA, **self._options
            )
        )
        return (
            records_df
            if start in (None, EARLIEST)
            else records_df.filter(col("sent_at") >= lit(to_utc(start)))
        )

    def publish(self, records_df: DataFrame, cursor: str = "") -> None:
        attempt_id = uuid.uuid4().hex
        batch_id = hashlib.sha256(cursor.encode()).hexdigest() if cursor else attempt_id
        batch_dir = self._root / f"batch-{batch_id}"
        staging_dir = self._root / f"_writing-{attempt_id}"
        if not batch_dir.exists():
            records_df.select(
                current_timestamp().alias("sent_at"), "key", "value", "headers"
            ).write.parquet(staging_dir.uri)
            staging_dir.rename(batch_dir)

    @staticmethod
    def _positioned(records_df: DataFrame) -> DataFrame:
        return records_df.withColumns(
            {
                "partition_id": coalesce(
                    "partition_id", xxhash64("_metadata.file_name")
                ),
                "log_offset": coalesce("log_offset", "_metadata.row_index"),
            }
        )


def open_log(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> EventLog:
    """Open the event log at a ``kafka://host:port[,host:port]/topic`` URI or a directory path."""
    if not location.startswith("kafka://"):
        return FolderLog(spark, location, options)
    bootstrap_servers, _, topic = location.removeprefix("kafka://").partition("/")
    if not bootstrap_servers or not topic:
        raise ValueError(f"Expected kafka://host:port/topic, not {location!r}")
    return KafkaLog(spark, bootstrap_servers, topic, options)
