"""Helpers for building stream writers and managing the streaming query lifecycle."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.frames import create_empty_df
from footfall.sources.storage import Location, hadoop_uri

# Pass as ``every`` instead of an interval to process all available data and then stop (availableNow trigger).
DRAIN = "drain"

# Keep state off-heap and checkpoint only each batch's changes. Session settings override these defaults.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, every: str
) -> StreamingQuery:
    """Start a streaming query. ``every`` is a trigger interval, such as ``"5 seconds"``, or ``DRAIN``."""
    trigger = {"availableNow": True} if every == DRAIN else {"processingTime": every}
    unset_keys = [key for key in STREAM_SETTINGS if spark.conf.get(key, None) is None]
    try:
        # A query copies the session config on start, so the caller's config can be restored afterwards.
        for key in unset_keys:
            spark.conf.set(key, STREAM_SETTINGS[key])
        return (
            writer.option("checkpointLocation", hadoop_uri(checkpoint))
            .trigger(**trigger)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_queries(
    spark: SparkSession, query_specs: Iterable[tuple[DataStreamWriter, str, str]]
) -> list[StreamingQuery]:
    """Start a query for each ``(writer, checkpoint, interval)``. If one fails to start, stop those already started."""
    queries = []
    try:
        for spec in query_specs:
            queries.append(start(spark, *spec))
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def batch_writer(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler(batch, cursor)`` for each micro-batch of the query using ``checkpoint``.

    After a failure, Spark replays the last batch with the same cursor. A handler that stores the cursor with its
    output can detect the replay and write exactly once. The cursor includes the query ID because batch IDs restart
    from 0 with a new checkpoint.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads((Location(spark, checkpoint) / "metadata").read_text())[
            "id"
        ]
        handler(batch, f"{query_id}-{batch_id}")

    return stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def is_same_query(cursor: str, other_cursor: str) -> bool:
    """Return whether two cursors have the same query ID."""
    return cursor.rpartition("-")[0] == other_cursor.rpartition("-")[0]


def counts_writer(counts: DataFrame) -> DataStreamWriter:
    """Build a no-op writer that leaves a streaming count in the state store for :func:`read_state_counts`.

    With multiple grouping keys, use plain columns: the state store gives all computed keys the same name.
    """
    return counts.writeStream.outputMode("update").format("noop")


def read_state_counts(
    spark: SparkSession, checkpoint: str, schema: StructType
) -> DataFrame:
    """Read counts from the state store as of the last committed batch. ``schema`` lists the keys, then the count."""
    if not any(
        name.isdigit()
        for name in (Location(spark, checkpoint) / "commits").names_backwards()
    ):
        return create_empty_df(spark, schema)
    # The reader needs the state store coordinator, which starts lazily on the first use of ``spark.streams``.
    spark.streams.get(str(uuid.uuid4()))
    return (
        spark.read.format("statestore")
        .load(hadoop_uri(checkpoint))
        .select("key.*", "value.*")
        .toDF(*schema.names)
    )


def supervise_queries(
    queries: Sequence[StreamingQuery], draining: bool = False, poll_seconds: float = 0.5
) -> None:
    """Wait for a job's queries and stop them all as soon as one terminates. Query failures are propagated.

    With ``draining``, queries are expected to finish on their own, so only a failure stops the others early.
    """
    running = list(queries)
    try:
        while running and (draining or len(running) == len(queries)):
            running = [
                query for query in running if not query.awaitTermination(poll_seconds)
            ]
    finally:
        for query in queries:
            query.stop()
