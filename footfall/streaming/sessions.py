"""Streaming jobs that sessionize user events and deduplicate publisher retries."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    unix_micros,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import HOUR_MS, MINUTE_MS, floor_div
from footfall.functions.metrics import event_weight
from footfall.jobs.session_load import merge_events_into_sessions
from footfall.operators.codec import decode_events, to_record_headers
from footfall.operators.event_types import with_canonical_event_types
from footfall.operators.sessions import (
    SESSION_KEY,
    with_session_number,
    build_bucket_spans,
)
from footfall.schemas import (
    DOUBLE,
    INSTANT,
    LOG_RECORD_SCHEMA,
    LONG,
    SCORE_WEIGHTS,
    SESSION_GAP_MS,
    Vocabulary,
    build_schema,
)
from footfall.sources.event_log import EventLog
from footfall.sources.tables import TimePartitioning
from footfall.sources.warehouse import Warehouse
from footfall.streaming.live import LiveJob, IncrementalMergeJob
from footfall.streaming.runtime import batch_writer, is_same_query
from footfall.streaming.timeliness import filter_on_time_events

# A record repeated within this interval of its previous occurrence is treated as a retry.
RETRY_WINDOW_MS = 10 * MINUTE_MS


class LiveSessions(IncrementalMergeJob):
    """Builds scored sessions from the log's on-time events. A session appears in the table with its first event."""

    schema = build_schema(
        user_id=LONG,
        session_start=LONG,
        session_end=LONG,
        total_events=LONG,
        engagement_score=DOUBLE,
    )
    keys = ("user_id",)
    periods = TimePartitioning("session_end", HOUR_MS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = SESSION_GAP_MS,
        vocabulary: Vocabulary = Vocabulary(),
    ):
        super().__init__(spark, folder)
        self._gap_ms = gap_ms
        self._vocabulary = vocabulary

    def closed(self) -> DataFrame:
        """The sessions that ended more than the inactivity limit before the newest event. Only laggards change them."""
        sessions = self.result()
        return sessions.filter(
            col("session_end") + self._gap_ms
            < sessions.agg(F.max("session_end")).scalar()
        )

    def _reduce(self, records: DataFrame) -> DataFrame:
        on_time_events = filter_on_time_events(
            decode_events(records, ("user_id", "event_type", "timestamp"))
        )
        events = with_canonical_event_types(on_time_events, self._vocabulary)
        score = F.sum(event_weight(SCORE_WEIGHTS).cast("double")).alias(
            "engagement_score"
        )
        return build_bucket_spans(
            events, [count("*").alias("total_events"), score], self._gap_ms
        ).drop("slot")

    def _reach_ms(self) -> Column:
        return col("session_start") - self._gap_ms

    def _merge(self, existing: DataFrame, updates: DataFrame, cursor: str) -> DataFrame:
        agg_funcs = {
            "session_start": F.min,
            "session_end": F.max,
            "total_events": F.sum,
            "engagement_score": F.sum,
        }
        sessions = with_session_number(
            existing.unionByName(updates), self._gap_ms
        ).groupBy(*SESSION_KEY)
        return sessions.agg(
            *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
        )


class LiveDedupe(IncrementalMergeJob):
    """Deduplicates records by key and value, keeping the first of each run and counting the rest in ``dropped``.

    A run is a series of duplicates at most ``gap_ms`` apart. Each duplicate extends it, so retries are deduplicated
    for as long as they continue. With ``forward_to``, each run's record is also published to that log when the run
    is first seen, so that log can be ingested instead of the source log. A late duplicate that merges two runs
    corrects the table, but cannot retract a record that was already forwarded.
    """

    schema = build_schema(LOG_RECORD_SCHEMA, dropped=LONG, last_sent_at=INSTANT)
    keys = ("key", "value")
    periods = TimePartitioning("last_sent_at", HOUR_MS)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap_ms: int = RETRY_WINDOW_MS,
        forward_to: EventLog | None = None,
    ):
        super().__init__(spark, folder)
        self._gap_ms = gap_ms
        self._forward_to = forward_to

    def result(self) -> DataFrame:
        return self._table.read().drop("last_sent_at")

    def _reduce(self, records: DataFrame) -> DataFrame:
        initial_columns = {
            "dropped": lit(0),
            "last_sent_at": col("sent_at"),
            "known": lit(False),
        }
        time_bucket = floor_div(unix_millis("sent_at"), self._gap_ms)
        return self._joined(
            records.filter(length("value") > 0).withColumns(initial_columns),
            time_bucket,
        )

    def _reach_ms(self) -> Column:
        return unix_millis("sent_at") - self._gap_ms

    def _merge(self, existing: DataFrame, updates: DataFrame, cursor: str) -> DataFrame:
        window = Window.partitionBy(*self.keys).orderBy("sent_at")
        previous_end = F.max("last_sent_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        partial_runs = (
            existing.withColumn("known", lit(True))
            .unionByName(updates)
            .withColumn("pause_us", unix_micros("sent_at") - unix_micros(previous_end))
            .withColumn(
                "run", count_if(col("pause_us") > self._gap_ms * 1000).over(window)
            )
        )
        runs = self._joined(partial_runs, col("run"))
        if self._forward_to is not None:
            new_runs = runs.filter(~col("known")).withColumn(
                "headers", to_record_headers(["partition_id", "log_offset"])
            )
            self._forward_to.publish(new_runs, cursor)
        return runs

    def _joined(self, partial_runs: DataFrame, run_id: Column) -> DataFrame:
        """Aggregate partial runs into one row per run. A run is ``known`` if any part came from an earlier batch."""
        aggregations = {
            "first": F.min(struct("sent_at", "partition_id", "log_offset")),
            "dropped": F.sum(col("dropped") + 1) - 1,
            "last_sent_at": F.max("last_sent_at"),
            "known": bool_or("known"),
        }
        runs = partial_runs.groupBy(*self.keys, run_id).agg(
            *[expr.alias(name) for name, expr in aggregations.items()]
        )
        return runs.select(*self.keys, "first.*", "dropped", "last_sent_at", "known")


class LiveSessionTable(LiveJob):
    """Merges each batch of landed events into the warehouse session table. No other job may have written to it.

    The table is the only state, so there is no late-data cutoff and batch order does not matter.
    """

    default_every = "5 minutes"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        warehouse: Warehouse,
        gap_ms: int = SESSION_GAP_MS,
        vocabulary: Vocabulary = Vocabulary(),
    ):
        super().__init__(spark, folder)
        self._warehouse = warehouse
        self._gap_ms = gap_ms
        self._vocabulary = vocabulary

    def result(self) -> DataFrame:
        return self._warehouse.read()

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        events = stream.select("user_id", "event_type", "timestamp")
        yield "warehouse", batch_writer(
            events, self._merge, self.checkpoint("warehouse")
        )

    def _merge(self, events: DataFrame, cursor: str) -> None:
        if (
            not is_same_query(self._warehouse.cursor(), cursor)
            and not self._warehouse.read().isEmpty()
        ):
            raise ValueError(
                "Another job has loaded this session table; the stream would count its events twice"
            )
        merge_events_into_sessions(
            events, self._warehouse, cursor, self._gap_ms, self._vocabulary
        )
