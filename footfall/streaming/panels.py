"""Dashboard panels updated from a stream of log records. No watermark is used, so none of them has a late-data cutoff."""

from abc import abstractmethod
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, timestamp_millis, unix_millis, window
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions.clock import HOUR_MS
from footfall.operators.codec import decode_events
from footfall.operators.event_types import with_canonical_event_types
from footfall.operators.panels import (
    TRAFFIC_BUCKET_MS,
    item_ranking_order,
    events_over_time,
    count_item_events,
    count_events_by_type,
)
from footfall.operators.sketches import estimate_users, user_sketch
from footfall.operators.skew import top_k_per_group
from footfall.schemas import INT, LONG, TEXT, Vocabulary, build_schema
from footfall.sources.storage import Staged
from footfall.sources.tables import FolderTable, TimePartitioning
from footfall.streaming.live import LiveJob
from footfall.streaming.runtime import batch_writer, counts_writer, read_state_counts
from footfall.streaming.timeliness import filter_on_time_events


class CountPanel(LiveJob):
    """A streaming count over the event ``fields``. Results are read from the state store, so no output files are written."""

    fields: tuple[str, ...]
    schema: StructType

    def result(self) -> DataFrame:
        return read_state_counts(self.spark, self.checkpoint("counts"), self.schema)

    @abstractmethod
    def _count(self, events: DataFrame) -> DataFrame:
        """Build the panel's streaming count."""

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "counts", counts_writer(self._count(decode_events(stream, self.fields)))


class EventTypesPanel(CountPanel):
    """Running record count per event type."""

    fields = ("event_type",)
    schema = build_schema(event_type=TEXT, events=LONG)

    def _count(self, events: DataFrame) -> DataFrame:
        return count_events_by_type(events)


class TrafficPanel(CountPanel):
    """Event count per event-time bucket. Late events always update their bucket."""

    fields = ("timestamp",)
    schema = build_schema(bucket_start_ms=LONG, events=LONG)

    def __init__(
        self, spark: SparkSession, folder: str, bucket_ms: int = TRAFFIC_BUCKET_MS
    ):
        super().__init__(spark, folder)
        self._bucket_ms = bucket_ms

    def _count(self, events: DataFrame) -> DataFrame:
        return events_over_time(events, self._bucket_ms)


class SummaryPanel(LiveJob):
    """A streaming aggregation over the event ``fields`` that publishes a few rows per micro-batch.

    Each batch emits the updated aggregates as totals rather than deltas, so replays are idempotent.
    """

    fields: tuple[str, ...]
    schema: StructType

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._panel = FolderTable(spark, f"{folder}/panel", self.schema)

    def result(self) -> DataFrame:
        return self._panel.read()

    @abstractmethod
    def _aggregate(self, events: DataFrame) -> DataFrame:
        """Build the panel's streaming aggregation."""

    def _publish(self, updates: DataFrame, cursor: str) -> None:
        self._panel.replace(updates, cursor)

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        totals = self._aggregate(decode_events(stream, self.fields))
        yield "panel", batch_writer(
            totals, self._publish, self.checkpoint("panel"), "update"
        )


class UniqueUsersPanel(SummaryPanel):
    """Count of events with a user ID and approximate distinct user count. The state is a single sketch."""

    fields = ("user_id",)
    schema = build_schema(events=LONG, unique_users=LONG)

    def _aggregate(self, events: DataFrame) -> DataFrame:
        event_count = count("user_id")
        return events.agg(
            event_count.alias("events"),
            estimate_users(user_sketch(), event_count).alias("unique_users"),
        )


class TopItemsPanel(SummaryPanel):
    """The ``k`` most-viewed items so far.

    Counts only increase, so the new top k is a subset of the previous top k and the updated items. This avoids
    ranking the whole catalogue in each batch.
    """

    fields = ("item_id", "event_type")
    schema = build_schema(item_id=LONG, views=LONG)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 10,
        vocabulary: Vocabulary = Vocabulary(),
    ):
        super().__init__(spark, folder)
        self._k = k
        self._vocabulary = vocabulary

    def _aggregate(self, events: DataFrame) -> DataFrame:
        return count_item_events(with_canonical_event_types(events, self._vocabulary))

    def _publish(self, updates: DataFrame, cursor: str) -> None:
        candidates = (
            updates.unionByName(self.result())
            .groupBy("item_id")
            .agg(F.max("views").alias("views"))
        )
        super()._publish(
            candidates.orderBy(*item_ranking_order()).limit(self._k), cursor
        )


class TrendingItemsPanel(LiveJob):
    """The ``k`` most-viewed items per sliding event-time window, computed from on-time events.

    A window is ranked as soon as it has a view. The count and ranking tables are partitioned by window start hour.
    Each batch updates the counts in the affected partitions and recomputes their rankings.
    """

    default_every = "1 minute"

    _WINDOW = "window_start_ms"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        k: int = 5,
        length: str = "1 hour",
        slide: str = "15 minutes",
        vocabulary: Vocabulary = Vocabulary(),
    ):
        super().__init__(spark, folder)
        self._k = k
        self._windows = (length, slide)
        self._vocabulary = vocabulary
        window_schema = build_schema(window_start_ms=LONG)
        partitioning = TimePartitioning(self._WINDOW, HOUR_MS)
        self._counts = FolderTable(
            spark,
            f"{folder}/counts",
            build_schema(window_schema, item_id=LONG, views=LONG),
            partitioning,
        )
        self._panel = FolderTable(
            spark,
            f"{folder}/panel",
            build_schema(window_schema, place=INT, item_id=LONG, views=LONG),
            partitioning,
        )

    def result(self) -> DataFrame:
        return self._panel.read()

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        yield "panel", batch_writer(stream, self._rank, self.checkpoint("panel"))

    def _rank(self, records: DataFrame, cursor: str) -> None:
        if self._panel.cursor() == cursor:
            return
        on_time_events = filter_on_time_events(
            decode_events(records, ("item_id", "event_type", "timestamp"))
        )
        events = with_canonical_event_types(on_time_events, self._vocabulary)
        window_counts = count_item_events(
            events, window(timestamp_millis("timestamp"), *self._windows)
        )
        with Staged(
            window_counts.select(
                unix_millis("window.start").alias(self._WINDOW), "item_id", "views"
            )
        ) as staged:
            if not staged.count:
                return
            affected_hours = self._counts.periods_of(staged.rows)
            if self._counts.cursor() != cursor:
                grouped = (
                    self._counts.read(affected_hours)
                    .unionByName(staged.rows)
                    .groupBy(self._WINDOW, "item_id")
                )
                self._counts.replace(
                    grouped.agg(F.sum("views").alias("views")), cursor, affected_hours
                )
        self._panel.replace(
            top_k_per_group(
                self._counts.read(affected_hours),
                [self._WINDOW],
                item_ranking_order(),
                self._k,
            ),
            cursor,
            affected_hours,
        )
