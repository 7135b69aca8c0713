"""Classification of events by the skew between event time and publish time.

Client clocks can be off by years, so live jobs that group by event time only process *on-time* events.
:class:`LateEventMonitor` routes late and early events to a side output for the next batch refresh.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import HOUR_MS, MINUTE_MS, floor_to_multiple
from footfall.operators.codec import decode_events
from footfall.operators.skew import count_duplicates
from footfall.schemas import EVENT_SCHEMA, INSTANT, LONG, TEXT, build_schema
from footfall.sources.files import daily_file_sink, read_file_sink
from footfall.streaming.live import LiveJob
from footfall.streaming.runtime import counts_writer, read_state_counts

# An event is on time if its timestamp is within this tolerance of its record's sent_at, in either direction.
CLOCK_TOLERANCE_MS = 10 * MINUTE_MS

ON_TIME = "on_time"
LATE = "late"
EARLY = "early"
UNTIMED = "untimed"


def classify_timeliness() -> Column:
    """Classify a decoded record as on time, late, early or untimed."""
    event_ms = col("timestamp")
    sent_ms = unix_millis("sent_at")
    return (
        when(event_ms.isNull(), UNTIMED)
        .when(event_ms < sent_ms - CLOCK_TOLERANCE_MS, LATE)
        .when(event_ms > sent_ms + CLOCK_TOLERANCE_MS, EARLY)
        .otherwise(ON_TIME)
    )


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Return the decoded records that are on time."""
    return events.filter(classify_timeliness() == ON_TIME)


class LateEventMonitor(LiveJob):
    """Counts log records by hour and timeliness, and copies late and early events to a side output."""

    default_every = "30 seconds"

    _DIVERTED = build_schema(
        EVENT_SCHEMA,
        partition_id=LONG,
        log_offset=LONG,
        sent_at=INSTANT,
        timeliness=TEXT,
    )
    _TALLY = build_schema(
        hour_ms=LONG, timeliness=TEXT, late_user_id=LONG, records=LONG
    )

    def diverted(self) -> DataFrame:
        """Return the late and early events with their log partitions and offsets."""
        return read_file_sink(self.spark, f"{self.folder}/diverted", self._DIVERTED)

    def result(self) -> DataFrame:
        status_counts = [
            F.sum(when(col("timeliness") == status, col("records")).otherwise(0)).alias(
                status
            )
            for status in (ON_TIME, LATE, EARLY, UNTIMED)
        ]
        state_df = read_state_counts(
            self.spark, self.checkpoint("tallies"), self._TALLY
        )
        return state_df.groupBy("hour_ms").agg(
            *status_counts, count("late_user_id").alias("late_users")
        )

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        late_or_early_events = (
            decode_events(stream)
            .filter(classify_timeliness().isin(LATE, EARLY))
            .withColumn("timeliness", classify_timeliness())
        )
        yield "diverted", daily_file_sink(
            late_or_early_events.select(*self._DIVERTED.names),
            f"{self.folder}/diverted",
            "sent_at",
        )

        classified = decode_events(stream, ("user_id", "timestamp")).select(
            floor_to_multiple(unix_millis("sent_at"), HOUR_MS).alias("hour_ms"),
            classify_timeliness().alias("timeliness"),
            when(classify_timeliness() == LATE, col("user_id")).alias("late_user_id"),
        )
        yield "tallies", counts_writer(count_duplicates(classified))
