"""Group each user's events into sessions by inactivity, and score the sessions.

Sorting a user's events in one task would turn a high-volume crawler into a straggler. Instead, time is divided into
*buckets* (the ``slot`` column) no wider than the inactivity threshold. A session boundary cannot fall between events
in the same bucket, so a plain aggregation with map-side combine reduces each user and bucket to one *span*: a first
timestamp, a last timestamp and event counts. Only spans are sorted per user, and a user has at most 48 half-hour
spans a day, regardless of event volume.

Stored sessions are spans too, so :func:`merge_spans` can merge new events into them without rereading old events.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from footfall.functions.clock import (
    MINUTE_MS,
    ms_between,
    floor_div,
    seconds_between,
    ms_to_timestamp,
)
from footfall.functions.metrics import (
    event_counts,
    is_event_type,
    build_session_id,
    weighted_event_sum,
)
from footfall.operators.skew import (
    EXPANSION_BLOCK,
    count_duplicates,
    explode_range,
    skew_join,
    skew_join_with_counts,
    with_running_aggregates,
)
from footfall.schemas import (
    CART,
    PURCHASE,
    RATE_WEIGHTS,
    SCORE_WEIGHTS,
    SESSION_SCHEMA,
    SESSION_COUNT_COLUMNS,
    SESSION_GAP_MS,
    VIEW,
    WAREHOUSE_SESSION_SCHEMA,
    Vocabulary,
    EventWeights,
)

SESSION_KEY = ("user_id", "session_number")
BUCKET_KEY = ("user_id", "slot")

# Bucket width for operators that have to sort the distinct events within each bucket.
SORT_BUCKET_MS = 5 * MINUTE_MS


def has_user_and_time() -> Column:
    """Check whether an event has the user id and timestamp needed to assign it to a session."""
    return col("user_id").isNotNull() & col("timestamp").isNotNull()


def filter_complete_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Return the events of the given types that have a non-null user, item and timestamp."""
    condition = (
        col("event_type").isin(*event_types)
        & has_user_and_time()
        & col("item_id").isNotNull()
    )
    return events.filter(condition).select(
        "user_id", "item_id", "event_type", "timestamp"
    )


def time_bucket(time_col: str, slot_ms: int = SESSION_GAP_MS) -> Column:
    """Return the index of the time bucket containing a timestamp, aliased as ``slot``."""
    return floor_div(time_col, slot_ms).alias("slot")


def build_bucket_spans(
    events: DataFrame, aggs: Sequence[Column] = (), slot_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Build one span per user and bucket with the given aggregates, dropping events with a null user or timestamp."""
    return _aggregate_spans(events.filter(has_user_and_time()), aggs, slot_ms)


def _aggregate_spans(
    events: DataFrame, aggs: Sequence[Column], slot_ms: int
) -> DataFrame:
    if slot_ms < 1:
        raise ValueError(f"The inactivity limit must be at least 1 ms, not {slot_ms}")
    return events.groupBy("user_id", time_bucket("timestamp", slot_ms)).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        *aggs,
    )


def with_idle_time(spans: DataFrame) -> DataFrame:
    """Add ``pause_ms``, the user's idle time before each span: null for the first and negative for an overlap."""
    preceding_window = (
        Window.partitionBy("user_id")
        .orderBy("session_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return spans.withColumn(
        "pause_ms", F.max("session_end").over(preceding_window)
    ).withColumn("pause_ms", ms_between("pause_ms", "session_start"))


def session_ordinal(gap_ms: int) -> Column:
    """Return the 1-based session number per user for spans from :func:`with_idle_time`."""
    running_window = Window.partitionBy("user_id").orderBy("session_start")
    return count_if(col("pause_ms") > gap_ms).over(running_window) + 1


def with_session_number(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add ``session_number`` to spans. An idle time of exactly ``gap_ms`` does not start a new session."""
    return (
        with_idle_time(spans)
        .withColumn("session_number", session_ordinal(gap_ms))
        .drop("pause_ms")
    )


def aggregate_sessions(numbered_spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate numbered spans with event counts into one row per session, including any extra aggregates."""
    return numbered_spans.groupBy(*SESSION_KEY).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *[F.sum(count_col).alias(count_col) for count_col in SESSION_COUNT_COLUMNS],
        *extra_aggs,
    )


def score_sessions(
    sessions: DataFrame, weights: EventWeights = SCORE_WEIGHTS
) -> DataFrame:
    """Add or replace ``engagement_score``, the weighted count of views, cart adds and purchases."""
    return sessions.withColumn(
        "engagement_score", weighted_event_sum(weights).cast("double")
    )


def to_session_rows(sessions: DataFrame) -> DataFrame:
    """Add the id and duration to numbered, scored sessions and project them to the session table schema."""
    duration = seconds_between("session_start", "session_end")
    derived_cols = {
        "session_id": build_session_id(),
        "session_duration_seconds": duration,
    }
    return sessions.withColumns(derived_cols).select(*SESSION_SCHEMA.names)


def merge_spans(
    spans: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    weights: EventWeights = SCORE_WEIGHTS,
) -> DataFrame:
    """Merge spans that overlap or lie within ``gap_ms`` of each other into scored sessions."""
    return to_session_rows(
        score_sessions(aggregate_sessions(with_session_number(spans, gap_ms)), weights)
    )


def build_sessions(
    events: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    weights: EventWeights = SCORE_WEIGHTS,
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Build the session table from events.

    Events are not deduplicated. Events of unknown type extend a session and count in ``total_events`` only.
    Events with a null user or timestamp are dropped.
    """
    return merge_spans(
        build_bucket_spans(events, event_counts(vocabulary), gap_ms), gap_ms, weights
    )


def join_by_bucket(
    df: DataFrame,
    buckets: DataFrame,
    time_col: str = "timestamp",
    slot_ms: int = SESSION_GAP_MS,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``buckets`` on user and time bucket, deriving each row's bucket from ``time_col``."""
    return skew_join(
        df.withColumn("slot", time_bucket(time_col, slot_ms)), buckets, BUCKET_KEY, how
    ).drop("slot")


def build_session_index(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Build a lookup table from user and bucket to ``session_number``, for use with :func:`join_by_bucket`."""
    return with_session_number(
        build_bucket_spans(events, slot_ms=gap_ms), gap_ms
    ).select(*BUCKET_KEY, "session_number")


def sessionize(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Add ``session_number`` to every event and replace the client's ``session_id``. No event is dropped.

    Events with a null user are treated as one user. Events with a null timestamp sort first and each counts as a
    session start, so a user's n such events share session number n and the remaining sessions start at n + 1.
    """
    count_aggs = [
        count("*").alias("_events"),
        count_if(col("timestamp").isNull()).alias("untimed"),
    ]
    null_timestamp_count = F.sum("untimed").over(
        Window.partitionBy("user_id").orderBy("session_start")
    )
    session_number = null_timestamp_count + when(col("slot").isNull(), 0).otherwise(
        session_ordinal(gap_ms)
    )
    buckets = with_idle_time(_aggregate_spans(events, count_aggs, gap_ms)).select(
        *BUCKET_KEY, "_events", session_number.alias("session_number")
    )
    numbered = skew_join_with_counts(
        events.withColumn("slot", time_bucket("timestamp", gap_ms)),
        buckets,
        BUCKET_KEY,
        "_events",
    )
    return numbered.drop("slot").withColumn("session_id", build_session_id())


def summarize_sessions(
    sessionized: DataFrame, weights: EventWeights = SCORE_WEIGHTS
) -> DataFrame:
    """Build the session table from :func:`sessionize` output, for callers that filter the events in between."""
    sessions = sessionized.groupBy(*SESSION_KEY).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        *event_counts(),
    )
    return to_session_rows(score_sessions(sessions, weights))


def with_event_flags(events: DataFrame) -> DataFrame:
    """Add one 0/1 flag column per known event type. All three flags are 0 for unknown and null types."""
    flags = {"view_flag": VIEW, "cart_flag": CART, "purchase_flag": PURCHASE}
    return events.withColumns(
        {
            name: when(is_event_type(event_type), 1).otherwise(0)
            for name, event_type in flags.items()
        }
    )


def with_event_gaps(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, block: int = EXPANSION_BLOCK
) -> DataFrame:
    """Add the user's ``prev_timestamp``, the seconds since then as ``time_diff``, and a 0/1 ``new_session``.

    Null timestamps sort first, and ties are broken by the other columns. Duplicate rows are collapsed into counts
    before sorting and restored afterwards, since for every copy but the first, ``prev_timestamp`` is its own
    timestamp. Copies beyond the first ``block`` are generated by other tasks.
    """
    timestamp = col("timestamp")
    tiebreakers = [
        name for name in events.columns if name not in ("user_id", "timestamp")
    ]
    distinct_events = count_duplicates(events)
    first_block = (
        with_running_aggregates(
            distinct_events,
            keys=["user_id"],
            chunk=floor_div(timestamp, SESSION_GAP_MS),
            order=["timestamp", *tiebreakers],
            totals={"prev_timestamp": (F.max, timestamp)},
        )
        .withColumn("_copy", explode(sequence(lit(1), least("copies", lit(block)))))
        .withColumn(
            "prev_timestamp",
            when(col("_copy") == 1, col("prev_timestamp")).otherwise(timestamp),
        )
    )
    overflow = explode_range(
        distinct_events, lit(block + 1), col("copies"), "_copy", block
    )
    is_same_session = ms_between("prev_timestamp", timestamp) <= gap_ms
    return first_block.unionByName(
        overflow.withColumn("prev_timestamp", timestamp)
    ).select(
        *events.columns,
        "prev_timestamp",
        seconds_between("prev_timestamp", timestamp).alias("time_diff"),
        when(is_same_session, 0).otherwise(1).alias("new_session"),
    )


def with_engagement_rate(
    sessions: DataFrame, weights: EventWeights = RATE_WEIGHTS
) -> DataFrame:
    """Add ``engagement_rate`` (weighted events per minute, null at zero duration) and its numerator and denominator."""
    weighted_events = weighted_event_sum(weights)
    minutes = ms_between("session_start", "session_end") / MINUTE_MS
    return sessions.withColumns(
        {
            "weighted_events": weighted_events,
            "duration_minutes": minutes,
            "engagement_rate": try_divide(weighted_events, minutes),
        }
    )


def to_warehouse_schema(sessions: DataFrame) -> DataFrame:
    """Cast session times to timestamps and counts to 32-bit integers. Out-of-range values become null."""
    timestamp_cols = {
        name: ms_to_timestamp(name) for name in ("session_start", "session_end")
    }
    count_cols = {name: col(name).try_cast("int") for name in SESSION_COUNT_COLUMNS}
    return sessions.withColumns(timestamp_cols | count_cols).select(
        *WAREHOUSE_SESSION_SCHEMA.names
    )
