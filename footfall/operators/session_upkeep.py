"""Incrementally maintain a stored session table as late events arrive.

A late event can extend a session, merge two, or create an earlier one, renumbering all that follow. Session ids are
therefore not stable upsert keys, so these operators return all of a user's sessions from a point in time onward.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from footfall.functions.clock import HOUR_MS, floor_div
from footfall.functions.frames import make_struct
from footfall.functions.metrics import event_counts, build_session_id
from footfall.operators.sessions import (
    merge_spans,
    with_session_number,
    aggregate_sessions,
    score_sessions,
    build_bucket_spans,
    to_session_rows,
)
from footfall.operators.skew import with_running_aggregates
from footfall.schemas import SESSION_COUNT_COLUMNS, SESSION_GAP_MS, Vocabulary
from footfall.sources.storage import materialize

_SPAN_COLUMNS = ("user_id", "session_start", "session_end", *SESSION_COUNT_COLUMNS)


def merge_new_spans(
    recent_sessions: DataFrame,
    new_spans: DataFrame,
    session_counts: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Merge ``new_spans`` into ``recent_sessions`` and return the replacement sessions.

    ``recent_sessions`` holds each user's stored sessions, starting at the first one a new span can affect.
    ``session_counts`` gives each user's total number of ``sessions``, which determines the numbering offset. Earlier
    sessions and historical events are not needed. The spans must come from events not yet counted in stored sessions.
    """
    spans = recent_sessions.select(*_SPAN_COLUMNS, lit(1).alias("stored")).unionByName(
        new_spans.select(*_SPAN_COLUMNS), True
    )
    sessions = aggregate_sessions(
        with_session_number(spans, gap_ms), count("stored").alias("stored")
    )
    offset = coalesce("sessions", lit(0)) - F.sum("stored").over(
        Window.partitionBy("user_id")
    )
    numbered = sessions.join(session_counts, "user_id", "left")
    return to_session_rows(
        score_sessions(
            numbered.withColumn("session_number", offset + col("session_number"))
        )
    )


def rebuild_user_sessions(
    events: DataFrame,
    users: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Rebuild the sessions of the given distinct users from their full event history."""
    return merge_spans(
        build_bucket_spans(events, event_counts(vocabulary), gap_ms).join(
            users, "user_id", "left_semi"
        ),
        gap_ms,
    )


def find_users_with_count_mismatch(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the users whose event total in the stored sessions differs from their count in ``events``."""
    stored_counts = sessions.filter(col("user_id").isNotNull()).select(
        "user_id", (-col("total_events")).alias("events")
    )
    source_counts = events.dropna(subset=["user_id", "timestamp"]).select(
        "user_id", lit(1).alias("events")
    )
    count_diffs = (
        source_counts.unionByName(stored_counts)
        .groupBy("user_id")
        .agg(F.sum("events").alias("events"))
    )
    return count_diffs.filter(col("events") != 0).select("user_id")


def compute_session_changes(
    events: DataFrame, is_new: Column, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute the session table inserts, updates and deletes, by session id, caused by the events marked ``is_new``.

    Every span is aggregated and numbered both with and without the new events. Both versions of a user's sessions
    therefore come from one scan and share a partition, which avoids a join.
    """
    old_timestamp = when(~is_new, col("timestamp"))
    old_span = make_struct(
        session_start=F.min(old_timestamp),
        session_end=F.max(old_timestamp),
        events=count(old_timestamp),
    )
    numbered_span = struct("session_number", "session_start", "session_end", "events")
    updated_spans = with_session_number(
        build_bucket_spans(
            events, [count("*").alias("events"), old_span.alias("old")], gap_ms
        ),
        gap_ms,
    )
    versioned_spans = with_session_number(
        updated_spans.select("user_id", "old.*", numbered_span.alias("new")), gap_ms
    )
    versions = array(
        make_struct(version="old", span=numbered_span),
        make_struct(version="new", span=col("new")),
    )

    def build_version_aggs(version: str) -> list[Column]:
        span = when(col("version") == version, col("span"))
        return [
            F.min(span["session_start"]).alias(f"{version}_start"),
            F.max(span["session_end"]).alias(f"{version}_end"),
            F.sum(span["events"]).alias(f"{version}_events"),
        ]

    old_cols = ("old_start", "old_end", "old_events")
    new_cols = ("new_start", "new_end", "new_events")
    change_type = (
        when(col("old_events").isNull(), "insert")
        .when(col("new_events").isNull(), "delete")
        .when(array(*old_cols) != array(*new_cols), "update")
    )
    return (
        versioned_spans.select("user_id", inline(versions))
        .filter(col("span.events") > 0)
        .groupBy("user_id", "span.session_number")
        .agg(*build_version_aggs("old"), *build_version_aggs("new"))
        .select(
            "user_id",
            build_session_id().alias("session_id"),
            change_type.alias("change"),
            *old_cols,
            *new_cols,
        )
        .filter(col("change").isNotNull())
    )


def split_valid_sessions(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split stored sessions into ``(valid, invalid)``. Valid rows have a non-null user, start and end."""
    is_valid = (
        col("user_id").isNotNull()
        & col("session_start").isNotNull()
        & col("session_end").isNotNull()
    )
    return sessions.filter(is_valid), sessions.filter(~is_valid)


def deduplicate_sessions(sessions: DataFrame) -> DataFrame:
    """Deduplicate a table of appended full loads, keeping the latest version of each session and renumbering.

    Late events can only extend a session, so a row is stale if another row of the same user covers its time range.
    Among rows with the same start and end, the one with the highest counts is the latest. Rows with a null user,
    start or end are dropped.
    """
    latest_version = F.max(
        struct("session_end", *SESSION_COUNT_COLUMNS, "engagement_score")
    )
    latest_by_start = (
        split_valid_sessions(sessions)[0]
        .groupBy("user_id", "session_start")
        .agg(latest_version.alias("fullest"))
        .select("user_id", "session_start", "fullest.*")
    )
    window_kwargs = {
        "keys": ["user_id"],
        "chunk": floor_div("session_start", HOUR_MS),
        "order": ["session_start"],
    }
    deduplicated = (
        with_running_aggregates(
            latest_by_start,
            **window_kwargs,
            totals={"covered_until": (F.max, col("session_end"))},
        )
        .filter(
            col("covered_until").isNull() | (col("covered_until") < col("session_end"))
        )
        .drop("covered_until")
    )
    numbered = with_running_aggregates(
        materialize(deduplicated),
        **window_kwargs,
        totals={"session_number": (F.sum, lit(1))},
        inclusive=True,
    )
    return to_session_rows(numbered)
