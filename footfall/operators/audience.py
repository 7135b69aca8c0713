"""Audience analytics: active users, retention, bot detection and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    try_divide,
    try_multiply,
    when,
)

from footfall.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    floor_div,
    week_start,
)
from footfall.functions.frames import make_struct
from footfall.functions.metrics import clean_client_session_id
from footfall.operators.graphs import connected_components
from footfall.operators.sessions import has_user_and_time
from footfall.operators.skew import count_duplicates, skew_join
from footfall.sources.storage import Staged, materialize

ACTIVITY_WINDOWS_DAYS = (1, 7, 28)


def active_users(events: DataFrame) -> DataFrame:
    """Return exact rolling 1-, 7- and 28-day active user counts, and new user counts, for each day with events.

    Each active day is valid until the user's next active day, so a user is counted once per window without a distinct
    count. Intervals with the same start and length are pre-aggregated before being exploded into calendar days.
    """
    max_window_days = max(ACTIVITY_WINDOWS_DAYS)
    user_days = events.filter(has_user_and_time()).select(
        "user_id", floor_div("timestamp", DAY_MS).alias("day")
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    validity_days = least(
        lead("day").over(user_window) - col("day"), lit(max_window_days)
    )
    exploded_days = (
        user_days.distinct()
        .select(
            "day",
            validity_days.alias("days"),
            lag("day").over(user_window).isNull().alias("new"),
        )
        .groupBy("day", "days")
        .agg(count("*").alias("users"), count_if("new").alias("new"))
        .withColumn("age", explode(sequence(lit(0), col("days") - 1)))
    )
    age = col("age")
    return (
        exploded_days.groupBy(
            try_multiply(col("day") + age, lit(DAY_MS)).alias("day_ms")
        )
        .agg(
            *[
                F.sum(when(age < days, col("users"))).alias(f"users_{days}d")
                for days in ACTIVITY_WINDOWS_DAYS
            ],
            F.sum(when(age == 0, col("new"))).alias("new_users"),
        )
        .filter(col("new_users").isNotNull())
    )


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for each cohort of users first seen in the same week."""
    user_weeks = (
        events.filter(has_user_and_time())
        .select("user_id", week_start("timestamp").alias("week_ms"))
        .distinct()
    )
    weeks_since = floor_div("week_ms", WEEK_MS) - floor_div("cohort_ms", WEEK_MS)
    return (
        user_weeks.withColumn(
            "cohort_ms", F.min("week_ms").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_ms", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users", F.max("active_users").over(Window.partitionBy("cohort_ms"))
        )
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def compute_peak_event_rate(
    timestamp_counts: DataFrame, window_ms: int = MINUTE_MS
) -> DataFrame:
    """Return each user's ``peak_events``: the maximum event count in any sliding window of ``window_ms``.

    ``timestamp_counts`` has the event count (``copies``) per ``user_id`` and ``timestamp``. A sweep line adds 1 at each
    event and subtracts 1 a window later; the peak is the maximum running sum. Time is split into chunks that are
    summed independently, and events near the end of a chunk are replicated into the next.
    """
    chunk_ms = 30 * window_ms
    chunk = floor_div("timestamp", chunk_ms)
    offset = pmod("timestamp", lit(chunk_ms))
    current_chunk = make_struct(chunk=chunk, offset=offset)
    next_chunk = make_struct(chunk=chunk + 1, offset=offset - chunk_ms)
    chunks = when(
        offset + window_ms > chunk_ms, array(current_chunk, next_chunk)
    ).otherwise(array(current_chunk))
    start_delta = make_struct(at=col("offset"), change=col("copies"))
    end_delta = make_struct(at=col("offset") + window_ms, change=-col("copies"))
    running_window = (
        Window.partitionBy("user_id", "chunk")
        .orderBy("at", "change")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timestamp_counts.select("user_id", "copies", inline(chunks))
        .select("user_id", "chunk", inline(array(start_delta, end_delta)))
        .withColumn("in_span", F.sum("change").over(running_window))
        .groupBy("user_id")
        .agg(F.max("in_span").alias("peak_events"))
    )


def automated_users(
    events: DataFrame,
    sessions: DataFrame,
    min_minute_events: int = 30,
    min_session_events: int = 100,
) -> DataFrame:
    """Return the users who reach either threshold, with their event volume, peak rate and share of all events.

    ``sessions`` is the session table built from ``events``. Events within a minute always share a session, so the peak
    rate is computed only for users with a large enough session.
    """
    user_totals = sessions.groupBy("user_id").agg(
        F.sum("total_events").alias("events"),
        count("*").alias("sessions"),
        F.max("total_events").alias("largest_session"),
    )
    users = Staged(user_totals, events=F.sum("events"))
    candidates = materialize(
        users.rows.filter(
            col("largest_session") >= min(min_minute_events, min_session_events)
        )
    )
    timestamp_counts = count_duplicates(
        events.filter(has_user_and_time()).select("user_id", "timestamp")
    )
    peak_rates = compute_peak_event_rate(
        skew_join(timestamp_counts, candidates, ["user_id"], "left_semi")
    )
    return (
        candidates.join(peak_rates, "user_id")
        .filter(
            (col("peak_events") >= min_minute_events)
            | (col("largest_session") >= min_session_events)
        )
        .select(
            "user_id",
            "events",
            "sessions",
            col("peak_events").alias("peak_minute_events"),
            "largest_session",
            (col("events") / (users.measures["events"] or 1)).alias("event_share"),
        )
    )


def traffic_spikes(events: DataFrame, spike_factor: float = 3) -> DataFrame:
    """Compare hourly event counts with the same hour's median over the previous seven days. Empty hours count as 0."""
    hourly_counts = (
        events.filter(col("timestamp").isNotNull())
        .groupBy(floor_div("timestamp", HOUR_MS).alias("hour"))
        .agg(count("*").alias("events"))
        .withColumn("days_ago", explode(sequence(lit(0), lit(7))))
    )
    current_count, *prior_counts = [
        F.sum(when(col("days_ago") == days, col("events")).otherwise(0))
        for days in range(8)
    ]
    volume = col("events")
    baseline = col("baseline")
    return (
        hourly_counts.groupBy(
            try_multiply(col("hour") + 24 * col("days_ago"), lit(HOUR_MS)).alias(
                "hour_ms"
            )
        )
        .agg(
            current_count.alias("events"),
            sort_array(array(*prior_counts))[3].alias("baseline"),
        )
        .filter(volume > 0)
        .withColumns(
            {
                "ratio": try_divide(volume, baseline),
                "spike": (baseline > 0) & (volume > baseline * spike_factor),
            }
        )
    )


def resolve_user_identities(events: DataFrame) -> DataFrame:
    """Group users transitively linked by shared client session ids, labelling each group by its minimum ``user_id``.

    Users sharing an id are linked to their minimum ``user_id`` rather than pairwise, so a widely shared id produces
    only one edge per user.
    """
    user_client_ids = materialize(
        events.filter(col("user_id").isNotNull())
        .select("user_id", clean_client_session_id().alias("id"))
        .distinct()
    )
    valid_ids = user_client_ids.filter(col("id").isNotNull())
    shared_ids = (
        valid_ids.groupBy("id")
        .agg(F.min("user_id").alias("a"), count("*").alias("users"))
        .filter("users > 1")
    )
    components = materialize(
        connected_components(
            skew_join(valid_ids, shared_ids, ["id"]).select(
                "a", col("user_id").alias("b")
            )
        )
    )
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = skew_join(components, groups, ["component"]).withColumnRenamed(
        "node", "user_id"
    )
    return (
        user_client_ids.select("user_id")
        .distinct()
        .join(members, "user_id", "left")
        .select(
            "user_id",
            coalesce("group_id", "user_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )
