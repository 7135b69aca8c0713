"""Reports over a session table. Input rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    try_multiply,
    when,
)

from footfall.functions.clock import (
    DAY_MS,
    HOUR_MS,
    SECOND_MS,
    floor_div,
    floor_to_multiple,
)
from footfall.functions.frames import make_struct
from footfall.functions.metrics import conversion_rate, duration_bucket
from footfall.operators.skew import skew_join, with_running_aggregates
from footfall.sources.storage import materialize


def _event_count_aggs() -> list[Column]:
    return [
        F.sum(name).alias(name)
        for name in ("view_count", "addtocart_count", "transaction_count")
    ]


def _funnel_aggs() -> list[Column]:
    views = F.sum("view_count")
    purchases = F.sum("transaction_count")
    return [
        views.alias("total_views"),
        F.sum("addtocart_count").alias("total_atc"),
        purchases.alias("total_purchases"),
        conversion_rate(purchases, views).alias("conversion_rate"),
    ]


def compute_user_totals(sessions: DataFrame) -> DataFrame:
    """Aggregate session count, average duration in seconds, purchases, cart adds and views per user."""
    return sessions.groupBy("user_id").agg(
        count("*").alias("total_sessions"),
        avg("session_duration_seconds").alias("avg_duration"),
        F.sum("transaction_count").alias("total_purchases"),
        F.sum("addtocart_count").alias("total_atc"),
        F.sum("view_count").alias("total_views"),
    )


def top_users(sessions: DataFrame, k: int = 10) -> DataFrame:
    """Return totals for the ``k`` users with the most purchases, with ties broken by ascending user ID."""
    return (
        compute_user_totals(sessions)
        .orderBy(desc("total_purchases"), asc_nulls_last("user_id"))
        .limit(k)
    )


def duration_distribution(sessions: DataFrame) -> DataFrame:
    """Count sessions per duration bucket, sorted by count descending."""
    return (
        sessions.groupBy(
            duration_bucket(col("session_duration_seconds")).alias("bucket")
        )
        .agg(count("*").alias("sessions"))
        .orderBy(desc("sessions"), "bucket")
    )


def conversion_funnel(sessions: DataFrame) -> DataFrame:
    """Return one row with total views, cart adds, purchases and conversion rate. Funnel step order is not enforced."""
    return sessions.agg(*_funnel_aggs())


def funnel_by_duration(sessions: DataFrame) -> DataFrame:
    """Compute the conversion funnel per duration bucket, plus an ``all`` rollup row."""
    return (
        sessions.groupBy(
            duration_bucket(col("session_duration_seconds")).alias("bucket")
        )
        .agg(count("*").alias("sessions"), *_event_count_aggs())
        .rollup("bucket")
        .agg(F.sum("sessions").alias("sessions"), *_funnel_aggs())
        .filter(col("sessions") > 0)
        .fillna("all", ["bucket"])
    )


def funnel_by_traffic(sessions: DataFrame, automated_users: DataFrame) -> DataFrame:
    """Compute the conversion funnel for ``automated_users`` (one row per user) and all other users (``shoppers``)."""
    users = sessions.groupBy("user_id").agg(
        count("*").alias("sessions"), *_event_count_aggs()
    )
    labels = automated_users.select("user_id", lit("automated").alias("traffic"))
    return (
        users.join(labels, "user_id", "left")
        .fillna("shoppers", ["traffic"])
        .groupBy("traffic")
        .agg(
            count("*").alias("users"),
            F.sum("sessions").alias("sessions"),
            *_funnel_aggs()
        )
    )


def engaged_sessions(
    sessions: DataFrame,
    as_of_ms: int,
    min_score: float = 0.8,
    days: int = 7,
    score: str = "engagement_score",
) -> DataFrame:
    """Return sessions that started in the ``days`` before ``as_of_ms`` and score strictly above ``min_score``."""
    start = col("session_start")
    return sessions.filter(
        (col(score) > min_score)
        & (start >= as_of_ms - days * DAY_MS)
        & (start < as_of_ms)
    )


def run_counts(sessions: DataFrame) -> DataFrame:
    """Return one row with the total event count and session count."""
    return sessions.agg(
        coalesce(F.sum("total_events"), lit(0)).alias("event_count"),
        count("*").alias("session_count"),
    )


def build_daily_report(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, bounces, converting sessions, duration and score by UTC session start date.

    The median is exact and derived from a cumulative duration histogram, so no single task has to hold a full day.
    """
    session_metrics = materialize(
        sessions.select(
            floor_to_multiple("session_start", DAY_MS).alias("day_ms"),
            "user_id",
            (col("session_end") - col("session_start")).alias("duration_ms"),
            (col("total_events") == 1).alias("bounce"),
            (col("transaction_count") > 0).alias("buying"),
            "engagement_score",
        )
    )
    daily_stats = session_metrics.groupBy("day_ms").agg(
        count("*").alias("sessions"),
        count_distinct("user_id").alias("users"),
        count_if("bounce").alias("bounces"),
        count_if("buying").alias("buying_sessions"),
        (F.sum("duration_ms") / count("*") / SECOND_MS).alias("avg_duration"),
        avg("engagement_score").alias("avg_score"),
    )
    histogram = with_running_aggregates(
        session_metrics.groupBy("day_ms", "duration_ms").agg(count("*").alias("equal")),
        keys=["day_ms"],
        chunk=floor_div("duration_ms", 10 * SECOND_MS),
        order=["duration_ms"],
        totals={"up_to": (F.sum, col("equal"))},
        inclusive=True,
    )
    is_median_bin = col("sessions").between(
        2 * (col("up_to") - col("equal")), 2 * col("up_to")
    )
    medians = (
        skew_join(histogram, daily_stats, ["day_ms"])
        .filter(is_median_bin)
        .groupBy(*daily_stats.columns)
        .agg((avg("duration_ms") / SECOND_MS).alias("median_duration"))
    )
    return medians.select(
        "day_ms",
        "sessions",
        "users",
        "bounces",
        "buying_sessions",
        "avg_duration",
        "median_duration",
        "avg_score",
    )


def concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """Compute session starts, peak concurrency and the earliest peak time for each hour in which a session starts.

    Session start and end times are inclusive. In every hour it overlaps, a session emits +1 at its first millisecond
    and -1 just after its last, so each hour's running sum gives the concurrency independently of other hours.
    """
    hour = col("hour")
    first_hour = floor_div("session_start", HOUR_MS)
    last_hour = floor_div("session_end", HOUR_MS)
    start_offset = when(
        hour == first_hour, pmod("session_start", lit(HOUR_MS))
    ).otherwise(0)
    end_offset = when(
        hour == last_hour, pmod("session_end", lit(HOUR_MS)) + 1
    ).otherwise(HOUR_MS)
    deltas = array(
        make_struct(offset_ms=start_offset, change=1, started=hour == first_hour),
        make_struct(offset_ms=end_offset, change=-1, started=False),
    )
    concurrency = (
        sessions.withColumn("hour", explode(sequence(first_hour, last_hour)))
        .select("hour", inline(deltas))
        .groupBy("hour", "offset_ms")
        .agg(F.sum("change").alias("change"), count_if("started").alias("started"))
        .withColumn(
            "open",
            F.sum("change").over(Window.partitionBy("hour").orderBy("offset_ms")),
        )
    )
    hour_ms = try_multiply(hour, lit(HOUR_MS))
    earliest_peak_key = col("open") * HOUR_MS - col("offset_ms")
    return (
        concurrency.groupBy("hour")
        .agg(
            hour_ms.alias("hour_ms"),
            F.sum("started").alias("started"),
            F.max("open").alias("peak_open"),
            (hour_ms + max_by("offset_ms", earliest_peak_key)).alias("peak_at_ms"),
        )
        .filter(col("started") > 0)
        .drop("hour")
    )
