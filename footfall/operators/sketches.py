"""Approximate aggregations using mergeable, bounded-size sketches, where an exact result would shuffle every id."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
)

from footfall.functions.clock import DAY_MS, floor_to_multiple, week_start
from footfall.functions.frames import make_struct
from footfall.operators.sessions import has_user_and_time
from footfall.schemas import BYTES, EVENT_TYPES, LONG, build_schema

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
SKETCH_BITS = 14

DAILY_USERS_SCHEMA = build_schema(day_ms=LONG, events=LONG, sketch=BYTES)
PERCENTILES = (25, 50, 75, 90, 95, 99)


def user_sketch() -> Column:
    """Aggregate a group's ``user_id`` values into a HyperLogLog sketch."""
    return hll_sketch_agg("user_id", SKETCH_BITS)


def estimate_users(sketch: Column, event_count: Column) -> Column:
    """Estimate the distinct users in a sketch, capped at the number of events it was built from."""
    return least(hll_sketch_estimate(sketch), event_count)


def build_daily_user_sketches(events: DataFrame) -> DataFrame:
    """Compute the event count and user sketch for each UTC day of event time."""
    return (
        events.filter(has_user_and_time())
        .groupBy(floor_to_multiple("timestamp", DAY_MS).alias("day_ms"))
        .agg(count("*").alias("events"), user_sketch().alias("sketch"))
    )


def estimate_users_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated users per day, per week (starting Monday) and overall.

    A day may have several sketches, so late events can be appended to a stored table without rebuilding it.
    """
    periods = {
        "day": col("day_ms"),
        "week": week_start("day_ms"),
        "all": lit(0).cast("long"),
    }
    period_structs = [
        make_struct(grain=grain, period_ms=start) for grain, start in periods.items()
    ]
    event_count = F.sum("events")
    return (
        daily_sketches.select(inline(array(*period_structs)), "events", "sketch")
        .groupBy("grain", "period_ms")
        .agg(
            event_count.alias("events"),
            estimate_users(hll_union_agg("sketch"), event_count).alias("unique_users"),
        )
    )


def estimate_item_reach(events: DataFrame) -> DataFrame:
    """Count events and estimate distinct users per item and known event type, ignoring null users and items."""
    return (
        events.filter(col("event_type").isin(*EVENT_TYPES))
        .filter(col("user_id").isNotNull() & col("item_id").isNotNull())
        .groupBy("item_id", "event_type")
        .agg(
            count("*").alias("events"),
            estimate_users(user_sketch(), count("*")).alias("users"),
        )
    )


def estimate_session_quantiles(
    sessions: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate percentiles of session duration, size and score, with a rank error of at most ``1 / accuracy``."""
    measures = {
        "duration_seconds": col("session_duration_seconds"),
        "total_events": col("total_events").cast("double"),
        "engagement_score": col("engagement_score"),
    }
    probabilities = [percentile / 100 for percentile in percentiles]
    summary = sessions.agg(
        count("*").alias("sessions"),
        *[
            percentile_approx(value, probabilities, accuracy).alias(name)
            for name, value in measures.items()
        ],
    )
    return (
        summary.unpivot("sessions", list(measures), "measure", "estimates")
        .select(
            "measure", "sessions", posexplode("estimates").alias("position", "estimate")
        )
        .select(
            "measure",
            get(lit(list(percentiles)), "position").alias("percentile"),
            "sessions",
            "estimate",
        )
    )


def find_heavy_hitters(
    events: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find, in one pass, the users and items with at least ``min_share`` of the events where that id is non-null.

    The count error is below ``tolerance`` of the total, and no key below ``min_share - tolerance`` is reported. A
    frequent-items sketch with m counters has an error of at most 3.5 / m of the total, so m is chosen to keep the
    error within half the tolerance.
    """
    cutoff = min_share - tolerance / 2
    k = math.ceil(2 / cutoff)
    num_counters = math.ceil(7 / tolerance)
    top_k = call_function("approx_top_k", col("key_id"), lit(k), lit(num_counters))
    return (
        events.select(col("user_id").alias("user"), col("item_id").alias("item"))
        .unpivot([], ["user", "item"], "key_kind", "key_id")
        .filter(col("key_id").isNotNull())
        .groupBy("key_kind")
        .agg(top_k.alias("leaders"), count("*").alias("total"))
        .select("key_kind", inline("leaders").alias("key_id", "events"), "total")
        .filter(col("events") >= col("total") * cutoff)
    )
