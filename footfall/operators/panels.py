"""Batch aggregations for the dashboard panels. See ``streaming.panels`` for the streaming equivalents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, count_distinct, desc

from footfall.functions.clock import SECOND_MS, floor_to_multiple
from footfall.functions.metrics import is_event_type
from footfall.operators.sketches import estimate_users, user_sketch
from footfall.operators.skew import grand_total
from footfall.schemas import VIEW

TRAFFIC_BUCKET_MS = 10 * SECOND_MS


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events by raw ``event_type``, so that misspelled and null types appear as separate groups."""
    return events.groupBy("event_type").agg(count("*").alias("events"))


def event_type_breakdown(events: DataFrame) -> DataFrame:
    """Return each event type's count and ``share`` of all events."""
    counts = count_events_by_type(events)
    return counts.withColumn("share", col("events") / grand_total(counts, "events"))


def events_over_time(
    events: DataFrame, bucket_ms: int = TRAFFIC_BUCKET_MS
) -> DataFrame:
    """Count events per event-time bucket, omitting empty buckets and events with a null timestamp."""
    return (
        events.filter(col("timestamp").isNotNull())
        .groupBy(floor_to_multiple("timestamp", bucket_ms).alias("bucket_start_ms"))
        .agg(count("*").alias("events"))
    )


def unique_users(events: DataFrame, approx: bool = False) -> DataFrame:
    """Count distinct users. If ``approx`` is set, estimate the count with a sketch to avoid shuffling user IDs."""
    user_count = (
        estimate_users(user_sketch(), count("user_id"))
        if approx
        else count_distinct("user_id")
    )
    return events.agg(user_count.alias("unique_users"))


def count_item_events(
    events: DataFrame, *group_cols: Column, event_type: str = VIEW
) -> DataFrame:
    """Count events of the given type, grouped by item and any additional ``group_cols``."""
    return (
        events.filter(is_event_type(event_type) & col("item_id").isNotNull())
        .groupBy(*group_cols, "item_id")
        .agg(count("*").alias("views"))
    )


def item_ranking_order() -> list[Column]:
    """Return the sort order for all item rankings: views descending, with ties broken by ascending item ID."""
    return [desc("views"), asc("item_id")]


def top_items(events: DataFrame, k: int = 10, event_type: str = VIEW) -> DataFrame:
    """Return the top ``k`` items by number of ``event_type`` events (views by default)."""
    return (
        count_item_events(events, event_type=event_type)
        .orderBy(*item_ranking_order())
        .limit(k)
    )
