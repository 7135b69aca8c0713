"""Item conversion, cart abandonment and time-to-purchase metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    lit,
    try_multiply,
    when,
)

from footfall.functions.clock import (
    DAY_MS,
    WEEK_MS,
    ms_between,
    floor_div,
    seconds_between,
)
from footfall.functions.metrics import (
    conversion_rate,
    event_counts,
    is_event_type,
    build_session_id,
    timestamp_if_type,
)
from footfall.operators.panels import item_ranking_order, count_item_events
from footfall.operators.sessions import (
    SESSION_KEY,
    join_by_bucket,
    filter_complete_events,
    build_session_index,
)
from footfall.operators.skew import (
    count_duplicates,
    skew_join,
    top_k_per_group,
    with_running_aggregates,
)
from footfall.schemas import CART, PURCHASE, VIEW
from footfall.sources.storage import materialize


def item_conversion(events: DataFrame) -> DataFrame:
    """Compute views, cart adds, purchases, distinct viewers and buyers, and conversion rate per item."""
    has_user = col("user_id").isNotNull()
    views = F.sum("view_count")
    purchases = F.sum("transaction_count")
    return (
        events.filter(col("item_id").isNotNull())
        .groupBy("item_id", "user_id")
        .agg(*event_counts())
        .groupBy("item_id")
        .agg(
            views.alias("views"),
            F.sum("addtocart_count").alias("cart_adds"),
            purchases.alias("purchases"),
            count_if(has_user & (col("view_count") > 0)).alias("viewers"),
            count_if(has_user & (col("transaction_count") > 0)).alias("buyers"),
            conversion_rate(purchases, views).alias("conversion_rate"),
        )
    )


def daily_top_items(events: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's ``k`` most-viewed items, with their views and rank on the previous day.

    To avoid ranking all items, a top item's previous rank is computed as one plus the number of items ahead of it.
    """
    timestamped_events = events.filter(col("timestamp").isNotNull())
    counts = materialize(
        count_item_events(
            timestamped_events, floor_div("timestamp", DAY_MS).alias("day")
        )
    )
    previous_counts = counts.withColumn("day", col("day") + 1)
    top_items = top_k_per_group(counts, ["day"], item_ranking_order(), k).join(
        previous_counts.withColumnRenamed("views", "previous_views"),
        ["day", "item_id"],
        "left",
    )
    comparison_items = previous_counts.toDF("day", "rival_id", "rival_views")
    ranks_higher = (col("rival_views") > col("previous_views")) | (
        (col("rival_views") == col("previous_views"))
        & (col("rival_id") < col("item_id"))
    )
    previous_ranks = (
        skew_join(
            comparison_items,
            top_items.filter(col("previous_views").isNotNull()),
            ["day"],
        )
        .groupBy("day", "place")
        .agg((count_if(ranks_higher) + 1).alias("previous_place"))
    )
    return top_items.join(previous_ranks, ["day", "place"], "left").select(
        try_multiply("day", lit(DAY_MS)).alias("day_ms"),
        "place",
        "item_id",
        "views",
        coalesce("previous_views", lit(0)).alias("previous_views"),
        "previous_place",
    )


def abandoned_carts(events: DataFrame, recovery_ms: int = WEEK_MS) -> DataFrame:
    """Find items left in each session's cart, with the time of the user's next purchase if within ``recovery_ms``."""
    sessionized_events = join_by_bucket(
        count_duplicates(filter_complete_events(events, CART, PURCHASE)),
        build_session_index(events),
    )
    later_sessions_window = (
        Window.partitionBy("user_id", "item_id")
        .orderBy(desc("session_number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_recovered = ms_between("last_added_ms", "next_bought_ms") <= recovery_ms
    return (
        sessionized_events.groupBy(*SESSION_KEY, "item_id")
        .agg(
            F.sum(when(is_event_type(CART), col("copies"))).alias("cart_adds"),
            F.max(timestamp_if_type(CART)).alias("last_added_ms"),
            F.min(timestamp_if_type(PURCHASE)).alias("first_bought_ms"),
            F.max(timestamp_if_type(PURCHASE)).alias("last_bought_ms"),
        )
        .withColumn(
            "next_bought_ms", F.min("first_bought_ms").over(later_sessions_window)
        )
        .filter(col("cart_adds") > 0)
        .filter(
            col("last_bought_ms").isNull()
            | (col("last_bought_ms") < col("last_added_ms"))
        )
        .select(
            "user_id",
            build_session_id().alias("session_id"),
            "item_id",
            "cart_adds",
            "last_added_ms",
            when(is_recovered, col("next_bought_ms")).alias("recovered_ms"),
        )
    )


def match_cart_adds_to_purchases(events: DataFrame, within_ms: int) -> DataFrame:
    """Return distinct cart adds with ``purchased_ms``, the user's next purchase of the item within ``within_ms``."""
    events_by_timestamp = (
        filter_complete_events(events, CART, PURCHASE)
        .groupBy("user_id", "item_id", "timestamp")
        .agg(
            bool_or(is_event_type(CART)).alias("added"),
            F.min(timestamp_if_type(PURCHASE)).alias("purchased_ms"),
        )
        .withColumn("backwards", bitwise_not("timestamp"))
    )
    with_next_purchase = with_running_aggregates(
        events_by_timestamp,
        keys=["user_id", "item_id"],
        chunk=floor_div("backwards", within_ms),
        order=["backwards"],
        totals={"purchased_ms": (F.min, col("purchased_ms"))},
        inclusive=True,
    )
    return with_next_purchase.filter("added").select(
        "user_id",
        "item_id",
        col("timestamp").alias("added_ms"),
        when(
            ms_between("timestamp", "purchased_ms") <= within_ms, col("purchased_ms")
        ).alias("purchased_ms"),
    )


def time_to_purchase(events: DataFrame) -> DataFrame:
    """Compute the views, seconds and sessions from first view to first purchase for each user and purchased item."""
    join_keys = ["user_id", "item_id"]
    purchases = materialize(
        filter_complete_events(events, PURCHASE)
        .groupBy(*join_keys)
        .agg(F.min("timestamp").alias("purchase_ms"))
    )
    views = skew_join(
        count_duplicates(filter_complete_events(events, VIEW).drop("event_type")),
        purchases,
        join_keys,
        "left_semi",
    )
    pre_purchase_views = (
        skew_join(views, purchases, join_keys)
        .filter(col("timestamp") <= col("purchase_ms"))
        .groupBy(*join_keys)
        .agg(
            F.sum("copies").alias("views_before"),
            F.min("timestamp").alias("first_view_ms"),
        )
    )
    session_index = build_session_index(events)
    journeys = purchases.join(pre_purchase_views, join_keys, "left")
    journeys = join_by_bucket(
        journeys,
        session_index.withColumnRenamed("session_number", "last_session"),
        "purchase_ms",
    )
    journeys = join_by_bucket(
        journeys,
        session_index.withColumnRenamed("session_number", "first_session"),
        "first_view_ms",
    )
    return journeys.select(
        *join_keys,
        "purchase_ms",
        coalesce("views_before", lit(0)).alias("views_before"),
        "first_view_ms",
        seconds_between("first_view_ms", "purchase_ms").alias("seconds_to_purchase"),
        (col("last_session") - col("first_session") + 1).alias("sessions_spanned"),
    )
