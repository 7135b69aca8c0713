"""Business metric definitions: event counts, session engagement and conversion rate."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    try_divide,
    when,
)

from footfall.schemas import (
    EVENT_TYPES,
    SESSION_COUNT_COLUMNS,
    Vocabulary,
    EventWeights,
)

# Each duration bucket's exclusive upper bound in seconds and label, followed by the catch-all label.
DURATION_BUCKETS = ((60, "< 1 min"), (300, "1-5 min"), (1800, "5-30 min"))
LAST_DURATION_BUCKET = "> 30 min"

# Placeholder values that clients send when they have no session_id.
PLACEHOLDER_CLIENT_IDS = ("", "undefined")


def is_event_type(event_type: str) -> Column:
    """Return whether an event has exactly this type; null if its type is null."""
    return col("event_type") == event_type


def timestamp_if_type(event_type: str) -> Column:
    """Return the timestamp for events of this type, and null for all others."""
    return when(is_event_type(event_type), col("timestamp"))


def event_counts(vocabulary: Vocabulary = Vocabulary()) -> list[Column]:
    """Build count aggregates for all events and for each known type, aliased to the session table's column names."""
    counts = [
        F.count("*"),
        *[count_if(col("event_type").isin(*names)) for names in vocabulary],
    ]
    return [count.alias(name) for name, count in zip(SESSION_COUNT_COLUMNS, counts)]


def event_weight(weights: EventWeights) -> Column:
    """Return the weight for an event's type, or 0 for unknown types."""
    return coalesce(
        *[
            when(is_event_type(name), weight)
            for name, weight in zip(EVENT_TYPES, weights)
        ],
        lit(0)
    )


def weighted_event_sum(weights: EventWeights) -> Column:
    """Return the weighted sum of a session's views, cart adds and purchases."""
    return (
        col("view_count") * weights.view
        + col("addtocart_count") * weights.cart
        + col("transaction_count") * weights.purchase
    )


def build_session_id() -> Column:
    """Build a session id as ``<user_id>_<session_number>``, or just the number if ``user_id`` is null."""
    return concat_ws(
        "_", col("user_id").cast("string"), col("session_number").cast("string")
    )


def clean_client_session_id() -> Column:
    """Return the client-supplied session id, or null if it is a placeholder."""
    return when(~col("session_id").isin(*PLACEHOLDER_CLIENT_IDS), col("session_id"))


def duration_bucket(seconds: Column) -> Column:
    """Return the bucket label for a session duration. The last bucket includes exactly 30 minutes and nulls."""
    labels = [
        when(seconds < upper_bound, label) for upper_bound, label in DURATION_BUCKETS
    ]
    return coalesce(*labels, lit(LAST_DURATION_BUCKET))


def conversion_rate(purchases: Column, views: Column) -> Column:
    """Return purchases per 100 views to two places; null without views. Uses decimals for exact half-up rounding."""
    percent = try_divide(
        purchases.cast("decimal(19,0)") * 100, views.cast("decimal(19,0)")
    )
    return F.round(percent, 2).cast("double")
