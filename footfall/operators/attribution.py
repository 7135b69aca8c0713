"""Attribute purchases to the views that preceded them.

A purchase's *touchpoints* are the user's views in its lookback window. Joining purchases to views would be quadratic
for a heavy user. Instead, each user's views are indexed in time order, so a purchase's touchpoints form a range of
positions. A running sum over the range boundaries then gives every view its credit from all purchases at once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    struct,
    try_subtract,
    when,
)

from footfall.functions.clock import DAY_MS, HOUR_MS, floor_div
from footfall.functions.frames import make_struct
from footfall.operators.sessions import filter_complete_events
from footfall.operators.skew import count_duplicates, skew_join, with_running_aggregates
from footfall.schemas import PURCHASE, VIEW
from footfall.sources.storage import materialize

_VIEWS_PER_CHUNK = 10_000

# Timeline row types. Their order breaks timestamp ties so that the lookback window is inclusive at both ends.
_OPENS, _VIEWED, _CLOSES = 0, 1, 2


def purchase_attribution(events: DataFrame, lookback_ms: int = DAY_MS) -> DataFrame:
    """Compute first-touch, last-touch and linear (equal-credit) purchase attribution per item."""
    timeline = materialize(_build_indexed_timeline(events, lookback_ms))
    is_view = col("kind") == _VIEWED
    ranges = materialize(_get_touchpoint_ranges(timeline.filter(~is_view)))
    last_touches = ranges.select(
        col("last_item_id").alias("item_id"), col("copies").alias("last_touch")
    )
    return (
        _assign_view_credit(timeline.filter(is_view), ranges)
        .unionByName(last_touches, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            *[
                F.sum(credit).alias(credit)
                for credit in ("first_touch", "last_touch", "equal_credit")
            ]
        )
        .fillna(0)
    )


def _build_indexed_timeline(events: DataFrame, lookback_ms: int) -> DataFrame:
    """Build a timeline of views near a purchase and lookback boundaries, where ``position`` counts preceding views.

    A boundary row takes the ``item_id`` of the last view before it.
    """
    purchases = materialize(
        count_duplicates(
            filter_complete_events(events, PURCHASE).select("user_id", "timestamp")
        )
    )

    # Periods are as long as the lookback window, so a purchase needs only its own period and the previous one.
    period = floor_div("timestamp", lookback_ms)
    lookback_periods = purchases.select(
        "user_id", explode(array(period - 1, period)).alias("period")
    ).distinct()
    all_views = count_duplicates(
        filter_complete_events(events, VIEW)
        .drop("event_type")
        .withColumn("period", period)
    )
    views = skew_join(
        all_views, lookback_periods, lookback_periods.columns, "left_semi"
    ).withColumn("kind", lit(_VIEWED))

    window_start_ms = coalesce(
        try_subtract("timestamp", lit(lookback_ms)), lit(-(2**63))
    )
    window_bounds = array(
        make_struct(timestamp=window_start_ms, kind=_OPENS),
        make_struct(timestamp=col("timestamp"), kind=_CLOSES),
    )
    boundaries = purchases.select(
        "user_id",
        "copies",
        col("timestamp").alias("purchase_ms"),
        inline(window_bounds),
    )

    is_view = col("kind") == _VIEWED
    timeline = with_running_aggregates(
        views.unionByName(boundaries, allowMissingColumns=True),
        keys=["user_id"],
        chunk=floor_div("timestamp", HOUR_MS),
        order=["timestamp", "kind", "item_id"],
        totals={
            "position": (F.sum, when(is_view, col("copies"))),
            "last_view": (F.max, when(is_view, struct("timestamp", "item_id"))),
        },
    )
    return timeline.select(
        "user_id",
        "kind",
        "purchase_ms",
        "copies",
        coalesce("position", lit(0)).alias("position"),
        coalesce("item_id", "last_view.item_id").alias("item_id"),
    )


def _get_touchpoint_ranges(boundaries: DataFrame) -> DataFrame:
    """Return the half-open position range ``[first, beyond)`` per user and purchase time, dropping empty ranges."""
    return (
        boundaries.groupBy("user_id", "purchase_ms")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("beyond"),
            F.max("copies").alias("copies"),
            F.max(when(col("kind") == _CLOSES, col("item_id"))).alias("last_item_id"),
        )
        .filter(col("beyond") > col("first"))
    )


def _assign_view_credit(views: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the views in any touchpoint range, with their first-touch count and linear credit across all purchases."""
    copies = col("copies")

    def make_boundary_delta(position_col: str, sign: int) -> Column:
        credit_per_view = copies / (col("beyond") - col("first"))
        return make_struct(
            position=col(position_col),
            purchases=sign * copies,
            credit_per_view=sign * credit_per_view,
        )

    deltas = (
        ranges.select(
            "user_id",
            inline(
                array(
                    make_boundary_delta("first", 1), make_boundary_delta("beyond", -1)
                )
            ),
        )
        .unionByName(views, allowMissingColumns=True)
        .groupBy("user_id", "position")
        .agg(
            F.max("item_id").alias("item_id"),
            F.max(copies).alias("copies"),
            F.sum(greatest("purchases", lit(0))).alias("first_touch"),
            F.sum("purchases").alias("purchases"),
            F.sum("credit_per_view").alias("credit_per_view"),
        )
    )
    running_totals = with_running_aggregates(
        deltas,
        keys=["user_id"],
        chunk=floor_div("position", _VIEWS_PER_CHUNK),
        order=["position"],
        totals={name: (F.sum, col(name)) for name in ("purchases", "credit_per_view")},
        inclusive=True,
    )
    equal_credit = (copies * col("credit_per_view")).alias("equal_credit")
    return running_totals.filter(col("purchases") > 0).select(
        "item_id", "first_touch", equal_credit
    )
