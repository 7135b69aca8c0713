"""Purchase and return propensity models based on user history.

Every model trains on data before a cutoff and scores data after it. Each prediction includes the true label, so the
output can be used directly for backtesting.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    desc,
    exp,
    floor,
    lit,
    log,
    log1p,
    when,
)

from footfall.functions.clock import (
    DAY_MS,
    WEEK_MS,
    ms_between,
    floor_div,
    seconds_between,
)
from footfall.functions.frames import create_summary_df
from footfall.functions.metrics import event_counts, timestamp_if_type
from footfall.models.regression import fit_logistic, fit_ridge
from footfall.operators.sessions import (
    has_user_and_time,
    with_session_number,
    aggregate_sessions,
    build_bucket_spans,
)
from footfall.schemas import (
    CART,
    DOUBLE,
    EVENT_TYPES,
    LONG,
    PURCHASE,
    TEXT,
    build_schema,
)
from footfall.sources.storage import materialize

# Recency saturates at this many days, so a client clock set to 1970 does not produce an outlier.
LONG_ABSENCE_DAYS = 60


def _recency_feature(days: Column) -> Column:
    return log1p(days / (1 + days / LONG_ABSENCE_DAYS))


def fit_engagement_weights(
    events: DataFrame, cutoff_ms: int, horizon_ms: int = WEEK_MS
) -> DataFrame:
    """Estimate weights for views, cart adds and purchases as predictors of a later purchase within ``horizon_ms``.

    Fits a ridge regression on sessions that ended before ``cutoff_ms``, for comparison with the manually set weights.
    """
    spans = build_bucket_spans(
        events, [*event_counts(), F.min(timestamp_if_type(PURCHASE)).alias("bought_ms")]
    )
    future_window = (
        Window.partitionBy("user_id")
        .orderBy(desc("session_number"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    training_data = (
        aggregate_sessions(
            with_session_number(spans), F.min("bought_ms").alias("bought_ms")
        )
        .withColumn("next_bought_ms", F.min("bought_ms").over(future_window))
        .filter(col("session_end") < cutoff_ms)
    )
    label = when(
        ms_between("session_end", "next_bought_ms") <= horizon_ms, 1
    ).otherwise(0)
    features = [col("view_count"), col("addtocart_count"), col("transaction_count")]
    model = fit_ridge(training_data, features, label, penalty=1)

    terms = zip(["intercept", *EVENT_TYPES], [model.intercept, *model.weights])
    rows = [(term, weight, model.rows) for term, weight in terms if model.rows]
    return create_summary_df(
        events.sparkSession, rows, build_schema(term=TEXT, weight=DOUBLE, sessions=LONG)
    )


def purchase_propensity(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Predict the cart-to-purchase probability of each session whose first cart add is at or after the cutoff.

    Features are point-in-time correct as of the cart add: outcomes of the user's previous sessions, time since the
    last session, and time from session start to the cart add.
    """
    purchase_ms = timestamp_if_type(PURCHASE)
    timestamp_aggs = {
        "added_ms": (F.min, timestamp_if_type(CART)),
        "last_bought_ms": (F.max, purchase_ms),
        "last_bought_before_cutoff_ms": (
            F.max,
            when(purchase_ms < cutoff_ms, purchase_ms),
        ),
    }
    spans = build_bucket_spans(
        events,
        [
            *event_counts(),
            *[agg_fn(ts).alias(name) for name, (agg_fn, ts) in timestamp_aggs.items()],
        ],
    )
    sessions = aggregate_sessions(
        with_session_number(spans),
        *[agg_fn(name).alias(name) for name, (agg_fn, _) in timestamp_aggs.items()]
    )

    history_window = (
        Window.partitionBy("user_id")
        .orderBy("session_number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_purchase = col("transaction_count") > 0
    history_columns = {
        "earlier_purchases": count_if(has_purchase).over(history_window),
        "earlier_abandonments": count_if(
            col("added_ms").isNotNull() & ~has_purchase
        ).over(history_window),
        "last_left_ms": F.max("session_end").over(history_window),
    }
    cart_sessions = materialize(
        sessions.withColumns(history_columns).filter(col("added_ms").isNotNull())
    )

    days_inactive = coalesce(
        ms_between("last_left_ms", "session_start") / DAY_MS, lit(0)
    )
    features = [
        log1p("earlier_purchases"),
        log1p("earlier_abandonments"),
        log("session_number"),
        _recency_feature(days_inactive),
        log1p(seconds_between("session_start", "added_ms")),
    ]
    added_ms = col("added_ms")
    purchased_before_cutoff = (
        coalesce("last_bought_before_cutoff_ms", added_ms) > added_ms
    )
    model = fit_logistic(
        cart_sessions.filter(added_ms < cutoff_ms), features, purchased_before_cutoff
    )
    return cart_sessions.filter(added_ms >= cutoff_ms).select(
        "user_id",
        "added_ms",
        (coalesce("last_bought_ms", added_ms) > added_ms).alias("purchased"),
        model.probability(features).alias("probability"),
    )


def return_propensity(
    events: DataFrame, cutoff_ms: int, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user seen before the cutoff returns within ``horizon_days`` of it.

    The model trains on a snapshot taken one horizon earlier, so all labels are observed before the cutoff. Features
    are the days since the last visit and an exponentially decayed count of active days.
    """
    user_days = materialize(
        events.filter(
            has_user_and_time() & (col("timestamp") < cutoff_ms + horizon_days * DAY_MS)
        )
        .groupBy(
            "user_id",
            floor_div(floor(ms_between(lit(cutoff_ms), "timestamp")), DAY_MS).alias(
                "day"
            ),
        )
        .agg(F.max("timestamp").alias("seen_ms"))
    )

    def build_user_snapshot(as_of_day: int) -> DataFrame:
        is_past = col("day") < as_of_day
        days_ago = ms_between("seen_ms", lit(cutoff_ms + as_of_day * DAY_MS)) / DAY_MS
        users = user_days.groupBy("user_id").agg(
            F.max(when(is_past, col("seen_ms"))).alias("last_seen_ms"),
            bool_or(col("day").between(as_of_day, as_of_day + horizon_days - 1)).alias(
                "returned"
            ),
            F.min(when(is_past, days_ago)).alias("days_away"),
            F.sum(when(is_past, exp(-days_ago / horizon_days))).alias("activity"),
        )
        return users.filter(col("last_seen_ms").isNotNull())

    features = [_recency_feature(col("days_away")), log1p("activity")]
    model = fit_logistic(
        materialize(build_user_snapshot(-horizon_days)), features, col("returned")
    )
    return build_user_snapshot(0).select(
        "user_id",
        "last_seen_ms",
        "returned",
        model.probability(features).alias("probability"),
    )
