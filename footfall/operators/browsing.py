"""Item-to-item navigation analysis within sessions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lead,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from footfall.functions.clock import SECOND_MS, ms_between
from footfall.functions.frames import constant_array, make_struct
from footfall.functions.metrics import is_event_type, timestamp_if_type
from footfall.operators.graphs import propagate
from footfall.operators.sessions import (
    SESSION_KEY,
    BUCKET_KEY,
    SORT_BUCKET_MS,
    filter_complete_events,
    has_user_and_time,
    with_session_number,
    time_bucket,
    build_bucket_spans,
)
from footfall.operators.skew import (
    count_duplicates,
    skew_join,
    split_hot_keys,
    top_k_per_group,
)
from footfall.schemas import PURCHASE, SESSION_GAP_MS, VIEW
from footfall.sources.storage import Staged, materialize


def build_view_sequence(events: DataFrame) -> DataFrame:
    """Return one row per distinct item view, sequenced within its session by timestamp and then item ID.

    ``copies`` counts identical events, ``is_entry`` flags the session's first view, ``next_item_id`` and ``next_ms``
    describe the next view, and ``first_purchase_ms`` is the timestamp of the session's first purchase.

    Views are sorted per user and time bucket (``slot``) rather than per session, because crawler sessions are
    unbounded. Each bucket span stores its first view, which is the successor of the previous bucket's last view.
    """
    bucket_window = Window.partitionBy(*BUCKET_KEY).orderBy("timestamp", "item_id")
    views = (
        count_duplicates(filter_complete_events(events, VIEW).drop("event_type"))
        .withColumn("slot", time_bucket("timestamp", SORT_BUCKET_MS))
        .withColumns(
            {
                "next_ms": lead("timestamp").over(bucket_window),
                "next_item_id": lead("item_id").over(bucket_window),
            }
        )
    )
    # The window already partitioned and sorted the views by bucket, so the join does not shuffle or sort them again.
    return views.join(_build_slot_context(events), list(BUCKET_KEY), "left").select(
        *SESSION_KEY,
        "timestamp",
        "item_id",
        "copies",
        struct("timestamp", "item_id").eqNullSafe(col("entry_view")).alias("is_entry"),
        coalesce("next_item_id", "view_after_slot.item_id").alias("next_item_id"),
        coalesce("next_ms", "view_after_slot.timestamp").alias("next_ms"),
        "first_purchase_ms",
    )


def _build_slot_context(events: DataFrame) -> DataFrame:
    """Return the session-level context for each user and time bucket that contains views."""
    view = when(
        is_event_type(VIEW) & col("item_id").isNotNull(), struct("timestamp", "item_id")
    )
    aggs = [
        F.min(view).alias("first_view"),
        F.min(timestamp_if_type(PURCHASE)).alias("first_purchase_ms"),
    ]
    session_window = Window.partitionBy(*SESSION_KEY).orderBy("slot")
    full_session_window = session_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        with_session_number(build_bucket_spans(events, aggs, SORT_BUCKET_MS))
        .withColumn(
            "first_purchase_ms", F.min("first_purchase_ms").over(full_session_window)
        )
        .filter(col("first_view").isNotNull())
        .select(
            *BUCKET_KEY,
            "session_number",
            "first_purchase_ms",
            when(lag("slot").over(session_window).isNull(), col("first_view")).alias(
                "entry_view"
            ),
            lead("first_view").over(session_window).alias("view_after_slot"),
        )
    )


def count_item_transitions(view_sequence: DataFrame) -> DataFrame:
    """Count the transitions from each ``item_id`` to a different ``next_item_id``."""
    transitions = view_sequence.filter(col("next_item_id") != col("item_id"))
    return transitions.groupBy("item_id", "next_item_id").agg(count("*").alias("moves"))


def get_distinct_transitions(events: DataFrame) -> DataFrame:
    """Return each user's distinct transitions between different items, with the per-user count in ``user_moves``.

    A typical user's events are shuffled once and processed in a single task. Only hot keys, the few users with too
    many events for one task, are sorted per bucket by :func:`build_view_sequence`, which requires several shuffles.
    """
    viewed_item = when(is_event_type(VIEW), col("item_id")).alias("item_id")
    regular_events, hot_events = split_hot_keys(
        events.filter(has_user_and_time()).select("user_id", "timestamp", viewed_item),
        "user_id",
    )
    transitions = _extract_transitions(
        _views_with_next_item(regular_events)
    ).withColumn("user_moves", count("*").over(Window.partitionBy("user_id")))
    if hot_events is None:
        return transitions
    hot_transitions = materialize(
        _extract_transitions(
            build_view_sequence(hot_events.withColumn("event_type", lit(VIEW)))
        )
    )
    totals = hot_transitions.groupBy("user_id").agg(count("*").alias("user_moves"))
    return transitions.unionByName(
        skew_join(hot_transitions, materialize(totals), ["user_id"])
    )


def _views_with_next_item(events: DataFrame) -> DataFrame:
    """Return views with the ``next_item_id`` in the same session. Events without an item only extend the session."""
    user_window = Window.partitionBy("user_id").orderBy("timestamp", "item_id")
    starts_session = ms_between("previous_ms", "timestamp") > SESSION_GAP_MS
    has_next_in_session = lead("session_number").over(user_window) == col(
        "session_number"
    )
    return (
        events.withColumn("previous_ms", lag("timestamp").over(user_window))
        .withColumn("session_number", count_if(starts_session).over(user_window))
        .filter(col("item_id").isNotNull())
        .withColumn(
            "next_item_id", when(has_next_in_session, lead("item_id").over(user_window))
        )
    )


def _extract_transitions(view_sequence: DataFrame) -> DataFrame:
    transitions = view_sequence.filter(col("next_item_id") != col("item_id"))
    return transitions.select("user_id", "item_id", "next_item_id").distinct()


def item_visit_stats(events: DataFrame) -> DataFrame:
    """Compute views, session entries and exits, single-view sessions and average dwell time per item."""
    is_exit = col("next_ms").isNull()
    dwell_ms = F.sum(coalesce(col("next_ms") - col("timestamp"), lit(0)))
    return (
        build_view_sequence(events)
        .groupBy("item_id")
        .agg(
            F.sum("copies").alias("views"),
            count_if("is_entry").alias("entries"),
            count_if(is_exit).alias("exits"),
            count_if(col("is_entry") & is_exit & (col("copies") == 1)).alias(
                "sole_views"
            ),
            (
                try_divide(dwell_ms, F.sum("copies") - count_if(is_exit)) / SECOND_MS
            ).alias("avg_dwell_seconds"),
        )
    )


def viewed_next(events: DataFrame, k: int = 5) -> DataFrame:
    """Return each item's ``k`` most frequent next items, with their share of its outgoing transitions."""
    transitions = count_item_transitions(build_view_sequence(events))
    totals = transitions.groupBy("item_id").agg(F.sum("moves").alias("moves_out"))
    return (
        top_k_per_group(transitions, ["item_id"], [desc("moves"), "next_item_id"], k)
        .join(totals, "item_id")
        .select(
            "item_id",
            "place",
            "next_item_id",
            "moves",
            (col("moves") / col("moves_out")).alias("share"),
        )
    )


def compute_item_pagerank(
    events: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each viewed item's transition counts and PageRank ``score`` in the transition graph.

    Each iteration redistributes the mass lost to damping or dangling nodes uniformly over all items. The result is
    therefore a weighted sum of the uniform vector propagated for 0, 1, 2, ... steps. Only that vector is propagated
    through the graph, and the weights are derived from the mass remaining after each step.
    """
    successor = nullif("next_item_id", "item_id").alias("next_item_id")
    transitions = materialize(
        build_view_sequence(events)
        .groupBy("item_id", successor)
        .agg(count("*").alias("moves"))
    )
    items = Staged(_count_transitions_per_item(transitions))
    links = skew_join(
        transitions.filter(col("next_item_id").isNotNull()), items.rows, ["item_id"]
    ).select(
        col("item_id").alias("source"),
        col("next_item_id").alias("node"),
        (damping * col("moves") / col("moves_out")).alias("weight"),
    )
    uniform_mass = items.rows.select(
        col("item_id").alias("node"), lit(1 / max(items.count, 1)).alias("value")
    )
    propagated_mass = propagate(links, uniform_mass, iterations)

    mass_by_step = dict(propagated_mass.groupBy("step").sum("value").collect())
    weights = [1.0]
    for _ in range(iterations):
        weights = [
            1
            - sum(
                weight * mass_by_step.get(step, 0)
                for step, weight in enumerate(weights, start=1)
            ),
            *weights,
        ]
    score = F.sum(col("value") * constant_array(weights, "double")[col("step")]).alias(
        "score"
    )
    return items.rows.join(
        propagated_mass.groupBy(col("node").alias("item_id")).agg(score), "item_id"
    )


def _count_transitions_per_item(transitions: DataFrame) -> DataFrame:
    """Sum ``moves_in`` and ``moves_out`` per item. Rows with a null ``next_item_id`` keep their item but count as 0."""
    has_next_item = col("next_item_id").isNotNull()
    outgoing = transitions.select(
        "item_id", when(has_next_item, col("moves")).alias("moves_out")
    )
    incoming = transitions.filter(has_next_item).select(
        col("next_item_id").alias("item_id"), col("moves").alias("moves_in")
    )
    return (
        outgoing.unionByName(incoming, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
        .fillna(0)
    )


def compute_purchase_probabilities(events: DataFrame, max_steps: int = 20) -> DataFrame:
    """Estimate the probability that viewing each item leads to a purchase, immediately or within ``max_steps``.

    Historical views up to each session's first purchase are modelled as a Markov chain: each view transitions to the
    next one, and the last view transitions to a purchase or an exit.
    """
    has_purchase = col("first_purchase_ms").isNotNull()
    has_next_in_chain = col("next_ms") <= coalesce("first_purchase_ms", "next_ms")
    next_item = when(has_next_in_chain, col("next_item_id"))
    next_transition = make_struct(
        source=next_item, steps=1, buys=next_item.isNull() & has_purchase
    )
    self_loops = make_struct(source=col("item_id"), steps=col("copies") - 1, buys=False)
    transitions = materialize(
        build_view_sequence(events)
        .filter(~has_purchase | (col("timestamp") <= col("first_purchase_ms")))
        .select(
            col("item_id").alias("node"), inline(array(next_transition, self_loops))
        )
        .filter(col("steps") > 0)
        .groupBy("node", "source")
        .agg(F.sum("steps").alias("steps"), count_if("buys").alias("buys"))
    )
    items = materialize(
        transitions.groupBy("node").agg(
            F.sum("steps").alias("step_count"),
            (F.sum("buys") / F.sum("steps")).alias("value"),
        )
    )
    links = skew_join(
        transitions.filter(col("source").isNotNull()), items, ["node"]
    ).select("source", "node", (col("steps") / col("step_count")).alias("weight"))
    probabilities = propagate(links, items, max_steps - 1).groupBy("node").sum("value")
    return items.join(probabilities, "node").toDF(
        "item_id", "step_count", "direct_chance", "purchase_chance"
    )
