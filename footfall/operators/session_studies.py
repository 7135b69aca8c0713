"""Event-level session analyses: funnels and paths, inactivity gap sensitivity, and client session id comparison."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    last,
    lead,
    length,
    lit,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
)

from footfall.functions.clock import MINUTE_MS, SECOND_MS
from footfall.functions.frames import make_struct
from footfall.functions.metrics import (
    clean_client_session_id,
    is_event_type,
    timestamp_if_type,
)
from footfall.operators.sessions import (
    SESSION_KEY,
    BUCKET_KEY,
    SORT_BUCKET_MS,
    join_by_bucket,
    has_user_and_time,
    with_session_number,
    build_session_index,
    time_bucket,
    build_bucket_spans,
    with_idle_time,
)
from footfall.operators.skew import grand_total, skew_join
from footfall.schemas import CART, EVENT_TYPES, PURCHASE, VIEW
from footfall.sources.storage import materialize

GAP_THRESHOLDS_MINUTES = (5, 15, 30, 60, 120)


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that reach each funnel step in order: view, cart add, purchase. Ties count as in order.

    The first two steps are derived from a session's first view and last cart add. The third requires a cart add
    between the first view and the last purchase, so only the cart adds need a second pass.
    """
    time_aggs = {
        "first_view": (F.min, VIEW),
        "last_cart": (F.max, CART),
        "last_purchase": (F.max, PURCHASE),
    }
    session_window = Window.partitionBy(*SESSION_KEY)
    buckets = materialize(
        with_session_number(
            build_bucket_spans(
                events,
                [
                    agg_fn(timestamp_if_type(event_type)).alias(name)
                    for name, (agg_fn, event_type) in time_aggs.items()
                ],
            )
        )
        .withColumns(
            {
                name: agg_fn(name).over(session_window)
                for name, (agg_fn, _) in time_aggs.items()
            }
        )
        .withColumn("leads_session", col("slot") == F.min("slot").over(session_window))
        .filter(col("first_view").isNotNull())
        .drop("session_start", "session_end")
    )
    first_steps = sequence(
        lit(1), when(col("last_cart") >= col("first_view"), 2).otherwise(1)
    )
    view_and_cart_steps = buckets.filter("leads_session").select(
        explode(first_steps).alias("step")
    )
    carts = (
        events.filter(is_event_type(CART) & has_user_and_time())
        .select("user_id", "timestamp")
        .distinct()
    )
    purchase_steps = (
        join_by_bucket(
            carts,
            buckets.filter(col("last_purchase") >= col("first_view")),
            how="inner",
        )
        .filter(col("timestamp").between(col("first_view"), col("last_purchase")))
        .select(*SESSION_KEY)
        .distinct()
        .select(lit(3).alias("step"))
    )
    step_counts = [count_if(col("step") == step) for step in (1, 2, 3)]
    rates = [
        lit(None).cast("double"),
        try_divide(step_counts[1], step_counts[0]),
        try_divide(step_counts[2], step_counts[1]),
    ]
    step_structs = [
        make_struct(
            step=step, event_type=event_type, sessions=session_count, step_rate=rate
        )
        for step, (event_type, session_count, rate) in enumerate(
            zip(EVENT_TYPES, step_counts, rates), start=1
        )
    ]
    return (
        view_and_cart_steps.unionByName(purchase_steps)
        .agg(array(*step_structs).alias("steps"))
        .select(inline("steps"))
    )


def compute_gap_sensitivity(
    events: DataFrame, gaps_minutes: Sequence[int] = GAP_THRESHOLDS_MINUTES
) -> DataFrame:
    """The number and size of sessions under each inactivity limit. All limits share one scan and one sort.

    A session is measured at its last span, from running values. No task has to keep a table of its sessions.
    """
    gaps = sorted(set(gaps_minutes))
    user_window = Window.partitionBy("user_id").orderBy("session_start")
    running_window = user_window.rowsBetween(Window.unboundedPreceding, 0)
    spans = with_idle_time(
        build_bucket_spans(events, [count("*").alias("events")], gaps[0] * MINUTE_MS)
    ).withColumns(
        {
            "next_pause_ms": lead("pause_ms").over(user_window),
            "events_so_far": F.sum("events").over(running_window),
        }
    )
    start_values = {
        "start": col("session_start"),
        "events_before": col("events_so_far") - col("events"),
    }
    forward_filled = {
        f"{name}_{gap}": F.max(when(_is_session_boundary("pause_ms", gap), value)).over(
            running_window
        )
        for gap in gaps
        for name, value in start_values.items()
    }
    return (
        spans.withColumns(forward_filled)
        .agg(array(*map(_gap_summary_agg, gaps)).alias("limits"))
        .select(inline("limits"))
    )


def _is_session_boundary(idle_ms_col: str, gap_minutes: int) -> Column:
    """Check whether the idle time exceeds the threshold or is null (before a user's first span or after the last)."""
    return col(idle_ms_col).isNull() | (col(idle_ms_col) > gap_minutes * MINUTE_MS)


def _gap_summary_agg(gap: int) -> Column:
    """Build the summary aggregate for one inactivity threshold from the last span of each session."""
    ends_session = _is_session_boundary("next_pause_ms", gap)
    event_count = when(ends_session, col("events_so_far") - col(f"events_before_{gap}"))
    duration_ms = when(ends_session, col("session_end") - col(f"start_{gap}"))
    return make_struct(
        gap_minutes=gap,
        sessions=count(event_count),
        bounces=count_if(event_count == 1),
        avg_duration=avg(duration_ms) / SECOND_MS,
        max_events=F.max(event_count),
    )


def session_paths(events: DataFrame) -> DataFrame:
    """The sessions per route, such as ``view>addtocart>view``, where a run of one type is one step.

    Ties are taken in funnel order. Unknown types are no steps, so a session of nothing else has the empty path.
    Each slot is reduced to a string with one digit per step, and only these strings are gathered per session.
    """
    step_code = nullif(
        array_position(lit(list(EVENT_TYPES)), col("event_type")), lit(0)
    )
    steps = (
        events.filter(has_user_and_time())
        .select("user_id", "timestamp", step_code.alias("step"))
        .distinct()
    )

    preceding_window = (
        Window.partitionBy(*BUCKET_KEY)
        .orderBy("timestamp", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transitions = steps.withColumn(
        "slot", time_bucket("timestamp", SORT_BUCKET_MS)
    ).withColumn(
        "turn",
        col("step")
        != coalesce(last("step", ignorenulls=True).over(preceding_window), lit(0)),
    )
    bucket_steps = sort_array(
        collect_list(when(col("turn"), struct("timestamp", "step")))
    )["step"]
    buckets = transitions.groupBy(*BUCKET_KEY).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        array_join(bucket_steps.cast("array<string>"), "").alias("digits"),
    )
    encoded_path = array_join(
        sort_array(collect_list(struct("slot", "digits")))["digits"], ""
    )
    path_counts = (
        with_session_number(buckets)
        .groupBy(*SESSION_KEY)
        .agg(regexp_replace(encoded_path, r"(.)(?=\1)", "").alias("digits"))
        .groupBy("digits")
        .agg(count("*").alias("sessions"))
    )
    path = col("digits")
    for step, event_type in enumerate(EVENT_TYPES, start=1):
        path = replace(path, lit(str(step)), lit(f">{event_type}"))
    return path_counts.select(
        substr(path, lit(2)).alias("path"),
        length("digits").cast("long").alias("step_count"),
        "sessions",
        (col("sessions") / grand_total(path_counts, "sessions")).alias("share"),
    )


def compare_client_sessions(events: DataFrame) -> DataFrame:
    """Compare client-supplied session ids with inactivity-based sessions for each user.

    A session is *unlabelled* if it has no client id and *mixed* if it has several. An id is *split* if it occurs in
    several of the user's sessions. A session is *matching* if it has exactly one id and that id is not split.
    """
    client_id_cols = [
        "user_id",
        time_bucket("timestamp"),
        clean_client_session_id().alias("client_id"),
    ]
    bucket_client_ids = (
        events.filter(has_user_and_time()).select(*client_id_cols).distinct()
    )
    labels = materialize(
        skew_join(bucket_client_ids, build_session_index(events), BUCKET_KEY)
        .select(*SESSION_KEY, "client_id")
        .distinct()
    )

    ids_in_session = labels.select(
        *SESSION_KEY, col("client_id").isNotNull().alias("labelled")
    )
    ids_at_first_session = (
        labels.filter(col("client_id").isNotNull())
        .groupBy("user_id", "client_id")
        .agg(
            F.min("session_number").alias("session_number"),
            (count("*") > 1).alias("split"),
        )
    )
    sessions = (
        ids_in_session.unionByName(ids_at_first_session, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(
            count_if("labelled").alias("ids"),
            count("split").alias("new_ids"),
            count_if("split").alias("split"),
        )
    )
    id_count = col("ids")
    return sessions.groupBy("user_id").agg(
        count("*").alias("sessions"),
        F.sum("new_ids").alias("client_ids"),
        count_if(id_count == 0).alias("unlabelled_sessions"),
        count_if(id_count > 1).alias("mixed_sessions"),
        F.sum("split").alias("split_ids"),
        count_if((id_count == 1) & (col("new_ids") == 1) & (col("split") == 0)).alias(
            "matching_sessions"
        ),
    )
