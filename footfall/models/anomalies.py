"""Detect bot-like sessions, including those that stay below fixed rate limits."""

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count_if,
    floor,
    get,
    greatest,
    least,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from footfall.functions.clock import SECOND_MS
from footfall.functions.frames import constant_array
from footfall.functions.metrics import event_counts, build_session_id
from footfall.operators.browsing import build_view_sequence
from footfall.operators.sessions import (
    SESSION_KEY,
    with_session_number,
    aggregate_sessions,
    build_bucket_spans,
)
from footfall.operators.skew import count_duplicates, skew_join
from footfall.sources.storage import materialize

# Timing signals get half weight at this many pauses between views. The weight approaches 1 as the count grows.
PAUSE_SHRINKAGE_COUNT = 4

_TIMING_SIGNALS = ("haste", "steady_rhythm")


def extract_session_features(events: DataFrame) -> DataFrame:
    """Compute event counts and browsing features for each session.

    ``seconds_per_view`` is the mean duration of the ``pauses`` between views. ``pause_variation`` is their coefficient
    of variation, which is near 0 for fixed-interval requests. ``lone_moves`` counts the item-to-item transitions
    (``moves``) that no other user makes.
    """
    edge_key = ["lower_id", "upper_id"]
    endpoints = [
        least("item_id", "next_item_id").alias(edge_key[0]),
        greatest("item_id", "next_item_id").alias(edge_key[1]),
    ]
    pause_ms = (col("next_ms") - col("timestamp")).alias("pause_ms")
    transitions = materialize(
        build_view_sequence(events)
        .filter(col("next_ms").isNotNull())
        .select(*SESSION_KEY, *endpoints, pause_ms)
    )
    single_user_flags = transitions.groupBy(*edge_key).agg(
        (F.min("user_id") == F.max("user_id")).alias("lone")
    )

    pause_seconds = col("pause_ms") / SECOND_MS
    item_changed = col("lower_id") != col("upper_id")
    browsing_features = (
        skew_join(transitions, single_user_flags, edge_key)
        .groupBy(*SESSION_KEY)
        .agg(
            F.count("*").alias("pauses"),
            avg(pause_seconds).alias("seconds_per_view"),
            try_divide(stddev_samp(pause_seconds), avg(pause_seconds)).alias(
                "pause_variation"
            ),
            count_if(item_changed).alias("moves"),
            count_if(item_changed & col("lone")).alias("lone_moves"),
        )
    )
    sessions = aggregate_sessions(
        with_session_number(build_bucket_spans(events, event_counts()))
    )
    return sessions.join(browsing_features, list(SESSION_KEY), "left").fillna(
        0, ["pauses", "moves", "lone_moves"]
    )


def _anomaly_signals() -> dict[str, Column]:
    """Return session signals, where higher is more anomalous. Denominator constants smooth very small sessions."""
    conversion_count = col("addtocart_count") + col("transaction_count")
    return {
        "size": col("total_events").cast("double"),
        "haste": -col("seconds_per_view"),
        "steady_rhythm": -col("pause_variation"),
        "odd_route": col("lone_moves") / (col("moves") + 5),
        "blind_ordering": conversion_count / (col("view_count") + 2),
        "unknown_types": (col("total_events") - col("view_count") - conversion_count)
        / (col("total_events") + 5),
    }


def score_session_anomalies(events: DataFrame) -> DataFrame:
    """Return each session's features, its anomaly ``score`` in bits, and the top contributor as ``main_signal``.

    Following ECOD (Li et al., 2022), a signal adds n bits if only one session in 2^n is at least as extreme. Scores are
    calibrated on the shop's own traffic, and mild anomalies add up even when none would exceed a threshold alone.
    """
    features = materialize(extract_session_features(events))
    signals = _anomaly_signals()
    binned = features.select(
        *[_log_bin(value).alias(name) for name, value in signals.items()]
    )
    histograms = defaultdict(Counter)
    for name, bin_index, count in count_duplicates(
        binned.unpivot([], list(signals), "signal", "bin").dropna()
    ).collect():
        histograms[name][bin_index] = count
    surprisals = {name: _surprisal(col(name), histograms[name]) for name in signals}
    for name in _TIMING_SIGNALS:
        surprisals[name] *= col("pauses") / (col("pauses") + PAUSE_SHRINKAGE_COUNT)

    bits = {name: col(f"{name}_bits") for name in signals}
    max_bits = greatest(*bits.values())
    main_signal = coalesce(
        *[when(value == max_bits, name) for name, value in bits.items()]
    )
    return (
        features.withColumns(signals)
        .withColumns(
            {f"{name}_bits": surprisal for name, surprisal in surprisals.items()}
        )
        .select(
            "user_id",
            build_session_id().alias("session_id"),
            "session_start",
            "total_events",
            "seconds_per_view",
            "pause_variation",
            "lone_moves",
            sum(bits.values()).alias("score"),
            when(max_bits > 0, main_signal).alias("main_signal"),
        )
    )


def _log_bin(signal: Column) -> Column:
    """Bin a signal on a logarithmic scale in 3% steps, so that all 64-bit values fit in a few thousand bins."""
    return floor(32 * asinh(1000 * signal)).cast("int")


def _surprisal(signal: Column, histogram: Counter) -> Column:
    """Return a signal's uncapped surprisal in bits: -log2 of the fraction of sessions in its bin or a higher one."""
    min_bin = min(histogram, default=0)
    total_sessions = histogram.total()
    bits, tail_count = [], total_sessions
    for bin_index in range(min_bin, max(histogram, default=-1) + 1):
        bits.append(math.log2(total_sessions / tail_count))
        tail_count -= histogram[bin_index]
    return coalesce(
        get(constant_array(bits, "double"), _log_bin(signal) - min_bin), lit(0.0)
    )
