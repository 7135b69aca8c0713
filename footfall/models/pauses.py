"""Typical pauses within and between visits, as evidence for the inactivity limit."""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, exp, lag, lit, log, sqrt

from footfall.functions.clock import SECOND_MS
from footfall.functions.frames import evaluate_once, create_empty_df, create_summary_df
from footfall.operators.sessions import (
    BUCKET_KEY,
    SORT_BUCKET_MS,
    has_user_and_time,
    time_bucket,
    build_bucket_spans,
    with_idle_time,
)
from footfall.schemas import DOUBLE, LONG, SESSION_GAP_MS, TEXT, build_schema
from footfall.sources.storage import Staged

COMPONENTS = ("within", "between")

# Variance floor that keeps a component from collapsing onto a single gap value.
MIN_VARIANCE = 1e-6

_RESULT_SCHEMA = build_schema(
    component=TEXT, initial_gaps=LONG, weight=DOUBLE, log_mean=DOUBLE, log_stddev=DOUBLE
)


class _Normal(NamedTuple):
    """A Gaussian mixture component: its effective gap count, and the mean and variance of the log gaps."""

    gaps: float = 0.0
    mean: float = 0.0
    variance: float = 1.0

    def updated(self, moments: list[float]) -> "_Normal":
        """Return the component re-estimated from :func:`_moments` centred on the current mean (the M-step)."""
        gap_count, first_moment, second_moment = moments
        if not gap_count:
            return self._replace(gaps=0.0)
        shift = first_moment / gap_count
        return _Normal(
            gap_count,
            self.mean + shift,
            max(second_moment / gap_count - shift**2, MIN_VARIANCE),
        )


def build_gap_histogram(events: DataFrame) -> DataFrame:
    """Count the ``gaps`` of each duration ``pause_ms`` between a user's consecutive distinct timestamps.

    Gaps within a time bucket come from sorting that bucket; gaps between buckets come from the bucket spans.
    """
    prev_timestamp = lag("timestamp").over(
        Window.partitionBy(*BUCKET_KEY).orderBy("timestamp")
    )
    intra_bucket_gaps = (
        events.filter(has_user_and_time())
        .select("user_id", "timestamp")
        .distinct()
        .withColumn("slot", time_bucket("timestamp", SORT_BUCKET_MS))
        .select((col("timestamp") - prev_timestamp).alias("pause_ms"))
    )
    inter_bucket_gaps = with_idle_time(
        build_bucket_spans(events, slot_ms=SORT_BUCKET_MS)
    ).select("pause_ms")
    return (
        inter_bucket_gaps.union(intra_bucket_gaps)
        .dropna()
        .groupBy("pause_ms")
        .agg(count("*").alias("gaps"))
    )


def fit_gap_mixture(
    events: DataFrame, gap_ms: int = SESSION_GAP_MS, iterations: int = 20
) -> DataFrame:
    """Fit a two-component Gaussian mixture to the log of the gaps, in seconds, by expectation-maximisation.

    Components are initialised from the gaps up to and above ``gap_ms``; if either group is empty, so is the result.
    Each iteration is a single aggregation over the gap histogram, which is much smaller than the event data.
    """
    spark = events.sparkSession
    is_short = (col("pause_ms") <= gap_ms).cast("double")
    initial_aggs = [_moments(is_short, lit(0.0)), _moments(1 - is_short, lit(0.0))]

    # Pass the parameters as a column rather than as literals, so every iteration reuses the same generated code.
    within, between = col("fit")[0], col("fit")[1]
    log_odds = _log_density(between) - _log_density(within)
    em_aggs = [
        _moments(1 / (1 + exp(log_odds)), within[1]),
        _moments(1 / (1 + exp(-log_odds)), between[1]),
    ]

    with Staged(
        build_gap_histogram(events).withColumn("x", log(col("pause_ms") / SECOND_MS))
    ) as histogram:
        initial = fitted = _update_components(
            [_Normal(), _Normal()], histogram.rows.agg(*initial_aggs).first()
        )
        if not all(component.gaps for component in initial):
            return create_empty_df(spark, _RESULT_SCHEMA)
        for _ in range(iterations):
            with_params = histogram.rows.withColumn(
                "fit", evaluate_once(lit([list(component) for component in fitted]))
            )
            fitted = _update_components(fitted, with_params.agg(*em_aggs).first())

    total_gaps = sum(component.gaps for component in fitted)
    rows = [
        (
            name,
            int(initial_fit.gaps),
            final_fit.gaps / total_gaps,
            final_fit.mean,
            math.sqrt(final_fit.variance),
        )
        for name, initial_fit, final_fit in zip(COMPONENTS, initial, fitted)
    ]
    return create_summary_df(spark, rows, _RESULT_SCHEMA)


def _log_density(component: Column) -> Column:
    """Return the log of a component's weighted density at ``x``, up to a constant shared by all components."""
    gap_count = component[0]
    mean = component[1]
    variance = component[2]
    deviation = col("x") - mean
    return coalesce(
        log(gap_count / sqrt(variance)), lit(-math.inf)
    ) - deviation * deviation / (2 * variance)


def _moments(responsibility: Column, centre: Column) -> Column:
    """Sum a component's responsibility-weighted count and first two moments, centred for numerical stability."""
    weight = responsibility * col("gaps")
    deviation = col("x") - centre
    return array(
        F.sum(weight), F.sum(weight * deviation), F.sum(weight * deviation * deviation)
    )


def _update_components(components: list[_Normal], moments: Row) -> list[_Normal]:
    return [component.updated(sums) for component, sums in zip(components, moments)]
