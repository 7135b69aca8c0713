"""Models trained on lake events. Those with a cutoff train only on earlier data, holding out the rest for evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.clock import TimeLike, to_epoch_ms
from footfall.models import (
    affinity,
    anomalies,
    communities,
    forecast,
    pauses,
    propensity,
    segments,
)
from footfall.operators.session_reports import compute_user_totals
from footfall.operators.sessions import build_sessions
from footfall.sources.dataset import read_events


def _read_events_before(
    spark: SparkSession, data_dir: str, cutoff: TimeLike
) -> DataFrame:
    return read_events(spark, data_dir).filter(col("timestamp") < to_epoch_ms(cutoff))


def fit_engagement_weights(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2026-06-08"
) -> DataFrame:
    """Fit weights for views, cart adds and purchases by predicting whether the user buys in the following week."""
    return propensity.fit_engagement_weights(
        read_events(spark, data_dir), to_epoch_ms(cutoff)
    )


def fit_session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-component log-normal mixture to the inactivity gaps within and between sessions."""
    return pauses.fit_gap_mixture(read_events(spark, data_dir))


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2026-06-01"
) -> DataFrame:
    """Predict the purchase probability at each session's first cart add, and include the actual outcome."""
    return propensity.purchase_propensity(
        read_events(spark, data_dir), to_epoch_ms(cutoff)
    )


def return_propensity(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2026-06-01"
) -> DataFrame:
    """Predict each known user's probability of returning within two weeks, and include the actual outcome."""
    return propensity.return_propensity(
        read_events(spark, data_dir), to_epoch_ms(cutoff)
    )


def recommend_items(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2026-06-01"
) -> DataFrame:
    """Recommend ten previously unseen items for each user."""
    return affinity.recommend_items(_read_events_before(spark, data_dir, cutoff))


def similar_items(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2026-06-01"
) -> DataFrame:
    """Find each item's ten nearest neighbours based on browsing behaviour."""
    return affinity.find_similar_items(_read_events_before(spark, data_dir, cutoff))


def item_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-viewed items, which can serve as a proxy for catalogue categories."""
    return communities.detect_item_communities(read_events(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session totals per user and assign each user to one of five behavioural segments."""
    return segments.segment_users(
        compute_user_totals(build_sessions(read_events(spark, data_dir)))
    )


def forecast_hourly_events(
    spark: SparkSession, data_dir: str, cutoff: TimeLike = "2026-06-08"
) -> DataFrame:
    """Forecast hourly event counts for the week starting at ``cutoff``, with actual and previous-week counts."""
    return forecast.forecast_week(read_events(spark, data_dir), to_epoch_ms(cutoff))


def unusual_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each session, with its main contributing factor."""
    return anomalies.score_session_anomalies(read_events(spark, data_dir))
