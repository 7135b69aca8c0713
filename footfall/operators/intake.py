"""Ingestion volume and latency metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    unix_millis,
    when,
)

from footfall.functions.clock import (
    HOUR_MS,
    SECOND_MS,
    floor_div,
    floor_to_multiple,
    seconds_between,
    utc_date,
)
from footfall.operators.skew import skew_join, with_running_aggregates
from footfall.operators.validation import is_valid

DELAY_PERCENTILES = (50, 95, 99)

_DELAY_SECONDS_PER_CHUNK = 100_000


def request_traffic(
    validated_requests: DataFrame, validated_envelopes: DataFrame
) -> DataFrame:
    """Aggregate requests, rejections, accepted events and per-second peaks by hour received and request ``kind``."""

    def aggregate_per_second(
        requests: DataFrame, kind: str, event_count: Column
    ) -> DataFrame:
        return requests.groupBy(
            floor_to_multiple(unix_millis("received_at"), SECOND_MS).alias("second_ms")
        ).agg(
            lit(kind).alias("kind"),
            count("*").alias("requests"),
            count_if(~is_valid()).alias("rejected"),
            F.sum(when(is_valid(), event_count).otherwise(0)).alias("accepted_events"),
        )

    return (
        aggregate_per_second(validated_requests, "single", lit(1))
        .unionByName(aggregate_per_second(validated_envelopes, "bulk", size("events")))
        .groupBy(floor_to_multiple("second_ms", HOUR_MS).alias("hour_ms"), "kind")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("requests", "rejected", "accepted_events")
            ],
            F.max("requests").alias("peak_second_requests"),
            F.max("accepted_events").alias("peak_second_events"),
        )
        .withColumn("rejected_share", col("rejected") / col("requests"))
    )


def landing_delays(
    lake: DataFrame, percentiles: Sequence[int] = DELAY_PERCENTILES
) -> DataFrame:
    """Compute ingestion delay percentiles in whole seconds per UTC landing date, for events with a timestamp.

    Negative delays caused by clock skew are clamped to 0. Percentiles are exact and derived from a cumulative
    histogram of delays, so no single task has to hold a full day of events.
    """
    delay = greatest(
        ceil(seconds_between("timestamp", unix_millis("landed_at"))), lit(0)
    )
    histogram = (
        lake.filter(col("timestamp").isNotNull())
        .groupBy(utc_date("landed_at").alias("landed_date"), delay.alias("seconds"))
        .agg(count("*").alias("equal"))
    )
    cumulative = with_running_aggregates(
        histogram,
        keys=["landed_date"],
        chunk=floor_div("seconds", _DELAY_SECONDS_PER_CHUNK),
        order=["seconds"],
        totals={"up_to": (F.sum, col("equal"))},
        inclusive=True,
    )
    daily_totals = histogram.groupBy("landed_date").agg(F.sum("equal").alias("events"))

    def build_percentile_agg(percentile: int) -> Column:
        reaches_percentile = col("up_to") * 100 >= col("events") * percentile
        return F.min(when(reaches_percentile, col("seconds"))).alias(
            f"p{percentile}_seconds"
        )

    by_day = skew_join(cumulative, daily_totals, ["landed_date"]).groupBy(
        "landed_date", "events"
    )
    return by_day.agg(*map(build_percentile_agg, percentiles))
