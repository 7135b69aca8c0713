"""Hourly ingestion volume forecast for capacity planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lag,
    lit,
    percentile,
    pmod,
    sequence,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from footfall.functions.clock import HOUR_MS, WEEK_MS, floor_div, floor_to_multiple
from footfall.sources.storage import materialize

_WEEK_HOURS = WEEK_MS // HOUR_MS


def forecast_week(
    lake: DataFrame, start_ms: int, half_weight_days: int = 42
) -> DataFrame:
    """Return hourly ``actual``, prior-week ``baseline`` and ``forecast`` row counts for the week from ``start_ms``.

    The forecast is the weekday's median volume times the hour's median share of daily volume. Pooling the intraday
    profile across all days reduces noise, and medians are robust to past campaigns and outages. Days with no rows are
    treated as missing, not zero. All history is used, weighted by recency; a day ``half_weight_days`` old counts half.
    """
    landed_at = col("landed_at")
    records = lake.filter(landed_at < timestamp_millis(lit(start_ms + WEEK_MS)))
    hourly_counts = materialize(
        records.groupBy(
            floor_div(unix_millis(landed_at) - start_ms, HOUR_MS).alias("hour")
        ).count()
    )
    day_start = floor_to_multiple("hour", 24)
    observed_day_hours = hourly_counts.select(
        explode(sequence(day_start, day_start + 23)).alias("hour")
    )
    hour_spine = observed_day_hours.union(
        lake.sparkSession.range(-_WEEK_HOURS, _WEEK_HOURS, numPartitions=1)
    )
    filled_counts = (
        hourly_counts.union(hour_spine.withColumn("count", lit(0)))
        .groupBy("hour")
        .agg(F.sum("count").alias("actual"))
    )

    hour, day = col("hour"), floor_div("hour", 24)
    is_training = (hour < 0) & (col("day_rows") > 0)
    weight = ceil(10**6 / (1 + (day / half_weight_days) ** 2))
    weekday_window = Window.partitionBy(pmod(day, lit(7)))
    daily_volume = percentile(when(is_training, col("day_rows")), 0.5, weight).over(
        weekday_window
    )
    hourly_share = when(is_training, try_divide("actual", "day_rows"))
    hour_window = Window.partitionBy(pmod(hour, lit(24)))
    return (
        filled_counts.withColumn(
            "day_rows", F.sum("actual").over(Window.partitionBy(day))
        )
        .select(
            (hour * HOUR_MS + start_ms).alias("hour_ms"),
            "actual",
            lag("actual", 7).over(hour_window.orderBy("hour")).alias("baseline"),
            coalesce(
                daily_volume * percentile(hourly_share, 0.5, weight).over(hour_window),
                lit(0.0),
            ).alias("forecast"),
        )
        .filter(col("hour_ms") >= start_ms)
    )
