"""Data quality checks for the log, lake and index: duplicates from retries and replays, lost batches and clock skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

from footfall.functions.clock import HOUR_MS, floor_div, utc_date
from footfall.operators.skew import with_running_aggregates
from footfall.schemas import EVENT_FIELDS, EVENT_TYPES

_OFFSETS_PER_CHUNK = 8192


def dedupe_events(lake: DataFrame) -> DataFrame:
    """Deduplicate events, recording each event's number of copies and its first and last landing times."""
    return lake.groupBy(*EVENT_FIELDS).agg(
        count("*").alias("copies"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def reconcile(lake: DataFrame, index: DataFrame) -> DataFrame:
    """Return events whose row counts differ between the lake and the index, counting both in a single aggregation."""
    combined = lake.select(*EVENT_FIELDS, lit(True).alias("in_lake")).unionByName(
        index.select(*EVENT_FIELDS, lit(False).alias("in_lake"))
    )
    lake_count = col("lake_copies")
    index_count = col("index_copies")
    status = (
        when(index_count == 0, "not_indexed")
        .when(lake_count == 0, "not_in_lake")
        .when(index_count > lake_count, "more_in_index")
        .otherwise("more_in_lake")
    )
    return (
        combined.groupBy(*EVENT_FIELDS)
        .agg(
            count_if("in_lake").alias("lake_copies"),
            count_if(~col("in_lake")).alias("index_copies"),
        )
        .filter(lake_count != index_count)
        .withColumn("status", status)
    )


def get_daily_quality_metrics(
    lake: DataFrame, late_after_ms: int = HOUR_MS
) -> DataFrame:
    """Count the rows failing each data quality check per UTC landing date. A row can fail several checks."""
    landed_us = unix_micros("landed_at")
    event_time = col("timestamp")
    landed_floor_ms = floor_div(landed_us, 1000)
    landed_ceiling_ms = -floor_div(-landed_us, 1000)
    distinct_events = lake.groupBy(
        utc_date("landed_at").alias("landed_date"), *EVENT_FIELDS
    ).agg(
        count("*").alias("copies"),
        count_if(event_time < landed_ceiling_ms - late_after_ms).alias("late"),
        count_if(event_time > landed_floor_ms).alias("early"),
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    def overflows_int32(name: str) -> Column:
        return ~col(name).between(-(2**31), 2**31 - 1)

    event_type = col("event_type")
    return distinct_events.groupBy("landed_date").agg(
        F.sum("copies").alias("events"),
        count_rows_where(col("user_id").isNull()).alias("no_user"),
        count_rows_where(col("item_id").isNull()).alias("no_item"),
        count_rows_where(event_time.isNull()).alias("no_time"),
        count_rows_where(event_type.isNull() | ~event_type.isin(*EVENT_TYPES)).alias(
            "unknown_type"
        ),
        count_rows_where(overflows_int32("user_id") | overflows_int32("item_id")).alias(
            "wide_id"
        ),
        F.sum("late").alias("late"),
        F.sum("early").alias("early"),
        F.sum(col("copies") - 1).alias("repeats"),
    )


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each log partition, with the send times of the records on either side."""
    offset = col("log_offset")
    with_previous_record = with_running_aggregates(
        records.select("partition_id", "log_offset", "sent_at"),
        keys=["partition_id"],
        chunk=floor_div(offset, _OFFSETS_PER_CHUNK),
        order=["log_offset"],
        totals={"before": (F.max, struct("log_offset", "sent_at"))},
    )
    first_missing = try_add("before.log_offset", lit(1))
    return with_previous_record.filter(first_missing < offset).select(
        "partition_id",
        first_missing.alias("first_missing"),
        (offset - 1).alias("last_missing"),
        try_subtract(offset, first_missing).alias("missing"),
        col("before.sent_at").alias("sent_before"),
        col("sent_at").alias("sent_after"),
    )


def get_partition_stats(records: DataFrame) -> DataFrame:
    """Compute each log partition's record, byte and key counts, hottest key's records and load relative to the mean."""
    has_key = col("key").isNotNull()
    partition_stats = (
        records.groupBy("partition_id", "key")
        .agg(
            count("*").alias("records"),
            F.sum(coalesce(length("value"), lit(0))).alias("value_bytes"),
        )
        .groupBy("partition_id")
        .agg(
            F.sum("records").alias("records"),
            F.sum("value_bytes").alias("value_bytes"),
            count("key").alias("distinct_keys"),
            F.sum(when(has_key, 0).otherwise(col("records"))).alias("unkeyed"),
            F.max(when(has_key, col("records")).otherwise(0)).alias("top_key_records"),
        )
    )
    mean_records = records.groupBy("partition_id").count().agg(avg("count")).scalar()
    return partition_stats.withColumn("load_ratio", col("records") / mean_records)
