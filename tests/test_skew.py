import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from footfall.functions.clock import floor_div
from footfall.operators.skew import (
    count_duplicates,
    explode_range,
    skew_join,
    skew_join_with_counts,
    restore_duplicates,
    top_k_per_group,
    with_row_number,
    with_running_aggregates,
)
from tests.compare import assert_rows_equal


def executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("inclusive", [False, True])
def test_running_aggregates_span_chunk_boundaries(spark, inclusive):
    rng = random.Random(4)
    rows, expected = [], []
    for key in (None, 1, 2):
        timestamps = sorted(rng.sample(range(-300, 300), 60))
        values = [rng.randint(-5, 5) for _ in timestamps]
        running_sums, running_maxes = list(accumulate(values)), list(
            accumulate(values, max)
        )
        if not inclusive:
            running_sums, running_maxes = [None, *running_sums], [None, *running_maxes]
        rows += [(key, *row) for row in zip(timestamps, values)]
        expected += [
            (key, *row) for row in zip(timestamps, values, running_sums, running_maxes)
        ]
    aggregates = {"sum": (F.sum, col("value")), "peak": (F.max, col("value"))}
    df = spark.createDataFrame(rows, "key long, time long, value long")
    assert_rows_equal(
        with_running_aggregates(
            df, ["key"], floor_div("time", 25), ["time"], aggregates, inclusive
        ),
        expected,
    )


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    key = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).withColumn("key", key)
    assert "skew=true" in executed_plan(
        skew_join(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("hot_key", [None, -1])
def test_skew_join_with_counts_keeps_hot_key_spread_across_partitions(
    spark, configure, hot_key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    key = when(col("id") % 3 == 0, hot_key).otherwise(col("id"))
    df = spark.range(0, 60_000, numPartitions=8).select(key.alias("key"))
    joined_df = skew_join_with_counts(
        df, count_duplicates(df).withColumn("size", col("copies")), ["key"], "copies"
    )
    assert_rows_equal(
        joined_df.groupBy("size").count(), [(1, 40_000), (20_000, 20_000)]
    )
    assert (
        joined_df.filter("size > 1").select(spark_partition_id()).distinct().count()
        == 8
    )


def test_count_and_restore_duplicates_round_trip(spark):
    rows = [(1, "a")] * 25 + [(None, None)] * 4 + [(1, "b")]
    assert_rows_equal(
        restore_duplicates(
            count_duplicates(spark.createDataFrame(rows, "key long, text string")),
            block=4,
        ),
        rows,
    )


def test_explode_range_spreads_long_range_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [(1, 1000), (2, 3), (3, 0)], "key long, last long"
    )
    exploded_df = explode_range(ranges_df, lit(1), col("last"), "n", block=50)
    assert_rows_equal(
        exploded_df.select("key", "n"),
        [(1, n) for n in range(1, 1001)] + [(2, 1), (2, 2), (2, 3)],
    )
    assert (
        exploded_df.filter("key = 1").select(spark_partition_id()).distinct().count()
        > 4
    )


def test_top_k_applies_partial_group_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("key", col("id") % 2)
    top_k_df = top_k_per_group(df, ["key"], [desc("id")], 2)
    assert_rows_equal(top_k_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])
    assert "row_number(), 2, Partial" in executed_plan(top_k_df)


def test_row_numbers_are_consecutive_when_key_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (key, value)
        for key, size in ((None, 40), (1, 300), (2, 1))
        for value in range(size)
    ]
    df = spark.createDataFrame(rows[::-1], "key long, value long")
    assert_rows_equal(
        with_row_number(df, ["key"], ["value"]),
        [(key, value, value + 1) for key, value in rows],
    )
    assert_rows_equal(
        with_row_number(df, [], ["key", "value"]),
        [(*row, row_num) for row_num, row in enumerate(rows, start=1)],
    )
