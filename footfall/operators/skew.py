"""Helpers that preserve parallelism under data skew, when one key holds a large share of the rows.

A window or join shuffles each key to a single task, so a crawler, a bestseller or a replayed record would create a
straggler that dominates the job. The other operators use these helpers wherever the rows per key are unbounded.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    spark_partition_id,
    xxhash64,
)

from footfall.functions.frames import constant_array
from footfall.sources.storage import Staged

# Maximum number of rows that one input row is exploded into before the work is spread across other tasks.
EXPANSION_BLOCK = 10_000

# A key is hot if it exceeds both this share and this number of rows. The share allows fewer than 1,000 hot keys.
HOT_KEY_SHARE = 0.001
HOT_KEY_ROWS = 10_000

# Number of hash buckets counted to detect hot keys. A bucket's expected share is far below the hot key share.
_COUNTED_BUCKETS = 2**14

# Number of narrow rows a task can sort or aggregate without spilling.
TASK_ROWS = 1_000_000

# Bit offset of the partition id within a monotonically increasing id.
_TASK_ID_SHIFT = 33

RunningAggregate = tuple[Callable[[Column], Column], Column]


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    order: Sequence[str],
    totals: dict[str, RunningAggregate],
    inclusive: bool = False,
) -> DataFrame:
    """Add running aggregates over each key's preceding rows without sorting a whole key in one task.

    ``totals`` maps each new column to ``(F.sum, F.min or F.max, value)``. ``chunk`` subpartitions a key's rows and
    must be non-decreasing in ``order``. Each chunk is aggregated to one row, and a window over those rows computes
    the prefix aggregate of all preceding chunks. That prefix seeds the chunk's own window as an extra first row.

    The current row is included only if ``inclusive``. ``rows`` is evaluated twice.
    """
    chunked = rows.withColumns(
        {"_chunk": chunk, **{name: value for name, (_, value) in totals.items()}}
    )
    aggs = {name: agg_fn(col(name)) for name, (agg_fn, _) in totals.items()}

    chunk_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_prefixes = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*[agg.alias(name) for name, agg in aggs.items()])
        .withColumns({name: agg.over(chunk_window) for name, agg in aggs.items()})
    )
    row_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(asc_nulls_first("_own"), *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        chunked.withColumn("_own", lit(True))
        .unionByName(chunk_prefixes, allowMissingColumns=True)
        .withColumns({name: agg.over(row_window) for name, agg in aggs.items()})
        .filter("_own")
        .drop("_chunk", "_own")
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``place``, the 1-based row number within each key sorted by ``order``, for keys of any size.

    A single range sort, which may split a key across partitions, gives every row a global position. The row number
    is derived from the offset to the key's first position. Only one count per partition is collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    local_index = monotonically_increasing_id() - shiftleft(
        spark_partition_id().cast("long"), _TASK_ID_SHIFT
    )
    partitioned = Staged(
        sorted_rows.withColumns(
            {"_range": spark_partition_id(), "place": local_index + 1}
        )
    ).rows
    partition_sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition_id, 0)
            for partition_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    numbered = partitioned.withColumn(
        "place", constant_array(offsets, "long")[col("_range")] + col("place")
    ).drop("_range")
    if not keys:
        return numbered
    first_positions = numbered.groupBy(*keys).agg(F.min("place").alias("_first"))
    return (
        skew_join(numbered, first_positions, keys)
        .withColumn("place", col("place") - col("_first") + 1)
        .drop("_first")
    )


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to ``table`` using null-safe equality.

    Adaptive query execution splits a hot join key only if both sides come directly from a shuffle, which is not true
    of a side just aggregated by the join keys. Null-safe equality partitions by expressions other than the bare
    keys, so both sides are shuffled and the hot key can be split. Spark still broadcasts a side that is small enough.

    Spark detects skew by size in bytes, and duplicate rows compress to almost nothing. Raw events should therefore
    go through :func:`count_duplicates` first, or use :func:`skew_join_with_counts`.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def hot_key_threshold(total_rows: int) -> float:
    """Return the row count above which a key is considered hot."""
    return max(total_rows * HOT_KEY_SHARE, HOT_KEY_ROWS)


def estimate_num_partitions(rows: DataFrame, total_rows: int) -> int:
    """Estimate the partitions needed to use every core and fit each task's share of ``total_rows`` in memory."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows / TASK_ROWS),
    )


def split_hot_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into cold-key rows, repartitioned by ``key``, and unshuffled hot-key rows (or ``None``).

    Subsequent windows and aggregations on the cold rows reuse this one shuffle as long as they include the key. All
    rows of a key end up on the same side. ``rows`` is evaluated twice up front to compute the counts.
    """
    total_rows = rows.count()
    bucket = pmod(xxhash64(key), lit(_COUNTED_BUCKETS))
    hot_bucket_counts = (
        rows.groupBy(bucket.alias("bucket"))
        .count()
        .filter(col("count") > hot_key_threshold(total_rows))
    )
    hot_buckets = [row.bucket for row in hot_bucket_counts.collect()]
    cold_rows = rows.filter(~bucket.isin(hot_buckets)).repartition(
        estimate_num_partitions(rows, total_rows), key
    )
    return cold_rows, rows.filter(bucket.isin(hot_buckets)) if hot_buckets else None


def skew_join_with_counts(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], count: str
) -> DataFrame:
    """Join ``rows`` to a ``table`` with one row per key, whose ``count`` column holds that key's count in ``rows``.

    The few hot keys use a broadcast join, so only rows with cold keys are shuffled.
    """
    staged = Staged(table, total=F.sum(count), most=F.max(count))
    threshold = hot_key_threshold(staged.measures["total"] or 0)
    cold_lookup = staged.rows.filter(col(count) <= threshold).drop(count)
    if (staged.measures["most"] or 0) <= threshold:
        return skew_join(rows, cold_lookup, keys)
    hot_lookup = broadcast(staged.rows.filter(col(count) > threshold).drop(count))
    return skew_join(
        skew_join(rows, hot_lookup, keys, "left_anti"), cold_lookup, keys
    ).unionByName(skew_join(rows, hot_lookup, keys))


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows with their count in ``copies``. Duplicates are combined map-side before the shuffle.

    Spark pushes a later semi join below this aggregation if its other side is small enough to broadcast.
    """
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))


def explode_numbered_duplicates(
    rows: DataFrame, output_col: str, block: int = EXPANSION_BLOCK
) -> DataFrame:
    """Explode each row into duplicates numbered 1 to ``copies``. Only those beyond the first ``block`` are shuffled."""
    first_block = rows.withColumn(
        output_col, explode(sequence(lit(1), least("copies", lit(block))))
    )
    overflow = explode_range(rows, lit(block + 1), col("copies"), output_col, block)
    return first_block.unionByName(overflow).drop("copies")


def restore_duplicates(rows: DataFrame, block: int = EXPANSION_BLOCK) -> DataFrame:
    """Undo :func:`count_duplicates`. A row's copies beyond the first ``block`` are generated by other tasks."""
    return explode_numbered_duplicates(rows, "_copy", block).drop("_copy")


def repartition_for_explode(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before an explode. An explicit partition count stops Spark from coalescing the small partitions."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def explode_range(
    rows: DataFrame,
    first: Column,
    last: Column,
    output_col: str,
    block: int = EXPANSION_BLOCK,
) -> DataFrame:
    """Explode each row over the range ``first`` to ``last`` inclusive, distributing long ranges across tasks."""
    blocks = rows.filter(first <= last).withColumn(
        "_from", explode(sequence(first, last, lit(block)))
    )
    block_range = sequence(col("_from"), least(col("_from") + (block - 1), last))
    return (
        repartition_for_explode(blocks, *blocks.columns)
        .withColumn(output_col, explode(block_range))
        .drop("_from")
    )


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, numbered in ``place``. Spark also applies the limit before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(col("place") <= k)


def grand_total(rows: DataFrame, column: str) -> Column:
    """Return the sum of a column over all rows as a scalar subquery, usable as a per-row denominator."""
    return rows.agg(F.sum(column)).scalar()
