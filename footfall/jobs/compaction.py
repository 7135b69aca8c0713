"""Compact the small files that frequent commits create in the lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    nullif,
    when,
    xxhash64,
)

from footfall.functions.clock import floor_div
from footfall.operators.skew import skew_join
from footfall.schemas import LAKE_EVENT_SCHEMA
from footfall.sources.lake import read_lake, write_lake
from footfall.sources.storage import Staged

# Bounds for the default target file size: the largest size that still gives every core a file to write.
MIN_FILE_BYTES = 32 * 1024 * 1024
MAX_FILE_BYTES = 256 * 1024 * 1024

# Small files are mostly footer metadata, so input size alone would overestimate the number of output files.
MIN_ROWS_PER_FILE = 500_000


class CompactionError(RuntimeError):
    """Raised when the compacted lake's row count or checksum does not match the source."""


def compact_lake(
    spark: SparkSession,
    lake_path: str,
    target_path: str,
    file_bytes: int | None = None,
    min_file_rows: int = MIN_ROWS_PER_FILE,
) -> DataFrame:
    """Compact a lake into fewer, larger files at ``target_path`` and validate its row count and checksum.

    Each output file covers a contiguous ``landed_at`` range, so a refresh can still skip older files. The source lake
    is not modified, so readers can use it until they switch to the target. Returns one row per partition with the
    event count, distinct user count, first and last timestamps, and file counts before and after compaction.
    """
    source_df = _read_with_file_metadata(spark, lake_path)
    source_stats = _compute_partition_checksums(source_df)
    total_bytes = source_stats.measures["bytes"] or 0
    total_rows = source_stats.measures["events"] or 0
    if file_bytes is None:
        file_bytes = min(
            max(total_bytes // spark.sparkContext.defaultParallelism, MIN_FILE_BYTES),
            MAX_FILE_BYTES,
        )
    num_files = max(1, min(total_bytes // file_bytes, total_rows // min_file_rows))

    # A small partition has a single range key, so it is not split. In a large partition, ties on landed_at are broken
    # by source file and row position rather than content, so even heavily duplicated rows are spread across tasks.
    is_large = (col("bytes") >= 2 * file_bytes) & (col("events") >= 2 * min_file_rows)
    flagged_df = skew_join(
        source_df,
        source_stats.rows.select("event_type", is_large.alias("large")),
        ["event_type"],
    )
    range_keys = [col("landed_at"), xxhash64("file", floor_div("row", 4096))]
    output_df = flagged_df.repartitionByRange(
        num_files, "event_type", *[when(col("large"), k) for k in range_keys]
    )
    write_lake(output_df, target_path)

    target_df = _read_with_file_metadata(spark, target_path)
    target_stats = _compute_partition_checksums(target_df)
    if any(
        source_stats.measures[metric] != target_stats.measures[metric]
        for metric in ("events", "checksum")
    ):
        raise CompactionError(
            f"The rows at {target_path} differ from those at {lake_path}; keep using the old lake"
        )

    summary_df = target_df.groupBy("event_type").agg(
        count("*").alias("events"),
        count_distinct("user_id").alias("users"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    for name, stats_df in {
        "files_before": source_stats.rows,
        "files_after": target_stats.rows,
    }.items():
        summary_df = skew_join(
            summary_df,
            stats_df.select("event_type", col("files").alias(name)),
            ["event_type"],
        )
    return summary_df


def _read_with_file_metadata(spark: SparkSession, lake_path: str) -> DataFrame:
    """Read the lake, adding each row's source file path hash, file size and row index."""
    metadata_cols = [
        xxhash64("_metadata.file_path").alias("file"),
        col("_metadata.file_size").alias("bytes"),
        col("_metadata.row_index").alias("row"),
    ]
    return read_lake(spark, lake_path, *metadata_cols).withColumn(
        "event_type", nullif("event_type", lit(""))
    )


def _compute_partition_checksums(rows: DataFrame) -> Staged:
    """Compute the size in bytes, event count and order-independent checksum, per partition and in total."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.hash(
        *LAKE_EVENT_SCHEMA.names,
        *[col(name).isNull() for name in LAKE_EVENT_SCHEMA.names],
    )
    sum_exprs = {name: F.sum(name) for name in ("bytes", "events", "checksum")}
    partition_stats_df = (
        rows.groupBy("event_type", "file", "bytes")
        .agg(
            count("*").alias("events"),
            F.sum(row_hash).cast("decimal(38,0)").alias("checksum"),
        )
        .groupBy("event_type")
        .agg(
            count("*").alias("files"),
            *[expr.alias(name) for name, expr in sum_exprs.items()],
        )
    )
    return Staged(partition_stats_df, **sum_exprs)
