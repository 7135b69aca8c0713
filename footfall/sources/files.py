"""Batch and streaming I/O for Parquet and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, monotonically_increasing_id
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from footfall.functions.clock import utc_date
from footfall.functions.frames import create_empty_df
from footfall.sources.storage import Location, hadoop_uri


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read a Parquet file or directory. The explicit schema avoids a footer scan and supports empty directories."""
    return spark.read.schema(schema).options(**options).parquet(hadoop_uri(path))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Read a Parquet file or a growing directory as a stream. ``options`` are passed to Spark's file source."""
    location = Location(spark, path)
    source_uri = location.uri
    if location.is_file():
        # The file source only accepts directories and globs, so use a glob that matches just this file.
        parent_dir, separator, file_name = source_uri.rpartition("/")
        source_uri = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).options(**options).parquet(source_uri)


def daily_file_sink(
    stream_df: DataFrame, path: str, timestamp_col: str
) -> DataStreamWriter:
    """Return a writer that appends to Parquet exactly once, partitioned by the UTC date of ``timestamp_col``."""
    dated_df = stream_df.withColumn("date", utc_date(timestamp_col))
    return (
        dated_df.writeStream.format("parquet")
        .partitionBy("date")
        .option("path", hadoop_uri(path))
    )


def read_file_sink(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file sink's committed rows, or return an empty DataFrame if its stream has not started."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, schema)
    return read_parquet(spark, path, schema).select(*schema.names)


def read_export_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read the UTF-8 CSV files under ``path`` as ``(headers_df, lines_df)``, each with ``file_id`` and ``line``.

    Spark's CSV reader applies one header to all files, but each export has its own. Reading as text preserves
    each file's header and still splits large files across tasks. ``lines_df`` also includes the header rows.
    """
    lines_df = spark.read.text(hadoop_uri(path)).select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("block_start"),
        col("value").alias("line"),
    )
    headers_df = (
        lines_df.filter(col("block_start") == 0)
        .withColumn("position", monotonically_increasing_id())
        .groupBy("file_id")
        .agg(min_by("line", "position").alias("line"))
    )
    return headers_df, lines_df.drop("block_start")
