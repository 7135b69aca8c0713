"""Readers for a snapshot directory with one ``<table>.parquet`` file or directory per pipeline stage."""

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.sources.files import read_parquet
from footfall.sources.lake import read_lake

TABLE_SCHEMAS = {
    "single_requests": schemas.SINGLE_REQUEST_SCHEMA,
    "bulk_requests": schemas.BULK_REQUEST_SCHEMA,
    "export_lines": schemas.EXPORT_LINE_SCHEMA,
    "topic_records": schemas.LOG_RECORD_SCHEMA,
    "lake_events": schemas.LAKE_EVENT_SCHEMA,
    "index_documents": schemas.INDEX_DOCUMENT_SCHEMA,
    "loaded_sessions": schemas.SESSION_SCHEMA,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return read_parquet(spark, table_path(data_dir, table), TABLE_SCHEMAS[table])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lake events in ``data_dir``, which may be unpartitioned or partitioned by event type."""
    return read_lake(spark, table_path(data_dir, "lake_events"))
