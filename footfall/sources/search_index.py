"""The dashboard's search index, backed by OpenSearch or a directory of Parquet files."""

from collections.abc import Mapping
from typing import Protocol
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.streaming import DataStreamWriter

from footfall.schemas import EVENT_FIELDS, INDEX_DOCUMENT_SCHEMA
from footfall.sources.files import daily_file_sink, read_file_sink
from footfall.sources.tables import FolderTable


def to_documents(decoded_df: DataFrame) -> DataFrame:
    """Convert decoded log records to documents with ``sent_at``. IDs are ``partition:offset`` for idempotent replay."""
    id_columns = [col(name).cast("string") for name in ("partition_id", "log_offset")]
    return decoded_df.select(
        concat_ws(":", *id_columns).alias("doc_id"), *EVENT_FIELDS, "sent_at"
    )


class SearchIndex(Protocol):
    """An index of documents that conform to ``schemas.INDEX_DOCUMENT_SCHEMA``."""

    def read(self) -> DataFrame:
        """Read all documents."""

    def fill(self, documents: DataFrame) -> None:
        """Bulk load documents into a new index. The load is idempotent."""

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that indexes each document once and skips empty batches."""


class OpenSearchIndex:
    """An index at ``http(s)://host[:port]/name``. Requires the OpenSearch connector for Spark.

    A replayed batch overwrites its documents by ID. ``options`` are passed through to the connector, for example
    ``opensearch.net.http.auth.user``. TLS certificates are verified unless an option disables verification.
    """

    FORMAT = "opensearch"

    def __init__(
        self, spark: SparkSession, url: str, options: Mapping[str, str] | None = None
    ):
        parsed_url = urlsplit(url)
        index_name = parsed_url.path.strip("/")
        use_ssl = parsed_url.scheme == "https"
        if not parsed_url.hostname or not index_name:
            raise ValueError("Expected the index as http(s)://host[:port]/name")
        self._spark = spark
        self.options = {
            "opensearch.nodes": parsed_url.hostname,
            "opensearch.port": str(parsed_url.port or (443 if use_ssl else 9200)),
            "opensearch.net.ssl": str(use_ssl).lower(),
            "opensearch.nodes.wan.only": "true",
            "opensearch.resource": index_name,
            "opensearch.mapping.id": "doc_id",
            **(options or {}),
        }

    def read(self) -> DataFrame:
        return (
            self._spark.read.format(self.FORMAT)
            .schema(INDEX_DOCUMENT_SCHEMA)
            .options(**self.options)
            .load()
        )

    def fill(self, documents: DataFrame) -> None:
        if not documents.isEmpty():
            documents.select(*INDEX_DOCUMENT_SCHEMA.names).write.save(
                format=self.FORMAT, mode="append", **self.options
            )

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        return documents.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.fill(batch_df)
        )


class FolderIndex:
    """A Parquet-backed index that combines bulk-loaded documents with those appended later by a stream."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._filled = FolderTable(spark, f"{path}/filled", INDEX_DOCUMENT_SCHEMA)
        self._streamed = f"{path}/streamed"

    def read(self) -> DataFrame:
        return self._filled.read().unionByName(
            read_file_sink(self._spark, self._streamed, INDEX_DOCUMENT_SCHEMA)
        )

    def fill(self, documents: DataFrame) -> None:
        if not read_file_sink(
            self._spark, self._streamed, INDEX_DOCUMENT_SCHEMA
        ).isEmpty():
            raise ValueError(
                f"A stream has written to {self._streamed}; fill a new index instead"
            )
        self._filled.replace(documents)

    def writer(self, documents: DataFrame) -> DataStreamWriter:
        return daily_file_sink(documents, self._streamed, "sent_at")


def open_index(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> SearchIndex:
    """Open the index at an HTTP(S) URL or a directory path."""
    if location.startswith(("http://", "https://")):
        return OpenSearchIndex(spark, location, options)
    return FolderIndex(spark, location)
