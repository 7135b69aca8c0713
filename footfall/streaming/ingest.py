"""Validate and publish requests as they arrive.

Each output is a separate query with its own checkpoint. Validation depends only on the request itself, so every
request goes to either the log or the quarantine, never both, regardless of when a crash occurs.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, unix_millis, when
from pyspark.sql.streaming import DataStreamWriter

from footfall.functions.clock import MINUTE_MS, floor_to_multiple
from footfall.jobs.ingest import (
    REJECTED_ENVELOPE_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    envelope_records,
    request_records,
)
from footfall.operators.skew import count_duplicates
from footfall.operators.validation import is_valid, validate_envelopes, validate_events
from footfall.schemas import INT, LONG, TEXT, Vocabulary, build_schema
from footfall.sources.event_log import EventLog
from footfall.sources.files import daily_file_sink, read_file_sink
from footfall.streaming.live import LiveJob
from footfall.streaming.runtime import batch_writer, counts_writer, read_state_counts


class _BaseIngestJob(LiveJob):
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        event_log: EventLog,
        vocabulary: Vocabulary = Vocabulary(),
    ):
        super().__init__(spark, folder)
        self._log = event_log
        self._allowed = vocabulary.names

    def _publisher(self, records: DataFrame) -> tuple[str, DataStreamWriter]:
        return "log", batch_writer(records, self._log.publish, self.checkpoint("log"))

    def _files(self, name: str, df: DataFrame) -> tuple[str, DataStreamWriter]:
        return name, daily_file_sink(df, f"{self.folder}/{name}", "received_at")


class LiveIngest(_BaseIngestJob):
    """Routes each single-event request to the log or the quarantine, and counts outcomes by minute received."""

    _TALLY = build_schema(minute_ms=LONG, outcome=TEXT, requests=LONG)

    def quarantine(self) -> DataFrame:
        """Return the rejected requests with their validation errors."""
        return read_file_sink(
            self.spark, f"{self.folder}/quarantine", REJECTED_REQUEST_SCHEMA
        )

    def result(self) -> DataFrame:
        outcomes_by_metric = {
            "accepted": ["timed", "defaulted"],
            "rejected": ["rejected"],
            "defaulted": ["defaulted"],
        }
        counts = [
            F.sum(
                when(col("outcome").isin(outcomes), col("requests")).otherwise(0)
            ).alias(name)
            for name, outcomes in outcomes_by_metric.items()
        ]
        return (
            read_state_counts(self.spark, self.checkpoint("tallies"), self._TALLY)
            .groupBy("minute_ms")
            .agg(*counts)
        )

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        validated_df = validate_events(stream, self._allowed)
        minute = floor_to_multiple(unix_millis("received_at"), MINUTE_MS).alias(
            "minute_ms"
        )
        outcome = (
            when(~is_valid(), "rejected")
            .when(col("defaulted"), "defaulted")
            .otherwise("timed")
        )
        yield self._publisher(request_records(validated_df))
        yield self._files(
            "quarantine",
            validated_df.filter(~is_valid()).select(*REJECTED_REQUEST_SCHEMA.names),
        )
        yield "tallies", counts_writer(
            count_duplicates(validated_df.select(minute, outcome.alias("outcome")))
        )


class LiveBulkIngest(_BaseIngestJob):
    """Publishes the events of each fully valid envelope in list order, and writes a receipt for every envelope.

    Receipts for rejected envelopes include the payload and validation errors, so they also serve as quarantine records.
    """

    _RECEIPT = build_schema(REJECTED_ENVELOPE_SCHEMA, accepted=INT)

    def quarantine(self) -> DataFrame:
        """Return the rejected envelopes with their validation errors."""
        return self.result().filter(~is_valid()).drop("accepted")

    def result(self) -> DataFrame:
        """Return the receipts with their ``accepted`` event counts. ``errors`` is empty for valid envelopes."""
        return read_file_sink(self.spark, f"{self.folder}/receipts", self._RECEIPT)

    def _writers(self, stream: DataFrame) -> Iterator[tuple[str, DataStreamWriter]]:
        validated_df = validate_envelopes(stream, self._allowed)
        receipt_columns = {
            "payload": when(~is_valid(), col("payload")),
            "accepted": when(is_valid(), size("events")).otherwise(0),
        }
        yield self._publisher(envelope_records(validated_df))
        yield self._files(
            "receipts",
            validated_df.withColumns(receipt_columns).select(*self._RECEIPT.names),
        )
