"""Ingest requests and data lake events into the event log, and replay the log in batch."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, size, when

from footfall.operators.codec import decode_events, encode_events
from footfall.operators.validation import (
    explode_envelopes,
    is_valid,
    validate_envelopes,
    validate_events,
)
from footfall.schemas import (
    BULK_REQUEST_SCHEMA,
    EVENT_FIELDS,
    SINGLE_REQUEST_SCHEMA,
    TEXT,
    Vocabulary,
    build_schema,
)
from footfall.sources.event_log import EventLog
from footfall.sources.files import read_parquet
from footfall.sources.storage import Staged, hadoop_uri
from footfall.sources.tables import Sink

logger = logging.getLogger(__name__)

REJECTED_REQUEST_SCHEMA = build_schema(SINGLE_REQUEST_SCHEMA, errors=TEXT)
REJECTED_ENVELOPE_SCHEMA = build_schema(BULK_REQUEST_SCHEMA, errors=TEXT)


@dataclass(frozen=True)
class IngestReport:
    """Request and event counts for one ingested batch."""

    requests: int
    rejected_requests: int
    published_events: int


def request_records(checked: DataFrame) -> DataFrame:
    """Encode each valid single-event request as a log record."""
    return encode_events(checked.filter(is_valid()), headers=["request_id"])


def envelope_records(checked: DataFrame) -> DataFrame:
    """Encode valid envelopes as log records. There is no shuffle, so one task publishes each envelope in list order."""
    return encode_events(
        explode_envelopes(checked), headers=["envelope_id", "position"]
    )


def ingest_requests(
    requests: DataFrame,
    log: EventLog,
    quarantine: Sink,
    cursor: str = "",
    vocabulary: Vocabulary = Vocabulary(),
) -> IngestReport:
    """Validate single-event requests, publish the valid ones and quarantine the rest.

    ``cursor`` is the batch's idempotency key: a retry with the same cursor does not deliver the batch again.
    """
    return _ingest(
        validate_events(requests, vocabulary.names),
        request_records,
        lit(1),
        log,
        quarantine,
        cursor,
    )


def ingest_envelopes(
    envelopes: DataFrame,
    log: EventLog,
    quarantine: Sink,
    cursor: str = "",
    vocabulary: Vocabulary = Vocabulary(),
) -> IngestReport:
    """Publish the events of fully valid bulk envelopes and quarantine the other envelopes.

    See :func:`ingest_requests` for ``cursor``.
    """
    validated_df = validate_envelopes(envelopes, vocabulary.names)
    return _ingest(
        validated_df, envelope_records, size("events"), log, quarantine, cursor
    )


def _ingest(
    validated_df: DataFrame,
    encode_records: Callable[[DataFrame], DataFrame],
    event_count: Column,
    log: EventLog,
    quarantine: Sink,
    cursor: str,
) -> IngestReport:
    """Validate once and write both outputs. The quarantine is written last, so its cursor marks both as committed."""
    metrics = {
        "rejected": count_if(~is_valid()),
        "events": F.sum(when(is_valid(), event_count)),
    }
    with Staged(
        validated_df.withColumn("payload", when(~is_valid(), col("payload"))), **metrics
    ) as staged:
        if not cursor or quarantine.cursor() != cursor:
            log.publish(encode_records(staged.rows), cursor)
            quarantine.append(staged.rows.filter(~is_valid()), cursor)
    report = IngestReport(
        staged.count, staged.measures["rejected"], staged.measures["events"] or 0
    )
    logger.info("%s", report)
    return report


def republish(events: DataFrame, log: EventLog) -> None:
    """Publish stored events unchanged. Events with a null ``user_id`` have no record key and are skipped."""
    log.publish(encode_events(events.filter(col("user_id").isNotNull())))


def replay_log(log: EventLog, path: str) -> DataFrame:
    """Decode all retained records into a new Parquet dataset and return it. Corrupt records keep ``raw_value``."""
    raw_value = when(col("corrupt"), col("value")).alias("raw_value")
    decoded_df = decode_events(log.read()).select(
        "partition_id", "log_offset", *EVENT_FIELDS, "corrupt", raw_value
    )
    decoded_df.write.parquet(hadoop_uri(path))
    return read_parquet(decoded_df.sparkSession, path, decoded_df.schema)
