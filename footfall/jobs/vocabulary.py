"""Add aliases for the known event types and apply them retroactively."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, exists

from footfall.jobs.ingest import (
    REJECTED_ENVELOPE_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
    envelope_records,
    request_records,
)
from footfall.jobs.session_load import load_sessions
from footfall.operators.validation import is_valid, validate_envelopes, validate_events
from footfall.schemas import SESSION_GAP_MS, Vocabulary
from footfall.sources.event_log import FolderLog
from footfall.sources.lake import read_lake
from footfall.sources.storage import Staged
from footfall.sources.tables import FolderTable, Table
from footfall.streaming.landing import land_events

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecoveryReport:
    """Counts of requests (single and bulk) that the extended vocabulary recovers or still rejects."""

    recovered_requests: int
    rejected_requests: int


def widen_vocabulary(
    requests: DataFrame,
    envelopes: DataFrame,
    lake: DataFrame,
    warehouse: Table,
    output_dir: str,
    vocabulary: Vocabulary,
    previous: Vocabulary = Vocabulary(),
    gap_ms: int = SESSION_GAP_MS,
) -> RecoveryReport:
    """Recover requests rejected only for an event type alias that ``vocabulary`` adds, and recompute all sessions.

    Under ``output_dir``, recovered events are published to ``log`` and written to ``lake`` with their event types
    unchanged. Later loads should union that lake with the main one. Previously accepted requests are not republished,
    and those still invalid are written to ``rejected-requests`` and ``rejected-envelopes``. Rerunning with the same
    directory is idempotent.
    """
    spark = lake.sparkSession
    log = FolderLog(spark, f"{output_dir}/log")
    added_names = sorted(set(vocabulary.names) - set(previous.names))
    single_df = validate_events(requests, vocabulary.names)
    bulk_df = validate_envelopes(envelopes, vocabulary.names)
    request_has_alias = col("event_type").isin(added_names)
    envelope_has_alias = exists(
        "events", lambda event: event["event_type"].isin(added_names)
    )
    request_types = {
        "requests": (
            single_df.filter(~is_valid() | request_has_alias),
            request_records,
            REJECTED_REQUEST_SCHEMA,
        ),
        "envelopes": (
            bulk_df.filter(~is_valid() | envelope_has_alias),
            envelope_records,
            REJECTED_ENVELOPE_SCHEMA,
        ),
    }
    recovered_count = rejected_count = 0
    for name, (previously_rejected_df, encode_records, schema) in request_types.items():
        with Staged(previously_rejected_df, recovered=count_if(is_valid())) as staged:
            log.publish(
                encode_records(staged.rows), cursor=f"{name} with {added_names}"
            )
            FolderTable(spark, f"{output_dir}/rejected-{name}", schema).replace(
                staged.rows.filter(~is_valid())
            )
        recovered_count += staged.measures["recovered"]
        rejected_count += staged.count - staged.measures["recovered"]

    land_events(
        log.stream(), f"{output_dir}/checkpoints", lake=f"{output_dir}/lake", drain=True
    )
    events = lake.unionByName(read_lake(spark, f"{output_dir}/lake"))
    load_sessions(events, warehouse, gap_ms=gap_ms, vocabulary=vocabulary)
    report = RecoveryReport(recovered_count, rejected_count)
    logger.info("%s", report)
    return report
