"""Ingestion queries: requests to the event log, the log to the lake and search index, and the end-to-end pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from footfall.jobs import index_restore, ingest, session_load, vocabulary
from footfall.operators import codec, intake, validation
from footfall.plans.shared_sql import (
    VALIDATED_ENVELOPES_CTES,
    VALIDATED_REQUESTS_CTES,
    DECODED_CTES,
    EVENT_COLUMNS,
    validated_envelopes_ctes,
    validated_requests_ctes,
    floor_sql,
    session_ctes,
)
from footfall.schemas import (
    BULK_REQUEST_SCHEMA,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    INDEX_DOCUMENT_SCHEMA,
    SESSION_COUNT_COLUMNS,
    WIDE_VOCABULARY,
)
from footfall.sources.dataset import read_events, read_table, table_path
from footfall.sources.event_log import FolderLog
from footfall.sources.files import stream_parquet
from footfall.sources.lake import read_lake
from footfall.sources.search_index import open_index
from footfall.sources.storage import ScratchDir
from footfall.sources.tables import FolderTable
from footfall.sources.warehouse import open_warehouse
from footfall.streaming.ingest import LiveBulkIngest
from footfall.streaming.landing import land_events


def _publish_single_requests(
    spark: SparkSession, data_dir: str, run: ScratchDir
) -> FolderLog:
    log = FolderLog(spark, run / "log")
    quarantine = FolderTable(spark, run / "requests", ingest.REJECTED_REQUEST_SCHEMA)
    ingest.ingest_requests(
        read_table(spark, data_dir, "single_requests"), log, quarantine
    )
    return log


def _publish_envelopes(
    spark: SparkSession, data_dir: str, run: ScratchDir
) -> FolderLog:
    log = FolderLog(spark, run / "log")
    quarantine = FolderTable(spark, run / "envelopes", ingest.REJECTED_ENVELOPE_SCHEMA)
    ingest.ingest_envelopes(
        read_table(spark, data_dir, "bulk_requests"), log, quarantine
    )
    return log


def _read_published_events(log: FolderLog) -> DataFrame:
    """Read records published by this library and parse them with the event schema, as a downstream consumer would."""
    records = log.read().withColumns(
        {col_name: col(col_name).cast("string") for col_name in ("key", "value")}
    )
    return records.select(
        "headers", "key", "value", inline(array(from_json("value", EVENT_SCHEMA)))
    )


def _read_published_bulk_events(log: FolderLog) -> DataFrame:
    return _read_published_events(log).select(
        codec.get_header("envelope_id").cast("long").alias("envelope_id"),
        codec.get_header("position").cast("int").alias("position"),
        "key",
        *EVENT_FIELDS,
    )


def ingest_single_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish single-event requests, and return the log record for each accepted request."""
    log = _publish_single_requests(spark, data_dir, ScratchDir(spark, "ingest-single"))
    return _read_published_events(log).select(
        codec.get_header("request_id").cast("long").alias("request_id"),
        "key",
        *EVENT_FIELDS,
    )


INGEST_SINGLE_EVENTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}
SELECT request_id, user_id::VARCHAR AS key, {EVENT_COLUMNS} FROM requests WHERE errors = ''"""


def ingest_bulk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and publish bulk envelopes (all-or-nothing per envelope), and return the accepted events' log records."""
    return _read_published_bulk_events(
        _publish_envelopes(spark, data_dir, ScratchDir(spark, "ingest-bulk"))
    )


INGEST_BULK_EVENTS_SQL = f"""
WITH {VALIDATED_ENVELOPES_CTES}
SELECT envelope_id, position, user_id::VARCHAR AS key, {EVENT_COLUMNS}
FROM listed_events JOIN envelopes USING (envelope_id) WHERE ok"""


def live_bulk_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bulk envelopes as a stream, and return the published events plus envelopes with no accepted events."""
    run = ScratchDir(spark, "live")
    log = FolderLog(spark, run / "log")
    envelopes_path = table_path(data_dir, "bulk_requests")
    receipts = LiveBulkIngest(spark, run / "job", log).drain(
        stream_parquet(spark, envelopes_path, BULK_REQUEST_SCHEMA)
    )
    empty_or_rejected = receipts.filter(col("accepted") == 0).select(
        "envelope_id", validation.validation_status()
    )
    events = _read_published_bulk_events(log).withColumn("status", lit("ok"))
    return empty_or_rejected.unionByName(events, allowMissingColumns=True)


LIVE_BULK_INGEST_SQL = f"""
WITH {VALIDATED_ENVELOPES_CTES}
SELECT envelope_id, if(ok, 'ok', 'rejected') AS status, position, user_id::VARCHAR AS key, {EVENT_COLUMNS}
FROM envelopes LEFT JOIN (SELECT *, true AS ok FROM listed_events) USING (envelope_id, ok)"""


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-event requests that fail validation, listing every invalid field."""
    validated = validation.validate_events(
        read_table(spark, data_dir, "single_requests")
    )
    return validated.filter(~validation.is_valid()).select(
        "request_id", "errors", "payload"
    )


REJECTED_EVENTS_SQL = f"WITH {VALIDATED_REQUESTS_CTES} SELECT request_id, errors, payload FROM requests WHERE errors <> ''"


def request_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each single-event request, with either the event as published or its validation errors."""
    return validation.build_request_receipts(
        validation.validate_events(read_table(spark, data_dir, "single_requests"))
    )


REQUEST_RECEIPTS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}
SELECT request_id, if(errors = '', 'ok', 'rejected') AS status,
       if(errors = '', to_json(struct_pack({EVENT_COLUMNS}))::VARCHAR, NULL) AS event, nullif(errors, '') AS errors
FROM requests"""


def bulk_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and accepted event count for each bulk envelope."""
    return validation.build_envelope_receipts(
        validation.validate_envelopes(read_table(spark, data_dir, "bulk_requests"))
    )


BULK_RECEIPTS_SQL = f"""
WITH {VALIDATED_ENVELOPES_CTES}
SELECT envelope_id, if(ok, 'ok', 'rejected') AS status, if(ok, size, 0)::INT AS accepted FROM envelopes"""


def request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize volume, rejection rate and peak per-second load by hour and request kind, to size the ingest tier."""
    return intake.request_traffic(
        validation.validate_events(read_table(spark, data_dir, "single_requests")),
        validation.validate_envelopes(read_table(spark, data_dir, "bulk_requests")),
    )


REQUEST_TRAFFIC_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}, {VALIDATED_ENVELOPES_CTES},
received AS (
  SELECT 'single' AS kind, received_at, errors = '' AS ok, 1 AS size FROM requests
  UNION ALL SELECT 'bulk', received_at, ok, size FROM envelopes JOIN bulk_requests USING (envelope_id)
), paced AS (
  SELECT *, count(*) OVER same_second AS second_requests, sum(if(ok, size, 0)) OVER same_second AS second_events
  FROM received WINDOW same_second AS (PARTITION BY kind, {floor_sql("epoch_us(received_at)", 1_000_000)})
)
SELECT {floor_sql("epoch_us(received_at)", 3_600_000_000)} // 1000 AS hour_ms, kind, count(*) AS requests,
       count(*) FILTER (NOT ok) AS rejected, sum(if(ok, size, 0))::BIGINT AS accepted_events,
       max(second_requests) AS peak_second_requests, max(second_events)::BIGINT AS peak_second_events,
       count(*) FILTER (NOT ok) / count(*) AS rejected_share
FROM paced GROUP BY hour_ms, kind"""


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the retained log in batch and flag corrupt records. Their raw bytes are stored but not returned."""
    log = FolderLog(spark, table_path(data_dir, "topic_records"))
    return ingest.replay_log(log, ScratchDir(spark, "replay") / "events").drop(
        "raw_value"
    )


DECODE_EVENTS_SQL = f"WITH {DECODED_CTES} SELECT partition_id, log_offset, {EVENT_COLUMNS}, corrupt FROM decoded"


def republish_lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish lake events to a new log, and return its records with their decoded event fields."""
    log = FolderLog(spark, ScratchDir(spark, "republish") / "log")
    ingest.republish(read_table(spark, data_dir, "lake_events"), log)
    return _read_published_events(log).select("key", "value", *EVENT_FIELDS)


REPUBLISH_LAKE_EVENTS_SQL = f"""
SELECT user_id::VARCHAR AS key, to_json(struct_pack({EVENT_COLUMNS}))::VARCHAR AS value, {EVENT_COLUMNS}
FROM lake_events WHERE user_id IS NOT NULL"""


def land_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a new lake and a new search index, and return the contents of both sinks."""
    run = ScratchDir(spark, "land")
    index = open_index(spark, run / "index")
    records = FolderLog(spark, table_path(data_dir, "topic_records")).stream()
    land_events(
        records, run / "checkpoints", lake=run / "lake", index=index, drain=True
    )
    lake_events = read_lake(spark, run / "lake").select(
        lit("lake").alias("sink"), *EVENT_FIELDS
    )
    return lake_events.unionByName(
        index.read().select(lit("index").alias("sink"), *EVENT_FIELDS)
    )


LAND_EVENT_STREAM_SQL = f"""
WITH {DECODED_CTES}
SELECT 'index' AS sink, {EVENT_COLUMNS} FROM decoded
UNION ALL SELECT 'lake', user_id, item_id, nullif(event_type, ''), "timestamp", session_id FROM decoded"""


def index_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a new search index only, and return its documents."""
    run = ScratchDir(spark, "index")
    index = open_index(spark, run / "index")
    records = FolderLog(spark, table_path(data_dir, "topic_records")).stream()
    land_events(records, run / "checkpoints", index=index, drain=True)
    return index.read().select(*EVENT_FIELDS)


INDEX_EVENT_STREAM_SQL = f"WITH {DECODED_CTES} SELECT {EVENT_COLUMNS} FROM decoded"


def restore_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the index to one document per lake row, and return its documents with the IDs of those retained."""
    run = ScratchDir(spark, "restore")
    documents = read_table(spark, data_dir, "index_documents")
    restored_index = open_index(spark, run / "index")
    quarantine = FolderTable(spark, run / "set-aside", INDEX_DOCUMENT_SCHEMA)
    index_restore.restore_index(
        read_events(spark, data_dir), documents, restored_index, quarantine
    )
    return index_restore.with_retained_doc_ids(restored_index.read(), documents).select(
        "kept_doc_id", *EVENT_FIELDS
    )


RESTORE_SEARCH_INDEX_SQL = f"""
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id IS NULL, {EVENT_COLUMNS} ORDER BY doc_id) AS copy_no
  FROM (SELECT NULL AS doc_id, {EVENT_COLUMNS} FROM lake_events
        UNION ALL SELECT doc_id, {EVENT_COLUMNS} FROM index_documents)
)
SELECT max(doc_id) AS kept_doc_id, {EVENT_COLUMNS} FROM copies
GROUP BY copy_no, {EVENT_COLUMNS} HAVING bool_or(doc_id IS NULL)"""


def requests_to_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all requests through the log and lake into the warehouse, verify the load, and return the sessions."""
    run = ScratchDir(spark, "flow")
    _publish_single_requests(spark, data_dir, run)
    log = _publish_envelopes(spark, data_dir, run)
    land_events(log.stream(), run / "checkpoints", lake=run / "lake", drain=True)
    warehouse = open_warehouse(spark, run / "warehouse")
    session_load.run_hourly_load(read_lake(spark, run / "lake"), warehouse)
    return warehouse.read()


REQUESTS_TO_SESSIONS_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}, {VALIDATED_ENVELOPES_CTES},
accepted AS (
  SELECT {EVENT_COLUMNS} FROM requests WHERE errors = ''
  UNION ALL SELECT {EVENT_COLUMNS} FROM listed_events JOIN envelopes USING (envelope_id) WHERE ok
), {session_ctes("accepted")}
SELECT * FROM sessions"""


def widen_event_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow page_view, add_to_cart and purchase, reprocess requests rejected for those types, and rescore all sessions."""
    run = ScratchDir(spark, "vocabulary")
    warehouse = open_warehouse(spark, run / "warehouse")
    request_dfs = [
        read_table(spark, data_dir, table)
        for table in ("single_requests", "bulk_requests")
    ]
    vocabulary.widen_vocabulary(
        *request_dfs,
        read_events(spark, data_dir),
        warehouse,
        run / "recovered",
        WIDE_VOCABULARY,
    )
    return warehouse.read().select(
        "user_id", "session_start", *SESSION_COUNT_COLUMNS, "engagement_score"
    )


WIDEN_EVENT_VOCABULARY_SQL = f"""
WITH {validated_requests_ctes(WIDE_VOCABULARY.names)}, {validated_envelopes_ctes(WIDE_VOCABULARY.names)},
synonyms (event_type, known_as) AS (
  VALUES ('page_view', 'view'), ('add_to_cart', 'addtocart'), ('purchase', 'transaction')
), widened AS (
  SELECT user_id, "timestamp", coalesce(known_as, event_type) AS event_type FROM (
    SELECT {EVENT_COLUMNS} FROM lake_events
    UNION ALL SELECT {EVENT_COLUMNS} FROM requests JOIN synonyms USING (event_type) WHERE errors = ''
    UNION ALL SELECT {EVENT_COLUMNS} FROM listed_events JOIN envelopes USING (envelope_id)
    WHERE ok AND envelope_id IN (SELECT envelope_id FROM listed_events JOIN synonyms USING (event_type))
  ) LEFT JOIN synonyms USING (event_type)
), {session_ctes("widened")}
SELECT user_id, session_start, total_events, view_count, addtocart_count, transaction_count, engagement_score
FROM sessions"""
