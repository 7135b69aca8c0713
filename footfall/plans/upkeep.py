"""Backfills from historical exports and data quality checks for the event log, lake and search index."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.clock import TimeLike, to_utc
from footfall.jobs import export_import
from footfall.operators import exports, intake, quality
from footfall.plans.shared_sql import EVENT_COLUMNS
from footfall.sources.dataset import read_events, read_table, table_path
from footfall.sources.storage import ScratchDir, materialize
from footfall.sources.tables import FolderTable


def _export_integer_sql(position: str) -> str:
    cell = f"cells[{position}]"
    return f"CASE WHEN regexp_full_match({cell}, '[+-]?[0-9]+') THEN try_cast({cell} AS BIGINT) END"


_EXPORTED = f"""
split AS (
  SELECT file_id, line_no,
         [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
          FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)] AS cells
  FROM export_lines
), layouts AS (
  SELECT file_id, [lower(cell) FOR cell IN cells] AS titles,
         least(list_position(titles, 'visitorid'), list_position(titles, 'user_id')) AS user_at,
         least(list_position(titles, 'itemid'), list_position(titles, 'item_id')) AS item_at,
         least(list_position(titles, 'event'), list_position(titles, 'event_type')) AS type_at,
         list_position(titles, 'timestamp') AS time_at
  FROM split WHERE line_no = 0
), exported AS (
  SELECT file_id, {_export_integer_sql("user_at")} AS user_id, {_export_integer_sql("item_at")} AS item_id,
         lower(cells[type_at]) AS event_type, {_export_integer_sql("time_at")} AS "timestamp"
  FROM split JOIN layouts USING (file_id)
  WHERE user_at + item_at + type_at + time_at IS NOT NULL AND event_type IN ('view', 'addtocart', 'transaction')
)"""


def import_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import events of known types from the CSV exports, parsing each file with its own header."""
    scratch_dir = ScratchDir(spark, "import")
    headers_df, lines_df = exports.split_headers(
        read_table(spark, data_dir, "export_lines")
    )
    quarantine = FolderTable(
        spark, scratch_dir / "unusable", export_import.REJECTED_EXPORT_SCHEMA
    )
    return export_import.import_exports(
        headers_df, lines_df, scratch_dir / "events", quarantine
    )


IMPORT_CSV_EXPORT_SQL = f"WITH {_EXPORTED} SELECT * EXCLUDE (file_id) FROM exported"


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing columns and the number of lines parsed into events for each CSV export."""
    headers_df, lines_df = exports.split_headers(
        read_table(spark, data_dir, "export_lines")
    )
    return exports.summarize_exports(
        lines_df, materialize(exports.locate_columns(headers_df))
    )


EXPORT_FILE_REPORT_SQL = f"""
WITH {_EXPORTED}
SELECT file_id,
       concat_ws(',', if(user_at IS NULL, 'user_id', NULL), if(item_at IS NULL, 'item_id', NULL),
                 if(type_at IS NULL, 'event_type', NULL), if(time_at IS NULL, 'timestamp', NULL)) AS missing,
       (SELECT count(*) FROM split WHERE file_id = layouts.file_id AND line_no <> 0) AS lines,
       (SELECT count(*) FROM exported WHERE file_id = layouts.file_id) AS events,
       (SELECT count(*) FROM exported
        WHERE file_id = layouts.file_id AND (user_id IS NULL OR item_id IS NULL OR "timestamp" IS NULL))
         AS incomplete_events
FROM layouts"""


def merge_export_into_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge missing exported events into a copy of the lake and return row counts by event type."""
    exported_df = import_csv_export(spark, data_dir)
    output_dir = ScratchDir(spark, "merge") / "lake"
    return export_import.merge_into_lake(
        exported_df, table_path(data_dir, "lake_events"), output_dir
    )


MERGE_EXPORT_INTO_LAKE_SQL = f"""
WITH {_EXPORTED},
tallied AS (
  SELECT nullif(event_type, '') AS event_type, 'before' AS tally FROM lake_events
  UNION ALL
  SELECT event_type, if(EXISTS (
           SELECT 1 FROM lake_events held
           WHERE held.user_id IS NOT DISTINCT FROM exported.user_id AND held.event_type = exported.event_type
             AND held.item_id IS NOT DISTINCT FROM exported.item_id
             AND held."timestamp" IS NOT DISTINCT FROM exported."timestamp"), 'skipped', 'inserted')
  FROM exported
)
SELECT event_type, count(*) FILTER (tally = 'before') AS rows_before, count(*) FILTER (tally = 'inserted') AS inserted,
       count(*) FILTER (tally = 'skipped') AS skipped, count(*) FILTER (tally <> 'skipped') AS rows_after
FROM tallied GROUP BY event_type"""


def dedupe_lake_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lake events, returning each event's occurrence count and first and last landing times."""
    return quality.dedupe_events(read_events(spark, data_dir))


DEDUPE_LAKE_EVENTS_SQL = f"""
SELECT {EVENT_COLUMNS}, count(*) AS copies, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM lake_events GROUP BY ALL"""


def reconcile_lake_index(
    spark: SparkSession, data_dir: str, index_emptied_at: TimeLike = "2026-06-08"
) -> DataFrame:
    """Return events whose counts differ between the lake and the index since the index was last cleared."""
    lake_df = read_events(spark, data_dir).filter(
        col("landed_at") > lit(to_utc(index_emptied_at))
    )
    return quality.reconcile(lake_df, read_table(spark, data_dir, "index_documents"))


RECONCILE_LAKE_INDEX_SQL = f"""
WITH copies AS (
  SELECT {EVENT_COLUMNS}, count(landed_at) AS lake_copies, count(doc_id) AS index_copies
  FROM (FROM lake_events WHERE landed_at > TIMESTAMPTZ '2026-06-08 00:00:00+00' UNION ALL BY NAME FROM index_documents)
  GROUP BY ALL
)
SELECT *, CASE WHEN index_copies = 0 THEN 'not_indexed' WHEN lake_copies = 0 THEN 'not_in_lake'
               WHEN index_copies > lake_copies THEN 'more_in_index' ELSE 'more_in_lake' END AS status
FROM copies WHERE lake_copies <> index_copies"""


def lake_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, unknown types, IDs outside int32, late or future-dated events, and duplicates per landing date."""
    return quality.get_daily_quality_metrics(read_events(spark, data_dir))


LAKE_QUALITY_BY_DAY_SQL = f"""
SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date, count(*) AS events,
       count(*) - count(user_id) AS no_user, count(*) - count(item_id) AS no_item,
       count(*) - count("timestamp") AS no_time,
       count(*) FILTER (coalesce(event_type, '') NOT IN ('view', 'addtocart', 'transaction')) AS unknown_type,
       count(*) FILTER (least(user_id, item_id) < -2147483648 OR greatest(user_id, item_id) > 2147483647) AS wide_id,
       count(*) FILTER ("timestamp"::HUGEINT * 1000 < epoch_us(landed_at) - 3600000000) AS late,
       count(*) FILTER ("timestamp"::HUGEINT * 1000 > epoch_us(landed_at)) AS early,
       count(*) - count(DISTINCT struct_pack({EVENT_COLUMNS})) AS repeats
FROM lake_events GROUP BY landed_date"""


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure lake freshness as the daily p50, p95 and p99 landing delay in seconds."""
    return intake.landing_delays(read_events(spark, data_dir))


LANDING_DELAYS_SQL = """
WITH delays AS (
  SELECT make_timestamp(epoch_us(landed_at))::DATE AS landed_date,
         ((greatest(epoch_us(landed_at) // 1000 - "timestamp"::HUGEINT, 0) + 999) // 1000)::BIGINT AS delay
  FROM lake_events WHERE "timestamp" IS NOT NULL
), days AS (SELECT landed_date, count(*) AS events, list(delay ORDER BY delay) AS sorted FROM delays GROUP BY ALL)
SELECT landed_date, events, sorted[(events * 50 + 99) // 100] AS p50_seconds,
       sorted[(events * 95 + 99) // 100] AS p95_seconds, sorted[(events * 99 + 99) // 100] AS p99_seconds
FROM days"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the log, which the landing stream skips silently."""
    return quality.find_offset_gaps(read_table(spark, data_dir, "topic_records"))


TOPIC_OFFSET_GAPS_SQL = """
SELECT partition_id, lag(log_offset) OVER place + 1 AS first_missing, log_offset - 1 AS last_missing,
       log_offset - first_missing AS missing, lag(sent_at) OVER place AS sent_before, sent_at AS sent_after
FROM topic_records WINDOW place AS (PARTITION BY partition_id ORDER BY log_offset) QUALIFY missing > 0"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log partition skew from keying by user, including the record count of each partition's hottest key."""
    return quality.get_partition_stats(read_table(spark, data_dir, "topic_records"))


TOPIC_PARTITION_LOAD_SQL = """
SELECT partition_id, count(*) AS records, sum(coalesce(octet_length(value), 0))::BIGINT AS value_bytes,
       count(DISTINCT key) AS distinct_keys, count(*) - count(key) AS unkeyed, max(key_records) AS top_key_records,
       count(*) / avg(count(*)) OVER () AS load_ratio
FROM (SELECT *, count(key) OVER (PARTITION BY partition_id, key) AS key_records FROM topic_records)
GROUP BY partition_id"""
