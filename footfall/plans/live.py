"""Streaming jobs, each run over a recorded stream until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from footfall.plans.shared_sql import (
    VALIDATED_REQUESTS_CTES,
    DECODED_CTES,
    floor_sql,
    session_ctes,
)
from footfall.schemas import SINGLE_REQUEST_SCHEMA
from footfall.sources.dataset import table_path
from footfall.sources.event_log import FolderLog
from footfall.sources.files import stream_parquet
from footfall.sources.storage import ScratchDir
from footfall.streaming import panels
from footfall.streaming.carts import LiveCartOutcomes
from footfall.streaming.ingest import LiveIngest
from footfall.streaming.live import LiveJob
from footfall.streaming.sessions import LiveDedupe, LiveSessions
from footfall.streaming.timeliness import LateEventMonitor

_TIMELY = f"""{DECODED_CTES},
timely AS (SELECT * FROM decoded WHERE "timestamp" BETWEEN sent_ms - 600000 AND sent_ms + 600000)"""


def _run_until_caught_up(
    job: type[LiveJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    records = FolderLog(spark, table_path(data_dir, "topic_records")).stream()
    return job(spark, ScratchDir(spark, "live") / "job").drain(records)


def live_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in the stream by type."""
    return _run_until_caught_up(panels.EventTypesPanel, spark, data_dir)


LIVE_EVENT_TYPES_SQL = f"WITH {DECODED_CTES} SELECT event_type, count(*) AS events FROM decoded GROUP BY event_type"


def live_events_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in the stream per 10-second event-time window, updating counts as late events arrive."""
    return _run_until_caught_up(panels.TrafficPanel, spark, data_dir)


LIVE_EVENTS_OVER_TIME_SQL = f"""
WITH {DECODED_CTES}
SELECT {floor_sql('"timestamp"', 10_000)} AS bucket_start_ms, count(*) AS events
FROM decoded WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def live_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users in the stream using fixed-size state."""
    return _run_until_caught_up(panels.UniqueUsersPanel, spark, data_dir)


def live_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-viewed items in the stream."""
    return _run_until_caught_up(panels.TopItemsPanel, spark, data_dir)


LIVE_TOP_ITEMS_SQL = f"""
WITH {DECODED_CTES}
SELECT item_id, count(*) AS views FROM decoded WHERE event_type = 'view' AND item_id IS NOT NULL
GROUP BY item_id ORDER BY views DESC, item_id LIMIT 10"""


def live_trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-viewed items per one-hour window, sliding every 15 minutes."""
    return _run_until_caught_up(panels.TrendingItemsPanel, spark, data_dir)


LIVE_TRENDING_ITEMS_SQL = f"""
WITH {_TIMELY},
windowed AS (
  SELECT item_id, {floor_sql('"timestamp"', 900_000)} - 900000 * unnest(range(4)) AS window_start_ms
  FROM timely WHERE event_type = 'view' AND item_id IS NOT NULL
)
SELECT window_start_ms, row_number() OVER (PARTITION BY window_start_ms ORDER BY count(*) DESC, item_id)::INT AS place,
       item_id, count(*) AS views
FROM windowed GROUP BY window_start_ms, item_id QUALIFY place <= 5"""


def live_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize on-time events in the stream, and return both emitted and open sessions with their scores."""
    return _run_until_caught_up(LiveSessions, spark, data_dir)


LIVE_SESSIONS_SQL = f"""
WITH {_TIMELY}, {session_ctes("timely")}
SELECT user_id, session_start, session_end, total_events, engagement_score FROM sessions"""


def live_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer retries, and return each retained log record with its count of dropped duplicates."""
    return _run_until_caught_up(LiveDedupe, spark, data_dir).drop("key", "value")


LIVE_DEDUPE_SQL = """
WITH placed AS (
  SELECT *, row_number() OVER copies AS copy_no, count(*) OVER (PARTITION BY key, value) AS copy_count,
         epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER copies AS pause_us
  FROM topic_records WHERE octet_length(value) > 0
  WINDOW copies AS (PARTITION BY key, value ORDER BY sent_at, partition_id, log_offset)
)
SELECT partition_id, log_offset, sent_at,
       coalesce(lead(copy_no) OVER (PARTITION BY key, value ORDER BY copy_no), copy_count + 1) - copy_no - 1 AS dropped
FROM placed WHERE pause_us IS NULL OR pause_us > 600000000"""


def live_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, early and untimestamped records by send hour. Records not on time go to a side output."""
    return _run_until_caught_up(LateEventMonitor, spark, data_dir)


LIVE_LATE_EVENTS_SQL = f"""
WITH {DECODED_CTES}
SELECT {floor_sql("sent_ms", 3_600_000)} AS hour_ms, count(*) FILTER (abs(delay) <= 600000) AS on_time,
       count(*) FILTER (delay > 600000) AS late, count(*) FILTER (delay < -600000) AS early,
       count(*) - count(delay) AS untimed, count(DISTINCT user_id) FILTER (delay > 600000) AS late_users
FROM (SELECT *, sent_ms - "timestamp"::HUGEINT AS delay FROM decoded) GROUP BY hour_ms"""


def live_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each on-time cart add in the stream until the item is purchased or 30 minutes have passed."""
    return _run_until_caught_up(LiveCartOutcomes, spark, data_dir)


LIVE_CART_OUTCOMES_SQL = f"""
WITH {_TIMELY}
SELECT cart.user_id, cart.item_id, cart."timestamp" AS added_ms, min(sale."timestamp") AS purchased_ms,
       if(purchased_ms IS NULL, 'abandoned', 'bought') AS outcome
FROM timely cart LEFT JOIN timely sale
  ON sale.event_type = 'transaction' AND sale.user_id = cart.user_id AND sale.item_id = cart.item_id
 AND sale."timestamp" BETWEEN cart."timestamp" AND cart."timestamp" + 1800000
WHERE cart.event_type = 'addtocart' AND cart.user_id IS NOT NULL AND cart.item_id IS NOT NULL
GROUP BY cart.user_id, cart.item_id, cart."timestamp"
"""


def live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish or quarantine the single-event requests as a stream, and return the counts per minute of receipt."""
    run = ScratchDir(spark, "live")
    requests = stream_parquet(
        spark, table_path(data_dir, "single_requests"), SINGLE_REQUEST_SCHEMA
    )
    return LiveIngest(spark, run / "job", FolderLog(spark, run / "log")).drain(requests)


LIVE_INGEST_SQL = f"""
WITH {VALIDATED_REQUESTS_CTES}
SELECT epoch_us(received_at) // 60000000 * 60000 AS minute_ms, count(*) FILTER (errors = '') AS accepted,
       count(*) FILTER (errors <> '') AS rejected, count(*) FILTER (errors = '' AND requests.defaulted) AS defaulted
FROM requests GROUP BY minute_ms"""
