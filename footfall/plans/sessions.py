"""Queries that build, load, repair and analyze sessions from the data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from footfall.functions.clock import TimeLike, to_utc
from footfall.jobs import session_load
from footfall.operators import (
    session_reports,
    session_studies,
    session_upkeep,
    sessions,
)
from footfall.plans.shared_sql import (
    LAKE_SESSIONS_CTES,
    floor_sql,
    percent_sql,
    session_ctes,
)
from footfall.schemas import LAKE_EVENT_SCHEMA, SESSION_SCHEMA, WAREHOUSE_SESSION_SCHEMA
from footfall.sources.dataset import read_events, read_table
from footfall.sources.storage import ScratchDir
from footfall.sources.tables import FolderTable
from footfall.sources.warehouse import open_warehouse


def session_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user sessions with event counts and an engagement score, using a 30-minute inactivity timeout."""
    return sessions.build_sessions(read_events(spark, data_dir))


SCORED_SESSIONS_SQL = f"WITH {LAKE_SESSIONS_CTES} SELECT * FROM sessions"


def session_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append scored sessions to a new warehouse table, quarantine invalid rows, and return the loaded table."""
    scratch_dir = ScratchDir(spark, "session-load")
    warehouse = open_warehouse(spark, scratch_dir / "warehouse")
    quarantine = FolderTable(spark, scratch_dir / "set-aside", LAKE_EVENT_SCHEMA)
    session_load.load_sessions(
        read_events(spark, data_dir), warehouse, quarantine, append=True
    )
    return warehouse.read()


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events and sessions that a load from the lake would include."""
    return session_reports.run_counts(session_engagement(spark, data_dir))


RUN_COUNTS_SQL = f"""
WITH {LAKE_SESSIONS_CTES}
SELECT (SELECT count(*) FROM sessions_events) AS event_count, count(*) AS session_count FROM sessions"""


def warehouse_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sessions using the nine-column warehouse schema (timestamp types, 32-bit counts) and return the table."""
    warehouse = open_warehouse(
        spark,
        ScratchDir(spark, "session-load") / "warehouse",
        schema=WAREHOUSE_SESSION_SCHEMA,
    )
    session_load.load_warehouse_layout(read_events(spark, data_dir), warehouse)
    return warehouse.read()


_STORABLE = "BETWEEN -2208988800000 AND 253402300799999"

WAREHOUSE_SESSIONS_SQL = f"""
WITH {LAKE_SESSIONS_CTES}
SELECT session_id, user_id,
       CASE WHEN session_start {_STORABLE} THEN make_timestamp(session_start * 1000) END AS session_start,
       CASE WHEN session_end {_STORABLE} THEN make_timestamp(session_end * 1000) END AS session_end,
       session_duration_seconds, view_count::INT AS view_count, addtocart_count::INT AS addtocart_count,
       transaction_count::INT AS transaction_count, total_events::INT AS total_events
FROM sessions"""


def event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time since the user's previous event and a new-session flag for each lake event."""
    return sessions.with_event_gaps(
        read_events(spark, data_dir).select("user_id", "timestamp")
    )


_GAPS = """
gaps AS (
  SELECT *, lag("timestamp") OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS FIRST) AS prev_timestamp,
         ("timestamp"::HUGEINT - prev_timestamp) / 1000 AS time_diff,
         (prev_timestamp IS NULL OR time_diff > 1800)::INT AS new_session
  FROM lake_events
)"""

EVENT_GAPS_SQL = f'WITH {_GAPS} SELECT user_id, "timestamp", prev_timestamp, time_diff, new_session FROM gaps'


def sessionize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lake event to a session and add a flag for each known event type."""
    return sessions.with_event_flags(
        sessions.sessionize(
            read_events(spark, data_dir).drop("session_id", "landed_at")
        )
    )


SESSIONIZE_EVENTS_SQL = f"""
WITH {_GAPS}
SELECT user_id, item_id, event_type, "timestamp",
       sum(new_session) OVER (PARTITION BY user_id ORDER BY "timestamp" NULLS FIRST)::BIGINT AS session_number,
       concat_ws('_', user_id, session_number) AS session_id,
       if(event_type = 'view', 1, 0) AS view_flag,
       if(event_type = 'addtocart', 1, 0) AS cart_flag,
       if(event_type = 'transaction', 1, 0) AS purchase_flag
FROM gaps"""


def engagement_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted events per minute for each session. Unlike the score, this favours fast-paced sessions."""
    rates_df = sessions.with_engagement_rate(session_engagement(spark, data_dir))
    return rates_df.select(
        "user_id",
        "session_id",
        "weighted_events",
        "duration_minutes",
        "engagement_rate",
    )


ENGAGEMENT_RATE_SQL = f"""
WITH {LAKE_SESSIONS_CTES}
SELECT user_id, session_id, view_count + 3 * addtocart_count + 10 * transaction_count AS weighted_events,
       (session_end - session_start) / 60000 AS duration_minutes,
       weighted_events / nullif(duration_minutes, 0) AS engagement_rate
FROM sessions"""


def user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, mean duration, purchases, cart adds and views per user directly from the lake."""
    return session_reports.compute_user_totals(session_engagement(spark, data_dir))


USER_TOTALS_SQL = f"""
WITH {LAKE_SESSIONS_CTES}
SELECT user_id, count(*) AS total_sessions, avg(session_duration_seconds) AS avg_duration,
       sum(transaction_count)::BIGINT AS total_purchases, sum(addtocart_count)::BIGINT AS total_atc,
       sum(view_count)::BIGINT AS total_views
FROM sessions GROUP BY user_id"""


def funnel_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion funnel per session duration bucket and overall."""
    return session_reports.funnel_by_duration(session_engagement(spark, data_dir))


FUNNEL_BY_DURATION_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
bucketed AS (
  SELECT *, unnest(['all', CASE WHEN session_duration_seconds < 60 THEN '< 1 min'
                                WHEN session_duration_seconds < 300 THEN '1-5 min'
                                WHEN session_duration_seconds < 1800 THEN '5-30 min' ELSE '> 30 min' END]) AS bucket
  FROM sessions
)
SELECT bucket, count(*) AS sessions, sum(view_count)::BIGINT AS total_views, sum(addtocart_count)::BIGINT AS total_atc,
       sum(transaction_count)::BIGINT AS total_purchases, {percent_sql("total_purchases", "total_views")} AS conversion_rate
FROM bucketed GROUP BY bucket"""


def daily_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sessions, users, bounces, converting sessions, mean and median duration, and mean score."""
    return session_reports.build_daily_report(session_engagement(spark, data_dir))


DAILY_SESSION_REPORT_SQL = f"""
WITH {LAKE_SESSIONS_CTES}
SELECT {floor_sql("session_start", 86_400_000)} AS day_ms, count(*) AS sessions, count(DISTINCT user_id) AS users,
       count(*) FILTER (total_events = 1) AS bounces, count(*) FILTER (transaction_count > 0) AS buying_sessions,
       avg(session_duration_seconds) AS avg_duration, median(session_duration_seconds) AS median_duration,
       avg(engagement_score) AS avg_score
FROM sessions GROUP BY day_ms"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts and peak concurrent sessions per hour."""
    return session_reports.concurrent_sessions(session_engagement(spark, data_dir))


CONCURRENT_SESSIONS_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
starts AS (SELECT {floor_sql("session_start", 3_600_000)} AS hour_ms, session_start AS at_ms FROM sessions),
moments AS (SELECT hour_ms, at_ms FROM starts UNION SELECT hour_ms, hour_ms FROM starts),
levels AS (
  SELECT hour_ms, at_ms, count(*) AS open
  FROM moments JOIN sessions ON at_ms BETWEEN session_start AND session_end GROUP BY ALL
)
SELECT hour_ms, started, open AS peak_open, at_ms AS peak_at_ms
FROM levels JOIN (SELECT hour_ms, count(*) AS started FROM starts GROUP BY ALL) USING (hour_ms)
QUALIFY row_number() OVER (PARTITION BY hour_ms ORDER BY open DESC, at_ms) = 1"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each funnel step in order: view, add to cart, purchase."""
    return session_studies.ordered_funnel(read_events(spark, data_dir))


ORDERED_FUNNEL_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
viewed AS (SELECT user_id, session_no, min(ms) AS since FROM sessions_events WHERE event_type = 'view' GROUP BY ALL),
carted AS (
  SELECT user_id, session_no, min(ms) AS since FROM sessions_events JOIN viewed USING (user_id, session_no)
  WHERE event_type = 'addtocart' AND ms >= viewed.since GROUP BY ALL
), bought AS (
  SELECT DISTINCT user_id, session_no FROM sessions_events JOIN carted USING (user_id, session_no)
  WHERE event_type = 'transaction' AND ms >= since
), steps AS (
  SELECT 1 AS step, 'view' AS event_type, count(*) AS sessions FROM viewed
  UNION ALL SELECT 2, 'addtocart', count(*) FROM carted
  UNION ALL SELECT 3, 'transaction', count(*) FROM bought
)
SELECT *, sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS step_rate FROM steps"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number and length of sessions under inactivity limits from 5 to 120 minutes."""
    return session_studies.compute_gap_sensitivity(read_events(spark, data_dir))


SESSION_GAP_SENSITIVITY_SQL = "\nUNION ALL\n".join(
    f"""(WITH {session_ctes("lake_events", gap_ms=minutes * 60_000)}
SELECT {minutes} AS gap_minutes, count(*) AS sessions, count(*) FILTER (total_events = 1) AS bounces,
       avg(session_duration_seconds) AS avg_duration, max(total_events) AS max_events
FROM sessions)""" for minutes in (5, 15, 30, 60, 120)
)


def session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each session path through view, add-to-cart and purchase events."""
    return session_studies.session_paths(read_events(spark, data_dir))


SESSION_PATHS_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
known AS (
  SELECT *, list_position(['view', 'addtocart', 'transaction'], event_type) AS stage
  FROM sessions_events WHERE event_type IN ('view', 'addtocart', 'transaction')
), turns AS (
  SELECT * FROM known
  QUALIFY stage IS DISTINCT FROM lag(stage) OVER (PARTITION BY user_id, session_no ORDER BY ms, stage)
), routes AS (
  SELECT user_id || '_' || session_no AS id, string_agg(event_type, '>' ORDER BY ms, stage) AS route, count(*) AS steps
  FROM turns GROUP BY ALL
)
SELECT coalesce(route, '') AS path, coalesce(steps, 0) AS step_count, count(*) AS sessions,
       count(*) / sum(count(*)) OVER () AS share
FROM sessions LEFT JOIN routes ON id = session_id GROUP BY route, steps"""


def client_session_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare client-provided session IDs with inactivity-based sessions for each user."""
    return session_studies.compare_client_sessions(read_events(spark, data_dir))


CLIENT_SESSION_AGREEMENT_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
labels AS (
  SELECT DISTINCT user_id, session_no, nullif(nullif(session_id, ''), 'undefined') AS id FROM sessions_events
), spread AS (
  SELECT *, count(id) OVER (PARTITION BY user_id, session_no) AS ids, count(id) OVER (PARTITION BY user_id, id) AS homes
  FROM labels
)
SELECT user_id, count(DISTINCT session_no) AS sessions, count(DISTINCT id) AS client_ids,
       count(*) FILTER (ids = 0) AS unlabelled_sessions, count(DISTINCT session_no) FILTER (ids > 1) AS mixed_sessions,
       count(DISTINCT id) FILTER (homes > 1) AS split_ids, count(*) FILTER (ids = 1 AND homes = 1) AS matching_sessions
FROM spread GROUP BY user_id"""


def session_change_feed(
    spark: SparkSession, data_dir: str, since: TimeLike = "2026-06-08"
) -> DataFrame:
    """Return the session inserts, updates and deletes caused by events that landed at or after ``since``."""
    return session_upkeep.compute_session_changes(
        read_events(spark, data_dir), col("landed_at") >= lit(to_utc(since))
    )


SESSION_CHANGE_FEED_SQL = f"""
WITH {session_ctes("(FROM lake_events WHERE landed_at < TIMESTAMPTZ '2026-06-08 00:00:00+00')", "earlier")},
{LAKE_SESSIONS_CTES}
SELECT user_id, session_id,
       CASE WHEN o.total_events IS NULL THEN 'insert' WHEN n.total_events IS NULL THEN 'delete' ELSE 'update' END
         AS change,
       o.session_start AS old_start, o.session_end AS old_end, o.total_events AS old_events,
       n.session_start AS new_start, n.session_end AS new_end, n.total_events AS new_events
FROM earlier o FULL JOIN sessions n USING (user_id, session_id)
WHERE [old_start, old_end, old_events] IS DISTINCT FROM [new_start, new_end, new_events]"""


def repair_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a warehouse table built by hourly appends to one row per session and return the rewritten table."""
    scratch_dir = ScratchDir(spark, "repair")
    warehouse = open_warehouse(spark, scratch_dir / "warehouse")
    quarantine = FolderTable(spark, scratch_dir / "set-aside", SESSION_SCHEMA)
    session_load.repair_sessions(
        read_table(spark, data_dir, "loaded_sessions"), warehouse, quarantine
    )
    return warehouse.read()


REPAIR_SESSION_TABLE_SQL = """
WITH fullest AS (
  SELECT * FROM loaded_sessions WHERE user_id IS NOT NULL AND session_start IS NOT NULL AND session_end IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY user_id, session_start, session_end
    ORDER BY total_events DESC, view_count DESC, addtocart_count DESC, transaction_count DESC, engagement_score DESC
  ) = 1
)
SELECT * REPLACE (user_id || '_' || row_number() OVER (PARTITION BY user_id ORDER BY session_start) AS session_id,
                  (session_end::HUGEINT - session_start) / 1000 AS session_duration_seconds)
FROM fullest kept
WHERE NOT EXISTS (
  SELECT 1 FROM fullest wider
  WHERE wider.user_id = kept.user_id
    AND wider.session_start <= kept.session_start AND wider.session_end >= kept.session_end
    AND (wider.session_start < kept.session_start OR wider.session_end > kept.session_end))"""
