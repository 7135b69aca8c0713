"""Audience and traffic queries, both exact and approximate (sketch-based)."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audience, session_reports, sketches
from footfall.operators.sessions import build_sessions
from footfall.plans.shared_sql import (
    LAKE_SESSIONS_CTES,
    floor_sql,
    percent_sql,
    session_ctes,
)
from footfall.sources.dataset import read_events
from footfall.sources.storage import ScratchDir, materialize
from footfall.sources.tables import FolderTable

_USER_DAYS = f"""
user_days AS (
  SELECT DISTINCT user_id, {floor_sql('"timestamp"', 86_400_000)} AS day_ms
  FROM lake_events WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
)"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new users and rolling 1-, 7- and 28-day active users for each day."""
    return audience.active_users(read_events(spark, data_dir))


ACTIVE_USERS_SQL = f"""
WITH {_USER_DAYS},
seen AS (SELECT user_id, day_ms AS seen_ms, min(day_ms) OVER (PARTITION BY user_id) AS first_ms FROM user_days)
SELECT day_ms, count(*) FILTER (seen_ms = day_ms) AS users_1d,
       count(DISTINCT user_id) FILTER (seen_ms > day_ms - 604800000) AS users_7d,
       count(DISTINCT user_id) AS users_28d, count(*) FILTER (first_ms = day_ms) AS new_users
FROM (SELECT DISTINCT day_ms FROM user_days) JOIN seen ON seen_ms <= day_ms AND seen_ms > day_ms - 2419200000
GROUP BY day_ms"""


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    return audience.retention_cohorts(read_events(spark, data_dir))


RETENTION_COHORTS_SQL = f"""
WITH {_USER_DAYS},
weeks AS (
  SELECT DISTINCT user_id, {floor_sql("(day_ms + 259200000)", 604_800_000)} - 259200000 AS week_ms FROM user_days
), members AS (
  SELECT user_id, min(week_ms) AS cohort_ms, count(*) OVER (PARTITION BY min(week_ms)) AS cohort_users
  FROM weeks GROUP BY user_id
)
SELECT cohort_ms, (week_ms - cohort_ms) // 604800000 AS weeks_since, count(*) AS active_users, cohort_users,
       count(*) / cohort_users AS retention
FROM weeks JOIN members USING (user_id) GROUP BY cohort_ms, week_ms, cohort_users"""


def automated_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bots: users with at least 30 events within a minute or at least 100 in one session."""
    events = read_events(spark, data_dir)
    return audience.automated_users(events, build_sessions(events))


AUTOMATED_USERS_SQL = f"""
WITH {LAKE_SESSIONS_CTES},
paced AS (
  SELECT user_id, session_no, count(*) OVER (PARTITION BY user_id, session_no) AS in_session,
         count(*) OVER (PARTITION BY user_id ORDER BY ms RANGE BETWEEN CURRENT ROW AND 59999 FOLLOWING) AS in_minute
  FROM sessions_events
)
SELECT user_id, count(*) AS events, max(session_no) AS sessions, max(in_minute) AS peak_minute_events,
       max(in_session) AS largest_session, count(*) / (SELECT count(*) FROM paced) AS event_share
FROM paced GROUP BY user_id HAVING peak_minute_events >= 30 OR largest_session >= 100"""


def funnel_by_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the conversion funnels of shoppers and bots to show how much bot traffic distorts conversion."""
    events = read_events(spark, data_dir)
    sessions = materialize(build_sessions(events))
    return session_reports.funnel_by_traffic(
        sessions, audience.automated_users(events, sessions)
    )


FUNNEL_BY_TRAFFIC_SQL = f"""
WITH automated AS ({AUTOMATED_USERS_SQL}), {session_ctes("lake_events", "visits")}
SELECT if(user_id IN (SELECT user_id FROM automated), 'automated', 'shoppers') AS traffic,
       count(DISTINCT user_id) AS users, count(*) AS sessions, sum(view_count)::BIGINT AS total_views,
       sum(addtocart_count)::BIGINT AS total_atc, sum(transaction_count)::BIGINT AS total_purchases,
       {percent_sql("total_purchases", "total_views")} AS conversion_rate
FROM visits GROUP BY 1"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and flag hours above three times the same hour's median over the previous seven days."""
    return audience.traffic_spikes(read_events(spark, data_dir))


TRAFFIC_SPIKES_SQL = f"""
WITH hours AS (
  SELECT {floor_sql('"timestamp"', 3_600_000)} AS hour_ms, count(*) AS volume
  FROM lake_events WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT now.hour_ms, now.volume AS events, median(coalesce(past.volume, 0))::BIGINT AS baseline,
       now.volume / nullif(baseline, 0) AS ratio, baseline > 0 AND now.volume > 3 * baseline AS spike
FROM (SELECT *, unnest(range(1, 8)) AS days FROM hours) now
LEFT JOIN hours past ON past.hour_ms = now.hour_ms - days * 86400000
GROUP BY now.hour_ms, now.volume"""


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs that are linked, directly or transitively, by shared client session IDs."""
    return audience.resolve_user_identities(read_events(spark, data_dir))


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches and use them to estimate daily, weekly and overall distinct users."""
    daily_sketches = FolderTable(
        spark, ScratchDir(spark, "user-sketches") / "daily", sketches.DAILY_USERS_SCHEMA
    )
    daily_sketches.append(
        sketches.build_daily_user_sketches(read_events(spark, data_dir))
    )
    return sketches.estimate_users_by_period(daily_sketches.read())


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users viewed, added to cart and purchased each item."""
    return sketches.estimate_item_reach(read_events(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of session duration, size and engagement score."""
    return sketches.estimate_session_quantiles(
        build_sessions(read_events(spark, data_dir))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (users and items with at least 0.5% of all events) with estimated counts."""
    return sketches.find_heavy_hitters(read_events(spark, data_dir))
