"""Standard reports over the warehouse and dashboard panels over the search index."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.clock import TimeLike, to_epoch_ms
from footfall.jobs import session_load
from footfall.operators import panels, session_reports
from footfall.plans.shared_sql import floor_sql, percent_sql
from footfall.sources.dataset import read_table


def top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most purchases in the warehouse, with their session totals."""
    return session_reports.top_users(read_table(spark, data_dir, "loaded_sessions"))


TOP_USERS_SQL = """
SELECT user_id, count(*) AS total_sessions, avg(session_duration_seconds) AS avg_duration,
       sum(transaction_count)::BIGINT AS total_purchases, sum(addtocart_count)::BIGINT AS total_atc,
       sum(view_count)::BIGINT AS total_views
FROM loaded_sessions GROUP BY user_id ORDER BY total_purchases DESC, user_id NULLS LAST LIMIT 10"""


def duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse sessions in each of the four duration buckets."""
    return session_reports.duration_distribution(
        read_table(spark, data_dir, "loaded_sessions")
    )


DURATION_DISTRIBUTION_SQL = """
SELECT CASE WHEN session_duration_seconds < 60 THEN '< 1 min' WHEN session_duration_seconds < 300 THEN '1-5 min'
            WHEN session_duration_seconds < 1800 THEN '5-30 min' ELSE '> 30 min' END AS bucket,
       count(*) AS sessions
FROM loaded_sessions GROUP BY bucket ORDER BY sessions DESC, bucket"""


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total views, cart adds, purchases and the conversion rate across warehouse sessions."""
    return session_reports.conversion_funnel(
        read_table(spark, data_dir, "loaded_sessions")
    )


CONVERSION_FUNNEL_SQL = f"""
SELECT sum(view_count)::BIGINT AS total_views, sum(addtocart_count)::BIGINT AS total_atc,
       sum(transaction_count)::BIGINT AS total_purchases, {percent_sql("total_purchases", "total_views")} AS conversion_rate
FROM loaded_sessions"""


def engaged_sessions(
    spark: SparkSession, data_dir: str, as_of: TimeLike = "2026-04-13"
) -> DataFrame:
    """Return warehouse sessions from the week before ``as_of`` with an engagement score above 0.8."""
    return session_reports.engaged_sessions(
        read_table(spark, data_dir, "loaded_sessions"), to_epoch_ms(as_of)
    )


ENGAGED_SESSIONS_SQL = """
SELECT * FROM loaded_sessions
WHERE engagement_score > 0.8
  AND session_start >= epoch_ms(TIMESTAMP '2026-04-06') AND session_start < epoch_ms(TIMESTAMP '2026-04-13')"""


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the warehouse and the index. Raise an error if the warehouse is empty."""
    sessions = read_table(spark, data_dir, "loaded_sessions")
    documents = read_table(spark, data_dir, "index_documents")
    return session_load.verify_load(sessions, documents)


VERIFY_LOAD_SQL = """
SELECT 'warehouse' AS target, count(*) AS row_count FROM loaded_sessions
UNION ALL SELECT 'index', count(*) FROM index_documents"""


def event_type_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of indexed events by type."""
    return panels.event_type_breakdown(read_table(spark, data_dir, "index_documents"))


EVENT_TYPE_BREAKDOWN_SQL = """
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM index_documents GROUP BY event_type"""


def events_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count indexed events per 10-second event-time window."""
    return panels.events_over_time(read_table(spark, data_dir, "index_documents"))


EVENTS_OVER_TIME_SQL = f"""
SELECT {floor_sql('"timestamp"', 10_000)} AS bucket_start_ms, count(*) AS events
FROM index_documents WHERE "timestamp" IS NOT NULL GROUP BY ALL"""


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct users in the index."""
    return panels.unique_users(read_table(spark, data_dir, "index_documents"))


UNIQUE_USERS_SQL = "SELECT count(DISTINCT user_id) AS unique_users FROM index_documents"


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most-viewed items in the index."""
    return panels.top_items(read_table(spark, data_dir, "index_documents"))


TOP_ITEMS_SQL = """
SELECT item_id, count(*) AS views FROM index_documents WHERE event_type = 'view' AND item_id IS NOT NULL
GROUP BY item_id ORDER BY views DESC, item_id LIMIT 10"""
