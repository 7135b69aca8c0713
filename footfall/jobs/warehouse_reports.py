"""Warehouse reports. For JDBC tables, aggregations are pushed down so that only the result rows are transferred."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from footfall.functions.metrics import DURATION_BUCKETS, LAST_DURATION_BUCKET
from footfall.operators import session_reports
from footfall.schemas import DOUBLE, INT, LONG, build_schema
from footfall.sources.tables import Table
from footfall.sources.warehouse import JdbcTable


def run_counts(warehouse: Table) -> DataFrame:
    """Return one row with the session table's total event count and session count."""
    if not isinstance(warehouse, JdbcTable):
        return session_reports.run_counts(warehouse.read())
    query = "SELECT COALESCE(SUM({total_events}), 0) AS event_count, COUNT(*) AS session_count FROM {table}"
    return warehouse.select(query, build_schema(event_count=LONG, session_count=LONG))


def top_users(warehouse: Table, k: int = 10) -> DataFrame:
    """Return totals for the top ``k`` users by purchases, breaking ties by ascending user ID."""
    if not isinstance(warehouse, JdbcTable):
        return session_reports.top_users(warehouse.read(), k)
    query = """
        SELECT {user_id}, COUNT(*) AS total_sessions, AVG({session_duration_seconds}) AS avg_duration,
               SUM({transaction_count}) AS total_purchases, SUM({addtocart_count}) AS total_atc,
               SUM({view_count}) AS total_views
        FROM {table} GROUP BY {user_id}
        ORDER BY total_purchases DESC, CASE WHEN {user_id} IS NULL THEN 1 ELSE 0 END, {user_id}"""
    sum_fields = dict.fromkeys(("total_purchases", "total_atc", "total_views"), LONG)
    top_users_df = warehouse.select(
        query,
        build_schema(
            user_id=LONG, total_sessions=LONG, avg_duration=DOUBLE, **sum_fields
        ),
        limit=k,
    )
    return top_users_df.orderBy(desc("total_purchases"), asc_nulls_last("user_id"))


def duration_distribution(warehouse: Table) -> DataFrame:
    """Count sessions per duration bucket, ordered by descending count."""
    if not isinstance(warehouse, JdbcTable):
        return session_reports.duration_distribution(warehouse.read())
    limits, labels = zip(*DURATION_BUCKETS)
    cases = " ".join(
        f"WHEN {{session_duration_seconds}} < {limit} THEN {index}"
        for index, limit in enumerate(limits)
    )
    query = f"""
        SELECT bucket, COUNT(*) AS session_count
        FROM (SELECT CASE {cases} ELSE {len(limits)} END AS bucket FROM {{table}}) numbered GROUP BY bucket"""
    label = lit([*labels, LAST_DURATION_BUCKET])[col("bucket")]
    buckets = warehouse.select(
        query, build_schema(bucket=INT, sessions=LONG)
    ).withColumn("bucket", label)
    return buckets.orderBy(desc("sessions"), "bucket")


def conversion_funnel(warehouse: Table) -> DataFrame:
    """Return one row with total views, add-to-cart events and purchases, plus the conversion rate."""
    if not isinstance(warehouse, JdbcTable):
        return session_reports.conversion_funnel(warehouse.read())
    schema = build_schema(view_count=LONG, addtocart_count=LONG, transaction_count=LONG)
    sum_exprs = ", ".join(f"SUM({{{name}}}) AS total_{name}" for name in schema.names)
    return session_reports.conversion_funnel(
        warehouse.select(f"SELECT {sum_exprs} FROM {{table}}", schema)
    )
