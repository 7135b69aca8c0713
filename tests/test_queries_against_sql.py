"""Check each catalog query against its reference SQL, if any, on sample, edge-case and empty tables."""

import sys

import pytest

from footfall.jobs.session_load import LoadValidationError
from footfall.plans.catalog import QUERIES
from footfall.plans.sessions import SCORED_SESSIONS_SQL
from tests.compare import assert_matches_sql, collect_rows

SQL_BY_QUERY = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
SQL_BY_QUERY.update(
    session_engagement=SCORED_SESSIONS_SQL, session_etl=SCORED_SESSIONS_SQL
)
WITH_SQL = [name for name in QUERIES if SQL_BY_QUERY[name]]
QUERIES_REQUIRING_SESSIONS = ("verify_load", "requests_to_sessions")

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize("name", QUERIES)
def test_sample_tables(spark, data_root, plans, name):
    data_dir = f"{data_root}/sf0.001"
    result = QUERIES[name](spark, data_dir)
    if SQL_BY_QUERY[name]:
        assert_matches_sql(result, SQL_BY_QUERY[name], data_dir)
    plans.add(result)
    assert not plans.naming(*UNSCALABLE_OPERATORS)


@pytest.mark.parametrize("name", WITH_SQL)
def test_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), SQL_BY_QUERY[name], awkward_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_SESSIONS]
)
def test_empty_tables(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    if SQL_BY_QUERY[name]:
        assert_matches_sql(result, SQL_BY_QUERY[name], empty_dir)
    else:
        assert len(collect_rows(result)) == {
            "live_unique_users": 1,
            "forecast_hourly_events": 168,
        }.get(name, 0)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_SESSIONS)
def test_empty_warehouse_fails_validation(spark, empty_dir, name):
    with pytest.raises(LoadValidationError, match="0 rows"):
        QUERIES[name](spark, empty_dir)
