import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.functions.clock import MINUTE_MS, to_epoch_ms
from footfall.operators import panels, session_reports, session_studies, sessions
from footfall.schemas import (
    CART,
    PURCHASE,
    SESSION_SCHEMA,
    SESSION_GAP_MS,
    VIEW,
    EventWeights,
)
from footfall.sources.dataset import read_events
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import MAX_LONG, MIN_LONG, at, make_edge_case_events, event, make_df

EVENT_STRATEGY = st.builds(
    event,
    st.integers(1, 3),
    st.integers(-200, 200),
    st.sampled_from([VIEW, CART, None]),
)

SAMPLE_EVENTS = [
    event(1, 0, VIEW, 10, client="ignored"),
    event(1, 60_000, CART, 10),
    event(1, 1_860_000, PURCHASE, 10),
    event(1, 3_660_001, VIEW, 11),
    event(2, 5000, VIEW, 10),
    event(2, 5000, VIEW, 12),
    event(2, 65_000, "signup", 12),
    event(3, 9999, CART, 11),
    event(3, 9999, CART, 11),
    event(3, 309_999, PURCHASE, 11),
    event(4, 10_000, VIEW, 12),
    event(4, 69_999, VIEW, 10),
    event(5, 0, VIEW, 13),
    event(5, 1_800_000, VIEW, 13),
]


def test_sessions_split_only_when_gap_exceeds_threshold(spark):
    assert_rows_equal(
        sessions.build_sessions(make_df(spark, SAMPLE_EVENTS)),
        [
            (1, "1_1", 0, 1_860_000, 3, 1, 1, 1, 1860.0, 9.0),
            (1, "1_2", 3_660_001, 3_660_001, 1, 1, 0, 0, 0.0, 1.0),
            (2, "2_1", 5000, 65_000, 3, 2, 0, 0, 60.0, 2.0),
            (3, "3_1", 9999, 309_999, 3, 0, 2, 1, 300.0, 11.0),
            (4, "4_1", 10_000, 69_999, 2, 2, 0, 0, 59.999, 2.0),
            (5, "5_1", 0, 1_800_000, 2, 2, 0, 0, 1800.0, 2.0),
        ],
    )


def test_reports_return_rows_in_expected_order(spark):
    events_df = make_df(spark, SAMPLE_EVENTS)
    sessions_df = sessions.build_sessions(events_df)
    assert [row[0] for row in collect_rows(session_reports.top_users(sessions_df))] == [
        1,
        3,
        2,
        4,
        5,
    ]
    buckets = [("< 1 min", 2), ("> 30 min", 2), ("1-5 min", 1), ("5-30 min", 1)]
    assert collect_rows(session_reports.duration_distribution(sessions_df)) == buckets
    assert collect_rows(session_reports.conversion_funnel(sessions_df)) == [
        (8, 3, 2, 25.0)
    ]
    assert collect_rows(
        session_reports.conversion_funnel(sessions_df.filter("user_id = 3"))
    ) == [(0, 2, 1, None)]
    assert collect_rows(panels.top_items(events_df)) == [
        (10, 3),
        (12, 2),
        (13, 2),
        (11, 1),
    ]
    assert collect_rows(panels.unique_users(events_df, approx=True)) == [(5,)]


def test_conversion_rate_rounds_half_up(spark):
    sessions_df = make_df(
        spark, [(1, "1_1", 0, 0, 0, 20_000, 0, 201, 0.0, 0.0)], SESSION_SCHEMA
    )
    assert (
        session_reports.conversion_funnel(sessions_df).first().conversion_rate == 1.01
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(gap_ms=st.sampled_from([1, 7, 50]), rows=st.lists(EVENT_STRATEGY, min_size=30))
def test_sessions_match_brute_force_for_any_gap(spark, gap_ms, rows):
    assert_rows_equal(
        sessions.build_sessions(make_df(spark, rows), gap_ms),
        brute_force.build_session_rows(rows, gap_ms),
    )


def test_extreme_timestamps_do_not_overflow(spark):
    rows = [
        event(1, ts)
        for ts in (MIN_LONG, MIN_LONG + 1, MAX_LONG - SESSION_GAP_MS, MAX_LONG)
    ]
    events_df = make_df(spark, rows)
    assert_rows_equal(
        sessions.build_sessions(events_df), brute_force.build_session_rows(rows)
    )
    assert sorted(
        collect_rows(sessions.sessionize(events_df).select("session_number"))
    ) == [(1,), (1,), (2,), (2,)]
    assert sessions.with_event_gaps(events_df).agg(F.sum("new_session")).first()[0] == 2


def test_sessionize_keeps_rows_with_null_user_or_timestamp(spark):
    sessionized_df = sessions.sessionize(
        make_df(spark, [event(6, None), event(6, None), event(6, 0), event(None, 0)])
    )
    assert_rows_equal(
        sessionized_df.select("timestamp", "session_id"),
        [(None, "6_2"), (None, "6_2"), (0, "6_3"), (0, "1")],
    )


def test_summarizing_sessionized_events_matches_brute_force(spark):
    rows = make_edge_case_events()
    sessionized_df = sessions.sessionize(
        make_df(spark, rows).filter(sessions.has_user_and_time())
    )
    assert_rows_equal(
        sessions.summarize_sessions(sessionized_df),
        brute_force.build_session_rows(rows),
    )


def test_event_gaps_preserve_heavily_duplicated_rows(spark):
    events_df = make_df(
        spark, [event(1, 0), *[event(1, 5000)] * 25, event(1, 5000, item=2)]
    )
    gaps_df = sessions.with_event_gaps(events_df, block=4).select(
        "item_id", "prev_timestamp", "time_diff", "new_session"
    )
    assert_rows_equal(
        gaps_df,
        [
            (1, None, None, 1),
            (1, 0, 5.0, 0),
            *[(1, 5000, 0.0, 0)] * 24,
            (2, 5000, 0.0, 0),
        ],
    )


def test_engagement_score_uses_custom_weights(spark):
    scored_df = sessions.build_sessions(
        make_df(spark, SAMPLE_EVENTS[:3]), weights=EventWeights(0.5, 2, 20)
    )
    assert scored_df.first().engagement_score == 22.5


def test_warehouse_schema_converts_out_of_range_values_to_null(spark):
    min_ms = to_epoch_ms("1900-01-01")
    max_ms = to_epoch_ms("9999-12-31 23:59:59.999")
    in_range_row = (1, "1_1", min_ms, max_ms, 2**31 - 1, 0, 0, 0, 1.0, 0.0)
    out_of_range_row = (1, "1_2", min_ms - 1, max_ms + 1, 2**31, 0, 0, 0, 1.0, 0.0)
    result = sessions.to_warehouse_schema(
        make_df(spark, [in_range_row, out_of_range_row], SESSION_SCHEMA)
    )
    expected = [(at(min_ms), at(max_ms), 2**31 - 1), (None, None, None)]
    assert_rows_equal(
        result.select("session_start", "session_end", "total_events"), expected
    )


def test_rejects_session_gap_below_one_millisecond(spark):
    with pytest.raises(ValueError, match="at least 1 ms"):
        sessions.build_sessions(make_df(spark, SAMPLE_EVENTS), gap_ms=0)


def test_events_are_pruned_and_partially_aggregated_before_shuffle(spark, awkward_dir):
    plan = (
        sessions.build_sessions(read_events(spark, awkward_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "ReadSchema: struct<user_id:bigint,timestamp:bigint,event_type:string>" in plan
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(timestamp)]" in plan
    operators = re.findall(r"\b(Exchange|HashAggregate|Sort|FileScan)\b", plan)
    assert operators[-6:] == [
        "Sort",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "FileScan",
    ]
    assert operators.count("Exchange") == 2 and operators.count("Sort") == 1


def test_gap_sensitivity_avoids_per_session_aggregation(spark, plans):
    rows = make_edge_case_events()
    gap_thresholds = (1, 5, 30, 60)
    expected = []
    for minutes in gap_thresholds:
        session_groups = brute_force.group_by_session(
            rows, minutes * MINUTE_MS
        ).values()
        sizes = [len(events) for events in session_groups]
        total_ms = sum(events[-1].time - events[0].time for events in session_groups)
        expected.append(
            (
                minutes,
                len(sizes),
                sizes.count(1),
                total_ms / len(sizes) / 1000,
                max(sizes),
            )
        )
    result = session_studies.compute_gap_sensitivity(
        make_df(spark, rows), gap_thresholds
    )
    plans.add(result)
    assert_rows_equal(result, expected)
    grouping_keys = {
        tuple(re.findall(r"(\w+)#", keys))
        for keys in re.findall(r"Aggregate\(keys?=\[(.*?)\]", plans[-1])
    }
    assert len(grouping_keys - {()}) == 1
