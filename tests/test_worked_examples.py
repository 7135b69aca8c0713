"""Test query boundary conditions on small inputs with hand-computed expected results."""

from datetime import date

import pytest

from footfall.functions.clock import DAY_MS as DAY
from footfall.functions.clock import HOUR_MS as HOUR
from footfall.functions.clock import MINUTE_MS as MINUTE
from footfall.functions.clock import WEEK_MS as WEEK
from footfall.functions.clock import to_epoch_ms
from footfall.plans.catalog import QUERIES
from footfall.schemas import CART, PURCHASE, VIEW
from footfall.schemas import SESSION_GAP_MS as GAP
from tests.compare import assert_rows_equal
from tests.samples import T0, at, event, event_json, write_tables


def view(user, time, item=1, **fields):
    return event(user, time, VIEW, item, **fields)


def cart(user, time, item=1):
    return event(user, time, CART, item)


def make_purchase(user, time, item=1):
    return event(user, time, PURCHASE, item)


def make_session_row(user=1, start=0, seconds=0.0, views=0, purchases=0, score=1.0):
    return user, "id", start, start, 1, views, 0, purchases, seconds, score


def to_index_rows(events):
    return [(str(doc_id), *row[:5]) for doc_id, row in enumerate(events)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, *lake_events, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, lake_events=sum(lake_events, []), **tables)
        )

    return run_query


def test_ordered_funnel_counts_ties_as_in_order(run):
    tied = [view(1, 0), cart(1, 0), make_purchase(1, 0)]
    cart_first = [cart(2, 0), view(2, 1), make_purchase(2, 2)]
    purchase_before_cart = [view(3, 0), make_purchase(3, 1), cart(3, 2)]
    separate_sessions = [view(4, 0), cart(4, GAP + 1), event(5, 0, "VIEW")]
    expected = [(1, VIEW, 4, None), (2, CART, 2, 0.5), (3, PURCHASE, 1, 0.5)]
    assert_rows_equal(
        run(
            "ordered_funnel", tied, cart_first, purchase_before_cart, separate_sessions
        ),
        expected,
    )


def test_concurrent_session_bounds_are_inclusive(run):
    result = run(
        "concurrent_sessions", [view(1, -10), view(1, 5), view(2, 5), view(3, 6)]
    )
    assert_rows_equal(result, [(-HOUR, 1, 1, -10), (0, 2, 2, 5)])


def test_daily_report_groups_sessions_by_start_date(run):
    cross_midnight = [
        view(1, -1),
        make_purchase(1, 1999),
        view(4, DAY - 1),
        event(4, DAY + 10_999, None),
    ]
    same_day = [
        view(2, 0),
        view(2, HOUR),
        cart(2, HOUR + 1000),
        view(3, 0),
        view(3, 4000),
    ]
    expected = [(-DAY, 1, 1, 0, 1, 2.0, 2.0, 6.0), (0, 4, 3, 1, 0, 4.0, 2.5, 2.0)]
    assert_rows_equal(run("daily_session_report", cross_midnight, same_day), expected)


def test_session_paths_break_ties_and_collapse_consecutive_duplicates(run):
    tied = [make_purchase(1, 0), cart(1, 0), view(1, 0), view(1, 0)]
    unknown_types = [event(3, 0, None), event(4, 0, "VIEW")]
    repeated_views = [
        view(2, 0),
        event(2, 1, "other"),
        view(2, GAP),
        cart(2, GAP + 1),
        view(2, GAP + 2),
    ]
    expected = [
        ("view>addtocart>transaction", 3, 1, 0.25),
        ("view>addtocart>view", 3, 1, 0.25),
        ("", 0, 2, 0.5),
    ]
    assert_rows_equal(
        run("session_paths", tied, unknown_types, repeated_views), expected
    )


def test_change_feed_cutoff_is_inclusive(run):
    old_events = [
        view(user, time, landed_ms=T0 + WEEK - 1)
        for user, time in ((1, 0), (1, 2 * GAP), (2, 0), (4, 0))
    ]
    new_events = [
        view(user, time, landed_ms=T0 + WEEK)
        for user, time in ((1, GAP), (3, 0), (4, 0))
    ]
    expected = [
        (1, "1_1", "update", 0, 0, 1, 0, 2 * GAP, 3),
        (1, "1_2", "delete", 2 * GAP, 2 * GAP, 1, None, None, None),
        (3, "3_1", "insert", None, None, None, 0, 0, 1),
        (4, "4_1", "update", 0, 0, 1, 0, 0, 2),
    ]
    assert_rows_equal(run("session_change_feed", old_events, new_events), expected)


def test_client_session_ids_are_compared_without_normalization(run):
    sessions = [["a", "a", "undefined"], ["b", "b "], ["b"], [None, ""], ["A"]]
    events = [
        view(1, hour * HOUR, client=client_id)
        for hour, client_ids in enumerate(sessions)
        for client_id in client_ids
    ]
    assert_rows_equal(run("client_session_agreement", events), [(1, 5, 4, 1, 1, 1, 2)])


def test_active_users_expire_at_rolling_window_boundary(run):
    events = [
        view(user, day * DAY)
        for user, day in ((1, 0), (2, 6), (3, 7), (4, 27), (2, 28))
    ] + [view(5, -1)]
    counts = {
        -1: (1, 1, 1),
        0: (2, 2, 1),
        6: (2, 3, 1),
        7: (2, 4, 1),
        27: (1, 4, 1),
        28: (2, 3, 0),
    }
    assert_rows_equal(
        run("active_users", events),
        [(day * DAY, 1, *rest) for day, rest in counts.items()],
    )


def make_boundary_traffic():
    """Build events where users 1 and 3 meet the event rate and session size thresholds, and 2 and 4 fall just short."""
    bursts = [
        view(user, 50_000 + offset_ms)
        for user, span_ms in ((1, MINUTE - 1), (2, MINUTE))
        for offset_ms in (0, span_ms)
    ] * 15
    long_sessions = [view(3, step * GAP) for step in range(100)] + [
        view(4, step * MINUTE) for step in range(99)
    ]
    return [*bursts, *long_sessions, make_purchase(4, DAY)]


def test_bot_detection_thresholds_are_inclusive(run):
    expected = [(1, 30, 1, 30, 30, 30 / 260), (3, 100, 1, 1, 100, 100 / 260)]
    assert_rows_equal(run("automated_users", make_boundary_traffic()), expected)


def test_funnel_by_traffic_uses_bot_detection_thresholds(run):
    expected = [
        ("automated", 2, 2, 130, 0, 0, 0.0),
        ("shoppers", 2, 3, 129, 0, 1, 0.78),
    ]
    assert_rows_equal(run("funnel_by_traffic", make_boundary_traffic()), expected)


def test_cart_recovery_window_is_one_week_inclusive(run):
    immediate_purchase = [cart(1, 0), make_purchase(1, 0)]
    added_again = [
        cart(2, 0),
        make_purchase(2, 1),
        cart(2, 2),
        make_purchase(2, 2 + WEEK),
    ]
    unrecovered = [
        cart(3, 0),
        make_purchase(3, WEEK + 1),
        cart(4, 0),
        make_purchase(4, 0, item=2),
        cart(5, 0, item=None),
    ]
    expected = [
        (2, "2_1", 1, 2, 2, 2 + WEEK),
        (3, "3_1", 1, 1, 0, None),
        (4, "4_1", 1, 1, 0, None),
    ]
    assert_rows_equal(
        run("abandoned_carts", immediate_purchase, added_again, unrecovered), expected
    )


def test_time_to_purchase_includes_view_at_purchase_timestamp(run):
    views = [
        view(1, 0),
        view(1, HOUR, item=2),
        view(1, 2 * HOUR),
        view(1, 2 * HOUR + 1),
        view(2, 1),
    ]
    result = run(
        "time_to_purchase",
        views,
        [make_purchase(1, 2 * HOUR), make_purchase(1, 3 * HOUR), make_purchase(2, 0)],
    )
    assert_rows_equal(
        result, [(1, 1, 2 * HOUR, 2, 0, 7200.0, 3), (2, 1, 0, 0, None, None, None)]
    )


def test_attribution_window_bounds_are_inclusive(run):
    views = [
        view(1, time, item)
        for time, item in ((-1, 9), (0, 2), (0, 1), (DAY, 3), (DAY, 3), (DAY + 1, 8))
    ]
    result = run(
        "purchase_attribution",
        views,
        [make_purchase(1, DAY), make_purchase(1, DAY), make_purchase(2, DAY)],
    )
    assert_rows_equal(result, [(1, 2, 0, 0.5), (2, 0, 0, 0.5), (3, 0, 2, 1.0)])


def test_previous_day_rank_is_computed_over_all_items(run):
    previous_day_views = [view(1, -1, item) for item in range(1, 13)]
    later_views = [
        view(None, 0, 12),
        view(None, DAY - 1, 12),
        view(1, 0, 20),
        view(1, 2 * DAY, 12),
    ]
    expected = [(-DAY, item, item, 1, 0, None) for item in range(1, 11)]
    expected += [
        (0, 1, 12, 2, 1, 12),
        (0, 2, 20, 1, 0, None),
        (2 * DAY, 1, 12, 1, 0, None),
    ]
    assert_rows_equal(run("daily_top_items", previous_day_views, later_views), expected)


def test_engagement_rate_is_null_for_zero_duration(run):
    result = run(
        "engagement_rate",
        [
            view(1, 0),
            cart(1, 0),
            make_purchase(1, 1),
            event(1, 30_000, "other"),
            make_purchase(2, 0),
        ],
    )
    assert_rows_equal(result, [(1, "1_1", 14, 0.5, 28.0), (2, "2_1", 10, 0.0, None)])


def test_duration_buckets_include_lower_bound(run):
    views = [
        view(duration_ms, time)
        for duration_ms in (MINUTE, 5 * MINUTE - 1, GAP - 1, GAP)
        for time in (0, duration_ms)
    ]
    result = run(
        "funnel_by_duration",
        views,
        [
            view(1, 0),
            make_purchase(1, MINUTE - 1),
            cart(2, 0),
            make_purchase(2, 5 * MINUTE),
        ],
    )
    expected = [
        ("< 1 min", 1, 1, 0, 1, 100.0),
        ("1-5 min", 2, 4, 0, 0, 0.0),
        ("5-30 min", 2, 2, 1, 1, 50.0),
    ]
    assert_rows_equal(
        result, [*expected, ("> 30 min", 1, 2, 0, 0, 0.0), ("all", 6, 9, 1, 2, 22.22)]
    )


def test_gap_equal_to_threshold_does_not_split_session(run):
    events = [view(1, minute * MINUTE) for minute in (0, 5, 20, 50, 110)] + [
        view(1, 230 * MINUTE + 1)
    ]
    expected = [
        (5, 5, 4, 60.0, 2),
        (15, 4, 3, 300.0, 3),
        (30, 3, 2, 1000.0, 4),
        (60, 2, 1, 3300.0, 5),
    ]
    assert_rows_equal(
        run("session_gap_sensitivity", events), [*expected, (120, 2, 1, 3300.0, 5)]
    )


def test_cohort_weeks_start_on_monday(run):
    events = [
        view(1, T0 - 1),
        view(1, T0),
        view(2, T0 - WEEK),
        view(3, T0),
        view(3, T0 + 3 * WEEK - 1),
        view(4, 0),
    ]
    expected = [
        (T0 - WEEK, 0, 2, 2, 1.0),
        (T0 - WEEK, 1, 1, 2, 0.5),
        (T0, 0, 1, 1, 1.0),
        (T0, 2, 1, 1, 1.0),
    ]
    assert_rows_equal(
        run("retention_cohorts", events), [*expected, (-3 * DAY, 0, 1, 1, 1.0)]
    )


def test_traffic_spike_must_exceed_three_times_baseline(run):
    events = [
        view(None, day * DAY)
        for day, count in enumerate([1, 1, 1, 1, 3, 4])
        for _ in range(count)
    ]
    baseline_rows = [(day * DAY, 1, 0, None, False) for day in range(4)]
    assert_rows_equal(
        run("traffic_spikes", events),
        [*baseline_rows, (4 * DAY, 3, 1, 3.0, False), (5 * DAY, 4, 1, 4.0, True)],
    )


def test_item_conversion_rounds_half_up(run):
    other_events = [
        make_purchase(1, 0, 2),
        make_purchase(None, 0, 2),
        event(1, 0, "VIEW", 3),
        view(1, 0, None),
    ]
    result = run(
        "item_conversion",
        [view(1, 0)] * 31,
        [view(None, None), cart(2, 0), make_purchase(2, 0)],
        other_events,
    )
    assert_rows_equal(
        result,
        [(1, 32, 1, 1, 1, 1, 3.13), (2, 0, 0, 2, 0, 1, None), (3, 0, 0, 0, 0, 0, None)],
    )


def test_item_visits_break_timestamp_ties_by_item_id(run):
    tied = [view(1, 0, 2), view(1, 0, 1), view(1, 3000, 1)]
    single_view = [view(2, 0, 2)]
    duplicate_views = [view(3, 0, 3)] * 2
    result = run("item_visit_stats", tied, single_view, duplicate_views)
    assert_rows_equal(
        result, [(1, 2, 1, 1, 0, 0.0), (2, 2, 1, 1, 1, 3.0), (3, 2, 1, 1, 0, 0.0)]
    )


def test_next_item_share_denominator_includes_items_outside_top_n(run):
    first_views = [view(user, 0) for user in (*range(2, 10), 8)]
    next_views = [view(user, 1, item=user) for user in range(2, 8)] + [
        view(8, GAP, 7),
        view(9, GAP + 1, 2),
    ]
    expected = [
        (1, 1, 7, 2, 2 / 7),
        *[(1, item, item, 1, 1 / 7) for item in range(2, 6)],
    ]
    assert_rows_equal(run("viewed_next", first_views, next_views), expected)


def test_reconciliation_uses_rows_landed_strictly_after_index_reset(run):
    lake_rows = [
        view(user, 0, landed_ms=T0 + WEEK + 1) for user in (None, 2, 3, 4, 4)
    ] + [view(1, 0, landed_ms=T0 + WEEK)]
    documents = to_index_rows(
        [view(user, 0) for user in (None, 1, 3, 3, 4)] + [view(2, 0, client="")]
    )
    expected = [
        (1, None, 0, 1, "not_in_lake"),
        (2, None, 1, 0, "not_indexed"),
        (2, "", 0, 1, "not_in_lake"),
    ]
    expected += [(3, None, 1, 2, "more_in_index"), (4, None, 2, 1, "more_in_lake")]
    result = run("reconcile_lake_index", lake_rows, index_documents=documents)
    assert_rows_equal(result.drop("item_id", "event_type", "timestamp"), expected)


def test_index_restore_keeps_smallest_doc_ids_in_byte_order(run):
    user_by_doc_id = {"é": None, "z": None, "Z": None, "10": 1, "gone": 2}
    documents = [
        (doc_id, *view(user, 0)[:5]) for doc_id, user in user_by_doc_id.items()
    ]
    result = run(
        "restore_search_index",
        [view(user, 0) for user in (None, None, 1, 1, 3)],
        index_documents=documents,
    )
    assert_rows_equal(
        result.select("kept_doc_id", "user_id"),
        [("Z", None), ("z", None), ("10", 1), (None, 1), (None, 3)],
    )


def test_lake_quality_checks_flag_values_just_past_thresholds(run):
    timestamp_cases = [
        view(1, time) for time in (T0 - HOUR - 1, T0 - HOUR, T0, T0, T0 + 1, None)
    ]
    id_cases = [view(user, T0) for user in (2**31 - 1, 2**31, -(2**31), None)] + [
        view(1, T0, -(2**31) - 1)
    ]
    result = run(
        "lake_quality_by_day",
        timestamp_cases,
        id_cases,
        [event(1, T0 - 1, None, None, landed_ms=T0 - 1)],
    )
    assert_rows_equal(
        result,
        [
            (date(2026, 5, 31), 1, 0, 1, 0, 1, 0, 0, 0, 0),
            (date(2026, 6, 1), 11, 1, 0, 1, 0, 2, 1, 1, 1),
        ],
    )


def test_landing_delays_are_rounded_up_and_never_negative(run):
    delays = [-5] * 49 + [1000] + [1001] * 45 + [3000] * 4 + [DAY]
    result = run(
        "landing_delays", [view(1, T0 - delay) for delay in delays], [view(1, None)]
    )
    assert_rows_equal(result, [(date(2026, 6, 1), 100, 1, 2, 3)])


def test_lake_deduplication_distinguishes_empty_string_from_null(run):
    result = run(
        "dedupe_lake_events",
        [view(None, 0), view(None, 0, landed_ms=T0 + 1), view(None, 0, client="")],
    )
    assert_rows_equal(
        result,
        [
            (None, 1, VIEW, 0, None, 2, at(T0), at(T0 + 1)),
            (None, 1, VIEW, 0, "", 1, at(T0), at(T0)),
        ],
    )


def test_offset_gaps_and_partition_load(run):
    records = [
        (0, 5, at(3), b"1", b"ab"),
        (0, 6, at(2), b"1", None),
        (0, 8, at(1), b"", b"c"),
    ]
    records.append((1, 99, at(0), None, b""))
    assert_rows_equal(
        run("topic_offset_gaps", topic_records=records), [(0, 7, 7, 1, at(2), at(1))]
    )
    assert_rows_equal(
        run("topic_partition_load", topic_records=records),
        [(0, 3, 3, 2, 0, 2, 1.5), (1, 1, 0, 0, 1, 0, 0.5)],
    )


def test_request_traffic_peak_uses_one_second_buckets(run):
    single_requests = [
        (request_id, at(time), event_json() if request_id else "{")
        for request_id, time in enumerate((0, 999, 1000, HOUR - 1, HOUR))
    ]
    bulk_requests = [(0, at(0), f'{{"events": [{event_json()}, {event_json()}]}}')]
    expected = [
        (0, "single", 4, 1, 3, 2, 1, 0.25),
        (HOUR, "single", 1, 0, 1, 1, 1, 0.0),
    ]
    expected.append((0, "bulk", 1, 0, 2, 1, 2, 0.0))
    assert_rows_equal(
        run(
            "request_traffic",
            single_requests=single_requests,
            bulk_requests=bulk_requests,
        ),
        expected,
    )


def test_top_users_break_ties_by_ascending_id_with_nulls_last(run):
    sessions = [make_session_row(user, purchases=1) for user in (None, *range(11))] + [
        make_session_row(10, seconds=None, purchases=1)
    ]
    expected = [(10, 2, 0.0, 2, 0, 0), *[(user, 1, 0.0, 1, 0, 0) for user in range(9)]]
    assert [
        tuple(row) for row in run("top_users", loaded_sessions=sessions).collect()
    ] == expected


def test_duration_distribution_and_conversion_funnel_from_loaded_sessions(run):
    sessions = [
        make_session_row(seconds=seconds, views=4)
        for seconds in (59.999, 60.0, 299.999, 300.0, 1799.999, 1800.0, None)
    ]
    sessions.append(make_session_row(None, seconds=None, views=4, purchases=1))
    buckets = [
        tuple(row)
        for row in run("duration_distribution", loaded_sessions=sessions).collect()
    ]
    assert buckets == [("> 30 min", 3), ("1-5 min", 2), ("5-30 min", 2), ("< 1 min", 1)]
    assert_rows_equal(
        run("conversion_funnel", loaded_sessions=sessions), [(32, 0, 1, 3.13)]
    )


def test_engaged_sessions_exceed_score_threshold_within_half_open_week(run):
    now = to_epoch_ms("2026-04-13")
    included = [
        make_session_row(start=now - WEEK),
        make_session_row(None, start=now - 1, score=0.81),
    ]
    excluded = [
        make_session_row(start=now - WEEK - 1),
        make_session_row(start=now),
        make_session_row(start=None),
        make_session_row(start=now - 1, score=0.8),
    ]
    assert_rows_equal(
        run("engaged_sessions", loaded_sessions=included + excluded), included
    )


def test_panels_preserve_raw_event_types_and_floor_timestamps(run):
    documents = to_index_rows(
        [
            view(1, -1, 2),
            view(1, 9999, 1),
            event(2, 10_000, "VIEW", 3),
            event(None, None, None),
        ]
    )
    expected = {
        "event_type_breakdown": [(VIEW, 2, 0.5), ("VIEW", 1, 0.25), (None, 1, 0.25)],
        "events_over_time": [(-10_000, 1), (0, 1), (10_000, 1)],
        "top_items": [(1, 1), (2, 1)],
        "unique_users": [(2,)],
    }
    for name, rows in expected.items():
        assert_rows_equal(run(name, index_documents=documents), rows)


def test_warehouse_timestamps_are_null_outside_supported_sql_range(run):
    min_ms = to_epoch_ms("1900-01-01")
    max_ms = to_epoch_ms("9999-12-31 23:59:59.999")
    result = run(
        "warehouse_sessions",
        [
            view(1, min_ms - 1),
            cart(1, min_ms),
            view(2, max_ms),
            make_purchase(2, max_ms + 1),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("1_1", 1, None, at(min_ms), 0.001, 1, 1, 0, 2),
            ("2_1", 2, at(max_ms), None, 0.001, 1, 0, 1, 2),
        ],
    )
