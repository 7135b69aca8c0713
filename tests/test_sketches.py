import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from footfall.functions.clock import DAY_MS, WEEK_MS
from footfall.operators import sketches
from footfall.operators.sessions import build_sessions
from footfall.schemas import EVENT_TYPES
from tests import brute_force
from tests.samples import make_edge_case_events, event, make_df


@pytest.fixture(scope="module")
def rows():
    """Return events with enough distinct users and items to force the sketches to approximate."""
    rng = random.Random(8)
    random_events = [
        event(
            rng.randrange(40_000),
            rng.randrange(-9 * DAY_MS, 9 * DAY_MS),
            item=int(rng.paretovariate(0.15)) % 2**62,
        )
        for _ in range(60_000)
    ]
    return [brute_force.Event(*row) for row in make_edge_case_events() + random_events]


def assert_estimates(result, users_by_group):
    actual = {tuple(row[:2]): row[2:] for row in result.collect()}
    assert actual.keys() == users_by_group.keys()
    for key, (event_count, estimate) in actual.items():
        distinct_users = len(set(users_by_group[key]))
        assert event_count == len(users_by_group[key]) and 1 <= estimate <= event_count
        assert abs(estimate - distinct_users) <= max(2, 0.05 * distinct_users), key


def test_users_per_period_from_merged_sketches(spark, rows):
    users_by_group = defaultdict(list)
    for row in rows:
        if row.user is not None and row.time is not None:
            week_start = (row.time + 3 * DAY_MS) // WEEK_MS * WEEK_MS - 3 * DAY_MS
            for period in (
                ("day", row.time // DAY_MS * DAY_MS),
                ("week", week_start),
                ("all", 0),
            ):
                users_by_group[period].append(row.user)
    first_df, second_df = [
        sketches.build_daily_user_sketches(make_df(spark, rows[offset::2]))
        for offset in (0, 1)
    ]
    assert_estimates(
        sketches.estimate_users_by_period(first_df.union(second_df)), users_by_group
    )


def test_item_reach(spark, rows):
    users_by_group = defaultdict(list)
    for row in rows:
        if row.user is not None and row.item is not None and row.kind in EVENT_TYPES:
            users_by_group[row.item, row.kind].append(row.user)
    assert_estimates(sketches.estimate_item_reach(make_df(spark, rows)), users_by_group)


def test_session_quantiles(spark, rows):
    session_rows = brute_force.build_session_rows(rows)
    column_indexes = {"total_events": 4, "duration_seconds": 8, "engagement_score": 9}
    actual = sketches.estimate_session_quantiles(
        build_sessions(make_df(spark, rows))
    ).collect()
    assert {tuple(row[:2]) for row in actual} == {
        (name, pct) for name in column_indexes for pct in sketches.PERCENTILES
    }
    for measure, percentile, count, estimate in actual:
        values = sorted(row[column_indexes[measure]] for row in session_rows)
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_heavy_hitters(spark, rows):
    actual = sketches.find_heavy_hitters(make_df(spark, rows)).collect()
    for kind in ("user", "item"):
        counts = Counter(
            getattr(row, kind) for row in rows if getattr(row, kind) is not None
        )
        total, heavy_hitters = counts.total(), {
            row.key_id: row for row in actual if row.key_kind == kind
        }
        assert (
            heavy_hitters.keys()
            >= {key for key, count in counts.items() if count >= 0.005 * total}
            != set()
        )
        for key, row in heavy_hitters.items():
            assert row.total == total and counts[key] >= 0.004 * total
            assert abs(row.events - counts[key]) <= 0.001 * total
