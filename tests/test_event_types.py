"""Events that use event type aliases must produce the same results as events that use the canonical names."""

from itertools import cycle

import pytest

from footfall.jobs.cli import STREAMING_JOBS, main
from footfall.operators.event_types import with_canonical_event_types
from footfall.plans import live
from footfall.schemas import (
    CART,
    PURCHASE,
    TEXT,
    VIEW,
    WIDE_VOCABULARY,
    Vocabulary,
    build_schema,
)
from tests.compare import assert_rows_equal, run_sql
from tests.samples import make_edge_case_log, make_df
from tests.test_streaming import FileStreamFeed

SQL_BY_TRACKER = {
    "sessions": live.LIVE_SESSIONS_SQL,
    "cart-outcomes": live.LIVE_CART_OUTCOMES_SQL,
    "top-items": live.LIVE_TOP_ITEMS_SQL,
    "trending-items": live.LIVE_TRENDING_ITEMS_SQL,
}


def rename_event_types(payload):
    for canonical, alias in WIDE_VOCABULARY:
        payload = payload.replace(f'"{canonical}"'.encode(), f'"{alias}"'.encode())
    return payload


def test_only_vocabulary_names_map_to_canonical_types(spark):
    expected = {
        "seen": VIEW,
        CART: CART,
        "paid": PURCHASE,
        "won": PURCHASE,
        VIEW: None,
        "Seen": "Seen",
        None: None,
    }
    events = make_df(
        spark,
        [(name, name) for name in expected],
        build_schema(sent_as=TEXT, event_type=TEXT),
    )
    assert_rows_equal(
        with_canonical_event_types(events, Vocabulary.parse("seen,addtocart,paid|won")),
        list(expected.items()),
    )


@pytest.mark.parametrize("name", SQL_BY_TRACKER)
def test_live_jobs_count_aliases_as_canonical_types(spark, tmp_path, awkward_dir, name):
    feed = FileStreamFeed(tmp_path / "log")
    job_dir = f"{tmp_path}/job"
    mixed_records = [
        (*metadata, rename_event_types(value) if value and use_alias else value)
        for (*metadata, value), use_alias in zip(
            make_edge_case_log(), cycle([True, True, False])
        )
    ]
    assert sum(b"page_view" in (record[-1] or b"") for record in mixed_records) > 10
    feed.add(mixed_records)
    settings = {
        "NAME": name,
        "EVENT_LOG": feed.folder,
        "FOLDER": job_dir,
        "VOCABULARY": str(WIDE_VOCABULARY),
    }
    assert main(["live", "DRAIN=true"], settings) == 0
    columns, expected = run_sql(SQL_BY_TRACKER[name], awkward_dir)
    assert expected
    assert_rows_equal(
        STREAMING_JOBS[name](spark, job_dir).result().select(*columns), expected
    )
