from pathlib import Path
from urllib.parse import urlsplit

import pytest

from footfall.functions.clock import DAY_MS, MINUTE_MS
from footfall.jobs import session_load
from footfall.jobs.session_load import LoadValidationError, LoadReport, TableReport
from footfall.schemas import LAKE_EVENT_SCHEMA, SESSION_SCHEMA, SESSION_GAP_MS
from footfall.sources.dataset import read_events
from footfall.sources.lake import read_lake, write_lake
from footfall.sources.tables import FolderTable
from footfall.sources.warehouse import open_warehouse
from tests.brute_force import build_session_rows
from tests.compare import assert_rows_equal
from tests.samples import T0, at, make_edge_case_events, event, make_df


@pytest.fixture
def warehouse(spark, tmp_path):
    return open_warehouse(spark, f"{tmp_path}/warehouse")


def landed_before(rows, day):
    return [row for row in rows if row[-1] < at(T0 + day * DAY_MS)]


def test_load_from_partitioned_lake_is_idempotent(spark, tmp_path, warehouse):
    rows = make_edge_case_events()
    write_lake(make_df(spark, rows), f"{tmp_path}/lake")
    lake_df = read_lake(spark, f"{tmp_path}/lake")
    quarantine = FolderTable(spark, f"{tmp_path}/aside", LAKE_EVENT_SCHEMA)
    expected = build_session_rows(rows)
    invalid_count = sum(row[0] is None or row[3] is None for row in rows)
    expected_reports = LoadReport(len(rows), invalid_count, len(expected)), TableReport(
        len(expected), len(rows) - invalid_count
    )

    assert session_load.run_hourly_load(lake_df, warehouse) == expected_reports
    for rebuild in (True, False, True):
        assert (
            session_load.run_hourly_load(
                lake_df, warehouse, quarantine, rebuild=rebuild
            )
            == expected_reports
        )
    assert_rows_equal(warehouse.read(), expected)
    assert quarantine.read().count() == invalid_count


def test_incremental_load_merges_only_new_rows_after_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    def inject_failure(*args):
        raise OSError("planned failure")

    rows = make_edge_case_events()
    quarantine = FolderTable(spark, f"{tmp_path}/aside", LAKE_EVENT_SCHEMA)
    session_load.run_hourly_load(
        make_df(spark, landed_before(rows, 8)), warehouse, quarantine
    )
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="planned failure"
    ):
        patch.setattr(warehouse, "replace_tails", inject_failure)
        session_load.run_hourly_load(
            make_df(spark, landed_before(rows, 11)), warehouse, quarantine
        )
    monkeypatch.setattr(session_load, "build_sessions", inject_failure)
    load_report, _ = session_load.run_hourly_load(
        make_df(spark, rows), warehouse, quarantine
    )

    invalid_rows = [row for row in rows if row[0] is None or row[3] is None]
    assert load_report == LoadReport(
        len(rows), len(invalid_rows), len(build_session_rows(rows))
    )
    assert_rows_equal(warehouse.read(), build_session_rows(rows))
    assert_rows_equal(quarantine.read(), invalid_rows)


def test_load_rebuilds_when_history_or_session_gap_changes(spark, warehouse):
    rows = [event(1, T0), event(1, T0 + 50 * MINUTE_MS)]
    session_load.run_hourly_load(make_df(spark, rows), warehouse)
    rows.append(event(1, T0 + 25 * MINUTE_MS, landed_ms=T0 - 1))
    for gap_ms in (SESSION_GAP_MS, MINUTE_MS):
        session_load.run_hourly_load(make_df(spark, rows), warehouse, gap_ms=gap_ms)
        assert_rows_equal(warehouse.read(), build_session_rows(rows, gap_ms))
    with pytest.raises(ValueError, match="inactivity limit"):
        session_load.backfill_sessions(
            make_df(spark, rows), warehouse, "2026-06-01", "2026-06-01"
        )


def test_load_fails_on_event_count_mismatch(spark, warehouse):
    lake_df = make_df(spark, [event(1, T0), event(2, T0)])
    session_load.run_hourly_load(lake_df, warehouse)
    warehouse.append(warehouse.read(), warehouse.cursor())
    with pytest.raises(LoadValidationError, match="table_events=4"):
        session_load.run_hourly_load(lake_df, warehouse)


def test_incremental_scan_pushes_down_landed_at_filter(spark, awkward_dir):
    new_events_df = session_load.Coverage(T0 * 1000, 0, 0, SESSION_GAP_MS, "").new_rows(
        read_events(spark, awkward_dir)
    )
    assert (
        "GreaterThan(landed_at"
        in new_events_df._jdf.queryExecution().executedPlan().toString()
    )


def test_load_fails_when_output_table_is_empty(spark, warehouse):
    with pytest.raises(LoadValidationError):
        session_load.run_hourly_load(make_df(spark, [event(None, T0)]), warehouse)


def test_refresh_skips_processed_events_and_old_partitions(spark, warehouse):
    old_rows = [event(user_id, T0 - 9 * DAY_MS) for user_id in (1, 2, 3)]
    initial_rows = [
        *old_rows,
        event(1, T0),
        event(1, T0 + 50 * MINUTE_MS),
        event(1, T0 + DAY_MS),
        event(2, T0),
    ]
    late_rows = [
        event(1, T0 + 25 * MINUTE_MS, landed_ms=T0 + 1),
        event(3, T0, landed_ms=T0 + 1),
    ]
    session_load.load_sessions(make_df(spark, initial_rows), warehouse)
    assert_rows_equal(warehouse.session_counts(), [(1, 4), (2, 2), (3, 1)])
    old_partition_file = Path(urlsplit(min(warehouse.read().inputFiles())).path)
    original_bytes = old_partition_file.read_bytes()

    # Temporarily corrupt the old partition's file and null out the processed events to prove the refresh needs neither.
    old_partition_file.write_bytes(bytes(len(original_bytes)))
    refreshed_users_df = session_load.refresh_sessions(
        make_df(spark, [event(None, None)] * len(initial_rows) + late_rows), warehouse
    )
    old_partition_file.write_bytes(original_bytes)

    assert_rows_equal(refreshed_users_df, [(1,), (3,)])
    assert_rows_equal(warehouse.read(), build_session_rows(initial_rows + late_rows))
    assert any(
        file.endswith(str(old_partition_file)) for file in warehouse.read().inputFiles()
    )


@pytest.mark.parametrize("landed_ms", [T0, T0 - 1])
def test_refresh_detects_late_rows_at_or_before_cursor(spark, warehouse, landed_ms):
    rows = [event(1, T0), event(2, T0)]
    session_load.load_sessions(make_df(spark, rows), warehouse)
    rows += [
        event(1, T0 - DAY_MS, landed_ms=landed_ms),
        event(1, T0 + 1, landed_ms=T0 + 1),
    ]
    for expected_users in ([(1,)], []):
        assert_rows_equal(
            session_load.refresh_sessions(make_df(spark, rows), warehouse),
            expected_users,
        )
        assert_rows_equal(warehouse.read(), build_session_rows(rows))


def test_refresh_removes_user_deleted_from_lake(spark, warehouse):
    session_load.load_sessions(make_df(spark, [event(1, T0), event(2, T0)]), warehouse)
    session_load.refresh_sessions(make_df(spark, [event(2, T0)]), warehouse)
    assert_rows_equal(warehouse.read(), build_session_rows([event(2, T0)]))


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, warehouse):
    rows = make_edge_case_events()
    for day in (7, 10, 10, 14, 14):
        session_load.refresh_sessions(
            make_df(spark, landed_before(rows, day)), warehouse
        )
        assert_rows_equal(
            warehouse.read(), build_session_rows(landed_before(rows, day))
        )


def test_backfill_includes_outage_rows_landed_after_last_load(spark, warehouse):
    rows = [event(1, T0 - DAY_MS), event(1, T0 + 3 * DAY_MS), event(2, T0 - 1)]
    session_load.load_sessions(make_df(spark, rows), warehouse)
    rows += [
        event(user_id, ts, landed_ms=T0 + 1)
        for user_id, ts in ((1, T0), (3, T0 + DAY_MS - 1), (4, T0 + DAY_MS))
    ]
    assert_rows_equal(
        session_load.backfill_sessions(
            make_df(spark, rows), warehouse, "2026-06-01", "2026-06-01"
        ),
        [(1,), (3,)],
    )
    assert_rows_equal(warehouse.read(), build_session_rows(rows))


@pytest.mark.parametrize("append", [False, True])
def test_backfill_matches_full_rebuild_and_is_idempotent(spark, warehouse, append):
    rows = make_edge_case_events()
    date_range = ("2026-06-01", "2026-06-02")
    lake_df = make_df(spark, rows)
    session_load.load_sessions(
        lake_df.filter(~session_load.in_date_range(*date_range)),
        warehouse,
        append=append,
    )
    assert warehouse.read().count() < len(build_session_rows(rows))
    for _ in range(2):
        session_load.backfill_sessions(lake_df, warehouse, *date_range)
        assert_rows_equal(warehouse.read(), build_session_rows(rows))
    session_load.run_hourly_load(lake_df, warehouse)
    assert_rows_equal(warehouse.read(), build_session_rows(rows))


def test_refresh_after_backfill_does_not_double_count(spark, warehouse):
    rows = make_edge_case_events()
    session_load.load_sessions(make_df(spark, landed_before(rows, 9)), warehouse)
    session_load.backfill_sessions(
        make_df(spark, rows), warehouse, "2026-06-01", "2026-06-02"
    )
    session_load.refresh_sessions(make_df(spark, rows), warehouse)
    assert_rows_equal(warehouse.read(), build_session_rows(rows))


def test_rejects_reversed_date_range(spark):
    with pytest.raises(ValueError, match="before its start"):
        session_load.in_date_range("2026-06-02", "2026-06-01")


def test_repair_deduplicates_repeated_appends(spark, tmp_path, warehouse):
    rows = make_edge_case_events()
    quarantine = FolderTable(spark, f"{tmp_path}/aside", SESSION_SCHEMA)
    for day in (8, 11, 14, 14):
        session_load.load_sessions(
            make_df(spark, landed_before(rows, day)), warehouse, append=True
        )
    invalid_sessions = [
        (None, "1", T0, T0, 1, 1, 0, 0, 0.0, 1.0),
        (1, "1_1", None, None, 1, 1, 0, 0, None, 1.0),
    ]
    warehouse.append(make_df(spark, invalid_sessions, SESSION_SCHEMA))
    for _ in range(2):
        session_load.repair_sessions(warehouse.read(), warehouse, quarantine)
        assert_rows_equal(warehouse.read(), build_session_rows(rows))
    assert_rows_equal(quarantine.read(), invalid_sessions)
