from pathlib import Path

import pytest

from footfall.jobs.cli import JOBS, main
from footfall.jobs.settings import Settings, SettingsError
from footfall.plans.catalog import QUERIES
from footfall.plans.ingest import REQUESTS_TO_SESSIONS_SQL
from footfall.plans.live import LIVE_TOP_ITEMS_SQL
from footfall.plans.reports import TOP_USERS_SQL
from footfall.schemas import INDEX_DOCUMENT_SCHEMA, WIDE_VOCABULARY
from footfall.sources.dataset import read_table, table_path
from footfall.sources.lake import read_lake, write_lake
from footfall.sources.search_index import open_index
from footfall.sources.tables import FolderTable
from footfall.sources.warehouse import open_warehouse
from tests.brute_force import build_session_rows
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.samples import T0, at, event, event_json, make_df, read_rows, write_tables


def test_arguments_override_the_environment():
    arguments = ["LAKE=/given?a=b", "START=", 'OPTIONS={"n": 4, "on": true}']
    settings = Settings(arguments, {"LAKE": "/inherited", "START": "latest"})
    assert (settings["LAKE"], settings["START"], settings.get("OTHER")) == (
        "/given?a=b",
        "latest",
        None,
    )
    assert settings.options("OPTIONS") == {"n": "4", "on": "true"}


@pytest.mark.parametrize(
    "read",
    [
        lambda settings: settings["ABSENT"],
        lambda settings: settings.flag("VALUE"),
        lambda settings: settings.positive("VALUE", 1),
        lambda settings: settings.moment("VALUE"),
        lambda settings: settings.options("VALUE"),
    ],
)
def test_invalid_settings_raise_error(read):
    with pytest.raises(SettingsError):
        read(Settings(["VALUE=-1"], {}))


def test_all_missing_settings_are_reported(caplog):
    assert main(["land", "LAKE=/lake"], {"CHECKPOINTS": "/state"}) == 2
    assert "EVENT_LOG, SEARCH_INDEX" in caplog.text
    assert main(["land", "not-a-setting"], {}) == 2


def test_usage_lists_every_job(capsys):
    assert (main([], {}), main(["--help"], {})) == (2, 0)
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in JOBS)


def test_queries_flag_lists_every_query(capsys):
    assert main(["--queries"], {}) == 0
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in QUERIES)
    assert "engaged_sessions [AS_OF=2026-04-13]" in stdout


def test_query_accepts_as_of_setting(spark, tmp_path, awkward_dir):
    for as_of, expect_rows in {"2026-04-13": True, "2026-04-01": False}.items():
        settings = {
            "DATA_DIR": awkward_dir,
            "AS_OF": as_of,
            "OUTPUT": f"{tmp_path}/{as_of}",
        }
        assert main(["query", "NAME=engaged_sessions"], settings) == 0
        assert spark.read.parquet(settings["OUTPUT"]).isEmpty() != expect_rows


def test_empty_load_returns_failure_exit_code(spark, tmp_path, empty_dir):
    assert (
        main(
            [
                "load-sessions",
                f"LAKE={table_path(empty_dir, 'lake_events')}",
                f"WAREHOUSE={tmp_path}",
            ],
            {},
        )
        == 1
    )


def test_session_can_span_two_lakes(spark, tmp_path):
    rows = {"history": event(1, 0), "recent": event(1, 1000)}
    for name, row in rows.items():
        write_lake(make_df(spark, [row]), f"{tmp_path}/{name}")
    assert (
        main(
            [
                "load-sessions",
                f"LAKE={tmp_path}/history,{tmp_path}/recent",
                f"WAREHOUSE={tmp_path}",
            ],
            {},
        )
        == 0
    )
    assert_rows_equal(
        open_warehouse(spark, str(tmp_path)).read(), build_session_rows(rows.values())
    )


def test_replaced_load_is_listed_as_obsolete(spark, tmp_path, awkward_dir, capsys):
    env = {"LAKE": table_path(awkward_dir, "lake_events"), "WAREHOUSE": str(tmp_path)}
    for command in (
        "load-sessions",
        "load-sessions MODE=replace",
        f"list-obsolete TABLE={tmp_path}/sessions",
    ):
        assert main(command.split(), env) == 0
    [obsolete_dir] = capsys.readouterr().out.split()
    assert Path(obsolete_dir).is_dir()
    assert not any(
        obsolete_dir in file
        for file in open_warehouse(spark, str(tmp_path)).read().inputFiles()
    )


def test_end_to_end_requests_to_reports(spark, tmp_path, data_root):
    data_dir = f"{data_root}/sf0.001"
    names = ("EVENT_LOG", "LAKE", "SEARCH_INDEX", "CHECKPOINTS", "WAREHOUSE")
    env = {name: f"{tmp_path}/{name.lower()}" for name in names}
    ingest_single = f"ingest REQUESTS={table_path(data_dir, 'single_requests')} QUARANTINE={tmp_path}/bad BATCH=single/09:00"
    ingest_bulk = f"ingest-bulk REQUESTS={table_path(data_dir, 'bulk_requests')} QUARANTINE={tmp_path}/bad-bulk BATCH=bulk"
    commands = [
        ingest_single,
        ingest_single,
        "land DRAIN=true",
        f"load-sessions SET_ASIDE={tmp_path}/aside",
        ingest_bulk,
        ingest_bulk,
        "index DRAIN=true",
        "land DRAIN=true START=earliest",
        "refresh-sessions",
        "backfill-sessions START_DATE=2026-06-22 END_DATE=2026-06-23",
        "load-sessions",
        f"live-session-table DRAIN=true WAREHOUSE_TABLE=live FOLDER={tmp_path}/live",
        "load-warehouse-layout WAREHOUSE_TABLE=for_sql",
        f"verify OUTPUT={tmp_path}/counts",
        f"report NAME=funnel OUTPUT={tmp_path}/funnel",
        f"panel NAME=event-types OUTPUT={tmp_path}/types",
    ]
    for command in commands:
        assert main(command.split(), env) == 0, command

    for table in ("sessions", "live"):
        assert_matches_sql(
            open_warehouse(spark, env["WAREHOUSE"], table).read(),
            REQUESTS_TO_SESSIONS_SQL,
            data_dir,
        )
    indexed_count = dict(spark.read.parquet(f"{tmp_path}/counts").collect())["index"]
    assert sum(spark.read.parquet(f"{tmp_path}/funnel").first()[:3]) == indexed_count
    assert (
        sum(row.events for row in spark.read.parquet(f"{tmp_path}/types").collect())
        == indexed_count
    )


def test_end_to_end_import_compact_republish_and_replay(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "timestamp,visitorid,event,itemid\n5,1,VIEW,2\n"
    )
    (tmp_path / "lake").mkdir()
    commands = [
        f"import-exports EXPORTS={tmp_path}/export.csv FOLDER={tmp_path}/import LAKE={tmp_path}/lake",
        f"compact-lake LAKE={tmp_path}/lake NEW_LAKE={tmp_path}/compact",
        f"republish LAKE={tmp_path}/compact",
        f"replay-log OUTPUT={tmp_path}/replay",
    ]
    for command in commands:
        assert main(command.split(), {"EVENT_LOG": f"{tmp_path}/log"}) == 0, command
    assert_rows_equal(
        read_lake(spark, f"{tmp_path}/replay").drop("landed_at"),
        [(1, 2, "view", 5, None)],
    )


def test_runs_live_jobs_and_queries_by_name(spark, tmp_path, awkward_dir):
    env = {
        "NAME": "top-items",
        "FOLDER": f"{tmp_path}/panel",
        "EVENT_LOG": table_path(awkward_dir, "topic_records"),
    }
    assert (
        main(["live", "DRAIN=true"], env)
        == main(["live-result", f"OUTPUT={tmp_path}/items"], env)
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/items"), LIVE_TOP_ITEMS_SQL, awkward_dir
    )
    assert (
        main(
            [
                "query",
                "NAME=top_users",
                f"DATA_DIR={awkward_dir}",
                f"OUTPUT={tmp_path}/users",
            ],
            {},
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/users"), TOP_USERS_SQL, awkward_dir
    )
    assert main(["query", "NAME=unheard_of", f"DATA_DIR={awkward_dir}"], {}) == 2


def test_index_restore_is_idempotent(spark, tmp_path, awkward_dir):
    documents = read_table(spark, awkward_dir, "index_documents")
    open_index(spark, f"{tmp_path}/0").fill(documents)
    env = {
        "LAKE": table_path(awkward_dir, "lake_events"),
        "SET_ASIDE": f"{tmp_path}/aside",
    }
    for old, new in ((0, 1), (0, 1), (1, 2)):
        assert (
            main(
                [
                    "restore-index",
                    f"SEARCH_INDEX={tmp_path}/{old}",
                    f"NEW_INDEX={tmp_path}/{new}",
                ],
                env,
            )
            == 0
        )
    first, second = (
        collect_rows(open_index(spark, f"{tmp_path}/{version}").read())
        for version in (1, 2)
    )
    assert_rows_equal(first, second)
    assert len({row[0] for row in first}) == len(read_rows(awkward_dir, "lake_events"))
    removed = set(collect_rows(documents)) - set(first)
    assert removed
    assert_rows_equal(
        FolderTable(spark, env["SET_ASIDE"], INDEX_DOCUMENT_SCHEMA).read(), removed
    )


def test_vocabulary_setting_applies_to_validation_and_scoring(spark, tmp_path):
    event_types = ["view", "page_view", "purchase", "Purchase"]
    requests = [
        (request_id, at(T0), event_json(kind=event_type))
        for request_id, event_type in enumerate(event_types)
    ]
    data_dir = write_tables(tmp_path, single_requests=requests)
    env = {
        name: f"{tmp_path}/{name}"
        for name in ("EVENT_LOG", "LAKE", "SEARCH_INDEX", "CHECKPOINTS", "WAREHOUSE")
    }
    env |= {
        "REQUESTS": table_path(data_dir, "single_requests"),
        "QUARANTINE": f"{tmp_path}/bad",
    }
    wide_vocab_arg = f"VOCABULARY={WIDE_VOCABULARY}"
    bulk_path = table_path(data_dir, "bulk_requests")
    widen_command = f"widen-vocabulary {wide_vocab_arg} BULK_REQUESTS={bulk_path} FOLDER={tmp_path}/recovered"
    both_lakes_arg = f"LAKE={env['LAKE']},{tmp_path}/recovered/lake"
    steps = [
        (["ingest", "land DRAIN=true", "load-sessions"], (1, 1.0)),
        ([widen_command, widen_command], (3, 7.0)),
        (
            [
                f"ingest {wide_vocab_arg}",
                "land DRAIN=true",
                f"load-sessions {wide_vocab_arg} {both_lakes_arg}",
            ],
            (6, 14.0),
        ),
        ([f"load-sessions {both_lakes_arg}"], (6, 2.0)),
    ]
    for commands, expected in steps:
        assert [main(command.split(), env) for command in commands] == [0] * len(
            commands
        )
        sessions = open_warehouse(spark, env["WAREHOUSE"]).read()
        assert_rows_equal(
            sessions.select("total_events", "engagement_score"), [expected]
        )
    assert main(["load-sessions", "VOCABULARY=view,view,buy"], env) == 2
