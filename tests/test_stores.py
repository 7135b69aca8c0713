"""Tests for tables, event logs and search indexes. Hostnames and credentials are fake and never used to open a connection."""

import uuid

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from footfall.functions.clock import DAY_MS
from footfall.jobs import session_load, warehouse_reports
from footfall.operators import session_reports
from footfall.operators.codec import encode_events
from footfall.schemas import LOG_RECORD_SCHEMA, LONG, SESSION_SCHEMA, TEXT, build_schema
from footfall.sources import tables
from footfall.sources.event_log import FolderLog, KafkaLog, from_kafka_rows, open_log
from footfall.sources.revisions import RevisionScope
from footfall.sources.search_index import open_index
from footfall.sources.storage import Location, ScratchDir, Staged, hadoop_uri
from footfall.sources.tables import FolderTable, TimePartitioning
from footfall.sources.warehouse import open_warehouse
from tests.brute_force import build_session_rows
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import (
    MAX_LONG,
    MIN_LONG,
    T0,
    at,
    make_edge_case_sessions,
    event,
    make_df,
)

KEY_VALUE_SCHEMA = build_schema(key=TEXT, value=LONG)


def make_session_row(user, number):
    return (
        user,
        f"{user}_{number}",
        T0 + number * DAY_MS,
        T0 + number * DAY_MS + 1500,
        2,
        1,
        1,
        0,
        1.5,
        4.0,
    )


@pytest.fixture
def database(spark, tmp_path):
    """Return a session table backed by Derby, the embedded database bundled with Spark, running in memory."""
    spark._jvm.System.setProperty("derby.stream.error.file", f"{tmp_path}/derby.log")
    return open_warehouse(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        options={"numPartitions": "2"},
    )


@pytest.fixture(params=["folder", "database"])
def warehouse(request, spark, tmp_path):
    return (
        open_warehouse(spark, str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue("database")
    )


def test_append_partial_replace_and_full_replace(spark, warehouse):
    assert warehouse.read().dtypes == make_df(spark, [], SESSION_SCHEMA).dtypes
    assert warehouse.read().isEmpty() and warehouse.cursor() == ""

    warehouse.append(
        make_df(
            spark,
            [make_session_row(1, 1), make_session_row(1, 2), make_session_row(-3, 1)],
            SESSION_SCHEMA,
        )
    )
    warehouse.append(
        make_df(
            spark, [make_session_row(-3, 1), make_session_row(None, 1)], SESSION_SCHEMA
        ),
        "it's 2",
    )
    assert warehouse.read().count() == 5 and warehouse.cursor() == "it's 2"

    with RevisionScope(
        make_df(
            spark, [make_session_row(1, 2), make_session_row(2, 1)], SESSION_SCHEMA
        ),
        ["user_id"],
        col("session_end"),
    ) as scope:
        assert_rows_equal(warehouse.read_tails(scope), [make_session_row(1, 2)])
        warehouse.replace_tails(
            scope,
            make_df(
                spark, [make_session_row(1, 7), make_session_row(2, 1)], SESSION_SCHEMA
            ),
        )
    unchanged_rows = [
        make_session_row(1, 1),
        make_session_row(-3, 1),
        make_session_row(-3, 1),
        make_session_row(None, 1),
    ]
    assert_rows_equal(
        warehouse.read(),
        [make_session_row(1, 7), make_session_row(2, 1), *unchanged_rows],
    )
    assert_rows_equal(warehouse.session_counts(), [(1, 2), (2, 1), (-3, 2), (None, 1)])

    warehouse.replace(warehouse.read().filter("user_id = 2"), "last")
    assert_rows_equal(warehouse.read(), [make_session_row(2, 1)])
    assert_rows_equal(warehouse.session_counts(), [(2, 1)])
    assert warehouse.cursor() == "last"


def test_hourly_load_refreshes_jdbc_warehouse(spark, database):
    initial_rows = [event(1, T0 - DAY_MS), event(1, T0), event(2, T0)]
    late_rows = [
        event(1, T0 + 5, landed_ms=T0 + 1),
        event(2, T0 + DAY_MS, landed_ms=T0 + 1),
        event(3, T0),
    ]
    for rows in (initial_rows, initial_rows + late_rows):
        session_load.run_hourly_load(make_df(spark, rows), database)
        assert_rows_equal(database.read(), build_session_rows(rows))


def test_report_queries_are_pushed_down_to_database(spark, database, monkeypatch):
    sessions_df = make_df(spark, make_edge_case_sessions(), SESSION_SCHEMA).distinct()
    database.replace(sessions_df)
    jdbc_results = []
    original_jdbc = DataFrameReader.jdbc

    def record_jdbc_read(*args, **kwargs):
        jdbc_results.append(original_jdbc(*args, **kwargs))
        return jdbc_results[-1]

    monkeypatch.setattr(DataFrameReader, "jdbc", record_jdbc_read)
    for name in (
        "run_counts",
        "top_users",
        "duration_distribution",
        "conversion_funnel",
    ):
        actual = getattr(warehouse_reports, name)(database)
        expected = getattr(session_reports, name)(sessions_df)
        assert actual.dtypes == expected.dtypes
        assert_rows_equal(actual, expected)
    session_load.validate_warehouse(database)
    assert [len(collect_rows(df)) for df in jdbc_results] == [1, 10, 4, 1, 1]


def test_failed_write_leaves_table_and_cursor_unchanged(spark, warehouse):
    warehouse.replace(make_df(spark, [make_session_row(1, 1)], SESSION_SCHEMA), "good")
    failing_df = warehouse.read().withColumn(
        "total_events", raise_error("planned failure").cast("long")
    )
    with pytest.raises(Exception, match="planned failure"):
        warehouse.replace(failing_df, "bad")
    assert_rows_equal(warehouse.read(), [make_session_row(1, 1)])
    assert warehouse.cursor() == "good"


def test_write_updates_only_affected_partitions_and_preserves_reader_snapshots(
    spark, tmp_path
):
    table = FolderTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, TimePartitioning("value")
    )
    rows = [
        ("old", T0 - 1),
        ("new", T0),
        *[("broken clock", ts) for ts in (None, MIN_LONG, 5, 10**16, MAX_LONG)],
    ]
    table.replace(make_df(spark, rows, KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.append(make_df(spark, [("newer", T0 + 1)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [*rows, ("newer", T0 + 1)])
    assert (
        len(snapshot_df.inputFiles()) == 4
        and len(set(table.read().inputFiles()) - set(snapshot_df.inputFiles())) == 1
    )
    assert not table.obsolete_folders()

    table.replace(make_df(spark, [], KEY_VALUE_SCHEMA))
    assert table.read().isEmpty() and len(table.obsolete_folders()) == 2
    assert_rows_equal(snapshot_df, rows)


def test_job_cleans_up_only_its_own_obsolete_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "READER_GRACE_SECONDS", 0)
    FolderTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
        make_df(spark, [("earlier run", 0)], KEY_VALUE_SCHEMA)
    )
    [previous_run_dir] = tmp_path.glob("write-*")
    table = FolderTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for value in range(4):
        table.replace(make_df(spark, [("this run", value)], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [("this run", 3)])
    assert len(list(tmp_path.glob("write-*"))) == 2 and table.obsolete_folders() == [
        str(previous_run_dir)
    ]


def test_staged_files_use_shared_scratch_dir_and_are_deleted_on_exit(spark):
    scratch_root = (
        (ScratchDir(spark, "probe") / "").split("/probe-")[0].removeprefix("file:")
    )
    with Staged(spark.range(5), total=F.sum("id")) as staged:
        files = staged.rows.inputFiles()
        assert (staged.count, staged.measures["total"]) == (5, 10)
        assert all(scratch_root in file for file in files)
    assert not Location(spark, files[0]).exists()
    assert Location(spark, scratch_root).exists()


def test_publish_is_idempotent_per_cursor(spark, tmp_path):
    log = FolderLog(spark, f"{tmp_path}/log")
    records_df = encode_events(make_df(spark, [event(1, T0)]))
    for cursor in ("first", "first", "second"):
        log.publish(records_df, cursor)
    assert (
        log.read().select("partition_id", "log_offset").distinct().count()
        == log.read().count()
        == 2
    )
    with pytest.raises(ValueError, match="first record"):
        log.stream("latest")


def test_kafka_options(spark):
    log = open_log(
        spark,
        "kafka://one.example:9094,two.example:9094/clicks",
        {"kafka.security.protocol": "SSL"},
    )
    common_options = {
        "kafka.bootstrap.servers": "one.example:9094,two.example:9094",
        "kafka.security.protocol": "SSL",
    }
    source_options = {
        "subscribe": "clicks",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
    }
    sink_options = {
        "topic": "clicks",
        "kafka.acks": "all",
        "kafka.max.in.flight.requests.per.connection": "1",
    }
    assert isinstance(log, KafkaLog)
    assert (
        log.source_options("latest").items()
        >= (common_options | source_options).items()
    )
    timestamp_options = log.source_options("2026-06-01")
    assert (
        timestamp_options["startingTimestamp"] == str(T0)
        and "startingOffsets" not in timestamp_options
    )
    assert log.sink_options().items() >= (common_options | sink_options).items()
    with pytest.raises(ValueError, match="kafka://"):
        open_log(spark, "kafka://one.example:9094")


def test_kafka_rows_are_converted_to_log_record_schema(spark):
    connector_schema = """key binary, value binary, topic string, partition int, offset long, timestamp timestamp,
                          timestampType int, headers array<struct<key string, value binary>>"""
    row = (b"1", b"{}", "clicks", 2, 40, at(T0), 0, None)
    records_df = from_kafka_rows(spark.createDataFrame([row], connector_schema))
    assert (
        records_df.drop("headers").dtypes
        == make_df(spark, [], LOG_RECORD_SCHEMA).dtypes
    )
    assert_rows_equal(records_df.drop("headers"), [(2, 40, at(T0), b"1", b"{}")])


def test_search_index_options(spark):
    options = open_index(
        spark,
        "https://search.example/clicks",
        {"opensearch.net.http.auth.user": "made-up"},
    ).options
    expected = {"nodes": "search.example", "port": "443", "net.ssl": "true"}
    expected |= {"resource": "clicks", "mapping.id": "doc_id"}
    assert (
        options.items()
        >= {f"opensearch.{name}": value for name, value in expected.items()}.items()
    )
    assert options["opensearch.net.http.auth.user"] == "made-up"
    assert (
        open_index(spark, "http://search.example/clicks").options["opensearch.net.ssl"]
        == "false"
    )


def test_s3_paths_use_hadoop_s3a_connector():
    expected = {
        "s3://b/lake/": "s3a://b/lake",
        "s3a://b": "s3a://b",
        "/data/s3://x": "/data/s3://x",
    }
    assert {path: hadoop_uri(path) for path in expected} == expected
