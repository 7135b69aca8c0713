"""Streaming jobs must match the equivalent batch query across incremental input, restarts and micro-batch replays."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.functions.clock import MINUTE_MS, to_utc
from footfall.jobs.session_load import load_sessions
from footfall.operators.codec import get_header
from footfall.plans import ingest as ingest_plans
from footfall.plans import live
from footfall.schemas import (
    BULK_REQUEST_SCHEMA,
    CART,
    EVENT_FIELDS,
    LAKE_EVENT_SCHEMA,
    LOG_RECORD_SCHEMA,
    PURCHASE,
    SINGLE_REQUEST_SCHEMA,
    VIEW,
)
from footfall.sources.dataset import table_path
from footfall.sources.event_log import FolderLog
from footfall.sources.files import stream_parquet
from footfall.sources.lake import read_lake, stream_lake, write_lake
from footfall.sources.search_index import open_index
from footfall.sources.warehouse import open_warehouse
from footfall.streaming import landing, panels
from footfall.streaming.carts import LiveCartOutcomes
from footfall.streaming.ingest import LiveBulkIngest, LiveIngest
from footfall.streaming.runtime import STREAM_SETTINGS, supervise_queries
from footfall.streaming.sessions import LiveDedupe, LiveSessions, LiveSessionTable
from footfall.streaming.timeliness import LateEventMonitor
from tests.brute_force import build_session_rows
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.samples import (
    T0,
    arrow_table,
    at,
    make_edge_case_events,
    make_edge_case_log,
    event,
    event_json,
    make_df,
    read_rows,
)


class FileStreamFeed:
    """A streaming source directory that receives rows one Parquet file at a time."""

    def __init__(self, folder, schema=LOG_RECORD_SCHEMA):
        self.folder = str(folder)
        self.schema = schema
        self.files = 0
        folder.mkdir()

    def add(self, rows):
        self.files += 1
        pq.write_table(
            arrow_table(rows, self.schema), f"{self.folder}/{self.files}.parquet"
        )

    def in_pieces(self, rows, num_batches=3):
        """Write the rows in batches, yielding each batch index after its file is written."""
        batch_size = -(-len(rows) // num_batches)
        for batch_index in range(num_batches):
            self.add(rows[batch_index * batch_size : (batch_index + 1) * batch_size])
            yield batch_index


def delete_last_commits(checkpoint_root):
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for checkpoint in Path(checkpoint_root).iterdir():
        last_batch_id = max(
            int(file.name)
            for file in (checkpoint / "commits").iterdir()
            if file.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (checkpoint / "commits" / name).unlink(missing_ok=True)


def test_landing_resumes_without_data_loss_or_duplicates(spark, tmp_path, awkward_dir):
    feed = FileStreamFeed(tmp_path / "log")
    lake = f"{tmp_path}/lake"
    index = open_index(spark, f"{tmp_path}/index")

    def run_landing():
        landing.land_events(
            FolderLog(spark, feed.folder).stream(),
            f"{tmp_path}/state",
            lake,
            index,
            drain=True,
        )
        return sorted(read_lake(spark, lake).inputFiles() + index.read().inputFiles())

    for _ in feed.in_pieces(make_edge_case_log(), 2):
        files = run_landing()
    assert run_landing() == files
    delete_last_commits(f"{tmp_path}/state")
    assert run_landing() == files

    expected = run_sql(ingest_plans.INDEX_EVENT_STREAM_SQL, awkward_dir)[1]
    assert_rows_equal(index.read().select(*EVENT_FIELDS), expected)
    expected_lake_rows = [
        (user, item, event_type or None, *rest)
        for user, item, event_type, *rest in expected
    ]
    assert_rows_equal(read_lake(spark, lake).select(*EVENT_FIELDS), expected_lake_rows)
    assert index.read().select("doc_id").distinct().count() == len(expected)
    assert Path(lake, "event_type=view").is_dir()
    assert not [name for name in STREAM_SETTINGS if spark.conf.get(name, None)]
    with pytest.raises(ValueError, match="A stream writes"):
        write_lake(make_df(spark, [event(1, 0)]), lake, append=True)


def test_landing_rejects_batch_written_lake(spark, tmp_path):
    write_lake(make_df(spark, [event(1, 0)]), f"{tmp_path}/lake")
    records = FolderLog(spark, FileStreamFeed(tmp_path / "log").folder).stream()
    with pytest.raises(ValueError, match="A batch job wrote"):
        landing.land_events(
            records, f"{tmp_path}/state", f"{tmp_path}/lake", drain=True
        )
    assert read_lake(spark, f"{tmp_path}/lake").count() == 1


def test_landing_starts_from_timestamp(spark, tmp_path, awkward_dir):
    log = FolderLog(spark, table_path(awkward_dir, "topic_records"))
    index = open_index(spark, f"{tmp_path}/index")
    landing.land_events(
        log.stream("2026-06-18"), f"{tmp_path}/state", index=index, drain=True
    )
    expected_ids = [
        (f"{partition}:{offset}",)
        for partition, offset, sent_at, *_ in make_edge_case_log()
        if sent_at >= to_utc("2026-06-18")
    ]
    assert 0 < len(expected_ids) < len(make_edge_case_log())
    assert_rows_equal(index.read().select("doc_id"), expected_ids)


def test_empty_batch_writes_no_index_files(spark, tmp_path):
    feed = FileStreamFeed(tmp_path / "log")
    feed.add([])
    index = open_index(spark, f"{tmp_path}/index")
    landing.land_events(
        FolderLog(spark, feed.folder).stream(),
        f"{tmp_path}/state",
        index=index,
        drain=True,
    )
    assert index.read().isEmpty() and not list(tmp_path.glob("index/**/*.parquet"))


def test_index_read_py4j_calls_do_not_grow_with_batch_count(
    spark, tmp_path, monkeypatch
):
    feed = FileStreamFeed(tmp_path / "log")
    index = open_index(spark, f"{tmp_path}/index")
    client = spark.sparkContext._gateway._gateway_client
    records = FolderLog(spark, feed.folder, {"maxFilesPerTrigger": "1"}).stream()
    original_send = client.send_command
    call_counts = []

    def count_and_send(command, *args, **kwargs):
        call_counts[-1] += command.startswith("c")
        return original_send(command, *args, **kwargs)

    for new_records in (make_edge_case_log()[:1], make_edge_case_log()[1:25]):
        for record in new_records:
            feed.add([record])
        landing.land_events(records, f"{tmp_path}/state", index=index, drain=True)
        call_counts.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", count_and_send)
            documents = index.read()
    assert documents.count() == 25 and 0 < call_counts[1] <= call_counts[0]


def test_job_stops_when_either_sink_stops(spark, tmp_path):
    feed = FileStreamFeed(tmp_path / "log")
    index = open_index(spark, f"{tmp_path}/index")
    records = FolderLog(spark, feed.folder).stream()
    feed.add(make_edge_case_log()[:5])
    lake_query, index_query = landing.start_landing(
        records, f"{tmp_path}/state", f"{tmp_path}/lake", index
    )
    deadline = time.monotonic() + 120
    while (
        not (index_query.lastProgress and lake_query.lastProgress)
        and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert index.read().count() == 5
    index_query.stop()
    supervise_queries([lake_query, index_query])
    assert not spark.streams.active


def test_sink_failure_fails_job(spark, tmp_path, monkeypatch):
    def fail_batch(*args):
        raise ConnectionError("planned failure")

    feed = FileStreamFeed(tmp_path / "log")
    index = open_index(spark, f"{tmp_path}/index")
    feed.add(make_edge_case_log()[:5])
    monkeypatch.setattr(
        index,
        "writer",
        lambda documents: documents.writeStream.foreachBatch(fail_batch),
    )
    with pytest.raises(StreamingQueryException, match="planned failure"):
        landing.land_events(
            FolderLog(spark, feed.folder).stream(),
            f"{tmp_path}/state",
            f"{tmp_path}/lake",
            index,
        )
    assert not spark.streams.active


UNIQUE_USERS_SQL = f"""
SELECT count(user_id) AS events, count(DISTINCT user_id) AS unique_users FROM ({ingest_plans.INDEX_EVENT_STREAM_SQL})"""

SQL_BY_STREAMING_JOB = {
    panels.EventTypesPanel: live.LIVE_EVENT_TYPES_SQL,
    panels.TrafficPanel: live.LIVE_EVENTS_OVER_TIME_SQL,
    panels.UniqueUsersPanel: UNIQUE_USERS_SQL,
    panels.TopItemsPanel: live.LIVE_TOP_ITEMS_SQL,
    panels.TrendingItemsPanel: live.LIVE_TRENDING_ITEMS_SQL,
    LiveSessions: live.LIVE_SESSIONS_SQL,
    LiveDedupe: live.LIVE_DEDUPE_SQL,
    LateEventMonitor: live.LIVE_LATE_EVENTS_SQL,
    LiveCartOutcomes: live.LIVE_CART_OUTCOMES_SQL,
}


@pytest.mark.parametrize("follower", SQL_BY_STREAMING_JOB)
def test_stream_matches_batch_query_across_restarts_and_replays(
    spark, tmp_path, awkward_dir, follower
):
    feed = FileStreamFeed(tmp_path / "log")
    for batch_index in feed.in_pieces(make_edge_case_log()):
        job = follower(spark, f"{tmp_path}/job")
        if batch_index == 2:
            delete_last_commits(f"{job.folder}/checkpoints")
        result = job.drain(FolderLog(spark, feed.folder).stream())
    assert_matches_sql(
        result.drop("key", "value"), SQL_BY_STREAMING_JOB[follower], awkward_dir
    )

    if follower is LiveSessions:
        assert result.count() > job.closed().count() > result.count() / 2
    if follower is LateEventMonitor:
        assert job.diverted().count() == sum(
            row.late + row.early for row in result.collect()
        )
    if issubclass(follower, panels.CountPanel):
        assert os.listdir(job.folder) == ["checkpoints"]


@pytest.mark.parametrize("disorder", ["reversed", "shuffled"])
@pytest.mark.parametrize(
    "follower", [LiveSessions, LiveDedupe, LiveCartOutcomes, panels.TrendingItemsPanel]
)
def test_result_is_independent_of_batch_order(
    spark, tmp_path, awkward_dir, follower, disorder
):
    feed = FileStreamFeed(tmp_path / "log")
    records = make_edge_case_log()[::-1]
    if disorder == "shuffled":
        random.Random(4).shuffle(records)
    for _ in feed.in_pieces(records):
        result = follower(spark, f"{tmp_path}/job").drain(
            FolderLog(spark, feed.folder).stream()
        )
    assert_matches_sql(
        result.drop("key", "value"), SQL_BY_STREAMING_JOB[follower], awkward_dir
    )


def minute_timestamp(minute):
    return T0 + minute * MINUTE_MS


# Per job: input batches of (minute, user, event type) and the expected rows. The last batch holds late-arriving data.
LATE_BATCH_CASES = {
    LiveCartOutcomes: (
        [[(0, 1, CART), (180, 2, CART)], [(30, 1, PURCHASE)], [(0, 1, CART)]],
        [
            (1, 10, minute_timestamp(0), minute_timestamp(30), "bought"),
            (2, 10, minute_timestamp(180), None, "abandoned"),
        ],
    ),
    LiveSessions: (
        [[(0, 1, VIEW), (60, 1, VIEW), (215, 2, VIEW)], [(30, 1, CART)]],
        [
            (1, minute_timestamp(0), minute_timestamp(60), 3, 5.0),
            (2, minute_timestamp(215), minute_timestamp(215), 1, 1.0),
        ],
    ),
    LiveDedupe: (
        [[(0, 1, None), (20, 1, None), (172, 2, None)], [(10, 1, None)]],
        [(0, 0, at(minute_timestamp(0)), 2), (0, 2, at(minute_timestamp(172)), 0)],
    ),
    panels.TrendingItemsPanel: (
        [[(0, 1, VIEW), (120, 1, VIEW)], [(1, 1, VIEW)]],
        [
            (minute_timestamp(minute - offset), 1, 10, views)
            for minute, views in ((0, 2), (120, 1))
            for offset in (0, 15, 30, 45)
        ],
    ),
}


@pytest.mark.parametrize("follower", LATE_BATCH_CASES)
def test_late_record_corrects_previous_output(spark, tmp_path, follower):
    feed, (batches, expected) = (
        FileStreamFeed(tmp_path / "log"),
        LATE_BATCH_CASES[follower],
    )
    for partition, batch in enumerate(batches):
        values = [
            (
                minute,
                event_json(
                    user, event_type and minute_timestamp(minute), event_type
                ).encode(),
            )
            for minute, user, event_type in batch
        ]
        feed.add(
            [
                (partition, offset, at(minute_timestamp(minute)), None, value)
                for offset, (minute, value) in enumerate(values)
            ]
        )
        result = follower(spark, f"{tmp_path}/job").drain(
            FolderLog(spark, feed.folder).stream()
        )
        assert not result.isEmpty()
    assert_rows_equal(result.drop("key", "value"), expected)


def ingest_with_crash_and_replay(spark, tmp_path, monkeypatch, job_class, rows, schema):
    def fail_publish(*args):
        raise OSError("planned failure")

    feed = FileStreamFeed(tmp_path / "requests", schema)
    log = FolderLog(spark, f"{tmp_path}/log")
    requests = stream_parquet(spark, feed.folder, schema)
    for batch_index in feed.in_pieces(rows):
        job = job_class(spark, f"{tmp_path}/job", log)
        if batch_index == 0:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="planned failure"
            ):
                patch.setattr(log, "publish", fail_publish)
                job.drain(requests)
        if batch_index == 2:
            delete_last_commits(f"{job.folder}/checkpoints")
        job.drain(requests)
    return job, log


def test_requests_are_ingested_exactly_once_after_crash(
    spark, tmp_path, awkward_dir, monkeypatch
):
    rows = read_rows(awkward_dir, "single_requests")
    job, log = ingest_with_crash_and_replay(
        spark, tmp_path, monkeypatch, LiveIngest, rows, SINGLE_REQUEST_SCHEMA
    )
    assert_matches_sql(job.result(), live.LIVE_INGEST_SQL, awkward_dir)
    rejected = job.quarantine().select("request_id", "errors", "payload")
    assert_matches_sql(rejected, ingest_plans.REJECTED_EVENTS_SQL, awkward_dir)
    assert log.read().count() == len(
        run_sql(ingest_plans.INGEST_SINGLE_EVENTS_SQL, awkward_dir)[1]
    )


def test_envelopes_are_ingested_exactly_once_and_in_order_after_crash(
    spark, tmp_path, awkward_dir, monkeypatch
):
    rows = read_rows(awkward_dir, "bulk_requests")
    job, log = ingest_with_crash_and_replay(
        spark, tmp_path, monkeypatch, LiveBulkIngest, rows, BULK_REQUEST_SCHEMA
    )
    receipts = run_sql(ingest_plans.BULK_RECEIPTS_SQL, awkward_dir)[1]
    assert_rows_equal(
        job.result().select("envelope_id", "accepted"),
        [(envelope_id, accepted_count) for envelope_id, _, accepted_count in receipts],
    )
    rejected = [
        rows[envelope_id] for envelope_id, status, _ in receipts if status == "rejected"
    ]
    assert_rows_equal(job.quarantine().filter("errors != ''").drop("errors"), rejected)

    published = collect_rows(
        log.read()
        .orderBy("log_offset")
        .select(get_header("envelope_id"), get_header("position"))
    )
    for envelope_id, _, accepted_count in receipts:
        assert [
            int(position)
            for published_id, position in published
            if published_id == str(envelope_id)
        ] == list(range(accepted_count))


def test_live_session_table_rejects_already_loaded_table(spark, tmp_path):
    rows = [event(1, 0), event(1, 5)]
    warehouse = open_warehouse(spark, f"{tmp_path}/warehouse")
    write_lake(make_df(spark, rows), f"{tmp_path}/lake")
    load_sessions(make_df(spark, rows), warehouse)
    with pytest.raises(StreamingQueryException, match="Another job has loaded"):
        LiveSessionTable(spark, f"{tmp_path}/job", warehouse).drain(
            stream_lake(spark, f"{tmp_path}/lake")
        )
    assert_rows_equal(warehouse.read(), build_session_rows(rows))


def test_live_session_table_matches_full_rebuild_after_each_batch(spark, tmp_path):
    rows = make_edge_case_events()
    feed = FileStreamFeed(tmp_path / "lake", LAKE_EVENT_SCHEMA)
    for batch_index in feed.in_pieces(rows):
        job = LiveSessionTable(
            spark, f"{tmp_path}/job", open_warehouse(spark, f"{tmp_path}/warehouse")
        )
        if batch_index == 2:
            delete_last_commits(f"{job.folder}/checkpoints")
        landed_rows = rows[: (batch_index + 1) * -(-len(rows) // 3)]
        assert_rows_equal(
            job.drain(stream_lake(spark, feed.folder)), build_session_rows(landed_rows)
        )


def test_live_session_table_starts_on_empty_lake(spark, tmp_path):
    rows = [event(1, 0, client="a"), event(1, 5, CART)]
    lake = tmp_path / "lake"
    lake.mkdir()
    job = LiveSessionTable(
        spark, f"{tmp_path}/job", open_warehouse(spark, f"{tmp_path}/warehouse")
    )
    [query] = job.start(stream_lake(spark, str(lake)), every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_lake(make_df(spark, rows), str(lake), append=True)
        deadline = time.monotonic() + 120
        while (
            sum(progress.numInputRows for progress in query.recentProgress) < len(rows)
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.result(), build_session_rows(rows))


def test_deduplicated_log_can_be_landed(spark, tmp_path):
    feed = FileStreamFeed(tmp_path / "log")
    deduplicated_log = FolderLog(spark, f"{tmp_path}/kept")
    for _ in feed.in_pieces(make_edge_case_log(), 2):
        result = LiveDedupe(
            spark, f"{tmp_path}/job", forward_to=deduplicated_log
        ).drain(FolderLog(spark, feed.folder).stream())
    assert_rows_equal(
        deduplicated_log.read().select("key", "value"), result.select("key", "value")
    )
    landing.land_events(
        deduplicated_log.stream(), f"{tmp_path}/state", f"{tmp_path}/lake", drain=True
    )
    assert read_lake(spark, f"{tmp_path}/lake").count() == result.count() > 0
