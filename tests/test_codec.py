from footfall.jobs.ingest import replay_log
from footfall.operators.codec import decode_events, encode_events
from footfall.schemas import EVENT_SCHEMA, EVENT_FIELDS
from footfall.sources.dataset import table_path
from footfall.sources.event_log import FolderLog
from tests.compare import assert_rows_equal
from tests.samples import MAX_LONG, MIN_LONG, T0, at, make_df, write_tables

NULL_EVENT = (None,) * 5


def test_encode_decode_round_trip(spark):
    texts = [
        None,
        "",
        " padded ",
        'quote " and \\ slash',
        "line\nbreak\t\x00",
        "größe 検索 🛒",
        "x" * 6000,
        "null",
        "7",
    ]
    rows = [(MIN_LONG, MAX_LONG, text, -1, text) for text in texts] + [
        (3_000_000_000, None, None, None, None)
    ]
    assert_rows_equal(
        decode_events(encode_events(make_df(spark, rows, EVENT_SCHEMA))).select(
            *EVENT_FIELDS
        ),
        rows,
    )


def test_decode_handles_malformed_and_mistyped_values(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    # Synthetic payloads that are deliberately corrupted or have the wrong field types.
    mistyped = (
        b'{"user_id": "7", "item_id": 7.0, "timestamp": true, "event_type": "view"}'
    )
    non_string_fields = b'{"event_type": 7.0, "session_id": {"b":[true],"a":1}}'
    cases = {
        None: (*NULL_EVENT, True),
        b"": (*NULL_EVENT, True),
        b"null": (*NULL_EVENT, True),
        b'[{"user_id": 1}]': (*NULL_EVENT, True),
        b'{"user_id": 1, "item_id": 2, "event': (*NULL_EVENT, True),
        b'{"user_id": 1} tail': (*NULL_EVENT, True),
        b"{'user_id': 1}": (*NULL_EVENT, True),
        b'{"user_id": 1, "session_id": "\xff"}': (*NULL_EVENT, True),
        b"{}": (*NULL_EVENT, False),
        mistyped: (None, None, "view", None, None, False),
        b'{"user_id": 9223372036854775808, "item_id": [1], "timestamp": 5}': (
            None,
            None,
            None,
            5,
            None,
            False,
        ),
        b'{"user_id": {"item_id": 4}, "item_id": "", "timestamp": 1e3}': (
            *NULL_EVENT,
            False,
        ),
        b'{"user_id": {"a": 1, "a": 2}, "item_id": 3}': (
            None,
            3,
            None,
            None,
            None,
            False,
        ),
        b'{"User_Id": 1, "item_id": 2, "extra": {"user_id": 3}}': (
            None,
            2,
            None,
            None,
            None,
            False,
        ),
        non_string_fields: (None, None, "7.0", None, '{"b":[true],"a":1}', False),
        b'{"user_id": 1, "user_id": 2, "item_id": 3, "item_id": "x"}': (
            2,
            None,
            None,
            None,
            None,
            False,
        ),
    }
    decoded = decode_events(
        spark.createDataFrame([(value,) for value in cases], "value binary")
    )
    assert_rows_equal(decoded, [(value, *fields) for value, fields in cases.items()])


def test_replay_preserves_raw_bytes_of_malformed_records(spark, tmp_path):
    write_tables(
        tmp_path,
        topic_records=[
            (0, 4, at(T0), None, b"\x1f\x8b"),
            (0, 5, at(T0), b"1", b'{"user_id": 1}'),
        ],
    )
    replayed = replay_log(
        FolderLog(spark, table_path(tmp_path, "topic_records")), f"{tmp_path}/replay"
    )
    assert_rows_equal(
        replayed.select("log_offset", "user_id", "raw_value"),
        [(4, None, b"\x1f\x8b"), (5, 1, None)],
    )
