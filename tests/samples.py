"""Builders for small test tables. All IDs, payloads and corrupted text here are synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from footfall.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    WEEK_MS,
    to_epoch_ms,
    to_utc,
)
from footfall.schemas import (
    CART,
    EVENT_FIELDS,
    LAKE_EVENT_SCHEMA,
    PURCHASE,
    SESSION_GAP_MS,
    VIEW,
)
from footfall.sources.dataset import TABLE_SCHEMAS, table_path

T0 = to_epoch_ms("2026-06-01")
MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1


def at(time_ms: int, micros: int = 0) -> datetime:
    return to_utc("1970-01-01") + timedelta(milliseconds=time_ms, microseconds=micros)


def event(user, time_ms, kind=VIEW, item=1, client=None, landed_ms=T0):
    """Build a row for the lake events table."""
    return user, item, kind, time_ms, client, at(landed_ms)


def event_json(user=1, time_ms=T0, kind=VIEW, item=10, client=None) -> str:
    return json.dumps(dict(zip(EVENT_FIELDS, (user, item, kind, time_ms, client))))


def arrow_table(rows, schema) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(spark, rows, schema=LAKE_EVENT_SCHEMA):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def write_tables(data_dir, **tables) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def read_rows(data_dir, table):
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table)).to_pylist()
    ]


def make_edge_case_events(seed=1):
    """Generate events with ties, boundary values, duplicates, nulls, timestamps near the epoch and one skewed user."""
    rng = random.Random(seed)
    thresholds = [
        MINUTE_MS,
        5 * MINUTE_MS,
        15 * MINUTE_MS,
        SESSION_GAP_MS,
        HOUR_MS,
        DAY_MS,
    ]
    gaps_ms = (
        [0, 0, 0, 1, 999, 2000, 20_000] * 4
        + [threshold + delta for threshold in thresholds for delta in (-1, 0, 1)]
        + [WEEK_MS]
    )
    event_types = (
        [VIEW] * 6
        + [CART] * 4
        + [PURCHASE] * 3
        + [None, "", "VIEW", " view", "promo/click", "añadir", "05"]
    )
    items = [None, -3, 0, 1, 2, 3, 9, 10, 2**31, MAX_LONG]
    rows = []
    for user in [None, -5, 0, 2**31, MIN_LONG, MAX_LONG, *range(1, 25)]:
        time_ms = rng.choice(
            [-2 * DAY_MS, T0 - 3 * WEEK_MS, T0 - WEEK_MS, T0 - DAY_MS, T0, 10**16]
        )
        clients = [
            None,
            "",
            "undefined",
            f"{user}",
            f"{user} ",
            f'ü"{user}\\',
            f"device-{rng.randrange(25)}",
        ]
        for _ in range(600 if user == 7 else rng.randint(1, 80)):
            time_ms += rng.choice(gaps_ms[:28] if user == 7 else gaps_ms)
            event_time_ms = None if rng.random() < 0.03 else time_ms
            landed_at = at(
                T0 + rng.randint(5, 13) * DAY_MS, rng.choice([0, 0, 1, 3_600_000_001])
            )
            row = (
                user,
                rng.choice(items),
                rng.choice(event_types),
                event_time_ms,
                rng.choice(clients),
                landed_at,
            )
            rows += [row] * rng.choice([1] * 12 + [2, 3])
    rows += [(None, None, None, None, None, at(T0))] * 3
    rng.shuffle(rows)
    return rows


def make_edge_case_log(seed=2):
    """Generate log records in send order, with offset gaps, retries, malformed values and boundary timestamps."""
    rng = random.Random(seed)
    limit_ms = 10 * MINUTE_MS
    boundary_delays = [limit_ms, -limit_ms, limit_ms + 1, -limit_ms - 1]
    # Synthetic values, deliberately malformed for the tests.
    malformed = [
        None,
        b"",
        b"\xff\xfe",
        b"[1]",
        b"null",
        b'{"user_id": 3, "item',
        b'{"user_id": "7", "event_type": 5}',
    ]
    sent_ms = to_epoch_ms("2026-06-17 12:00")
    offsets = {0: 8185, 1: -3, 2: 2**40}
    rows = []
    value = b""
    for _ in range(500):
        sent_ms += rng.choice(
            [
                0,
                0,
                1,
                1000,
                MINUTE_MS,
                MINUTE_MS,
                5 * MINUTE_MS,
                limit_ms,
                limit_ms + 1,
                SESSION_GAP_MS,
            ]
        )
        if rng.random() < 0.75:
            delay = rng.choice(
                [0] * 9 + [*boundary_delays, 3 * DAY_MS, sent_ms + 5, -(10**16), None]
            )
            user = rng.choice([None, 1, 1, 1, 2, 2**33])
            event_type = rng.choice([VIEW, VIEW, CART, PURCHASE, "", None])
            time_ms = None if delay is None else sent_ms - delay
            item = rng.choice(
                [None, 1, 1, 1, 2, *range(3, 9)]
                if event_type == VIEW
                else [None, 1, 1, 1, 2]
            )
            value = (
                rng.choice(malformed)
                if rng.random() < 0.06
                else event_json(user, time_ms, event_type, item).encode()
            )
        partition = rng.randrange(3)
        offsets[partition] += rng.choice([1] * 12 + [2, 50_000])
        key = rng.choice([b"1", b"1", b"1", b"1", b"", None])
        rows.append(
            (
                partition,
                offsets[partition],
                at(sent_ms, rng.choice([0, 0, 0, 1, 999])),
                key,
                value,
            )
        )
    return rows


def make_edge_case_sessions(seed=3):
    """Generate warehouse sessions with duplicates, nested and overlapping intervals, and null users or timestamps."""
    rng = random.Random(seed)
    rows = []
    for _ in range(200):
        start_ms = to_epoch_ms("2026-04-06") + rng.choice(
            [-1, 0, 1000, HOUR_MS, 2 * HOUR_MS, WEEK_MS - 1, WEEK_MS]
        )
        duration_ms = rng.choice(
            [0, 59_999, 60_000, 300_000, SESSION_GAP_MS, 3 * HOUR_MS]
        )
        times = (
            (None, None, None)
            if rng.random() < 0.1
            else (start_ms, start_ms + duration_ms, duration_ms / 1000)
        )
        counts = [rng.randrange(3) for _ in range(4)]
        row = (
            rng.choice([None, *range(14)]),
            "1_1",
            *times[:2],
            *counts,
            times[2],
            rng.choice([0.0, 0.8, 0.81, 9.0]),
        )
        rows += [row] * rng.randint(1, 2)
    return rows


def make_edge_case_tables():
    """Return edge-case rows for every table, keyed by table name."""
    lake_events = make_edge_case_events()
    valid_json = event_json()
    # Synthetic requests and export lines, deliberately malformed for the tests.
    payloads = [
        valid_json,
        valid_json,
        event_json("-7", 0),
        event_json(True, "0", CART, 7.0, "é"),
        event_json(7.5, "soon", "VIEW"),
    ]
    payloads += [
        event_json(client=5),
        event_json(2**63),
        "{}",
        None,
        "",
        "[]",
        valid_json[:-5],
    ]
    alias_payloads = [
        event_json(kind=kind)
        for kind in ("page_view", "add_to_cart", "purchase", "Purchase")
    ]
    payloads += [*alias_payloads, event_json(None, kind="purchase")]
    batches = [
        [],
        payloads[:4],
        payloads[:5],
        [valid_json, "null"],
        [valid_json, "7"],
        [valid_json, *alias_payloads[:3]],
        alias_payloads,
    ]
    envelopes = [f'{{"events": [{", ".join(events)}]}}' for events in batches] + [
        None,
        "{}",
        f'{{"events": {valid_json}}}',
    ]
    dirty_lines = [
        '5,1,VIEW,+2,"a,""b"""',
        "",
        "x,1.0,addtocart",
        "5,1, view,2",
        "5,1,view,2",
    ]
    files = [
        ["Timestamp,VisitorId,Event,ItemId,Note", *dirty_lines],
        [
            '"item_id","itemid",event_type,USER_ID,timestamp',
            f'"1",2,"Transaction",{2**63},-4,surplus',
            ",,view,,",
        ],
        ["timestamp,visitorid,event", "5,1,view"],
        [
            "user_id,item_id,event,timestamp",
            *[",".join(str(cell) for cell in row[:4]) for row in lake_events[:60]],
        ],
    ]
    recent = [row for row in lake_events if row[-1] > at(T0 + WEEK_MS)]
    return {
        "single_requests": [
            (n, at(T0 + n * 20_000, 999), payload) for n, payload in enumerate(payloads)
        ],
        "bulk_requests": [
            (n, at(T0 + n, 999), payload) for n, payload in enumerate(envelopes)
        ],
        "export_lines": [
            (file, n, line)
            for file, lines in enumerate(files)
            for n, line in enumerate(lines)
        ],
        "topic_records": make_edge_case_log(),
        "lake_events": lake_events,
        "index_documents": [
            (str(n), *row[:5])
            for n, row in enumerate(recent[40:] + recent[-30:] + lake_events[:30])
        ],
        "loaded_sessions": make_edge_case_sessions(),
    }
