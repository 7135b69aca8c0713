"""Test request validation against Python's JSON parser. All payloads, including malformed ones, are synthetic."""

import json

from footfall.jobs import ingest
from footfall.operators import validation
from footfall.operators.codec import get_header
from footfall.schemas import BULK_REQUEST_SCHEMA, EVENT_FIELDS, SINGLE_REQUEST_SCHEMA
from footfall.sources.event_log import FolderLog
from footfall.sources.tables import FolderTable
from tests.brute_force import validate_event, parse_object
from tests.compare import assert_rows_equal, collect_rows
from tests.samples import T0, at, event_json, make_df

VALID_PAYLOAD = event_json()

JSON_VALUES = """
    null true false 0 -0 0.0 -0.0 0e0 7 -5 7.0 7.000 7.5 1e3 1.5e1 1.55e1 1e30 3000000000
    9007199254740993.5 7.0000000000000000001
    9223372036854775807 9223372036854775808 -9223372036854775808 -9223372036854775809 9223372036854775807.0
    "" "0" "7" "-7" "007" "+7" "7.0" "7\\n" "\\u0037" "true" "null" "abc" "9223372036854775808" "٧"
    "view" "VIEW" "vie\\u0077" "page_view" "transaction" "\\"view\\"" [] [7] {} {"a":1} {"a":1,"a":2}
""".split()

EDGE_CASE_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "{}",
    f"[{VALID_PAYLOAD}]",
    f" \n{VALID_PAYLOAD}\t",
    f"{VALID_PAYLOAD} junk",
    f"{VALID_PAYLOAD}{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
    f"{VALID_PAYLOAD}]}}",
    f'{VALID_PAYLOAD}],"parts":[{{}},{VALID_PAYLOAD}',
    VALID_PAYLOAD.replace('"', "'"),
    VALID_PAYLOAD.replace("user_id", "User_Id"),
    VALID_PAYLOAD.replace("null", "NaN"),
    VALID_PAYLOAD.replace("}", ",}"),
    VALID_PAYLOAD.replace(
        "}", ', "extra": {"a": 1, "a": [2]}, "_seal": 1, "failure": "x"}'
    ),
    VALID_PAYLOAD.replace("}", ', "user_id": "abc", "user_id": 3}'),
    VALID_PAYLOAD.replace("}", ', "note": "tab\there"}'),
    VALID_PAYLOAD.replace(": 10", ": 010"),
    *[VALID_PAYLOAD[:length] for length in range(1, len(VALID_PAYLOAD), 7)],
]

# Add duplicate-key cases: each field appears first with a valid value, then again with each test value.
PAYLOADS = EDGE_CASE_PAYLOADS + [
    VALID_PAYLOAD.replace("}", f', "{name}": {value}}}')
    for name in EVENT_FIELDS
    for value in JSON_VALUES
]


def make_requests_df(spark, payloads, schema=SINGLE_REQUEST_SCHEMA):
    return make_df(
        spark,
        [
            (request_id, at(T0 + 1, 999), payload)
            for request_id, payload in enumerate(payloads)
        ],
        schema,
    )


def test_single_request_validation_matches_reference(spark, configure):
    configure({"spark.sql.variant.allowDuplicateKeys": "false"})
    for row in validation.validate_events(make_requests_df(spark, PAYLOADS)).collect():
        errors, fields = validate_event(parse_object(row.payload), T0 + 1)
        assert row.errors == errors, row.payload
        assert (
            errors or tuple(row[name] for name in EVENT_FIELDS) == fields
        ), row.payload


def test_envelopes_are_accepted_or_rejected_atomically(spark):
    payloads = [f'{{"events": [{VALID_PAYLOAD}, {body}]}}' for body in PAYLOADS]
    payloads += [
        f'{{"events": {value}}}'
        for value in [*JSON_VALUES, VALID_PAYLOAD, json.dumps(f"[{VALID_PAYLOAD}]")]
    ]
    payloads += [
        None,
        f"[{VALID_PAYLOAD}]",
        f'{{"Events": [{VALID_PAYLOAD}]}}',
        f'{{"events": [], "events": [{VALID_PAYLOAD}], "more": 1}}',
    ]
    validated = validation.validate_envelopes(
        make_requests_df(spark, payloads, BULK_REQUEST_SCHEMA)
    )

    expected_receipts, expected_events = [], []
    for envelope_id, payload in enumerate(payloads):
        raw_events = (parse_object(payload) or {}).get("events")
        results = (
            [validate_event(body, T0 + 1) for body in raw_events]
            if isinstance(raw_events, list)
            else [("malformed", None)]
        )
        is_valid = not any(errors for errors, _ in results)
        expected_receipts.append(
            (envelope_id, "ok", len(results))
            if is_valid
            else (envelope_id, "rejected", 0)
        )
        expected_events += [
            (envelope_id, position, *fields)
            for position, (_, fields) in enumerate(results)
            if is_valid
        ]
    assert_rows_equal(validation.build_envelope_receipts(validated), expected_receipts)
    assert_rows_equal(validation.explode_envelopes(validated), expected_events)


def test_allowed_event_types_are_configurable(spark):
    validated = validation.validate_events(
        make_requests_df(spark, [event_json(kind="page_view"), VALID_PAYLOAD]),
        allowed=["page_view"],
    )
    assert_rows_equal(
        validated.select("request_id", "errors"), [(0, ""), (1, "event_type")]
    )


def test_payloads_are_parsed_once(spark, tmp_path):
    make_requests_df(spark, [VALID_PAYLOAD]).write.parquet(f"{tmp_path}/requests")
    accepted = validation.validate_events(
        spark.read.parquet(f"{tmp_path}/requests")
    ).filter(validation.is_valid())
    assert (
        accepted._jdf.queryExecution().optimizedPlan().toString().count("from_json")
        == 1
    )


def test_every_request_is_published_or_quarantined(spark, tmp_path):
    log = FolderLog(spark, f"{tmp_path}/log")
    quarantine = FolderTable(spark, f"{tmp_path}/bad", ingest.REJECTED_REQUEST_SCHEMA)
    payloads = ['{"user_id": "7", "item_id": 1, "event_type": "view"}', "{}", None]
    assert ingest.ingest_requests(
        make_requests_df(spark, payloads), log, quarantine
    ) == ingest.IngestReport(3, 2, 1)

    [(key, value)] = collect_rows(log.read().select("key", "value"))
    assert key == b"7"
    assert json.loads(value) == dict(
        user_id=7, item_id=1, event_type="view", timestamp=T0 + 1, session_id=None
    )
    rejected = quarantine.read().select("request_id", "payload", "errors")
    assert_rows_equal(
        rejected, [(1, "{}", "user_id,item_id,event_type"), (2, None, "malformed")]
    )


def test_envelope_events_are_published_in_list_order(spark, tmp_path):
    log = FolderLog(spark, f"{tmp_path}/log")
    quarantine = FolderTable(spark, f"{tmp_path}/bad", ingest.REJECTED_ENVELOPE_SCHEMA)
    descending_events = ", ".join(event_json(time_ms=T0 - step) for step in range(40))
    payloads = [
        f'{{"events": [{descending_events}]}}',
        f'{{"events": [{VALID_PAYLOAD}, {event_json(None, kind="VIEW")}, null]}}',
    ]
    report = ingest.ingest_envelopes(
        make_requests_df(spark, payloads, BULK_REQUEST_SCHEMA), log, quarantine
    )
    assert report == ingest.IngestReport(2, 1, 40)

    published = (
        log.read()
        .orderBy("log_offset")
        .select("partition_id", get_header("position"))
        .collect()
    )
    assert [int(position) for _, position in published] == list(range(40))
    assert len({partition for partition, _ in published}) == 1
    assert_rows_equal(
        quarantine.read().select("envelope_id", "errors"),
        [(1, "1:user_id,event_type;2:malformed")],
    )
