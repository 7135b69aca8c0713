"""Validation rules that a request must pass before its events are published.

An event is a JSON object with integer ``user_id`` and ``item_id``, an ``event_type`` exactly matching a known type,
and optionally an integer ``timestamp`` and a string ``session_id``. Integers must fit in 64 bits and may also be
written as ``7.0``, ``"7"`` or a boolean. Null means missing, other keys are ignored, and duplicate keys use the last
value.

All functions are stateless and shuffle-free, so they also work on streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    is_variant_null,
    lit,
    posexplode,
    size,
    struct,
    transform,
    unix_millis,
    when,
)

from footfall.functions.frames import evaluate_once
from footfall.functions.json_text import (
    coerce_to_long,
    spelling,
    with_json_object,
    written_string,
)
from footfall.operators.codec import event_to_json
from footfall.schemas import EVENT_FIELDS, EVENT_TYPES, INTEGER_FIELDS

MALFORMED = "malformed"

# JSON timestamp values that, like null, default to received_at.
BLANK_TIMESTAMPS = ("0", "0.0", "-0.0", "false", '""', "[]", "{}")

_RAW_EVENT_DDL = ", ".join(f"{name}: variant" for name in EVENT_FIELDS)


def _extract_field_strings(raw: Column) -> Column:
    """Extract each field of a parsed event as a string once, so the validation rules can reuse it."""
    field_strings = [
        (spelling if name in INTEGER_FIELDS else written_string)(raw[name]).alias(name)
        for name in EVENT_FIELDS
    ]
    has_session_id = raw["session_id"].isNotNull() & ~is_variant_null(raw["session_id"])
    return when(
        raw.isNotNull(), struct(*field_strings, has_session_id.alias("has_session_id"))
    )


def _cast_event_fields(fields: Column, allowed: Sequence[str]) -> Column:
    """Cast the five event fields, setting invalid values to null and defaulting a blank timestamp to ``received_at``."""
    is_blank_timestamp = fields["timestamp"].isNull() | fields["timestamp"].isin(
        *BLANK_TIMESTAMPS
    )
    timestamp = when(is_blank_timestamp, unix_millis("received_at")).otherwise(
        coerce_to_long(fields["timestamp"])
    )
    return struct(
        coerce_to_long(fields["user_id"]).alias("user_id"),
        coerce_to_long(fields["item_id"]).alias("item_id"),
        when(fields["event_type"].isin(*allowed), fields["event_type"]).alias(
            "event_type"
        ),
        timestamp.alias("timestamp"),
        fields["session_id"].alias("session_id"),
        is_blank_timestamp.alias("defaulted"),
        fields.isNotNull().alias("is_object"),
        fields["has_session_id"].alias("has_session_id"),
    )


def _field_errors(event: Column) -> Column:
    """Return the comma-separated names of a typed event's invalid fields, or an empty string if it is valid."""
    error_conditions = {name: event[name].isNull() for name in EVENT_FIELDS}
    error_conditions["session_id"] &= event["has_session_id"]
    invalid_fields = concat_ws(
        ",", *[when(is_invalid, name) for name, is_invalid in error_conditions.items()]
    )
    return when(event["is_object"], invalid_fields).otherwise(MALFORMED)


def validate_events(
    requests: DataFrame, allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Validate single-event requests with ``payload`` and ``received_at`` columns.

    Adds the five event fields, ``defaulted`` (the timestamp fell back to ``received_at``) and ``errors``: empty
    for a valid event, ``malformed`` for anything but a JSON object, and otherwise the invalid field names.
    """
    event = col("_event")
    return (
        with_json_object(requests, "_event", col("payload"), _RAW_EVENT_DDL)
        .withColumn("_event", evaluate_once(_extract_field_strings(event)))
        .withColumn("_event", evaluate_once(_cast_event_fields(event, allowed)))
        .select(
            *requests.columns,
            *[event[name].alias(name) for name in (*EVENT_FIELDS, "defaulted")],
            _field_errors(event).alias("errors"),
        )
    )


def validate_envelopes(
    envelopes: DataFrame, allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Validate bulk requests, whose ``payload`` is ``{"events": [...]}``. One invalid event fails the whole envelope.

    Adds ``events``, the typed array, and ``errors``: empty for a valid envelope, ``malformed`` if the payload does
    not contain a list of objects, and otherwise each invalid event as ``<position>:<fields>``, joined by semicolons.
    """
    typed_events = transform(
        transform("_body.events", _extract_field_strings),
        lambda fields: _cast_event_fields(fields, allowed),
    )
    event_errors = transform(
        transform("events", _field_errors),
        lambda errors, position: when(
            errors != "", concat(position.cast("string"), lit(":"), errors)
        ),
    )
    return (
        with_json_object(
            envelopes,
            "_body",
            col("payload"),
            f"events: array<struct<{_RAW_EVENT_DDL}>>",
        )
        .withColumn("events", evaluate_once(typed_events))
        .withColumn(
            "errors",
            evaluate_once(coalesce(array_join(event_errors, ";"), lit(MALFORMED))),
        )
        .drop("_body")
    )


def is_valid() -> Column:
    """Check whether a request or envelope passed validation."""
    return col("errors") == ""


def explode_envelopes(validated: DataFrame) -> DataFrame:
    """Explode valid envelopes into one row per event, in list order, with a 0-based ``position``."""
    return (
        validated.filter(is_valid())
        .select("envelope_id", posexplode("events").alias("position", "event"))
        .select("envelope_id", "position", *[f"event.{name}" for name in EVENT_FIELDS])
    )


def validation_status() -> Column:
    """Return the ``status`` of a validated request or envelope: ``ok`` or ``rejected``."""
    return when(is_valid(), "ok").otherwise("rejected").alias("status")


def build_request_receipts(validated: DataFrame) -> DataFrame:
    """Build a receipt for each validated request: its ``status`` and either the published ``event`` or ``errors``."""
    return validated.select(
        "request_id",
        validation_status(),
        when(is_valid(), event_to_json()).alias("event"),
        when(~is_valid(), col("errors")).alias("errors"),
    )


def build_envelope_receipts(validated: DataFrame) -> DataFrame:
    """Build a receipt for each validated envelope: its ``status`` and the number of events ``accepted``."""
    return validated.select(
        "envelope_id",
        validation_status(),
        when(is_valid(), size("events")).otherwise(0).alias("accepted"),
    )
