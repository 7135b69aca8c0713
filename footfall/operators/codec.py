"""Serialize events to log records and deserialize them. Both directions support batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    struct,
    to_json,
    try_validate_utf8,
)

from footfall.functions.json_text import with_json_object, variant_to_strict_long
from footfall.schemas import EVENT_FIELDS, INTEGER_FIELDS


def encode_events(events: DataFrame, headers: Sequence[str] = ()) -> DataFrame:
    """Encode each event as a record, keyed by user so that a user's events stay in one log partition.

    The value is UTF-8 JSON with all five fields, including nulls. The columns named in ``headers`` are written as
    record headers, for example to trace a record back to its request.
    """
    value = event_to_json().cast("binary").alias("value")
    return events.select(
        _encode_utf8("user_id").alias("key"),
        value,
        to_record_headers(headers).alias("headers"),
    )


def to_record_headers(columns: Sequence[str]) -> Column:
    """Encode the given columns as log record headers."""
    headers = [struct(lit(name), _encode_utf8(name)) for name in columns]
    return array(*headers).cast("array<struct<key: string, value: binary>>")


def _encode_utf8(column: str) -> Column:
    return col(column).cast("string").cast("binary")


def event_to_json() -> Column:
    """Serialize the five event fields to a JSON object string, including nulls."""
    return to_json(struct(*EVENT_FIELDS), {"ignoreNullFields": "false"})


def get_header(name: str) -> Column:
    """Return the named record header as a string, or null if it is missing."""
    position = array_position("headers.key", name).cast("int")
    return get("headers.value", position - 1).cast("string")


def decode_events(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add the ``fields`` parsed from each record's ``value`` and a ``corrupt`` flag. No record is dropped or validated.

    A value that is not a single UTF-8 JSON object is flagged as corrupt and yields null fields. IDs and timestamps not
    written as 64-bit integers become null. A non-string event type or session ID is returned as its JSON text.
    """
    schema_ddl = ", ".join(
        f"{name}: {'variant' if name in INTEGER_FIELDS else 'string'}"
        for name in fields
    )
    event = col("_event")
    values = {
        name: (
            variant_to_strict_long(event[name])
            if name in INTEGER_FIELDS
            else event[name]
        )
        for name in fields
    }
    return (
        with_json_object(
            records,
            "_event",
            try_validate_utf8(col("value").cast("string")),
            schema_ddl,
        )
        .withColumns({**values, "corrupt": event.isNull()})
        .drop("_event")
    )
