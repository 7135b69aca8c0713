"""Parse raw CSV exports, each with its own header, into events."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    concat_ws,
    count,
    count_if,
    get,
    lower,
    struct,
    transform,
    when,
)

from footfall.functions.csv_text import parse_strict_long, split_fields, unquote
from footfall.functions.frames import evaluate_once
from footfall.operators.skew import skew_join
from footfall.schemas import EVENT_TYPES

# Accepted lowercase header aliases for each event field.
EXPORT_HEADERS = {
    "user_id": ("visitorid", "user_id"),
    "item_id": ("itemid", "item_id"),
    "event_type": ("event", "event_type"),
    "timestamp": ("timestamp",),
}
EXPORT_FIELDS = tuple(EXPORT_HEADERS)


def split_headers(export_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered lines into header and data rows, returned as ``(headers, lines)``."""
    is_header = col("line_no") == 0
    return export_lines.filter(is_header), export_lines.filter(~is_header)


def locate_columns(
    headers: DataFrame, header_aliases: Mapping[str, Sequence[str]] = EXPORT_HEADERS
) -> DataFrame:
    """Return each file's zero-based field ``positions`` and its ``missing`` fields.

    Header matching is case-insensitive. If several columns match, the leftmost is used.
    """

    def find_first_position(aliases: Sequence[str]) -> Column:
        return array_min(
            transform(
                "titles", lambda name, position: when(name.isin(*aliases), position)
            )
        )

    column_names = transform(
        split_fields(col("line")), lambda field: lower(unquote(field))
    )
    positions = struct(
        *[
            find_first_position(header_aliases[field]).alias(field)
            for field in EXPORT_FIELDS
        ]
    )
    missing = concat_ws(
        ",", *[when(col("positions")[field].isNull(), field) for field in EXPORT_FIELDS]
    )
    return (
        headers.select("file_id", evaluate_once(column_names).alias("titles"))
        .select("file_id", positions.alias("positions"))
        .withColumn("missing", missing)
    )


def normalize_lines(lines: DataFrame, column_positions: DataFrame) -> DataFrame:
    """Parse each line into ``file_id`` and the four event fields, skipping files with missing columns.

    Missing or non-integer IDs and timestamps become null. Other columns are dropped.
    """
    valid_files = column_positions.filter(col("missing") == "").select(
        "file_id", "positions"
    )
    raw_events = (
        skew_join(lines.select("file_id", "line"), valid_files, ["file_id"])
        .select(
            "file_id",
            "positions",
            evaluate_once(split_fields(col("line"))).alias("fields"),
        )
        .select(
            "file_id",
            *[
                unquote(get("fields", col("positions")[name])).alias(name)
                for name in EXPORT_FIELDS
            ]
        )
    )
    return raw_events.withColumns(
        {
            name: parse_strict_long(col(name))
            for name in EXPORT_FIELDS
            if name != "event_type"
        }
    )


def filter_known_types(
    events: DataFrame, allowed: Sequence[str] = EVENT_TYPES
) -> DataFrame:
    """Lowercase ``event_type`` and keep the allowed types. This also drops blank lines and repeated header rows."""
    return events.withColumn("event_type", lower("event_type")).filter(
        col("event_type").isin(*allowed)
    )


def parse_export_events(lines: DataFrame, column_positions: DataFrame) -> DataFrame:
    """Parse CSV export lines into events using the output of :func:`locate_columns`. Duplicates are kept."""
    return filter_known_types(normalize_lines(lines, column_positions)).select(
        *EXPORT_FIELDS
    )


def summarize_exports(lines: DataFrame, column_positions: DataFrame) -> DataFrame:
    """Summarize each file with a header: missing fields, lines, events, and events with a null ID or timestamp."""
    is_incomplete = (
        col("user_id").isNull() | col("item_id").isNull() | col("timestamp").isNull()
    )
    event_counts = (
        filter_known_types(normalize_lines(lines, column_positions))
        .groupBy("file_id")
        .agg(
            count("*").alias("events"),
            count_if(is_incomplete).alias("incomplete_events"),
        )
    )
    return (
        column_positions.select("file_id", "missing")
        .join(
            lines.groupBy("file_id").agg(count("*").alias("lines")), "file_id", "left"
        )
        .join(event_counts, "file_id", "left")
        .fillna(0, ["lines", "events", "incomplete_events"])
    )
