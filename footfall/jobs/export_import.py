"""Import CSV exports and merge their historical events into the lake."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, when

from footfall.functions.clock import HOUR_MS, floor_div
from footfall.operators.exports import (
    EXPORT_FIELDS,
    parse_export_events,
    locate_columns,
)
from footfall.operators.skew import count_duplicates, skew_join, restore_duplicates
from footfall.schemas import TEXT, build_schema
from footfall.sources.files import read_parquet
from footfall.sources.lake import to_lake_schema, read_lake, write_lake
from footfall.sources.storage import Staged, observe_metrics, hadoop_uri, materialize
from footfall.sources.tables import Sink

logger = logging.getLogger(__name__)

REJECTED_EXPORT_SCHEMA = build_schema(file_id=TEXT, missing=TEXT)


def import_exports(
    headers: DataFrame, lines: DataFrame, path: str, quarantine: Sink
) -> DataFrame:
    """Parse events from CSV exports, write them to a new Parquet folder and return them.

    Files missing a required column are skipped and recorded in ``quarantine``.
    """
    # Materializing the headers shows Spark how small they are, so it broadcasts them instead of shuffling the lines.
    has_missing_columns = col("missing") != ""
    columns = Staged(locate_columns(headers), lacking=count_if(has_missing_columns))
    if columns.measures["lacking"]:
        quarantine.append(
            columns.rows.filter(has_missing_columns).select(
                col("file_id").cast("string"), "missing"
            )
        )
        logger.warning(
            "%d export files lack a needed column and were passed over",
            columns.measures["lacking"],
        )

    events, observation = observe_metrics(parse_export_events(lines, columns.rows))
    events.write.parquet(hadoop_uri(path))
    logger.info("Loaded %d events from the exports", observation.get["rows"])
    return read_parquet(lines.sparkSession, path, events.schema)


def merge_into_lake(
    exported: DataFrame, lake_path: str, target_path: str | None = None
) -> DataFrame:
    """Insert exported events that are missing from the lake, in place or into a copy at ``target_path``.

    Events are matched on user, item, type and timestamp with null-safe equality, so the merge is idempotent. Returns
    row counts per event type: before the merge, inserted, skipped and after the merge.
    """
    spark = exported.sparkSession
    lake = read_lake(spark, lake_path)

    # Exports overlap the lake for only a few hours, so filter the lake to those hours before the shuffle.
    hour = floor_div("timestamp", HOUR_MS).alias("hour")
    export_hours = materialize(exported.select(hour).distinct())
    overlapping = skew_join(
        lake.select(*EXPORT_FIELDS, hour).distinct(),
        export_hours,
        ["hour"],
        "left_semi",
    )
    existing = overlapping.select(*EXPORT_FIELDS, lit("skipped").alias("tally"))
    joined = materialize(
        skew_join(count_duplicates(exported), existing, EXPORT_FIELDS, "left").fillna(
            "inserted", ["tally"]
        )
    )

    # Materialize now, or Spark would treat the pre-write and post-write scans of the same path as one scan.
    before = materialize(_count_rows_by_partition(lake, "rows_before"))
    missing = restore_duplicates(joined.filter(col("tally") == "inserted"))
    new_events = to_lake_schema(
        missing.withColumn("session_id", lit(None).cast("string"))
    )
    if target_path is None:
        write_lake(new_events, lake_path, append=True)
    else:
        write_lake(lake.unionByName(new_events), target_path)
    after = _count_rows_by_partition(
        read_lake(spark, target_path or lake_path), "rows_after"
    )

    totals = [
        F.sum(when(col("tally") == metric, col("copies")).otherwise(0)).alias(metric)
        for metric in ("rows_before", "inserted", "skipped", "rows_after")
    ]
    return (
        before.unionByName(joined.select(*before.columns))
        .unionByName(after)
        .groupBy("event_type")
        .agg(*totals)
    )


def _count_rows_by_partition(lake: DataFrame, metric: str) -> DataFrame:
    """Count a lake's rows per partition as ``copies``, labeled with ``metric`` in the ``tally`` column."""
    event_type = nullif("event_type", lit("")).alias("event_type")
    return count_duplicates(lake.select(event_type)).withColumn("tally", lit(metric))
