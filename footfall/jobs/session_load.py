"""Load, incrementally refresh, repair and validate the warehouse session table."""

import json
import logging
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    timestamp_micros,
    try_subtract,
    unix_micros,
)

from footfall.functions.clock import DAY_MS, TimeLike, to_epoch_ms
from footfall.functions.metrics import event_counts
from footfall.jobs import warehouse_reports
from footfall.operators import session_upkeep
from footfall.operators.session_reports import run_counts
from footfall.operators.sessions import (
    build_sessions,
    has_user_and_time,
    build_bucket_spans,
    to_warehouse_schema,
)
from footfall.schemas import SESSION_GAP_MS, Vocabulary
from footfall.sources.revisions import RevisionScope
from footfall.sources.storage import Staged, observe_metrics, materialize
from footfall.sources.tables import Sink, Table
from footfall.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


class LoadValidationError(RuntimeError):
    """Raised when the warehouse fails post-load validation."""


@dataclass(frozen=True)
class LoadReport:
    """Counts as of a load: all lake events, events ignored for a missing user or timestamp, and resulting sessions."""

    event_count: int
    ignored_count: int
    session_count: int


@dataclass(frozen=True)
class TableReport:
    """Session and event counts for the warehouse table."""

    table_rows: int
    table_events: int


@dataclass(frozen=True)
class Coverage:
    """Load state stored as a table's cursor. Covers all lake rows landed up to the high-water mark ``newest_us``."""

    newest_us: int
    rows: int
    ignored: int
    gap_ms: int
    vocabulary: str

    @classmethod
    def of(cls, table: Sink) -> "Coverage | None":
        """Return the table's coverage, or None if its last write did not record any."""
        cursor = table.cursor()
        return cls(**json.loads(cursor)) if cursor.startswith("{") else None

    def as_cursor(self) -> str:
        return json.dumps(asdict(self))

    def follows(self, gap_ms: int, vocabulary: Vocabulary) -> bool:
        """Return whether the table was built with this session gap and vocabulary."""
        return (self.gap_ms, self.vocabulary) == (gap_ms, str(vocabulary))

    def old_rows(self, lake: DataFrame) -> DataFrame:
        """Return rows up to the high-water mark, including rows with a null ``landed_at``, which predate the column."""
        landed_at = col("landed_at")
        return lake.filter(
            landed_at.isNull() | (landed_at <= timestamp_micros(lit(self.newest_us)))
        )

    def new_rows(self, lake: DataFrame) -> DataFrame:
        """Return rows that landed after the high-water mark. File statistics let the scan skip older data."""
        return lake.filter(col("landed_at") > timestamp_micros(lit(self.newest_us)))


def load_sessions(
    lake: DataFrame,
    warehouse: Table,
    quarantine: Table | None = None,
    append: bool = False,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
) -> LoadReport:
    """Sessionize the entire lake and load the result into the warehouse.

    The table is overwritten, so reruns and retries are idempotent, unless ``append`` is set. Rows missing a user or
    timestamp go to ``quarantine``, if given. Counts are collected during the writes.
    """
    if quarantine is None:
        metrics = _count_landed(lake)
    else:
        observed_df, observation = observe_metrics(lake, **_landing_metrics())
        quarantine.replace(observed_df.filter(~has_user_and_time()))
        metrics = observation.get

    sessions = build_sessions(lake, gap_ms, vocabulary=vocabulary)
    if append:
        written_count = warehouse.append(sessions)
    else:
        coverage = Coverage(**metrics, gap_ms=gap_ms, vocabulary=str(vocabulary))
        written_count = warehouse.replace(
            sessions, "" if coverage.newest_us is None else coverage.as_cursor()
        )
    report = LoadReport(metrics["rows"], metrics["ignored"], written_count)
    logger.info("%s", report)
    return report


def load_warehouse_layout(
    lake: DataFrame,
    warehouse: Table,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
) -> None:
    """Sessionize the lake and load the result using ``schemas.WAREHOUSE_SESSION_SCHEMA``."""
    warehouse.replace(
        to_warehouse_schema(build_sessions(lake, gap_ms, vocabulary=vocabulary))
    )


def validate_warehouse(sessions: Table | DataFrame, min_rows: int = 1) -> TableReport:
    """Count sessions and events, in the database if possible, and raise if there are fewer than ``min_rows`` rows."""
    count_fn = (
        run_counts if isinstance(sessions, DataFrame) else warehouse_reports.run_counts
    )
    event_count, row_count = count_fn(sessions).first()
    if row_count < min_rows:
        raise LoadValidationError(
            f"The warehouse's session table has {row_count} rows; expected {min_rows} or more"
        )
    report = TableReport(row_count, event_count)
    logger.info("%s", report)
    return report


def verify_load(sessions: Table | DataFrame, documents: DataFrame) -> DataFrame:
    """Return warehouse and index row counts. An empty warehouse raises immediately; an empty index reports 0."""
    counts = {
        "warehouse": lit(validate_warehouse(sessions).table_rows).cast("long"),
        "index": F.count("*"),
    }
    counts_df = documents.agg(
        *[count.alias(target) for target, count in counts.items()]
    )
    return counts_df.unpivot([], list(counts), "target", "row_count")


def run_hourly_load(
    lake: DataFrame,
    warehouse: Warehouse,
    quarantine: Table | None = None,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
    rebuild: bool = False,
) -> tuple[LoadReport, TableReport]:
    """Sync the session table with the lake, and raise if it ends up empty or its counts do not reconcile.

    The load is normally incremental. A full load runs the first time, on ``rebuild``, or when the session gap or
    vocabulary has changed.
    """
    coverage = None if rebuild else Coverage.of(warehouse)
    if coverage and coverage.follows(gap_ms, vocabulary):
        coverage, _ = _load_incremental(lake, warehouse, coverage, quarantine)
        table_report = validate_warehouse(warehouse)
        load_report = LoadReport(
            coverage.rows, coverage.ignored, table_report.table_rows
        )
    else:
        load_report = load_sessions(
            lake, warehouse, quarantine, gap_ms=gap_ms, vocabulary=vocabulary
        )
        table_report = validate_warehouse(warehouse)
    if table_report != TableReport(
        load_report.session_count, load_report.event_count - load_report.ignored_count
    ):
        raise LoadValidationError(
            f"The warehouse holds {table_report} after {load_report}"
        )
    return load_report, table_report


def merge_events_into_sessions(
    events: DataFrame,
    warehouse: Warehouse,
    cursor: str,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
) -> None:
    """Merge new events into their users' stored sessions, unless ``cursor`` has already been committed.

    Only sessions that end near or after a user's earliest new event are read and rewritten.
    """
    if warehouse.cursor() == cursor:
        return
    with Staged(build_bucket_spans(events, event_counts(vocabulary), gap_ms)) as spans:
        if spans.count:
            with RevisionScope(
                spans.rows, ["user_id"], try_subtract("session_start", lit(gap_ms))
            ) as scope:
                recent_df = warehouse.read_tails(scope)
                counts = warehouse.session_counts()
                warehouse.replace_tails(
                    scope,
                    session_upkeep.merge_new_spans(
                        recent_df, spans.rows, counts, gap_ms
                    ),
                    cursor,
                )


def refresh_sessions(
    lake: DataFrame,
    warehouse: Warehouse,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Incrementally update the table to match a full rebuild from the lake, and return the affected users.

    For previously loaded rows, only ``landed_at`` is read, to count them. If rows in that range were added (e.g. by a
    slow import) or deleted, their users' sessions are rebuilt. Falls back to a full load if the table has no high-water
    mark or was built with a different session gap or vocabulary.
    """
    coverage = Coverage.of(warehouse)
    if coverage is None or not coverage.follows(gap_ms, vocabulary):
        load_sessions(lake, warehouse, gap_ms=gap_ms, vocabulary=vocabulary)
        return _get_distinct_users(lake)
    return _load_incremental(lake, warehouse, coverage)[1]


def in_date_range(first_day: TimeLike, last_day: TimeLike) -> Column:
    """Return a predicate matching events within an inclusive range of UTC dates."""
    first_day_ms = to_epoch_ms(first_day)
    last_day_ms = to_epoch_ms(last_day)
    if last_day_ms < first_day_ms:
        raise ValueError(
            f"The range of days ends on {last_day}, before its start on {first_day}"
        )
    return (col("timestamp") >= first_day_ms) & (
        col("timestamp") < last_day_ms + DAY_MS
    )


def backfill_sessions(
    lake: DataFrame,
    warehouse: Warehouse,
    first_day: TimeLike,
    last_day: TimeLike,
    gap_ms: int = SESSION_GAP_MS,
    vocabulary: Vocabulary = Vocabulary(),
) -> DataFrame:
    """Rebuild the full session history of every user active in a date range, and return those users.

    If the table has a high-water mark, rows that landed after it are merged first, so that the next refresh neither
    misses nor double-counts them.
    """
    coverage = Coverage.of(warehouse)
    if coverage and not coverage.follows(gap_ms, vocabulary):
        raise ValueError(
            f"The table has an inactivity limit of {coverage.gap_ms} ms and the types {coverage.vocabulary}"
        )
    users = materialize(
        _get_distinct_users(lake.filter(in_date_range(first_day, last_day)))
    )
    if coverage:
        _merge_new_rows(lake, warehouse, coverage)
    _rebuild_user_sessions(
        lake, warehouse, users, gap_ms, vocabulary, warehouse.cursor()
    )
    return users


def repair_sessions(loaded_df: DataFrame, warehouse: Table, quarantine: Sink) -> None:
    """Quarantine rows missing a user or timestamp, then deduplicate the table, keeping each session's final version."""
    quarantine.append(session_upkeep.split_valid_sessions(loaded_df)[1])
    warehouse.replace(session_upkeep.deduplicate_sessions(loaded_df))


def _load_incremental(
    lake: DataFrame,
    warehouse: Warehouse,
    coverage: Coverage,
    quarantine: Table | None = None,
) -> tuple[Coverage, DataFrame]:
    """Reconcile changes to previously loaded rows, then merge new rows. Return the coverage and the affected users."""
    old_rows = coverage.old_rows(lake)
    changed_users = _get_distinct_users(coverage.new_rows(lake))
    if old_rows.count() != coverage.rows:
        metrics = _count_landed(old_rows)
        coverage = replace(coverage, rows=metrics["rows"], ignored=metrics["ignored"])
        if quarantine is not None:
            quarantine.replace(old_rows.filter(~has_user_and_time()))
        stale_users = materialize(
            session_upkeep.find_users_with_count_mismatch(old_rows, warehouse.read())
        )
        _rebuild_user_sessions(
            old_rows,
            warehouse,
            stale_users,
            coverage.gap_ms,
            Vocabulary.parse(coverage.vocabulary),
            coverage.as_cursor(),
        )
        changed_users = changed_users.union(stale_users).distinct()
    return _merge_new_rows(lake, warehouse, coverage, quarantine), changed_users


def _rebuild_user_sessions(
    lake: DataFrame,
    warehouse: Warehouse,
    users: DataFrame,
    gap_ms: int,
    vocabulary: Vocabulary,
    cursor: str,
) -> None:
    with RevisionScope(users, ["user_id"]) as scope:
        warehouse.replace_tails(
            scope,
            session_upkeep.rebuild_user_sessions(lake, users, gap_ms, vocabulary),
            cursor,
        )
        logger.info("Rebuilt the sessions of %d users", scope.count)


def _merge_new_rows(
    lake: DataFrame,
    warehouse: Warehouse,
    coverage: Coverage,
    quarantine: Sink | None = None,
) -> Coverage:
    """Merge rows that landed after the high-water mark into the table, and return the updated coverage."""
    new_rows = coverage.new_rows(lake)
    metrics = _count_landed(new_rows)
    if not metrics["rows"]:
        return coverage
    row_count = coverage.rows + metrics["rows"]
    ignored_count = coverage.ignored + metrics["ignored"]
    new_coverage = replace(
        coverage, newest_us=metrics["newest_us"], rows=row_count, ignored=ignored_count
    )
    if quarantine is not None:
        # The quarantine is ahead of the warehouse if a previous run failed between the two writes.
        unprocessed_rows = (Coverage.of(quarantine) or coverage).new_rows(lake)
        quarantine.append(
            unprocessed_rows.filter(~has_user_and_time()), new_coverage.as_cursor()
        )
    merge_events_into_sessions(
        new_rows,
        warehouse,
        new_coverage.as_cursor(),
        coverage.gap_ms,
        Vocabulary.parse(coverage.vocabulary),
    )
    logger.info("Merged %d newly landed events", metrics["rows"])
    return new_coverage


def _landing_metrics() -> dict[str, Column]:
    return {
        "ignored": count_if(~has_user_and_time()),
        "newest_us": F.max(unix_micros("landed_at")),
    }


def _count_landed(rows: DataFrame) -> dict[str, int | None]:
    metrics = [metric.alias(name) for name, metric in _landing_metrics().items()]
    return rows.agg(F.count("*").alias("rows"), *metrics).first().asDict()


def _get_distinct_users(events: DataFrame) -> DataFrame:
    return events.filter(has_user_and_time()).select("user_id").distinct()
