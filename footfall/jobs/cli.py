"""Command-line interface: ``python -m footfall JOB KEY=VALUE ...``.

Exit codes for schedulers: 0 for success, 1 for a failed job and 2 for invalid settings.
"""

import inspect
import logging
import os
import sys
import textwrap
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.clock import SECOND_MS, to_epoch_ms
from footfall.jobs import (
    compaction,
    export_import,
    index_restore,
    ingest,
    session_load,
    vocabulary,
    warehouse_reports,
)
from footfall.jobs.settings import Settings, SettingsError
from footfall.operators import panels, session_reports
from footfall.operators.event_types import with_canonical_event_types
from footfall.plans.catalog import QUERIES, get_date_parameters
from footfall.session import build_session
from footfall.sources.event_log import EventLog, open_log
from footfall.sources.files import read_export_files, read_parquet, stream_parquet
from footfall.sources.lake import read_lake, stream_lake
from footfall.sources.search_index import SearchIndex, open_index
from footfall.sources.storage import hadoop_uri
from footfall.sources.tables import FolderTable, TimePartitioning
from footfall.sources.warehouse import DEFAULT_TABLE, Warehouse, open_warehouse
from footfall.streaming import landing
from footfall.streaming import panels as live_panels
from footfall.streaming.carts import LiveCartOutcomes
from footfall.streaming.ingest import LiveBulkIngest, LiveIngest
from footfall.streaming.live import LiveJob
from footfall.streaming.runtime import DRAIN, supervise_queries
from footfall.streaming.sessions import LiveDedupe, LiveSessions, LiveSessionTable
from footfall.streaming.timeliness import LateEventMonitor

logger = logging.getLogger(__name__)

STREAMING_JOBS = {
    "event-types": live_panels.EventTypesPanel,
    "events-over-time": live_panels.TrafficPanel,
    "unique-users": live_panels.UniqueUsersPanel,
    "top-items": live_panels.TopItemsPanel,
    "trending-items": live_panels.TrendingItemsPanel,
    "sessions": LiveSessions,
    "dedupe": LiveDedupe,
    "late-events": LateEventMonitor,
    "cart-outcomes": LiveCartOutcomes,
}
PANELS = {
    "event-types": panels.event_type_breakdown,
    "events-over-time": panels.events_over_time,
    "unique-users": panels.unique_users,
    "top-items": panels.top_items,
}


class JobContext:
    """Holds a job's Spark session and settings, and opens its configured sources and sinks."""

    def __init__(self, spark: SparkSession, settings: Settings):
        self.spark = spark
        self.settings = settings

    def log(self, key: str = "EVENT_LOG") -> EventLog:
        return open_log(
            self.spark, self.settings[key], self.settings.options("EVENT_LOG_OPTIONS")
        )

    def records(self) -> DataFrame:
        return self.log().stream(self.settings.get("START"))

    def lake(self) -> DataFrame:
        """Read the lake's events. ``LAKE`` may list several paths, such as compacted history and the landing folder."""
        return reduce(
            DataFrame.unionByName,
            [read_lake(self.spark, path) for path in self.settings["LAKE"].split(",")],
        )

    def index(self, key: str = "SEARCH_INDEX") -> SearchIndex:
        return open_index(
            self.spark,
            self.settings[key],
            self.settings.options("SEARCH_INDEX_OPTIONS"),
        )

    def quarantine(self, schema: StructType) -> FolderTable:
        return FolderTable(
            self.spark,
            self.settings["QUARANTINE"],
            schema,
            TimePartitioning("received_at"),
        )

    def warehouse(self, schema: StructType = schemas.SESSION_SCHEMA) -> Warehouse:
        table = self.settings.get("WAREHOUSE_TABLE", DEFAULT_TABLE)
        options = self.settings.options("WAREHOUSE_OPTIONS")
        return open_warehouse(
            self.spark, self.settings["WAREHOUSE"], table, schema, options
        )

    def vocabulary(self) -> schemas.Vocabulary:
        return self.settings.vocabulary("VOCABULARY")

    def session_rules(self) -> dict:
        """The inactivity limit and the vocabulary, as every job that builds sessions takes them."""
        gap_seconds = self.settings.positive(
            "GAP_SECONDS", schemas.SESSION_GAP_MS // SECOND_MS
        )
        return {"gap_ms": gap_seconds * SECOND_MS, "vocabulary": self.vocabulary()}

    def follow(self, job: LiveJob, stream: DataFrame) -> None:
        drain = self.settings.flag("DRAIN")
        supervise_queries(
            job.start(stream, DRAIN if drain else self.settings.get("EVERY")),
            draining=drain,
        )

    def deliver(self, result: DataFrame) -> None:
        """Write a result to a new Parquet folder at ``OUTPUT``, or show its first rows if ``OUTPUT`` is not set."""
        output_path = self.settings.get("OUTPUT")
        if output_path:
            result.write.parquet(hadoop_uri(output_path))
        else:
            result.show(truncate=False)


class Job(NamedTuple):
    run: Callable[[JobContext], None]
    required: tuple[str, ...]


JOBS: dict[str, Job] = {}


def job(
    name: str, *required: str
) -> Callable[[Callable[[JobContext], None]], Callable[[JobContext], None]]:
    """Register a function as the job ``name``, along with its ``required`` settings."""

    def register(func: Callable[[JobContext], None]) -> Callable[[JobContext], None]:
        JOBS[name] = Job(func, required)
        return func

    return register


@job("ingest", "REQUESTS", "EVENT_LOG", "QUARANTINE")
def _ingest(context: JobContext) -> None:
    """Validate and publish stored single-event requests. Optional: VOCABULARY, and BATCH for idempotent retries."""
    requests = read_parquet(
        context.spark, context.settings["REQUESTS"], schemas.SINGLE_REQUEST_SCHEMA
    )
    quarantine = context.quarantine(ingest.REJECTED_REQUEST_SCHEMA)
    batch_id = context.settings.get("BATCH", "")
    ingest.ingest_requests(
        requests, context.log(), quarantine, batch_id, context.vocabulary()
    )


@job("ingest-bulk", "REQUESTS", "EVENT_LOG", "QUARANTINE")
def _ingest_bulk(context: JobContext) -> None:
    """Validate and publish stored bulk envelopes. Optional: VOCABULARY, and BATCH for idempotent retries."""
    envelopes = read_parquet(
        context.spark, context.settings["REQUESTS"], schemas.BULK_REQUEST_SCHEMA
    )
    quarantine = context.quarantine(ingest.REJECTED_ENVELOPE_SCHEMA)
    batch_id = context.settings.get("BATCH", "")
    ingest.ingest_envelopes(
        envelopes, context.log(), quarantine, batch_id, context.vocabulary()
    )


@job("live-ingest", "REQUESTS", "EVENT_LOG", "FOLDER")
def _live_ingest(context: JobContext) -> None:
    """Validate and publish single-event requests as their files arrive. Optional: EVERY, DRAIN, VOCABULARY."""
    live_job = LiveIngest(
        context.spark, context.settings["FOLDER"], context.log(), context.vocabulary()
    )
    context.follow(
        live_job,
        stream_parquet(
            context.spark, context.settings["REQUESTS"], schemas.SINGLE_REQUEST_SCHEMA
        ),
    )


@job("live-ingest-bulk", "REQUESTS", "EVENT_LOG", "FOLDER")
def _live_ingest_bulk(context: JobContext) -> None:
    """Validate and publish bulk envelopes as their files arrive. Optional: EVERY, DRAIN, VOCABULARY."""
    live_job = LiveBulkIngest(
        context.spark, context.settings["FOLDER"], context.log(), context.vocabulary()
    )
    context.follow(
        live_job,
        stream_parquet(
            context.spark, context.settings["REQUESTS"], schemas.BULK_REQUEST_SCHEMA
        ),
    )


@job(
    "widen-vocabulary",
    "VOCABULARY",
    "REQUESTS",
    "BULK_REQUESTS",
    "LAKE",
    "WAREHOUSE",
    "FOLDER",
)
def _widen_vocabulary(context: JobContext) -> None:
    """Reprocess rejected requests that are valid under VOCABULARY into FOLDER/lake, and rescore all sessions.

    Optional: OLD_VOCABULARY, which the requests were originally validated against, and GAP_SECONDS.
    """
    settings = context.settings
    vocabulary.widen_vocabulary(
        read_parquet(
            context.spark, settings["REQUESTS"], schemas.SINGLE_REQUEST_SCHEMA
        ),
        read_parquet(
            context.spark, settings["BULK_REQUESTS"], schemas.BULK_REQUEST_SCHEMA
        ),
        context.lake(),
        context.warehouse(),
        settings["FOLDER"],
        previous=settings.vocabulary("OLD_VOCABULARY"),
        **context.session_rules(),
    )


@job("import-exports", "EXPORTS", "FOLDER")
def _import_exports(context: JobContext) -> None:
    """Import CSV exports. Optional: LAKE, to merge them into the lake, and NEW_LAKE, to merge into a copy."""
    settings = context.settings
    folder = context.settings["FOLDER"]
    quarantine = FolderTable(
        context.spark, f"{folder}/unusable", export_import.REJECTED_EXPORT_SCHEMA
    )
    headers, lines = read_export_files(context.spark, settings["EXPORTS"])
    events = export_import.import_exports(
        headers, lines, f"{folder}/events", quarantine
    )
    if settings.get("LAKE"):
        context.deliver(
            export_import.merge_into_lake(
                events, settings["LAKE"], settings.get("NEW_LAKE")
            )
        )


@job("land", "EVENT_LOG", "LAKE", "SEARCH_INDEX", "CHECKPOINTS")
def _land(context: JobContext) -> None:
    """Stream the log into the lake and the index. Optional: START, LAKE_EVERY, INDEX_EVERY, DRAIN."""
    _run_landing_stream(context, context.settings["LAKE"])


@job("index", "EVENT_LOG", "SEARCH_INDEX", "CHECKPOINTS")
def _index(context: JobContext) -> None:
    """Stream the log into the index only. Optional: START, INDEX_EVERY, DRAIN."""
    _run_landing_stream(context, lake=None)


def _run_landing_stream(context: JobContext, lake: str | None) -> None:
    settings = context.settings
    landing.land_events(
        context.records(),
        settings["CHECKPOINTS"],
        lake=lake,
        index=context.index(),
        lake_every=settings.get("LAKE_EVERY", landing.LAKE_TRIGGER_INTERVAL),
        index_every=settings.get("INDEX_EVERY", landing.INDEX_TRIGGER_INTERVAL),
        drain=settings.flag("DRAIN"),
    )


@job("restore-index", "LAKE", "SEARCH_INDEX", "NEW_INDEX", "SET_ASIDE")
def _restore_index(context: JobContext) -> None:
    """Populate NEW_INDEX with one document per lake row, preserving existing ids and quarantining surplus documents."""
    quarantine = FolderTable(
        context.spark, context.settings["SET_ASIDE"], schemas.INDEX_DOCUMENT_SCHEMA
    )
    index_restore.restore_index(
        context.lake(), context.index().read(), context.index("NEW_INDEX"), quarantine
    )


@job("replay-log", "EVENT_LOG", "OUTPUT")
def _replay_log(context: JobContext) -> None:
    """Decode the retained log into Parquet, preserving the raw bytes of corrupt records."""
    ingest.replay_log(context.log(), context.settings["OUTPUT"])


@job("republish", "LAKE", "EVENT_LOG")
def _republish(context: JobContext) -> None:
    """Republish the lake's events to an event log."""
    ingest.republish(context.lake(), context.log())


@job("compact-lake", "LAKE", "NEW_LAKE")
def _compact_lake(context: JobContext) -> None:
    """Compact the lake into fewer, larger files and validate the copy."""
    context.deliver(
        compaction.compact_lake(
            context.spark, context.settings["LAKE"], context.settings["NEW_LAKE"]
        )
    )


@job("load-sessions", "LAKE", "WAREHOUSE")
def _load_sessions(context: JobContext) -> None:
    """Load and validate sessions. Optional: MODE (update, replace, append), SET_ASIDE, GAP_SECONDS, VOCABULARY."""
    mode = context.settings.choice("MODE", ("update", "replace", "append"), "update")
    folder = context.settings.get("SET_ASIDE")
    warehouse = context.warehouse()
    rules = context.session_rules()
    quarantine = (
        FolderTable(
            context.spark,
            folder,
            schemas.LAKE_EVENT_SCHEMA,
            TimePartitioning("landed_at"),
        )
        if folder
        else None
    )
    if mode == "append":
        session_load.load_sessions(
            context.lake(), warehouse, quarantine, append=True, **rules
        )
        session_load.validate_warehouse(warehouse)
    else:
        session_load.run_hourly_load(
            context.lake(), warehouse, quarantine, rebuild=mode == "replace", **rules
        )


@job("load-warehouse-layout", "LAKE", "WAREHOUSE", "WAREHOUSE_TABLE")
def _load_warehouse_layout(context: JobContext) -> None:
    """Load sessions with timestamp-typed columns and 32-bit counts. Optional: GAP_SECONDS, VOCABULARY."""
    warehouse = context.warehouse(schemas.WAREHOUSE_SESSION_SCHEMA)
    session_load.load_warehouse_layout(
        context.lake(), warehouse, **context.session_rules()
    )


@job("refresh-sessions", "LAKE", "WAREHOUSE")
def _refresh_sessions(context: JobContext) -> None:
    """Merge newly landed events into the session table. Optional: GAP_SECONDS, VOCABULARY."""
    session_load.refresh_sessions(
        context.lake(), context.warehouse(), **context.session_rules()
    )


@job("backfill-sessions", "LAKE", "WAREHOUSE", "START_DATE", "END_DATE")
def _backfill_sessions(context: JobContext) -> None:
    """Rebuild the sessions of all users active in a UTC date range. Optional: GAP_SECONDS, VOCABULARY."""
    date_range = context.settings.moment("START_DATE"), context.settings.moment(
        "END_DATE"
    )
    session_load.backfill_sessions(
        context.lake(), context.warehouse(), *date_range, **context.session_rules()
    )


@job("live-session-table", "LAKE", "WAREHOUSE", "FOLDER")
def _live_session_table(context: JobContext) -> None:
    """Stream the lake into a new session table. Optional: EVERY, DRAIN, GAP_SECONDS, VOCABULARY, LAKE_OPTIONS."""
    settings = context.settings
    live_job = LiveSessionTable(
        context.spark,
        settings["FOLDER"],
        context.warehouse(),
        **context.session_rules(),
    )
    context.follow(
        live_job,
        stream_lake(
            context.spark, settings["LAKE"], **settings.options("LAKE_OPTIONS")
        ),
    )


@job("repair-sessions", "WAREHOUSE", "SET_ASIDE")
def _repair_sessions(context: JobContext) -> None:
    """Deduplicate a session table after repeated appends, leaving one row per session."""
    warehouse = context.warehouse()
    quarantine = FolderTable(
        context.spark, context.settings["SET_ASIDE"], schemas.SESSION_SCHEMA
    )
    session_load.repair_sessions(warehouse.read(), warehouse, quarantine)


@job("verify", "WAREHOUSE", "SEARCH_INDEX")
def _verify(context: JobContext) -> None:
    """Report record counts for the warehouse and the index, and fail if the warehouse is empty."""
    context.deliver(
        session_load.verify_load(context.warehouse(), context.index().read())
    )


@job("report", "NAME", "WAREHOUSE")
def _report(context: JobContext) -> None:
    """Run a warehouse report. NAME: top-users, durations, funnel or engaged. Optional: AS_OF, OUTPUT."""
    as_of_ms = to_epoch_ms(
        context.settings.moment("AS_OF") or datetime.now(timezone.utc)
    )
    reports = {
        "top-users": warehouse_reports.top_users,
        "durations": warehouse_reports.duration_distribution,
        "funnel": warehouse_reports.conversion_funnel,
        "engaged": lambda warehouse: session_reports.engaged_sessions(
            warehouse.read(), as_of_ms
        ),
    }
    context.deliver(
        reports[context.settings.choice("NAME", reports)](context.warehouse())
    )


@job("panel", "NAME", "SEARCH_INDEX")
def _panel(context: JobContext) -> None:
    """Compute a panel from the index. NAME: event-types, events-over-time, unique-users or top-items.

    Optional: OUTPUT, VOCABULARY (top-items only).
    """
    panel = PANELS[context.settings.choice("NAME", PANELS)]
    documents = context.index().read()
    if panel is panels.top_items:
        documents = with_canonical_event_types(documents, context.vocabulary())
    context.deliver(panel(documents))


@job("live", "NAME", "EVENT_LOG", "FOLDER")
def _live(context: JobContext) -> None:
    """Follow the log. NAME: a panel, trending-items, sessions, dedupe, late-events or cart-outcomes.

    Optional: START, EVERY, DRAIN, VOCABULARY, and for dedupe FORWARD_TO, a log for the records that are kept.
    """
    job_class = STREAMING_JOBS[context.settings.choice("NAME", STREAMING_JOBS)]
    options = {}
    if "vocabulary" in inspect.signature(job_class).parameters:
        options["vocabulary"] = context.vocabulary()
    if job_class is LiveDedupe and context.settings.get("FORWARD_TO"):
        options["forward_to"] = context.log("FORWARD_TO")
    context.follow(
        job_class(context.spark, context.settings["FOLDER"], **options),
        context.records(),
    )


@job("live-result", "NAME", "FOLDER")
def _live_result(context: JobContext) -> None:
    """Read the current result of a streaming job. Optional: OUTPUT."""
    job_class = STREAMING_JOBS[context.settings.choice("NAME", STREAMING_JOBS)]
    context.deliver(job_class(context.spark, context.settings["FOLDER"]).result())


@job("list-obsolete", "TABLE")
def _list_obsolete(context: JobContext) -> None:
    """List a folder table's superseded folders so that a retention policy can expire them."""
    for folder in FolderTable(
        context.spark, context.settings["TABLE"], schemas.build_schema()
    ).obsolete_folders():
        print(folder)


@job("query", "NAME", "DATA_DIR")
def _query(context: JobContext) -> None:
    """Run a predefined query over a folder of tables. Optional: OUTPUT, and the query's date parameter, if any."""
    name = context.settings.choice("NAME", QUERIES)
    date_settings = {
        parameter: context.settings.moment(parameter.upper())
        for parameter in get_date_parameters(name)
    }
    date_kwargs = {
        parameter: value for parameter, value in date_settings.items() if value
    }
    context.deliver(
        QUERIES[name](context.spark, context.settings["DATA_DIR"], **date_kwargs)
    )


def usage() -> str:
    """Return the usage text listing each job and its required settings."""
    lines = [
        "usage: footfall JOB [KEY=VALUE ...] | --queries",
        "Settings not given are read from the environment.",
    ]
    return "\n".join(
        lines
        + [
            _format_help_entry([name, *entry.required], entry.run)
            for name, entry in JOBS.items()
        ]
    )


def format_query_list() -> str:
    """Format the list of predefined queries with their default dates."""
    entries = []
    for name, query in QUERIES.items():
        date_options = [
            f"[{parameter.upper()}={default}]"
            for parameter, default in get_date_parameters(name).items()
        ]
        entries.append(_format_help_entry([name, *date_options], query))
    return "\n".join(entries)


def _format_help_entry(usage_tokens: Sequence[str], func: Callable) -> str:
    description = " ".join(inspect.getdoc(func).split())
    return f"  {' '.join(usage_tokens)}\n" + textwrap.indent(
        textwrap.fill(description, 110), " " * 6
    )


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> int:
    """Run one job and return its exit code."""
    name, *job_args = (sys.argv[1:] if argv is None else argv) or [""]
    if name not in JOBS:
        print(format_query_list() if name == "--queries" else usage())
        return 0 if name in ("-h", "--help", "--queries") else 2

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    try:
        settings = Settings(job_args, environment)
        settings.require(JOBS[name].required)
        JOBS[name].run(
            JobContext(
                SparkSession.getActiveSession() or build_session(f"footfall {name}"),
                settings,
            )
        )
    except SettingsError as error:
        logger.error("%s", error)
        return 2
    except Exception:
        logger.exception("The job %s failed", name)
        return 1
    return 0
