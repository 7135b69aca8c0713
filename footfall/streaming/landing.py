"""Stream the event log into the lake and the search index.

There is no validation, deduplication or late-data filtering: both sinks mirror the log. Each sink is a separate
query with its own trigger interval and checkpoint, so a slow index does not delay the lake.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.codec import decode_events
from footfall.sources.lake import lake_writer
from footfall.sources.search_index import SearchIndex, to_documents
from footfall.streaming.runtime import DRAIN, start_queries, supervise_queries

# The lake triggers less often to produce fewer files; the index triggers more often for lower latency.
LAKE_TRIGGER_INTERVAL = "30 seconds"
INDEX_TRIGGER_INTERVAL = "5 seconds"


def start_landing(
    records: DataFrame,
    checkpoint_dir: str,
    lake: str | None = None,
    index: SearchIndex | None = None,
    lake_every: str = LAKE_TRIGGER_INTERVAL,
    index_every: str = INDEX_TRIGGER_INTERVAL,
) -> list[StreamingQuery]:
    """Start a query for each configured sink, writing one lake event or index document per log record."""
    events, outputs = decode_events(records), []
    if lake is not None:
        outputs.append(
            (lake_writer(events, lake), f"{checkpoint_dir}/lake", lake_every)
        )
    if index is not None:
        outputs.append(
            (index.writer(to_documents(events)), f"{checkpoint_dir}/index", index_every)
        )
    return start_queries(records.sparkSession, outputs)


def land_events(
    records: DataFrame,
    checkpoint_dir: str,
    lake: str | None = None,
    index: SearchIndex | None = None,
    lake_every: str = LAKE_TRIGGER_INTERVAL,
    index_every: str = INDEX_TRIGGER_INTERVAL,
    drain: bool = False,
) -> None:
    """Stream log records to the configured sinks until either query stops or, with ``drain``, until caught up."""
    triggers = (DRAIN, DRAIN) if drain else (lake_every, index_every)
    supervise_queries(
        start_landing(records, checkpoint_dir, lake, index, *triggers), draining=drain
    )
