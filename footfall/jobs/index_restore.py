"""Reconcile the search index with the lake after a reset, or after lost or replayed batches."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    least,
    lit,
    sha2,
    when,
    xxhash64,
)

from footfall.operators.codec import event_to_json
from footfall.operators.skew import (
    skew_join,
    explode_numbered_duplicates,
    split_hot_keys,
    with_row_number,
)
from footfall.schemas import EVENT_FIELDS, INDEX_DOCUMENT_SCHEMA
from footfall.sources.search_index import SearchIndex
from footfall.sources.storage import Staged, materialize
from footfall.sources.tables import Sink

logger = logging.getLogger(__name__)

_RESTORED_ID_PREFIX = "restored-"


class IndexValidationError(RuntimeError):
    """Raised when a restored index's document count differs from the lake's row count."""


@dataclass(frozen=True)
class RestoreReport:
    """Counts of documents kept, removed and added by an index restore."""

    kept: int
    removed: int
    added: int


def restore_index(
    lake: DataFrame, documents: DataFrame, target_index: SearchIndex, quarantine: Sink
) -> RestoreReport:
    """Populate ``target_index`` with one document per lake row, reusing existing ``documents`` where possible.

    Events have no id, so rows are matched on all five fields with null-safe equality. An event that occurs n times in
    the lake keeps the n documents with the smallest ids. Surplus documents go to ``quarantine``, and missing ones are
    added with new ids. The restore is idempotent.
    """
    metrics = {
        "landed": F.sum("landed"),
        "indexed": F.sum("indexed"),
        "kept": F.sum(least("landed", "indexed")),
    }
    with Staged(_count_event_copies(lake, documents), **metrics) as event_counts:
        lake_count, index_count, retained_count = (
            event_counts.measures[name] or 0 for name in metrics
        )
        retained = documents.select(*INDEX_DOCUMENT_SCHEMA.names)
        if index_count > retained_count:
            retained, surplus = _split_surplus(retained, event_counts.rows)
            quarantine.append(surplus.join(quarantine.read(), "doc_id", "left_anti"))
        target_index.fill(
            retained.unionByName(_build_missing_documents(event_counts.rows))
        )

    restored_count = target_index.read().count()
    if restored_count != lake_count:
        raise IndexValidationError(
            f"The restored index has {restored_count} documents, but the lake has {lake_count} rows"
        )
    report = RestoreReport(
        retained_count, index_count - retained_count, lake_count - retained_count
    )
    logger.info("%s", report)
    return report


def with_retained_doc_ids(restored: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``kept_doc_id`` to an index restored from ``documents``: the id if retained, or null if newly added.

    Ids without the restore prefix are always retained ids. Only prefixed ids need a lookup, because they may have
    been retained from an earlier restore.
    """
    is_generated = col("doc_id").startswith(_RESTORED_ID_PREFIX)
    prior_ids = materialize(
        documents.filter(is_generated)
        .select("doc_id", lit(True).alias("_old"))
        .distinct()
    )
    retained_id = when(~is_generated | col("_old"), col("doc_id"))
    return (
        restored.join(prior_ids, "doc_id", "left")
        .withColumn("kept_doc_id", retained_id)
        .drop("_old")
    )


def _count_event_copies(lake: DataFrame, documents: DataFrame) -> DataFrame:
    """Count each event's lake rows (``landed``) and documents (``indexed``), and hash its doc ids (``present_ids``).

    Events are clustered by user and sorted by time so repeated fields compress well, including in the restored index.
    """
    id_hash = when(col("doc_id").isNotNull(), xxhash64("doc_id")).alias("id_hash")
    unioned = lake.select(*EVENT_FIELDS).unionByName(
        documents.select(*EVENT_FIELDS, id_hash), allowMissingColumns=True
    )
    aggs = [
        count_if(col("id_hash").isNull()).alias("landed"),
        count("id_hash").alias("indexed"),
        bit_xor("id_hash").alias("present_ids"),
    ]
    count_dfs = [
        df.groupBy(*EVENT_FIELDS).agg(*aggs)
        for df in split_hot_keys(unioned, "user_id")
        if df is not None
    ]
    return reduce(DataFrame.union, count_dfs).sortWithinPartitions(
        "user_id", "timestamp"
    )


def _split_surplus(
    documents: DataFrame, event_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into retained and surplus. Only documents of over-indexed events are ranked."""
    lake_count = col("landed")
    over_indexed = materialize(
        event_counts.filter(col("indexed") > lake_count).select(
            *EVENT_FIELDS, lake_count
        )
    )
    joined = materialize(skew_join(documents, over_indexed, EVENT_FIELDS, "left"))
    ranked = with_row_number(
        joined.filter(lake_count.isNotNull()), EVENT_FIELDS, ["doc_id"]
    )
    is_retained = col("place") <= lake_count
    retained = joined.filter(lake_count.isNull()).unionByName(
        ranked.filter(is_retained).drop("place")
    )
    return retained.select(*documents.columns), ranked.filter(~is_retained).select(
        *documents.columns
    )


def _build_missing_documents(event_counts: DataFrame) -> DataFrame:
    """Build the missing documents. New ids hash the event's existing ids to avoid collisions with earlier restores."""
    missing = event_counts.withColumn("copies", col("landed") - col("indexed")).filter(
        col("copies") > 0
    )
    copy_number = col("indexed") + col("added")
    digest = sha2(
        concat_ws(":", event_to_json(), "present_ids", copy_number), 256
    ).substr(1, 32)
    new_id = concat(lit(_RESTORED_ID_PREFIX), digest).alias("doc_id")
    return explode_numbered_duplicates(missing, "added").select(new_id, *EVENT_FIELDS)
