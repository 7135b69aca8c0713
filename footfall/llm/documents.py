"""Shared helpers for corpus operators: document keys, filtering, training samples and materialization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    xxhash64,
)

from footfall.operators.skew import skew_join, top_k_per_group
from footfall.session import configured
from footfall.sources.storage import Staged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def document_id() -> Column:
    """Return ``doc_id`` cast to a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 bytes as replacement characters."""
    return make_valid_utf8(coalesce(col("text"), lit("")))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def document_key() -> Column:
    """Return a non-null composite ``key`` that distinguishes rows unless they have the same ID and text."""
    return struct(
        document_id(), xxhash64(coalesce("text", lit(""))).alias("digest")
    ).alias("key")


def held_out() -> Column:
    """Return a predicate matching the third of IDs held out from training for evaluation. Null IDs yield false."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def materialize(df: DataFrame, **metrics: Column) -> Staged:
    """Stage a DataFrame in shared scratch space and clean up its shuffle files, which can be as large as the corpus."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return Staged(df, **metrics)


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join so that a narrow join side that grows with the corpus is never broadcast."""
    return df.hint("shuffle_hash")


def filter_documents_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs``, with all its columns, for each of the distinct ``keys``.

    Rows with the same ID and text are deduplicated, keeping the one whose other columns sort first as JSON.
    """
    keyed_df = docs.select(document_key(), struct("*").alias("row"))
    deduplicated_df = top_k_per_group(
        keyed_df, ["key"], [to_json(col("row").dropFields("text"))], 1
    )
    return deduplicated_df.join(disable_broadcast(keys.select("key")), "key").select(
        "row.*"
    )


def sample_training_documents(
    docs: DataFrame, label: Column, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample the ``text`` and ``label`` of up to ``max_documents`` whole documents, totaling at most ``max_bytes``.

    The sample is stratified round-robin by label, so rare labels are represented as fully as the limits allow. It is
    deterministic and depends only on the content hash ``draw``. Unlabeled rows and texts larger than 1/16 of the byte
    budget are excluded. Duplicate rows count once.
    """
    sample_hash = xxhash64(document_key(), label).alias("draw")
    labeled_df = docs.select(
        sample_hash, sanitized_text().alias("text"), label.alias("label")
    ).filter(col("label").isNotNull())
    sizes_df = labeled_df.select(
        "draw", "label", octet_length("text").alias("bytes")
    ).distinct()
    sizes_df = materialize(sizes_df).rows.filter(col("bytes") <= max_bytes // 16)

    # A uniform value times the label's row count approximates a row's rank within its label without a sort.
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    ranked_df = skew_join(
        sizes_df, sizes_df.groupBy("label").count(), ["label"]
    ).withColumn("turn", approx_rank)
    candidates_df = (
        ranked_df.filter(col("turn") <= 2 * max_documents)
        .orderBy("turn", "draw")
        .limit(max_documents)
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("turn", "draw"))
    sampled_df = (
        candidates_df.withColumn("spent", cumulative_bytes)
        .filter(col("spent") <= max_bytes)
        .select("draw")
    )
    return labeled_df.join(broadcast(sampled_df), "draw").dropDuplicates(["draw"])
