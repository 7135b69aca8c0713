"""Corpus operators with their production settings, each exposed as a function of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source) and ``labels.parquet`` (doc_id, quality).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from footfall.llm.documents import held_out
from footfall.llm.exact_dedup import find_exact_duplicates
from footfall.llm.language_id import identify_languages, train_language_model
from footfall.llm.line_dedup import remove_repeated_chunks
from footfall.llm.lm_scoring import compute_backoff_scores
from footfall.llm.mixing import SourceMix, assign_cyclic_weights
from footfall.llm.near_dedup import find_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.quality_classifier import score_quality, train_quality_model
from footfall.llm.quality_rules import BASE_RULES, apply_rules
from footfall.llm.secret_scan import (
    KNOWN_SECRET_PATTERNS,
    find_secrets,
    generate_training_samples,
    train_markov_models,
)
from footfall.sources.dataset import table_path
from footfall.sources.storage import hadoop_uri

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILENAME = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the documents table in ``data_dir``."""
    return spark.read.parquet(hadoop_uri(table_path(data_dir, "documents")))


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split: rows with a non-null ``doc_id`` that is not held out."""
    return df.filter(col("doc_id").isNotNull() & ~held_out())


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each packed piece's token ids so that a training run can verify its input."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the position of each piece."""
    return with_checksums(
        pack_documents(read_documents(spark, data_dir), get_tokenizer_path())
    ).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on the labels that are not held out."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(hadoop_uri(table_path(data_dir, "labels")))
    scored = score_quality(
        docs, train_quality_model(docs, filter_training_rows(labels))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's closest language and flag poor matches, using a model fit on the training split."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(filter_training_rows(docs))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and mark the document to keep in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("n_chunks")


EXACT_COPIES_SQL = r"""
WITH plain AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM plain WINDOW copies AS (PARTITION BY text)
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when source weights cycle through 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    report = SourceMix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()
    sampled_words = (col("size") * col("copies")).alias("taken")
    return report.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate chunks of lines across the corpus, keeping the first occurrence of each."""
    deduplicated = remove_repeated_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "text", "n_lines", "n_removed_lines", "n_removed_chunks"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that are transitively connected by a shingle similarity of at least 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it fails any base rule, and whether it passes all prose rules."""
    counts = [
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    ).alias("base_failed")
    reasons = concat_ws(",", "failed_rules").alias("failed_rules")
    return apply_rules(read_documents(spark, data_dir)).select(
        "doc_id", *counts, base_failed, "kept", reasons
    )


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram language model."""
    return compute_backoff_scores(read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of all secrets in each document, plus counts and a digest of the known-pattern matches."""
    docs = read_documents(spark, data_dir)
    scanned = find_secrets(docs, train_markov_models(generate_training_samples(docs)))
    known_kinds = [pattern.kind for pattern in KNOWN_SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return concat_ws(",", formatted)

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in known_kinds
    ]
    digest = sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, format_spans(col("secrets")).alias("spans")
    )
