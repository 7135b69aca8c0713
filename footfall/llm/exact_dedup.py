"""Exact deduplication with content-defined chunking, using only DataFrame functions.

Each text is split at boundaries determined by its words. Each chunk gets an ID that is checked for collisions against
the bytes of all chunks, and a text is then represented by its manifest (the ``recipe`` column), the ordered list of its
chunk IDs. Equal manifests imply equal texts. A chunk is shuffled once per task that sees it, regardless of how many
texts share it, and only manifests are grouped and joined.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    isnull,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from footfall.llm.documents import (
    document_key,
    filter_documents_by_key,
    materialize,
    sanitized_text,
)
from footfall.llm.expressions import join_span, let, spans_from_ends
from footfall.operators.skew import count_duplicates, skew_join, restore_duplicates

CHUNK_WORDS = 128

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"

FingerprintFn = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    fingerprint: FingerprintFn = xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``n_chunks`` for each row.

    Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one space. In each group
    the row with the smallest ID is kept, with null IDs sorting last. Null and empty texts form one group. Rows with the
    same ID and text are each counted, but at most one is kept. Chunks average ``chunk_words`` words. Neither the chunk
    size nor ``fingerprint`` collisions affect which texts are duplicates.
    """
    groups_df = _group_duplicates(docs, chunk_words, fingerprint)
    duplicates_df = groups_df.filter(col("copies") > 1).withColumns(
        {"copies": col("copies") - 1, "kept": lit(False)}
    )
    result_df = groups_df.drop("copies").unionByName(restore_duplicates(duplicates_df))
    return result_df.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256", "n_chunks"
    )


def drop_exact_duplicates(docs: DataFrame, chunk_words: int = CHUNK_WORDS) -> DataFrame:
    """Return the input rows that :func:`find_exact_duplicates` marks as kept, unchanged."""
    return filter_documents_by_key(
        docs, _group_duplicates(docs, chunk_words, xxhash64).filter("kept")
    )


def split_content_defined_chunks(text: Column, chunk_words: int) -> Column:
    """Split text into chunks at spaces, after each word bigram whose hash is a multiple of ``chunk_words``."""

    def build_chunks(words: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            return (F.hash(get(words, end - 2), words[end - 1]) % chunk_words == 0) | (
                end == size(words)
            )

        ends = F.filter(sequence(lit(1), size(words)), is_boundary)
        return transform(
            spans_from_ends(ends), lambda span: join_span(words, span, " ")
        )

    return let(split(text, " "), build_chunks)


def _group_duplicates(
    docs: DataFrame, chunk_words: int, fingerprint: FingerprintFn
) -> DataFrame:
    normalized_df = docs.select(
        document_key(),
        regexp_replace(sanitized_text(), _IRREGULAR_WHITESPACE_PATTERN, " ").alias(
            "text"
        ),
    )
    chunks = split_content_defined_chunks(col("text"), chunk_words).alias("chunks")
    with materialize(
        normalized_df.select("key", sha2("text", 256).alias("text_sha256"), chunks)
    ) as chunked:
        manifests = materialize(_build_chunk_manifests(chunked.rows, fingerprint))
    with manifests:
        canonical_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias(
            "keeper"
        )
        groups_df = manifests.rows.groupBy("recipe").agg(
            canonical_key, F.sum("copies").alias("group_size")
        )
        result_columns = {
            "keep_id": col("keeper.doc_id"),
            "kept": col("key") == col("keeper"),
            "n_chunks": size("recipe.fingerprints"),
        }
        return materialize(
            skew_join(manifests.rows, groups_df, ["recipe"])
            .withColumns(result_columns)
            .drop("recipe", "keeper")
        ).rows


def _build_chunk_manifests(
    chunked_df: DataFrame, fingerprint: FingerprintFn
) -> DataFrame:
    """Build each distinct row's manifest. A chunk's ID is its fingerprint, plus a variant number on hash collision."""
    fingerprints = transform("chunks", lambda chunk: fingerprint(chunk)).alias(
        "fingerprints"
    )
    manifests_df = count_duplicates(
        chunked_df.select("key", "text_sha256", fingerprints)
    )
    manifests_df = manifests_df.join(
        _resolve_hash_collisions(chunked_df, fingerprint), "key", "left"
    )
    return manifests_df.select(
        "key",
        "text_sha256",
        "copies",
        struct("fingerprints", "variants").alias("recipe"),
    )


def _resolve_hash_collisions(
    chunked_df: DataFrame, fingerprint: FingerprintFn
) -> DataFrame:
    """Return the position and variant number of each colliding chunk, for the few rows with a fingerprint collision."""
    chunks_df = chunked_df.select("key", posexplode("chunks").alias("place", "chunk"))
    chunk_hash = fingerprint(col("chunk")).alias("fingerprint")
    collisions_df = materialize(
        chunks_df.select("chunk")
        .distinct()
        .groupBy(chunk_hash)
        .count()
        .filter(col("count") > 1)
    ).rows

    colliding_chunks_df = chunks_df.select("*", chunk_hash).join(
        collisions_df.select("fingerprint"), "fingerprint"
    )
    variant = row_number().over(Window.partitionBy("fingerprint").orderBy("chunk"))
    numbered_df = (
        colliding_chunks_df.select("fingerprint", "chunk")
        .distinct()
        .select("chunk", variant.alias("variant"))
    )
    variants = sort_array(collect_set(struct("place", "variant")))
    return (
        skew_join(colliding_chunks_df, numbered_df, ["chunk"])
        .groupBy("key")
        .agg(variants.alias("variants"))
    )
