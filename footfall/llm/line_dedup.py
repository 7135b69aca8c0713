"""Passage deduplication using content-defined line chunks and sliding windows, built only on DataFrame functions.

A rolling hash is computed over each text's line hashes, and chunks end at its local minima. Each boundary therefore
depends only on a few nearby lines, so the interior of a passage is chunked identically wherever it appears. Short
passages and the edges of long ones share their chunks with other lines, so a sliding window of the minimum chunk length
also starts at every line. Fingerprints of chunks and windows identify duplicate candidates, and only those are compared
byte for byte. The corpus is shuffled once to join the candidates, and only documents with candidates are reshuffled.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.documents import (
    WORD_PATTERN,
    document_key,
    disable_broadcast,
    materialize,
    sanitized_text,
)
from footfall.llm.expressions import (
    join_span,
    let,
    slice_array,
    index_range,
    spans_from_ends,
    total,
)
from footfall.operators.skew import skew_join


def remove_repeated_chunks(
    docs: DataFrame,
    min_lines: int = 2,
    window: int = 2,
    keep_first: bool = True,
    fingerprint: Callable[[Column], Column] = xxhash64,
    short_line_words: int = 50,
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``.

    Text is split on line feeds. Chunks have at least ``min_lines`` lines, and the rolling hash covers ``window`` lines.
    Any ``min_lines`` consecutive lines also count as a chunk, as does a single line of more than ``short_line_words``
    words, even if it is the whole text. A chunk is a duplicate if a byte-identical chunk occurs elsewhere in the same
    text or another, in which case all its lines are removed. With ``keep_first``, its first occurrence in the document
    with the smallest id (nulls last) is not treated as a duplicate. That occurrence can still lose lines to an
    overlapping chunk, but the first copy of each line is kept. Consecutive removed lines count as one removed chunk.

    Chunks with no words are ignored, and a null text stays null. A text with all its lines removed becomes empty.
    Rows with the same id and text are treated as one document and get the same result. Collisions of ``fingerprint``
    add run time but never cause false removals.
    """
    if min_lines < 2 or window < 1:
        raise ValueError(
            "A chunk needs at least two lines, and the rolling hash at least one"
        )

    def fingerprint_spans(lines: Column) -> Column:
        def with_fingerprint(span: Column) -> Column:
            chunk_hash = let(
                join_span(lines, span, "\n"),
                lambda chunk: when(chunk.rlike(WORD_PATTERN), fingerprint(chunk)),
            )
            return struct(span.alias("run"), chunk_hash.alias("fingerprint"))

        return transform(
            _build_comparison_spans(lines, min_lines, window, short_line_words),
            with_fingerprint,
        )

    # Compute the key in a separate projection, or the whole text would be rehashed for every chunk.
    keyed_docs = docs.select(document_key(), "text")
    fingerprints = keyed_docs.select(
        "key", inline(let(split(sanitized_text(), "\n"), fingerprint_spans))
    )
    with materialize(
        fingerprints.filter(col("fingerprint").isNotNull()).distinct()
    ) as chunks:
        candidates = disable_broadcast(_find_duplicate_candidates(chunks.rows))
        joined_docs = materialize(
            skew_join(
                docs.select(document_key(), struct("*").alias("row")),
                candidates,
                ["key"],
                "left",
            )
        ).rows

    candidate_docs = joined_docs.filter(col("runs").isNotNull())
    removals = disable_broadcast(
        materialize(_verify_duplicates(candidate_docs, keep_first)).rows
    )
    verified_docs = skew_join(candidate_docs.drop("runs"), removals, ["key"], "left")
    return _remove_line_spans(
        joined_docs.filter(col("runs").isNull()).unionByName(verified_docs)
    )


def chunk_lines(lines: Column, min_lines: int, window: int) -> Column:
    """Return the ``start`` and ``length`` of each chunk of ``lines``. Chunks average ``2 * min_lines - 1`` lines."""
    num_lines = size(lines)

    def compute_rolling_hashes(hashes: Column) -> Column:
        def hash_window_ending_at(index: Column) -> Column:
            terms = [
                coalesce(shiftleft(get(hashes, index - lag), lag), lit(0))
                for lag in range(window)
            ]
            return reduce(lambda left, right: left.bitwiseXOR(right), terms)

        return transform(index_range(num_lines), hash_window_ending_at)

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(end: Column) -> Column:
            neighbors = [
                get(rolling_hashes, end - 1 + offset)
                for offset in range(1 - min_lines, min_lines)
                if offset
            ]
            return (end == num_lines) | (
                end.between(min_lines, num_lines - min_lines)
                & (rolling_hashes[end - 1] < least(*neighbors))
            )

        return F.filter(sequence(lit(1), num_lines), is_boundary)

    return spans_from_ends(
        let(
            let(transform(lines, lambda line: xxhash64(line)), compute_rolling_hashes),
            find_boundaries,
        )
    )


def _build_comparison_spans(
    lines: Column, min_lines: int, window: int, short_line_words: int
) -> Column:
    """Return the ``start`` and ``length`` of the long lines, chunks and sliding windows to check for duplicates."""
    long_line_pattern = rf"^\s*+(?:\S++\s++){{{short_line_words}}}+\S"

    def build_spans(is_long: Column) -> Column:
        def needs_comparison(span: Column) -> Column:
            # Long lines are deduplicated individually, so a span of only long lines needs no second comparison.
            has_short_line = array_contains(
                slice_array(is_long, span["start"], span["length"]), False
            )
            return (span["length"] >= min_lines) & has_short_line

        single_line_spans = F.filter(
            _windows(lines, 1), lambda span: is_long[span["start"]]
        )
        multi_line_spans = concat(
            chunk_lines(lines, min_lines, window), _windows(lines, min_lines)
        )
        return concat(single_line_spans, F.filter(multi_line_spans, needs_comparison))

    return let(
        transform(lines, lambda line: line.rlike(long_line_pattern)), build_spans
    )


def _windows(lines: Column, length: int) -> Column:
    """Return the ``start`` and ``length`` of every sliding window of ``length`` lines."""
    starts = index_range(size(lines) - length + 1)
    return transform(
        starts, lambda start: struct(start.alias("start"), lit(length).alias("length"))
    )


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Collect each document's line spans whose fingerprint occurs more than once into ``runs``."""
    duplicate_fingerprints = (
        chunks.groupBy("fingerprint").count().filter(col("count") > 1)
    )
    return (
        skew_join(chunks, duplicate_fingerprints, ["fingerprint"])
        .groupBy("key")
        .agg(collect_list("run").alias("runs"))
    )


def _verify_duplicates(candidate_docs: DataFrame, keep_first: bool) -> DataFrame:
    """Compare candidates byte for byte and return the spans to remove, merging overlapping or adjacent ones."""

    def with_chunk_text(lines: Column) -> Column:
        return transform(
            "runs",
            lambda span: struct(
                span.alias("run"), join_span(lines, span, "\n").alias("chunk")
            ),
        )

    occurrences = candidate_docs.select(
        "key", inline(let(split("row.text", "\n"), with_chunk_text))
    )
    position = struct(isnull("key.doc_id").alias("unnamed"), "key", "run")
    occurrence_bounds = occurrences.groupBy("chunk").agg(
        F.min(position).alias("first"), F.max(position).alias("last")
    )
    duplicates = skew_join(
        occurrences, occurrence_bounds.filter(col("first") != col("last")), ["chunk"]
    )
    if keep_first:
        duplicates = duplicates.filter(position != col("first"))
    start = col("run.start")
    length = col("run.length")
    duplicate_lines = duplicates.select(
        "key", explode(sequence(start, start + length - 1)).alias("line")
    )
    return duplicate_lines.groupBy("key").agg(
        let(sort_array(collect_set("line")), _find_consecutive_spans).alias("runs")
    )


def _find_consecutive_spans(numbers: Column) -> Column:
    """Return the ``start`` and ``length`` of each span of consecutive numbers in an ascending array."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            numbers,
            lambda number, index: ~get(numbers, index + step).eqNullSafe(number + step),
        )

    def build_span(first: Column, last: Column) -> Column:
        return struct(first.alias("start"), (last - first + 1).alias("length"))

    return zip_with(find_boundaries(-1), find_boundaries(1), build_span)


def _remove_line_spans(docs: DataFrame) -> DataFrame:
    """Unpack each ``row``, removing any line spans in the sorted ``runs`` from its text and adding removal counts."""
    text, spans = col("row.text"), col("runs")

    def join_remaining_lines(lines: Column) -> Column:
        starts = array_prepend(
            transform(spans, lambda span: span["start"] + span["length"]), 0
        )
        ends = array_append(spans["start"], size(lines))
        retained_segments = zip_with(
            starts, ends, lambda start, end: slice_array(lines, start, end - start)
        )
        return concat_ws("\n", flatten(retained_segments))

    field_updates = {
        "text": when(spans.isNull(), text).otherwise(
            let(split(text, "\n"), join_remaining_lines)
        ),
        "n_lines": when(text != "", size(split(text, "\n"))).otherwise(0).cast("long"),
        "n_removed_lines": when(spans.isNull(), 0).otherwise(total(spans["length"])),
        "n_removed_chunks": when(spans.isNull(), 0).otherwise(size(spans)).cast("long"),
    }
    updated_row = reduce(
        lambda row, update: row.withField(*update), field_updates.items(), col("row")
    )
    return docs.select(updated_row.alias("row")).select("row.*")
