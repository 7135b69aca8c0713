"""Leave-one-out document scoring with a stupid-backoff language model (Brants et al., 2007).

The model consists only of n-gram count tables. Documents are batched into blocks of a few megabytes, and each block is
exploded into its distinct n-grams, so even the most frequent word has only one entry per block. Spark shuffles the
n-grams into partitions by hash. Each partition is aggregated into its shard of the count table, which is joined back to
it. Each block then uses the counts of its n-grams to score its documents.

All n-grams sent from one block to one partition are packed into a single row, because shuffle cost depends far more on
the number of rows than on the number of bytes.

A corpus's n-grams take far more space than its text. The hash range is therefore processed in several passes, each of
which frees its shuffle files before the next begins.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, try_divide

from footfall.llm.batches import (
    Words,
    to_binary_array,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_batch_by_bytes,
    configure_python_tasks,
    find_run_starts,
    hash_words,
)
from footfall.llm.documents import document_id, materialize, sanitized_text

SCORE_SCHEMA = "doc_id long, n_words long, n_unseen_words long, n_full_matches long, log10_score double"

_BLOCK_SCHEMA = "doc_ids array<long>, lengths array<int>, n_words long, vocabulary binary, tokens binary"
_NGRAM_BATCH_SCHEMA = "partition long, block long, ngrams binary, counts binary"
_NGRAMS_PER_PARTITION = 500_000


def compute_backoff_scores(
    docs: DataFrame,
    order: int = 3,
    backoff: float = 0.4,
    passes: int = 6,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Score each row against an n-gram model of all other rows.

    Returns ``doc_id``, ``n_words``, ``n_unseen_words``, ``n_full_matches``, ``log10_score`` and ``perplexity``.

    Words are lowercased. A word's score is the count of the longest matching n-gram that ends with it, up to ``order``
    words, divided by the count of that n-gram's context. Each dropped context word multiplies the score by ``backoff``.
    Unigram counts are divided by the total word count, and an unseen word scores ``backoff`` times as much as one seen
    once. ``log10_score`` is the sum of the words' log scores, and a full match is a matching n-gram of ``order`` words.

    Counts exclude the row being scored, since every text would otherwise match itself. Copies and duplicate rows still
    inflate each other's scores, so deduplicate first. A text with no words has score 0 and a null perplexity. N-grams
    are identified by 64-bit hashes. ``passes`` and ``block_bytes`` affect only performance.
    """
    spark = docs.sparkSession
    configure_python_tasks(spark)
    blocks = materialize(_encode_blocks(docs, block_bytes), words=F.sum("n_words"))
    corpus_words = blocks.measures["words"] or 0
    max_ngrams_per_pass = order * corpus_words // passes
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        max_ngrams_per_pass // _NGRAMS_PER_PARTITION,
    )

    pass_results = []
    for pass_index in range(passes):
        ngrams = _partition_ngram_counts(
            blocks.rows, order, pass_index, passes, num_partitions
        ).groupBy("partition")
        joined = ngrams.applyInArrow(
            _join_counts, "partition long, block long, elsewhere binary"
        )
        counts_by_block = joined.groupBy("block").applyInArrow(
            _gather_counts, "block long, elsewhere binary"
        )
        pass_results.append(
            materialize(counts_by_block.withColumn("pass", lit(pass_index))).rows
        )

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, backoff, passes, corpus_words)

    cogrouped = blocks.rows.groupBy("block").cogroup(
        reduce(DataFrame.union, pass_results).groupBy("block")
    )
    perplexity = F.pow(lit(10.0), -try_divide("log10_score", "n_words"))
    return cogrouped.applyInArrow(score, SCORE_SCHEMA).withColumn(
        "perplexity", perplexity
    )


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress small integers by byte plane, so that their leading zero bytes take almost no space."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _decompress_ints(compressed: pa.BinaryScalar, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed.as_py()), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(list(planes), axis=1).view(dtype).ravel()


def _encode_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Dictionary-encode documents into one row per block, with distinct word hashes and token indices into them."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in split_batch_by_bytes(batch["text"], block_bytes):
                words = Words.of(pc.utf8_lower(batch["text"][batch_slice]))
                vocabulary, indices = words.encoded()
                yield pa.record_batch(
                    {
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(words.lengths)], batch["doc_id"][batch_slice]
                        ),
                        "lengths": pa.array([words.lengths], pa.list_(pa.int32())),
                        "n_words": [len(indices)],
                        "vocabulary": [hash_words(vocabulary).tobytes()],
                        "tokens": [_compress_ints(indices)],
                    }
                )

    blocks = docs.select(document_id(), sanitized_text().alias("text")).mapInArrow(
        encode_batches, _BLOCK_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _extract_block_ngrams(
    block: pa.RecordBatch | pa.Table, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's document index, plus n-gram hashes and completeness flags indexed by order and end word."""
    word_hashes = np.frombuffer(block["vocabulary"][0].as_py(), np.uint64).take(
        _decompress_ints(block["tokens"][0], np.int32)
    )
    doc_indices = lengths_to_segment_ids(block["lengths"][0].values.to_numpy())
    hashes, is_complete = zip(*hash_ngrams(word_hashes, doc_indices, order))
    return doc_indices, np.array(hashes), np.array(is_complete)


def _pass_mask(hashes: np.ndarray, pass_index: int, passes: int) -> np.ndarray:
    return (hashes >= pass_index * 2**64 // passes) & (
        hashes <= (pass_index + 1) * 2**64 // passes - 1
    )


def _partition_ngram_counts(
    blocks: DataFrame, order: int, pass_index: int, passes: int, num_partitions: int
) -> DataFrame:
    """Return each block's distinct ``ngrams`` and ``counts`` for one pass, sorted and range-partitioned by hash."""

    def explode_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            _, hashes, is_complete = _extract_block_ngrams(block, order)
            ngrams, counts = np.unique(
                hashes[is_complete & _pass_mask(hashes, pass_index, passes)],
                return_counts=True,
            )
            partition_ids = (
                ngrams // ((2**64 - 1) // (passes * num_partitions))
            ).astype(np.int64)
            offsets = np.append(find_run_starts(partition_ids), len(partition_ids))
            yield pa.record_batch(
                {
                    "partition": partition_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block["block"][0].as_py()),
                    "ngrams": to_binary_array(ngrams, offsets),
                    "counts": to_binary_array(counts.astype(np.int32), offsets),
                }
            )

    return blocks.select("block", "lengths", "vocabulary", "tokens").mapInArrow(
        explode_ngrams, _NGRAM_BATCH_SCHEMA
    )


def _concat_buffers(bundles: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(bundles.to_numpy()), dtype)


def _join_counts(bundles: pa.Table) -> pa.Table:
    """Aggregate one partition's counts and return how often each block's n-grams occur in other blocks."""
    ngrams = _concat_buffers(bundles["ngrams"], np.uint64)
    counts = _concat_buffers(bundles["counts"], np.int32)
    exploded = pa.table({"ngram": ngrams, "count": counts})
    count_table = (
        exploded.group_by("ngram", use_threads=False)
        .aggregate([("count", "sum")])
        .combine_chunks()
    )
    totals = (
        count_table["count_sum"]
        .take(pc.index_in(exploded["ngram"], count_table["ngram"]))
        .to_numpy()
    )
    offsets = lengths_to_offsets(
        pc.binary_length(bundles["ngrams"]).to_numpy() // ngrams.itemsize
    )
    return bundles.select(["partition", "block"]).append_column(
        "elsewhere", to_binary_array(totals - counts, offsets)
    )


def _gather_counts(answers: pa.Table) -> pa.Table:
    """Concatenate the counts returned for one block by all partitions, in n-gram hash order."""
    other_block_counts = _concat_buffers(
        answers.sort_by("partition")["elsewhere"], np.int64
    )
    return pa.table(
        {
            "block": answers["block"][:1],
            "elsewhere": [_compress_ints(other_block_counts)],
        }
    )


def _leave_one_out_counts(
    hashes: np.ndarray, doc_indices: np.ndarray, other_block_counts: np.ndarray
) -> np.ndarray:
    """Count how often each of a block's n-grams in one pass occurs outside its own document."""
    # A plain sort with the index packed into the low bits is fast, and gives the stable sort nearly sorted input.
    index_bits = len(hashes).bit_length()
    presorted = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    presorted = (presorted & (2**index_bits - 1)).astype(np.intp)
    sort_indices = presorted[np.argsort(hashes[presorted], kind="stable")]
    hashes, doc_indices = hashes[sort_indices], doc_indices[sort_indices]

    block_counts, doc_counts = (
        np.diff(find_run_starts(*key), append=len(hashes))
        for key in ([hashes], [hashes, doc_indices])
    )
    other_doc_counts = np.empty(len(hashes), np.int64)
    other_doc_counts[sort_indices] = np.repeat(
        block_counts + other_block_counts, block_counts
    ) - np.repeat(doc_counts, doc_counts)
    return other_doc_counts


def _score_block(
    block: pa.Table,
    answers: pa.Table,
    order: int,
    backoff: float,
    passes: int,
    corpus_words: int,
) -> pa.Table:
    doc_indices, hashes, is_complete = _extract_block_ngrams(block, order)
    counts = np.zeros(hashes.shape, np.int64)
    counts_by_pass = dict(zip(answers["pass"].to_pylist(), answers["elsewhere"]))
    for pass_index in range(passes):
        other_block_counts = (
            _decompress_ints(counts_by_pass[pass_index], np.int64)
            if pass_index in counts_by_pass
            else np.empty(0, np.int64)
        )
        flat_indices = np.flatnonzero(
            is_complete & _pass_mask(hashes, pass_index, passes)
        )
        counts.put(
            flat_indices,
            _leave_one_out_counts(
                hashes.take(flat_indices),
                doc_indices.take(flat_indices, mode="wrap"),
                other_block_counts,
            ),
        )

    lengths = block["lengths"][0].values.to_numpy().astype(np.int64)
    scores = (
        np.where(counts[0] > 0, counts[0], backoff)
        / np.maximum(corpus_words - lengths, 1)[doc_indices]
    )
    for context_length in range(1, order):
        scores[is_complete[context_length]] *= backoff
        match_indices = np.flatnonzero(counts[context_length])
        scores[match_indices] = (
            counts[context_length, match_indices]
            / counts[context_length - 1, match_indices - 1]
        )
    return pa.table(
        {
            "doc_id": block["doc_ids"][0].values,
            "n_words": lengths,
            "n_unseen_words": np.bincount(
                doc_indices[counts[0] == 0], minlength=len(lengths)
            ),
            "n_full_matches": np.bincount(
                doc_indices[counts[-1] > 0], minlength=len(lengths)
            ),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(lengths)
            ).astype(float),
        }
    )
