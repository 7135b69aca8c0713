"""A quality classifier based on supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Each word and each of its character 3- to 5-grams is hashed to a learned embedding. The embeddings are mean-pooled per
text, and a softmax layer maps the result to probabilities for the poor and good classes. Mean pooling does not capture
repetition, so each repeated word trigram adds an extra feature, which maps to a dedicated embedding.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from footfall.llm.batches import (
    SparseRows,
    Words,
    hash_ngrams,
    lengths_to_segment_ids,
    padded_code_points,
    split_batch_by_bytes,
    configure_python_tasks,
    hash_words,
)
from footfall.llm.documents import (
    document_id,
    materialize,
    sample_training_documents,
    sanitized_text,
)
from footfall.operators.skew import skew_join

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 5
BUCKET_BITS = 18

_REPEAT_BUCKET = 0
_SCORING_BYTES, _TRAINING_BYTES = 2**21, 2**18


class QualityModel(NamedTuple):
    """One embedding per hash bucket, plus the softmax weights and biases for the poor and good classes."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_bytes: int = 2**24,
    dimensions: int = 8,
    epochs: int = 5,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit the model with stochastic gradient descent on a sample capped at ``max_documents`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for poor). Other values and null ids are ignored.
    Conflicting labels for an id are resolved by majority vote, with ties counted as good. The sample is class-balanced,
    and the biases are then corrected to the class priors across all labels. Without labels, every text scores 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
    doc_labels = valid_labels.groupBy(document_id()).agg(
        (avg("quality") >= 0.5).cast("int").alias("quality")
    )
    doc_labels = materialize(
        doc_labels.join(docs.select(document_id()).distinct(), "doc_id"),
        good=F.sum("quality"),
    )
    n_good = doc_labels.measures["good"] or 0

    # Sample ids first so the labels can be broadcast, which avoids shuffling the texts.
    sample_key = xxhash64("doc_id")
    by_class = [
        doc_labels.rows.filter(col("quality") == label)
        .orderBy(sample_key)
        .limit(max_documents)
        for label in (0, 1)
    ]
    labelled = skew_join(
        docs.select(document_id(), "text"),
        broadcast(by_class[0].union(by_class[1])),
        ["doc_id"],
    )
    with materialize(labelled) as texts:
        sample = (
            sample_training_documents(
                texts.rows, col("quality"), max_documents, max_bytes
            )
            .toArrow()
            .sort_by("draw")
        )

    targets = sample["label"].to_numpy()
    examples = list(_iter_feature_frequencies(sample["text"].combine_chunks()))
    model = _fit_sgd(
        examples,
        targets,
        dimensions,
        epochs,
        learning_rate,
        np.random.default_rng(seed),
    )
    true_counts = np.array([doc_labels.count - n_good, n_good])
    sample_counts = np.bincount(targets, minlength=2)
    return model._replace(
        biases=model.biases + np.log((true_counts + 1) / (sample_counts + 1))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the text is good.

    A null or empty text maps to the zero vector, so its score depends only on the biases. Only the text is read, so ids
    and duplicate rows do not affect the result.
    """
    configure_python_tasks(docs.sparkSession)
    # The output layer is linear, so it can be applied once per embedding instead of to each text's mean.
    bucket_logits = docs.sparkSession.sparkContext.broadcast(
        (model.embeddings @ model.weights).T.astype(float, "C")
    )
    biases = model.biases

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        logits = [
            _mean_logits(texts[chunk], bucket_logits.value)
            for chunk in split_batch_by_bytes(texts, _SCORING_BYTES)
        ]
        return pa.array(_softmax(np.concatenate(logits) + biases)[:, 1])

    return docs.withColumn("score", score_texts(sanitized_text()))


def _extract_subword_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's features as parallel arrays of word indices and hash buckets."""
    code_points, segment_ids = padded_code_points(words)
    word_indices = [np.arange(len(words), dtype=np.int32)]
    buckets = [(hash_words(words) >> (64 - BUCKET_BITS)).astype(np.uint32)]
    for hashes, is_complete in islice(
        hash_ngrams(code_points, segment_ids, LONGEST_NGRAM), SHORTEST_NGRAM - 1, None
    ):
        word_indices.append(segment_ids[is_complete])
        buckets.append(hashes[is_complete] >> (32 - BUCKET_BITS))
    return np.concatenate(word_indices), np.maximum(
        np.concatenate(buckets), _REPEAT_BUCKET + 1
    )


def _count_repeated_trigrams(vocab_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the repeated word trigrams in each text, excluding first occurrences."""
    text_ids = lengths_to_segment_ids(lengths)
    *_, (trigrams, _) = hash_ngrams(vocab_ids.astype(np.uint64) + 1, text_ids, 3)
    text_id_bits = len(lengths).bit_length()
    packed_keys = np.sort(trigrams << text_id_bits | text_ids.astype(np.uint64))
    duplicates = packed_keys[1:][packed_keys[1:] == packed_keys[:-1]]
    return np.bincount(
        (duplicates & (2**text_id_bits - 1)).astype(np.intp), minlength=len(lengths)
    )


def _iter_feature_frequencies(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct feature buckets and their relative frequencies."""
    for chunk in split_batch_by_bytes(texts, _TRAINING_BYTES):
        words = Words.of(texts[chunk])
        word_indices, buckets = _extract_subword_features(words.words)
        repeat_rows = lengths_to_segment_ids(
            _count_repeated_trigrams(words.encoded()[1], words.lengths)
        )
        rows = np.concatenate(
            [lengths_to_segment_ids(words.lengths)[word_indices], repeat_rows]
        )
        buckets = np.concatenate(
            [buckets, np.full(len(repeat_rows), _REPEAT_BUCKET, np.uint32)]
        )
        counts = SparseRows.counting(rows, buckets, len(words.lengths), BUCKET_BITS)
        yield from counts.divided(counts.sums(counts.values)).each()


def _mean_logits(texts: pa.Array, bucket_logits: np.ndarray) -> np.ndarray:
    """Average the logits over each text's features, extracting features only once per distinct word."""
    words = Words.of(texts)
    vocabulary, vocab_ids = words.encoded()
    word_indices, buckets = _extract_subword_features(vocabulary)
    text_ids = lengths_to_segment_ids(words.lengths)
    repeat_counts = _count_repeated_trigrams(vocab_ids, words.lengths)

    def sum_per_text(feature_values: np.ndarray | None) -> np.ndarray:
        return np.bincount(
            text_ids,
            np.bincount(word_indices, feature_values).take(vocab_ids),
            len(texts),
        )

    sums = [
        sum_per_text(logits.take(buckets)) + repeat_counts * logits[_REPEAT_BUCKET]
        for logits in bucket_logits
    ]
    return (np.array(sums) / np.maximum(sum_per_text(None) + repeat_counts, 1)).T


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    dimensions: int,
    epochs: int,
    learning_rate: float,
    rng: np.random.Generator,
) -> QualityModel:
    """Minimise cross-entropy one example at a time, decaying the learning rate linearly to 0."""
    embeddings = np.zeros((2**BUCKET_BITS, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        buckets, frequencies = examples[index]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        error = _softmax(mean @ weights + biases)
        error[targets[index]] -= 1
        error *= learning_rate * (1 - step / len(order))
        # Divide by the squared norm of the frequencies so the mean embedding moves equally for long and short texts.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), weights @ error
        )
        weights -= np.outer(mean, error)
        biases -= error
    return QualityModel(embeddings, weights, biases)
