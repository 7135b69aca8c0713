"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 3-grams. Training vectors are
clustered per language, so that a language with several written forms is not averaged into a single centroid. A text is
assigned the language of the centroid with the highest cosine similarity, and is rejected if that similarity is too low.
"""

import sys
import unicodedata
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from footfall.llm.batches import (
    SparseRows,
    hash_ngrams,
    lengths_to_offsets,
    padded_code_points,
    split_batch_by_bytes,
    configure_python_tasks,
)
from footfall.llm.documents import sample_training_documents, sanitized_text

UNDETERMINED = "und"
LONGEST_NGRAM = 3
BUCKET_BITS = 16

# One unusual word can move a short text far from every centroid, so the rejection threshold is relaxed for short
# texts. It is halved at this number of distinct n-grams.
SHORT_TEXT_NGRAMS = 300

_PORTION_BYTES = 2**17
_CHARACTERS_AT_ONCE = 2**19
_CLUSTERING_PASSES = 10
_SPACE = ord(" ")


class LanguageModel(NamedTuple):
    """N-gram ``idf`` weights and ``centroids``, each with its language and that language's median cosine similarity."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    usual_cosines: np.ndarray


def train_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    max_documents: int = 4000,
    max_bytes: int = 2**24,
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a sample of at most ``max_documents`` rows and ``max_bytes`` bytes.

    The sample is balanced across languages. Rows with a null language or no letters are ignored.
    """
    label = when(sanitized_text().rlike(r"\p{L}"), col("lang").cast("string"))
    sample = (
        sample_training_documents(docs, label, max_documents, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    counts_by_language = {}
    for language in sorted(sample["label"].unique().to_pylist()):
        texts = sample.filter(pc.field("label") == language)["text"].combine_chunks()
        counts_by_language[language] = _stack_sparse_rows(
            [
                _count_ngrams(texts[batch_slice])
                for batch_slice in split_batch_by_bytes(texts, _PORTION_BYTES)
            ]
        )

    doc_freq = np.zeros(2**BUCKET_BITS)
    for counts in counts_by_language.values():
        doc_freq += np.bincount(counts.columns, minlength=len(doc_freq))
    idf = (np.log((1 + len(sample)) / (1 + doc_freq)) + 1).astype(np.float32)

    centroids = []
    languages = []
    median_similarities = []
    for language, counts in counts_by_language.items():
        vectors = _to_normalized_tfidf(counts, idf)
        language_centroids = _fit_spherical_kmeans(vectors, centroids_per_language)
        centroids.extend(language_centroids)
        languages.extend([language] * len(language_centroids))
        median_similarities.extend(
            [np.median(_cosine_similarities(vectors, language_centroids).max(axis=0))]
            * len(language_centroids)
        )
    return LanguageModel(
        idf, np.array(centroids, np.float32), languages, np.array(median_similarities)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_closeness: float = 0.5
) -> DataFrame:
    """Add the predicted language as ``lang_pred``, its cosine similarity as ``score``, and a ``rejected`` flag.

    A text is rejected if its score is below ``min_closeness`` times the language's median similarity. This threshold
    decreases smoothly for short texts. Ties go to the language that sorts first. A text that is null or has no letters
    is labeled ``und`` with score 0 and rejected. A model with no languages labels every text ``und`` but does not
    reject texts that contain letters. Predictions depend only on the text, so ids and duplicate rows have no effect.
    """
    configure_python_tasks(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def identify(texts: pa.Array) -> pa.Array:
        batch_slices = split_batch_by_bytes(texts, _PORTION_BYTES)
        return pa.concat_arrays(
            [
                _predict_languages(
                    texts[batch_slice], broadcast_model.value, min_closeness
                )
                for batch_slice in batch_slices
            ]
        )

    prediction = identify(sanitized_text())
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "rejected")}
    )


def _predict_languages(
    texts: pa.Array, model: LanguageModel, min_closeness: float
) -> pa.StructArray:
    has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    languages = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    rejected = ~has_letters
    if model.languages:
        vectors = _to_normalized_tfidf(
            _count_ngrams(texts.filter(has_letters)), model.idf
        )
        similarities = _cosine_similarities(vectors, model.centroids)
        nearest = similarities.argmax(axis=0)
        num_ngrams = np.diff(vectors.offsets)
        threshold = (
            min_closeness
            * model.usual_cosines[nearest]
            * num_ngrams
            / (num_ngrams + SHORT_TEXT_NGRAMS)
        )
        languages[has_letters] = np.array(model.languages, object)[nearest]
        scores[has_letters] = similarities.max(axis=0).clip(0, 1)
        rejected[has_letters] = scores[has_letters] < threshold
    columns = [pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "rejected"])


@cache
def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that keeps letters and combining marks and maps everything else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_letter_or_mark = np.fromiter(
        (
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(len(code_points))
        ),
        bool,
    )
    return np.where(is_letter_or_mark, code_points, np.uint32(_SPACE))


def _count_ngrams(texts: pa.Array) -> SparseRows:
    """Count each text's n-grams in chunks, because n-grams use many times more memory than the text itself."""
    code_points, doc_indices = padded_code_points(pc.utf8_lower(texts))

    def count_chunk(start: int) -> SparseRows:
        overlap = min(start, LONGEST_NGRAM - 1)
        chunk = slice(start - overlap, start + _CHARACTERS_AT_ONCE)
        return _count_chunk_ngrams(
            code_points[chunk], doc_indices[chunk], overlap, len(texts)
        )

    return reduce(
        SparseRows.plus,
        map(count_chunk, range(0, max(len(code_points), 1), _CHARACTERS_AT_ONCE)),
    )


def _count_chunk_ngrams(
    code_points: np.ndarray, doc_indices: np.ndarray, overlap: int, text_count: int
) -> SparseRows:
    """Count the n-grams that end after the first ``overlap`` characters."""
    code_points = _build_letter_table().take(code_points)
    is_letter = code_points != _SPACE
    rows, buckets, is_informative = [], [], is_letter
    for hashes, is_complete in hash_ngrams(code_points, doc_indices, LONGEST_NGRAM):
        mask = is_complete & is_informative
        mask[:overlap] = False
        rows.append(doc_indices[mask])
        buckets.append(hashes[mask] >> (32 - BUCKET_BITS))
        # Longer n-grams may end in the space after a word, but consecutive spaces carry no language signal.
        is_informative = is_letter | np.roll(is_letter, 1)
    return SparseRows.counting(
        np.concatenate(rows), np.concatenate(buckets), text_count, BUCKET_BITS
    )


def _stack_sparse_rows(parts: list[SparseRows]) -> SparseRows:
    offsets, columns, values = zip(*parts)
    lengths = np.concatenate([np.diff(part_offsets) for part_offsets in offsets])
    return SparseRows(
        lengths_to_offsets(lengths), np.concatenate(columns), np.concatenate(values)
    )


def _to_normalized_tfidf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    tfidf = counts._replace(
        values=(1 + np.log(counts.values)) * idf.take(counts.columns)
    )
    return tfidf.divided(np.sqrt(tfidf.sums(tfidf.values**2)))


def _cosine_similarities(vectors: SparseRows, centroids: np.ndarray) -> np.ndarray:
    """Return a cosine similarity matrix with one row per centroid and one column per vector."""
    columns = vectors.columns.astype(np.intp)
    return np.array(
        [
            vectors.sums(centroid.take(columns) * vectors.values)
            for centroid in centroids
        ]
    )


def _fit_spherical_kmeans(vectors: SparseRows, num_clusters: int) -> np.ndarray:
    """Fit spherical k-means centroids from a round-robin initial assignment. Empty clusters are dropped."""
    lengths = np.diff(vectors.offsets)
    assignments = np.arange(len(lengths)) % num_clusters
    for _ in range(_CLUSTERING_PASSES):
        flat_indices = np.repeat(assignments << BUCKET_BITS, lengths) + vectors.columns
        sums = np.bincount(
            flat_indices, vectors.values, num_clusters << BUCKET_BITS
        ).reshape(num_clusters, -1)[np.unique(assignments)]
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(min=1e-12)
        ).astype(np.float32)
        assignments = _cosine_similarities(vectors, centroids).argmax(axis=0)
    return centroids
