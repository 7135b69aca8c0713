"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Whitespace

from footfall.llm.batches import (
    Words,
    to_binary_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    split_batch_by_bytes,
    configure_python_tasks,
    hash_words,
)
from footfall.llm.documents import document_id, sanitized_text

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_MAX_BATCH_BYTES = 2**21
_WORD_CACHE_SIZE = 2**19
_BYTES_PER_WORD = 64

# A plain word consists of Latin letters, optionally followed by trailing punctuation.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = ".,;:!?#$%&*)"

# Detects whether token ids depend on whitespace, adjacent words, or a plain word's case and punctuation.
_PROBE_TEXT = f" It's 12 o'clock,\tisn't it?\n\nÉté,  ΟΔΟΣ\r\n. . Of THE\x0b3\x0c4 {_LATIN_LETTERS}{_TRAILING_PUNCTUATION} "


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it into pieces of ``max_length`` ids. The last may be shorter.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file, which only needs to exist on the driver.
    Each row has the ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and its
    ``ids`` as little-endian uint32 values. Null or empty text yields a single piece containing only ``eos_id``.
    """
    configure_python_tasks(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _get_encoder(definition.value)
        for batch in batches:
            for row_slice in split_batch_by_bytes(batch["text"], _MAX_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][row_slice])
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    np.insert(ids, offsets[1:], eos_id),
                    np.diff(offsets) + 1,
                    max_length,
                )

    return docs.select(document_id(), sanitized_text().alias("text")).mapInArrow(
        tokenize, PIECE_SCHEMA
    )


class CachingEncoder:
    """A tokenizer wrapper that caches the token ids of frequent words for a large speedup.

    Word-level caching is exact for case-insensitive tokenizers that encode words and punctuation independently. Other
    tokenizers fail the probe check and fall back to encoding full texts.
    """

    def __init__(self, definition: str, remembered_words: int = _WORD_CACHE_SIZE):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered_words = remembered_words
        pre_tokenizer = self._tokenizer.pre_tokenizer or Whitespace()
        self._model_letters = {
            ord(letter): pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in _LATIN_LETTERS
        }
        empty_words = pa.array([], pa.large_string())
        self._remember(
            empty_words, self._encode_each(empty_words), np.empty(0, np.int64)
        )
        probe = pa.array(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in self._tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        self._by_word = self._encode_by_word(probe).equals(self._encode_each(probe))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and each text's offset into it."""
        ids = self._encode_by_word(texts) if self._by_word else self._encode_each(texts)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        distinct_words, word_indices = words.encoded()
        parts = Words.of(_normalize_words(distinct_words))
        distinct_parts, part_indices = parts.encoded()
        ids_by_word = _concat_list_groups(
            self._recall(distinct_parts.cast(pa.large_string())).take(part_indices),
            parts.lengths,
        )
        return _concat_list_groups(ids_by_word.take(word_indices), words.lengths)

    def _remember(
        self, words: pa.Array, ids: pa.ListArray, use_counts: np.ndarray
    ) -> None:
        hashes = hash_words(words)
        self._words, self._ids, self._uses = words, ids, use_counts
        self._hashes, self._places = np.sort(hashes), np.argsort(hashes)

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the ids of distinct words by hash. Hits are verified by bytes; misses are encoded and cached."""
        hashes = hash_words(words)
        indices = np.zeros(len(words), np.int64)
        misses = np.arange(len(words))
        if len(self._words):
            indices = self._places.take(self._hashes.searchsorted(hashes), mode="clip")
            misses = np.flatnonzero(
                pc.not_equal(self._words.take(indices), words).to_numpy(
                    zero_copy_only=False
                )
            )
        misses = misses[np.argsort(hashes[misses])]
        indices[misses] = len(self._words) + np.arange(len(misses))
        insert_at = self._hashes.searchsorted(hashes[misses])
        self._hashes, self._places = np.insert(
            self._hashes, insert_at, hashes[misses]
        ), np.insert(self._places, insert_at, indices[misses])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, self._learn(words.take(misses))])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[indices] += 1
        ids = self._ids.take(indices)
        self._forget_rare_words()
        return ids

    def _learn(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Plain words need no normalization or pre-tokenization and go directly to the model."""
        is_plain = pc.match_substring_regex(
            words, f"^[{_LATIN_LETTERS.lower()}]+$"
        ).to_numpy(zero_copy_only=False)
        tokenize = self._tokenizer.model.tokenize
        model_inputs = (
            word.translate(self._model_letters)
            for word in words.filter(is_plain).to_numpy(zero_copy_only=False)
        )
        plain_ids = _to_id_list_array(
            [[token.id for token in tokenize(word)] for word in model_inputs]
        )
        original_order = np.argsort(np.argsort(~is_plain, kind="stable"))
        return pa.concat_arrays(
            [plain_ids, self._encode_each(words.filter(~is_plain))]
        ).take(original_order)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False)
        return _to_id_list_array(
            [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in strings
            ]
        )

    def _forget_rare_words(self) -> None:
        """When the cache is full, keep the half with the most uses per unit size. Long words count as several entries."""
        if (
            len(self._words) + self._words.nbytes / _BYTES_PER_WORD
            > 2 * self._remembered_words
        ):
            entry_sizes = 1 + pc.binary_length(self._words).to_numpy() / _BYTES_PER_WORD
            ranked = np.argsort(-self._uses / entry_sizes)
            retained = ranked[np.cumsum(entry_sizes[ranked]) <= self._remembered_words]
            self._remember(
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> CachingEncoder:
    """Return one shared encoder per Python worker so that its word cache is reused across tasks."""
    return CachingEncoder(definition)


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and add a space before trailing punctuation so that variants share a cache entry."""
    stems = pc.utf8_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
    punctuation = pc.utf8_ltrim(words, _LATIN_LETTERS)
    is_plain = pc.match_substring_regex(
        words, f"^[{_LATIN_LETTERS}]+[{_TRAILING_PUNCTUATION}]*$"
    )
    return pc.if_else(
        is_plain,
        pc.binary_join_element_wise(stems, punctuation, pa.scalar(" ", words.type)),
        words,
    )


def _to_id_list_array(id_lists: list[list[int]]) -> pa.ListArray:
    return pa.array(id_lists, pa.list_(pa.uint32()))


def _concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each group of consecutive lists into a single list."""
    return pa.ListArray.from_arrays(
        lists.offsets.take(lengths_to_offsets(group_sizes)), lists.values
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-lengths // max_length)
    doc_indices = lengths_to_segment_ids(piece_counts)
    piece_indices = (
        np.arange(len(doc_indices)) - lengths_to_offsets(piece_counts)[doc_indices]
    )
    piece_lengths = np.minimum(
        lengths[doc_indices] - piece_indices * max_length, max_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": piece_lengths,
            "ids": to_binary_array(
                ids.astype("<u4"), lengths_to_offsets(piece_lengths)
            ),
        }
    )
