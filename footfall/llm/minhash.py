"""Shingling, MinHash signatures and the task-local comparisons used by near-duplicate search."""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.batches import (
    Words,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_segment_ids,
    find_run_starts,
    hash_words,
)

# Number of shingles per batch when computing signatures, sized to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 2**15


class MinHashConfig(NamedTuple):
    """Similarity threshold and signature settings for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. Signatures have ``coordinates`` values. The false negative rate is at most ``miss_rate`` for pairs
    exactly at the threshold, and far lower for more similar pairs.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The largest number of matching coordinates that can be required without exceeding ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            1, sum(probability <= self.miss_rate for probability in binomial_cdf)
        )

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator()

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A text shorter than a shingle counts as one."""
        words = Words.of(pc.ascii_lower(texts))
        vocabulary, indices = words.encoded()
        word_hashes = hash_words(vocabulary).take(indices)
        *_, (hashes, _) = hash_ngrams(
            word_hashes, lengths_to_segment_ids(words.lengths), self.shingle_words
        )
        hashes = hashes.view(np.int64)
        offsets = lengths_to_offsets(words.lengths).tolist()
        sets = []
        for start, end in zip(offsets, offsets[1:]):
            sorted_hashes = np.sort(
                hashes[max(start, min(start + self.shingle_words, end) - 1) : end]
            )
            sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set with its minimum hash under each permutation. Empty sets get the maximum hash."""
        multipliers = (
            np.random.default_rng(0).integers(
                2**64, size=self.coordinates, dtype=np.uint64
            )
            | 1
        )
        shingles = np.concatenate(sets).view(np.uint64)
        set_indices = lengths_to_segment_ids([len(shingle_set) for shingle_set in sets])
        min_hashes = np.full((self.coordinates, len(sets)), 2**64 - 1, np.uint64)
        for batch_start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _SHINGLE_BATCH_SIZE)
            starts, batch = (
                find_run_starts(set_indices[batch_slice]),
                shingles[batch_slice],
            )
            batch_set_indices, permuted = set_indices[batch_slice][
                starts
            ], np.empty_like(batch)
            batch_min_hashes = [
                np.minimum.reduceat(
                    np.multiply(batch, multiplier, out=permuted), starts
                )
                for multiplier in multipliers
            ]
            min_hashes[:, batch_set_indices] = np.minimum(
                min_hashes[:, batch_set_indices], batch_min_hashes
            )
        return min_hashes.T.astype(np.int64, "C")


def meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> bool:
    """Return whether two sorted, non-empty sets have a Jaccard similarity of at least ``threshold``."""
    intersection_size = int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )
    return (
        intersection_size * threshold.denominator
        >= (len(left) + len(right) - intersection_size) * threshold.numerator
    )


def skip_merge(
    signatures: np.ndarray,
    suffix_mask: np.ndarray,
    eligible_pairs: np.ndarray,
    min_collisions: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member of a posting list together with its matches among ``eligible_pairs``.

    ``suffix_mask`` marks each member's coordinates from this list onward, ordered by ascending value frequency. A pair
    is assigned to the first list in which it collides, so all its collisions must lie in both members' suffixes. Pairs
    with too few shared suffix coordinates are pruned without comparison. For the rest, collisions are looked up in the
    signatures instead of scanning the longer posting lists.
    """
    suffix_matrix = suffix_mask.astype(np.float32)
    candidate_mask = eligible_pairs & (
        suffix_matrix @ suffix_matrix.T >= min_collisions
    )
    for member in np.flatnonzero(candidate_mask.any(axis=1)):
        candidates = np.flatnonzero(candidate_mask[member])
        collisions = signatures[candidates] == signatures[member]
        has_earlier_collision = (collisions & ~suffix_mask[member]).any(axis=1)
        matches = candidates[
            (collisions.sum(axis=1) >= min_collisions) & ~has_earlier_collision
        ]
        if len(matches):
            yield member, matches
