"""Vectorized text processing for Python tasks, so that operators avoid Python loops over words or characters."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

import footfall
from footfall.sources.storage import Location, ScratchDir

# Fibonacci hashing multiplier (the golden ratio's first 64 fractional bits). It mixes its input into the high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_PACKAGE_ARCHIVE = "footfall-tasks.zip"

BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def configure_python_tasks(spark: SparkSession) -> None:
    """Ship the package to executors, and cap the Arrow batch size unless the session already sets a limit.

    A batch sent to a Python worker is held in several copies, all off-heap. The limit is not restored afterwards
    because operator results are evaluated lazily.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package as a zip so that Python tasks can import it on executors where it is not installed."""
    if any(file.endswith(_PACKAGE_ARCHIVE) for file in spark.sparkContext.listFiles):
        return
    package_dir = Path(footfall.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    target = Location(spark, ScratchDir(spark, "code") / _PACKAGE_ARCHIVE)
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.qualified_uri)


def split_batch_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most ``max_bytes`` plus one text, to bound memory usage."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts = np.unique(
        (np.cumsum(lengths) - lengths) // max_bytes, return_index=True
    )
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(int(start), int(end))
    _release_unused_memory()


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers are reused and would otherwise hold peak memory while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment ID, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((values.itemsize * offsets).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class Words(NamedTuple):
    """A flattened array of the words in a batch of texts, with the word count of each text."""

    words: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            pc.list_value_length(word_lists).fill_null(0).to_numpy(),
        )

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words and return the dictionary and indices."""
        encoded = self.words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


def padded_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each string with a space on both sides, and return all code points and the string index of each."""
    if not len(texts):
        return np.empty(0, np.uint32), np.empty(0, np.int32)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts), pa.scalar("  ", texts.type)
    )[0].as_py()
    code_points = np.frombuffer(f" {joined} ".encode("utf-32-le"), "<u4")
    return code_points, lengths_to_segment_ids(pc.utf8_length(texts).to_numpy() + 2)


def hash_ngrams(
    symbols: np.ndarray, segment_ids: np.ndarray, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to ``max_n``, yield the hash of the n-gram ending at each position and a mask of complete n-grams.

    N-grams near the start of a segment are incomplete, and their hashes cover only that segment's symbols. The hashes
    have the same dtype as ``symbols``, which must be unsigned 32-bit or 64-bit integers.
    """
    bit_width = 8 * symbols.itemsize
    same_segment = segment_ids[1:] == segment_ids[:-1]
    hashes = np.zeros_like(symbols)
    is_complete = np.ones(len(symbols), bool)
    for _ in range(max_n):
        previous_hashes, hashes = hashes, symbols.copy()
        hashes[1:] += previous_hashes[:-1] * same_segment
        hashes *= symbols.dtype.type(_HASH_MULTIPLIER >> (64 - bit_width))
        hashes ^= hashes >> (bit_width // 2)
        yield hashes, is_complete
        is_complete = np.concatenate(
            [np.zeros_like(is_complete[:1]), is_complete[:-1] & same_segment]
        )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any of the equal-length columns changes value, including index 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


class SparseRows(NamedTuple):
    """A sparse matrix in CSR format. Row i spans ``offsets[i]`` to ``offsets[i + 1]`` in ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, row_count: int, column_bits: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_keys = rows.astype(
            np.uint32 if row_count << column_bits <= 2**32 else np.uint64
        )
        packed_keys <<= column_bits
        packed_keys |= columns
        packed_keys.sort()
        starts = find_run_starts(packed_keys)
        unique_keys = packed_keys[starts]
        offsets = np.searchsorted(
            unique_keys >> column_bits,
            np.arange(row_count + 1, dtype=packed_keys.dtype),
        )
        counts = np.diff(starts, append=len(packed_keys)).astype(np.float32)
        return cls(
            offsets, (unique_keys & (2**column_bits - 1)).astype(np.int32), counts
        )

    def plus(self, other: "SparseRows") -> "SparseRows":
        """Return the element-wise sum of two matrices with the same number of rows."""
        rows = np.concatenate(
            [
                lengths_to_segment_ids(np.diff(matrix.offsets))
                for matrix in (self, other)
            ]
        )
        columns = np.concatenate([self.columns, other.columns])
        values = np.concatenate([self.values, other.values])
        order = np.lexsort((columns, rows))
        starts = find_run_starts(rows[order], columns[order])
        offsets = np.searchsorted(rows[order[starts]], np.arange(len(self.offsets)))
        return SparseRows(
            offsets, columns[order[starts]], np.add.reduceat(values[order], starts)
        )

    def sums(self, entries: np.ndarray) -> np.ndarray:
        """Return the row sums of ``entries``, which has one element per stored value."""
        is_nonempty = np.diff(self.offsets) > 0
        row_sums = np.zeros(len(is_nonempty), entries.dtype)
        row_sums[is_nonempty] = np.add.reduceat(entries, self.offsets[:-1][is_nonempty])
        return row_sums

    def divided(self, divisors: np.ndarray) -> "SparseRows":
        """Divide each row by the corresponding element of ``divisors``."""
        return self._replace(
            values=self.values / np.repeat(divisors, np.diff(self.offsets))
        )

    def each(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the column indices and values of each row."""
        for start, end in zip(self.offsets, self.offsets[1:]):
            yield self.columns[start:end], self.values[start:end]
