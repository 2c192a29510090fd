"""NumPy and Arrow helpers for processing a batch of texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self, start: int, end: int) -> RaggedArray:
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        offsets = self.offsets[start : end + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal keys, beginning with 0."""
    changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[len(keys[0]) > 0], changed]))


def bounded_ranges(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive ranges with total weight at most ``max_weight``. An oversized item gets its own range."""
    prefix_sums = lengths_to_offsets(weights)
    start = 0
    while start < len(weights):
        end = max(
            int(
                np.searchsorted(
                    prefix_sums, prefix_sums[start] + max_weight, side="right"
                )
            )
            - 1,
            start + 1,
        )
        yield start, end
        start = end


def bounded_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 2560
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, keeping task memory usage independent of Spark's batch size."""
    for start, end in bounded_ranges(pc.binary_length(texts).to_numpy(), max_bytes):
        yield from (
            texts[offset : min(offset + max_rows, end)]
            for offset in range(start, end, max_rows)
        )


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Tokenize on ASCII whitespace and return the vocabulary and each text's indices into it."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    non_empty = pc.greater(pc.binary_length(words), 0)
    if non_empty.false_count:
        words = words.filter(non_empty)
        offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[offsets]
    encoded = words.dictionary_encode()
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)


def code_points(texts: pa.Array) -> RaggedArray:
    """Return the Unicode code points of each text."""
    utf32_bytes = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
    return RaggedArray(
        np.frombuffer(utf32_bytes, "<u4"),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function for 64-bit integers."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def random_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate pseudo-random odd 64-bit multipliers, reproducible across machines and NumPy versions."""
    return splitmix64(np.arange(1, count + 1) + (seed << 32)) | np.uint64(1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def to_binary(rows: RaggedArray | np.ndarray) -> pa.Array:
    """Serialize each matrix or ragged array row to binary, which Spark transfers much faster than an array column."""
    if isinstance(rows, np.ndarray):
        rows = RaggedArray(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])
    buffers = [
        None,
        pa.py_buffer(rows.offsets * rows.values.itemsize),
        pa.py_buffer(rows.values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array | pa.ChunkedArray, dtype: str) -> RaggedArray:
    """Deserialize a binary column produced by ``to_binary`` into a ragged array."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return RaggedArray(values, (offsets - offsets[0]) // values.itemsize)


def matrix_from_binary(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """Deserialize a binary column into a matrix with one row per value. All values must have the same length."""
    return from_binary(column, dtype).values.reshape(len(column), -1)
