"""Convert texts to sets of hashed word or character shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm.arrays import (
    RaggedArray,
    code_points,
    hash_strings,
    random_odd_multipliers,
    lengths_to_offsets,
    splitmix64,
    split_words,
)


def word_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Return a 64-bit hash for each window of ``size`` consecutive words, after ASCII lowercasing."""
    vocabulary, words = split_words(pc.ascii_lower(texts))
    return _build_shingles(
        RaggedArray(hash_strings(vocabulary)[words.values], words.offsets), size
    )


def character_shingles(texts: pa.Array, size: int) -> RaggedArray:
    """Return a 64-bit hash for each window of ``size`` consecutive code points."""
    characters = code_points(texts)
    return _build_shingles(
        RaggedArray(np.add(characters.values, 1, dtype=np.uint64), characters.offsets),
        size,
    )


def unique_shingles(shingles: np.ndarray) -> np.ndarray:
    """Return the distinct shingles in ascending order."""
    sorted_shingles = np.sort(shingles)
    is_first = np.ones(len(sorted_shingles), bool)
    np.not_equal(sorted_shingles[1:], sorted_shingles[:-1], out=is_first[1:])
    return sorted_shingles[is_first]


def _build_shingles(tokens: RaggedArray, size: int) -> RaggedArray:
    """Hash each window of ``size`` tokens. Empty rows produce no shingles; short rows are zero-padded to make one."""
    non_empty = tokens.lengths > 0
    padding = np.maximum(size - tokens.lengths, 0) * non_empty
    values = (
        np.insert(tokens.values, np.repeat(tokens.offsets[1:], padding), 0)
        if padding.any()
        else tokens.values
    )
    lengths = tokens.lengths + padding

    hashes = np.zeros(max(len(values) - size + 1, 0), np.uint64)
    for offset, multiplier in enumerate(random_odd_multipliers(size, seed=1)):
        hashes += values[offset : offset + len(hashes)] * multiplier
    within_row = np.ones(len(values), bool)
    within_row[np.cumsum(lengths)[non_empty, None] - np.arange(1, size)] = False
    return RaggedArray(
        splitmix64(hashes[within_row[: len(hashes)]]),
        lengths_to_offsets((lengths - size + 1) * non_empty),
    )
