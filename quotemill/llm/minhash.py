"""Jaccard similarity checks, from cheapest to exact: MinHash LSH bands, odd sketches and full set comparison.

Odd sketches follow Mitzenmacher, Pagh and Pham, "Efficient Estimation for High Similarities
using Odd Sketches" (2014). Each MinHash sample flips one bit, so shared samples cancel out when two
sketches are XORed, leaving every bit available to measure the few samples that differ.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import (
    RaggedArray,
    bounded_ranges,
    random_odd_multipliers,
    lengths_to_offsets,
    splitmix64,
)

SKETCH_SAMPLES = 512
SKETCH_BITS = 512

# Maximum number of bands. The band index is stored in the low bits of each band key.
BAND_NUMBERS = 256

# Number of shingles permuted per block, sized to fit in the CPU cache.
_CACHED_SHINGLES = 1 << 16


class MinHashLSH:
    """Finds texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Up to ``max_band_samples`` MinHash samples are split into bands. Uses the longest, and thus most selective,
    bands for which a pair exactly at the threshold shares no band with probability at most ``miss_probability``.
    """

    def __init__(
        self,
        shingles: Callable[[pa.Array], RaggedArray],
        threshold: float,
        max_band_samples: int,
        miss_probability: float,
    ):
        if not 0 < threshold <= 1 or not 0 < miss_probability < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and the miss probability in (0, 1)"
            )
        self.shingles = shingles
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)
        self.bands, self.band_length = _choose_band_params(
            threshold, max_band_samples, miss_probability
        )
        self.max_distance = _max_sketch_distance(threshold)

    @property
    def band_samples(self) -> int:
        """Number of MinHash samples used across all bands."""
        return self.bands * self.band_length

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per signature and band."""
        banded = signatures[:, : self.band_samples].reshape(
            len(signatures), self.bands, self.band_length
        )
        keys = splitmix64(
            sum(
                banded[:, :, i] * multiplier
                for i, multiplier in enumerate(
                    random_odd_multipliers(self.band_length, 3)
                )
            )
        )
        return keys & ~np.uint64(BAND_NUMBERS - 1) | np.arange(
            self.bands, dtype=np.uint64
        )

    def confirm(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the candidates whose exact Jaccard similarity to ``query`` meets the threshold.

        All sets must be sorted and non-empty.
        """
        sizes = np.fromiter(map(len, candidates), np.int64, len(candidates))
        probes = np.concatenate(candidates)
        in_query = query.take(query.searchsorted(probes), mode="clip") == probes
        intersection_sizes = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return (
            intersection_sizes * self.threshold.denominator
            >= (len(query) + sizes - intersection_sizes) * self.threshold.numerator
        )


def compute_signatures(shingles: RaggedArray, num_samples: int) -> np.ndarray:
    """Compute each row's MinHash signature using ``num_samples`` permutations. Empty rows get all zeros."""
    multipliers = random_odd_multipliers(num_samples, seed=2).astype(np.uint32)
    hashes = (shingles.values >> np.uint64(32)).astype(np.uint32)
    non_empty_rows = np.flatnonzero(shingles.lengths)
    offsets = np.append(shingles.offsets[non_empty_rows], len(hashes))
    signatures = np.zeros((len(shingles), num_samples), np.uint32)
    for start, end in bounded_ranges(np.diff(offsets), _CACHED_SHINGLES):
        block = hashes[offsets[start] : offsets[end]]
        starts = offsets[start:end] - offsets[start]
        permuted = np.empty_like(block)
        min_hashes = np.empty((num_samples, end - start), np.uint32)
        for multiplier, sample in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(block, multiplier, out=permuted), starts, out=sample
            )
        signatures[non_empty_rows[start:end]] = min_hashes.T
    return signatures


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Hash each signature into a parity bitmap, packed as 64-bit words."""
    indexed_samples = signatures[:, :SKETCH_SAMPLES] | np.arange(
        SKETCH_SAMPLES, dtype=np.uint64
    ) << np.uint64(32)
    bit_indices = (splitmix64(indexed_samples) % np.uint64(SKETCH_BITS)).astype(
        np.int64
    )
    bit_indices += np.arange(len(signatures))[:, None] * SKETCH_BITS
    flip_counts = np.bincount(
        bit_indices.ravel(), minlength=len(signatures) * SKETCH_BITS
    )
    return (
        np.packbits(flip_counts & 1)
        .view(np.uint64)
        .reshape(len(signatures), SKETCH_BITS // 64)
    )


def sketch_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distance between sketches."""
    return np.bitwise_count(left ^ right).sum(axis=-1, dtype=np.int64)


def estimated_similarity(distance: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from a sketch distance."""
    parity_bias = np.maximum(1 - 2 * distance / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * SKETCH_SAMPLES) * np.log(parity_bias), 0)


def _max_sketch_distance(threshold: float) -> int:
    """Return the sketch distance five standard deviations above the mean for pairs exactly at the threshold."""
    expected_flips = 2 * SKETCH_SAMPLES * (1 - threshold)
    parity_bias = math.exp(-2 * expected_flips / SKETCH_BITS)
    sampling_variance = (
        parity_bias**2 * 4 * SKETCH_SAMPLES * threshold * (1 - threshold)
    )
    collision_variance = (
        SKETCH_BITS / 4 * (1 - parity_bias**2) - expected_flips * parity_bias**2
    )
    return math.ceil(
        SKETCH_BITS / 2 * (1 - parity_bias)
        + 5 * math.sqrt(sampling_variance + collision_variance)
    )


def _choose_band_params(
    threshold: float, num_samples: int, miss_probability: float
) -> tuple[int, int]:
    for band_length in range(num_samples, 0, -1):
        for num_bands in range(1, min(num_samples // band_length, BAND_NUMBERS) + 1):
            if (1 - threshold**band_length) ** num_bands <= miss_probability:
                return num_bands, band_length
    raise ValueError(
        f"{num_samples} samples cannot find similarity {threshold} with a miss probability of {miss_probability}"
    )
