"""Plan sequence packing using only the histogram of chunk lengths.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The cost
depends on the context length, not on the number of documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A combination of chunk lengths used by ``repeats`` sequences. ``solved`` is false for greedy patterns."""

    lengths: tuple[int, ...]
    repeats: int
    solved: bool


def plan_patterns(
    histogram: np.ndarray, depth: int = 3, classes: int = 512
) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[n]`` chunks of each length ``n``.

    The context window is ``len(histogram) - 1``. Lengths are rounded up to one of ``classes`` size classes, and
    all combinations of at most ``depth`` sizes that fill the window are enumerated. Non-negative least squares
    gives their repeat counts, which are rounded and filled with actual chunks. The remainder is packed greedily.

    Each pattern either exhausts one of at most ``classes`` repeat counts or leaves fewer chunks of some length
    than fit in a window, so any corpus yields at most about ``window * ln(window)`` patterns.
    """
    window = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    bin_width = math.ceil(window / classes)
    capacity = window // bin_width
    size_counts = np.append(
        0,
        remaining[1 : capacity * bin_width + 1]
        .reshape(capacity, bin_width)
        .sum(axis=1),
    )
    combinations = np.array(
        [
            sizes + (0,) * (depth - len(sizes))
            for sizes in _enumerate_size_combinations(capacity, capacity, depth)
        ]
    )
    repeats = solve_repeat_counts(combinations, size_counts)

    patterns = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pending_repeats = round(repeats[index])
        while pending_repeats and (
            lengths := _select_chunk_lengths(combinations[index], bin_width, remaining)
        ):
            patterns.append(
                PackingPattern(
                    lengths,
                    _consume_lengths(lengths, remaining, pending_repeats),
                    solved=True,
                )
            )
            pending_repeats -= patterns[-1].repeats
    while lengths := _greedy_fill(remaining, window):
        patterns.append(
            PackingPattern(
                lengths, _consume_lengths(lengths, remaining, math.inf), solved=False
            )
        )
    return patterns


def solve_repeat_counts(
    combinations: np.ndarray, size_counts: np.ndarray
) -> np.ndarray:
    """Solve for the non-negative repeat counts of the size combinations that best match ``size_counts``.

    Residuals are measured in tokens, so size 0, which pads the rows, has zero weight. Uses the Lawson-Hanson
    active-set method, incrementally updating the inverse Gram matrix of the active rows.
    """
    weight = (np.arange(len(size_counts)) / len(size_counts)) ** 2
    rhs = (weight * size_counts)[combinations].sum(axis=1)
    sizes_by_position = np.ascontiguousarray(combinations.T)
    active = np.empty(0, np.int64)
    repeats = np.empty(0)
    gram_inv = np.empty((0, 0))
    for _ in range(8 * len(size_counts)):
        fitted_counts = np.bincount(
            combinations[active].ravel(),
            np.repeat(repeats, combinations.shape[1]),
            len(size_counts),
        )
        gains = (weight * (size_counts - fitted_counts))[sizes_by_position].sum(axis=0)
        gains[active] = 0
        entering = gains.argmax()
        column = weight * np.bincount(
            combinations[entering], minlength=len(size_counts)
        )
        gram_column = column[combinations[active]].sum(axis=1)
        squared_norm = column[combinations[entering]].sum()
        direction = np.append(gram_inv @ gram_column, -1)
        schur_complement = squared_norm - gram_column @ direction[:-1]
        if (
            gains[entering] <= 1e-9 * rhs.max()
            or schur_complement <= 1e-12 * squared_norm
        ):
            break
        active = np.append(active, entering)
        repeats = np.append(repeats, 0)
        gram_inv = np.pad(gram_inv, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )

        while (unconstrained := gram_inv @ rhs[active]).min(initial=0) < 0:
            steps = np.where(unconstrained < 0, repeats, np.inf) / np.where(
                unconstrained < 0, repeats - unconstrained, 1
            )
            leaving = steps.argmin()
            keep_mask = np.arange(len(active)) != leaving
            active = active[keep_mask]
            repeats = (repeats + steps[leaving] * (unconstrained - repeats))[keep_mask]
            gram_inv = (
                gram_inv
                - np.outer(
                    gram_inv[leaving], gram_inv[leaving] / gram_inv[leaving, leaving]
                )
            )[keep_mask][:, keep_mask]
        repeats = unconstrained
    return np.bincount(active, repeats, len(combinations))


def _enumerate_size_combinations(
    capacity: int, max_size: int, depth: int
) -> Iterator[tuple[int, ...]]:
    """Yield all descending tuples of at most ``depth`` sizes, each up to ``max_size``, that sum to ``capacity``."""
    if capacity == 0:
        yield ()
    elif depth:
        for size in range(min(capacity, max_size), math.ceil(capacity / depth) - 1, -1):
            yield from (
                (size, *rest)
                for rest in _enumerate_size_combinations(
                    capacity - size, size, depth - 1
                )
            )


def _select_chunk_lengths(
    sizes: np.ndarray, bin_width: int, remaining: np.ndarray
) -> tuple[int, ...]:
    """Return the longest available chunk length for each size class, or an empty tuple if any is exhausted."""
    lengths = []
    for size in sizes[sizes > 0].tolist():
        available = [
            n
            for n in range(size * bin_width, (size - 1) * bin_width, -1)
            if remaining[n] > lengths.count(n)
        ]
        if not available:
            return ()
        lengths.append(available[0])
    return tuple(lengths)


def _greedy_fill(remaining: np.ndarray, capacity: int) -> tuple[int, ...]:
    """Fill one sequence by repeatedly adding the longest chunk that fits.

    After the first chunk, prefer one that fills the sequence exactly, either alone or with one more chunk.
    """
    remaining, lengths = remaining.copy(), []
    while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
        gaps = capacity - candidates
        exact_fits = candidates[(gaps == 0) | (remaining[gaps] > (gaps == candidates))]
        lengths.append(
            int(exact_fits[-1] if lengths and len(exact_fits) else candidates[-1])
        )
        remaining[lengths[-1]] -= 1
        capacity -= lengths[-1]
    return tuple(sorted(lengths, reverse=True))


def _consume_lengths(
    lengths: tuple[int, ...], remaining: np.ndarray, max_repeats: float
) -> int:
    """Deduct ``lengths`` from ``remaining`` as many times as possible, up to ``max_repeats``, and return that count."""
    length_counts = Counter(lengths)
    repeats = int(
        min(
            max_repeats,
            *(remaining[length] // count for length, count in length_counts.items()),
        )
    )
    for length, count in length_counts.items():
        remaining[length] -= repeats * count
    return repeats
