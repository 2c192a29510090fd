"""NumPy routines for training and scoring a bounded subset of a forest within one task.

Trees are stored as one array per node field, concatenated by tree with each root first. ``sizes``
holds the node count of each tree. An internal node routes a row to the tree-local index ``left`` if
the row's ``feature`` is at most ``threshold``, and to ``right`` otherwise. ``value`` is the mean label
of the node's rows and ``gain`` is the reduction in squared error from its split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np

LEAF = -1
_BATCH_CELLS = 40_000

# Inverse CDF lookup table for Poisson(1), indexed by the top bits of a hash.
_DRAW_BITS = 16
_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)]),
    (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS),
).astype(np.uint8)

Nodes = dict[str, np.ndarray]


class BootstrapSample(NamedTuple):
    """Bin ``codes`` and ``labels`` for all rows, plus the ``node``, ``row`` index and ``weight`` of each sample."""

    codes: np.ndarray
    labels: np.ndarray
    node: np.ndarray
    row: np.ndarray
    weight: np.ndarray


@dataclass
class TreeBuilder:
    """Grow a batch of least-squares regression trees level by level from aggregated row statistics.

    The statistics are additive across blocks of rows, so the trees do not depend on how rows are partitioned.
    For each frontier node, ``owner`` is its tree index, ``guess`` is the baseline used to compute residuals,
    and ``open`` indicates whether it can still split.
    """

    edges: np.ndarray
    label_range: tuple[float, float]
    max_depth: int
    min_leaf: int
    levels: list[tuple[np.ndarray, ...]]
    owner: np.ndarray
    guess: np.ndarray
    open: np.ndarray

    @classmethod
    def planted(
        cls,
        n_trees: int,
        edges: np.ndarray,
        label_range: tuple[float, float],
        max_depth: int,
        min_leaf: int,
    ):
        """Initialize ``n_trees`` roots. A tree with no sampled rows predicts zero clipped to the label range."""
        baseline = np.full(n_trees, np.clip(0.0, *label_range))
        return cls(
            edges,
            label_range,
            max_depth,
            min_leaf,
            [],
            np.arange(n_trees),
            baseline,
            np.ones(n_trees, bool),
        )

    def place(
        self, codes: np.ndarray, labels: np.ndarray, draws: np.ndarray
    ) -> BootstrapSample:
        """Route each tree's sampled rows to its frontier nodes."""
        sampled = np.flatnonzero(draws > 0)
        node = np.repeat(
            np.arange(len(draws)),
            [np.count_nonzero(tree_draws) for tree_draws in draws],
        )
        sample = BootstrapSample(
            codes,
            labels,
            node,
            sampled - node * len(labels),
            draws.take(sampled).astype(float),
        )
        return reduce(self.descend, self.levels, sample)

    @staticmethod
    def descend(
        sample: BootstrapSample, level: tuple[np.ndarray, ...]
    ) -> BootstrapSample:
        """Route samples from one level to its child nodes, dropping those that have reached a leaf."""
        _, feature, split_bin, *_ = level
        is_split = feature != LEAF
        codes, labels, node, row, weight = sample
        if not is_split.all():
            active = np.flatnonzero(is_split[node])
            node = node[active]
            row = row[active]
            weight = weight[active]
        goes_right = (
            codes.take((feature * len(labels))[node] + row)
            > split_bin.astype(codes.dtype)[node]
        )
        return BootstrapSample(
            codes, labels, (2 * np.cumsum(is_split) - 2)[node] + goes_right, row, weight
        )

    def sums(self, sample: BootstrapSample) -> np.ndarray:
        """Sum weights and residuals per frontier node, and per bin and feature for nodes that can split."""
        n_open = np.count_nonzero(self.open)
        bins = self.edges.shape[1]
        stats = np.empty(2 * (len(self.open) + n_open * self.edges.size))
        totals, histograms = self._parts(stats)
        sample_stats = sample.weight, sample.weight * (
            sample.labels[sample.row] - self.guess[sample.node]
        )
        totals[:] = [
            np.bincount(sample.node, stat, len(self.open)) for stat in sample_stats
        ]
        # Nodes that cannot split share a final histogram slot, which is discarded.
        slot = np.where(self.open, np.cumsum(self.open) - 1, n_open)[sample.node]
        for feature, codes in enumerate(sample.codes if n_open else ()):
            flat_index = (codes.astype(np.intp) * (n_open + 1))[sample.row]
            flat_index += slot
            for histogram, stat in zip(histograms, sample_stats):
                histogram[:, feature] = np.bincount(
                    flat_index, stat, bins * (n_open + 1)
                ).reshape(bins, -1)[:, :-1]
        return stats

    def split(self, stats: np.ndarray) -> None:
        """Finalize the frontier and create its children from ``stats`` summed over all rows. Mutates ``stats``."""
        (total, residual_sum), histograms = self._parts(stats)
        mean_residual = residual_sum / np.maximum(total, 1)
        value = np.clip(self.guess + mean_residual, *self.label_range)
        best = np.zeros((5, len(total)))
        if self.open.any():
            best[:, self.open] = _best_splits(
                histograms, total[self.open], mean_residual[self.open], self.min_leaf
            )
        (feature, split_bin), (gain, left_weight, left_sum) = (
            best[:2].astype(int),
            best[2:],
        )

        # Ignore gains small enough to be rounding error in a node whose labels are all equal.
        is_split = (
            gain
            > total * (1e-12 * np.maximum(np.abs(value), np.abs(mean_residual))) ** 2
        )
        self.levels.append(
            (
                self.owner,
                np.where(is_split, feature, LEAF),
                split_bin,
                value,
                np.where(is_split, gain, 0),
            )
        )
        child_weights = np.column_stack([left_weight, total - left_weight])[is_split]
        self.guess = (
            value[is_split, None] + left_sum[is_split, None] * [1, -1] / child_weights
        ).ravel()
        self.open = (child_weights.ravel() >= 2 * self.min_leaf) & (
            len(self.levels) < self.max_depth
        )
        self.owner = np.repeat(self.owner[is_split], 2)

    def nodes(self) -> tuple[Nodes, np.ndarray]:
        """Return the node arrays of the fitted trees and the node count of each tree."""
        tree_ids, feature, split_bin, value, gain = (
            np.concatenate(field) for field in zip(*self.levels)
        )
        tree_order = np.argsort(tree_ids, kind="stable")
        sizes = np.bincount(tree_ids)
        is_split = feature != LEAF
        local_index = np.argsort(tree_order) - (np.cumsum(sizes) - sizes)[tree_ids]
        first_child = (len(sizes) + 2 * np.cumsum(is_split) - 2) * is_split
        left, right = (
            np.where(is_split, local_index[first_child] + side, LEAF) for side in (0, 1)
        )
        threshold = np.where(is_split, self.edges[feature, split_bin], 0)
        nodes = {
            "feature": feature,
            "threshold": threshold,
            "left": left,
            "right": right,
            "value": value,
            "gain": gain,
        }
        return {name: field[tree_order] for name, field in nodes.items()}, sizes

    def _parts(self, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        totals, histograms = np.split(stats, [2 * len(self.open)])
        histogram_shape = (*self.edges.T.shape, np.count_nonzero(self.open))
        return totals.reshape(2, len(self.open)), histograms.reshape(
            2, *histogram_shape
        )


def fit_trees(
    x: np.ndarray,
    y: np.ndarray,
    draws: np.ndarray,
    max_depth: int,
    min_leaf: int,
    bins: int,
) -> tuple[Nodes, np.ndarray]:
    """Fit trees on a single block of rows. Each row of ``draws`` holds the bootstrap counts for one tree."""
    edges = np.stack(
        [compute_bin_edges(*_bin_ranges(column, bins), bins) for column in x.T]
    )
    codes, fitted = bin_codes(x, edges), []
    for batch_draws in split_into_batches(draws, len(y)):
        builder = TreeBuilder.planted(
            len(batch_draws), edges, (y.min(), y.max()), max_depth, min_leaf
        )
        sample = builder.place(codes, y, batch_draws)
        while len(builder.owner):
            builder.split(builder.sums(sample))
            sample = builder.descend(sample, builder.levels[-1])
        fitted.append(builder.nodes())
    nodes, sizes = zip(*fitted)
    return {
        name: np.concatenate([batch[name] for batch in nodes]) for name in nodes[0]
    }, np.concatenate(sizes)


def bootstrap_draws(row_hashes: np.ndarray, tree_ids: Sequence[int]) -> np.ndarray:
    """Return Poisson(1) bootstrap counts per tree and row, derived deterministically from the row hashes."""
    return draws_from_multipliers(row_hashes, bootstrap_multipliers(tree_ids))


def bootstrap_multipliers(tree_ids: Sequence[int]) -> np.ndarray:
    """Return the odd multiplier that each tree uses to mix the row hashes."""
    return (
        np.stack(
            [
                np.random.SeedSequence(int(tree_id)).generate_state(1, np.uint64)
                for tree_id in tree_ids
            ]
        )
        | 1
    )


def draws_from_multipliers(
    row_hashes: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Compute ``bootstrap_draws`` from precomputed ``bootstrap_multipliers``, which all forests can share."""
    top_bits = (
        row_hashes.view(np.uint64) * multiplier >> np.uint64(64 - _DRAW_BITS)
        for multiplier in multipliers
    )
    return np.stack([_POISSON_QUANTILES.take(bits.view(np.int64)) for bits in top_bits])


def compute_bin_edges(
    bin_mins: np.ndarray, bin_maxes: np.ndarray, bins: int
) -> np.ndarray:
    """Return each bin's upper edge, midway to the next bin. The last bin and unused bins get infinity."""
    lower, upper = bin_maxes[:-1], bin_mins[1:]
    midpoint = lower / 2 + upper / 2
    edges = np.where((lower < midpoint) & (midpoint < upper), midpoint, lower)
    return np.pad(edges, (0, bins - len(edges)), constant_values=np.inf)


def bin_codes(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Return the bin index for each feature and row, using the smallest dtype that fits."""
    codes = np.stack(
        [
            np.searchsorted(feature_edges, column)
            for feature_edges, column in zip(edges, x.T)
        ]
    )
    return codes.astype(np.min_scalar_type(edges.shape[1]))


def _bin_ranges(column: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's min and max, using one bin per distinct value if possible and quantile bins otherwise."""
    distinct, counts = np.unique(column, return_counts=True)
    bin_ids = (
        np.arange(len(distinct))
        if len(distinct) <= bins
        else (np.cumsum(counts) - counts) * bins // len(column)
    )
    return (
        distinct[np.diff(bin_ids, prepend=-1) > 0],
        distinct[np.diff(bin_ids, append=bins) > 0],
    )


def _best_splits(histograms, total_weight, mean_residual, min_leaf):
    """Return each node's best split as (feature, last left bin, gain, left weight, left residual sum)."""
    bins = histograms.shape[1]
    nodes = np.arange(len(total_weight))
    for bin_index in range(1, bins):
        histograms[:, bin_index] += histograms[:, bin_index - 1]
    left_weight, left_sum = histograms
    left_sum -= left_weight * mean_residual
    weight_product = left_weight * (total_weight - left_weight)
    min_product = np.where(
        total_weight >= 2 * min_leaf, min_leaf * (total_weight - min_leaf), np.inf
    )
    scores = np.square(left_sum)
    scores *= weight_product >= min_product
    scores /= np.maximum(weight_product, min_product, out=weight_product)
    # Treat scores within rounding error as ties and pick the first, so summation order does not affect the result.
    feature_scores = scores.max(axis=0)
    tie_threshold = feature_scores.max(axis=0) * (1 - 1e-9)
    feature = (feature_scores >= tie_threshold).argmax(axis=0)
    best = (scores[:, feature, nodes] >= tie_threshold).argmax(axis=0), feature, nodes
    return (
        feature,
        best[0],
        np.nan_to_num(scores[best] * total_weight),
        left_weight[best],
        left_sum[best],
    )


def mean_prediction(
    nodes: Nodes, sizes: np.ndarray, x: np.ndarray, max_depth: int | None = None
) -> np.ndarray:
    """Return the mean prediction across trees for each row of ``x``, truncating the trees at ``max_depth``."""
    # Use global node indices, and make each leaf its own child so that rows stay there on later iterations.
    roots = np.cumsum(sizes) - sizes
    is_split = nodes["feature"] != LEAF
    offsets = np.repeat(roots, sizes)
    node_ids = np.arange(len(is_split))
    children = np.column_stack(
        [
            np.where(is_split, offsets + nodes[side], node_ids)
            for side in ("left", "right")
        ]
    )
    feature = np.where(is_split, nodes["feature"], 0).astype(np.intp)
    predictions = np.empty(len(x))
    for rows in split_into_batches(np.arange(len(x)), len(sizes)):
        current = np.repeat(roots[:, None], len(rows), axis=1)
        depth = 0
        while depth != max_depth and is_split.take(current).any():
            goes_right = x.take(feature.take(current) + rows * x.shape[1]) > nodes[
                "threshold"
            ].take(current)
            current = children.take(2 * current + goes_right)
            depth = depth + 1
        tree_preds = nodes["value"].take(current.T)
        predictions[rows] = np.clip(
            tree_preds.mean(axis=1), tree_preds.min(axis=1), tree_preds.max(axis=1)
        )
    return predictions


def split_into_batches(items: np.ndarray, cells_per_item: int) -> list[np.ndarray]:
    """Split rows or trees into batches whose row-by-tree arrays fit in the CPU cache."""
    batch_size = max(1, _BATCH_CELLS // cells_per_item)
    return [
        items[start : start + batch_size] for start in range(0, len(items), batch_size)
    ]
