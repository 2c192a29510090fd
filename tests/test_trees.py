"""Tests for the vectorised regression trees against a recursive reference implementation."""

from __future__ import annotations

import numpy as np
import pytest

from quotemill.forecast import trees


def sum_squared_errors(y):
    return ((y - y.mean()) ** 2).sum()


def brute_force_predictions(x, y, depth, min_leaf):
    """Return per-row predictions from a greedy regression tree built by exhaustive split search."""
    split_masks = [
        x[:, feature] <= threshold
        for feature in range(x.shape[1])
        for threshold in np.unique(x[:, feature])
    ]
    split_masks = [
        left_mask
        for left_mask in split_masks
        if min_leaf <= left_mask.sum() <= len(y) - min_leaf
    ]
    predictions = np.full(len(y), y.mean())
    if depth and split_masks:
        best_mask = min(
            split_masks,
            key=lambda left_mask: sum_squared_errors(y[left_mask])
            + sum_squared_errors(y[~left_mask]),
        )
        for child_mask in (best_mask, ~best_mask):
            predictions[child_mask] = brute_force_predictions(
                x[child_mask], y[child_mask], depth - 1, min_leaf
            )
    return predictions


def sample(seed, rows=90, levels=20, count=4):
    rng = np.random.default_rng(seed)
    x = rng.integers(levels, size=(rows, 3)).astype(float)
    y = rng.normal(size=rows)
    return x, y, rng.multinomial(rows, np.full(rows, 1 / rows), size=count)


def iter_trees(nodes, tree_sizes):
    for end, size in zip(np.cumsum(tree_sizes), tree_sizes):
        yield {
            name: field[end - size : end] for name, field in nodes.items()
        }, np.array([size])


@pytest.mark.parametrize(
    ("seed", "depth", "min_leaf"), [(1, 1, 1), (2, 4, 5), (3, 10, 1), (4, 10, 8)]
)
def test_each_tree_matches_brute_force_on_its_bootstrap_sample(seed, depth, min_leaf):
    x, y, bootstrap_counts = sample(seed)
    for (nodes, size), counts in zip(
        iter_trees(*trees.fit_trees(x, y, bootstrap_counts, depth, min_leaf, bins=32)),
        bootstrap_counts,
        strict=True,
    ):
        sampled_x = np.repeat(x, counts, axis=0)
        sampled_y = np.repeat(y, counts)
        predictions = trees.mean_prediction(nodes, size, sampled_x)
        assert predictions == pytest.approx(
            brute_force_predictions(sampled_x, sampled_y, depth, min_leaf)
        )
        assert nodes["gain"].sum() == pytest.approx(
            sum_squared_errors(sampled_y) - ((sampled_y - predictions) ** 2).sum()
        )


def test_bootstrap_draws_are_independent_poisson_counts_determined_by_row_hash():
    row_hashes = np.random.default_rng(7).integers(-(2**63), 2**63, 200_000)
    bootstrap_counts = trees.bootstrap_draws(row_hashes, range(4))
    assert np.bincount(bootstrap_counts.ravel())[
        :4
    ] / bootstrap_counts.size == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.002
    )
    assert np.corrcoef(bootstrap_counts) == pytest.approx(np.eye(4), abs=0.01)
    assert np.array_equal(
        trees.bootstrap_draws(row_hashes[5:50], [2]), bootstrap_counts[2:3, 5:50]
    )


def test_supports_more_than_256_bins():
    x = np.arange(400.0)[:, None]
    y = (x[:, 0] > 300).astype(float)
    forest = trees.fit_trees(x, y, np.ones((1, len(y)), dtype=int), 1, 1, bins=512)
    assert trees.mean_prediction(*forest, x) == pytest.approx(y)


def test_depth_limited_predictions_match_shallow_forest():
    x, y, bootstrap_counts = sample(5, rows=400, levels=1000)
    deep_forest, shallow_forest = (
        trees.fit_trees(x, y, bootstrap_counts, depth, 2, bins=32) for depth in (10, 3)
    )
    assert np.array_equal(
        trees.mean_prediction(*deep_forest, x, max_depth=3),
        trees.mean_prediction(*shallow_forest, x),
    )
    assert not np.array_equal(
        trees.mean_prediction(*deep_forest, x),
        trees.mean_prediction(*shallow_forest, x),
    )


@pytest.mark.parametrize("rows", [1, 50])
def test_constant_labels_are_predicted_exactly_without_splits(rows):
    x, _, bootstrap_counts = sample(6, rows, count=100)
    nodes, tree_sizes = trees.fit_trees(
        x, np.full(rows, 0.1), bootstrap_counts, 10, 1, bins=32
    )
    assert set(tree_sizes) == {1}
    assert set(trees.mean_prediction(nodes, tree_sizes, x)) == {0.1}


def test_splits_separate_adjacent_and_extreme_float_values():
    x = np.array([[-1.7e308], [1.0], [np.nextafter(1.0, 2.0)], [1.6e308], [1.7e308]])
    y = np.array([5.0, 1.0, 4.0, 2.0, 3.0])
    forest = trees.fit_trees(x, y, np.ones((1, 5), dtype=int), 10, 1, bins=32)
    assert np.array_equal(trees.mean_prediction(*forest, x), y)
