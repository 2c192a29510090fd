"""Random forest hyperparameters and the columnar storage format for fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, ShortType

from quotemill import defaults
from quotemill.forecast.trees import LEAF, Nodes
from quotemill.schemas import BIGINT, DOUBLE, build_schema

# ``feature`` lists a tree's nodes in breadth-first order, so the children of internal node k are nodes
# 2k + 1 and 2k + 2. ``leaf_value`` has one element per leaf; the other arrays have one per internal node.
TREE_SCHEMA = build_schema(
    feature=ArrayType(ShortType()),
    **dict.fromkeys(
        ("threshold", "leaf_value", "inner_value", "gain"), ArrayType(DOUBLE)
    ),
)
FOREST_SCHEMA = build_schema(train_rows=BIGINT, trees=ArrayType(TREE_SCHEMA))


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Each tree is fitted on a bootstrap sample and considers all features at every split. ``max_depth`` bounds
    the model size regardless of the training row count. Each leaf has at least ``min_leaf`` sampled rows,
    and a feature's candidate splits are the boundaries between its ``bins`` quantile bins.
    """

    trees: int = defaults.NUM_TREES
    max_depth: int = 10
    min_leaf: int = 8
    bins: int = 32
    seed: int = defaults.SEED

    def __post_init__(self) -> None:
        if min(self.trees, self.max_depth, self.min_leaf) < 1 or self.bins < 2:
            raise ValueError(
                "trees, max_depth and min_leaf must be at least 1, and bins at least 2"
            )


PER_SYMBOL_SETTINGS = ForestSettings()

# A pooled forest should learn patterns common to many symbols, so it is regularized more strongly.
POOLED_SETTINGS = ForestSettings(max_depth=6, min_leaf=20)


def feature_matrix(table: pa.Table, features: Sequence[str]) -> np.ndarray:
    """Return the feature columns as a float matrix, with nulls converted to NaN."""
    return np.column_stack([table.column(name).to_numpy() for name in features]).astype(
        float
    )


def trees_to_arrow(nodes: Nodes, tree_sizes: np.ndarray) -> pa.StructArray:
    """Convert node arrays to one ``TREE_SCHEMA`` struct per tree."""
    is_internal = nodes["feature"] != LEAF
    offsets = np.append(0, np.cumsum(tree_sizes))
    internal_offsets = np.append(0, np.cumsum(is_internal))[offsets]
    fields = {
        "feature": (offsets, pa.array(nodes["feature"], pa.int16())),
        "threshold": (internal_offsets, nodes["threshold"][is_internal]),
        "leaf_value": (offsets - internal_offsets, nodes["value"][~is_internal]),
        "inner_value": (internal_offsets, nodes["value"][is_internal]),
        "gain": (internal_offsets, nodes["gain"][is_internal]),
    }
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(*parts) for parts in fields.values()], list(fields)
    )


def scoring_columns(truncated: bool) -> list[Column]:
    """Return the ``trees`` fields needed for scoring. Internal node values are only needed for truncated trees."""
    names = [
        "feature",
        "threshold",
        "leaf_value",
        *(["inner_value"] if truncated else []),
    ]
    return [F.col("trees")[name].alias(name) for name in names]


def trees_from_arrow(model: pa.Table) -> tuple[Nodes, np.ndarray]:
    """Rebuild the node arrays (excluding gains) and tree sizes from one model's ``scoring_columns``."""
    per_tree = {
        name: model[name].combine_chunks().flatten()
        for name in TREE_SCHEMA.names
        if name in model.column_names
    }
    fields = {name: values.flatten().to_numpy() for name, values in per_tree.items()}
    feature = fields["feature"]
    tree_sizes = per_tree["feature"].value_lengths().to_numpy()
    internal_idx = np.flatnonzero(feature != LEAF)
    leaf_idx = np.flatnonzero(feature == LEAF)
    split_counts = tree_sizes // 2
    (threshold, value), (left, right) = np.zeros((2, len(feature))), np.full(
        (2, len(feature)), LEAF
    )
    threshold[internal_idx] = fields["threshold"]
    value[internal_idx], value[leaf_idx] = (
        fields.get("inner_value", np.nan),
        fields["leaf_value"],
    )
    rank_in_tree = np.arange(len(internal_idx)) - np.repeat(
        np.cumsum(split_counts) - split_counts, split_counts
    )
    left[internal_idx], right[internal_idx] = 2 * rank_in_tree + 1, 2 * rank_in_tree + 2
    return {
        "feature": feature,
        "threshold": threshold,
        "left": left,
        "right": right,
        "value": value,
    }, tree_sizes
