"""Distributed random forest training for groups too large for a single task.

Rows are binned once and serialized into one binary value per block. Each tree level then takes one Spark job
across all such groups: every block computes partial histograms for each tree, and these are merged by tree.
Between levels, each tree's state is stored as a row in a temporary table.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StructType

from quotemill.forecast import trees
from quotemill.forecast.model import (
    TREE_SCHEMA,
    ForestSettings,
    feature_matrix,
    trees_to_arrow,
)
from quotemill.functions.arrow import append_columns
from quotemill.functions.columns import explode_range
from quotemill.operators.series import (
    Series,
    row_position,
    series_length,
    preceding_sum,
)
from quotemill.schemas import INT, build_schema
from quotemill.session import get_task_count, task_rows
from quotemill.workspace import materialize

_LABEL_INDEX = -1

# Blocks are few and large. Several partitions per core make it unlikely that many hash to the same task.
_PARTITIONS_PER_CORE = 4


def fit_trees_distributed(
    df: DataFrame, settings: ForestSettings, keys: list[str], features: Sequence[str]
) -> DataFrame:
    """Fit trees level by level and return one row per group and ``tree``, with its ``nodes``.

    Each input row must have a ``row_hash`` and its group's ``train_rows`` count.
    """
    spark = df.sparkSession
    group_cols = [*keys, "train_rows"]
    num_blocks = F.ceil(F.col("train_rows") / task_rows(spark))
    num_partitions = _PARTITIONS_PER_CORE * get_task_count(spark)
    df = materialize(df.withColumn("block", F.pmod("row_hash", num_blocks)), "blocks")
    tree_key_schema = build_schema(df.select(*group_cols).schema, tree=INT)
    state_schema = build_schema(
        tree_key_schema, growth=BinaryType(), finished=BooleanType()
    )
    tree_key_cols = tree_key_schema.names

    def init_root(bin_ranges: pa.Table) -> pa.Table:
        feature_ids, lows, highs = (
            bin_ranges.sort_by("low")[name].to_numpy()
            for name in ("feature", "low", "high")
        )
        feature_masks = (feature_ids == index for index in range(len(features)))
        edges = [
            trees.compute_bin_edges(lows[mask], highs[mask], settings.bins)
            for mask in feature_masks
        ]
        label_range = (
            lows[feature_ids == _LABEL_INDEX].item(),
            highs[feature_ids == _LABEL_INDEX].item(),
        )
        builder = trees.TreeBuilder.planted(
            1, np.stack(edges), label_range, settings.max_depth, settings.min_leaf
        )
        return _with_builder_state(
            append_columns(
                bin_ranges.select(group_cols)[:1], tree=pa.array([0], pa.int32())
            ),
            builder,
        )

    def serialize_block(block: pa.Table, root: pa.Table) -> pa.Table:
        block = block.sort_by("row_hash")
        codes = trees.bin_codes(
            feature_matrix(block, features),
            _deserialize_builder(root["growth"][0]).edges,
        )
        arrays = codes, block["label"].to_numpy(), block["row_hash"].to_numpy()
        return append_columns(
            root.select([*keys, "block"]), arrays=pa.array([pickle.dumps(arrays)])
        )

    def compute_histograms(block: pa.Table, tree_states: pa.Table) -> pa.Table:
        codes, labels, hashes = pickle.loads(block["arrays"][0].as_py())
        histograms = [
            [
                builder.sums(
                    builder.place(
                        codes, labels, trees.bootstrap_draws(hashes, [tree_id])
                    )
                ).tobytes()
            ]
            for builder, tree_id in zip(
                map(_deserialize_builder, tree_states["growth"]),
                tree_states["tree"].to_pylist(),
            )
        ]
        return append_columns(
            tree_states.drop_columns("block"), sums=pa.chunked_array(histograms)
        )

    def split_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = 0
        for batch in batches:
            histogram = histogram + sum(
                np.frombuffer(partial.as_py()) for partial in batch["sums"]
            )
        builder = _deserialize_builder(batch["growth"][0])
        builder.split(histogram)
        yield from _with_builder_state(
            pa.table(batch.select(tree_key_cols)[:1]), builder
        ).to_batches()

    def finalize_trees(tree_states: pa.Table) -> pa.Table:
        nodes = [
            trees_to_arrow(*_deserialize_builder(state).nodes())
            for state in tree_states["growth"]
        ]
        return append_columns(
            tree_states.select(tree_key_cols), nodes=pa.concat_arrays(nodes)
        )

    def apply_per_block(
        func: Callable, blocks_df: DataFrame, states_df: DataFrame, schema: StructType
    ) -> DataFrame:
        sides = blocks_df, states_df.withColumn("block", explode_range(num_blocks))
        grouped_blocks, grouped_states = (
            side.repartition(num_partitions, *keys, "block").groupBy(*keys, "block")
            for side in sides
        )
        return grouped_blocks.cogroup(grouped_states).applyInArrow(func, schema)

    bin_ranges_df = _compute_bin_ranges(df, group_cols, features, settings.bins)
    roots_df = materialize(
        bin_ranges_df.groupBy(*keys).applyInArrow(init_root, state_schema), "roots"
    )
    block_schema = build_schema(df.select(*keys, "block").schema, arrays=BinaryType())
    serialized_df = materialize(
        apply_per_block(serialize_block, df, roots_df, block_schema), "packed"
    )
    states_df = roots_df.withColumn(
        "tree", F.explode(F.sequence(F.lit(0), F.lit(settings.trees - 1)))
    )
    while not states_df.filter("NOT finished").isEmpty():
        histograms_df = apply_per_block(
            compute_histograms,
            serialized_df,
            states_df,
            build_schema(state_schema, sums=BinaryType()),
        )
        states_df = materialize(
            histograms_df.groupBy(*keys, "tree").applyInArrow(
                split_nodes, state_schema
            ),
            "trees",
        )
    return states_df.groupBy(*keys).applyInArrow(
        finalize_trees, build_schema(tree_key_schema, nodes=TREE_SCHEMA)
    )


def _deserialize_builder(saved: pa.Scalar) -> trees.TreeBuilder:
    return trees.TreeBuilder(**pickle.loads(saved.as_py()))


def _with_builder_state(table: pa.Table, builder: trees.TreeBuilder) -> pa.Table:
    return append_columns(
        table,
        growth=pa.array([pickle.dumps(vars(builder))]),
        finished=pa.array([not len(builder.owner)]),
    )


def _compute_bin_ranges(
    df: DataFrame, group_cols: list[str], features: Sequence[str], num_bins: int
) -> DataFrame:
    """Return the ``low`` and ``high`` bounds of the labels and of each ``feature`` bin, using exact ranks over all rows."""
    feature_values = F.posexplode(
        F.array(*(F.col(name).cast("double") for name in features))
    ).alias("feature", "value")
    counts_df = (
        df.select(*group_cols, feature_values)
        .groupBy(*group_cols, "feature", "value")
        .count()
    )
    ranked_df = Series([*group_cols, "feature"], ["value"]).scan(
        counts_df,
        rank=row_position(),
        values=series_length(),
        below=preceding_sum("count"),
    )
    bin_index = F.when(F.col("values") <= num_bins, F.col("rank")).otherwise(
        F.expr(f"below * {num_bins} DIV train_rows")
    )
    binned_df = ranked_df.select(
        *group_cols, "feature", bin_index.alias("bin"), "value"
    )
    labels_df = df.select(*group_cols, F.lit(_LABEL_INDEX), F.lit(0), "label")
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    return (
        binned_df.union(labels_df).groupBy(*group_cols, "feature", "bin").agg(*bounds)
    )
