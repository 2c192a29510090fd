"""Fit and apply one random forest per symbol, for all symbols in a single Spark job.

MLlib fits one model per job, which would require thousands of jobs. Here, models are DataFrame rows:
training shuffles rows by forest or by slice (a subset of a forest's trees), and prediction cogroups rows
with their model. Neither rows nor models are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.forecast import trees
from quotemill.forecast.blocks import fit_trees_distributed
from quotemill.forecast.model import (
    FOREST_SCHEMA,
    PER_SYMBOL_SETTINGS,
    TREE_SCHEMA,
    ForestSettings,
    feature_matrix,
    scoring_columns,
    trees_from_arrow,
    trees_to_arrow,
)
from quotemill.functions.arrow import append_columns
from quotemill.functions.columns import all_not_null, explode_range
from quotemill.operators.features import FEATURES
from quotemill.operators.joins import skew_safe_join
from quotemill.schemas import DOUBLE, INT, build_schema
from quotemill.session import get_task_count, task_rows

# Target work per slice, in rows times trees. The slice count is capped because each replicates the symbol's rows.
_SLICE_WORK = 200_000
_MAX_SLICES = 10

# A group below this fraction of a task's rows causes no straggler, so slicing it would only add a shuffle of its trees.
_SINGLE_TASK_FRACTION = 0.25

# Scoring a row costs about ten times as much as sorting it, so a salt bucket holds a tenth of a task's rows.
_SCORING_COST = 10


def fit_forests(
    df: DataFrame,
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
    keys: Sequence[str] = ("symbol",),
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Fit one forest per group of labelled rows, returned in the ``train_rows`` and ``trees`` columns.

    Each tree's bootstrap sample is drawn from all rows of its own group, using a hash of the seed and the full row.
    Group size determines where split statistics are aggregated, but that choice does not affect the fitted forest.
    ``df`` is evaluated more than once.
    """
    spark = df.sparkSession
    keys = list(keys)
    group_size = F.col("train_rows")
    hashed_df = df.select(
        *keys,
        *features,
        "label",
        F.xxhash64(F.lit(settings.seed), *df.columns).alias("row_hash"),
    )
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("train_rows"))
    total_rows, max_group_size = sizes_df.agg(
        F.zeroifnull(F.sum(group_size)), F.zeroifnull(F.max(group_size))
    ).first()
    single_task_limit = min(
        task_rows(spark),
        max(
            _SLICE_WORK / settings.trees,
            _SINGLE_TASK_FRACTION * total_rows / get_task_count(spark),
        ),
    )
    if max_group_size <= single_task_limit:
        return _fit_per_group(hashed_df, settings, keys, features)

    large_groups_df = sizes_df.filter(group_size > single_task_limit)
    fits_in_task = group_size <= task_rows(spark)
    trees_df = _fit_tree_slices(
        skew_safe_join(hashed_df, large_groups_df.filter(fits_in_task), keys),
        settings,
        keys,
        features,
    )
    if max_group_size > task_rows(spark):
        oversized_df = skew_safe_join(
            hashed_df, large_groups_df.filter(~fits_in_task), keys
        )
        trees_df = trees_df.unionByName(
            fit_trees_distributed(oversized_df, settings, keys, features)
        )
    sorted_trees = F.sort_array(F.collect_list(F.struct("tree", "nodes")))
    forests_df = trees_df.groupBy(*keys, "train_rows").agg(
        sorted_trees["nodes"].alias("trees")
    )
    return _fit_per_group(
        skew_safe_join(hashed_df, large_groups_df, keys, "anti"),
        settings,
        keys,
        features,
    ).unionByName(forests_df)


def _make_tree_fitter(
    settings: ForestSettings, features: Sequence[str]
) -> Callable[[pa.Table, Sequence[int]], pa.StructArray]:
    """Return a function that fits the trees with the given ids on all rows of a group."""
    tree_params = (settings.max_depth, settings.min_leaf, settings.bins)
    multipliers = trees.bootstrap_multipliers(range(settings.trees))

    def fit(group: pa.Table, tree_ids: Sequence[int]) -> pa.StructArray:
        group = group.sort_by("row_hash")
        draws = trees.draws_from_multipliers(
            group["row_hash"].to_numpy(), multipliers[tree_ids]
        )
        return trees_to_arrow(
            *trees.fit_trees(
                feature_matrix(group, features),
                group["label"].to_numpy(),
                draws,
                *tree_params,
            )
        )

    return fit


def _fit_per_group(
    df: DataFrame, settings: ForestSettings, keys: list[str], features: Sequence[str]
) -> DataFrame:
    """Fit each group's entire forest in a single task, so no trees are shuffled."""
    fit = _make_tree_fitter(settings, features)
    tree_ids = range(settings.trees)

    def fit_forest(group: pa.Table) -> pa.Table:
        forest = pa.ListArray.from_arrays([0, len(tree_ids)], fit(group, tree_ids))
        return append_columns(
            group.select(keys)[:1], train_rows=pa.array([group.num_rows]), trees=forest
        )

    grouped = df.repartition(get_task_count(df.sparkSession), *keys).groupBy(*keys)
    return grouped.applyInArrow(
        fit_forest, build_schema(df.select(*keys).schema, FOREST_SCHEMA)
    )


def _fit_tree_slices(
    df: DataFrame, settings: ForestSettings, keys: list[str], features: Sequence[str]
) -> DataFrame:
    """Fit slices of each group's trees in parallel. Each group fits in one block, so no shuffle is needed between levels."""
    num_trees = settings.trees
    fit = _make_tree_fitter(settings, features)
    group_cols = [*keys, "train_rows"]

    def fit_slice(group: pa.Table) -> pa.Table:
        start, step = (group[name][0].as_py() for name in ("slice", "slices"))
        tree_ids = np.arange(start, num_trees, step, dtype=np.int32)
        group_keys = group.select(group_cols).take(np.zeros_like(tree_ids))
        return append_columns(
            group_keys, tree=pa.array(tree_ids), nodes=fit(group, tree_ids)
        )

    num_slices = F.least(
        F.ceil(F.col("train_rows") * num_trees / _SLICE_WORK),
        F.lit(min(num_trees, _MAX_SLICES)),
    )
    return (
        df.select(
            "*", num_slices.alias("slices"), explode_range(num_slices).alias("slice")
        )
        .repartition(get_task_count(df.sparkSession), *keys, "slice")
        .groupBy(*keys, "slice")
        .applyInArrow(
            fit_slice,
            build_schema(df.select(*group_cols).schema, tree=INT, nodes=TREE_SCHEMA),
        )
    )


def predict(
    df: DataFrame,
    models_df: DataFrame,
    keys: Sequence[str] = ("symbol",),
    depths: Mapping[str, int | None] | None = None,
    one_per_key: bool = False,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Add a ``prediction`` from the model matching each row's keys; null if there is none or a feature is not finite.

    Input rows must be distinct. Groups too large for one task are salted, and the model is replicated to each
    salt bucket. Set ``one_per_key`` to skip counting and salting when no group can be that large. ``depths``
    replaces ``prediction`` with the named columns, each computed from trees truncated at the given depth.
    """
    keys, depths = list(keys), dict(depths or {"prediction": None})
    input_cols = df.columns
    output_schema = build_schema(df.schema, **dict.fromkeys(depths, DOUBLE))

    def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
        x = feature_matrix(group, features)
        finite_mask = np.isfinite(x).all(axis=1)
        predictions = {name: np.full(len(x), np.nan) for name in depths}
        if model.num_rows and finite_mask.any():
            nodes, tree_sizes = trees_from_arrow(model)
            for name, depth in depths.items():
                predictions[name][finite_mask] = trees.mean_prediction(
                    nodes, tree_sizes, x[finite_mask], depth
                )
        prediction_arrays = {
            name: pa.array(values, mask=np.isnan(values))
            for name, values in predictions.items()
        }
        return append_columns(group.select(input_cols), **prediction_arrays)

    partition_keys, num_partitions = keys, get_task_count(df.sparkSession)
    truncated = any(depth is not None for depth in depths.values())
    # Alias the keys to avoid ambiguous column references, because the models may share lineage with the input.
    models_df = models_df.select(
        *(F.col(key).alias(key) for key in keys), *scoring_columns(truncated)
    )
    if not one_per_key:
        (df, models_df), partition_keys = _salt_skewed_keys(df, models_df, keys), [
            *keys,
            "lane",
        ]
    df, models_df = (
        side.repartition(num_partitions, *partition_keys).groupBy(*partition_keys)
        for side in (df, models_df)
    )
    return df.cogroup(models_df).applyInArrow(score_group, output_schema)


def _salt_skewed_keys(
    df: DataFrame, models_df: DataFrame, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``lane`` salt column to both sides, replicating each model across its group's salt buckets.

    Only the few keys that need more than one bucket are broadcast, so neither side is shuffled for the join.
    """
    required_buckets = F.ceil(F.count("*") * _SCORING_COST / task_rows(df.sparkSession))
    skewed_keys_df = F.broadcast(
        df.groupBy(*keys)
        .agg(required_buckets.alias("lanes"))
        .filter(F.col("lanes") > 1)
    )
    num_buckets = F.coalesce("lanes", F.lit(1))
    models_df = models_df.filter(all_not_null(keys))
    salt = F.pmod(F.xxhash64(*df.columns), num_buckets)
    return (
        skew_safe_join(df, skewed_keys_df, keys, "left").select(
            *df.columns, salt.alias("lane")
        ),
        skew_safe_join(models_df, skewed_keys_df, keys, "left").select(
            *models_df.columns, explode_range(num_buckets).alias("lane")
        ),
    )


def feature_importances(models_df: DataFrame) -> DataFrame:
    """Return each feature's fraction of the squared error reduction per symbol; all 0 if the forest has no splits."""
    gains = [
        F.sum(F.when(F.col("feature") == index, F.col("gain")))
        for index in range(len(FEATURES))
    ]
    importances = [
        F.struct(
            F.lit(feature).alias("feature"),
            F.lit(position).alias("position"),
            F.coalesce(F.try_divide(gain, F.sum("gain")), F.lit(0.0)).alias(
                "importance"
            ),
        )
        for position, (feature, gain) in enumerate(zip(FEATURES, gains), start=1)
    ]
    splits = F.arrays_zip(
        F.filter("feature", lambda feature: feature != trees.LEAF).alias("feature"),
        "gain",
    )
    nodes_df = models_df.select("symbol", F.inline("trees")).select(
        "symbol", F.inline_outer(splits)
    )
    return (
        nodes_df.groupBy("symbol")
        .agg(F.array(*importances).alias("shares"))
        .select("symbol", F.inline("shares"))
    )
