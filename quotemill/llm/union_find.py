"""Connected components by distributed union-find, with the partition count scaled to the edge count."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tables import Materializer
from quotemill.operators.joins import skew_safe_join
from quotemill.session import task_rows


def find_roots(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to the minimum node of its component (``root``), given edges as two long columns.

    Root nodes have no row of their own. Each task runs union-find on a bounded partition of the edges.
    Between iterations, pointer jumping links every node to its grandparent, and the edges are repartitioned
    by node to merge trees that share one. They are never partitioned by root alone, so a large component
    does not end up in a single task.
    """
    endpoint_cols = edges.columns
    forest = materialize(
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
    )
    partition_keys = ["node", "root"]
    while (
        num_partitions := math.ceil(forest.count() / task_rows(edges.sparkSession))
    ) > 1:
        forest = materialize(
            _jump_pointers(
                materialize(
                    _union_partitions(
                        forest.repartition(num_partitions, *partition_keys)
                    )
                )
            )
        )
        if _is_flat(forest):
            return forest
        partition_keys = ["node"]
    return materialize(_union_partitions(forest.coalesce(1)))


def _union_partitions(forest: DataFrame) -> DataFrame:
    return forest.mapInArrow(_union_batches, "node long, root long")


def _union_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run vectorized union-find: attach each root to its minimum adjacent root, then apply path compression."""
    edge_arrays = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    parents = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
    non_root_mask = parents != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[parents[non_root_mask]]}
    )


def _jump_pointers(forest: DataFrame) -> DataFrame:
    parents = (
        forest.groupBy("node")
        .agg(F.min("root").alias("above"))
        .withColumnRenamed("node", "root")
    )
    with_grandparents = skew_safe_join(forest, parents, ["root"], "left")
    return with_grandparents.select(
        "node", F.coalesce("above", "root").alias("root")
    ).distinct()


def _is_flat(forest: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = forest.select(
        F.posexplode(F.array("root", "node")).alias("is_node", "end")
    )
    endpoint_counts = endpoints.groupBy("end").agg(
        F.max("is_node").alias("is_node"), F.count("*").alias("uses")
    )
    return endpoint_counts.filter("is_node = 1 AND uses > 1").isEmpty()
