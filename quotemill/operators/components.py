"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Long paths
shrink geometrically, and no step collects all of a node's neighbours in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.joins import skew_safe_join
from quotemill.workspace import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component (``root``), given a two-column edge list.

    Root nodes have no row of their own.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    ).filter("node <> root")
    directed_edges = materialize(directed_edges, "links")
    while not _is_flat(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)), "links")
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum parent of its smaller endpoint, if that endpoint has one."""
    with_grandparents = skew_safe_join(
        edges, _min_roots(edges).withColumnRenamed("node", "root"), ["root"], "left"
    )
    return with_grandparents.select(
        "node", F.coalesce("least", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    min_parents = _min_roots(edges)
    other_parents = (
        skew_safe_join(edges, min_parents, ["node"])
        .filter("root <> least")
        .select(F.col("root").alias("node"), "least")
    )
    return (
        min_parents.unionByName(other_parents)
        .distinct()
        .withColumnRenamed("least", "root")
    )


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _is_flat(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * F.count("*")).alias("uses"))
        .filter("uses > 1")
        .isEmpty()
    )
