"""Joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` (one or a few rows per key) with null-safe equality, so Spark can split hot keys.

    Adaptive query execution (AQE) splits a skewed join only if it shares no shuffle with an upstream or
    downstream aggregate. A plain equi-join to a per-key aggregate would share one, so once that aggregate
    is too large to broadcast, a single task would process the entire hot key. A null-safe join always
    gets its own shuffle.
    """
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
