"""Deduplicate rows by key, keeping the first or last version."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quotemill.functions.columns import sort_key


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key according to ``order_by``, preserving its null values."""
    return _deduplicate_by_key(df, keys, order_by, F.max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to ``order_by``, preserving its null values."""
    return _deduplicate_by_key(df, keys, order_by, F.min_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column | str, Column], Column],
) -> DataFrame:
    """Deduplicate with an aggregation instead of a ranking window, so hot keys are reduced before the shuffle."""
    sort_expr = sort_key(order_by)
    value_columns = [name for name in df.columns if name not in keys]
    if isinstance(df.select(sort_expr).schema[0].dataType, ArrayType | StructType):
        # Each aggregate stores and compares its own copy of the sort key, so use just one for composite sort keys.
        deduplicated = (
            df.groupBy(*keys)
            .agg(agg_func(F.struct(*value_columns), sort_expr).alias("_picked"))
            .select(*keys, "_picked.*")
        )
    else:
        deduplicated = df.groupBy(*keys).agg(
            *(agg_func(name, sort_expr).alias(name) for name in value_columns)
        )
    return deduplicated.select(*df.columns)
