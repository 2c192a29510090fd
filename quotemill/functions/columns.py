"""Helpers for building multi-column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_not_null(values: Iterable[Column | str]) -> Column:
    """Return whether all values are non-null."""
    return reduce(operator.and_, (column(value).isNotNull() for value in values))


def sort_key(column_names: Sequence[str]) -> Column:
    """Combine columns into a sortable struct. A single column is left unwrapped so Spark can hash-aggregate it."""
    return F.col(column_names[0]) if len(column_names) == 1 else F.struct(*column_names)


def earliest_present(value: Column | str, order: Column | str) -> Column:
    """Aggregate function: return the first non-null value by ``order``."""
    return F.min_by(value, F.when(column(value).isNotNull(), column(order)))


def latest_present(value: Column | str, order: Column | str) -> Column:
    """Aggregate function: return the last non-null value by ``order``."""
    return F.max_by(value, F.when(column(value).isNotNull(), column(order)))


def explode_range(count: Column) -> Column:
    """Generate one row for each integer from 0 to ``count - 1``. ``count`` must be at least 1."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), count - 1))


def with_columns_computed_once(rows: DataFrame, **values: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it, which would parse
    the same text repeatedly. It never pushes a filter below the generator it depends on.
    """
    return rows.select(
        "*", F.inline(F.array(F.struct(*(v.alias(name) for name, v in values.items()))))
    )
