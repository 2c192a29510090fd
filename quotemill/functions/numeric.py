"""Numeric expressions that handle malformed and non-finite values, with or without ANSI mode."""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import column
from quotemill.schemas import DOUBLE

# Spark's casts alone would also accept forms such as "1d" and "0x1p3".
_DECIMAL_PATTERN = r"\A\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?\d+\s*\z"


def finite(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite. Spark orders NaN above infinity."""
    value = column(value)
    return F.when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    return df.withColumns(
        {f.name: finite(f.name) for f in df.schema if f.dataType == DOUBLE}
    )


def is_positive(value: Column | str) -> Column:
    """Return whether the value is finite and positive. Supports Parquet predicate pushdown."""
    value = column(value)
    return (value > 0) & (value < math.inf)


def round_to_bigint(value: Column | str) -> Column:
    """Round to the nearest bigint, with ties away from zero. Return null if non-finite or out of range."""
    return F.round(finite(value)).try_cast("bigint")


def as_doubles(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    """Cast the named columns to double."""
    return df.withColumns({name: F.col(name).cast("double") for name in column_names})


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid. Overflow yields infinity."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer, returning null if invalid."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def pct_change(current: Column | str, previous: Column | str) -> Column:
    """Return ``current / previous - 1``, or null if ``previous`` is zero."""
    return F.try_divide(current, previous) - 1


def pct_change_or_infinity(current: Column, previous: Column) -> Column:
    """Like ``pct_change``, but return signed infinity for a change from zero to a nonzero value."""
    signed_infinity = F.when(current > 0, math.inf).when(current < 0, -math.inf)
    return F.when(previous == 0, signed_infinity).otherwise(
        pct_change(current, previous)
    )
