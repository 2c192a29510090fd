"""Conform rows to the column types and constraints of the stores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.columns import all_not_null
from quotemill.functions.numeric import finite, nullify_non_finite, round_to_bigint
from quotemill.schemas import DOUBLE, MAX_SYMBOL_LENGTH, STORED_PRICE_TYPE

_PRICE_LIMIT = 10.0 ** (STORED_PRICE_TYPE.precision - STORED_PRICE_TYPE.scale)


def conform_windows(windows: DataFrame) -> DataFrame:
    """Prepare windows for storage: round volumes to integers and replace NaN and infinities with null."""
    if windows.schema["total_volume"].dataType == DOUBLE:
        windows = windows.withColumn("total_volume", round_to_bigint("total_volume"))
    return nullify_non_finite(windows)


def get_reject_reason(key_cols: Sequence[str], price_cols: Sequence[str]) -> Column:
    """Return why the relational store rejects a row, or null if valid. The primary store rejects only ``null_key``."""
    return (
        F.when(~all_not_null(key_cols), "null_key")
        .when(F.length("symbol") > MAX_SYMBOL_LENGTH, "symbol_too_long")
        .when(
            F.greatest(*(F.abs(finite(name)) for name in price_cols)) >= _PRICE_LIMIT,
            "price_overflow",
        )
    )


def conform(
    df: DataFrame, key_cols: Sequence[str], price_cols: Sequence[str]
) -> DataFrame:
    """Cast ``price_cols`` to four decimal places and add ``reject_reason``. Prices that overflow become null."""
    decimal_prices = {
        name: finite(name).try_cast(STORED_PRICE_TYPE) for name in price_cols
    }
    return df.withColumns(
        {**decimal_prices, "reject_reason": get_reject_reason(key_cols, price_cols)}
    )


def filter_conforming_rows(
    df: DataFrame, key_cols: Sequence[str], price_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that the relational store accepts, cast to its column types."""
    return (
        conform(df, key_cols, price_cols)
        .filter(F.col("reject_reason").isNull())
        .drop("reject_reason")
    )
