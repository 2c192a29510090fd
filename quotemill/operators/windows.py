"""Aggregate ticks and bars into tumbling event-time windows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill import defaults
from quotemill.functions.clock import floor_time, format_interval, shift_time, utc_day
from quotemill.functions.columns import all_not_null
from quotemill.functions.numeric import (
    finite,
    nullify_non_finite,
    is_positive,
    round_to_bigint,
)
from quotemill.schemas import BAR_KEY, DOUBLE, WINDOW_KEY, WINDOW_MEASURES


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop ticks or bars with a null symbol or timestamp."""
    return df.filter(all_not_null(BAR_KEY))


def aggregate_tick_windows(
    ticks: DataFrame,
    size: timedelta = defaults.WINDOW,
    count_column: str | None = None,
    watermark_column: str | None = None,
) -> DataFrame:
    """Compute mean price, total volume, high and low per symbol and window, for batch or streaming input.

    Null, NaN and infinite values are ignored. Ticks with a null timestamp are dropped; those with a null
    symbol form their own group. ``count_column`` names an optional output column with the tick count.
    ``watermark_column`` names the streaming column whose watermark closes the windows.
    """
    watermark_keys = (
        [F.window(watermark_column, format_interval(size))] if watermark_column else []
    )
    return _aggregate_windows(
        ticks,
        size,
        "price",
        round_to_bigint(F.sum(finite("volume"))),
        count_column,
        *watermark_keys,
    )


def aggregate_bar_windows(
    bars: DataFrame, size: timedelta = defaults.WINDOW, count_column: str | None = None
) -> DataFrame:
    """Aggregate bars like ``aggregate_tick_windows``, using close prices. Integer volumes are summed exactly."""
    if bars.schema["volume"].dataType == DOUBLE:
        return aggregate_tick_windows(
            bars.withColumn("price", F.col("close")), size, count_column
        )
    return _aggregate_windows(bars, size, "close", F.try_sum("volume"), count_column)


def _aggregate_windows(
    df: DataFrame,
    size: timedelta,
    price_column: str,
    volume_agg: Column,
    count_column: str | None,
    *extra_keys: Column,
) -> DataFrame:
    count_columns = [count_column] if count_column else []
    return (
        df.filter(F.col("timestamp").isNotNull())
        .groupBy(
            "symbol", floor_time("timestamp", size).alias("window_start"), *extra_keys
        )
        .agg(
            F.avg(finite(price_column)).alias("avg_price"),
            volume_agg.alias("total_volume"),
            F.max(finite("high")).alias("max_price"),
            F.min(finite("low")).alias("min_price"),
            *(F.count("*").alias(name) for name in count_columns),
        )
        .select(
            *WINDOW_KEY,
            shift_time("window_start", size).alias("window_end"),
            *WINDOW_MEASURES,
            *count_columns,
        )
    )


def roll_up_windows(
    windows: DataFrame, period_minutes: Sequence[int] = (15, 60, 1440)
) -> DataFrame:
    """Roll up stored windows into longer periods, weighting windows equally at every period length.

    The table is pre-aggregated once, at the greatest common divisor of the periods; only those partial
    aggregates are replicated per period.
    """
    bucket_size = timedelta(minutes=math.gcd(*period_minutes))
    partial_aggs = (
        nullify_non_finite(windows)
        .groupBy("symbol", floor_time("window_start", bucket_size).alias("step_start"))
        .agg(
            F.count("*").alias("windows"),
            F.sum("avg_price").alias("price_sum"),
            F.count("avg_price").alias("prices"),
            F.sum("total_volume").alias("total_volume"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
        )
    )
    periods = [
        F.struct(
            F.lit(minutes).alias("period_minutes"),
            floor_time("step_start", timedelta(minutes=minutes)).alias("period_start"),
        )
        for minutes in period_minutes
    ]
    return (
        partial_aggs.select("*", F.inline(F.array(*periods)))
        .groupBy("symbol", "period_minutes", "period_start")
        .agg(
            F.sum("windows").alias("windows"),
            F.try_divide(F.sum("price_sum"), F.sum("prices")).alias("avg_price"),
            F.sum("total_volume").alias("total_volume"),
            F.max("max_price").alias("max_price"),
            F.min("min_price").alias("min_price"),
        )
    )


def compute_vwap(ticks: DataFrame, size: timedelta = defaults.WINDOW) -> DataFrame:
    """Compute per-window and cumulative daily volume-weighted average price (VWAP) from deduplicated ticks."""
    trades = (
        drop_null_keys(ticks)
        .filter(finite("price").isNotNull() & is_positive("volume"))
        .select(
            "tick_id",
            "symbol",
            floor_time("timestamp", size).alias("window_start"),
            "price",
            "volume",
        )
        .distinct()
    )
    windows = trades.groupBy("symbol", "window_start").agg(
        F.avg("price").alias("avg_price"),
        F.sum("volume").alias("volume"),
        F.sum(F.col("price") * F.col("volume")).alias("turnover"),
    )
    cumulative_window = (
        Window.partitionBy("symbol", "day")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return windows.withColumn("day", utc_day("window_start")).select(
        "symbol",
        "window_start",
        "avg_price",
        "volume",
        (F.col("turnover") / F.col("volume")).alias("vwap"),
        (
            F.sum("turnover").over(cumulative_window)
            / F.sum("volume").over(cumulative_window)
        ).alias("day_vwap"),
    )
