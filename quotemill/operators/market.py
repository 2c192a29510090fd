"""Daily market aggregates: OHLCV bars, top movers and volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.clock import utc_day
from quotemill.functions.columns import earliest_present, latest_present
from quotemill.functions.numeric import nullify_non_finite, pct_change, is_positive
from quotemill.operators.series import Series, previous_non_null


def resample_daily_bars(bars: DataFrame) -> DataFrame:
    """Resample to one bar per symbol and UTC day, with its return relative to the previous non-null close."""
    daily_bars = (
        nullify_non_finite(bars)
        .groupBy("symbol", utc_day("timestamp").alias("day"))
        .agg(
            earliest_present("open", "timestamp").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            latest_present("close", "timestamp").alias("close"),
            F.sum("volume").alias("volume"),
            F.count("*").alias("bars"),
        )
    )
    preceding_days = (
        Window.partitionBy("symbol")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily_bars.withColumn(
        "day_return",
        pct_change("close", F.last("close", ignorenulls=True).over(preceding_days)),
    )


def get_top_movers(windows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` gainers and losers, by change from a symbol's first to last price of the day."""
    change = F.col("price_change")
    daily_changes = (
        windows.filter(is_positive("avg_price"))
        .groupBy(utc_day("window_start").alias("day"), "symbol")
        .agg(
            F.min_by("avg_price", "window_start").alias("first_price"),
            F.max_by("avg_price", "window_start").alias("last_price"),
        )
        .withColumn("price_change", pct_change("last_price", "first_price"))
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
    )
    rank_spec = Window.partitionBy("day", "side").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        daily_changes.withColumn("position", F.row_number().over(rank_spec))
        .filter(F.col("position") <= top_n)
        .select(
            "day",
            "side",
            "position",
            "symbol",
            "first_price",
            "last_price",
            "price_change",
        )
    )


def compute_daily_volatility(windows: DataFrame) -> DataFrame:
    """Compute the standard deviation, minimum and maximum of window-to-window returns per symbol and day."""
    valid_windows = windows.filter(is_positive("avg_price")).withColumn(
        "day", utc_day("window_start")
    )
    intraday_series = Series(["symbol", "day"], ["window_start"])
    return (
        intraday_series.add(valid_windows, previous=previous_non_null("avg_price"))
        .withColumn("change", pct_change("avg_price", "previous"))
        .filter(F.col("change").isNotNull())
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("return_count"),
            F.stddev_samp("change").alias("volatility"),
            F.max("change").alias("max_return"),
            F.min("change").alias("min_return"),
        )
    )
