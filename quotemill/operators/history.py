"""Query stored windows by symbol and time range."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.functions.clock import as_utc, utc_day
from quotemill.functions.columns import all_not_null
from quotemill.functions.numeric import as_doubles, nullify_non_finite
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.series import SYMBOL_WINDOWS, Series, row_position
from quotemill.operators.versions import last_per_key
from quotemill.schemas import WINDOW_SCHEMA, WINDOW_KEY, WINDOW_MEASURES, WINDOW_PRICES


def get_lookback_start(as_of: datetime, days: int = LOOKBACK_DAYS) -> datetime:
    """Return the UTC timestamp ``days`` * 24 hours before ``as_of``."""
    return as_utc(as_of) - timedelta(days=days)


def filter_by_symbols(df: DataFrame, symbols: Sequence[str] | None) -> DataFrame:
    """Filter to the given symbols, or return all rows if ``symbols`` is ``None``."""
    return df if symbols is None else df.filter(F.col("symbol").isin(list(symbols)))


def filter_lookback(
    windows: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return windows from ``days`` before ``as_of`` onwards, with NaN and infinities replaced by null.

    This is the input to reports and models. There is no upper bound, so reports always include the latest windows.
    """
    recent_windows = filter_by_symbols(windows, symbols).filter(
        F.col("window_start") >= get_lookback_start(as_of, days)
    )
    return nullify_non_finite(recent_windows.select(*WINDOW_KEY, *WINDOW_MEASURES))


def within(
    windows: DataFrame,
    start: datetime,
    end: datetime,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the windows fully contained in a time range, with their stored values unchanged."""
    in_range = (F.col("window_start") >= as_utc(start)) & (
        F.col("window_end") <= as_utc(end)
    )
    return filter_by_symbols(windows, symbols).filter(in_range)


def add_recency_rank(windows: DataFrame) -> DataFrame:
    """Add ``position``, each window's recency rank within its symbol (1 is the latest)."""
    return SYMBOL_WINDOWS.add(windows, backwards=True, position=row_position())


def get_latest_windows(windows: DataFrame) -> DataFrame:
    """Return the latest row for each symbol, even if its values are null."""
    return last_per_key(windows, ["symbol"], ["window_start"])


def union_stores(price_cols: Sequence[str], **stores: DataFrame) -> DataFrame:
    """Union the rows of several stores, adding a ``store`` column and casting ``price_cols`` to double."""
    tagged_dfs = (
        as_doubles(df, price_cols).select(F.lit(name).alias("store"), "*")
        for name, df in stores.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def get_dual_store_history(
    primary: DataFrame,
    relational: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last ``days`` of windows from both stores, ranked newest first per store and symbol."""
    combined = union_stores(WINDOW_PRICES, primary=primary, relational=relational)
    recent_windows = within(combined, get_lookback_start(as_of, days), as_of, symbols)
    return Series(["store", "symbol"], ["window_start"]).add(
        recent_windows, backwards=True, position=row_position()
    )


def query_history_ranges(requests: DataFrame, windows: DataFrame) -> DataFrame:
    """For each request, return the symbol's windows fully contained in the requested range, ranked newest first."""
    in_range = (F.col("window_start") >= F.col("start_time")) & (
        F.col("window_end") <= F.col("end_time")
    )
    results = (
        explode_range_days(requests, windows)
        .join(windows.withColumn("day", utc_day("window_start")), ["symbol", "day"])
        .filter(in_range)
        .select("request_id", *WINDOW_SCHEMA.names)
    )
    return rank_range_results(results, bound=windows.select("symbol"))


def rank_range_results(results: DataFrame, bound: DataFrame | None = None) -> DataFrame:
    """Add ``position``, each window's recency rank within its request (1 is the latest)."""

    def add_position(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(df, backwards=True, position=row_position())

    return Series(["request_id"], ["window_start"]).apply(results, add_position, bound)


def explode_range_days(ranges: DataFrame, windows: DataFrame) -> DataFrame:
    """Explode each ``symbol`` range into one row per ``day`` on which a matching window could start.

    This turns a range join into an equi-join on symbol and day, so a hot symbol's requests are spread
    over many tasks and join only the requested days. Ranges are clamped to the symbol's history, which
    keeps open-ended ones cheap. A malformed window that ends before it starts can match a range that
    ends before the window starts, so each range is extended by the symbol's largest such inversion.
    """
    date_bounds = windows.groupBy("symbol").agg(
        utc_day(F.min("window_start")).alias("first_day"),
        utc_day(F.max("window_start")).alias("last_day"),
        F.max(F.datediff(utc_day("window_start"), utc_day("window_end"))).alias(
            "reversed_days"
        ),
    )
    start_day = F.greatest(utc_day("start_time"), "first_day")
    end_day = F.least(
        F.date_add(utc_day("end_time"), F.greatest("reversed_days", F.lit(0))),
        "last_day",
    )
    with_bounds = skew_safe_join(
        ranges.filter(all_not_null(["symbol", "start_time", "end_time"])),
        date_bounds,
        ["symbol"],
    )
    return with_bounds.select(
        *ranges.columns,
        F.explode(F.when(start_day <= end_day, F.sequence(start_day, end_day))).alias(
            "day"
        ),
    )
