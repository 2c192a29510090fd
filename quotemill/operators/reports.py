"""Symbol reports: last price and the average, high, low and volume over a lookback period.

The average is a mean of window means, not weighted by volume. Reports over multiple or rolling ranges
merge partial aggregates from ``aggregate_totals``, so the windows are aggregated only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.functions.clock import (
    DAY,
    as_utc,
    floor_time,
    to_micros,
    shift_time,
    utc_day,
)
from quotemill.functions.columns import earliest_present, latest_present
from quotemill.functions.numeric import nullify_non_finite
from quotemill.operators.history import (
    explode_range_days,
    filter_lookback,
    get_lookback_start,
)
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.windows import drop_null_keys, aggregate_tick_windows
from quotemill.schemas import BIGINT, DOUBLE, STRING, build_schema
from quotemill.workspace import materialize

# Report columns. The names are fixed regardless of the lookback length.
REPORT_METRICS = {
    "last_price": DOUBLE,
    "30_day_avg": DOUBLE,
    "30_day_high": DOUBLE,
    "30_day_low": DOUBLE,
    "30_day_volume": BIGINT,
}
REPORT_SCHEMA = build_schema(symbol=STRING, **REPORT_METRICS)

_REQUEST_KEY = ["symbol", "end_time"]
_BUCKET_SIZES = (DAY, timedelta(hours=1), timedelta(minutes=1), timedelta(seconds=1))


def aggregate_totals(
    windows: DataFrame, *keys: Column | str, **extra: Column
) -> DataFrame:
    """Group windows by ``keys`` and compute the partial aggregates needed to build a report."""
    return windows.groupBy(*keys).agg(
        F.count("*").alias("windows"),
        F.max("window_start").alias("last_start"),
        F.max_by("avg_price", "window_start").alias("last_price"),
        F.sum("avg_price").alias("price_sum"),
        F.count("avg_price").alias("prices"),
        F.max("max_price").alias("high"),
        F.min("min_price").alias("low"),
        F.sum("total_volume").alias("volume"),
        *(agg_expr.alias(name) for name, agg_expr in extra.items()),
    )


def daily_totals(windows: DataFrame) -> DataFrame:
    """Compute ``aggregate_totals`` per symbol and UTC day."""
    return aggregate_totals(windows, "symbol", utc_day("window_start").alias("day"))


def _report_metric_columns(
    over: Callable[[Column], Column] = lambda agg_expr: agg_expr,
) -> list[Column]:
    return [
        over(F.sum("windows")).alias("windows"),
        over(F.max_by("last_price", "last_start")).alias("last_price"),
        F.try_divide(over(F.sum("price_sum")), over(F.sum("prices"))).alias(
            "30_day_avg"
        ),
        over(F.max("high")).alias("30_day_high"),
        over(F.min("low")).alias("30_day_low"),
        F.coalesce(over(F.sum("volume")), F.lit(0)).alias("30_day_volume"),
    ]


def report_from_totals(parts: DataFrame) -> DataFrame:
    """Merge non-overlapping partial aggregates into one report per symbol, including its ``windows`` count."""
    return parts.groupBy("symbol").agg(*_report_metric_columns())


def build_symbol_report(
    windows: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Build a report for each symbol with at least one window in the lookback period."""
    return report_from_totals(
        aggregate_totals(filter_lookback(windows, as_of, days, symbols), "symbol")
    ).select(*REPORT_SCHEMA.names)


def build_tick_report(
    ticks: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the report from ticks, filtering them first because a filter on windows cannot be pushed down."""
    recent_ticks = drop_null_keys(ticks).filter(
        F.col("timestamp") >= get_lookback_start(as_of, days)
    )
    return build_symbol_report(aggregate_tick_windows(recent_ticks), as_of, days)


def build_daily_reports(windows: DataFrame, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Build a rolling report over ``days`` calendar days, as of the end of each day a symbol traded."""
    rolling_window = (
        Window.partitionBy("symbol")
        .orderBy("day_number")
        .rangeBetween(1 - days, Window.currentRow)
    )
    daily = daily_totals(nullify_non_finite(windows)).withColumn(
        "day_number", F.unix_date("day")
    )
    return daily.select(
        "symbol",
        "day",
        *_report_metric_columns(lambda agg_expr: agg_expr.over(rolling_window)),
    )


def build_point_in_time_reports(
    requests: DataFrame,
    windows: DataFrame,
    days: int = LOOKBACK_DAYS,
    edge_rows: int = 500,
) -> DataFrame:
    """Build a report for each request from the windows that had closed by its ``end_time``.

    Duplicate requests are computed once. Days fully inside the range use pre-aggregated totals, and only
    boundary days are read window by window. For a symbol with more than ``edge_rows`` windows in a
    day, the boundaries are first narrowed in the same way using hour, minute and second buckets.
    """
    closed_windows = nullify_non_finite(windows).filter(F.col("window_end").isNotNull())
    ranges = (
        requests.select(*_REQUEST_KEY)
        .distinct()
        .withColumn("start_time", shift_time("end_time", -timedelta(days)))
    )
    daily_counts = closed_windows.groupBy("symbol", utc_day("window_start")).count()
    dense_symbols = (
        daily_counts.filter(F.col("count") > edge_rows).select("symbol").distinct()
    )
    if dense_symbols.isEmpty():
        partial_aggs = _aggregate_range_totals(ranges, closed_windows, [DAY])
    else:
        dense_symbols = materialize(dense_symbols, "symbols")
        sparse_windows, dense_windows = (
            skew_safe_join(closed_windows, dense_symbols, ["symbol"], how)
            for how in ("anti", "semi")
        )
        partial_aggs = _aggregate_range_totals(
            ranges, sparse_windows, [DAY]
        ).unionByName(_aggregate_range_totals(ranges, dense_windows, _BUCKET_SIZES))
    reports = skew_safe_join(
        requests,
        partial_aggs.groupBy(*_REQUEST_KEY).agg(*_report_metric_columns()),
        _REQUEST_KEY,
    )
    return reports.select(
        "request_id",
        "symbol",
        F.col("end_time").alias("as_of"),
        "windows",
        *REPORT_METRICS,
    )


def _aggregate_range_totals(
    ranges: DataFrame, windows: DataFrame, bucket_sizes: Sequence[timedelta]
) -> DataFrame:
    """Return partial aggregates covering each range: full buckets of each size, then the remaining windows."""
    start = F.col("start_time")
    end = F.col("end_time")
    is_contained = (F.col("first_start") >= start) & (F.col("last_end") <= end)
    is_out_of_range = (F.col("last_start") < start) | (F.col("first_end") > end)
    bounds = {
        "first_start": F.min("window_start"),
        "first_end": F.min("window_end"),
        "last_end": F.max("window_end"),
    }

    boundary_buckets = explode_range_days(ranges, windows).withColumnRenamed(
        "day", "block"
    )
    bucket = utc_day("window_start")
    contained_totals = []
    for bucket_size in bucket_sizes:
        sub_bucket = floor_time("window_start", bucket_size)
        bucket_totals = aggregate_totals(
            windows,
            "symbol",
            bucket.alias("block"),
            sub_bucket.alias("finer"),
            **bounds,
        )
        joined = boundary_buckets.join(bucket_totals, ["symbol", "block"])
        contained_totals.append(joined.filter(is_contained))
        boundary_buckets = joined.filter(~is_contained & ~is_out_of_range).select(
            *_REQUEST_KEY, start, F.col("finer").alias("block")
        )
        bucket = sub_bucket

    boundary_windows = boundary_buckets.join(
        windows.withColumn("block", bucket), ["symbol", "block"]
    )
    boundary_totals = aggregate_totals(
        boundary_windows.filter(
            (F.col("window_start") >= start) & (F.col("window_end") <= end)
        ),
        *_REQUEST_KEY,
    )
    return reduce(
        DataFrame.unionByName,
        (totals.select(*boundary_totals.columns) for totals in contained_totals),
        boundary_totals,
    )


def downsample_for_chart(
    windows: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS, width: int = 800
) -> DataFrame:
    """Downsample to the first, last, min and max price and total volume per symbol and pixel column.

    These four prices render the same line as the full set of windows.
    """
    elapsed_micros = F.unix_micros("window_start") - F.unix_micros(
        F.lit(get_lookback_start(as_of, days))
    )
    pixel = F.call_function(
        "div", elapsed_micros * width, F.lit(to_micros(timedelta(days)))
    ).cast("int")
    return (
        filter_lookback(windows, as_of, days)
        .filter(F.col("window_start") < as_utc(as_of))
        .groupBy("symbol", pixel.alias("pixel"))
        .agg(
            earliest_present("avg_price", "window_start").alias("first_price"),
            latest_present("avg_price", "window_start").alias("last_price"),
            F.min("avg_price").alias("low_price"),
            F.max("avg_price").alias("high_price"),
            F.coalesce(F.sum("total_volume"), F.lit(0)).alias("volume"),
        )
    )
