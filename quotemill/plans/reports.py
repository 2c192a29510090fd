"""Queries that aggregate ticks into windows, and windows into reports and charts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.operators import reports, windows
from quotemill.operators.responses import get_latest_bars
from quotemill.plans.common import (
    AS_OF,
    AS_OF_SQL,
    FINITE_TICKS_SQL,
    FINITE_WINDOWS_SQL,
    KEYED_TICKS_SQL,
    LOOKBACK_START_SQL,
    RECENT_WINDOWS_SQL,
    windows_sql,
)
from quotemill.plans.ingestion import CURRENT_BARS_SQL, polled_bars
from quotemill.sources.datasets import read_table

_REPORT_METRICS_SQL = """
arg_max_null(avg_price, window_start) AS last_price, avg(avg_price) AS "30_day_avg",
max(max_price) AS "30_day_high", min(min_price) AS "30_day_low",
CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS "30_day_volume"
"""


def report_sql(history_sql: str) -> str:
    """Build SQL that aggregates the windows from ``history_sql`` per symbol over the lookback period."""
    return f"SELECT symbol, {_REPORT_METRICS_SQL} FROM ({history_sql}) WHERE window_start >= {LOOKBACK_START_SQL} GROUP BY 1"


def window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the recorded ticks into five-minute windows per symbol."""
    return windows.aggregate_tick_windows(read_table(spark, data_dir, "ticks"))


WINDOW_AGGREGATE_SQL = windows_sql(FINITE_TICKS_SQL)


def window_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each window's volume-weighted average price (VWAP), cumulative daily VWAP and unweighted mean."""
    return windows.compute_vwap(read_table(spark, data_dir, "ticks"))


WINDOW_VWAP_SQL = f"""
SELECT symbol, window_start, avg_price, volume, turnover / volume AS vwap,
       sum(turnover) OVER so_far / sum(volume) OVER so_far AS day_vwap
FROM (SELECT symbol, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
             avg(price) AS avg_price, sum(volume) AS volume, sum(price * volume) AS turnover
      FROM (SELECT DISTINCT * FROM {KEYED_TICKS_SQL}) WHERE price IS NOT NULL AND volume > 0 GROUP BY 1, 2)
WINDOW so_far AS (PARTITION BY symbol, CAST(window_start AS DATE) ORDER BY window_start)
"""


def window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored windows to 15-minute, hourly and daily periods."""
    return windows.roll_up_windows(read_table(spark, data_dir, "stored_windows"))


WINDOW_ROLLUP_SQL = f"""
SELECT symbol, period_minutes, time_bucket(to_minutes(period_minutes), window_start) AS period_start,
       count(*) AS windows, avg(avg_price) AS avg_price, CAST(sum(total_volume) AS BIGINT) AS total_volume,
       max(max_price) AS max_price, min(min_price) AS min_price
FROM (SELECT *, unnest([15, 60, 1440]) AS period_minutes FROM {FINITE_WINDOWS_SQL}) GROUP BY 1, 2, 3
"""


def symbol_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Report each symbol's last price and its average, high, low and volume over the lookback period."""
    return reports.build_symbol_report(
        read_table(spark, data_dir, "stored_windows"), as_of, days, symbols
    )


SYMBOL_REPORT_SQL = report_sql(FINITE_WINDOWS_SQL)


def ticks_to_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Aggregate the recorded ticks into windows and build the symbol report from them."""
    return reports.build_tick_report(read_table(spark, data_dir, "ticks"), as_of, days)


TICKS_TO_REPORT_SQL = report_sql(windows_sql(KEYED_TICKS_SQL))


def responses_to_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build the symbol report directly from provider responses, deduplicating re-sent bars."""
    return reports.build_symbol_report(
        windows.aggregate_bar_windows(get_latest_bars(polled_bars(spark, data_dir))),
        as_of,
        days,
    )


RESPONSES_TO_REPORT_SQL = report_sql(windows_sql(f"({CURRENT_BARS_SQL})", "close"))


def report_as_of_requests(
    spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build a point-in-time report for each history request, as of the request's end time."""
    requests, stored_windows = (
        read_table(spark, data_dir, name)
        for name in ("history_requests", "stored_windows")
    )
    return reports.build_point_in_time_reports(requests, stored_windows, days)


REPORT_AS_OF_REQUESTS_SQL = f"""
SELECT request_id, r.symbol, end_time AS as_of, count(*) AS windows, {_REPORT_METRICS_SQL}
FROM history_requests r JOIN {FINITE_WINDOWS_SQL} w
  ON w.symbol = r.symbol AND window_start >= end_time - INTERVAL 720 HOUR AND window_end <= end_time
GROUP BY 1, 2, 3
"""


def daily_report_history(
    spark: SparkSession, data_dir: str, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Build the trailing report for each symbol on each day it traded."""
    return reports.build_daily_reports(
        read_table(spark, data_dir, "stored_windows"), days
    )


DAILY_REPORT_HISTORY_SQL = f"""
SELECT d.symbol, day, count(*) AS windows, {_REPORT_METRICS_SQL}
FROM (SELECT DISTINCT symbol, CAST(window_start AS DATE) AS day FROM stored_windows) d
JOIN {FINITE_WINDOWS_SQL} w ON w.symbol = d.symbol AND CAST(window_start AS DATE) BETWEEN day - 29 AND day
GROUP BY 1, 2
"""


def chart_series(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Downsample each symbol's lookback period to one point per pixel column of its price and volume charts."""
    return reports.downsample_for_chart(
        read_table(spark, data_dir, "stored_windows"), as_of, days
    )


CHART_SERIES_SQL = f"""
SELECT symbol, CAST((epoch_us(window_start) - epoch_us({LOOKBACK_START_SQL})) // 60000000 // 54 AS INT) AS pixel,
       arg_min(avg_price, window_start) AS first_price, arg_max(avg_price, window_start) AS last_price,
       min(avg_price) AS low_price, max(avg_price) AS high_price,
       CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS volume
FROM {RECENT_WINDOWS_SQL} WHERE window_start < {AS_OF_SQL} GROUP BY 1, 2
"""
