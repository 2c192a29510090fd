"""Queries that read stored windows by symbol and time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.operators import history
from quotemill.plans.common import (
    AS_OF,
    AS_OF_SQL,
    LOOKBACK_START_SQL,
    RECENT_WINDOWS_SQL,
)
from quotemill.sources.datasets import read_table


def lookback_scan(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the windows in the lookback period, used as input to reports and models."""
    return history.filter_lookback(
        read_table(spark, data_dir, "stored_windows"), as_of, days
    )


LOOKBACK_SCAN_SQL = f"SELECT * EXCLUDE (window_end) FROM {RECENT_WINDOWS_SQL}"


def latest_window(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return each symbol's latest window in the lookback period, even if its price is null."""
    return history.get_latest_windows(lookback_scan(spark, data_dir, as_of, days))


LATEST_WINDOW_SQL = f"""
{LOOKBACK_SCAN_SQL} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
"""


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's full history, ranked and sorted newest first."""
    ranked_df = history.add_recency_rank(read_table(spark, data_dir, "stored_windows"))
    return ranked_df.orderBy("symbol", "position")


NEWEST_FIRST_SQL = """
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) AS position FROM stored_windows
"""


def dual_history(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last ``days`` days of windows from both stores, labelled by store and ranked newest first."""
    primary, relational = (
        read_table(spark, data_dir, name)
        for name in ("stored_windows", "relational_windows")
    )
    return history.get_dual_store_history(primary, relational, as_of, days, symbols)


DUAL_HISTORY_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY store, symbol ORDER BY window_start DESC) AS position
FROM (SELECT 'primary' AS store, * FROM stored_windows UNION ALL SELECT 'relational', * FROM relational_windows)
WHERE window_start >= {LOOKBACK_START_SQL} AND window_end <= {AS_OF_SQL}
"""


def range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each history request, return its symbol's windows fully within the time range, ranked newest first."""
    requests, windows = (
        read_table(spark, data_dir, name)
        for name in ("history_requests", "stored_windows")
    )
    return history.query_history_ranges(requests, windows)


RANGE_SCAN_SQL = """
SELECT request_id, w.*, row_number() OVER (PARTITION BY request_id ORDER BY window_start DESC) AS position
FROM history_requests r
JOIN stored_windows w ON w.symbol = r.symbol AND window_start >= start_time AND window_end <= end_time
"""
