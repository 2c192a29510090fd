"""Shared helpers for the built-in queries: the default report date, temporary tables and SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.schemas import BAR_PRICES, WINDOW_PRICES
from quotemill.sources.keyed import KeyedTable, Layout
from quotemill.sources.stores import MarketStores
from quotemill.sources.topics import FolderTopic
from quotemill.streaming.progress import Progress
from quotemill.workspace import new_scratch_path

# Default report date for queries.
AS_OF = datetime(2024, 2, 5, tzinfo=UTC)


def create_temp_table(
    spark: SparkSession, layout: Layout, initial_df: DataFrame | None = None
) -> KeyedTable:
    """Create a temporary table, optionally populated from ``initial_df``."""
    table = KeyedTable(spark, new_scratch_path(spark, "table"), layout).create()
    if initial_df is not None:
        table.upsert(initial_df)
    return table


def create_temp_stores(spark: SparkSession) -> MarketStores:
    """Create empty market stores in a scratch directory."""
    return MarketStores(spark, new_scratch_path(spark, "stores")).create()


def create_temp_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in a scratch directory."""
    return FolderTopic(spark, new_scratch_path(spark, "topic")).create()


def create_temp_stream_config(spark: SparkSession) -> Progress:
    """Create a config for a stream that uses a fresh checkpoint and stops after processing all available data."""
    return Progress(new_scratch_path(spark, "progress"))


AS_OF_SQL = "TIMESTAMPTZ '2024-02-05 00:00:00+00'"
LOOKBACK_START_SQL = "TIMESTAMPTZ '2024-01-06 00:00:00+00'"


def finite_sql(table: str, columns: Iterable[str]) -> str:
    """Build a subquery over ``table`` that replaces NaN and infinite values in ``columns`` with null."""
    replacements = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in columns
    )
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def decimal_sql(price: str) -> str:
    """Build SQL that rounds a price to four decimals, casting via text to use its shortest decimal representation."""
    return f"CASE WHEN abs({price}) < 1e-5 THEN 0 ELSE TRY_CAST(CAST({price} AS VARCHAR) AS DECIMAL(18,4)) END"


def accepted_sql(price_cols: Iterable[str]) -> str:
    """Build a predicate for the relational store's constraints, assuming a non-null symbol."""
    return " AND ".join(
        [
            "length(symbol) <= 10",
            *(f"coalesce(abs({name}), 0) < 1e14" for name in price_cols),
        ]
    )


def windows_sql(source: str, price_col: str = "price", extra: str = "") -> str:
    """Build SQL that aggregates ticks or bars into five-minute windows. Input values must be finite or null."""
    return f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, timestamp) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end,
       avg({price_col}) AS avg_price, TRY_CAST(round(sum(volume)) AS BIGINT) AS total_volume,
       max(high) AS max_price, min(low) AS min_price {extra}
FROM {source} WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""


def override_history_sql(history_sql: str, query: str) -> str:
    """Wrap ``query`` so that ``stored_windows`` resolves to the result of ``history_sql``."""
    return f"WITH history AS ({history_sql}) SELECT * FROM (WITH stored_windows AS (SELECT * FROM history) {query})"


FINITE_TICKS_SQL = finite_sql("ticks", ["price", "volume", "high", "low"])
KEYED_TICKS_SQL = f"(SELECT * FROM {FINITE_TICKS_SQL} WHERE symbol IS NOT NULL AND timestamp IS NOT NULL)"
FINITE_BARS_SQL = finite_sql("stored_bars", BAR_PRICES)
FINITE_WINDOWS_SQL = finite_sql("stored_windows", WINDOW_PRICES)
RECENT_WINDOWS_SQL = (
    f"(SELECT * FROM {FINITE_WINDOWS_SQL} WHERE window_start >= {LOOKBACK_START_SQL})"
)
