"""Data quality audit queries for the feeds and stores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import feed_audits, profiles, store_audits
from quotemill.plans.common import (
    AS_OF,
    FINITE_BARS_SQL,
    FINITE_WINDOWS_SQL,
    KEYED_TICKS_SQL,
    RECENT_WINDOWS_SQL,
    decimal_sql,
)
from quotemill.plans.ingestion import (
    CLASSIFIED_RESPONSES_SQL,
    MESSAGE_OBJECTS_SQL,
    POLLED_BARS_SQL,
    WATCHLIST_ENTRIES_SQL,
    polled_bars,
)
from quotemill.plans.storage import BAR_WRITES_SQL
from quotemill.schemas import BAR_VALUES
from quotemill.sources.datasets import read_table
from quotemill.sources.files import repartition_small_scan


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize poll outcomes per symbol and day."""
    return feed_audits.summarize_poll_health(
        read_table(spark, data_dir, "intraday_responses")
    )


POLL_HEALTH_SQL = f"""
SELECT symbol, CAST(fetched_at AS DATE) AS day, count(*) AS polls,
       count(*) FILTER (reason = 'status') AS failed, count(*) FILTER (reason = 'body') AS unreadable,
       count(*) FILTER (reason = 'no_series') AS empty, count(*) FILTER (reason IS NULL) AS delivered,
       max(fetched_at) FILTER (reason IS NULL) AS last_delivered_at
FROM ({CLASSIFIED_RESPONSES_SQL}) GROUP BY 1, 2
"""


def poll_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize duplicate bars, revisions and volume inflation from overlapping polls, per symbol."""
    return feed_audits.summarize_poll_overlap(polled_bars(spark, data_dir))


POLL_OVERLAP_AUDIT_SQL = f"""
SELECT symbol, CAST(sum(sent) AS BIGINT) AS bars_sent, count(*) AS bars_distinct,
       count(*) FILTER (variants > 1) AS bars_revised,
       CAST(sum(volume_sent) AS BIGINT) AS volume_sent, CAST(sum(volume_final) AS BIGINT) AS volume_final
FROM (SELECT symbol, timestamp, count(*) AS sent, count(DISTINCT (open, high, low, close, volume)) AS variants,
             sum(volume) AS volume_sent, last(volume ORDER BY fetched_at, response_id) AS volume_final
      FROM ({POLLED_BARS_SQL}) GROUP BY 1, 2)
GROUP BY 1
"""


def topic_shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize topic message counts and sizes by hour and payload shape."""
    return feed_audits.summarize_message_shapes(
        repartition_small_scan(read_table(spark, data_dir, "topic_messages"))
    )


TOPIC_SHAPE_AUDIT_SQL = f"""
SELECT date_trunc('hour', published_at) AS hour_start,
       CASE WHEN size = 0 THEN 'empty' WHEN object IS NULL THEN 'junk'
            WHEN json_type(object, '$.price') <> 'NULL' THEN 'tick'
            WHEN json_type(object, '$.close') <> 'NULL' THEN 'bar'
            WHEN json_type(object, '$.chart') <> 'NULL' THEN 'chart' ELSE 'other' END AS shape,
       count(*) AS messages, CAST(sum(size) AS BIGINT) AS total_bytes, max(size) AS largest_bytes
FROM (SELECT *, coalesce(octet_length(value), 0) AS size FROM ({MESSAGE_OBJECTS_SQL})) GROUP BY 1, 2
"""


def tick_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late ticks and affected windows per symbol for an allowed lateness of 1, 5 and 60 minutes."""
    return feed_audits.profile_tick_lateness(read_table(spark, data_dir, "ticks"))


TICK_LATENESS_PROFILE_SQL = f"""
SELECT symbol, allowance_seconds, count(*) AS ticks,
       count(*) FILTER (received_at > window_end + to_seconds(allowance_seconds)) AS late_ticks,
       count(DISTINCT window_end) FILTER (received_at > window_end + to_seconds(allowance_seconds)) AS late_windows
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end,
             unnest([60, 300, 3600]) AS allowance_seconds
      FROM (SELECT DISTINCT * FROM {KEYED_TICKS_SQL}))
GROUP BY 1, 2
"""


def watchlist_coverage(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count watchlists, polls and recent windows for each watchlisted or polled symbol."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("watchlists", "intraday_responses", "stored_windows")
    )
    return feed_audits.compute_watchlist_coverage(*tables, as_of)


WATCHLIST_COVERAGE_SQL = f"""
SELECT symbol, coalesce(lists, 0) AS lists, coalesce(polls, 0) AS polls, last_ok_at,
       coalesce(windows, 0) AS windows, last_window_start
FROM (SELECT symbol, count(*) AS lists FROM ({WATCHLIST_ENTRIES_SQL}) GROUP BY 1)
FULL JOIN (SELECT symbol, count(*) AS polls, max(fetched_at) FILTER (status_code = 200) AS last_ok_at
           FROM intraday_responses GROUP BY 1) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS windows, max(window_start) AS last_window_start
           FROM {RECENT_WINDOWS_SQL} GROUP BY 1) USING (symbol)
"""


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incomplete, inconsistent or time-misaligned stored bars, with one row per rule violation."""
    return store_audits.find_bar_violations(read_table(spark, data_dir, "stored_bars"))


BAR_QUALITY_AUDIT_SQL = f"""
SELECT * FROM (
  SELECT symbol, timestamp, unnest([
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value' END,
    CASE WHEN high < low THEN 'high_below_low' END,
    CASE WHEN open > high OR open < low OR close > high OR close < low THEN 'outside_range' END,
    CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'price_not_positive' END,
    CASE WHEN volume < 0 THEN 'negative_volume' END,
    CASE WHEN timestamp <> time_bucket(INTERVAL 5 MINUTE, timestamp) THEN 'off_grid' END]) AS rule
  FROM {FINITE_BARS_SQL}
) WHERE rule IS NOT NULL
"""


def _differs_sql(name: str, left_alias: str, right_alias: str) -> str:
    return f"CASE WHEN {left_alias}.{name} IS DISTINCT FROM {right_alias}.{name} THEN '{name}' END"


def _price_differs_sql(name: str) -> str:
    return f"CASE WHEN abs(p.{name}) >= 1e14 OR {decimal_sql(f'p.{name}')} IS DISTINCT FROM r.{name} THEN '{name}' END"


def bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars whose values differ between first-write-wins and last-write-wins semantics."""
    stored, incoming = (
        read_table(spark, data_dir, name) for name in ("stored_bars", "incoming_bars")
    )
    return store_audits.find_bar_revisions(stored, incoming)


BAR_REVISIONS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY write_id NULLS FIRST) AS turn,
         count(*) OVER (PARTITION BY symbol, timestamp) AS writes
  FROM ({BAR_WRITES_SQL})
)
SELECT symbol, timestamp, a.writes,
       concat_ws(',', {", ".join(_differs_sql(name, "a", "z") for name in BAR_VALUES)}) AS changed_fields,
       a.close AS first_close, z.close AS last_close, a.volume AS first_volume, z.volume AS last_volume
FROM numbered a JOIN numbered z USING (symbol, timestamp)
WHERE a.turn = 1 AND z.turn = z.writes AND changed_fields <> ''
"""


def window_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows that differ between the primary and relational stores or are missing from either."""
    primary, relational = (
        read_table(spark, data_dir, name)
        for name in ("stored_windows", "relational_windows")
    )
    return store_audits.find_store_differences(primary, relational)


WINDOW_STORE_RECONCILE_SQL = f"""
SELECT symbol, window_start,
       CASE WHEN r.symbol IS NULL THEN 'only_primary' WHEN p.symbol IS NULL THEN 'only_relational'
            ELSE 'different' END AS status,
       CASE WHEN status = 'different' THEN concat_ws(',',
         {_differs_sql("window_end", "p", "r")}, {_price_differs_sql("avg_price")},
         {_differs_sql("total_volume", "p", "r")}, {_price_differs_sql("max_price")},
         {_price_differs_sql("min_price")}) END AS changed_fields,
       p.total_volume AS primary_volume, r.total_volume AS relational_volume
FROM {FINITE_WINDOWS_SQL} p FULL JOIN relational_windows r USING (symbol, window_start)
WHERE changed_fields IS DISTINCT FROM ''
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps in each symbol's windows and count the raw bars available for backfill."""
    windows, bars = (
        read_table(spark, data_dir, name) for name in ("stored_windows", "stored_bars")
    )
    return store_audits.find_history_gaps(windows, bars)


HISTORY_GAPS_SQL = """
SELECT *, CAST(ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 300e6) AS BIGINT) AS missing_windows,
       (SELECT count(*) FROM stored_bars b
        WHERE b.symbol = g.symbol AND b.timestamp >= gap_start AND b.timestamp < gap_end) AS raw_bars
FROM (SELECT symbol, window_start + INTERVAL 5 MINUTE AS gap_start,
             lead(window_start) OVER (PARTITION BY symbol, CAST(window_start AS DATE) ORDER BY window_start) AS gap_end
      FROM stored_windows) g
WHERE gap_end > gap_start
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of tick prices per symbol and day."""
    return profiles.estimate_price_quantiles(read_table(spark, data_dir, "ticks"))


DAILY_PRICES_SQL = f"""
SELECT symbol, CAST(timestamp AS DATE) AS day, list(price) AS prices
FROM {KEYED_TICKS_SQL} WHERE price IS NOT NULL GROUP BY 1, 2
"""


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and window counts in the feed, per day and overall."""
    return profiles.estimate_distinct_keys(read_table(spark, data_dir, "ticks"))


EXACT_DISTINCT_KEYS_SQL = f"""
SELECT CAST(received_at AS DATE) AS day, count(*) AS ticks, count(DISTINCT symbol) AS symbols,
       count(DISTINCT (symbol, time_bucket(INTERVAL 5 MINUTE, timestamp))) AS windows
FROM {KEYED_TICKS_SQL} GROUP BY ROLLUP (day) ORDER BY day
"""


def approx_busy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return symbols that account for at least 1% of the feed's ticks."""
    return profiles.find_frequent_symbols(read_table(spark, data_dir, "ticks"))


APPROX_BUSY_SYMBOLS_SQL = """
SELECT symbol, count(*) AS ticks, (SELECT count(symbol) FROM ticks) AS total_ticks
FROM ticks WHERE symbol IS NOT NULL GROUP BY 1 HAVING 100 * count(*) >= (SELECT count(symbol) FROM ticks)
"""
