"""Price analytics queries: daily aggregates, smoothing, outliers and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import correlation, market, outliers, smoothing
from quotemill.plans.common import FINITE_BARS_SQL, FINITE_WINDOWS_SQL
from quotemill.plans.ingestion import WATCHLIST_ENTRIES_SQL
from quotemill.sources.datasets import read_table

PRICED_WINDOWS_SQL = f"SELECT *, CAST(window_start AS DATE) AS day FROM {FINITE_WINDOWS_SQL} WHERE avg_price > 0"


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the stored bars to daily bars and compute daily returns."""
    return market.resample_daily_bars(read_table(spark, data_dir, "stored_bars"))


DAILY_BARS_SQL = f"""
SELECT *, close / nullif(lag(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day), 0) - 1 AS day_return
FROM (SELECT symbol, CAST(timestamp AS DATE) AS day, arg_min(open, timestamp) AS open, max(high) AS high,
             min(low) AS low, arg_max(close, timestamp) AS close, CAST(sum(volume) AS BIGINT) AS volume,
             count(*) AS bars
      FROM {FINITE_BARS_SQL} GROUP BY 1, 2)
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.get_top_movers(read_table(spark, data_dir, "stored_windows"))


TOP_MOVERS_SQL = f"""
WITH moves AS (
  SELECT day, symbol, arg_min(avg_price, window_start) AS first_price, arg_max(avg_price, window_start) AS last_price,
         last_price / first_price - 1 AS price_change
  FROM ({PRICED_WINDOWS_SQL}) GROUP BY 1, 2
)
SELECT day, CASE WHEN price_change > 0 THEN 'gainer' ELSE 'loser' END AS side,
       CAST(row_number() OVER (PARTITION BY day, side ORDER BY abs(price_change) DESC, symbol) AS INT) AS position,
       symbol, first_price, last_price, price_change
FROM moves WHERE price_change <> 0 QUALIFY position <= 10
"""


def return_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the volatility and the minimum and maximum return per symbol and day."""
    return market.compute_daily_volatility(
        read_table(spark, data_dir, "stored_windows")
    )


RETURN_VOLATILITY_SQL = f"""
SELECT symbol, day, count(*) AS return_count, stddev_samp(change) AS volatility,
       max(change) AS max_return, min(change) AS min_return
FROM (SELECT *, avg_price / lag(avg_price) OVER (PARTITION BY symbol, day ORDER BY window_start) - 1 AS change
      FROM ({PRICED_WINDOWS_SQL}))
WHERE change IS NOT NULL GROUP BY 1, 2
"""


def price_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average of each symbol's price with a span of twelve windows."""
    return smoothing.compute_price_ema(read_table(spark, data_dir, "stored_windows"))


PRICE_EMA_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
  SELECT symbol, window_start, avg_price, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS place
  FROM {FINITE_WINDOWS_SQL}
), smoothed AS (
  SELECT symbol, window_start, place, avg_price AS ema FROM numbered WHERE place = 1
  UNION ALL
  SELECT n.symbol, n.window_start, n.place, coalesce(2 / 13 * n.avg_price + (1 - 2 / 13) * ema, n.avg_price, ema)
  FROM smoothed s JOIN numbered n ON n.symbol = s.symbol AND n.place = s.place + 1
)
SELECT symbol, window_start, ema FROM smoothed
"""


def return_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outlier returns using iterative sigma clipping at four standard deviations."""
    return outliers.detect_return_outliers(
        read_table(spark, data_dir, "stored_windows")
    )


RETURN_OUTLIERS_SQL = f"""
WITH RECURSIVE passes AS (
  SELECT symbol, window_start,
         avg_price / lag(avg_price) OVER (PARTITION BY symbol ORDER BY window_start) - 1 AS price_change,
         0 AS pass, false AS removed
  FROM ({PRICED_WINDOWS_SQL}) QUALIFY price_change IS NOT NULL
  UNION ALL
  SELECT * FROM (
    SELECT symbol, window_start, price_change, pass + 1,
           min(price_change) OVER own < max(price_change) OVER own
           AND abs(price_change - avg(price_change) OVER own) > 4 * stddev_samp(price_change) OVER own AS extreme
    FROM passes WHERE NOT removed WINDOW own AS (PARTITION BY symbol)
  ) QUALIFY bool_or(extreme) OVER (PARTITION BY symbol)
)
SELECT symbol, window_start, price_change, pass AS removed_in_round FROM passes WHERE removed
"""


def watchlist_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of bar returns for each pair of symbols that share a watchlist."""
    watchlists, bars = (
        read_table(spark, data_dir, name) for name in ("watchlists", "stored_bars")
    )
    return correlation.watchlist_correlations(watchlists, bars)


WATCHLIST_CORRELATION_SQL = f"""
WITH entries AS ({WATCHLIST_ENTRIES_SQL}), pairs AS (
  SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
  FROM entries a JOIN entries b ON a.list_id = b.list_id AND a.symbol < b.symbol
), changes AS (
  SELECT symbol, timestamp, close / open - 1 AS change FROM {FINITE_BARS_SQL} WHERE open > 0 AND close > 0
)
SELECT symbol_a, symbol_b, count(*) AS shared_bars,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN corr(a.change, b.change) END AS correlation
FROM pairs JOIN changes a ON a.symbol = symbol_a JOIN changes b ON b.symbol = symbol_b AND b.timestamp = a.timestamp
GROUP BY 1, 2 HAVING shared_bars >= 10
"""


def correlated_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group watchlist symbols into connected components of the correlation graph."""
    watchlists, bars = (
        read_table(spark, data_dir, name) for name in ("watchlists", "stored_bars")
    )
    return correlation.correlated_groups(watchlists, bars)


CORRELATED_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
  SELECT unnest([symbol_a, symbol_b]) AS source, unnest([symbol_b, symbol_a]) AS target
  FROM ({WATCHLIST_CORRELATION_SQL}) WHERE correlation >= 0.6
), reached AS (
  SELECT symbol, symbol AS member FROM ({WATCHLIST_ENTRIES_SQL})
  UNION
  SELECT symbol, target FROM reached JOIN links ON source = member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reached GROUP BY 1
"""
