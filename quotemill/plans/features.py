"""Queries for each feature engineering step, from stored windows to the training set."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.defaults import LOOKBACK_DAYS, SEED
from quotemill.forecast.evaluation import baseline_scores
from quotemill.functions.numeric import nullify_non_finite
from quotemill.operators import features
from quotemill.operators.series import SYMBOL_WINDOWS, Series
from quotemill.plans.common import AS_OF, FINITE_WINDOWS_SQL, RECENT_WINDOWS_SQL
from quotemill.plans.history import lookback_scan
from quotemill.schemas import WINDOW_KEY
from quotemill.sources.datasets import read_table


def pct_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative price and volume changes between consecutive windows over each symbol's full history."""
    windows = nullify_non_finite(read_table(spark, data_dir, "stored_windows"))
    changes = SYMBOL_WINDOWS.apply(windows, features.with_changes)
    return changes.select(*WINDOW_KEY, "price_change", "volume_change")


def _change_sql(name: str) -> str:
    previous = f"lag({name} IGNORE NULLS) OVER own"
    current = f"coalesce({name}, {previous})"
    return f"""CASE WHEN {previous} <> 0 THEN {current} / {previous} - 1
            WHEN {previous} = 0 AND {current} <> 0 THEN sign({current}) * CAST('inf' AS DOUBLE) END"""


def _changes_sql(source: str) -> str:
    return f"""
SELECT * EXCLUDE (window_end),
       {_change_sql("avg_price")} AS price_change,
       {_change_sql("total_volume")} AS volume_change
FROM {source} WINDOW own AS (PARTITION BY symbol ORDER BY window_start)
"""


PCT_CHANGES_SQL = f"SELECT symbol, window_start, price_change, volume_change FROM ({_changes_sql(FINITE_WINDOWS_SQL)})"


def drop_incomplete(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Add price and volume changes to the lookback period's windows and drop rows with missing values."""
    windows = lookback_scan(spark, data_dir, as_of)
    return features.drop_incomplete(
        SYMBOL_WINDOWS.apply(windows, features.with_changes)
    ).drop("history")


DROP_INCOMPLETE_SQL = (
    f"SELECT * FROM ({_changes_sql(RECENT_WINDOWS_SQL)}) WHERE COLUMNS(*) IS NOT NULL"
)


def next_return_label(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Label each complete window in the lookback period with the next complete window's price change."""

    def add_labels(df: DataFrame, series: Series) -> DataFrame:
        return features.add_next_return_label(
            features.drop_incomplete(features.with_changes(df, series)), series
        )

    labelled = SYMBOL_WINDOWS.apply(lookback_scan(spark, data_dir, as_of), add_labels)
    return labelled.select(*WINDOW_KEY, "price_change", "label")


LABELLED_WINDOWS_SQL = f"""
SELECT *, lead(price_change) OVER (PARTITION BY symbol ORDER BY window_start) AS label
FROM ({DROP_INCOMPLETE_SQL}) QUALIFY label IS NOT NULL
"""

NEXT_RETURN_LABEL_SQL = (
    f"SELECT symbol, window_start, price_change, label FROM ({LABELLED_WINDOWS_SQL})"
)


def training_set(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Build labelled feature rows for all symbols that meet the minimum history requirement."""
    return features.build_training_set(
        read_table(spark, data_dir, "stored_windows"), as_of, days
    )


TRAINING_SET_SQL = f"""
SELECT * EXCLUDE (price_change) FROM ({LABELLED_WINDOWS_SQL})
WHERE isfinite(volume_change) AND isfinite(label)
  AND symbol IN (SELECT symbol FROM {RECENT_WINDOWS_SQL} GROUP BY 1 HAVING count(*) >= 100)
"""


def min_history_gate(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Report whether each symbol has enough history for training, and its row count after cleaning."""
    return features.check_min_history(
        read_table(spark, data_dir, "stored_windows"), as_of, days
    )


MIN_HISTORY_GATE_SQL = f"""
SELECT symbol, coalesce(recent, 0) AS windows, windows >= 100 AS eligible,
       coalesce(incomplete, 0) AS incomplete_windows, coalesce(usable, 0) AS training_rows
FROM (SELECT DISTINCT symbol FROM stored_windows)
LEFT JOIN (SELECT symbol, count(*) AS recent,
                  count(*) - count(avg_price + total_volume + max_price + min_price) AS incomplete
           FROM {RECENT_WINDOWS_SQL} GROUP BY 1) USING (symbol)
LEFT JOIN (SELECT symbol, count(*) AS usable FROM ({TRAINING_SET_SQL}) GROUP BY 1) USING (symbol)
"""


def train_test_split(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, seed: int = SEED
) -> DataFrame:
    """Return the training set with chronological and random 20% holdout flags per symbol."""
    windows = read_table(spark, data_dir, "stored_windows")
    training_df = features.build_training_set(
        windows, as_of, then=partial(features.with_holdout, seed=seed)
    )
    return training_df.select(
        *WINDOW_KEY, "label", "test_rows", "latest_test", "shuffled_test"
    )


LATEST_HOLDOUT_SQL = f"""
SELECT symbol, window_start, label, CAST(ceil(count(*) OVER (PARTITION BY symbol) / 5) AS BIGINT) AS test_rows,
       row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= test_rows AS latest_test
FROM ({TRAINING_SET_SQL})
"""


def baseline_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score three naive forecasts on each symbol's chronological holdout as baselines for the random forest."""
    return baseline_scores(read_table(spark, data_dir, "stored_windows"), as_of)


BASELINE_SCORE_SQL = f"""
SELECT symbol, test_rows, sqrt(avg(label ^ 2)) AS rmse_zero, sqrt(avg((label - mean) ^ 2)) AS rmse_mean,
       sqrt(avg((label - previous) ^ 2)) AS rmse_previous,
       CASE WHEN min(label) < max(label) THEN 1 - avg((label - previous) ^ 2) / var_pop(label) END AS r2_previous
FROM (SELECT *, lag(label) OVER (PARTITION BY symbol ORDER BY window_start) AS previous,
             avg(label) FILTER (NOT latest_test) OVER (PARTITION BY symbol) AS mean
      FROM ({LATEST_HOLDOUT_SQL}))
WHERE latest_test AND mean IS NOT NULL GROUP BY 1, 2
"""
