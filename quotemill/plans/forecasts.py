"""Queries for random forest training, evaluation and inference.

Predictions cannot be reproduced in SQL, so the SQL constants define each query's rows and non-prediction columns.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS, SEED
from quotemill.forecast import evaluation, pooled, serving
from quotemill.forecast.forests import feature_importances, predict
from quotemill.forecast.model import ForestSettings
from quotemill.forecast.store import ModelStore
from quotemill.jobs.system import run_pipeline
from quotemill.jobs.training import fit_models, refresh_models, train_models
from quotemill.plans.common import (
    AS_OF,
    FINITE_WINDOWS_SQL,
    LOOKBACK_START_SQL,
    RECENT_WINDOWS_SQL,
    override_history_sql,
    create_temp_stores,
    create_temp_table,
    create_temp_topic,
    windows_sql,
)
from quotemill.plans.features import (
    BASELINE_SCORE_SQL,
    LABELLED_WINDOWS_SQL,
    LATEST_HOLDOUT_SQL,
    TRAINING_SET_SQL,
)
from quotemill.plans.ingestion import CURRENT_BARS_SQL, WATCHLIST_ENTRIES_SQL
from quotemill.plans.reports import SYMBOL_REPORT_SQL
from quotemill.plans.storage import MERGED_WINDOWS_SQL
from quotemill.schemas import WINDOW_KEY, WRITE_ORDER
from quotemill.sources.datasets import read_table, stream_table
from quotemill.sources.stores import PROCESSED_LAYOUT
from quotemill.workspace import cached, materialize, new_scratch_path


def trained_models(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
) -> str:
    """Train models on the stored windows, save them to a scratch directory and return its path."""
    folder = new_scratch_path(spark, "models")
    _, models = fit_models(read_table(spark, data_dir, "stored_windows"), as_of, days)
    ModelStore(spark, folder).save(models)
    return folder


def forest_train(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    seed: int = SEED,
    model_folder: str | None = None,
) -> DataFrame:
    """Train, save and evaluate one random forest per symbol."""
    windows = read_table(spark, data_dir, "stored_windows")
    folder = model_folder or new_scratch_path(spark, "models")
    return train_models(windows, folder, as_of, days, ForestSettings(seed=seed)).drop(
        "training_rows"
    )


TRAINING_SIZES_SQL = f"""
SELECT symbol, count(label) AS n, CAST(ceil(n / 5) AS BIGINT) AS held, min(label) AS low, max(label) AS high
FROM (SELECT DISTINCT symbol FROM {RECENT_WINDOWS_SQL}) LEFT JOIN ({TRAINING_SET_SQL}) USING (symbol) GROUP BY 1
"""

MODELLED_SYMBOLS_SQL = f"SELECT * FROM ({TRAINING_SIZES_SQL}) WHERE n >= 2"

SPLIT_SIZES_SQL = f"""
SELECT symbol, n >= 2 AS trained, if(trained, n - held, 0) AS train_rows, if(trained, held, 0) AS test_rows
FROM ({TRAINING_SIZES_SQL})
"""


def forest_predict(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Score prediction requests with saved models, training them first if ``model_folder`` is not given."""
    requests = read_table(spark, data_dir, "predict_requests")
    return serving.score_requests(
        requests, model_folder or trained_models(spark, data_dir)
    )


VALID_PREDICT_REQUESTS_SQL = f"""
SELECT request_id, symbol,
       (n >= 2 AND len(features) = 5 AND len([x FOR x IN features IF isfinite(x)]) = 5) IS TRUE AS has_prediction
FROM predict_requests LEFT JOIN ({TRAINING_SIZES_SQL}) USING (symbol)
"""


def predict_latest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    model_folder: str | None = None,
) -> DataFrame:
    """Predict each symbol's next-window return from its latest stored window."""
    folder = model_folder or trained_models(spark, data_dir, as_of, days)
    return serving.predict_latest(
        read_table(spark, data_dir, "stored_windows"), folder, as_of, days
    )


LATEST_FEATURES_SQL = f"""
SELECT symbol, window_start, total_volume / nullif(lag(total_volume IGNORE NULLS) OVER own, 0) - 1 AS volume_change,
       avg_price + max_price + min_price + volume_change IS NOT NULL AS complete
FROM {RECENT_WINDOWS_SQL} WINDOW own AS (PARTITION BY symbol ORDER BY window_start)
QUALIFY lead(window_start) OVER own IS NULL
"""

PREDICTABLE_LATEST_WINDOWS_SQL = f"""
SELECT symbol, window_start, volume_change, complete AND n IS NOT NULL AS has_prediction
FROM ({LATEST_FEATURES_SQL}) LEFT JOIN ({MODELLED_SYMBOLS_SQL}) USING (symbol)
"""


def key_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = LOOKBACK_DAYS,
    model_folder: str | None = None,
) -> DataFrame:
    """Return the metrics for each symbol's page: last price, average, high, low and prediction."""
    folder = model_folder or trained_models(spark, data_dir, as_of, days)
    return serving.key_metrics(
        read_table(spark, data_dir, "stored_windows"), folder, as_of, days
    )


PAGE_METRICS_SQL = f"""
SELECT r.* EXCLUDE ("30_day_volume"), has_prediction
FROM ({SYMBOL_REPORT_SQL}) r JOIN ({PREDICTABLE_LATEST_WINDOWS_SQL}) USING (symbol)
"""


def quotes_to_key_metrics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the end-to-end pipeline on responses for watchlisted symbols and return the key metrics."""
    stores = create_temp_stores(spark)
    stores.primary_processed.upsert(read_table(spark, data_dir, "stored_windows"))
    return run_pipeline(
        stream_table(spark, data_dir, "intraday_responses"),
        read_table(spark, data_dir, "watchlists"),
        create_temp_topic(spark),
        stores,
        new_scratch_path(spark, "models"),
        new_scratch_path(spark, "progress"),
        as_of,
    )


HISTORY_WITH_POLLS_SQL = f"""
WITH polled AS (
  SELECT * FROM ({windows_sql(f"({CURRENT_BARS_SQL})", "close")}) SEMI JOIN ({WATCHLIST_ENTRIES_SQL}) USING (symbol)
)
SELECT * FROM polled UNION ALL SELECT * FROM stored_windows ANTI JOIN polled USING (symbol, window_start)
"""

PAGE_METRICS_WITH_POLLS_SQL = override_history_sql(
    HISTORY_WITH_POLLS_SQL, PAGE_METRICS_SQL
)


def model_store(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return predictions for each training row before and after a model save/load round trip."""
    training_df, models = fit_models(
        read_table(spark, data_dir, "stored_windows"), as_of
    )
    folder = new_scratch_path(spark, "models")
    with cached(models):
        scored_df = predict(training_df.filter(F.col("training_rows") >= 2), models)
        scored_df = materialize(
            scored_df.withColumnRenamed("prediction", "fitted_prediction"),
            "predictions",
        )
        ModelStore(spark, folder).save(models)
    rescored_df = predict(scored_df, ModelStore(spark, folder).load())
    return rescored_df.select(
        *WINDOW_KEY,
        "label",
        "fitted_prediction",
        F.col("prediction").alias("loaded_prediction"),
    )


MODELLED_ROWS_SQL = f"""
SELECT symbol, window_start, label FROM ({TRAINING_SET_SQL}) QUALIFY count(*) OVER (PARTITION BY symbol) >= 2
"""


def forest_feature_importance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the five feature importances for each symbol's random forest."""
    _, models = fit_models(read_table(spark, data_dir, "stored_windows"), as_of)
    return feature_importances(models)


MODELLED_FEATURES_SQL = f"""
SELECT symbol, unnest(['avg_price', 'total_volume', 'max_price', 'min_price', 'volume_change']) AS feature,
       unnest([1, 2, 3, 4, 5]) AS position
FROM ({MODELLED_SYMBOLS_SQL})
"""


def forest_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert the incoming windows and retrain models for the affected symbols only."""
    folder = trained_models(spark, data_dir, as_of)
    processed_table = create_temp_table(
        spark, PROCESSED_LAYOUT, read_table(spark, data_dir, "stored_windows")
    )
    return refresh_models(
        read_table(spark, data_dir, "incoming_windows"),
        WRITE_ORDER,
        processed_table,
        folder,
        as_of,
    )


REFRESH_ACTIONS_SQL = f"""
WITH touched AS (SELECT symbol FROM incoming_windows WHERE window_start >= {LOOKBACK_START_SQL})
SELECT symbol, merged.n AS training_rows,
       CASE WHEN merged.n >= 2 AND symbol IN (SELECT * FROM touched) THEN 'trained'
            WHEN stored.n >= 2 THEN 'kept' ELSE 'none' END AS action
FROM ({override_history_sql(MERGED_WINDOWS_SQL, TRAINING_SIZES_SQL)}) merged
LEFT JOIN ({TRAINING_SIZES_SQL}) stored USING (symbol)
"""


def forest_score(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Train on each symbol's earlier rows and return predictions and the score for its chronological holdout."""
    return evaluation.holdout_predictions(
        read_table(spark, data_dir, "stored_windows"), as_of
    )


SCORED_ROWS_SQL = f"""
WITH modelled AS ({MODELLED_SYMBOLS_SQL})
SELECT symbol, window_start, label
FROM ({LATEST_HOLDOUT_SQL}) WHERE latest_test AND symbol IN (SELECT symbol FROM modelled)
"""


def forest_depth_search(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute each symbol's holdout error at tree depths 3, 5 and 10."""
    return evaluation.search_tree_depths(
        read_table(spark, data_dir, "stored_windows"), as_of
    )


DEPTH_TRIALS_SQL = f"""
SELECT symbol, unnest([3, 5, 10]) AS max_depth, n - held AS train_rows, test_rows, rmse_zero
FROM ({BASELINE_SCORE_SQL}) JOIN ({TRAINING_SIZES_SQL}) USING (symbol)
"""


def forest_walk_forward(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, weeks: int = 3
) -> DataFrame:
    """Run a walk-forward backtest with weekly retraining and a final cutoff at ``as_of``."""
    cutoffs = [as_of - timedelta(weeks=offset) for offset in range(weeks)]
    return evaluation.walk_forward(
        read_table(spark, data_dir, "stored_windows"), cutoffs, as_of
    )


BACKTEST_ROWS_SQL = f"""
SELECT symbol, window_start, cutoff,
       count(*) FILTER (window_start < cutoff) OVER (PARTITION BY symbol, cutoff) - 1 AS train_rows, label
FROM (SELECT *, unnest(CAST(['2024-01-22', '2024-01-29', '2024-02-05'] AS TIMESTAMPTZ[])) AS cutoff
      FROM ({TRAINING_SET_SQL}))
QUALIFY train_rows > 0 AND window_start >= cutoff AND window_start < cutoff + INTERVAL 7 DAY
"""


def pooled_forest(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast symbols with insufficient history using a pooled random forest trained on all other symbols."""
    return pooled.predict_short_history(
        read_table(spark, data_dir, "stored_windows"), as_of
    )


SHORT_HISTORY_ROWS_SQL = f"""
SELECT symbol, window_start, label FROM ({LABELLED_WINDOWS_SQL})
WHERE isfinite(label) AND isfinite(volume_change)
  AND symbol IN (SELECT symbol FROM {RECENT_WINDOWS_SQL} GROUP BY 1 HAVING count(*) < 100)
"""


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each symbol's return and closing price for its next trading day."""
    return pooled.forecast_next_day(read_table(spark, data_dir, "stored_windows"))


LAST_CLOSES_SQL = f"""
SELECT symbol, max(CAST(window_start AS DATE)) AS last_day, arg_max(avg_price, window_start) AS last_price,
       last_day IS NOT NULL AS has_prediction
FROM (SELECT DISTINCT symbol FROM stored_windows)
LEFT JOIN (SELECT * FROM {FINITE_WINDOWS_SQL} WHERE avg_price > 0) USING (symbol) GROUP BY 1
"""
