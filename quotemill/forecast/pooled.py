"""Forecasts from a single forest pooled across symbols, for cases where per-symbol history is insufficient."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS, MIN_HISTORY
from quotemill.forecast.forests import fit_forests, predict
from quotemill.forecast.model import POOLED_SETTINGS, ForestSettings
from quotemill.functions.clock import utc_day
from quotemill.functions.numeric import finite, pct_change, is_positive
from quotemill.operators.features import FEATURES, labelled_rows
from quotemill.operators.history import filter_lookback
from quotemill.operators.series import SYMBOL_WINDOWS
from quotemill.schemas import WINDOW_KEY
from quotemill.workspace import materialize

DAILY_FEATURES = (
    "day_return",
    "intraday_return",
    "day_range",
    "close_to_mean",
    "volume_change",
)


def predict_short_history(
    windows_df: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    min_history: int = MIN_HISTORY,
    settings: ForestSettings = POOLED_SETTINGS,
) -> DataFrame:
    """Predict the labelled rows of symbols below ``min_history``, using a forest trained on all other symbols."""
    recent_df = filter_lookback(windows_df, as_of, days)
    labelled_df = materialize(
        SYMBOL_WINDOWS.apply(recent_df, labelled_rows), "labelled"
    )
    has_min_history = F.col("history") >= min_history
    predictions_df = _fit_predict_pooled(
        labelled_df.filter(has_min_history),
        labelled_df.filter(~has_min_history),
        settings,
        FEATURES,
    )
    return predictions_df.select(*WINDOW_KEY, "label", "prediction")


def forecast_next_day(
    windows_df: DataFrame,
    settings: ForestSettings = POOLED_SETTINGS,
    max_move: float | None = None,
) -> DataFrame:
    """Forecast each symbol's return and closing price for its next trading day; null if it never had a price.

    Each symbol has few daily rows, so one forest is trained on all days of all symbols, using features that are
    independent of price level. ``max_move`` clips the labels in both directions. This stops a bad closing print
    from distorting other forecasts, but also suppresses real moves of that size.
    """
    daily_df = materialize(_build_daily_features(windows_df, max_move), "days")
    predictions_df = _fit_predict_pooled(
        daily_df.filter("label IS NOT NULL"),
        daily_df.filter("is_last"),
        settings,
        DAILY_FEATURES,
    )
    return (
        windows_df.select("symbol")
        .distinct()
        .join(predictions_df, "symbol", "left")
        .select(
            "symbol",
            F.col("day").alias("last_day"),
            F.col("close").alias("last_price"),
            F.col("prediction").isNotNull().alias("has_prediction"),
            F.col("prediction").alias("predicted_return"),
            (F.col("close") * (1 + F.col("prediction"))).alias("predicted_price"),
        )
    )


def _fit_predict_pooled(
    train_df: DataFrame,
    scoring_df: DataFrame,
    settings: ForestSettings,
    features: Sequence[str],
) -> DataFrame:
    """Fit one forest on all of ``train_df`` and add its ``prediction`` to ``scoring_df``; null if ``train_df`` is empty."""
    train_df, scoring_df = (
        df.withColumn("pool", F.lit(0)) for df in (train_df, scoring_df)
    )
    return predict(
        scoring_df,
        fit_forests(train_df, settings, ["pool"], features),
        ["pool"],
        features=features,
    ).drop("pool")


def _build_daily_features(windows_df: DataFrame, max_move: float | None) -> DataFrame:
    """Build one feature row per symbol and day, with the next day's return as the ``label``."""
    daily_df = (
        windows_df.filter(is_positive("avg_price"))
        .groupBy("symbol", utc_day("window_start").alias("day"))
        .agg(
            F.min_by("avg_price", "window_start").alias("open"),
            F.max_by("avg_price", "window_start").alias("close"),
            F.max("avg_price").alias("high"),
            F.min("avg_price").alias("low"),
            F.avg("avg_price").alias("mean"),
            F.avg("total_volume").alias("volume"),
        )
    )
    window_spec = Window.partitionBy("symbol").orderBy("day")
    feature_exprs: dict[str, Column] = {
        "day_return": pct_change("close", F.lag("close").over(window_spec)),
        "intraday_return": pct_change("close", "open"),
        "day_range": pct_change("high", "low"),
        "close_to_mean": pct_change("close", "mean"),
        "volume_change": pct_change("volume", F.lag("volume").over(window_spec)),
    }
    next_close = F.lead("close").over(window_spec)
    label = finite(pct_change(next_close, "close"))
    if max_move is not None:
        label = F.when(F.abs(label) > max_move, F.signum(label) * max_move).otherwise(
            label
        )
    # Round because floating-point means vary with summation order, and bootstrap sampling hashes a row's exact values.
    features = (
        F.round(F.coalesce(finite(feature_exprs[name]), F.lit(0.0)), 9).alias(name)
        for name in DAILY_FEATURES
    )
    return daily_df.select(
        "symbol",
        "day",
        "close",
        *features,
        label.alias("label"),
        next_close.isNull().alias("is_last"),
    )
