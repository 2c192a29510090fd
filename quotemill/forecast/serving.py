"""Serve predictions from saved models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.forecast.forests import predict
from quotemill.forecast.store import ModelStore
from quotemill.operators.features import FEATURES, get_latest_features
from quotemill.operators.history import filter_lookback
from quotemill.operators.reports import build_symbol_report
from quotemill.schemas import DOUBLE, STRING, TIMESTAMP, build_schema

PREDICTION_SCHEMA = build_schema(
    symbol=STRING,
    window_start=TIMESTAMP,
    volume_change=DOUBLE,
    has_prediction=BooleanType(),
    prediction=DOUBLE,
)


def score_requests(requests_df: DataFrame, model_dir: str) -> DataFrame:
    """Predict the next-window return from each request's ``features``.

    The prediction is null unless the symbol has a model and ``features`` has exactly five finite values.
    """
    feature_vector = F.when(F.size("features") == len(FEATURES), F.col("features"))
    features_df = requests_df.select(
        "request_id",
        "symbol",
        *(feature_vector[i].alias(name) for i, name in enumerate(FEATURES)),
    )
    predictions_df = predict(
        features_df,
        ModelStore(requests_df.sparkSession, model_dir).load_for(requests_df),
    )
    return _with_prediction_flag(predictions_df).select(
        "request_id", "symbol", "has_prediction", "prediction"
    )


def latest_predictions(windows_df: DataFrame, models_df: DataFrame) -> DataFrame:
    """Predict each symbol's next-window return from its latest window, with no fallback to earlier windows."""
    return _with_prediction_flag(
        predict(get_latest_features(windows_df), models_df, one_per_key=True)
    ).select(*PREDICTION_SCHEMA.names)


def predict_latest(
    windows_df: DataFrame,
    model_dir: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Run ``latest_predictions`` over the lookback period, using the models saved in ``model_dir``."""
    models_df = ModelStore(windows_df.sparkSession, model_dir).load(symbols)
    return latest_predictions(
        filter_lookback(windows_df, as_of, days, symbols), models_df
    )


def key_metrics(
    windows_df: DataFrame,
    model_dir: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Build the metrics table for each symbol's page by joining its report prices with its latest prediction."""
    report_df = build_symbol_report(windows_df, as_of, days, symbols).drop(
        "30_day_volume"
    )
    predictions_df = predict_latest(windows_df, model_dir, as_of, days, symbols)
    return report_df.join(
        predictions_df.select("symbol", "has_prediction", "prediction"), "symbol"
    )


def _with_prediction_flag(predictions_df: DataFrame) -> DataFrame:
    return predictions_df.withColumn("has_prediction", F.col("prediction").isNotNull())
