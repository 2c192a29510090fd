"""Train, evaluate and save the per-symbol models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS, MIN_HISTORY
from quotemill.forecast.evaluation import r_squared
from quotemill.forecast.forests import fit_forests, predict
from quotemill.forecast.model import PER_SYMBOL_SETTINGS, ForestSettings
from quotemill.forecast.store import ModelStore
from quotemill.functions.columns import all_not_null
from quotemill.operators.conform import conform_windows
from quotemill.operators.features import (
    TRAINING_COLUMNS,
    check_min_history,
    build_training_set,
    with_holdout,
)
from quotemill.operators.history import filter_lookback, get_lookback_start
from quotemill.operators.joins import skew_safe_join
from quotemill.schemas import WINDOW_KEY
from quotemill.sources.keyed import KeyedTable
from quotemill.workspace import materialize


def fit_models(
    windows: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
    min_history: int = MIN_HISTORY,
) -> tuple[DataFrame, DataFrame]:
    """Return the dataset with a random 20% holdout flagged, and the forests fitted on the remaining rows."""
    add_holdout = partial(with_holdout, seed=settings.seed)
    dataset = materialize(
        build_training_set(windows, as_of, days, min_history, add_holdout), "training"
    )
    return dataset, fit_forests(dataset.filter("NOT shuffled_test"), settings)


def train_models(
    windows: DataFrame,
    model_folder: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Fit and save a model for each symbol with enough history, using the seed in ``settings``.

    Models are saved eagerly. The returned DataFrame is evaluated lazily and has one row per symbol
    in the lookback period, with a ``trained`` flag, row counts and the holdout ``r2``.
    """
    dataset, models = fit_models(windows, as_of, days, settings, min_history)
    store = ModelStore(windows.sparkSession, model_folder)
    store.save(models)

    holdout = dataset.filter("shuffled_test").select(*TRAINING_COLUMNS, "training_rows")
    scores = (
        predict(holdout, store.load())
        .groupBy("symbol", "training_rows")
        .agg(F.count("*").alias("test_rows"), r_squared().alias("r2"))
    )
    is_trained = F.col("training_rows") >= 2
    return (
        _get_lookback_symbols(windows, as_of, days)
        .join(scores, "symbol", "left")
        .fillna(0, ["training_rows"])
        .select(
            "symbol",
            "training_rows",
            is_trained.alias("trained"),
            F.when(is_trained, F.col("training_rows") - F.col("test_rows"))
            .otherwise(0)
            .alias("train_rows"),
            F.when(is_trained, F.col("test_rows")).otherwise(0).alias("test_rows"),
            "r2",
        )
    )


def refresh_models(
    incoming: DataFrame,
    order_by: Sequence[str],
    processed: KeyedTable,
    model_folder: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
) -> DataFrame:
    """Upsert ``incoming`` windows and retrain only the symbols with updates in the lookback period.

    Return each symbol's ``action``: ``trained``, ``kept`` (existing model retained) or ``none``.
    """
    incoming = conform_windows(incoming).filter(all_not_null(WINDOW_KEY))
    processed.upsert(incoming, order_by)
    history = materialize(
        filter_lookback(processed.read(get_lookback_start(as_of, days)), as_of, days),
        "history",
    )
    existing_models = (
        ModelStore(processed.spark, model_folder)
        .load()
        .select("symbol", F.lit(True).alias("had_model"))
    )

    affected, unaffected = (
        skew_safe_join(
            history, _get_lookback_symbols(incoming, as_of, days), ["symbol"], how
        )
        for how in ("semi", "anti")
    )
    retrained = train_models(affected, model_folder, as_of, days, settings)
    unaffected_counts = check_min_history(unaffected, as_of, days).select(
        "symbol", "training_rows"
    )
    action = (
        F.when(F.col("trained"), "trained")
        .when(F.col("had_model"), "kept")
        .otherwise("none")
    )
    return (
        retrained.unionByName(unaffected_counts, allowMissingColumns=True)
        .join(existing_models, "symbol", "left")
        .select("symbol", "training_rows", action.alias("action"), "r2")
    )


def _get_lookback_symbols(windows: DataFrame, as_of: datetime, days: int) -> DataFrame:
    return filter_lookback(windows, as_of, days).select("symbol").distinct()
