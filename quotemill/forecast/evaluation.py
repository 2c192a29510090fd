"""Forecast evaluation on the training set built from the lookback period."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.forecast.forests import fit_forests, predict
from quotemill.forecast.model import PER_SYMBOL_SETTINGS, ForestSettings
from quotemill.functions.clock import as_utc, shift_time
from quotemill.functions.columns import column
from quotemill.operators.features import build_training_set, with_holdout
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.series import Series, previous_non_null
from quotemill.schemas import WINDOW_KEY
from quotemill.workspace import materialize


def rmse(prediction: Column | str) -> Column:
    """Return an aggregate expression for the root mean squared error against ``label``."""
    return F.sqrt(_mean_squared_error(prediction))


def r_squared(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for R-squared against ``label``, which is null if all labels are equal.

    Unlike ``regr_r2`` (the squared correlation), it is negative when the forecast is worse than the mean.
    """
    unexplained_fraction = F.try_divide(
        _mean_squared_error(prediction), F.var_pop("label")
    )
    return F.when(F.min("label") < F.max("label"), 1 - unexplained_fraction)


def _mean_squared_error(prediction: Column | str) -> Column:
    return F.avg((F.col("label") - column(prediction)) ** 2)


def _materialize_split(windows_df: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Materialize the train/test split for reuse, keeping symbols with at least one row in each set."""
    split_df = build_training_set(windows_df, as_of, days, then=with_holdout).drop(
        "shuffled_test"
    )
    return materialize(split_df.filter(F.col("training_rows") >= 2), "split")


def holdout_predictions(
    windows_df: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
) -> DataFrame:
    """Predict each symbol's latest rows with a forest trained on its earlier rows, and add the symbol's ``r2``."""
    split_df = _materialize_split(windows_df, as_of, days)
    models_df = fit_forests(split_df.filter("NOT latest_test"), settings)
    predictions_df = predict(split_df.filter("latest_test"), models_df)
    predictions_df = materialize(
        predictions_df.select(*WINDOW_KEY, "label", "prediction"), "predictions"
    )
    return skew_safe_join(
        predictions_df,
        predictions_df.groupBy("symbol").agg(r_squared().alias("r2")),
        ["symbol"],
    )


def baseline_scores(
    windows_df: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Evaluate three baselines on each symbol's latest rows: zero, the training mean and the previous label."""

    def with_previous_label(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            with_holdout(df, series), previous=previous_non_null("label")
        )

    split_df = build_training_set(windows_df, as_of, days, then=with_previous_label)
    # Aggregates skip nulls, so nulling the training labels restricts the metrics to the holdout rows.
    split_df = split_df.filter(F.col("training_rows") >= 2).withColumns(
        {
            "training_label": F.when(~F.col("latest_test"), F.col("label")),
            "label": F.when(F.col("latest_test"), F.col("label")),
        }
    )
    bias = F.avg("label") - F.avg("training_label")
    return split_df.groupBy("symbol").agg(
        F.count("label").alias("test_rows"),
        rmse(F.lit(0.0)).alias("rmse_zero"),
        F.sqrt(F.var_pop("label") + bias**2).alias("rmse_mean"),
        rmse("previous").alias("rmse_previous"),
        r_squared("previous").alias("r2_previous"),
    )


def search_tree_depths(
    windows_df: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    depths: Sequence[int] = (3, 5, 10),
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
) -> DataFrame:
    """Compute the RMSE on each symbol's latest rows at several tree depths, and flag the best depth.

    A tree's upper levels do not depend on its maximum depth, so only the deepest forest is fitted.
    It is then truncated to evaluate the other depths.
    """
    split_df = _materialize_split(windows_df, as_of, days)
    models_df = fit_forests(
        split_df.filter("NOT latest_test"), replace(settings, max_depth=max(depths))
    )
    depth_by_column = {f"depth_{depth}": depth for depth in depths}
    predictions_df = predict(
        split_df.filter("latest_test"), models_df, depths=depth_by_column
    )
    trials = [
        F.struct(rmse(name).alias("rmse"), F.lit(depth).alias("max_depth"))
        for name, depth in depth_by_column.items()
    ]
    return (
        predictions_df.groupBy("symbol", "training_rows", "test_rows")
        .agg(rmse(F.lit(0.0)).alias("rmse_zero"), F.array(*trials).alias("trials"))
        .select("*", F.inline("trials"))
        .select(
            "symbol",
            "max_depth",
            (F.col("training_rows") - F.col("test_rows")).alias("train_rows"),
            "test_rows",
            "rmse_zero",
            "rmse",
            (F.col("max_depth") == F.array_min("trials")["max_depth"]).alias("is_best"),
        )
    )


def walk_forward(
    windows_df: DataFrame,
    cutoffs: Sequence[datetime],
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    horizon: timedelta = timedelta(days=7),
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
) -> DataFrame:
    """Run a walk-forward backtest: train on the rows available at each cutoff and predict up to ``horizon`` ahead.

    A row becomes available only once the next row has started, because its label is derived from that row.
    """

    def with_known_at(df: DataFrame, series: Series) -> DataFrame:
        return series.scan(
            df, backwards=True, known_at=previous_non_null("window_start")
        )

    keys = ["symbol", "cutoff"]
    cutoff = F.col("cutoff")
    window_start = F.col("window_start")
    backtest_df = materialize(
        build_training_set(windows_df, as_of, days, then=with_known_at), "backtest"
    )
    backtest_df = backtest_df.withColumn(
        "cutoff", F.explode(F.lit(sorted({as_utc(ts) for ts in cutoffs})))
    )
    test_df = backtest_df.filter(
        (window_start >= cutoff) & (window_start < shift_time(cutoff, horizon))
    )
    train_df = backtest_df.filter(F.col("known_at") < cutoff)
    models_df = fit_forests(
        skew_safe_join(train_df, test_df.select(*keys).distinct(), keys, "left_semi"),
        settings,
        keys,
    )
    train_counts_df = train_df.groupBy(*keys).agg(F.count("*").alias("train_rows"))
    predictions_df = predict(
        skew_safe_join(test_df, train_counts_df, keys), models_df, keys
    )
    return predictions_df.select(
        *WINDOW_KEY, "cutoff", "train_rows", "label", "prediction"
    )
