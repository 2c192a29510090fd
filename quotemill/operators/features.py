"""Feature engineering: build labelled training data for the forecast models from stored windows.

The transforms take a ``series`` so that ``Series.apply`` can chain them in a single shuffle.
"""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.defaults import LOOKBACK_DAYS, MIN_HISTORY, SEED, TEST_FRACTION
from quotemill.functions.columns import all_not_null
from quotemill.functions.numeric import finite, pct_change, pct_change_or_infinity
from quotemill.operators.history import (
    get_latest_windows,
    filter_lookback,
    get_lookback_start,
)
from quotemill.operators.series import (
    SYMBOL_WINDOWS,
    Series,
    previous_non_null,
    row_position,
    series_length,
)
from quotemill.schemas import WINDOW_KEY, WINDOW_MEASURES

# Model input columns, in the order in which callers list them.
FEATURES = ("avg_price", "total_volume", "max_price", "min_price", "volume_change")
TRAINING_COLUMNS = (*WINDOW_KEY, *FEATURES, "label")


def with_changes(windows: DataFrame, series: Series = SYMBOL_WINDOWS) -> DataFrame:
    """Add ``price_change`` and ``volume_change`` relative to the previous window, regardless of time gaps.

    Nulls are forward-filled when computing the changes. ``history`` is the symbol's window count.
    """
    with_previous = series.scan(
        windows,
        last_price=previous_non_null("avg_price"),
        last_volume=previous_non_null("total_volume"),
        history=series_length(),
    )

    def compute_change(current_col: str, previous_col: str) -> Column:
        return pct_change_or_infinity(
            F.coalesce(current_col, previous_col), F.col(previous_col)
        )

    change_exprs = {
        "price_change": compute_change("avg_price", "last_price"),
        "volume_change": compute_change("total_volume", "last_volume"),
    }
    return with_previous.withColumns(change_exprs).drop("last_price", "last_volume")


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null measure or change, including each symbol's first row. Infinite changes are kept."""
    return df.filter(all_not_null([*FEATURES, "price_change"]))


def add_next_return_label(df: DataFrame, series: Series = SYMBOL_WINDOWS) -> DataFrame:
    """Add the next row's ``price_change`` as ``label``, and drop rows that have no next row."""
    labelled = series.scan(df, backwards=True, label=previous_non_null("price_change"))
    return labelled.filter(F.col("label").isNotNull())


def labelled_rows(
    windows: DataFrame, series: Series = SYMBOL_WINDOWS, min_history: int = 0
) -> DataFrame:
    """Return windows with finite features and a finite label, for symbols with at least ``min_history`` windows."""
    labelled = add_next_return_label(
        drop_incomplete(with_changes(windows, series)), series
    )
    is_valid = all_not_null([finite("volume_change"), finite("label")]) & (
        F.col("history") >= min_history
    )
    return labelled.filter(is_valid).select(*TRAINING_COLUMNS, "history")


def build_training_set(
    windows: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    min_history: int = MIN_HISTORY,
    then: Callable[[DataFrame, Series], DataFrame] = lambda rows, _: rows,
) -> DataFrame:
    """Build labelled rows for symbols with at least ``min_history`` windows in the lookback, counted before cleaning.

    ``then`` is an additional transform to run in the same chain, such as ``with_holdout``.
    """

    def transform(recent_windows: DataFrame, series: Series) -> DataFrame:
        return then(
            labelled_rows(recent_windows, series, min_history).drop("history"), series
        )

    return SYMBOL_WINDOWS.apply(filter_lookback(windows, as_of, days), transform)


def with_holdout(
    rows: DataFrame,
    series: Series = SYMBOL_WINDOWS,
    seed: int = SEED,
    share: Fraction = TEST_FRACTION,
) -> DataFrame:
    """Flag two test splits, each holding ``share`` of a symbol's ``training_rows``, rounded up to ``test_rows``.

    ``latest_test`` flags the most recent rows. ``shuffled_test`` flags a random sample that
    depends only on the seed and the symbol's own rows.
    """
    row_count = F.col("training_rows")
    test_size = F.col("test_rows")
    ceil_numerator = row_count * share.numerator + (share.denominator - 1)
    return (
        series.scan(
            rows, backwards=True, recency=row_position(), training_rows=series_length()
        )
        .withColumn(
            "test_rows",
            F.call_function("div", ceil_numerator, F.lit(share.denominator)),
        )
        .withColumn("latest_test", F.col("recency") <= test_size)
        .withColumn(
            "shuffled_test",
            _is_sampled(
                F.col("recency"),
                row_count,
                test_size,
                F.xxhash64(F.lit(seed), "symbol"),
            ),
        )
        .drop("recency")
    )


def _is_sampled(
    position: Column, row_count: Column, sample_size: Column, seed: Column
) -> Column:
    """Sample exactly ``sample_size`` of ``row_count`` positions with equal probability, without another sort.

    Uses stratified sampling: positions are rotated by a random offset and split into ``sample_size``
    contiguous strata whose sizes differ by at most one. One position is picked at random from each.
    """
    rotated = F.pmod(position + F.pmod(seed, row_count), row_count)
    base_size = F.call_function("div", row_count, sample_size)
    large_strata_end = (row_count % sample_size) * (base_size + 1)
    stratum_size = F.when(rotated < large_strata_end, base_size + 1).otherwise(
        base_size
    )
    offset = (
        F.when(rotated < large_strata_end, rotated).otherwise(
            rotated - large_strata_end
        )
        % stratum_size
    )
    return offset == F.pmod(F.xxhash64(seed, rotated - offset), stratum_size)


def check_min_history(
    windows: DataFrame,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    min_history: int = MIN_HISTORY,
) -> DataFrame:
    """Report whether each symbol has enough history in the lookback to train on, and its row count after cleaning."""
    in_lookback = F.col("window_start") >= get_lookback_start(as_of, days)
    window_counts = windows.groupBy("symbol").agg(
        F.count_if(in_lookback).alias("windows"),
        (F.count_if(in_lookback) >= min_history).alias("eligible"),
        F.count_if(in_lookback & ~all_not_null(map(finite, WINDOW_MEASURES))).alias(
            "incomplete_windows"
        ),
    )
    training_counts = (
        build_training_set(windows, as_of, days, min_history)
        .groupBy("symbol")
        .agg(F.count("*").alias("training_rows"))
    )
    return window_counts.join(training_counts, "symbol", "left").fillna(
        0, ["training_rows"]
    )


def get_latest_feature_candidates(windows: DataFrame, *keys: str) -> DataFrame:
    """Prefilter each group to the rows that ``get_latest_features`` may need, at most four.

    These are the latest two with a non-null volume and the latest two with a null volume. Spark
    applies this rank limit within each input partition, before the shuffle.
    """
    recency_spec = Window.partitionBy(*keys, F.col("total_volume").isNull()).orderBy(
        F.desc("window_start")
    )
    return (
        windows.withColumn("recency", F.row_number().over(recency_spec))
        .filter(F.col("recency") <= 2)
        .drop("recency")
    )


def get_latest_features(windows: DataFrame) -> DataFrame:
    """Return each symbol's latest window, with ``volume_change`` relative to the previous non-null volume."""
    preceding_rows = (
        Window.partitionBy("symbol")
        .orderBy("window_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    volume_change = pct_change(
        "total_volume", F.last("total_volume", ignorenulls=True).over(preceding_rows)
    )
    return get_latest_windows(
        get_latest_feature_candidates(windows, "symbol").withColumn(
            "volume_change", volume_change
        )
    )
