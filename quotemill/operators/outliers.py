"""Detect price outliers by iterative sigma clipping of returns."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numeric import pct_change, is_positive
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.series import SYMBOL_WINDOWS, previous_non_null
from quotemill.schemas import WINDOW_KEY
from quotemill.sources.files import deliver_once, read_files
from quotemill.workspace import materialize, new_scratch_path


def detect_return_outliers(windows: DataFrame, num_sigmas: float = 4.0) -> DataFrame:
    """Iteratively find returns more than ``num_sigmas`` standard deviations from their symbol's mean.

    An extreme outlier inflates the standard deviation and masks smaller ones, so clipping repeats until
    an iteration removes nothing. ``removed_in_round`` is the iteration that removed each return.
    """
    prices = windows.filter(is_positive("avg_price")).select(*WINDOW_KEY, "avg_price")
    with_previous = SYMBOL_WINDOWS.add(
        prices, last_price=previous_non_null("avg_price")
    ).filter(F.col("last_price").isNotNull())
    returns = with_previous.select(
        *WINDOW_KEY, pct_change("avg_price", "last_price").alias("price_change")
    )
    return _iterative_sigma_clip(materialize(returns, "returns"), num_sigmas)


def _iterative_sigma_clip(returns: DataFrame, num_sigmas: float) -> DataFrame:
    """Apply sigma clipping until convergence and return the outliers.

    The inliers form an interval, so each iteration stores only two bounds per unconverged symbol.
    """
    spark = returns.sparkSession
    change = F.col("price_change")
    bounds_dir = new_scratch_path(spark, "clipping")
    max_deviation = num_sigmas * F.stddev_samp(change)
    inliers = returns.withColumns({"low": F.lit(-math.inf), "high": F.lit(math.inf)})
    for iteration in count(1):
        new_bounds = (
            inliers.groupBy("symbol")
            .agg(
                F.greatest(F.avg(change) - max_deviation, F.max("low")).alias("low"),
                F.least(F.avg(change) + max_deviation, F.min("high")).alias("high"),
                F.min(change).alias("least"),
                F.max(change).alias("greatest"),
            )
            .filter(
                "least < greatest AND NOT isnan(low) AND (least < low OR greatest > high)"
            )
            .select("symbol", "low", "high", F.lit(iteration).alias("number"))
        )
        deliver_once(new_bounds, bounds_dir, str(iteration))
        bounds = read_files(spark, f"{bounds_dir}/{iteration}", new_bounds.schema)
        if bounds.isEmpty():
            break
        inliers = skew_safe_join(returns, bounds, ["symbol"]).filter(
            change.between(F.col("low"), F.col("high"))
        )
    return (
        skew_safe_join(
            returns, read_files(spark, bounds_dir, new_bounds.schema), ["symbol"]
        )
        .filter(~change.between(F.col("low"), F.col("high")))
        .groupBy(*returns.columns)
        .agg(F.min("number").alias("removed_in_round"))
    )
