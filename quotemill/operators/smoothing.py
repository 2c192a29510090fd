"""Exponential moving averages (EMA) over histories of any length.

Each row applies an affine update, ``decay * average + offset``, and consecutive updates compose into
the same form. For a history too long for one task, Spark reduces each block to a single update, chains
the updates to find each block's initial average, and then computes the EMA of all blocks in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numeric import finite
from quotemill.operators.series import SYMBOL_WINDOWS, Series, previous_non_null
from quotemill.schemas import DOUBLE, WINDOW_KEY, build_schema


def compute_price_ema(windows: DataFrame, span: int = 12) -> DataFrame:
    """Compute each window's ``ema``, seeded with the symbol's first price and skipping missing prices."""
    if span < 1:
        raise ValueError("the span must be at least one window")
    return SYMBOL_WINDOWS.apply(
        windows.select(*WINDOW_KEY, "avg_price"), partial(_compute_ema, span=span)
    )


def _compute_ema(windows: DataFrame, series: Series, span: int) -> DataFrame:
    price = finite("avg_price")
    has_previous_price = F.col("previous").isNotNull()
    alpha = (
        F.when(~has_previous_price, 1.0)
        .when(price.isNull(), 0.0)
        .otherwise(2 / (span + 1))
    )
    coefficients = series.scan(windows, previous=previous_non_null(price)).select(
        *WINDOW_KEY,
        (has_previous_price | price.isNotNull()).alias("known"),
        (1 - alpha).alias("decay"),
        F.coalesce(alpha * price, F.lit(0.0)).alias("offset"),
    )
    if series.long:
        coefficients = _seed_block_starts(series.in_blocks(coefficients, "block"))
    smoothed = _solve_linear_recurrence(
        coefficients, ["symbol", "block"] if series.long else ["symbol"], "window_start"
    )
    return smoothed.select(
        *WINDOW_KEY, F.when(F.col("known"), F.col("level")).alias("ema")
    )


def _seed_block_starts(coefficients: DataFrame) -> DataFrame:
    """Seed each block's first row with the level from earlier blocks, so blocks can be solved independently."""
    block_window = Window.partitionBy("symbol", "block")
    decay = F.col("decay")
    offset = F.col("offset")
    following_frame = block_window.orderBy(F.desc("window_start")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    summaries = (
        coefficients.withColumn(
            "later_decay",
            F.coalesce(F.product(decay).over(following_frame), F.lit(1.0)),
        )
        .groupBy("symbol", "block")
        .agg(
            F.product(decay).alias("decay"),
            F.sum(offset * F.col("later_decay")).alias("offset"),
        )
    )
    summary_window = Window.partitionBy("symbol").orderBy("block")
    lagged_summaries = summaries.withColumns(
        {
            name: F.lag(name, default=0.0).over(summary_window)
            for name in ("decay", "offset")
        }
    )
    is_block_start = F.row_number().over(block_window.orderBy("window_start")) == 1
    return (
        coefficients.join(
            _solve_linear_recurrence(lagged_summaries, ["symbol"], "block").hint(
                "shuffle_hash"
            ),
            ["symbol", "block"],
        )
        .withColumn(
            "offset",
            F.when(is_block_start, decay * F.col("level") + offset).otherwise(offset),
        )
        .withColumn("decay", F.when(is_block_start, 0.0).otherwise(decay))
        .drop("level")
    )


def _solve_linear_recurrence(
    coefficients: DataFrame, keys: list[str], order_by: str
) -> DataFrame:
    """Replace coefficients with ``level = decay * previous level + offset``; each key's first decay must be 0.

    Built-in window functions cannot reference their own previous result, so sorted partitions are streamed
    as Arrow batches. Each batch is solved with a prefix scan that doubles its stride on every pass.
    """

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_level = 0.0
        for batch in batches:
            decay = np.concatenate([[0.0], batch.column("decay")])
            level = np.concatenate([[previous_level], batch.column("offset")])
            stride = 1
            while decay.any():
                level[stride:] += decay[stride:] * level[:-stride]
                decay[stride:] = decay[stride:] * decay[:-stride]
                stride *= 2
            previous_level = level[-1]
            yield batch.drop_columns(["decay", "offset"]).append_column(
                "level", pa.array(level[1:])
            )

    sorted_coefficients = coefficients.repartition(*keys).sortWithinPartitions(
        *keys, order_by
    )
    return sorted_coefficients.mapInArrow(
        solve_partition,
        build_schema(coefficients.drop("decay", "offset").schema, level=DOUBLE),
    )
