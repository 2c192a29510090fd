"""Route late ticks to a side output using per-symbol watermarks.

Spark's watermark is global, so one symbol whose event time runs ahead makes the other symbols' ticks late.
"""

from __future__ import annotations

import logging
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill import defaults
from quotemill.functions.clock import floor_time, shift_time
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.series import Series, preceding_max
from quotemill.operators.windows import drop_null_keys
from quotemill.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from quotemill.sources.files import deliver_once, create_empty_df, read_files
from quotemill.sources.keyed import KeyedTable, Layout
from quotemill.streaming.progress import Progress
from quotemill.workspace import cached

log = logging.getLogger(__name__)

LATE_TICKS_LAYOUT = Layout(
    build_schema(
        tick_id=BIGINT,
        symbol=STRING,
        timestamp=TIMESTAMP,
        window_end=TIMESTAMP,
        watermark=TIMESTAMP,
    ),
    key=("tick_id",),
)

_ARRIVAL_ORDER = ("received_at", "tick_id")
_EVENT_CLOCK_SCHEMA = build_schema(
    symbol=STRING,
    clock=TIMESTAMP,
    last_arrival=build_schema(received_at=TIMESTAMP, tick_id=BIGINT),
)


def divert_late_ticks(
    ticks: DataFrame,
    side_output: KeyedTable,
    progress: Progress,
    lateness: timedelta = defaults.LATENESS,
    size: timedelta = defaults.WINDOW,
) -> StreamingQuery:
    """Write ticks to ``side_output`` if their symbol's watermark had already closed their window on arrival.

    Batches must be in arrival order; out-of-order ticks are treated as duplicates and their count is logged.
    The event-time clocks, one row per symbol, are snapshotted by batch ID, so a replayed batch starts from
    the same state. Per-key streaming state would send all ticks for a hot symbol through a single task.
    """
    spark = ticks.sparkSession
    clocks_path = f"{progress.folder}/clocks"
    deliver_once(create_empty_df(spark, _EVENT_CLOCK_SCHEMA), clocks_path, "0")
    side_output.create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        event_clocks = read_files(
            spark, f"{clocks_path}/{batch_id}", _EVENT_CLOCK_SCHEMA
        )
        with cached(batch_df.distinct()) as distinct_ticks:
            if batch_id and (
                skipped_count := skew_safe_join(
                    distinct_ticks, event_clocks, ["symbol"]
                )
                .filter(~_is_unseen())
                .count()
            ):
                log.warning(
                    "batch %d: skipped %d ticks that are not after their symbol's last",
                    batch_id,
                    skipped_count,
                )
            side_output.upsert(
                find_late_ticks(distinct_ticks, event_clocks, lateness, size)
            )
            deliver_once(
                advance_event_clocks(distinct_ticks, event_clocks),
                clocks_path,
                str(batch_id + 1),
            )

    return progress.each_batch(
        drop_null_keys(ticks).select("symbol", "timestamp", *_ARRIVAL_ORDER),
        process_batch,
    )


def find_late_ticks(
    ticks: DataFrame, event_clocks: DataFrame, lateness: timedelta, size: timedelta
) -> DataFrame:
    """Return the late rows in deduplicated ``ticks``. Ticks covered by ``event_clocks`` are skipped as duplicates."""
    with_batch_clock = Series(["symbol"], _ARRIVAL_ORDER).add(
        ticks, batch_clock=preceding_max("timestamp")
    )
    return (
        skew_safe_join(with_batch_clock, event_clocks, ["symbol"], "left")
        .withColumn("window_end", shift_time(floor_time("timestamp", size), size))
        .withColumn(
            "watermark", shift_time(F.greatest("batch_clock", "clock"), -lateness)
        )
        .filter(_is_unseen() & (F.col("window_end") <= F.col("watermark")))
    )


def advance_event_clocks(ticks: DataFrame, event_clocks: DataFrame) -> DataFrame:
    """Return each symbol's maximum event time and latest arrival after merging in ``ticks``."""
    updates = ticks.select(
        "symbol",
        F.col("timestamp").alias("clock"),
        F.struct(*_ARRIVAL_ORDER).alias("last_arrival"),
    )
    max_exprs = (F.max(name).alias(name) for name in ("clock", "last_arrival"))
    return updates.unionByName(event_clocks).groupBy("symbol").agg(*max_exprs)


def _is_unseen() -> Column:
    return F.col("last_arrival").isNull() | (
        F.struct(*_ARRIVAL_ORDER) > F.col("last_arrival")
    )
