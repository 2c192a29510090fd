"""Keep the processed tables in sync with the raw bars and with each other."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill import defaults
from quotemill.functions.clock import DAY, floor_time
from quotemill.functions.numeric import nullify_non_finite, round_to_bigint
from quotemill.jobs.storage import set_aside
from quotemill.operators.conform import filter_conforming_rows
from quotemill.operators.windows import aggregate_bar_windows, drop_null_keys
from quotemill.schemas import BIGINT, DOUBLE, WINDOW_KEY, WINDOW_PRICES
from quotemill.sources.keyed import KeyedTable, Commit
from quotemill.sources.stores import MarketStores


def backfill_windows(bars: DataFrame, processed: KeyedTable) -> Commit:
    """Aggregate ``bars`` and insert windows missing from the processed table, leaving existing ones unchanged."""
    return processed.insert_new(aggregate_bar_windows(bars))


def get_rows_in_affected_windows(
    table: KeyedTable, updates: DataFrame, size: timedelta = defaults.WINDOW
) -> DataFrame:
    """Return all bars or ticks in the table that share a window with a row in ``updates``."""
    if DAY % size:
        raise ValueError("the window size must divide a day")
    window_start = floor_time("timestamp", size)
    affected_keys = updates.select("symbol", window_start.alias("window_start"))
    return table.read_matching(
        affected_keys, table.days_of(updates), window_start=window_start
    )


def recompute_affected_windows(
    raw: KeyedTable, bars: DataFrame, size: timedelta = defaults.WINDOW
) -> DataFrame:
    """Recompute each window affected by ``bars`` from all raw bars in that window."""
    return aggregate_bar_windows(
        get_rows_in_affected_windows(raw, bars, size), size, "bars"
    )


def upsert_bars(
    bars: DataFrame,
    revision: Sequence[Column | str],
    raw: KeyedTable,
    processed: KeyedTable,
) -> Commit:
    """Upsert new or corrected bars, keeping the highest ``revision``, then upsert the affected windows."""
    bars = nullify_non_finite(drop_null_keys(bars))
    if (bars.schema["volume"].dataType, raw.layout.schema["volume"].dataType) == (
        DOUBLE,
        BIGINT,
    ):
        bars = bars.withColumn("volume", round_to_bigint("volume"))
    raw.upsert_newer(bars, *revision)
    return processed.upsert(recompute_affected_windows(raw, bars))


def repair_relational(stores: MarketStores, source: DataFrame | None = None) -> Commit:
    """Upsert primary windows that are missing or stale in the relational store. Nothing is deleted.

    ``source`` overrides the primary store as the source of truth, for a partial repair or a repair from an export.
    """
    source = stores.primary_processed.read() if source is None else source
    target = stores.relational_processed
    row_struct = F.struct(*target.layout.values).alias("row")
    expected = filter_conforming_rows(source, WINDOW_KEY, WINDOW_PRICES).select(
        *WINDOW_KEY, row_struct
    )
    updates = expected.join(
        target.read().select(*WINDOW_KEY, row_struct), [*WINDOW_KEY, "row"], "left_anti"
    )
    commit = target.upsert(updates.select(*WINDOW_KEY, "row.*"))
    set_aside(stores.refused_windows, source, WINDOW_KEY, WINDOW_PRICES)
    return commit
