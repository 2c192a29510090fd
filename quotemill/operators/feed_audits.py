"""Health checks for the incoming feeds: polls, topic messages and ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill import defaults
from quotemill.functions.clock import floor_time, to_micros, utc_day
from quotemill.functions.columns import with_columns_computed_once
from quotemill.operators.history import filter_lookback
from quotemill.operators.messages import object_fields
from quotemill.operators.responses import (
    is_successful_response,
    explode_watchlists,
    with_series,
)
from quotemill.operators.windows import drop_null_keys
from quotemill.schemas import BAR_KEY, BAR_VALUES, POLL_ORDER


def summarize_poll_health(responses: DataFrame) -> DataFrame:
    """Count failed, unparseable, empty and successful polls per symbol and day."""
    reason = F.col("reason")
    return (
        with_series(responses)
        .groupBy("symbol", utc_day("fetched_at").alias("day"))
        .agg(
            F.count("*").alias("polls"),
            F.count_if(reason == "status").alias("failed"),
            F.count_if(reason == "body").alias("unreadable"),
            F.count_if(reason == "no_series").alias("empty"),
            F.count_if(reason.isNull()).alias("delivered"),
            F.max(F.when(reason.isNull(), F.col("fetched_at"))).alias(
                "last_delivered_at"
            ),
        )
    )


def summarize_poll_overlap(bars: DataFrame) -> DataFrame:
    """Summarize duplicate and revised bars from overlapping polls per symbol, with raw and deduplicated volume."""
    values = F.struct(*BAR_VALUES)
    per_bar = bars.groupBy(*BAR_KEY).agg(
        F.count("*").alias("sent"),
        (F.min(values) != F.max(values)).alias("revised"),
        F.sum("volume").alias("volume_sent"),
        F.max_by("volume", F.struct(*POLL_ORDER)).alias("volume_final"),
    )
    return per_bar.groupBy("symbol").agg(
        F.sum("sent").alias("bars_sent"),
        F.count("*").alias("bars_distinct"),
        F.count_if("revised").alias("bars_revised"),
        F.sum("volume_sent").alias("volume_sent"),
        F.sum("volume_final").alias("volume_final"),
    )


def summarize_message_shapes(messages: DataFrame) -> DataFrame:
    """Summarize message counts and sizes by hour and payload type (``shape``)."""
    payload_size = F.coalesce(F.length("value"), F.lit(0)).cast("bigint")
    fields = F.col("fields")
    payload_type = (
        F.when(payload_size == 0, "empty")
        .when(fields.isNull(), "junk")
        .when(fields["price"].isNotNull(), "tick")
        .when(fields["close"].isNotNull(), "bar")
        .when(fields["chart"].isNotNull(), "chart")
        .otherwise("other")
    )
    return (
        with_columns_computed_once(
            messages, fields=object_fields("price string, close string, chart string")
        )
        .groupBy(
            floor_time("published_at", timedelta(hours=1)).alias("hour_start"),
            payload_type.alias("shape"),
        )
        .agg(
            F.count("*").alias("messages"),
            F.sum(payload_size).alias("total_bytes"),
            F.max(payload_size).alias("largest_bytes"),
        )
    )


def profile_tick_lateness(
    ticks: DataFrame,
    allowed_lateness_seconds: Sequence[int] = (60, 300, 3600),
    size: timedelta = defaults.WINDOW,
) -> DataFrame:
    """Count late ticks and affected windows per symbol and allowed lateness, measured from the window end."""
    window_start = floor_time("timestamp", size)
    delay = F.unix_micros("received_at") - F.unix_micros(window_start) - to_micros(size)
    arrivals = drop_null_keys(ticks).select(
        "tick_id", "symbol", window_start.alias("window_start"), delay.alias("delay")
    )
    late_counts = {
        f"late_{seconds}": F.count_if(
            F.col("delay") > to_micros(timedelta(seconds=seconds))
        )
        for seconds in allowed_lateness_seconds
    }
    per_window = (
        arrivals.distinct()
        .groupBy("symbol", "window_start")
        .agg(
            F.count("*").alias("ticks"),
            *(count.alias(name) for name, count in late_counts.items()),
        )
    )
    lateness_stats = [
        F.struct(
            F.lit(seconds).alias("allowance_seconds"),
            F.sum("ticks").alias("ticks"),
            F.sum(name).alias("late_ticks"),
            F.count_if(F.col(name) > 0).alias("late_windows"),
        )
        for seconds, name in zip(allowed_lateness_seconds, late_counts)
    ]
    return (
        per_window.groupBy("symbol")
        .agg(F.array(*lateness_stats).alias("rows"))
        .select("symbol", F.inline("rows"))
    )


def compute_watchlist_coverage(
    watchlists: DataFrame,
    responses: DataFrame,
    windows: DataFrame,
    as_of: datetime,
    days: int = defaults.LOOKBACK_DAYS,
) -> DataFrame:
    """Count the watchlists, polls and recent windows of every watched or polled symbol."""
    watchlist_counts = (
        explode_watchlists(watchlists)
        .groupBy("symbol")
        .agg(F.count("*").alias("lists"))
    )
    poll_stats = responses.groupBy("symbol").agg(
        F.count("*").alias("polls"),
        F.max(F.when(is_successful_response(), F.col("fetched_at"))).alias(
            "last_ok_at"
        ),
    )
    window_stats = (
        filter_lookback(windows, as_of, days)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("windows"),
            F.max("window_start").alias("last_window_start"),
        )
    )
    return (
        watchlist_counts.join(poll_stats, "symbol", "full")
        .join(window_stats, "symbol", "left")
        .fillna(0, ["lists", "polls", "windows"])
    )
