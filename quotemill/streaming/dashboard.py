"""Streaming jobs that maintain the feeds and tables for a live dashboard."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.forecast.serving import PREDICTION_SCHEMA, latest_predictions
from quotemill.forecast.store import ModelStore
from quotemill.functions.clock import as_utc, utc_day
from quotemill.functions.columns import all_not_null
from quotemill.functions.json_text import decode_utf8
from quotemill.functions.numeric import finite
from quotemill.operators.conform import conform_windows
from quotemill.operators.features import get_latest_feature_candidates
from quotemill.operators.history import filter_lookback, get_lookback_start
from quotemill.operators.reports import REPORT_SCHEMA, daily_totals, report_from_totals
from quotemill.operators.windows import drop_null_keys
from quotemill.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    TIMESTAMP,
    WINDOW_KEY,
    WINDOW_MEASURES,
    build_schema,
)
from quotemill.sources.files import create_empty_df
from quotemill.sources.journal import Journal
from quotemill.sources.keyed import KeyedTable, Layout
from quotemill.streaming.progress import Progress, with_heartbeat
from quotemill.streaming.windows import stream_windows

FEED_SCHEMA = build_schema(message_id=BIGINT, published_at=TIMESTAMP, payload=STRING)

QUOTES_LAYOUT = Layout(
    build_schema(
        symbol=STRING,
        tick_id=BIGINT,
        timestamp=TIMESTAMP,
        price=DOUBLE,
        received_at=TIMESTAMP,
    ),
    key=("symbol",),
)

REPORTS_LAYOUT = Layout(
    build_schema(REPORT_SCHEMA, windows=BIGINT, as_of=TIMESTAMP), key=("symbol",)
)
PREDICTIONS_LAYOUT = Layout(
    build_schema(PREDICTION_SCHEMA, as_of=TIMESTAMP), key=("symbol",)
)

Clock = Callable[[], datetime]


def current_minute() -> datetime:
    """Return the current UTC time truncated to the minute, which avoids a full table rewrite on every trigger."""
    return datetime.now(UTC).replace(second=0, microsecond=0)


def relay_feed(
    messages: DataFrame, location: str, progress: Progress
) -> StreamingQuery:
    """Append each message exactly once to the feed at ``location``. ``payload`` is null unless it is valid UTF-8."""
    feed = messages.select(
        "message_id", "published_at", decode_utf8(F.col("value")).alias("payload")
    )
    return progress.append_files(feed, location)


def start_quotes_stream(
    ticks: DataFrame, quotes: KeyedTable, progress: Progress
) -> StreamingQuery:
    """Upsert each symbol's latest priced tick (by timestamp, then ID) into ``quotes``. State is one row per symbol."""
    latest_quotes = (
        drop_null_keys(ticks)
        .filter(finite("price").isNotNull())
        .groupBy("symbol")
        .agg(
            F.max(F.struct("timestamp", "tick_id", "price", "received_at")).alias(
                "quote"
            )
        )
        .select("symbol", "quote.*")
    )
    quotes.create()
    return progress.each_batch(
        latest_quotes, lambda batch_df, _: quotes.upsert(batch_df), "update"
    )


def keep_reports_current(
    ticks: DataFrame,
    processed: KeyedTable,
    reports: KeyedTable,
    progress: Progress,
    as_of: datetime | Clock = current_minute,
    days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Aggregate ticks into windows, upsert them into ``processed``, and refresh affected reports after each batch.

    ``as_of`` is a fixed report time or a clock. A clock is read on every trigger, even without new ticks,
    so windows expire from the reports and symbols with no remaining windows are removed. History is retained.
    """
    view = _IncrementalView(
        processed.create(),
        reports,
        daily_totals,
        report_from_totals,
        progress,
        as_of,
        days,
    )
    view.advance()
    return stream_windows(
        view.paced(drop_null_keys(ticks)), [processed.upsert, view.refresh], progress
    )


def start_predictions_stream(
    windows: DataFrame,
    processed: KeyedTable,
    predictions: KeyedTable,
    model_dir: str,
    progress: Progress,
    as_of: datetime | Clock = current_minute,
    days: int = LOOKBACK_DAYS,
) -> StreamingQuery:
    """Upsert streamed windows, keeping the highest ``write_id`` per key, and refresh their symbols' predictions."""
    model_store = ModelStore(windows.sparkSession, model_dir)

    def collect_daily_candidates(history: DataFrame) -> DataFrame:
        candidates = get_latest_feature_candidates(
            history.withColumn("day", utc_day("window_start")), "symbol", "day"
        )
        window_struct = F.struct("window_start", *WINDOW_MEASURES)
        return candidates.groupBy("symbol", "day").agg(
            F.collect_list(window_struct).alias("tail")
        )

    def predict(daily_candidates: DataFrame) -> DataFrame:
        models = model_store.load_for(
            daily_candidates.filter(F.col("symbol").isNotNull())
        )
        return latest_predictions(
            daily_candidates.select("symbol", F.inline("tail")), models
        )

    view = _IncrementalView(
        processed.create(),
        predictions,
        collect_daily_candidates,
        predict,
        progress,
        as_of,
        days,
    )
    view.advance()
    updates = view.paced(conform_windows(windows).filter(all_not_null(WINDOW_KEY)))
    return progress.fan_out(
        updates,
        [lambda batch_df: processed.upsert_newer(batch_df, "write_id"), view.refresh],
    )


@dataclass(frozen=True)
class _IncrementalView:
    """A per-symbol materialized view of the processed table, refreshed without rescanning the full lookback.

    ``summarize`` aggregates windows to one row per symbol and day; ``conclude`` reduces those to the view's
    rows. After the initial full build, a batch rereads only the days it changed, and advancing the report
    time rereads only the first day of the new lookback.
    """

    processed: KeyedTable
    view: KeyedTable
    summarize: Callable[[DataFrame], DataFrame]
    conclude: Callable[[DataFrame], DataFrame]
    progress: Progress
    as_of: datetime | Clock
    days: int

    @cached_property
    def daily(self) -> KeyedTable:
        spark = self.processed.spark
        schema = self.summarize(
            create_empty_df(spark, self.processed.layout.schema)
        ).schema
        return KeyedTable(
            spark,
            f"{self.progress.folder}/daily",
            Layout(schema, key=("symbol", "day")),
        ).create()

    def paced(self, df: DataFrame) -> DataFrame:
        """Add a heartbeat to the stream if ``as_of`` is a clock, so every trigger runs a batch."""
        return with_heartbeat(df) if callable(self.as_of) else df

    def advance(self) -> datetime:
        """Advance the view to the current report time if needed, and return that time."""
        as_of = as_utc(self.as_of() if callable(self.as_of) else self.as_of)
        start = get_lookback_start(as_of, self.days)
        journal = Journal(self.processed.spark, f"{self.progress.folder}/span")
        time_range = [start.timestamp(), as_of.timestamp()]
        previous_range = journal.last()
        if time_range == previous_range:
            return as_of
        if previous_range and previous_range[0] <= time_range[0]:
            first_day_summaries = self._summaries(
                self.processed.read(days=[start.date().isoformat()]), as_of
            )
            summaries = first_day_summaries.unionByName(
                self.daily.read().filter(F.col("day") > start.date())
            )
        else:
            summaries = self._summaries(self.processed.read(start), as_of)
        journal.append(None)
        self.daily.replace(summaries)
        self.view.replace(self._concluded(self.daily.read(), as_of))
        journal.append(time_range)
        return as_of

    def refresh(self, updates: DataFrame) -> None:
        """Advance the view to the current report time, then recompute the rows affected by newly stored windows."""
        as_of = self.advance()
        day = utc_day("window_start")
        updates = filter_lookback(updates, as_of, self.days)
        if days := self.processed.days_of(updates):
            windows = self.processed.read_matching(
                updates.select("symbol", day.alias("day")), days, day=day
            )
            self.daily.upsert(self._summaries(windows, as_of))
            self.view.upsert(
                self._concluded(
                    self.daily.read_matching(updates.select("symbol"), days=None), as_of
                )
            )

    def _summaries(self, windows: DataFrame, as_of: datetime) -> DataFrame:
        return self.summarize(filter_lookback(windows, as_of, self.days))

    def _concluded(self, summaries: DataFrame, as_of: datetime) -> DataFrame:
        return self.conclude(summaries).withColumn("as_of", F.lit(as_of))
