"""End-to-end pipeline from provider responses to bars, windows, models and key metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from quotemill.defaults import LOOKBACK_DAYS
from quotemill.forecast.model import PER_SYMBOL_SETTINGS, ForestSettings
from quotemill.forecast.serving import key_metrics
from quotemill.jobs.maintenance import recompute_affected_windows
from quotemill.jobs.storage import store_polled_bars, store_windows
from quotemill.jobs.training import train_models
from quotemill.operators.history import get_lookback_start
from quotemill.sources.stores import MarketStores
from quotemill.sources.topics import Topic
from quotemill.streaming.ingestion import ingest_responses
from quotemill.streaming.progress import Progress
from quotemill.workspace import cached, materialize


def run_pipeline(
    responses: DataFrame,
    watchlist: str | DataFrame,
    topic: Topic,
    stores: MarketStores,
    model_folder: str,
    checkpoint_folder: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    timezone: str = "UTC",
    settings: ForestSettings = PER_SYMBOL_SETTINGS,
) -> DataFrame:
    """Process all available data in the ``responses`` stream through every stage and return the key metrics.

    Writes are idempotent by key or delivery ID, so repeating the call after an interruption completes the
    work and produces the same tables. Each bar's latest poll is kept, regardless of arrival order.
    """
    stores.create()

    def write_batch(bars: DataFrame) -> None:
        store_polled_bars(stores, bars)
        with cached(recompute_affected_windows(stores.primary_raw, bars)) as windows:
            store_windows(stores, windows)

    config = Progress(checkpoint_folder)
    ingest_responses(
        responses, watchlist, topic, stores.quarantine, config, timezone, [write_batch]
    ).awaitTermination()
    history = materialize(
        stores.primary_processed.read(get_lookback_start(as_of, days)), "history"
    )
    train_models(history, model_folder, as_of, days, settings)
    return key_metrics(history, model_folder, as_of, days)
