"""Streaming ingestion of provider responses."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill.jobs.ingestion import forward_charts, publish_bars, screened_bars
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.messages import bar_message, poll_headers
from quotemill.operators.responses import (
    get_accepted_bars,
    filter_by_watchlist,
    parse_entries,
)
from quotemill.operators.series import Series, previous_non_null, row_position
from quotemill.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    BAR_VALUES,
    BIGINT,
    INT,
    POLL_ORDER,
    TIMESTAMP,
    build_schema,
)
from quotemill.sources.files import repartition_small_scan
from quotemill.sources.keyed import KeyedTable, Layout
from quotemill.sources.topics import Topic
from quotemill.streaming.progress import Progress, Sink
from quotemill.workspace import cached

log = logging.getLogger(__name__)

BAR_VERSION_SCHEMA = build_schema(BAR_SCHEMA, version=INT, response_id=BIGINT)

_LAST_PUBLISHED_LAYOUT = Layout(
    build_schema(BAR_VERSION_SCHEMA, fetched_at=TIMESTAMP), BAR_KEY, "timestamp"
)


def ingest_responses(
    responses: DataFrame,
    watchlist: str | DataFrame,
    topic: Topic,
    quarantine: KeyedTable,
    config: Progress,
    time_zone: str = "UTC",
    sinks: Sequence[Sink] = (),
) -> StreamingQuery:
    """Publish all bars from the responses for watchlist symbols, and write them to any additional ``sinks``.

    ``watchlist`` is a comma-separated string of symbols or a DataFrame of such strings.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with screened_bars(
            filter_by_watchlist(repartition_small_scan(batch_df), watchlist),
            quarantine,
            time_zone,
        ) as bars:
            publish_bars(bars, topic, config.delivery(batch_df, batch_id))
            for sink in sinks:
                sink(bars)

    return config.each_batch(responses, process_batch)


def ingest_charts(
    responses: DataFrame, topic: Topic, quarantine: KeyedTable, config: Progress
) -> StreamingQuery:
    """Stream successful chart responses to ``topic`` and quarantine the rest."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        forward_charts(batch_df, topic, config.delivery(batch_df, batch_id), quarantine)

    return config.each_batch(responses, process_batch)


def publish_new_bars(
    responses: DataFrame, topic: Topic, config: Progress, time_zone: str = "UTC"
) -> StreamingQuery:
    """Publish only new or revised bars, each with its ``version``, instead of every poll's full series.

    The last published bars are stored in a state table partitioned by day, and each batch reads only the days
    it touches. State is updated after publishing, so a failure between the two steps cannot lose a bar. Stale
    bars, whose poll arrives after a newer one was published, are dropped and their count is logged.
    """
    state_table = KeyedTable(
        responses.sparkSession, f"{config.folder}/published", _LAST_PUBLISHED_LAYOUT
    ).create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            get_accepted_bars(
                parse_entries(repartition_small_scan(batch_df), time_zone)
            ).drop("local_time")
        ) as bars:
            published_bars = state_table.read_matching(
                bars.select(*BAR_KEY), state_table.days_of(bars)
            )
            last_polls = published_bars.select(
                *BAR_KEY, F.struct(*POLL_ORDER).alias("last_poll")
            )
            if (
                stale_count := skew_safe_join(bars, last_polls, BAR_KEY)
                .filter(F.struct(*POLL_ORDER) < F.col("last_poll"))
                .count()
            ):
                log.warning(
                    "batch %d: ignored %d bars of polls before the one last published",
                    batch_id,
                    stale_count,
                )
            with cached(detect_new_versions(bars, published_bars)) as new_versions:
                messages = new_versions.select(
                    bar_message(BAR_VERSION_SCHEMA.names).alias("value"),
                    poll_headers().alias("headers"),
                )
                topic.publish(messages, config.delivery(batch_df, batch_id))
                state_table.upsert(new_versions, order=["version"])

    return config.each_batch(responses, process_batch)


def detect_new_versions(bars: DataFrame, published_bars: DataFrame) -> DataFrame:
    """Return bars that differ from the previous bar for their key, continuing the versions in ``published_bars``.

    Polls at or before the last published poll are ignored, so replayed or stale polls create no new versions.
    """
    bar_values = F.struct(*BAR_VALUES)
    poll_order = F.struct(*POLL_ORDER)
    last_published = published_bars.select(
        *BAR_KEY,
        bar_values.alias("last_values"),
        poll_order.alias("last_poll"),
        F.col("version").alias("last_version"),
    )
    unseen_bars = skew_safe_join(bars, last_published, BAR_KEY, "left").filter(
        F.col("last_poll").isNull() | (poll_order > F.col("last_poll"))
    )

    def enumerate_changes(df: DataFrame, series: Series) -> DataFrame:
        with_previous = series.scan(df, previous=previous_non_null(bar_values))
        changed_bars = with_previous.filter(
            ~bar_values.eqNullSafe(F.coalesce("previous", "last_values"))
        )
        return series.scan(changed_bars, change=row_position())

    numbered_changes = Series(BAR_KEY, POLL_ORDER).apply(
        unseen_bars, enumerate_changes, bound=bars.select(*BAR_KEY)
    )
    version = (F.coalesce("last_version", F.lit(0)) + F.col("change")).cast("int")
    return numbered_changes.select(
        *BAR_SCHEMA.names, version.alias("version"), *POLL_ORDER
    )
