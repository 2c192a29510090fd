"""Ingest landed provider responses into the topic and the raw store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.messages import bar_message, poll_headers, poll_revision
from quotemill.operators.responses import (
    get_accepted_bars,
    get_chart_rejects,
    validate_chart_responses,
    parse_entries,
    get_rejects,
)
from quotemill.sources.keyed import KeyedTable, Commit
from quotemill.sources.topics import Topic
from quotemill.workspace import cached


@contextmanager
def screened_bars(
    responses: DataFrame, quarantine: KeyedTable, zone: str = "UTC"
) -> Iterator[DataFrame]:
    """Parse and cache responses, quarantine invalid entries with a rejection reason, and yield the valid bars."""
    with cached(parse_entries(responses, zone)) as entries:
        quarantine.upsert(get_rejects(entries))
        yield get_accepted_bars(entries)


def publish_bars(bars: DataFrame, topic: Topic, delivery_id: str) -> None:
    """Publish each polled bar as a JSON message. Headers identify the poll, so no sorting is needed."""
    topic.publish(
        bars.select(bar_message().alias("value"), poll_headers().alias("headers")),
        delivery_id,
    )


def load_responses(
    responses: DataFrame, raw: KeyedTable, quarantine: KeyedTable, zone: str = "UTC"
) -> Commit:
    """Upsert bars from responses into a raw table, keeping each bar's latest poll regardless of arrival order."""
    with screened_bars(responses, quarantine, zone) as bars:
        return raw.upsert_newer(bars, *poll_revision())


def forward_charts(
    responses: DataFrame, topic: Topic, delivery_id: str, quarantine: KeyedTable
) -> None:
    """Publish each successful chart response unchanged, with its response ID and symbol in the headers.

    Charts share no fields with bars, so use a separate topic. All other responses are quarantined.
    """
    headers = F.create_map(
        F.lit("response_id"),
        F.col("response_id").cast("string"),
        F.lit("symbol"),
        "symbol",
    )
    with cached(validate_chart_responses(responses)) as validated:
        quarantine.upsert(get_chart_rejects(validated))
        charts = validated.filter(F.col("reason").isNull())
        topic.publish(
            charts.select(
                F.col("body").cast("binary").alias("value"), headers.alias("headers")
            ),
            delivery_id,
        )
