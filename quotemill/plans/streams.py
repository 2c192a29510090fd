"""Queries that play the recorded feeds through the streaming jobs and return what these leave behind.

A feed that is replayed in several deliveries makes its job stop after each and resume for the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotemill import defaults
from quotemill.operators.history import union_stores
from quotemill.operators.messages import published_bars
from quotemill.operators.reports import REPORT_METRICS
from quotemill.operators.store_audits import compare_stores
from quotemill.operators.windows import drop_null_keys
from quotemill.plans.common import (
    AS_OF,
    FINITE_TICKS_SQL,
    FINITE_WINDOWS_SQL,
    KEYED_TICKS_SQL,
    accepted_sql,
    decimal_sql,
    override_history_sql,
    create_temp_stream_config,
    create_temp_stores,
    create_temp_table,
    create_temp_topic,
    windows_sql,
)
from quotemill.plans.external import loaded_database
from quotemill.plans.forecasts import (
    LATEST_FEATURES_SQL,
    MODELLED_SYMBOLS_SQL,
    trained_models,
)
from quotemill.plans.ingestion import (
    MESSAGE_FIELDS_SQL,
    MESSAGE_OBJECTS_SQL,
    POLLED_BARS_SQL,
    TICK_DECODE_SQL,
)
from quotemill.plans.reports import report_sql
from quotemill.plans.storage import MERGED_WINDOWS_SQL
from quotemill.schemas import (
    BAR_KEY,
    BIGINT,
    UNROUNDED_BAR_SCHEMA,
    WINDOW_SCHEMA,
    WINDOW_KEY,
    WINDOW_PRICES,
    build_schema,
)
from quotemill.sources.datasets import read_table, stream_table, get_table_path
from quotemill.sources.external import ConnectorTable
from quotemill.sources.files import deliver_once, repartition_small_scan
from quotemill.sources.keyed import Layout
from quotemill.sources.stores import PROCESSED_LAYOUT, REJECTED_ROWS_LAYOUT
from quotemill.sources.topics import FolderTopic
from quotemill.streaming import dashboard, windows
from quotemill.streaming.ingestion import BAR_VERSION_SCHEMA, publish_new_bars
from quotemill.streaming.lateness import LATE_TICKS_LAYOUT, divert_late_ticks
from quotemill.streaming.progress import Progress
from quotemill.streaming.replay import split_by_arrival, split_in_half, replay_batches
from quotemill.workspace import new_scratch_path

# Moments in the recorded feeds: a subscriber joins, the tick feed stalls, the subscriber stops for a while.
SUBSCRIBED_AT = datetime(2024, 2, 1, tzinfo=UTC)
STALLED_AT = datetime(2024, 2, 2, 12, 2, tzinfo=UTC)
PAUSED_AT = datetime(2024, 2, 3, tzinfo=UTC)

# What a live report's clock reads: in the midst of the feed, a week after its end, and when it has nearly aged out.
CLOCK_READINGS = (
    STALLED_AT,
    datetime(2024, 2, 12, 12, tzinfo=UTC),
    datetime(2024, 3, 3, 12, tzinfo=UTC),
)


class StoreOutage(RuntimeError):
    """What a store raises while a recovery drill has taken it down."""


def _split_tick_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_in_half(
        read_table(spark, data_dir, "ticks"), F.unix_micros("received_at")
    )


def _split_message_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        repartition_small_scan(half)
        for half in split_in_half(
            read_table(spark, data_dir, "topic_messages"), "message_id"
        )
    ]


def _get_message_sizes(messages: DataFrame) -> DataFrame:
    return messages.select(
        "message_id", "published_at", F.length("value").alias("value_bytes")
    )


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the topic at its beginning, and list every message delivered."""
    progress = create_temp_stream_config(spark)
    delivered = new_scratch_path(spark, "delivered")
    sizes = _get_message_sizes(
        FolderTopic(spark, get_table_path(data_dir, "topic_messages")).subscribe(
            progress.folder
        )
    )
    progress.append_files(sizes, delivered).awaitTermination()
    return spark.read.schema(sizes.schema).parquet(delivered)


TOPIC_SCAN_SQL = "SELECT message_id, published_at, CAST(octet_length(value) AS INT) AS value_bytes FROM topic_messages"


def topic_scan_from_latest(
    spark: SparkSession,
    data_dir: str,
    subscribed_at: datetime = SUBSCRIBED_AT,
    paused_at: datetime = PAUSED_AT,
) -> DataFrame:
    """What a subscriber receives that joins at the topic's end, stops later on and then resumes."""
    topic = create_temp_topic(spark)
    progress = create_temp_stream_config(spark)
    delivered = new_scratch_path(spark, "delivered")
    recording = read_table(spark, data_dir, "topic_messages")
    backlog, while_running, while_stopped = split_by_arrival(
        recording, "published_at", subscribed_at, paused_at
    )

    def subscribe(every: timedelta | None = None) -> StreamingQuery:
        sizes = _get_message_sizes(topic.subscribe(progress.folder, "latest"))
        return Progress(progress.folder, every).append_files(sizes, delivered)

    deliver_once(backlog, topic.location, "backlog")
    subscriber = subscribe(every=timedelta(milliseconds=50))
    try:
        deliver_once(while_running, topic.location, "running")
        subscriber.processAllAvailable()
    finally:
        subscriber.stop()
    deliver_once(while_stopped, topic.location, "stopped")
    subscribe().awaitTermination()
    return spark.read.schema(_get_message_sizes(recording).schema).parquet(delivered)


TOPIC_SCAN_FROM_LATEST_SQL = (
    f"{TOPIC_SCAN_SQL} WHERE published_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'"
)


def stream_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's live feed once the whole topic has been relayed to it."""
    feed = new_scratch_path(spark, "feed")
    messages = stream_table(spark, data_dir, "topic_messages")
    dashboard.relay_feed(
        messages, feed, create_temp_stream_config(spark)
    ).awaitTermination()
    return spark.read.schema(dashboard.FEED_SCHEMA).parquet(feed)


STREAM_RAW_FEED_SQL = (
    "SELECT message_id, published_at, try(decode(value)) AS payload FROM topic_messages"
)


def stream_topic_to_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The primary store after the real-time job, and whether each window's final state reached the relational one."""
    stores = create_temp_stores(spark)
    replay_batches(
        _split_message_batches(spark, data_dir),
        lambda topic, progress: windows.topic_to_stores(topic, stores, progress),
    )
    compared = compare_stores(
        stores.primary_processed.read(), stores.relational_processed.read(), "left"
    )
    return compared.select(
        *WINDOW_KEY, "primary.*", (F.col("status") == "equal").alias("in_relational")
    )


KEYED_TOPIC_TICKS_SQL = f"(SELECT * FROM ({TICK_DECODE_SQL}) WHERE symbol IS NOT NULL)"

STREAM_TOPIC_TO_STORES_SQL = f"""
SELECT *, {accepted_sql(WINDOW_PRICES)} AS in_relational FROM ({windows_sql(KEYED_TOPIC_TICKS_SQL)})
"""


def stream_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The messages that the real-time job has set aside, with their bytes in hexadecimal."""
    stores = create_temp_stores(spark)
    quarantine = stores.unusable_messages
    replay_batches(
        _split_message_batches(spark, data_dir),
        lambda topic, progress: windows.topic_to_stores_and_quarantine(
            topic, stores, quarantine, progress
        ),
    )
    return quarantine.read().select(
        "message_id", "published_at", "reason", F.hex("value").alias("value_hex")
    )


STREAM_MESSAGE_QUARANTINE_SQL = f"""
SELECT message_id, published_at,
       CASE WHEN coalesce(octet_length(value), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'encoding'
            WHEN object IS NULL THEN 'malformed' WHEN symbol IS NULL THEN 'no_symbol'
            WHEN timestamp IS NULL THEN 'no_timestamp' END AS reason,
       hex(value) AS value_hex
FROM ({MESSAGE_OBJECTS_SQL}) JOIN ({TICK_DECODE_SQL}) USING (message_id) WHERE reason IS NOT NULL
"""


def stream_to_database(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    table: str = "windows",
    stalled_at: datetime = STALLED_AT,
) -> DataFrame:
    """A database table of the relational windows, after the real-time job has streamed the topic into it."""
    database = loaded_database(spark, data_dir, url, table)
    refused = create_temp_table(spark, REJECTED_ROWS_LAYOUT)
    replay_batches(
        split_by_arrival(
            repartition_small_scan(read_table(spark, data_dir, "topic_messages")),
            "published_at",
            stalled_at,
        ),
        lambda topic, progress: windows.topic_to_database(
            topic, database, refused, progress
        ),
    )
    return database.read()


def _accepted_windows_sql(delivery: int, messages: str) -> str:
    ticks = f"(SELECT * FROM {KEYED_TOPIC_TICKS_SQL} JOIN topic_messages USING (message_id) WHERE {messages})"
    return f"""
SELECT * REPLACE ({decimal_sql("max_price")} AS max_price, {decimal_sql("min_price")} AS min_price), {delivery}
FROM ({windows_sql(ticks)}) WHERE {accepted_sql(WINDOW_PRICES)}
"""


# A mean can round either way at a half, so this leaves the average unrounded.
MERGED_DATABASE_WINDOWS_SQL = f"""
SELECT * EXCLUDE (delivery) FROM (
  SELECT *, 0 AS delivery FROM relational_windows
  UNION ALL {_accepted_windows_sql(1, "published_at < TIMESTAMPTZ '2024-02-02 12:02:00+00'")}
  UNION ALL {_accepted_windows_sql(2, "true")}
) QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY delivery DESC) = 1
"""


def stream_tumbling(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows of the tick feed, when every batch emits all of them again."""
    table = create_temp_table(spark, PROCESSED_LAYOUT)
    replay_batches(
        _split_tick_batches(spark, data_dir),
        lambda ticks, progress: windows.stream_windows(
            ticks, [table.replace], progress, mode="complete"
        ),
    )
    return table.read()


STREAM_TUMBLING_SQL = windows_sql(FINITE_TICKS_SQL)


def stream_watermark_update(
    spark: SparkSession, data_dir: str, stalled_at: datetime = STALLED_AT
) -> DataFrame:
    """The windows of the tick feed under a one-minute watermark, when the feed stalls once."""
    table = create_temp_table(spark, PROCESSED_LAYOUT)
    replay_batches(
        split_by_arrival(
            read_table(spark, data_dir, "ticks"), "received_at", stalled_at
        ),
        lambda ticks, progress: windows.stream_windows(
            ticks, [table.upsert], progress, defaults.LATENESS
        ),
    )
    return table.read()


def _on_time_ticks_sql(ticks: str, arrival: str) -> str:
    """The ticks that arrive before the stall, or whose window is still open after it."""
    early = f"{arrival} < TIMESTAMPTZ '2024-02-02 12:02:00+00'"
    return f"""(
WITH feed AS {ticks}
SELECT * FROM feed
WHERE {early} OR (time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE
                  <= (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM feed WHERE {early})) IS NOT TRUE
)"""


STREAM_WATERMARK_UPDATE_SQL = windows_sql(
    _on_time_ticks_sql(FINITE_TICKS_SQL, "received_at")
)


def stream_watermark(
    spark: SparkSession, data_dir: str, stalled_at: datetime = STALLED_AT
) -> DataFrame:
    """The primary store after the real-time job has run under a one-minute watermark, with bounded state."""
    stores = create_temp_stores(spark)
    replay_batches(
        split_by_arrival(
            repartition_small_scan(read_table(spark, data_dir, "topic_messages")),
            "published_at",
            stalled_at,
        ),
        lambda topic, progress: windows.topic_to_stores(
            topic, stores, progress, defaults.LATENESS
        ),
    )
    return stores.primary_processed.read()


STREAM_WATERMARK_SQL = windows_sql(
    _on_time_ticks_sql(
        f"(SELECT * FROM {KEYED_TOPIC_TICKS_SQL} JOIN topic_messages USING (message_id))",
        "published_at",
    )
)


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows of the tick feed that have been emitted, once each, because the watermark passed them."""
    output = new_scratch_path(spark, "closed")
    ticks = stream_table(spark, data_dir, "ticks")
    windows.emit_closed_windows(
        ticks, output, create_temp_stream_config(spark)
    ).awaitTermination()
    return spark.read.schema(WINDOW_SCHEMA).parquet(output)


STREAM_CLOSED_WINDOWS_SQL = f"""
SELECT * FROM ({windows_sql(FINITE_TICKS_SQL)})
WHERE window_end <= (SELECT max(timestamp) - INTERVAL 1 MINUTE FROM ticks)
"""


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed table and an external one, after each closed window has been written to both."""
    keyed = create_temp_table(spark, PROCESSED_LAYOUT)
    external = ConnectorTable(
        spark,
        "orc",
        defaults.NAMESPACE,
        "windows",
        folder=new_scratch_path(spark, "external"),
    )
    ticks = stream_table(spark, data_dir, "ticks")
    sinks = [keyed.upsert, external.append]
    windows.stream_windows(
        ticks, sinks, create_temp_stream_config(spark), defaults.LATENESS, mode="append"
    ).awaitTermination()
    return union_stores(WINDOW_PRICES, keyed=keyed.read(), external=external.read())


STREAM_FANOUT_SQL = f"SELECT unnest(['keyed', 'external']) AS store, * FROM ({STREAM_CLOSED_WINDOWS_SQL})"


def stream_fanout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recovery drill: two stores, after the second was down for a batch that the first had taken."""
    first = create_temp_table(spark, PROCESSED_LAYOUT)
    second = create_temp_table(spark, PROCESSED_LAYOUT)
    outages = iter([False, True])

    def write_second(batch: DataFrame) -> None:
        if next(outages, False):
            raise StoreOutage("the second store is down for the drill")
        second.upsert(batch)

    def start(ticks: DataFrame, progress: Progress) -> StreamingQuery:
        job = windows.stream_windows(
            drop_null_keys(ticks), [first.upsert, write_second], progress
        )
        try:
            job.awaitTermination()
        except StreamingQueryException as failure:
            if StoreOutage.__name__ not in str(failure):
                raise
            return start(ticks, progress)
        return job

    replay_batches(_split_tick_batches(spark, data_dir), start)
    return union_stores(WINDOW_PRICES, first=first.read(), second=second.read())


STREAM_FANOUT_RECOVERY_SQL = f"SELECT unnest(['first', 'second']) AS store, * FROM ({windows_sql(KEYED_TICKS_SQL)})"


def stream_dedup_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The windows of the tick feed when a tick that is delivered twice counts once."""
    table = create_temp_table(
        spark,
        Layout(build_schema(WINDOW_SCHEMA, ticks=BIGINT), WINDOW_KEY, "window_start"),
    )
    replay_batches(
        _split_tick_batches(spark, data_dir),
        lambda ticks, progress: windows.stream_distinct_windows(
            ticks, [table.upsert], progress
        ),
    )
    return table.read()


STREAM_DEDUP_WINDOWS_SQL = windows_sql(
    f"(SELECT DISTINCT * FROM {KEYED_TICKS_SQL})", extra=", count(*) AS ticks"
)


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of ticks that were late by their own symbol's clock."""
    late = create_temp_table(spark, LATE_TICKS_LAYOUT)
    replay_batches(
        _split_tick_batches(spark, data_dir),
        lambda ticks, progress: divert_late_ticks(ticks, late, progress),
    )
    return late.read()


STREAM_LATE_TICKS_SQL = f"""
SELECT tick_id, symbol, timestamp, time_bucket(INTERVAL 5 MINUTE, timestamp) + INTERVAL 5 MINUTE AS window_end,
       max(timestamp) OVER (PARTITION BY symbol ORDER BY received_at, tick_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE AS watermark
FROM (SELECT DISTINCT * FROM {KEYED_TICKS_SQL}) QUALIFY window_end <= watermark
"""


def stream_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic after ingesting all responses and publishing only the bars that are new or revised."""
    topic = create_temp_topic(spark)
    replay_batches(
        split_in_half(
            read_table(spark, data_dir, "intraday_responses"),
            F.unix_micros("fetched_at"),
        ),
        lambda responses, progress: publish_new_bars(responses, topic, progress),
    )
    return published_bars(topic.read(), BAR_VERSION_SCHEMA)


STREAM_NEW_BARS_SQL = f"""
WITH changed AS (
  SELECT * FROM ({POLLED_BARS_SQL})
  QUALIFY (open, high, low, close, volume) IS DISTINCT FROM
          lag((open, high, low, close, volume)) OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at, response_id)
)
SELECT symbol, timestamp, open, high, low, close, volume,
       CAST(row_number() OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at, response_id) AS INT) AS version,
       response_id
FROM changed
"""


def stream_bars_to_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed table kept current from the topic's bars, each re-sent or revised bar counting once."""
    raw = create_temp_table(spark, Layout(UNROUNDED_BAR_SCHEMA, BAR_KEY, "timestamp"))
    processed = create_temp_table(spark, PROCESSED_LAYOUT)
    replay_batches(
        _split_message_batches(spark, data_dir),
        lambda topic, progress: windows.bars_to_windows(
            topic, raw, processed, progress
        ),
    )
    return processed.read()


CURRENT_TOPIC_BARS_SQL = f"""(
SELECT * FROM ({MESSAGE_FIELDS_SQL}) WHERE symbol IS NOT NULL AND close IS NOT NULL AND price IS NULL
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY message_id DESC) = 1
)"""

STREAM_BARS_TO_WINDOWS_SQL = windows_sql(CURRENT_TOPIC_BARS_SQL, "close")


def stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of current quotes after the tick feed."""
    quotes = create_temp_table(spark, dashboard.QUOTES_LAYOUT)
    replay_batches(
        _split_tick_batches(spark, data_dir),
        lambda ticks, progress: dashboard.start_quotes_stream(ticks, quotes, progress),
    )
    return quotes.read()


STREAM_LATEST_QUOTE_SQL = f"""
SELECT symbol, tick_id, timestamp, price, received_at FROM {KEYED_TICKS_SQL} WHERE price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, tick_id DESC) = 1
"""


def stream_live_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """The report table after the tick feed has extended the stored history."""
    processed = create_temp_table(
        spark, PROCESSED_LAYOUT, read_table(spark, data_dir, "stored_windows")
    )
    reports = create_temp_table(spark, dashboard.REPORTS_LAYOUT)
    replay_batches(
        _split_tick_batches(spark, data_dir),
        lambda ticks, progress: dashboard.keep_reports_current(
            ticks, processed, reports, progress, as_of
        ),
    )
    return reports.read().drop("as_of", "windows")


EXTENDED_HISTORY_SQL = f"""
WITH streamed AS ({windows_sql(KEYED_TICKS_SQL)})
SELECT * FROM streamed UNION ALL SELECT * FROM {FINITE_WINDOWS_SQL} ANTI JOIN streamed USING (symbol, window_start)
"""

STREAM_LIVE_REPORT_SQL = report_sql(EXTENDED_HISTORY_SQL)


def stream_moving_report(
    spark: SparkSession, data_dir: str, readings: Sequence[datetime] = CLOCK_READINGS
) -> DataFrame:
    """The live report table at each of the clock's readings. All ticks have arrived by the second."""
    processed = create_temp_table(
        spark, PROCESSED_LAYOUT, read_table(spark, data_dir, "stored_windows")
    )
    reports = create_temp_table(spark, dashboard.REPORTS_LAYOUT)
    seen = []
    ticks = read_table(spark, data_dir, "ticks")

    def clock() -> datetime:
        return readings[len(seen)]

    def run_and_look(feed: DataFrame, progress: Progress) -> list[StreamingQuery]:
        dashboard.keep_reports_current(
            feed, processed, reports, progress, clock
        ).awaitTermination()
        seen.append(
            reports.read().select("as_of", "symbol", "windows", *REPORT_METRICS)
        )
        return []

    replay_batches(
        [
            *split_by_arrival(ticks, "received_at", readings[0]),
            *(ticks.limit(0) for _ in readings[2:]),
        ],
        run_and_look,
    )
    return reduce(DataFrame.unionByName, seen)


STREAM_MOVING_REPORT_SQL = f"""
SELECT as_of, symbol, count(*) AS windows, arg_max_null(avg_price, window_start) AS last_price,
       avg(avg_price) AS "30_day_avg", max(max_price) AS "30_day_high", min(min_price) AS "30_day_low",
       CAST(coalesce(sum(total_volume), 0) AS BIGINT) AS "30_day_volume"
FROM (
  WITH early AS (SELECT * FROM ticks WHERE received_at < TIMESTAMPTZ '2024-02-02 12:02:00+00')
  SELECT TIMESTAMPTZ '2024-02-02 12:02:00+00' AS as_of, *
  FROM (WITH ticks AS (SELECT * FROM early) SELECT * FROM ({EXTENDED_HISTORY_SQL}))
  UNION ALL
  SELECT unnest(CAST(['2024-02-12 12:00:00+00', '2024-03-03 12:00:00+00'] AS TIMESTAMPTZ[])), *
  FROM ({EXTENDED_HISTORY_SQL})
)
WHERE window_start >= as_of - INTERVAL 720 HOUR GROUP BY 1, 2
"""


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    model_folder: str | None = None,
) -> DataFrame:
    """The table of current predictions after the incoming windows have streamed into the stored history."""
    models = model_folder or trained_models(spark, data_dir, as_of)
    processed = create_temp_table(
        spark, PROCESSED_LAYOUT, read_table(spark, data_dir, "stored_windows")
    )
    current = create_temp_table(spark, dashboard.PREDICTIONS_LAYOUT)
    replay_batches(
        split_in_half(read_table(spark, data_dir, "incoming_windows"), "write_id"),
        lambda rows, progress: dashboard.start_predictions_stream(
            rows, processed, current, models, progress, as_of
        ),
    )
    return current.read().drop("as_of")


PREDICTABLE_STREAMED_WINDOWS_SQL = f"""
SELECT symbol, window_start, volume_change, complete AND n IS NOT NULL AS has_prediction
FROM ({override_history_sql(MERGED_WINDOWS_SQL, LATEST_FEATURES_SQL)}) LEFT JOIN ({MODELLED_SYMBOLS_SQL}) USING (symbol)
"""
