"""Queries that ingest provider responses into the topic and decode topic messages into ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.jobs.ingestion import forward_charts, publish_bars
from quotemill.operators import responses
from quotemill.operators.messages import decode_ticks, published_bars
from quotemill.plans.common import (
    create_temp_stream_config,
    create_temp_table,
    create_temp_topic,
)
from quotemill.sources.datasets import read_table, stream_table
from quotemill.sources.files import repartition_small_scan
from quotemill.sources.stores import RESPONSE_QUARANTINE_LAYOUT
from quotemill.streaming.ingestion import ingest_responses


def polled_bars(spark: SparkSession, data_dir: str, zone: str = "UTC") -> DataFrame:
    """Return valid bars from all intraday responses, without deduplicating across polls."""
    raw_df = repartition_small_scan(read_table(spark, data_dir, "intraday_responses"))
    return responses.get_accepted_bars(responses.parse_entries(raw_df, zone))


def _is_json_sql(text: str) -> str:
    """Build a strict JSON predicate that rejects trailing commas, NaN and Infinity, which DuckDB's parser accepts."""
    masked_text = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '0', 'g')"""
    return rf"coalesce(json_valid({text}) AND NOT regexp_matches({masked_text}, '(?i)nan|inf|,\s*[\]}}]'), false)"


def _object_sql(text: str) -> str:
    return rf"CASE WHEN {_is_json_sql(text)} AND regexp_matches({text}, '^\s*\{{') THEN {text} END"


def _field_sql(json_key: str, pattern: str, sql_type: str) -> str:
    return rf"""TRY_CAST(regexp_extract(entry ->> '$."{json_key}"', '^\s*({pattern})\s*$', 1) AS {sql_type})"""


_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

CLASSIFIED_RESPONSES_SQL = f"""
SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'status'
               WHEN object IS NULL THEN 'body'
               WHEN coalesce(len(json_keys(series)), 0) = 0 THEN 'no_series' END AS reason
FROM (SELECT *, json_extract(object, '$."Time Series (5min)"') AS series
      FROM (SELECT *, {_object_sql("body")} AS object FROM intraday_responses))
"""

SERIES_ENTRIES_SQL = rf"""
WITH entries AS (
  SELECT response_id, symbol, fetched_at, status_code, e.key AS entry_key, e.value AS entry
  FROM (SELECT * FROM ({CLASSIFIED_RESPONSES_SQL}) WHERE reason IS NULL) r, json_each(r.series) e
  QUALIFY row_number() OVER (PARTITION BY response_id, e.key ORDER BY e.id DESC) = 1
), typed AS (
  SELECT * EXCLUDE (entry),
         CASE WHEN regexp_full_match(entry_key, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d') AND entry_key >= '0001'
              THEN try_strptime(entry_key, '%Y-%m-%d %H:%M:%S') END AS clock_time,
         {_field_sql("1. open", _NUMBER_PATTERN, "DOUBLE")} AS open,
         {_field_sql("2. high", _NUMBER_PATTERN, "DOUBLE")} AS high,
         {_field_sql("3. low", _NUMBER_PATTERN, "DOUBLE")} AS low,
         {_field_sql("4. close", _NUMBER_PATTERN, "DOUBLE")} AS close,
         {_field_sql("5. volume", "[+-]?[0-9]+", "BIGINT")} AS volume
  FROM entries
)
SELECT *, CASE WHEN clock_time IS NULL THEN 'time'
               WHEN (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                     AND volume IS NOT NULL) IS NOT TRUE THEN 'field' END AS reason
FROM typed
"""

POLLED_BARS_SQL = f"""
SELECT response_id, entry_key AS local_time, fetched_at, symbol, clock_time AT TIME ZONE 'UTC' AS timestamp,
       open, high, low, close, volume
FROM ({SERIES_ENTRIES_SQL}) WHERE reason IS NULL
"""

CURRENT_BARS_SQL = f"""
SELECT * EXCLUDE (response_id, local_time, fetched_at) FROM ({POLLED_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY fetched_at DESC, response_id DESC) = 1
"""

WATCHLIST_ENTRIES_SQL = """
SELECT DISTINCT * FROM (SELECT list_id, unnest(string_split(symbols, ',')) AS symbol FROM watchlists)
WHERE symbol <> ''
"""


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each intraday response as accepted or rejected based on its HTTP status code."""
    raw_df = read_table(spark, data_dir, "intraday_responses")
    return raw_df.select(
        "response_id",
        "symbol",
        "status_code",
        responses.is_successful_response().alias("accepted"),
    )


RESPONSE_FILTER_SQL = """
SELECT response_id, symbol, status_code, status_code IS NOT DISTINCT FROM 200 AS accepted FROM intraday_responses
"""


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return intraday responses for symbols on at least one watchlist."""
    raw_df = read_table(spark, data_dir, "intraday_responses").drop("body")
    return responses.filter_by_watchlist(
        raw_df, read_table(spark, data_dir, "watchlists")
    )


WATCHLIST_FILTER_SQL = f"""
SELECT * EXCLUDE (body) FROM intraday_responses WHERE symbol IN (SELECT symbol FROM ({WATCHLIST_ENTRIES_SQL}))
"""


def intraday_flatten(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Flatten each response into one typed bar per series entry, converting the provider's local time from ``zone``."""
    return polled_bars(spark, data_dir, zone)


# DuckDB resolves a DST-ambiguous local time to the later instant, so try one hour earlier first.
INTRADAY_FLATTEN_SQL = f"""
SELECT response_id, entry_key AS local_time, fetched_at, symbol,
       CASE WHEN (instant - INTERVAL 1 HOUR) AT TIME ZONE 'America/New_York' = clock_time
            THEN instant - INTERVAL 1 HOUR ELSE instant END AS timestamp,
       open, high, low, close, volume
FROM (SELECT *, clock_time AT TIME ZONE 'America/New_York' AS instant FROM ({SERIES_ENTRIES_SQL}) WHERE reason IS NULL)
"""


def response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected responses and entries to a quarantine table and read them back."""
    entries = responses.parse_entries(
        repartition_small_scan(read_table(spark, data_dir, "intraday_responses"))
    )
    quarantine = create_temp_table(
        spark, RESPONSE_QUARANTINE_LAYOUT, responses.get_rejects(entries)
    )
    return quarantine.read().select(
        "response_id", "entry_key", "symbol", "status_code", "reason"
    )


RESPONSE_REJECTS_SQL = f"""
SELECT response_id, entry_key, symbol, status_code, reason FROM ({SERIES_ENTRIES_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, NULL, symbol, status_code, reason FROM ({CLASSIFIED_RESPONSES_SQL}) WHERE reason IS NOT NULL
"""


def bars_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bars from all responses and decode them as ticks, as the real-time job does."""
    topic = create_temp_topic(spark)
    publish_bars(polled_bars(spark, data_dir), topic, "bars")
    return decode_ticks(repartition_small_scan(topic.read())).drop("message_id")


BARS_PUBLISH_SQL = f"""
SELECT symbol, timestamp, close AS price, CAST(volume AS DOUBLE) AS volume, high, low FROM ({POLLED_BARS_SQL})
"""


def intraday_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest responses for watchlisted symbols and return the bars published to the topic."""
    topic = create_temp_topic(spark)
    quarantine = create_temp_table(spark, RESPONSE_QUARANTINE_LAYOUT)
    raw_df = stream_table(spark, data_dir, "intraday_responses")
    watchlists = read_table(spark, data_dir, "watchlists")
    ingest_responses(
        raw_df, watchlists, topic, quarantine, create_temp_stream_config(spark)
    ).awaitTermination()
    return published_bars(topic.read())


INTRADAY_INGEST_SQL = f"""
SELECT * EXCLUDE (response_id, local_time, fetched_at) FROM ({POLLED_BARS_SQL})
WHERE symbol IN (SELECT symbol FROM ({WATCHLIST_ENTRIES_SQL}))
"""


def chart_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward successful chart responses to a dedicated topic and return the published messages."""
    topic = create_temp_topic(spark)
    forward_charts(
        read_table(spark, data_dir, "chart_responses"),
        topic,
        "charts",
        create_temp_table(spark, RESPONSE_QUARANTINE_LAYOUT),
    )
    return topic.read().select(
        F.col("headers.response_id").cast("bigint").alias("response_id"),
        F.col("headers.symbol").alias("symbol"),
        F.col("value").cast("string"),
    )


CHART_PASSTHROUGH_SQL = f"""
SELECT response_id, symbol, body AS value FROM chart_responses WHERE status_code = 200 AND {_is_json_sql("body")}
"""


def tick_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each topic message into a tick, with nulls for fields that cannot be parsed."""
    return decode_ticks(
        repartition_small_scan(read_table(spark, data_dir, "topic_messages"))
    )


def _number_sql(name: str) -> str:
    number = f"TRY_CAST(object ->> '$.{name}' AS DOUBLE)"
    is_number = f"json_type(object, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} AND isfinite({number}) THEN {number} END AS {name}"


MESSAGE_OBJECTS_SQL = f"""
SELECT *, {_object_sql("text")} AS object FROM (SELECT *, try(decode(value)) AS text FROM topic_messages)
"""

MESSAGE_FIELDS_SQL = rf"""
SELECT message_id, CASE WHEN json_type(object, '$.symbol') = 'VARCHAR' THEN object ->> '$.symbol' END AS symbol,
       TRY_CAST(regexp_replace(
         regexp_extract(object ->> '$.timestamp',
                        '^\d{{4}}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?$'),
         '^(.{{16}})([Z+-])', '\1:00\2') AS TIMESTAMPTZ) AS timestamp,
       {", ".join(map(_number_sql, ["price", "volume", "high", "low", "close"]))}
FROM ({MESSAGE_OBJECTS_SQL})
"""

TICK_DECODE_SQL = f"""
SELECT message_id, symbol, timestamp, coalesce(price, close) AS price, volume, high, low FROM ({MESSAGE_FIELDS_SQL})
"""
