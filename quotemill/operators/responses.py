"""Parse raw quote provider responses into typed price bars."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from quotemill.functions.clock import parse_local_timestamp
from quotemill.functions.columns import all_not_null, with_columns_computed_once
from quotemill.functions.json_text import is_json, is_json_object, parse_json
from quotemill.functions.numeric import nullify_non_finite, parse_integer, parse_number
from quotemill.operators.joins import skew_safe_join
from quotemill.operators.versions import last_per_key
from quotemill.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    BAR_PRICES,
    BAR_VALUES,
    POLL_ORDER,
    STRING,
    build_schema,
)

# Intraday provider format: the JSON key that holds the series, and the field names of each entry.
SERIES_FIELD = "Time Series (5min)"
ENTRY_FIELDS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

# Read entries as strings and parse them individually, so a malformed entry does not invalidate the rest.
_BODY_SCHEMA = build_schema(**{SERIES_FIELD: MapType(STRING, STRING)})
_ENTRY_SCHEMA = build_schema(**dict.fromkeys(ENTRY_FIELDS.values(), STRING))
_PLAIN_ENTRY_PATTERN = (
    r"\A\{"
    + ",".join(
        f'"{re.escape(json_key)}":"[0-9.]+"' for json_key in ENTRY_FIELDS.values()
    )
    + r"\}\z"
)
_OBJECT_LIKE_STRING_PATTERN = (
    r':\s*+"(?=(?: |\\[ntr]|\\u00(?:20|0[9aAdD]))*+(?:\{|\\u007[bB]))'
)
_ENVELOPE_COLUMNS = ("response_id", "symbol", "fetched_at", "status_code")


def is_successful_response() -> Column:
    """Return whether the status code is exactly 200. A timeout has a null status and counts as a failure."""
    return F.col("status_code").eqNullSafe(200)


def explode_watchlists(watchlists: DataFrame) -> DataFrame:
    """Explode watchlists into one row per ``list_id`` and distinct ``symbol``. Whitespace is not trimmed."""
    symbols = F.array_distinct(F.array_remove(F.split("symbols", ","), ""))
    return watchlists.select("list_id", F.explode(symbols).alias("symbol"))


def get_watched_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct symbols across all watchlists."""
    return explode_watchlists(watchlists).select("symbol").distinct()


def filter_by_watchlist(df: DataFrame, watchlist: str | DataFrame) -> DataFrame:
    """Filter to the symbols in ``watchlist``, a comma-separated string or a DataFrame of watchlists."""
    if isinstance(watchlist, str):
        return df.filter(
            F.col("symbol").isin([symbol for symbol in watchlist.split(",") if symbol])
        )
    return skew_safe_join(df, get_watched_symbols(watchlist), ["symbol"], "semi")


def with_series(responses: DataFrame) -> DataFrame:
    """Add the parsed ``series`` and, for invalid responses, a rejection ``reason``: status, body or no_series."""
    body = F.when(is_successful_response(), F.col("body"))
    parsed = with_columns_computed_once(
        responses, readable=is_json_object(body), series=_parse_series(body)
    )
    reason = (
        F.when(~is_successful_response(), "status")
        .when(~F.col("readable"), "body")
        .when(F.col("series").isNull() | (F.size("series") == 0), "no_series")
    )
    return parsed.withColumn("reason", reason).drop("readable")


def _parse_series(body: Column) -> Column:
    """Parse the series into a map of entry key to raw entry text.

    Parsing unquotes strings, so a string that looks like an object is prefixed with a quote to distinguish it.
    Entries nested too deeply to parse as strings fall back to being parsed as structs.
    """
    as_strings = parse_json(
        F.regexp_replace(body, _OBJECT_LIKE_STRING_PATTERN, r'$0\\"'), _BODY_SCHEMA
    )[SERIES_FIELD]
    as_structs = parse_json(
        body, build_schema(**{SERIES_FIELD: MapType(STRING, _ENTRY_SCHEMA)})
    )[SERIES_FIELD]
    return F.coalesce(
        as_strings, F.transform_values(as_structs, lambda _, entry: F.to_json(entry))
    )


def parse_entries(responses: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Return one row per series entry, or per response with no entries, in one pass without a shuffle.

    ``reason`` is null for valid bars; use ``get_accepted_bars`` and ``get_rejects`` to split the
    result. ``time_zone`` is the time zone of the provider's timestamps.
    """
    is_valid = F.col("reason").isNull()
    entries = (
        with_series(responses)
        .select(
            *_ENVELOPE_COLUMNS,
            "reason",
            F.when(~is_valid, F.col("body")).alias("rejected_body"),
            F.when(is_valid, _deduplicate_entries(F.col("series"))).alias("entries"),
        )
        .select(
            *_ENVELOPE_COLUMNS, "reason", "rejected_body", F.inline_outer("entries")
        )
    )
    typed_entries = nullify_non_finite(_with_bar_columns(entries, time_zone))
    entry_reason = F.when(F.col("timestamp").isNull(), "time").when(
        ~all_not_null(BAR_VALUES), "field"
    )
    reason = F.coalesce("reason", entry_reason)
    return typed_entries.select(
        *_ENVELOPE_COLUMNS,
        F.col("key").alias("entry_key"),
        "timestamp",
        *BAR_VALUES,
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce("rejected_body", "value")).alias(
            "raw_text"
        ),
    )


def _with_bar_columns(entries: DataFrame, time_zone: str) -> DataFrame:
    """Add timestamp and OHLCV columns. A fast path splits plain entries on quotes, halving the parsing cost."""
    entries = with_columns_computed_once(
        entries,
        pieces=F.when(
            F.col("value").rlike(_PLAIN_ENTRY_PATTERN), F.split("value", '"')
        ),
    )
    entries = with_columns_computed_once(
        entries,
        fields=F.when(F.col("pieces").isNull(), parse_json("value", _ENTRY_SCHEMA)),
    )
    numeric_columns = {}
    for index, (name, json_key) in enumerate(ENTRY_FIELDS.items()):
        parse = parse_number if name in BAR_PRICES else parse_integer
        fast_path_value = F.col("pieces")[4 * index + 3].try_cast(
            BAR_SCHEMA[name].dataType
        )
        numeric_columns[name] = F.coalesce(
            fast_path_value, parse(F.col("fields")[json_key])
        )
    return with_columns_computed_once(
        entries,
        timestamp=parse_local_timestamp(F.col("key"), time_zone),
        **numeric_columns,
    )


def _deduplicate_entries(series: Column) -> Column:
    """Return the last entry for each key of a parsed JSON object, since Spark preserves duplicate keys."""
    entries = F.map_entries(series)
    sorted_entries = F.sort_array(
        F.transform(
            entries,
            lambda entry, index: F.struct(entry["key"], index, entry.alias("entry")),
        )
    )
    last_entries = F.zip_with(
        sorted_entries["entry"],
        F.slice(sorted_entries["entry"], 2, F.size(series)),
        lambda entry, next_entry: F.when(
            ~entry["key"].eqNullSafe(next_entry["key"]), entry
        ),
    )
    has_unique_keys = F.size(F.array_distinct(F.map_keys(series))) == F.size(series)
    return F.when(has_unique_keys, entries).otherwise(F.array_compact(last_entries))


def get_accepted_bars(entries: DataFrame) -> DataFrame:
    """Return the valid bars from parsed entries, with their poll metadata."""
    return entries.filter(F.col("reason").isNull()).select(
        "response_id",
        F.col("entry_key").alias("local_time"),
        "fetched_at",
        *BAR_SCHEMA.names,
    )


def get_rejects(entries: DataFrame) -> DataFrame:
    """Return rejected responses and entries, with their rejection reason and raw text."""
    return entries.filter(F.col("reason").isNotNull()).select(
        *_ENVELOPE_COLUMNS, "entry_key", "reason", "raw_text"
    )


def get_latest_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars, keeping each one's most recently polled version. Polls overlap, so most bars repeat."""
    return last_per_key(bars, BAR_KEY, POLL_ORDER).select(*BAR_SCHEMA.names)


def validate_chart_responses(responses: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for responses with a failed status or a body that is not a single JSON value."""
    reason = F.when(~is_successful_response(), "status").when(
        ~is_json(F.col("body")), "body"
    )
    return with_columns_computed_once(responses, reason=reason)


def get_chart_rejects(validated_responses: DataFrame) -> DataFrame:
    """Return the responses rejected by ``validate_chart_responses``, with the same schema as ``get_rejects``."""
    return get_rejects(
        validated_responses.withColumns(
            {"entry_key": F.lit(None).cast(STRING), "raw_text": F.col("body")}
        )
    )
