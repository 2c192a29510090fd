"""Tests for parsing responses into bars and messages into ticks. The malformed bodies and messages are synthetic."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.functions.clock import parse_local_timestamp, parse_iso_time
from quotemill.functions.json_text import is_json, is_json_object
from quotemill.operators.responses import (
    SERIES_FIELD,
    get_accepted_bars,
    get_latest_bars,
    filter_by_watchlist,
    parse_entries,
    get_rejects,
)
from tests.awkward import MALFORMED_JSON, UNEXPECTED_JSON
from tests.rows import parse_utc, column, make_response, make_series_body, values


def parse_response_entries(spark, *responses):
    return parse_entries(
        spark.createDataFrame(list(responses), schemas.RESPONSE_SCHEMA)
    )


def apply_to_texts(spark, column_fn, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "place int, text string")
    return column(
        df.withColumn("result", column_fn(F.col("text"))), "result", by="place"
    )


def test_invalid_entry_is_rejected_without_dropping_valid_entries(spark):
    entries_df = parse_response_entries(
        spark,
        make_response(
            1, "AAA", "10:00", {"09:40": "bad", "09:35": 11.5, "09:30": " 10.5 "}
        ),
    )
    assert values(get_accepted_bars(entries_df), "timestamp", "close", "volume") == [
        (parse_utc("09:30"), 10.5, 100),
        (parse_utc("09:35"), 11.5, 100),
    ]
    [(key, reason, text)] = values(
        get_rejects(entries_df), "entry_key", "reason", "raw_text"
    )
    assert (key, reason, json.loads(text)["1. open"]) == (
        "2024-01-02 09:40:00",
        "field",
        "bad",
    )


def test_rejected_response_reports_first_error_and_preserves_raw_text(spark):
    valid_body = make_series_body({"2024-01-02 09:30:00": 1})
    cases = [
        (None, None, "status"),
        (203, valid_body, "status"),
        (200, valid_body[:-1], "body"),
        (200, "{}", "no_series"),
    ]
    entries_df = parse_response_entries(
        spark,
        *(
            (i, "AAA", parse_utc("10:00"), status, body)
            for i, (status, body, _) in enumerate(cases)
        ),
    )
    assert [
        row[1:]
        for row in values(
            get_rejects(entries_df), "response_id", "status_code", "raw_text", "reason"
        )
    ] == cases
    assert get_accepted_bars(entries_df).isEmpty()


def test_duplicate_key_keeps_last_entry_even_if_invalid(spark):
    *envelope, body = make_response(
        1, "AAA", "10:00", {"09:30": 1, "09:35": 2, "09:31": 3, "09:36": "bad"}
    )
    entries_df = parse_response_entries(
        spark, (*envelope, body.replace("09:31", "09:30").replace("09:36", "09:35"))
    )
    assert values(entries_df, "timestamp", "close", "reason") == [
        (parse_utc("09:30"), 3.0, None),
        (parse_utc("09:35"), None, "field"),
    ]


def test_deduplicates_bars_by_latest_poll_with_response_id_tiebreaker(spark):
    polls = [(9, "10:00", 1), (2, "10:05", 3), (1, "10:05", 2)]
    responses = [
        make_response(response_id, "A", fetched_at, {"09:30": close})
        for response_id, fetched_at, close in polls
    ]
    assert column(
        get_latest_bars(get_accepted_bars(parse_response_entries(spark, *responses))),
        "close",
    ) == [3.0]


def test_watchlist_filter_is_case_and_whitespace_sensitive(spark):
    symbols_df = spark.createDataFrame(
        [("A",), ("a",), ("B",), (" B",), ("",)], "symbol string"
    )
    watchlist_df = spark.createDataFrame(
        [(1, "A,, B"), (2, "A"), (3, None)], schemas.WATCHLIST_SCHEMA
    )
    assert (
        column(filter_by_watchlist(symbols_df, "A,, B,A"), "symbol")
        == column(filter_by_watchlist(symbols_df, watchlist_df), "symbol")
        == [" B", "A"]
    )
    assert filter_by_watchlist(symbols_df, "").isEmpty()


def test_parse_local_timestamp_handles_dst_transitions(spark):
    texts = [
        "2023-11-05 01:30:00",
        "2024-03-10 02:30:00",
        "2024-02-30 10:00:00",
        "2024-01-02 09:30:00\n",
    ]
    timestamps = apply_to_texts(
        spark, lambda text: parse_local_timestamp(text, "America/New_York"), texts
    )
    assert timestamps == [
        parse_utc("2023-11-05 05:30"),
        parse_utc("2024-03-10 07:30"),
        None,
        None,
    ]


def test_iso_times_default_to_utc(spark):
    cases = {
        "2024-01-02 09:35:00": parse_utc("09:35"),
        "2024-01-02T09:35:00.250Z": parse_utc("09:35:00.25"),
        "2024-01-02T11:35:00.0000019+02:00": parse_utc("09:35:00.000001"),
        "2024-01-02T04:05-0530": parse_utc("09:35"),
        "2024-01-02": parse_utc("00:00"),
        "20240102T093500Z": parse_utc("09:35"),
        "20240102T1135+02": parse_utc("09:35"),
        "2024-01-02T09:35:00,250Z": parse_utc("09:35:00.25"),
        "2024": None,
        "now": None,
        "09:35:00": None,
    }
    assert apply_to_texts(spark, parse_iso_time, cases) == list(cases.values())


def strictly_parsed(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return [json.loads(text, parse_constant=reject_constant)]
    except ValueError:
        return []


JSON_TOKEN_STRATEGY = st.sampled_from(
    [
        "{",
        "}",
        "[",
        "]",
        ",",
        ":",
        '"a"',
        '"a":',
        "1",
        "null",
        " ",
        "NaN",
        '"',
        "{}",
        '{"a":1}',
    ]
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(JSON_TOKEN_STRATEGY, max_size=6).map("".join),
        min_size=100,
        max_size=100,
    )
)
def test_json_validation_matches_strict_parser(spark, texts):
    texts = [*texts, *MALFORMED_JSON, *UNEXPECTED_JSON]
    expected = [
        [bool(parsed), bool(parsed) and isinstance(parsed[0], dict)]
        for parsed in map(strictly_parsed, texts)
    ]
    assert (
        apply_to_texts(
            spark, lambda text: F.array(is_json(text), is_json_object(text)), texts
        )
        == expected
    )


def test_rejects_stringified_entries(spark):
    valid_entry = json.loads(make_series_body({"time": 1}))[SERIES_FIELD]["time"]
    entries = [
        valid_entry,
        json.dumps(valid_entry),
        f"{valid_entry} junk",
        f"\n {json.dumps(valid_entry)}",
        [valid_entry],
        json.dumps([valid_entry]),
    ]
    body = json.dumps(
        {
            SERIES_FIELD: {
                f"2024-01-02 09:3{n}:00": entry for n, entry in enumerate(entries)
            }
        }
    )
    for text in (body, body.replace('"{', '"\\u007b')):
        parsed_df = parse_response_entries(
            spark, (1, "A", parse_utc("10:00"), 200, text)
        )
        assert column(parsed_df, "reason", by="timestamp") == [None, *["field"] * 5]
