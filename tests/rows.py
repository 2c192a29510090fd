"""Helpers to build and collect small test DataFrames. Timestamps are UTC, and the date defaults to 2024-01-02."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.operators.responses import ENTRY_FIELDS, SERIES_FIELD

FIVE_MINUTES = timedelta(minutes=5)


def parse_utc(time: str) -> datetime:
    return datetime.fromisoformat(
        time if "-" in time else f"2024-01-02 {time}"
    ).replace(tzinfo=UTC)


AS_OF = parse_utc("2024-01-20")


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def column(df: DataFrame, name: str, by: str | None = None) -> list:
    """Collect one column as a list, sorted by the ``by`` column if given and otherwise by its own values."""
    return [row[-1] for row in values(df, *([by] if by else []), name)]


def window(
    symbol: str | None,
    start: datetime | None,
    price=10.0,
    volume=100,
    high=11.0,
    low=9.0,
) -> tuple:
    return symbol, start, start and start + FIVE_MINUTES, price, volume, high, low


def history(
    symbol: str, prices: Iterable, step: timedelta = FIVE_MINUTES
) -> list[tuple]:
    """Build consecutive window rows with the given prices and varying volumes."""
    return [
        window(symbol, parse_utc("09:30") + i * step, price, 100 + i * 37 % 50)
        for i, price in enumerate(prices)
    ]


def make_windows_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), schemas.WINDOW_SCHEMA)


def make_bar(
    symbol: str | None, time: str | None, close: float | None, volume: int | None = 1
) -> tuple:
    return symbol, time and parse_utc(time), close, close, close, close, volume


def tick(
    tick_id: int,
    symbol: str | None,
    time: str | None,
    price: float | None,
    received: str = "12:00",
) -> tuple:
    return (
        tick_id,
        symbol,
        time and parse_utc(time),
        price,
        1.0,
        price,
        price,
        parse_utc(received),
    )


def make_series_body(close_prices: dict[str, object]) -> str:
    """Build a provider JSON response body in which each bar has identical OHLC prices and a volume of 100."""
    entries = {
        time: dict(zip(ENTRY_FIELDS.values(), [*4 * [str(close)], "100"]))
        for time, close in close_prices.items()
    }
    return json.dumps({SERIES_FIELD: entries})


def make_response(
    response_id: int,
    symbol: str,
    fetched_at: str,
    close_prices: dict[str, object],
    status: int | None = 200,
) -> tuple:
    body = make_series_body(
        {f"{parse_utc(time):%F %T}": close for time, close in close_prices.items()}
    )
    return response_id, symbol, parse_utc(fetched_at), status, body


def make_message(
    message_id: int, value: bytes | None = None, **fields: object
) -> tuple:
    return (
        message_id,
        parse_utc("12:00"),
        json.dumps(fields).encode() if fields else value,
        None,
    )
