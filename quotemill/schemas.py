"""Explicit schema definitions. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
TIMESTAMP = TimestampType()
DOUBLE = DoubleType()
INT, BIGINT = IntegerType(), LongType()

# Column constraints of the relational store.
STORED_PRICE_TYPE = DecimalType(18, 4)
MAX_SYMBOL_LENGTH = 10

BAR_KEY = ("symbol", "timestamp")
BAR_PRICES = ("open", "high", "low", "close")
BAR_VALUES = (*BAR_PRICES, "volume")

WINDOW_KEY = ("symbol", "window_start")
WINDOW_PRICES = ("avg_price", "max_price", "min_price")
WINDOW_MEASURES = ("avg_price", "total_volume", "max_price", "min_price")

# Sort keys that put poll responses and store writes in chronological order.
POLL_ORDER = ("fetched_at", "response_id")
WRITE_ORDER = ("write_id",)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``schemas`` followed by ``columns``."""
    fields = [field for schema in schemas for field in schema]
    return StructType(
        fields + [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_bar_schema(price_type: DataType, volume: DataType = BIGINT) -> StructType:
    return build_schema(
        symbol=STRING,
        timestamp=TIMESTAMP,
        **dict.fromkeys(BAR_PRICES, price_type),
        volume=volume,
    )


def _build_window_schema(price_type: DataType, volume: DataType = BIGINT) -> StructType:
    return build_schema(
        symbol=STRING,
        window_start=TIMESTAMP,
        window_end=TIMESTAMP,
        avg_price=price_type,
        total_volume=volume,
        max_price=price_type,
        min_price=price_type,
    )


BAR_SCHEMA = _build_bar_schema(DOUBLE)
RELATIONAL_BAR_SCHEMA = _build_bar_schema(STORED_PRICE_TYPE)
UNROUNDED_BAR_SCHEMA = _build_bar_schema(DOUBLE, volume=DOUBLE)
BAR_WRITE_SCHEMA = build_schema(build_schema(write_id=BIGINT), BAR_SCHEMA)

WINDOW_SCHEMA = _build_window_schema(DOUBLE)
RELATIONAL_WINDOW_SCHEMA = _build_window_schema(STORED_PRICE_TYPE)
WINDOW_WRITE_SCHEMA = build_schema(
    build_schema(write_id=BIGINT), _build_window_schema(DOUBLE, volume=DOUBLE)
)

WATCHLIST_SCHEMA = build_schema(list_id=BIGINT, symbols=STRING)
RESPONSE_SCHEMA = build_schema(
    response_id=BIGINT,
    symbol=STRING,
    fetched_at=TIMESTAMP,
    status_code=INT,
    body=STRING,
)
MESSAGE_SCHEMA = build_schema(
    message_id=BIGINT,
    published_at=TIMESTAMP,
    value=BinaryType(),
    headers=MapType(STRING, STRING),
)

TICK_SCHEMA = build_schema(
    symbol=STRING,
    timestamp=TIMESTAMP,
    price=DOUBLE,
    volume=DOUBLE,
    high=DOUBLE,
    low=DOUBLE,
)
RECORDED_TICK_SCHEMA = build_schema(
    build_schema(tick_id=BIGINT), TICK_SCHEMA, received_at=TIMESTAMP
)

HISTORY_REQUEST_SCHEMA = build_schema(
    request_id=BIGINT, symbol=STRING, start_time=TIMESTAMP, end_time=TIMESTAMP
)
PREDICT_REQUEST_SCHEMA = build_schema(
    request_id=BIGINT, symbol=STRING, features=ArrayType(DOUBLE)
)
