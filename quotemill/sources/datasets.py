"""Readers for a directory of market tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotemill import schemas
from quotemill.sources.files import stream_files

TABLE_SCHEMAS = {
    "watchlists": schemas.WATCHLIST_SCHEMA,
    "intraday_responses": schemas.RESPONSE_SCHEMA,
    "chart_responses": schemas.RESPONSE_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "ticks": schemas.RECORDED_TICK_SCHEMA,
    "stored_bars": schemas.BAR_SCHEMA,
    "incoming_bars": schemas.BAR_WRITE_SCHEMA,
    "stored_windows": schemas.WINDOW_SCHEMA,
    "relational_windows": schemas.RELATIONAL_WINDOW_SCHEMA,
    "incoming_windows": schemas.WINDOW_WRITE_SCHEMA,
    "history_requests": schemas.HISTORY_REQUEST_SCHEMA,
    "predict_requests": schemas.PREDICT_REQUEST_SCHEMA,
}


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. A missing table raises an error instead of returning no rows."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream whose first micro-batch includes all existing files."""
    return stream_files(
        spark, get_table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
