"""Queries that write to the stores and return the resulting table contents."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.functions.numeric import nullify_non_finite
from quotemill.jobs import maintenance, storage
from quotemill.jobs.ingestion import load_responses
from quotemill.operators.conform import conform, filter_conforming_rows, conform_windows
from quotemill.operators.history import union_stores
from quotemill.operators.windows import drop_null_keys
from quotemill.plans.common import (
    FINITE_BARS_SQL,
    FINITE_WINDOWS_SQL,
    accepted_sql,
    decimal_sql,
    finite_sql,
    create_temp_stores,
    create_temp_table,
    windows_sql,
)
from quotemill.plans.ingestion import CURRENT_BARS_SQL
from quotemill.schemas import (
    BAR_KEY,
    BAR_PRICES,
    WINDOW_SCHEMA,
    WINDOW_KEY,
    WINDOW_PRICES,
    WRITE_ORDER,
)
from quotemill.sources.datasets import read_table
from quotemill.sources.files import repartition_small_scan
from quotemill.sources.stores import (
    PROCESSED_LAYOUT,
    RESPONSE_QUARANTINE_LAYOUT,
    RAW_LAYOUT,
    RELATIONAL_RAW_LAYOUT,
)
from quotemill.workspace import new_scratch_path


def _rounded_sql(
    price_columns: tuple[str, ...], data_type: str = "DECIMAL(18,4)"
) -> str:
    return (
        "REPLACE ("
        + ", ".join(
            f"CAST({decimal_sql(column)} AS {data_type}) AS {column}"
            for column in price_columns
        )
        + ")"
    )


def tables_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the stores with historical data, rerun the setup without it, and describe their columns."""
    namespace = f"finance_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "stores")
    storage.set_up(
        spark,
        namespace,
        location,
        primary_raw=read_table(spark, data_dir, "stored_bars"),
        primary_processed=read_table(spark, data_dir, "stored_windows"),
        relational_processed=read_table(spark, data_dir, "relational_windows"),
    )
    return storage.describe(storage.set_up(spark, namespace, location), namespace)


def _columns_sql(store: str, table_name: str, source: str, price_type: str) -> str:
    bar_columns = dict(
        timestamp="timestamp",
        open=price_type,
        high=price_type,
        low=price_type,
        close=price_type,
        volume="bigint",
    )
    window_columns = dict(window_start="timestamp", window_end="timestamp")
    window_columns |= dict(
        avg_price=price_type,
        total_volume="bigint",
        max_price=price_type,
        min_price=price_type,
    )
    columns = {
        "symbol": "string",
        **(bar_columns if table_name == "raw" else window_columns),
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{store}' AS store, '{table_name}' AS table_name, '{name}' AS column_name, {position} AS position, "
        f"'{data_type}' AS data_type, count(*) AS table_rows, count({name}) AS filled_rows FROM {source}"
        for position, (name, data_type) in enumerate(columns.items(), start=1)
    )


TABLES_CREATE_SQL = f"""
{_columns_sql("primary", "raw", "stored_bars", "double")} UNION ALL
{_columns_sql("primary", "processed", "stored_windows", "double")} UNION ALL
{_columns_sql("relational", "raw", "stored_bars WHERE false", "decimal(18,4)")} UNION ALL
{_columns_sql("relational", "processed", "relational_windows", "decimal(18,4)")}
"""


def relational_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the incoming bars to the relational store's column constraints, with a reason for each rejected row."""
    return conform(read_table(spark, data_dir, "incoming_bars"), BAR_KEY, BAR_PRICES)


RELATIONAL_CONFORM_SQL = f"""
SELECT * {_rounded_sql(BAR_PRICES)},
       CASE WHEN symbol IS NULL OR timestamp IS NULL THEN 'null_key'
            WHEN length(symbol) > 10 THEN 'symbol_too_long'
            WHEN NOT ({accepted_sql(BAR_PRICES)}) THEN 'price_overflow' END AS reject_reason
FROM {finite_sql("incoming_bars", BAR_PRICES)}
"""


def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming bars into the primary raw table and return it, keeping the last write per key."""
    raw_table = create_temp_table(
        spark,
        RAW_LAYOUT,
        nullify_non_finite(read_table(spark, data_dir, "stored_bars")),
    )
    raw_table.upsert(
        nullify_non_finite(
            drop_null_keys(read_table(spark, data_dir, "incoming_bars"))
        ),
        WRITE_ORDER,
    )
    return raw_table.read()


BAR_WRITES_SQL = f"""
SELECT * FROM {FINITE_BARS_SQL}
UNION ALL BY NAME
SELECT * FROM {finite_sql("incoming_bars", BAR_PRICES)} WHERE symbol IS NOT NULL AND timestamp IS NOT NULL
"""

RAW_UPSERT_SQL = f"""
SELECT * EXCLUDE (write_id) FROM ({BAR_WRITES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY write_id DESC NULLS LAST) = 1
"""


def raw_insert_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the incoming bars into the relational raw table and return it, keeping the first valid write per key."""
    stored_bars, incoming_bars = (
        filter_conforming_rows(read_table(spark, data_dir, name), BAR_KEY, BAR_PRICES)
        for name in ("stored_bars", "incoming_bars")
    )
    raw_table = create_temp_table(spark, RELATIONAL_RAW_LAYOUT, stored_bars)
    raw_table.insert_new(incoming_bars, WRITE_ORDER)
    return raw_table.read()


FIRST_ACCEPTED_BARS_SQL = f"""
SELECT * EXCLUDE (write_id) FROM ({BAR_WRITES_SQL}) WHERE {accepted_sql(BAR_PRICES)}
QUALIFY row_number() OVER (PARTITION BY symbol, timestamp ORDER BY write_id NULLS FIRST) = 1
"""

RAW_INSERT_IGNORE_SQL = (
    f"SELECT * {_rounded_sql(BAR_PRICES)} FROM ({FIRST_ACCEPTED_BARS_SQL})"
)


def raw_dual_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored bars, then the incoming bars, to both raw tables and return the union of the tables."""
    stores = create_temp_stores(spark)
    storage.store_bars(stores, read_table(spark, data_dir, "stored_bars"))
    storage.store_bars(
        stores, read_table(spark, data_dir, "incoming_bars"), WRITE_ORDER
    )
    return union_stores(
        BAR_PRICES,
        primary=stores.primary_raw.read(),
        relational=stores.relational_raw.read(),
    )


RAW_DUAL_STORE_SQL = f"""
SELECT 'primary' AS store, * FROM ({RAW_UPSERT_SQL})
UNION ALL
SELECT 'relational', * {_rounded_sql(BAR_PRICES, "DOUBLE")} FROM ({FIRST_ACCEPTED_BARS_SQL})
"""


def processed_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and project the incoming windows to the processed table's seven-column schema."""
    return conform_windows(read_table(spark, data_dir, "incoming_windows")).select(
        *WINDOW_SCHEMA.names
    )


WINDOW_WRITES_SQL = f"""
SELECT * REPLACE (TRY_CAST(round(total_volume) AS BIGINT) AS total_volume)
FROM {finite_sql("incoming_windows", [*WINDOW_PRICES, "total_volume"])}
"""

PROCESSED_PROJECT_SQL = f"SELECT * EXCLUDE (write_id) FROM ({WINDOW_WRITES_SQL})"


def processed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed both processed tables with history, upsert the incoming windows and return the union of the tables."""
    stores = create_temp_stores(spark)
    primary_table = stores.primary_processed
    relational_table = stores.relational_processed
    primary_table.upsert(
        nullify_non_finite(read_table(spark, data_dir, "stored_windows"))
    )
    relational_table.upsert(read_table(spark, data_dir, "relational_windows"))
    storage.store_windows(
        stores, read_table(spark, data_dir, "incoming_windows"), WRITE_ORDER
    )
    return union_stores(
        WINDOW_PRICES, primary=primary_table.read(), relational=relational_table.read()
    )


def _upserted_windows_sql(stored_sql: str, writes_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (write_id) FROM (SELECT * FROM {stored_sql} UNION ALL BY NAME {writes_sql})
WHERE symbol IS NOT NULL AND window_start IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY write_id DESC NULLS LAST) = 1
"""


MERGED_WINDOWS_SQL = _upserted_windows_sql(FINITE_WINDOWS_SQL, WINDOW_WRITES_SQL)

MERGED_RELATIONAL_WINDOWS_SQL = _upserted_windows_sql(
    "relational_windows",
    f"SELECT * {_rounded_sql(WINDOW_PRICES)} FROM ({WINDOW_WRITES_SQL}) WHERE {accepted_sql(WINDOW_PRICES)}",
)

PROCESSED_STORE_SQL = f"""
SELECT 'primary' AS store, * FROM ({MERGED_WINDOWS_SQL})
UNION ALL
SELECT 'relational', * FROM ({MERGED_RELATIONAL_WINDOWS_SQL})
"""


def responses_to_raw_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all responses into the raw table and return it with each row's origin (inserted, replaced or kept)."""
    raw_table = create_temp_table(
        spark,
        RAW_LAYOUT,
        nullify_non_finite(read_table(spark, data_dir, "stored_bars")),
    )
    responses = repartition_small_scan(
        read_table(spark, data_dir, "intraday_responses")
    )
    write_result = load_responses(
        responses, raw_table, create_temp_table(spark, RESPONSE_QUARANTINE_LAYOUT)
    )
    return raw_table.read_outcome(write_result).withColumnRenamed("outcome", "origin")


RESPONSES_TO_RAW_STORE_SQL = f"""
WITH polled AS ({CURRENT_BARS_SQL})
SELECT polled.*, CASE WHEN s.symbol IS NULL THEN 'inserted' ELSE 'replaced' END AS origin
FROM polled LEFT JOIN stored_bars s ON (s.symbol, s.timestamp) = (polled.symbol, polled.timestamp)
UNION ALL
SELECT *, 'kept' FROM {FINITE_BARS_SQL} ANTI JOIN polled USING (symbol, timestamp)
"""


def window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the processed table from the raw bars and return the inserted windows."""
    processed_table = create_temp_table(
        spark, PROCESSED_LAYOUT, read_table(spark, data_dir, "stored_windows")
    )
    write_result = maintenance.backfill_windows(
        read_table(spark, data_dir, "stored_bars"), processed_table
    )
    return processed_table.read_written(write_result)


WINDOW_BACKFILL_SQL = f"""
SELECT * FROM ({windows_sql(FINITE_BARS_SQL, "close")}) ANTI JOIN stored_windows USING (symbol, window_start)
"""


def touched_window_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the windows affected by the incoming bars and return them as stored, with their bar counts."""
    raw_table = create_temp_table(
        spark, RAW_LAYOUT, read_table(spark, data_dir, "stored_bars")
    )
    processed_table = create_temp_table(
        spark, PROCESSED_LAYOUT, read_table(spark, data_dir, "stored_windows")
    )
    incoming_bars = read_table(spark, data_dir, "incoming_bars")
    write_result = maintenance.upsert_bars(
        incoming_bars, WRITE_ORDER, raw_table, processed_table
    )
    bar_counts = maintenance.recompute_affected_windows(
        raw_table, incoming_bars
    ).select(*WINDOW_KEY, "bars")
    is_replaced = (F.col("outcome") == "replaced").alias("replaced")
    return (
        processed_table.read_outcome(write_result)
        .join(bar_counts, list(WINDOW_KEY))
        .select(*WINDOW_SCHEMA.names, "bars", is_replaced)
    )


TOUCHED_WINDOW_REFRESH_SQL = f"""
SELECT w.*, EXISTS (FROM stored_windows s WHERE s.symbol = w.symbol AND s.window_start = w.window_start) AS replaced
FROM ({windows_sql(f"({RAW_UPSERT_SQL})", "close", ", count(*) AS bars")}) w
SEMI JOIN incoming_bars i ON i.symbol = w.symbol AND time_bucket(INTERVAL 5 MINUTE, i.timestamp) = w.window_start
"""


def relational_store_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the relational processed table from the primary one and return it with the action taken per row."""
    stores = create_temp_stores(spark)
    stores.relational_processed.upsert(
        read_table(spark, data_dir, "relational_windows")
    )
    write_result = maintenance.repair_relational(
        stores, read_table(spark, data_dir, "stored_windows")
    )
    repaired = stores.relational_processed.read_outcome(write_result).withColumnRenamed(
        "outcome", "action"
    )
    return repaired.replace("replaced", "updated", "action")


RELATIONAL_STORE_REPAIR_SQL = f"""
WITH wanted AS (SELECT * {_rounded_sql(WINDOW_PRICES)} FROM {FINITE_WINDOWS_SQL} WHERE {accepted_sql(WINDOW_PRICES)})
SELECT w.*, CASE WHEN r.symbol IS NULL THEN 'inserted'
                 WHEN w IS DISTINCT FROM r THEN 'updated' ELSE 'kept' END AS action
FROM wanted w LEFT JOIN relational_windows r ON r.symbol = w.symbol AND r.window_start = w.window_start
UNION ALL
SELECT *, 'kept' FROM relational_windows ANTI JOIN wanted USING (symbol, window_start)
"""
