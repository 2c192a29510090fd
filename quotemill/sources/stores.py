"""The two market history stores, each with a raw table of bars and a processed table of windows.

The primary store accepts any symbol and stores prices as doubles. The relational store has the column
constraints of a SQL database: length-limited symbols and prices with four decimal places.
"""

from __future__ import annotations

import json
import re
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.types import BinaryType

from quotemill import schemas
from quotemill.defaults import NAMESPACE
from quotemill.schemas import (
    BAR_KEY,
    BIGINT,
    INT,
    STRING,
    TIMESTAMP,
    WINDOW_KEY,
    build_schema,
)
from quotemill.sources.files import qualify_path
from quotemill.sources.keyed import PARTITION, WRITE, KeyedTable, Layout

RAW_LAYOUT = Layout(schemas.BAR_SCHEMA, BAR_KEY, "timestamp")
PROCESSED_LAYOUT = Layout(schemas.WINDOW_SCHEMA, WINDOW_KEY, "window_start")
RELATIONAL_RAW_LAYOUT = Layout(schemas.RELATIONAL_BAR_SCHEMA, BAR_KEY, "timestamp")
RELATIONAL_PROCESSED_LAYOUT = Layout(
    schemas.RELATIONAL_WINDOW_SCHEMA, WINDOW_KEY, "window_start"
)

# Rows rejected by a store, serialized as JSON.
REJECTED_ROWS_LAYOUT = Layout(
    build_schema(record=STRING, reason=STRING), key=("record",)
)

# Responses and series entries that produce no bar. Response-level records have no entry key.
RESPONSE_QUARANTINE_LAYOUT = Layout(
    build_schema(
        response_id=BIGINT,
        entry_key=STRING,
        symbol=STRING,
        fetched_at=TIMESTAMP,
        status_code=INT,
        reason=STRING,
        raw_text=STRING,
    ),
    key=("fetched_at", "response_id", "entry_key"),
    time="fetched_at",
)

# Topic messages that cannot be assigned to a window, with their raw payloads.
MESSAGE_QUARANTINE_LAYOUT = Layout(
    build_schema(
        message_id=BIGINT, published_at=TIMESTAMP, reason=STRING, value=BinaryType()
    ),
    key=("published_at", "message_id"),
    time="published_at",
)

REGISTERED_STORES_SETTING = "spark.quotemill.registeredStores"


class MarketStores:
    """The market history, rejected-row and quarantine tables under one root directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = qualify_path(spark, location)
        self.primary_raw = self._table("primary_raw", RAW_LAYOUT)
        self.primary_processed = self._table("primary_processed", PROCESSED_LAYOUT)
        self.relational_raw = self._table("relational_raw", RELATIONAL_RAW_LAYOUT)
        self.relational_processed = self._table(
            "relational_processed", RELATIONAL_PROCESSED_LAYOUT
        )
        self.refused_bars = self._table("refused_bars", REJECTED_ROWS_LAYOUT)
        self.refused_windows = self._table("refused_windows", REJECTED_ROWS_LAYOUT)
        self.quarantine = self._table("quarantine", RESPONSE_QUARANTINE_LAYOUT)
        self.chart_quarantine = self._table(
            "chart_quarantine", RESPONSE_QUARANTINE_LAYOUT
        )
        self.unusable_messages = self._table(
            "unusable_messages", MESSAGE_QUARANTINE_LAYOUT
        )

    def _table(self, name: str, layout: Layout) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.location}/{name}", layout)

    @property
    def history(self) -> dict[str, KeyedTable]:
        """The four bar and window tables, keyed by name."""
        return {
            "primary_raw": self.primary_raw,
            "primary_processed": self.primary_processed,
            "relational_raw": self.relational_raw,
            "relational_processed": self.relational_processed,
        }

    @property
    def tables(self) -> dict[str, KeyedTable]:
        """All tables, keyed by name."""
        return {
            name: table
            for name, table in vars(self).items()
            if isinstance(table, KeyedTable)
        }

    def create(self) -> MarketStores:
        """Create any tables that do not exist."""
        for table in self.tables.values():
            table.create()
        return self

    def compact_into(
        self, location: str, since: datetime | None = None
    ) -> MarketStores:
        """Copy the current rows, optionally from ``since`` onward, into new stores. Writers must be paused."""
        for name, table in self.tables.items():
            table.compact_into(
                f"{location}/{name}", since if table.layout.time else None
            )
        return MarketStores(self.spark, location)

    def register(self, namespace: str = NAMESPACE) -> MarketStores:
        """Register a snapshot of the history tables in the catalog. ``run_sql`` refreshes it before each statement.

        ``<namespace>.primary_raw`` and the other three views expose the current rows. Each is backed by
        the table ``<name>_versions``; filtering on ``utc_day`` prunes partitions.
        """
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", namespace):
            raise ValueError(f"not a valid namespace: {namespace!r}")
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :folder",
            {"folder": self.location},
        )
        for name, table in self.history.items():
            self._register(f"{namespace}.{name}", table)
        registered_stores = get_registered_stores(self.spark) | {
            namespace.lower(): self.location
        }
        self.spark.conf.set(REGISTERED_STORES_SETTING, json.dumps(registered_stores))
        return self

    def _register(self, name: str, table: KeyedTable) -> None:
        """Create or refresh a view. Its comment records the snapshot, so unchanged tables cost one catalog check."""
        spark, layout = self.spark, table.layout
        partitions = sorted(
            (seg.number, day)
            for day, segments in table.parts().items()
            for seg in segments
        )
        view_comment = f"{table.location} up to write {max(partitions, default=[0])[0]}"
        if (
            spark.catalog.tableExists(name)
            and spark.catalog.getTable(name).description == view_comment
        ):
            return
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name}_versions ({layout.file_schema.toDDL()}) "
            f"USING parquet PARTITIONED BY ({WRITE}, {PARTITION}) LOCATION :folder COMMENT :folder",
            {"folder": table.location},
        )
        if spark.catalog.getTable(f"{name}_versions").description != table.location:
            raise ValueError(
                f"{name} belongs to other stores; drop it or choose another namespace"
            )
        if partitions:
            partition_specs = " ".join(
                f"PARTITION ({WRITE} = {number}, {PARTITION} = '{day}')"
                for number, day in partitions
            )
            spark.sql(
                f"ALTER TABLE {name}_versions ADD IF NOT EXISTS {partition_specs}"
            )
        keys = ", ".join(layout.key)
        active_partitions = (
            ", ".join(f"'{number} {day}'" for number, day in partitions) or "NULL"
        )
        aggs = ", ".join(
            f"max_by({col_name}, {WRITE}) AS {col_name}" for col_name in layout.values
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT :shown AS SELECT {keys}, {aggs}, {PARTITION} FROM {name}_versions "
            f"WHERE concat_ws(' ', {WRITE}, {PARTITION}) IN ({active_partitions}) GROUP BY {keys}, {PARTITION}",
            {"shown": view_comment},
        )


def get_registered_stores(spark: SparkSession) -> dict[str, str]:
    """Return a mapping from namespace to root directory for the stores registered in this session."""
    return json.loads(spark.conf.get(REGISTERED_STORES_SETTING, "{}"))
