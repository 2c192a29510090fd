"""Helpers for returning Arrow tables to Spark from a task."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def append_columns(table: pa.Table, **columns: pa.Array) -> pa.Table:
    """Append columns to the table, casting its existing time-zone-aware timestamps to UTC.

    Spark passes timestamps in with the session time zone, but only accepts returned timestamps
    whose time zone is UTC.
    """
    utc_type = pa.timestamp("us", "UTC")
    existing = [
        column.cast(utc_type) if getattr(column.type, "tz", None) else column
        for column in table.columns
    ]
    return pa.table(
        [*existing, *columns.values()], names=[*table.column_names, *columns]
    )
