"""Run user-supplied SQL against the stored tables."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import as_utc
from quotemill.jobs.storage import store_rows
from quotemill.sources.stores import MarketStores, get_registered_stores
from quotemill.workspace import temporary_folder

# An INSERT into a view is handled below, so suppress Spark's error log for it.
PySparkLogger.getLogger("SQLQueryContextLogger").addFilter(
    lambda record: "'INSERT' expects" not in record.getMessage()
)


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any] | Sequence[Any] | None = None,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame | None:
    """Run one Spark SQL statement, binding ``parameters`` to its ``:name`` or ``?`` markers.

    Queries return a DataFrame. Statements without a result return ``None`` once their changes are stored.
    The statement can reference any catalog table and the DataFrames in ``tables``, which are registered as
    temporary views. It sees all completed writes to registered stores and can ``INSERT INTO`` their
    tables. Inserted rows follow the target table's normal write rules.
    """
    stores = {
        name: MarketStores(spark, folder).register(name)
        for name, folder in get_registered_stores(spark).items()
    }
    for name, df in (tables or {}).items():
        df.createOrReplaceTempView(name)
    if isinstance(parameters, Mapping):
        args = {name: _to_sql_parameter(value) for name, value in parameters.items()}
    else:
        args = _reorder_for_binding(
            spark, [_to_sql_parameter(value) for value in parameters or ()]
        )
    try:
        result = spark.sql(statement, args=args)
    except AnalysisException as error:
        # Stored tables are views, so Spark rejects the INSERT. The error gives the view's name and position in the SQL.
        details = error.getMessageParameters() or {}
        if details.get("operation") != "INSERT" or "viewName" not in details:
            raise
        namespace, name = details["viewName"].strip("`").split("`.`")[-2:]
        if namespace not in stores or name not in stores[namespace].history:
            raise
        [ctx] = error.getQueryContext()
        _execute_insert(
            stores[namespace],
            name,
            statement[: ctx.startIndex()],
            statement[ctx.stopIndex() + 1 :],
            args,
        )
        return None
    return result if result.columns else None


def _reorder_for_binding(spark: SparkSession, values: list) -> list:
    """Probe the binding order and reorder to match, as Spark 4.1 binds more than four ``?`` markers out of order."""
    if len(values) <= 4:
        return values
    binding_order = spark.sql(
        f"VALUES ({', '.join('?' * len(values))})", args=list(range(len(values)))
    ).first()
    return [values[binding_order.index(position)] for position in range(len(values))]


def _execute_insert(
    stores: MarketStores, name: str, sql_prefix: str, sql_suffix: str, args: dict | list
) -> None:
    """Run the INSERT against an empty staging table with the same schema, then store the staged rows."""
    if not re.search(r"\bINTO\s*(TABLE\s*)?\Z", sql_prefix, re.IGNORECASE):
        raise ValueError("a stored table takes only INSERT INTO")
    spark = stores.spark
    schema = stores.history[name].layout.schema
    staging_view = f"inbox_{uuid.uuid4().hex}"
    with temporary_folder(spark, "inbox") as staging_path:
        spark.read.schema(schema).parquet(staging_path).createTempView(staging_view)
        try:
            spark.sql(f"{sql_prefix} {staging_view} {sql_suffix}", args=args)
        finally:
            spark.catalog.dropTempView(staging_view)
        store_rows(stores, name, spark.read.schema(schema).parquet(staging_path))


def _to_sql_parameter(value: Any) -> Any:
    return as_utc(value) if isinstance(value, datetime) else value
