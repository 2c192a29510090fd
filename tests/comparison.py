"""Helpers for comparing Spark results with DuckDB reference queries over the same tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.datasets import TABLE_SCHEMAS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection in UTC with a view for each table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(
    result: DataFrame | pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the query result, ignoring row order.

    Floating-point values are compared with a tolerance, but null and NaN are distinct.
    """
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connection.sql(sql).to_arrow_table()
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=lambda name: name in float_columns)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, _ in sort_keys:
        actual_col, expected_col = actual[name], expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{name}: {actual.take([mismatch_index]).to_pylist()} != {expected.take([mismatch_index]).to_pylist()}"
            )


@contextmanager
def counted_jobs(spark: SparkSession, counts: list[int]) -> Iterator[None]:
    """Append the number of Spark jobs started in the ``with`` block to ``counts``."""
    with _capture_job_ids(spark) as job_ids:
        yield
    counts.append(len(job_ids))


@contextmanager
def shuffled_bytes(spark: SparkSession, sizes: list[int]) -> Iterator[None]:
    """Append the total shuffle bytes written in the ``with`` block to ``sizes``."""
    with _capture_job_ids(spark) as job_ids:
        yield
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Spark quickly evicts skipped stages from its status store. They wrote no shuffle data.
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    sizes.append(
        sum(
            sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
            for stage_id in tracked_stage_ids
        )
    )


@contextmanager
def _capture_job_ids(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the jobs started in the ``with`` block."""
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids.extend(sc.statusTracker().getJobIdsForGroup(group_id))


def _normalize_type_name(data_type: pa.DataType) -> str:
    return (
        "timestamp"
        if pa.types.is_timestamp(data_type)
        else str(data_type).removeprefix("large_")
    )
