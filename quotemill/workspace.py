"""Scratch storage and caching for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from quotemill.sources.files import own_folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory set by ``spark.checkpoint.dir``."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Like ``new_scratch_path``, for files that are needed only within a ``with`` block."""
    return own_folder(spark, f"{_get_application_folder(spark)}/{prefix}-")


def _get_application_folder(spark: SparkSession) -> str:
    return f"{_get_shared_folder(spark).rstrip('/')}/quotemill-{spark.sparkContext.applicationId}"


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="quotemill-", ignore_cleanup_errors=True)


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, truncating lineage and giving Spark their actual size."""
    path = new_scratch_path(rows.sparkSession, prefix)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
