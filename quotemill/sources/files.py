"""Path and Parquet I/O helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(path))


def matches(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the paths that match a glob, in descending name order."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return (
        status.getPath().toString() for status in reversed(fs.globStatus(path) or [])
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toString()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, path = resolve_hadoop_path(spark, location)
    return fs.getContentSummary(path).getLength()


def ensure_directory(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    if not fs.mkdirs(path):
        raise OSError(f"cannot create {location}")


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Create a unique temporary directory whose path starts with ``prefix``, and delete it on exit."""
    temp_dir = f"{prefix}{uuid.uuid4().hex}"
    ensure_directory(spark, temp_dir)
    try:
        yield temp_dir
    finally:
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def deliver_once(rows: DataFrame, folder: str, batch_name: str) -> None:
    """Idempotently write ``rows`` to ``folder/batch_name``, skipping the write if that path exists.

    Rows are written to a hidden staging directory that is then renamed, so the write is atomic
    on file systems with atomic directory renames.
    """
    spark = rows.sparkSession
    fs, target_path = resolve_hadoop_path(spark, f"{folder}/{batch_name}")
    if fs.exists(target_path):
        return
    staging_dir = f"{folder}/_{uuid.uuid4().hex}"
    rows.write.parquet(staging_dir)
    if not fs.rename(resolve_hadoop_path(spark, staging_dir)[1], target_path):
        raise OSError(f"cannot rename {staging_dir} to {batch_name}")


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that Catalyst knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def read_files(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, or recursively read all files under a directory."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(location)
    )


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Like ``read_files``, but stream files as they arrive, about ``batch_bytes`` per micro-batch."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return (
        reader.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else reader
    ).parquet(location)


def repartition_small_scan(rows: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions to use all cores. Larger scans are returned unchanged.

    JSON text compresses so well that a single small file can take minutes to parse.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if 2 * rows.rdd.getNumPartitions() <= parallelism
        else rows
    )
