"""Read corpus tables and materialize intermediate results so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from quotemill.session import overridden
from quotemill.sources.files import size_in_bytes
from quotemill.workspace import new_scratch_path, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

_SMALL_BYTES_PER_CORE = 4 << 20

_WRITE_CONF = {
    # Shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit memory use: the JVM and the Python worker each hold one or two batches plus the data derived from them.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning across all cores if it is too small for Spark to split."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if size_in_bytes(spark, path) < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )


def materialize_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back. The files are retained while the result is in use."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def working_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize_table`` whose tables are deleted when the ``with`` block exits."""
    table_ids = count()
    with temporary_folder(spark, label) as temp_dir:
        yield lambda df: _write_and_reload(df, f"{temp_dir}/{next(table_ids)}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with overridden(spark, _WRITE_CONF):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
