"""Helpers for running checkpointed streaming queries that can be stopped and resumed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quotemill.functions.clock import format_interval
from quotemill.session import overridden
from quotemill.workspace import cached

Sink = Callable[[DataFrame], object]

# Unless the session overrides these settings, keep state in RocksDB on executor disks rather than on the heap,
# and checkpoint only each batch's changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Progress:
    """A streaming query's shared directory for checkpoints and state, and its trigger interval.

    If ``every`` is None, the query processes the available data and stops. Otherwise it triggers at that interval.
    """

    folder: str
    every: timedelta | None = None

    def each_batch(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], object],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``batch_handler`` with each micro-batch and its ID. A failed batch is retried on restart."""

        def run_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Spark disables adaptive query execution (AQE) to plan a stateful batch. That plan is already
            # fixed here, and downstream joins and writes need AQE to split skewed symbols and days.
            with overridden(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                batch_handler(batch_df, batch_id)

        return self._start(
            df, df.writeStream.outputMode(output_mode).foreachBatch(run_with_aqe)
        )

    def fan_out(
        self, df: DataFrame, sinks: Sequence[Sink], output_mode: str = "append"
    ) -> StreamingQuery:
        """Compute each micro-batch once and write it to all ``sinks`` in order."""

        def write_to_sinks(batch_df: DataFrame, _: int) -> None:
            with cached(batch_df):
                for sink in sinks:
                    sink(batch_df)

        return self.each_batch(df, write_to_sinks, output_mode)

    def append_files(self, df: DataFrame, path: str) -> StreamingQuery:
        """Append each row exactly once to a Parquet directory."""
        return self._start(df, df.writeStream.format("parquet").option("path", path))

    def delivery(self, batch_df: DataFrame, batch_id: int) -> str:
        """Return a batch's idempotency key: stable on replay, but different for another query or a new checkpoint."""
        metadata = (
            batch_df.sparkSession.read.schema("id string")
            .json(f"{self.folder}/checkpoint/metadata")
            .first()
        )
        return f"{metadata.id}-{batch_id:08d}"

    def _start(self, df: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = df.sparkSession
        trigger = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_interval(self.every)}
        )
        missing_settings = {
            name: value
            for name, value in _STATE_STORE_SETTINGS.items()
            if spark.conf.get(name, None) is None
        }
        with overridden(spark, missing_settings):
            return (
                writer.option("checkpointLocation", f"{self.folder}/checkpoint")
                .trigger(**trigger)
                .start()
            )


def with_heartbeat(df: DataFrame) -> DataFrame:
    """Force a micro-batch on every trigger, even without new input. No rows are added to the stream."""
    heartbeats = df.sparkSession.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in df.schema
    )
    return df.unionByName(heartbeats.filter(F.col("value") < 0).select(*null_columns))


def await_all_terminations(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
