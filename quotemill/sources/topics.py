"""Message topics backed by Kafka, or by a directory when no broker is available.

Both accept unkeyed messages with a binary ``value`` and optional ``headers``. Consumers receive them
with a ``message_id`` (their position in the topic) and a ``published_at`` timestamp.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.defaults import TOPIC
from quotemill.schemas import MESSAGE_SCHEMA
from quotemill.sources import files
from quotemill.sources.journal import Journal

StartingOffsets = Literal["earliest", "latest"]

# A Kafka message ID packs the offset into the high bits and the partition into this many low bits.
_PARTITION_BITS = 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files, supporting one publisher at a time and any number of subscribers."""

    spark: SparkSession
    location: str
    batch_bytes: int | None = None

    def create(self) -> FolderTopic:
        """Create the topic if it does not exist."""
        files.ensure_directory(self.spark, self.location)
        return self

    def publish(
        self, messages: DataFrame, batch_name: str, order: Sequence[str] = ()
    ) -> None:
        """Append messages with IDs increasing in ``order``. Republishing the same ``batch_name`` is a no-op."""
        if files.exists(self.spark, f"{self.location}/{batch_name}"):
            return
        journal = Journal(self.spark, f"{self.location}/_deliveries")
        first_id = self._next_id(*journal.last(default=("", 0)))
        journal.append((batch_name, first_id))
        messages_with_ids = (messages.orderBy(*order) if order else messages).select(
            (F.monotonically_increasing_id() + first_id).alias("message_id"),
            F.current_timestamp().alias("published_at"),
            *(name for name in ("value", "headers") if name in messages.columns),
        )
        files.deliver_once(messages_with_ids, self.location, batch_name)

    def _next_id(self, last_batch_name: str, last_batch_first_id: int) -> int:
        """Return the next message ID, reading only the last attempted batch if it was committed."""
        batch_dir = f"{self.location}/{last_batch_name}"
        if not files.exists(self.spark, batch_dir):
            return last_batch_first_id + 1
        messages = files.read_files(self.spark, batch_dir, MESSAGE_SCHEMA)
        return (
            messages.agg(
                F.greatest(F.max("message_id"), F.lit(last_batch_first_id))
            ).first()[0]
            + 1
        )

    def read(self) -> DataFrame:
        """Read all messages currently in the topic."""
        return files.read_files(self.spark, self.location, MESSAGE_SCHEMA)

    def subscribe(
        self, checkpoint_dir: str, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream the messages. ``starting_offsets`` applies only when ``checkpoint_dir`` has no checkpoint."""
        messages = files.stream_files(
            self.spark, self.location, MESSAGE_SCHEMA, self.batch_bytes
        )
        return (
            messages
            if starting_offsets == "earliest"
            else self._after_backlog(messages, checkpoint_dir)
        )

    def _after_backlog(self, messages: DataFrame, checkpoint_dir: str) -> DataFrame:
        """Skip files present at first startup. Modification times are unreliable because files can be moved in."""
        file_path = F.col("_metadata.file_path").alias("file")
        listing = self.spark.read.load(
            self.location, "binaryFile", recursiveFileLookup=True
        ).select(file_path)
        files.deliver_once(listing, checkpoint_dir, "backlog")
        backlog = files.read_files(
            self.spark, f"{checkpoint_dir}/backlog", listing.schema
        )
        return (
            messages.select("*", file_path)
            .join(backlog, "file", "left_anti")
            .drop("file")
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector package on the classpath."""

    spark: SparkSession
    servers: str
    name: str = TOPIC
    options: Mapping[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def publish(
        self, messages: DataFrame, batch_name: str, order: Sequence[str] = ()
    ) -> None:
        """Publish messages with at-least-once semantics; Kafka cannot deduplicate by ``batch_name``.

        Each task sends its messages in ``order``; ordering is not guaranteed across tasks or partitions.
        """
        fields = [F.col("value")]
        if "headers" in messages.columns:
            fields.append(
                F.map_entries(F.col("headers").cast("map<string,binary>")).alias(
                    "headers"
                )
            )
        records = (messages.sortWithinPartitions(*order) if order else messages).select(
            *fields
        )
        records.write.format(self.format).options(
            **self._connection(), topic=self.name
        ).mode("append").save()

    def read(self) -> DataFrame:
        """Read all messages that the broker still retains."""
        return self._load(self.spark.read, "earliest")

    def subscribe(
        self, checkpoint_dir: str, starting_offsets: StartingOffsets = "earliest"
    ) -> DataFrame:
        """Stream the messages. The connector prefers offsets in ``checkpoint_dir`` over ``starting_offsets``."""
        return self._load(self.spark.readStream, starting_offsets)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _load(self, reader, starting_offsets: StartingOffsets) -> DataFrame:
        records = reader.format(self.format).load(
            **self._connection(),
            subscribe=self.name,
            startingOffsets=starting_offsets,
            includeHeaders="true",
        )
        headers = F.col("headers")
        deduplicated_headers = F.filter(
            F.reverse(headers),
            lambda h, index: F.array_position(F.reverse(headers["key"]), h["key"])
            == index + 1,
        )
        return records.select(
            (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
                "message_id"
            ),
            F.col("timestamp").alias("published_at"),
            "value",
            F.map_from_entries(deduplicated_headers)
            .cast(MESSAGE_SCHEMA["headers"].dataType)
            .alias("headers"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    spark: SparkSession,
    address: str,
    batch_bytes: int | None = None,
    batch_messages: int | None = None,
) -> Topic:
    """Open a Kafka topic for ``kafka://host:port[,host:port][/name]``, or a directory-backed topic otherwise.

    Micro-batch size is limited by ``batch_bytes`` for a directory and by ``batch_messages`` for Kafka.
    """
    if not address.startswith("kafka://"):
        return FolderTopic(spark, address, batch_bytes)
    servers, _, topic_name = address.removeprefix("kafka://").partition("/")
    options = {"maxOffsetsPerTrigger": str(batch_messages)} if batch_messages else {}
    return KafkaTopic(spark, servers, topic_name or TOPIC, options)
