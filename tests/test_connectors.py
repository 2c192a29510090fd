"""Tests for topic and external table connectors.

These tests run without a broker or database server. The connectors are replaced by a fake Python data source
that records its inputs, so that options and record formats can be verified.
"""

from __future__ import annotations

import json
import os
import pickle
import re
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from quotemill import schemas
from quotemill.jobs.ingestion import forward_charts
from quotemill.operators.history import within
from quotemill.sources.keyed import KeyedTable
from quotemill.sources.stores import RESPONSE_QUARANTINE_LAYOUT
from quotemill.sources.topics import FolderTopic, KafkaTopic, open_topic
from quotemill.streaming.progress import Progress
from tests.rows import parse_utc, column, values, window


@pytest.fixture(scope="module")
def recorder(spark):
    received_at = parse_utc("12:00")

    class Recorder(DataSource):
        def schema(self):
            headers = "headers array<struct<key:string,value:binary>>"
            return f"value binary, partition int, offset bigint, timestamp timestamp, {headers}"

        def reader(self, schema):
            value = json.dumps(dict(self.options)).encode()

            class Reader(DataSourceReader):
                def read(self, partition):
                    yield value, 1, 5, received_at, [
                        ("symbol", b"old"),
                        ("symbol", b"A"),
                    ]
                    yield value, 0, 5, received_at, None
                    yield value, 0, 6, received_at, []

            return Reader()

        def writer(self, schema, overwrite):
            options = dict(self.options)

            class Writer(DataSourceWriter):
                def write(self, rows):
                    if rows := [row.asDict(recursive=True) for row in rows]:
                        Path(options["log"]).write_bytes(
                            pickle.dumps((options, overwrite, rows))
                        )
                    return WriterCommitMessage()

            return Writer()

    spark.dataSource.register(Recorder)
    return Recorder.name()


def make_messages_df(spark, *payloads):
    return spark.createDataFrame(
        [(payload.encode(),) for payload in payloads], "value binary"
    )


def test_publish_is_idempotent_and_message_ids_increase(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    for delivery_id, payloads in [
        ("z", "bab"),
        ("z", "bab"),
        ("empty", ""),
        ("a", "dc"),
    ]:
        topic.publish(make_messages_df(spark, *payloads), delivery_id, order=["value"])
    assert b"".join(column(topic.read(), "value", by="message_id")) == b"abbcd"
    assert len(set(column(topic.read(), "message_id"))) == 5


@pytest.mark.parametrize("backlog", ["", "ab"])
def test_subscribe_latest_skips_only_initial_backlog_regardless_of_file_mtime(
    spark, tmp_path, backlog
):
    topic = FolderTopic(spark, str(tmp_path / "the topic")).create()
    config = Progress(str(tmp_path / "progress"))
    received = []
    for payloads in [backlog, "c", "d"]:
        if payloads:
            topic.publish(make_messages_df(spark, *payloads), payloads)
        for file in Path(topic.location).glob("d/*.parquet"):
            os.utime(file, (file.stat().st_mtime - 3600,) * 2)
        messages_df = topic.subscribe(config.folder, "latest")
        config.each_batch(
            messages_df, lambda batch_df, _: received.extend(column(batch_df, "value"))
        ).awaitTermination()
    assert received == [b"c", b"d"]


def test_open_topic_resolves_uri_to_kafka_or_folder_topic(spark):
    assert open_topic(spark, "kafka://a:1,b:2/bars") == KafkaTopic(
        spark, "a:1,b:2", "bars"
    )
    assert open_topic(spark, "kafka://a:1").name == "raw-financial-data"
    assert open_topic(spark, "kafka://a:1", batch_messages=5).options == {
        "maxOffsetsPerTrigger": "5"
    }
    assert open_topic(spark, "hdfs:///topic") == FolderTopic(spark, "hdfs:///topic")


def test_kafka_write_sends_values_and_headers_without_key(spark, tmp_path, recorder):
    topic = KafkaTopic(
        spark, "broker:9092", "charts", {"log": str(tmp_path / "log")}, recorder
    )
    responses = [
        (7, "A", parse_utc("10:00"), 200, "{}"),
        (8, "A", parse_utc("10:00"), 200, "{"),
        (9, "A", parse_utc("10:00"), 500, "{}"),
    ]
    quarantine = KeyedTable(
        spark, str(tmp_path / "quarantine"), RESPONSE_QUARANTINE_LAYOUT
    )
    forward_charts(
        spark.createDataFrame(responses, schemas.RESPONSE_SCHEMA),
        topic,
        "first",
        quarantine,
    )
    assert values(quarantine.read(), "response_id", "reason", "raw_text") == [
        (8, "body", "{"),
        (9, "status", "{}"),
    ]
    options, _, rows = pickle.loads((tmp_path / "log").read_bytes())
    assert (options["kafka.bootstrap.servers"], options["topic"]) == (
        "broker:9092",
        "charts",
    )
    headers = [{"key": "response_id", "value": b"7"}, {"key": "symbol", "value": b"A"}]
    assert rows == [{"value": b"{}", "headers": headers}]


def test_kafka_read_converts_records_to_message_schema(spark, recorder):
    messages_df = KafkaTopic(spark, "broker:9092", "bars", format=recorder).read()
    assert (
        messages_df.dtypes == spark.createDataFrame([], schemas.MESSAGE_SCHEMA).dtypes
    )
    assert [row.headers for row in messages_df.orderBy("message_id").collect()] == [
        None,
        {"symbol": "A"},
        {},
    ]
    options = json.loads(messages_df.first().value)
    assert (options["subscribe"], options["startingoffsets"]) == ("bars", "earliest")
