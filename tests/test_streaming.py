"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from __future__ import annotations

import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from quotemill import schemas
from quotemill.defaults import LATENESS
from quotemill.sources.files import deliver_once, stream_files
from quotemill.sources.keyed import KeyedTable
from quotemill.sources.stores import PROCESSED_LAYOUT
from quotemill.streaming import dashboard, lateness
from quotemill.streaming.progress import Progress
from tests.rows import parse_utc, column, tick, values, window, make_windows_df


class FailingProgress(Progress):
    """Stream config that fails a processed micro-batch before commit, forcing a replay on restart."""

    def each_batch(self, stream_df, batch_handler, mode="append"):
        def process_then_fail(batch_df, batch_id):
            batch_handler(batch_df, batch_id)
            raise RuntimeError("stopped before the batch was committed")

        return super().each_batch(stream_df, process_then_fail, mode)


class StreamingEnvironment:
    """Test harness for a streaming query's landing directory, checkpoint and tables.

    Each call to ``run`` writes new input and restarts the query from its checkpoint.
    """

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0

    def table(self, name, layout):
        return KeyedTable(self.spark, f"{self.folder}/{name}", layout).create()

    def land(self, rows, schema):
        self.deliveries += 1
        landing_dir = f"{self.folder}/landing"
        deliver_once(
            self.spark.createDataFrame(rows, schema).coalesce(1),
            landing_dir,
            str(self.deliveries),
        )
        return stream_files(self.spark, landing_dir, schema)

    def run(
        self, start_query, rows, schema=schemas.RECORDED_TICK_SCHEMA, replayed=False
    ):
        stream_df = self.land(rows, schema)
        checkpoint_dir = f"{self.folder}/progress"
        if replayed:
            with pytest.raises(
                StreamingQueryException, match="before the batch was committed"
            ):
                start_query(
                    stream_df, progress=FailingProgress(checkpoint_dir)
                ).awaitTermination()
        query = start_query(stream_df, progress=Progress(checkpoint_dir))
        query.awaitTermination()
        return query


@pytest.fixture
def site(spark, tmp_path):
    return StreamingEnvironment(spark, tmp_path)


# The 09:33 tick is behind the watermark, but its window is still open. The 09:31 tick arrives after it closes.
LATE_TICK_BATCHES = [
    [
        tick(1, "A", "09:30", 10.0),
        tick(2, "A", "09:34", 20.0),
        tick(3, "A", "09:35:30", 30.0),
    ],
    [tick(4, "A", "09:33", 60.0), tick(5, "A", "09:42", 40.0)],
    [tick(6, "A", "09:43", 50.0), tick(7, "A", "09:31", 110.0)],
]


def test_query_with_trigger_interval_keeps_running(site):
    quotes_table = site.table("quotes", dashboard.QUOTES_LAYOUT)
    ticks_df = site.land([tick(5, "A", "09:31", 1.0)], schemas.RECORDED_TICK_SCHEMA)
    stale_or_null_price_ticks = [
        tick(9, "A", "09:30", 2.0),
        tick(8, "A", "09:40", None),
    ]
    same_timestamp_ticks = [tick(6, "A", "09:31", 0.0)]
    query = dashboard.start_quotes_stream(
        ticks_df,
        quotes_table,
        Progress(f"{site.folder}/progress", timedelta(seconds=0.1)),
    )
    try:
        for rows, expected_price in [
            (stale_or_null_price_ticks, 1.0),
            (same_timestamp_ticks, 0.0),
        ]:
            site.land(rows, schemas.RECORDED_TICK_SCHEMA)
            query.processAllAvailable()
            assert column(quotes_table.read(), "price") == [expected_price]
    finally:
        query.stop()


def test_late_tick_detection_uses_per_symbol_watermarks(site):
    late_ticks_table = site.table("late", lateness.LATE_TICKS_LAYOUT)
    late_tick = tick(3, "AHEAD", "09:31", 1.0, received="12:01")
    batches = [
        [tick(1, "AHEAD", "09:30", 1.0), tick(2, "AHEAD", "11:00", 1.0)],
        [late_tick, tick(4, "BEHIND", "09:31", 1.0, received="12:01")],
        [
            late_tick,
            tick(5, "AHEAD", "10:56", 1.0, received="12:02"),
            tick(6, "AHEAD", "11:30", 1.0, received="12:03"),
        ],
    ]
    for rows in batches:
        site.run(
            partial(lateness.divert_late_ticks, side_output=late_ticks_table),
            rows,
            replayed=True,
        )
    assert values(late_ticks_table.read()) == [
        (3, "AHEAD", parse_utc("09:31"), parse_utc("09:35"), parse_utc("10:59"))
    ]


def test_live_report_updates_each_batch_and_recomputes_for_later_as_of(spark, site):
    processed_table = site.table("processed", PROCESSED_LAYOUT)
    reports_table = site.table("reports", dashboard.REPORTS_LAYOUT)
    processed_table.upsert(
        make_windows_df(
            spark,
            [
                window("A", parse_utc("09:30"), 1.0),
                window("QUIET", parse_utc("09:00"), 7.0),
            ],
        )
    )

    def run_and_collect_report(rows, as_of):
        start_query = partial(
            dashboard.keep_reports_current,
            processed=processed_table,
            reports=reports_table,
            as_of=as_of,
            days=1,
        )
        site.run(start_query, rows)
        reports_df = reports_table.read()
        return values(
            reports_df.filter(reports_df.as_of == as_of),
            "symbol",
            "last_price",
            "30_day_avg",
        )

    assert run_and_collect_report([tick(1, "A", "09:36", 3.0)], parse_utc("10:00")) == [
        ("A", 3.0, 2.0),
        ("QUIET", 7.0, 7.0),
    ]
    assert run_and_collect_report(
        [tick(2, "A", "09:37", 5.0)], parse_utc("2024-01-03 09:33")
    ) == [("A", 4.0, 4.0)]


def test_live_report_refreshes_when_clock_advances_without_new_ticks(spark, site):
    processed_table = site.table("processed", PROCESSED_LAYOUT)
    reports_table = site.table("reports", dashboard.REPORTS_LAYOUT)
    processed_table.upsert(
        make_windows_df(
            spark,
            [
                window("A", parse_utc("09:30"), 1.0, high=99.0),
                window("QUIET", parse_utc("09:00"), 7.0),
            ],
        )
    )
    ticks_df = site.land([tick(1, "A", "09:36", 3.0)], schemas.RECORDED_TICK_SCHEMA)
    clock_times = [parse_utc("10:00")]

    def wait_for_report(expected):
        deadline = time.monotonic() + 120
        while (
            actual := values(reports_table.read(), "symbol", "windows", "30_day_high")
        ) != expected:
            assert query.isActive and time.monotonic() < deadline, actual

    stream_config = Progress(f"{site.folder}/progress", timedelta(seconds=0.5))
    query = dashboard.keep_reports_current(
        ticks_df,
        processed_table,
        reports_table,
        stream_config,
        lambda: clock_times[-1],
        days=1,
    )
    try:
        wait_for_report([("A", 2, 99.0), ("QUIET", 1, 11.0)])
        clock_times.append(parse_utc("2024-01-03 09:33"))
        wait_for_report([("A", 1, 3.0)])
        clock_times.append(parse_utc("2024-01-05"))
        wait_for_report([])
    finally:
        query.stop()
    assert processed_table.read().count() == 3
