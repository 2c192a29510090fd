"""Tests for keyed tables, market stores and the jobs that write to them."""

from __future__ import annotations

import json
import math
import time
from datetime import timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill import schemas
from quotemill.jobs import maintenance
from quotemill.jobs.ingestion import load_responses
from quotemill.operators.conform import conform
from quotemill.sources.journal import Journal
from quotemill.sources.keyed import KeyedTable
from quotemill.sources.stores import RAW_LAYOUT, MarketStores
from tests.comparison import counted_jobs
from tests.rows import (
    parse_utc,
    make_bar,
    column,
    make_response,
    values,
    window,
    make_windows_df,
)


@pytest.fixture
def stores(spark, tmp_path):
    return MarketStores(spark, str(tmp_path / "stores")).create()


def make_bar_writes_df(spark, *bars, first_id=1):
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(bars, first_id)], schemas.BAR_WRITE_SCHEMA
    )


def read_close_prices(table):
    return column(table.read(), "close", by="timestamp")


BATCH_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("Aa"),
        st.integers(0, 3),
        st.none() | st.integers(0, 9).map(float),
    )
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(st.booleans(), BATCH_STRATEGY), min_size=3, max_size=3))
def test_keyed_table_matches_dict_semantics(spark, tmp_path_factory, operations):
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("table")), RAW_LAYOUT)
    expected = {}
    for is_upsert, batch in operations:
        bars = [
            make_bar(
                symbol, f"{parse_utc('09:30') + timedelta(hours=10 * n):%F %R}", close
            )
            for symbol, n, close in batch
        ]
        (table.upsert if is_upsert else table.insert_new)(
            make_bar_writes_df(spark, *bars), schemas.WRITE_ORDER
        )
        for row in bars:
            expected[row[:2]] = row if is_upsert else expected.get(row[:2], row)
    assert values(table.read()) == [expected[key] for key in sorted(expected)]


def test_upsert_newer_keeps_highest_revision_across_out_of_order_writes_and_compaction(
    spark, stores, tmp_path
):
    newer_df = make_bar_writes_df(spark, make_bar("A", "09:30", 2.0), first_id=9)
    older_df = make_bar_writes_df(spark, make_bar("A", "09:30", 1.0))
    write_results = [
        stores.primary_raw.upsert_newer(df, "write_id")
        for df in (older_df, newer_df, older_df, newer_df)
    ]
    assert [result.rows for result in write_results] == [1, 1, 0, 0]
    compacted_table = stores.compact_into(str(tmp_path / "compacted")).primary_raw
    assert spark.read.parquet(compacted_table.location).count() == 1
    assert compacted_table.upsert_newer(older_df, "write_id").rows == 0
    assert (
        read_close_prices(compacted_table)
        == read_close_prices(stores.primary_raw)
        == [2.0]
    )
    with pytest.raises(FileExistsError):
        stores.primary_raw.compact_into(compacted_table.location)


def test_last_write_wins_when_system_clock_moves_backward(spark, stores, monkeypatch):
    stores.primary_raw.upsert(make_bar_writes_df(spark, make_bar("A", "09:30", 1.0)))
    monkeypatch.setattr(time, "time_ns", lambda: 0)
    stores.primary_raw.upsert(make_bar_writes_df(spark, make_bar("A", "09:30", 2.0)))
    assert read_close_prices(stores.primary_raw) == [2.0]


def test_stale_response_does_not_overwrite_newer_bars(spark, stores):
    for response in (
        make_response(1, "A", "12:00", {"09:30": 7}),
        make_response(2, "A", "10:00", {"09:30": 3, "09:35": 4}),
    ):
        load_responses(
            spark.createDataFrame([response], schemas.RESPONSE_SCHEMA),
            stores.primary_raw,
            stores.quarantine,
        )
    assert read_close_prices(stores.primary_raw) == [7.0, 4.0]


def test_uncommitted_write_is_not_visible(spark, stores, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Journal, "append", None)
        stores.primary_raw.upsert(
            make_bar_writes_df(spark, make_bar("A", "09:30", 1.0))
        )
    stores.primary_raw.upsert(make_bar_writes_df(spark, make_bar("A", "09:35", 2.0)))
    assert read_close_prices(stores.primary_raw) == [2.0]


def test_read_after_many_writes_has_bounded_file_count_and_triggers_no_jobs(
    spark, stores
):
    table = stores.primary_raw
    file_counts = []
    job_counts = []
    for write_id in range(18):
        table.upsert_newer(
            make_bar_writes_df(
                spark,
                make_bar("A", f"09:{write_id % 5}0", float(write_id)),
                first_id=write_id,
            ),
            "write_id",
        )
        with counted_jobs(spark, job_counts):
            file_counts.append(len(table.read().inputFiles()))
    assert (file_counts[4], max(file_counts), file_counts[-1], set(job_counts)) == (
        2,
        7,
        3,
        {0},
    )
    table.compact()
    assert (
        table.upsert_newer(
            make_bar_writes_df(spark, make_bar("A", "09:30", 0.0), first_id=12),
            "write_id",
        ).rows
        == 0
    )
    assert (
        read_close_prices(table) == [15, 16, 17, 13, 14]
        and len(table.read().inputFiles()) == 1
    )


def test_read_after_insert_or_replace_avoids_shuffle(spark, stores, capsys):
    for write_fn, expected in [
        (stores.primary_raw.insert_new, [1.0, 2.0]),
        (stores.primary_raw.replace, [2.0]),
    ]:
        for row in (make_bar("A", "09:30", 1.0), make_bar("A", "09:35", 2.0)):
            write_fn(make_bar_writes_df(spark, row))
        stores.primary_raw.read().explain()
        assert (
            read_close_prices(stores.primary_raw) == expected
            and "Exchange" not in capsys.readouterr().out
        )


def test_missing_table_raises_and_new_table_is_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "absent"), RAW_LAYOUT)
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.create().read().isEmpty()


def test_insert_and_read_prune_date_partitions(spark, stores, tmp_path):
    table = stores.primary_raw
    table.upsert(
        make_bar_writes_df(
            spark, make_bar("A", "2024-01-01 09:30", 1.0), make_bar("A", "09:30", 2.0)
        )
    )
    # Add a corrupt file so that any scan of the first day's partition fails.
    (
        tmp_path
        / "stores/primary_raw/write_number=1/utc_day=2024-01-01/damaged.parquet"
    ).write_text("not Parquet")
    table.insert_new(
        make_bar_writes_df(
            spark, make_bar("A", "09:30", 3.0), make_bar("A", "09:35", 4.0)
        )
    )
    assert column(table.read(since=parse_utc("00:00")), "close") == [2.0, 4.0]


def test_compaction_drops_old_partitions_and_avoids_shuffle_on_read(
    spark, stores, tmp_path, capsys
):
    for close in (1.0, 2.0):
        stores.primary_raw.upsert(
            make_bar_writes_df(
                spark,
                make_bar("A", "2024-01-01 09:30", close),
                make_bar("A", "09:30", close),
            )
        )
    compacted_table = stores.primary_raw.compact_into(
        str(tmp_path / "compacted"), since=parse_utc("00:00")
    )
    assert read_close_prices(compacted_table) == [2.0]
    compacted_table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_conform_rounds_prices_using_shortest_decimal_representation(spark):
    prices = [1.00005, -1.00005, 99999999999999.98, math.inf]
    conformed_df = conform(
        make_bar_writes_df(spark, *(make_bar("株" * 10, "09:30", p) for p in prices)),
        schemas.BAR_KEY,
        schemas.BAR_PRICES,
    )
    expected = [
        Decimal("1.0001"),
        Decimal("-1.0001"),
        Decimal("99999999999999.98"),
        None,
    ]
    assert column(conformed_df, "close", by="write_id") == expected
    assert column(conformed_df, "reject_reason") == [None] * 4


def test_backfill_inserts_only_missing_windows(spark, stores):
    processed_table = stores.primary_processed
    processed_table.upsert(
        make_windows_df(
            spark, [window("A", parse_utc("09:30"), None, None, None, None)]
        )
    )
    bars_df = make_bar_writes_df(
        spark,
        make_bar("A", "09:30", 1.0),
        make_bar("A", "09:35", 2.0),
        make_bar("A", "09:37", 4.0),
    )
    assert [
        maintenance.backfill_windows(bars_df, processed_table).rows for _ in range(2)
    ] == [1, 0]
    assert column(processed_table.read(), "avg_price", by="window_start") == [None, 3.0]


def test_upsert_bars_recomputes_only_affected_windows(spark, stores):
    raw_table = stores.primary_raw
    processed_table = stores.primary_processed
    raw_table.upsert(
        make_bar_writes_df(
            spark,
            make_bar("A", "09:30", 1.0),
            make_bar("A", "09:32", 3.0),
            make_bar("A", "09:35", 5.0),
        )
    )
    processed_table.upsert(
        make_windows_df(
            spark,
            [
                window("A", parse_utc("09:30"), 2.0),
                window("A", parse_utc("09:35"), 99.0),
            ],
        )
    )
    corrections_df = make_bar_writes_df(
        spark, make_bar("A", "09:32", 7.0), make_bar("A", None, 1.0)
    )
    for _ in range(2):
        maintenance.upsert_bars(
            corrections_df, ["write_id"], raw_table, processed_table
        )
        assert read_close_prices(raw_table) == [1.0, 7.0, 5.0]
        assert column(processed_table.read(), "avg_price", by="window_start") == [
            4.0,
            99.0,
        ]
