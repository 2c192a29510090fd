"""Tests that approximate tick feed statistics stay within their error bounds of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotemill.operators.profiles import estimate_distinct_keys
from quotemill.plans import audits
from tests.comparison import connect
from tests.rows import values


@pytest.fixture(params=["recorded_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_quantiles_are_observed_prices_within_one_percent_rank_error(
    spark, data_dir
):
    exact = connect(data_dir).sql(audits.DAILY_PRICES_SQL)
    prices_by_symbol_day = {
        (symbol, day): prices for symbol, day, prices in exact.fetchall()
    }
    rows = values(audits.approx_price_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(
        (*key, len(prices)) for key, prices in prices_by_symbol_day.items()
    )
    for symbol, day, count, *estimates in rows:
        prices = prices_by_symbol_day[symbol, day]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip([0.05, 0.5, 0.95], estimates):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (quantile + 0.01) * count + 1
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (quantile - 0.01) * count - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect(data_dir).sql(audits.EXACT_DISTINCT_KEYS_SQL)
    assert values(audits.approx_distinct_keys(spark, data_dir)) == [
        (
            day,
            num_ticks,
            pytest.approx(num_symbols, rel=0.05),
            pytest.approx(num_windows, rel=0.05),
        )
        for day, num_ticks, num_symbols, num_windows in exact.fetchall()
    ]


def test_distinct_counts_are_accurate_beyond_sketch_size_and_ignore_duplicates(spark):
    timestamp = F.timestamp_seconds(F.col("id") % 3 * 300)
    symbol = (F.col("id") % 100_000).cast("string")
    ticks_df = spark.range(600_000).withColumns(
        {"symbol": symbol, "timestamp": timestamp, "received_at": timestamp}
    )
    expected_total = (
        None,
        600_000,
        pytest.approx(100_000, rel=0.05),
        pytest.approx(300_000, rel=0.05),
    )
    assert values(estimate_distinct_keys(ticks_df))[-1] == expected_total
    baseline_df = estimate_distinct_keys(ticks_df.coalesce(1))
    duplicated_df = estimate_distinct_keys(ticks_df.union(ticks_df).repartition(5))
    assert values(baseline_df.withColumn("ticks", 2 * baseline_df.ticks)) == values(
        duplicated_df
    )
    assert values(estimate_distinct_keys(ticks_df.limit(0))) == [(None, 0, 0, 0)]
