"""Test windows, reports, features and price analytics against hand-computed or brute-force results."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import timedelta

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.operators import features
from quotemill.operators.components import component_roots
from quotemill.operators.correlation import watchlist_correlations
from quotemill.operators.history import (
    query_history_ranges,
    get_dual_store_history,
    within,
)
from quotemill.operators.outliers import detect_return_outliers
from quotemill.operators.reports import build_point_in_time_reports, build_symbol_report
from quotemill.operators.series import (
    Series,
    preceding_max,
    previous_non_null,
    row_position,
    series_length,
)
from quotemill.operators.smoothing import compute_price_ema
from quotemill.operators.windows import aggregate_tick_windows
from quotemill.plans.market import WATCHLIST_CORRELATION_SQL
from quotemill.plans.reports import REPORT_AS_OF_REQUESTS_SQL
from quotemill.session import TASK_ROWS_SETTING, overridden
from quotemill.sources.datasets import read_table
from tests.comparison import assert_matches_sql, connect
from tests.rows import (
    AS_OF,
    parse_utc,
    column,
    history,
    values,
    window,
    make_windows_df,
)


@pytest.fixture(scope="module")
def morning(spark):
    rows = [
        ("09:30", 100.0, 1000, 101.0, 99.0),
        ("09:35", 110.0, 2000, 112.0, 108.0),
        ("09:40", None, 500, 111.0, 107.0),
        ("09:45", 132.0, 0, 133.0, 130.0),
        ("09:50", 165.0, 400, 166.0, 160.0),
        ("10:00", 99.0, 800, 134.0, 98.0),
        ("10:05", 108.9, 200, 110.0, 100.0),
    ]
    return make_windows_df(
        spark,
        (window("A", parse_utc(time), *measures) for time, *measures in reversed(rows)),
    )


def test_tick_on_boundary_is_assigned_to_later_window(spark):
    ticks = [
        ("A", parse_utc("09:30"), 10.0, 100.0, 11.0, 9.0),
        ("A", parse_utc("09:34:59.999999"), 12.0, 200.5, 13.0, 11.0),
        ("A", parse_utc("09:35"), 20.0, -2.5, 21.0, 19.0),
        ("A", parse_utc("09:36"), math.nan, math.inf, 25.0, -math.inf),
        (None, parse_utc("09:31"), None, None, 6.0, 4.0),
        ("B", None, 7.0, 1.0, 7.0, 7.0),
    ]
    assert values(
        aggregate_tick_windows(spark.createDataFrame(ticks, schemas.TICK_SCHEMA))
    ) == [
        window("A", parse_utc("09:30"), 11.0, 301, 13.0, 9.0),
        window("A", parse_utc("09:35"), 20.0, -3, 25.0, 19.0),
        window(None, parse_utc("09:30"), None, None, 6.0, 4.0),
    ]


def test_symbol_report_uses_last_price_from_latest_window(morning):
    assert values(build_symbol_report(morning, AS_OF)) == [
        ("A", 108.9, pytest.approx(119.15), 166.0, 98.0, 4900)
    ]
    assert column(
        build_symbol_report(morning, parse_utc("2024-01-03 10:00"), days=1),
        "30_day_volume",
    ) == [1000]
    assert build_symbol_report(morning, AS_OF, symbols=["a"]).isEmpty()


def test_range_queries_return_only_fully_contained_windows(spark, morning):
    requests_df = spark.createDataFrame(
        [(1, "A", parse_utc("09:35"), parse_utc("09:47"))],
        schemas.HISTORY_REQUEST_SCHEMA,
    )
    assert column(
        query_history_ranges(requests_df, morning), "window_start", by="position"
    ) == [parse_utc("09:40"), parse_utc("09:35")]
    assert column(
        within(morning, parse_utc("09:35"), parse_utc("09:47")), "window_start"
    ) == [parse_utc("09:35"), parse_utc("09:40")]
    dual_store_df = get_dual_store_history(
        morning, morning, parse_utc("09:37"), days=1, symbols=["A"]
    )
    assert values(dual_store_df, "store", "window_start") == [
        ("primary", parse_utc("09:30")),
        ("relational", parse_utc("09:30")),
    ]


def test_changes_forward_fill_nulls_and_labels_skip_incomplete_rows(morning):
    changes_df = features.with_changes(morning)
    assert column(changes_df, "price_change", by="window_start") == pytest.approx(
        [None, 0.1, 0, 0.2, 0.25, -0.4, 0.1]
    )
    assert column(changes_df, "volume_change", by="window_start") == [
        None,
        1,
        -0.75,
        -1,
        math.inf,
        1,
        -0.75,
    ]
    labeled_rows = values(
        features.build_training_set(morning, AS_OF, min_history=1),
        "window_start",
        "label",
    )
    assert dict(labeled_rows) == pytest.approx(
        {parse_utc("09:35"): 0.2, parse_utc("09:45"): 0.25, parse_utc("10:00"): 0.1}
    )


def test_training_set_excludes_symbols_below_min_history(spark):
    windows_df = make_windows_df(
        spark, history("N99", [1.0] * 99) + history("N100", [1.0] * 100)
    )
    training_df = features.build_training_set(
        windows_df, AS_OF, then=features.with_holdout
    )
    assert values(training_df.groupBy("symbol", "shuffled_test").count()) == [
        ("N100", False, 78),
        ("N100", True, 20),
    ]


def make_numbered_df(spark, lengths):
    symbols_df = spark.createDataFrame(
        [(f"S{i}", n) for i, n in enumerate(lengths)], "symbol string, length int"
    )
    numbered_df = symbols_df.withColumn(
        "place", F.explode(F.sequence(F.lit(1), "length"))
    )
    return numbered_df.withColumn(
        "window_start", F.timestamp_seconds(F.col("place") * 7200)
    )


def test_random_holdout_has_exact_size_and_is_deterministic_per_seed_and_symbol(spark):
    def get_holdout_rows(df, seed):
        return values(
            features.with_holdout(df, seed=seed).where("shuffled_test"),
            "length",
            "place",
        )

    numbered_df = make_numbered_df(spark, range(1, 60))
    baseline = get_holdout_rows(numbered_df, seed=1)
    assert Counter(length for length, _ in baseline) == {
        n: math.ceil(n / 5) for n in range(1, 60)
    }
    assert get_holdout_rows(
        numbered_df.where("length > 30").repartition(5), seed=1
    ) == [row for row in baseline if row[0] > 30]
    assert get_holdout_rows(numbered_df, seed=2) != baseline


def test_random_holdout_samples_rows_uniformly(spark):
    split_df = features.with_holdout(make_numbered_df(spark, [11] * 8000))
    holdout_rates = column(
        split_df.groupBy("place").agg(
            F.avg(F.col("shuffled_test").cast("int")).alias("share")
        ),
        "share",
    )
    assert holdout_rates == pytest.approx([3 / 11] * 11, abs=0.02)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.integers(-40, 40)),
        st.none() | st.integers(0, 9),
        min_size=9,
    ),
    st.sampled_from(["1", "3", "5", "1000"]),
    st.booleans(),
)
def test_series_scan_matches_sequential_loop_regardless_of_partitioning(
    spark, points, max_rows_per_task, backwards
):
    rows = [
        (key, parse_utc("00:00") + timedelta(hours=hour), value)
        for (key, hour), value in sorted(points.items())
    ]
    expected = []
    for key, time, value in rows:
        series_rows = [
            row for row in (reversed(rows) if backwards else rows) if row[0] == key
        ]
        index = series_rows.index((key, time, value))
        preceding = [row[2] for row in series_rows[:index] if row[2] is not None]
        expected.append(
            (
                key,
                time,
                value,
                preceding[-1] if preceding else None,
                max(preceding, default=None),
                index + 1,
                len(series_rows),
            )
        )
    with overridden(spark, {TASK_ROWS_SETTING: max_rows_per_task}):
        actual_df = Series(["key"], ["time"]).add(
            spark.createDataFrame(rows, "key string, time timestamp, value int"),
            backwards=backwards,
            previous=previous_non_null("value"),
            peak=preceding_max("value"),
            position=row_position(),
            length=series_length(),
        )
    assert values(actual_df) == expected


@pytest.mark.parametrize("task_rows", ["9000", "90000"])
@pytest.mark.parametrize(("span", "seconds"), [(1, 18_000), (12, 9), (900, 18_000)])
def test_ema_carries_state_across_blocks_and_batches(spark, span, seconds, task_rows):
    step = timedelta(seconds=seconds)
    rng = random.Random(span)
    prices = [None] * 20 + [
        rng.choice([None, 0.0, rng.uniform(1, 9), rng.uniform(1, 9)])
        for _ in range(12_000)
    ]
    with overridden(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
            TASK_ROWS_SETTING: task_rows,
        },
    ):
        ema_df = compute_price_ema(
            make_windows_df(
                spark, history("A", prices, step) + history("B", [1e9] * 50)
            ),
            span,
        )
        actual = column(ema_df.where("symbol = 'A'"), "ema", by="window_start")
    expected = (
        pd.Series(prices, dtype=float)
        .ewm(span=span, adjust=False, ignore_na=True)
        .mean()
    )
    assert actual == [
        None if math.isnan(value) else pytest.approx(value, rel=1e-11)
        for value in expected
    ]


def test_masked_outlier_is_detected_after_extreme_outlier_is_removed(spark):
    prices = [100 + 0.1 * (i % 2) for i in range(200)]
    prices[50], prices[120] = 1000.0, 103.0
    outliers_df = detect_return_outliers(
        make_windows_df(spark, history("A", prices) + history("FLAT", [0.1] * 50))
    )
    assert column(outliers_df, "removed_in_round", by="window_start") == [1, 2, 3, 3]


def test_correlations_match_sql_when_large_watchlists_and_dense_days_are_split(
    spark, awkward_data, tiny_tasks
):
    watchlists_df, bars_df = (
        read_table(spark, awkward_data, name) for name in ("watchlists", "stored_bars")
    )
    correlations_df = watchlist_correlations(watchlists_df, bars_df, tile=3)
    assert_matches_sql(
        correlations_df, connect(awkward_data), WATCHLIST_CORRELATION_SQL
    )


def test_point_in_time_reports_match_sql_with_small_edge_row_limit(spark, awkward_data):
    requests_df, windows_df = (
        read_table(spark, awkward_data, name)
        for name in ("history_requests", "stored_windows")
    )
    reports_df = build_point_in_time_reports(requests_df, windows_df, edge_rows=20)
    assert_matches_sql(reports_df, connect(awkward_data), REPORT_AS_OF_REQUESTS_SQL)


def test_connected_components_handle_chains_stars_and_cycles(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((499, leaf) for leaf in range(400, 499)),
        (601, 602),
        (602, 600),
        (600, 601),
    ]
    roots_df = component_roots(
        spark.createDataFrame([*edges, (700, 700), (601, 600)], "a int, b int")
    )
    nodes_by_root = {0: range(1, 300), 400: range(401, 500), 600: range(601, 603)}
    assert values(roots_df) == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]
