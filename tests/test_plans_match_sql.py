"""Tests that every built-in query expressible in SQL matches the result of its reference SQL in DuckDB."""

from __future__ import annotations

import numpy as np
import pytest

from quotemill.plans import audits, features, history, market, streams
from tests.comparison import assert_matches_sql, connect

SPLITTING = [
    history.dual_history,
    history.newest_first,
    history.range_scan,
    features.pct_changes,
    features.training_set,
    features.baseline_score,
    market.return_outliers,
    market.return_volatility,
    market.price_ema,
    audits.history_gaps,
    streams.stream_late_ticks,
    streams.stream_new_bars,
]


@pytest.mark.parametrize("data", ["recorded_data", "awkward_data"])
def test_stream_to_database_matches_sql_within_avg_price_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    sql = streams.MERGED_DATABASE_WINDOWS_SQL
    result = streams.stream_to_database(spark, data_dir).toArrow()
    connection = connect(data_dir)
    assert_matches_sql(
        result.drop_columns("avg_price"),
        connection,
        f"SELECT * EXCLUDE (avg_price) FROM ({sql})",
    )
    joined_pdf = result.to_pandas().merge(
        connection.sql(sql).df(), on=["symbol", "window_start"]
    )
    np.testing.assert_allclose(
        joined_pdf.avg_price_x.astype(float),
        joined_pdf.avg_price_y,
        rtol=1e-9,
        atol=0.00005,
    )
