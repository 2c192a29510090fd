"""Tests for fitting, saving and scoring random forests on synthetic histories with a known signal."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.forecast import evaluation, pooled, serving
from quotemill.forecast.forests import feature_importances, fit_forests, predict
from quotemill.forecast.model import ForestSettings
from quotemill.forecast.store import ModelStore
from quotemill.jobs.training import refresh_models, train_models
from quotemill.operators.features import build_training_set
from quotemill.session import TASK_ROWS_SETTING, overridden
from quotemill.sources.keyed import KeyedTable
from quotemill.sources.stores import PROCESSED_LAYOUT
from quotemill.workspace import materialize
from tests.comparison import counted_jobs
from tests.rows import (
    AS_OF,
    parse_utc,
    column,
    history,
    values,
    window,
    make_windows_df,
)

SMALL_FOREST_SETTINGS = ForestSettings(trees=10)


def make_alternating_values(count, low=100.0, high=110.0):
    return [high if i % 2 else low for i in range(count)]


@pytest.fixture(scope="module")
def rows(spark):
    """Return a training set in which, after a price of 100, one symbol always rises and the other always falls."""
    windows_df = make_windows_df(
        spark,
        history("A", make_alternating_values(500))
        + history("a", make_alternating_values(150, high=50.0)),
    )
    return materialize(build_training_set(windows_df, AS_OF), "rows")


def compute_r2_by_symbol(predictions_df):
    return column(
        predictions_df.groupBy("symbol").agg(evaluation.r_squared().alias("r2")), "r2"
    )


def test_r_squared_can_be_negative_and_is_null_for_constant_labels(spark):
    rows = [("A", 1.0, 2.0), ("A", 2.0, 3.0), ("A", 3.0, 4.0), *3 * [("B", 0.1, 0.2)]]
    assert compute_r2_by_symbol(
        spark.createDataFrame(rows, ["symbol", "label", "prediction"])
    ) == [-0.5, None]


def test_models_learn_per_symbol_signal(rows):
    assert compute_r2_by_symbol(predict(rows, fit_forests(rows))) == pytest.approx(
        [1, 1]
    )


def test_model_depends_only_on_seed_and_own_training_rows(rows):
    def fit_model_for_a(train_df, seed):
        return (
            fit_forests(train_df, ForestSettings(trees=10, seed=seed))
            .filter("symbol = 'a'")
            .collect()
        )

    assert (
        fit_model_for_a(rows, 1)
        == fit_model_for_a(rows.filter("symbol = 'a'").repartition(7), 1)
        != fit_model_for_a(rows, 2)
    )


def test_sliced_fit_produces_all_trees(rows):
    models_df = fit_forests(rows, ForestSettings(trees=1001))
    assert values(models_df.select("symbol", "train_rows", F.size("trees"))) == [
        ("A", 498, 1001),
        ("a", 148, 1001),
    ]


def test_distributed_fit_and_scoring_for_symbol_over_task_row_limit(spark, rows):
    with overridden(spark, {TASK_ROWS_SETTING: "200"}):
        models_df = materialize(fit_forests(rows, SMALL_FOREST_SETTINGS), "models")
        predictions_df = predict(rows, models_df)
        assert predictions_df.count() == rows.count()
        assert compute_r2_by_symbol(predictions_df) == pytest.approx([1, 1])
    assert values(models_df.select("symbol", "train_rows", F.size("trees"))) == [
        ("A", 498, 10),
        ("a", 148, 10),
    ]
    top_features_df = feature_importances(models_df).filter("importance > 0.99")
    assert values(top_features_df, "symbol", "feature") == [
        ("A", "avg_price"),
        ("a", "avg_price"),
    ]


def make_noisy_features_df(spark, num_symbols):
    """Build high- and low-cardinality features, including a perfectly correlated pair that produces tied splits."""
    return spark.range(400 * num_symbols, numPartitions=2).selectExpr(
        f"concat('S', id % {num_symbols}) AS symbol",
        "round(rand(1) * 90) AS avg_price",
        "id % 7 AS total_volume",
        "avg_price + 1 AS max_price",
        "rand(2) AS min_price",
        "greatest(randn(3), 0) AS volume_change",
        "volume_change + randn(4) AS label",
    )


def test_distributed_fit_matches_default_fit_and_job_count_does_not_scale_with_symbols(
    spark,
):
    settings = ForestSettings(trees=5, max_depth=5)
    job_counts = []
    for num_symbols in (1, 4):
        train_df = materialize(make_noisy_features_df(spark, num_symbols), "rows")
        with overridden(spark, {TASK_ROWS_SETTING: "150"}), counted_jobs(
            spark, job_counts
        ):
            distributed_models_df = materialize(
                fit_forests(train_df, settings), "models"
            )
        test_df = train_df.withColumn("max_price", 90 - F.col("max_price"))
        model_dfs = distributed_models_df, fit_forests(train_df, settings)
        actual, expected = (
            column(predict(test_df, models_df), "prediction", by="label")
            for models_df in model_dfs
        )
        assert actual == pytest.approx(expected, abs=1e-12) and len(set(actual)) > 100
    assert job_counts[1] <= job_counts[0] + 2


def test_save_upserts_models_by_exact_symbol(spark, rows, tmp_path):
    symbols = ["A", "a", " A", "../A", "A/B", "株", ""]
    old_df, new_df = (
        materialize(
            fit_forests(rows.filter(rows.symbol == s), SMALL_FOREST_SETTINGS), "model"
        )
        for s in ("A", "a")
    )
    ModelStore(spark, str(tmp_path)).save(
        old_df.withColumn("symbol", F.explode(F.lit(symbols)))
    )
    ModelStore(spark, str(tmp_path)).save(new_df)
    trees_by_symbol = {
        row.symbol: row.trees
        for row in ModelStore(spark, str(tmp_path)).load().collect()
    }
    assert trees_by_symbol == dict.fromkeys(symbols, old_df.first().trees) | {
        "a": new_df.first().trees
    }
    assert column(ModelStore(spark, str(tmp_path)).load(["../A"]), "symbol") == ["../A"]


def test_score_requests_returns_null_for_missing_model_or_invalid_features(
    spark, rows, tmp_path
):
    valid_vector = [100.0, 120.0, 11.0, 9.0, 0.1]
    invalid_vectors = [
        None,
        [],
        valid_vector[:4],
        [*valid_vector, 1.0],
        [None, *valid_vector[1:]],
        [*valid_vector[:4], float("inf")],
    ]
    requests = [
        ("A", valid_vector),
        ("a", valid_vector),
        ("B", valid_vector),
        (None, valid_vector),
        *(("A", vector) for vector in invalid_vectors),
    ]
    requests_df = spark.createDataFrame(
        [(i, *request) for i, request in enumerate(requests)],
        schemas.PREDICT_REQUEST_SCHEMA,
    )
    model_dir = str(tmp_path / "models")
    assert (
        column(serving.score_requests(requests_df, model_dir), "has_prediction")
        == [False] * 10
    )
    ModelStore(spark, model_dir).save(fit_forests(rows, SMALL_FOREST_SETTINGS))
    predictions = column(
        serving.score_requests(requests_df, model_dir), "prediction", by="request_id"
    )
    assert predictions == pytest.approx([0.1, -0.5, *[None] * 8])


def test_refresh_retrains_only_updated_symbols(spark, tmp_path):
    windows_df = make_windows_df(
        spark,
        history("A", make_alternating_values(100))
        + history("B", make_alternating_values(100))
        + history("YOUNG", make_alternating_values(99)),
    )
    processed_table = KeyedTable(spark, str(tmp_path / "processed"), PROCESSED_LAYOUT)
    store = ModelStore(spark, str(tmp_path / "m"))
    processed_table.upsert(windows_df)
    summary_df = train_models(
        windows_df, str(tmp_path / "m"), AS_OF, settings=SMALL_FOREST_SETTINGS
    )
    assert values(summary_df, "symbol", "train_rows", "test_rows") == [
        ("A", 78, 20),
        ("B", 78, 20),
        ("YOUNG", 0, 0),
    ]
    original_model_b = store.load(["B"]).collect()

    new_windows = [
        window(symbol, parse_utc("23:00")) for symbol in ("A", "YOUNG", "NEW")
    ] + [window("B", parse_utc("2023-01-01"))]
    actions_df = refresh_models(
        make_windows_df(spark, new_windows),
        (),
        processed_table,
        str(tmp_path / "m"),
        AS_OF,
    )
    assert dict(values(actions_df, "symbol", "action")) == dict(
        A="trained", B="kept", NEW="none", YOUNG="trained"
    )
    assert values(store.load(), "symbol", "train_rows") == [
        ("A", 79),
        ("B", 78),
        ("YOUNG", 78),
    ]
    assert store.load(["B"]).collect() == original_model_b


def test_holdout_and_future_rows_do_not_leak_into_training(spark):
    windows_df = make_windows_df(
        spark,
        history(
            "A",
            [100.0] * 110 + make_alternating_values(12, low=200.0),
            timedelta(hours=1),
        ),
    )
    first_jump_time = parse_utc("09:30") + timedelta(hours=110)
    cutoffs = [parse_utc("00:00"), first_jump_time]
    overfit_settings = ForestSettings(trees=10, min_leaf=1)
    backtest_df = evaluation.walk_forward(
        windows_df, cutoffs, AS_OF, horizon=timedelta(days=1), settings=overfit_settings
    )
    assert set(values(backtest_df, "cutoff", "train_rows", "prediction")) == {
        (first_jump_time, 108, 0.0)
    }
    assert set(
        column(
            evaluation.holdout_predictions(
                windows_df, AS_OF, settings=overfit_settings
            ),
            "prediction",
        )
    ) == {0.0}


def test_short_history_symbols_use_model_trained_only_on_other_symbols(spark):
    short_history = history("YOUNG", [100.0] * 5)
    combined_df = make_windows_df(
        spark, history("A", make_alternating_values(200)) + short_history
    )
    assert column(
        pooled.predict_short_history(combined_df, AS_OF), "prediction"
    ) == pytest.approx([0.1] * 3)
    assert (
        column(
            pooled.predict_short_history(make_windows_df(spark, short_history), AS_OF),
            "prediction",
        )
        == [None] * 3
    )


def test_forecast_next_day_predicts_holdout_day_at_any_price_level(spark):
    closes = {
        f"S{n:02}": make_alternating_values(11 + n % 2, low=10.0 * n, high=10.5 * n)
        for n in range(1, 21)
    }
    train_windows = [
        row
        for symbol, prices in closes.items()
        for row in history(symbol, prices[:-1], timedelta(days=1))
    ]
    unpriced_or_stale = [
        window("X", parse_utc("09:30"), None),
        window("Y", parse_utc("2020-01-01")),
    ]
    forecast_df = pooled.forecast_next_day(
        make_windows_df(spark, train_windows + unpriced_or_stale)
    )
    expected = {
        symbol: pytest.approx(prices[-1], rel=0.01) for symbol, prices in closes.items()
    }
    expected |= {"X": None, "Y": pytest.approx(10.5, rel=0.01)}
    assert dict(values(forecast_df, "symbol", "predicted_price")) == expected


def test_large_returns_are_clipped_only_when_max_move_is_set(spark):
    doubling_prices_df = make_windows_df(
        spark, history("A", [2.0**day for day in range(9)], timedelta(days=1))
    )
    assert column(pooled.forecast_next_day(doubling_prices_df), "predicted_return") == [
        1.0
    ]
    assert column(
        pooled.forecast_next_day(doubling_prices_df, max_move=0.25), "predicted_return"
    ) == [0.25]
