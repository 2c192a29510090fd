"""Tests for forecast queries: rows must match reference SQL, and predictions must pass holdout accuracy and range checks."""

from __future__ import annotations

from functools import cache

import numpy as np
import pytest

from quotemill.forecast.serving import score_requests
from quotemill.plans import features, forecasts, storage, streams
from quotemill.plans.common import override_history_sql
from tests.comparison import assert_matches_sql, connect

cached_trained_models = cache(forecasts.trained_models)


class MarketDataset:
    """A test dataset. ``symbols`` holds the training set size and label range for each symbol."""

    def __init__(self, spark, data_dir, has_signal):
        self.spark = spark
        self.data_dir = data_dir
        self.has_signal = has_signal
        self.sql = connect(data_dir)
        self.symbols = self.sql.sql(forecasts.TRAINING_SIZES_SQL).df()

    def check(self, query, ignored_columns, sql, saved_models=False):
        """Compare the query to ``sql``, excluding ``ignored_columns``, and return its result joined to per-symbol stats."""
        options = (
            {"model_folder": cached_trained_models(self.spark, self.data_dir)}
            if saved_models
            else {}
        )
        result = query(self.spark, self.data_dir, **options).toArrow()
        assert result.num_rows
        assert_matches_sql(result.drop_columns(ignored_columns), self.sql, sql)
        return result.to_pandas().merge(self.symbols, on="symbol", how="left")

    def assert_answers_like_requests(
        self, pdf, history_sql="SELECT * FROM stored_windows"
    ):
        """Assert that predictions match ``score_requests`` on the features of each symbol's latest window."""
        requests_sql = f"""
            SELECT row_number() OVER () AS request_id, symbol,
                   [avg_price, total_volume, max_price, min_price, volume_change] AS features
            FROM ({forecasts.LATEST_FEATURES_SQL}) JOIN stored_windows USING (symbol, window_start)
        """
        requests_df = self.spark.createDataFrame(
            self.sql.sql(
                override_history_sql(history_sql, requests_sql)
            ).to_arrow_table()
        )
        expected_pdf = (
            score_requests(
                requests_df, cached_trained_models(self.spark, self.data_dir)
            )
            .toPandas()
            .set_index("symbol")
        )
        np.testing.assert_array_equal(
            pdf.prediction, expected_pdf.prediction[pdf.symbol]
        )
        assert_predictions_in_label_range(pdf)

    def assert_signs_agree(self, predictions, expected):
        if self.has_signal:
            assert (np.sign(predictions) == np.sign(expected))[
                expected != 0
            ].mean() > 0.6

    def assert_holds_for_a_third_of_long_histories(self, pdf, condition):
        if self.has_signal:
            assert condition[pdf.n >= 300].mean() >= 1 / 3


@pytest.fixture(params=["recorded_data", "awkward_data"])
def market(spark, request):
    return MarketDataset(
        spark,
        request.getfixturevalue(request.param),
        has_signal=request.param == "recorded_data",
    )


def assert_predictions_in_label_range(pdf):
    has_prediction = pdf.get("has_prediction", np.ones(len(pdf), dtype=bool))
    assert has_prediction.any() and (pdf.prediction.notna() == has_prediction).all()
    assert pdf.prediction.between(pdf.low, pdf.high)[has_prediction].all()


def test_train_test_split(market):
    pdf = market.check(
        features.train_test_split, ["shuffled_test"], features.LATEST_HOLDOUT_SQL
    )
    assert (pdf.groupby("symbol").shuffled_test.transform("sum") == pdf.held).all()


def test_forest_train(market):
    pdf = market.check(forecasts.forest_train, ["r2"], forecasts.SPLIT_SIZES_SQL)
    assert (
        pdf.r2[~pdf.trained | (pdf.low == pdf.high)].isna().all() and pdf.r2.max() <= 1
    )
    market.assert_holds_for_a_third_of_long_histories(pdf, pdf.r2 > 0.1)


def test_forest_predict(market):
    pdf = market.check(
        forecasts.forest_predict,
        ["prediction"],
        forecasts.VALID_PREDICT_REQUESTS_SQL,
        saved_models=True,
    )
    assert_predictions_in_label_range(pdf)
    pdf = pdf[pdf.has_prediction].merge(market.sql.table("predict_requests").df())
    assert (
        pdf.groupby(["symbol", pdf.features.map(tuple)]).prediction.nunique() == 1
    ).all()
    market.assert_signs_agree(pdf.prediction, pdf.features.str[-1])


def test_predict_latest(market):
    sql = forecasts.PREDICTABLE_LATEST_WINDOWS_SQL
    market.assert_answers_like_requests(
        market.check(forecasts.predict_latest, ["prediction"], sql, saved_models=True)
    )


def test_key_metrics(market):
    sql = forecasts.PAGE_METRICS_SQL
    market.assert_answers_like_requests(
        market.check(forecasts.key_metrics, ["prediction"], sql, saved_models=True)
    )


def test_quotes_to_key_metrics(market):
    market.symbols = market.sql.sql(
        override_history_sql(
            forecasts.HISTORY_WITH_POLLS_SQL, forecasts.TRAINING_SIZES_SQL
        )
    ).df()
    sql = forecasts.PAGE_METRICS_WITH_POLLS_SQL
    assert_predictions_in_label_range(
        market.check(forecasts.quotes_to_key_metrics, ["prediction"], sql)
    )


def test_stream_predictions(market):
    sql = streams.PREDICTABLE_STREAMED_WINDOWS_SQL
    pdf = market.check(
        streams.stream_predictions, ["prediction"], sql, saved_models=True
    )
    market.assert_answers_like_requests(pdf, storage.MERGED_WINDOWS_SQL)


def test_forest_score(market):
    pdf = market.check(
        forecasts.forest_score, ["prediction", "r2"], forecasts.SCORED_ROWS_SQL
    )
    assert_predictions_in_label_range(pdf)
    for _, group in pdf.groupby("symbol"):
        total_sum_of_squares = (
            ((group.label - group.label.mean()) ** 2).sum()
            if group.label.nunique() > 1
            else np.nan
        )
        np.testing.assert_allclose(
            group.r2,
            1 - ((group.label - group.prediction) ** 2).sum() / total_sum_of_squares,
        )
    market.assert_signs_agree(pdf.prediction, pdf.label)


def test_model_store(market):
    pdf = market.check(
        forecasts.model_store,
        ["fitted_prediction", "loaded_prediction"],
        forecasts.MODELLED_ROWS_SQL,
    )
    assert (pdf.fitted_prediction == pdf.loaded_prediction).all()
    assert_predictions_in_label_range(pdf.assign(prediction=pdf.loaded_prediction))
    market.assert_signs_agree(pdf.loaded_prediction, pdf.label)


def test_forest_feature_importance(market):
    pdf = market.check(
        forecasts.forest_feature_importance,
        ["importance"],
        forecasts.MODELLED_FEATURES_SQL,
    )
    by_symbol = pdf.groupby("symbol").importance
    can_split = (pdf.low < pdf.high) & (pdf.n > 2)
    assert (pdf.importance >= 0).all() and (
        by_symbol.transform("sum").round(9) == can_split
    ).all()
    top_features_pdf = pdf.loc[by_symbol.idxmax()]
    market.assert_holds_for_a_third_of_long_histories(
        top_features_pdf, top_features_pdf.feature == "volume_change"
    )


def test_forest_depth_search(market):
    pdf = market.check(
        forecasts.forest_depth_search, ["rmse", "is_best"], forecasts.DEPTH_TRIALS_SQL
    )
    best_pdf = pdf.sort_values(["rmse", "max_depth"]).groupby("symbol").head(1)
    assert (pdf.rmse >= 0).all() and set(best_pdf.index) == set(pdf.index[pdf.is_best])
    market.assert_holds_for_a_third_of_long_histories(
        best_pdf, best_pdf.rmse < 0.95 * best_pdf.rmse_zero
    )


def test_forest_walk_forward(market):
    pdf = market.check(
        forecasts.forest_walk_forward, ["prediction"], forecasts.BACKTEST_ROWS_SQL
    )
    assert_predictions_in_label_range(pdf)
    market.assert_signs_agree(pdf.prediction, pdf.label)


def test_forest_refresh(market):
    pdf = market.check(forecasts.forest_refresh, ["r2"], forecasts.REFRESH_ACTIONS_SQL)
    trained_pdf = pdf[pdf.action == "trained"]
    assert pdf.drop(trained_pdf.index).r2.isna().all()
    market.assert_holds_for_a_third_of_long_histories(trained_pdf, trained_pdf.r2 > 0)


def test_pooled_forest(market):
    pdf = market.check(
        forecasts.pooled_forest, ["prediction"], forecasts.SHORT_HISTORY_ROWS_SQL
    )
    assert_predictions_in_label_range(
        pdf.assign(low=market.symbols.low.min(), high=market.symbols.high.max())
    )
    market.assert_signs_agree(pdf.prediction, pdf.label)


def test_next_day_forecast(market):
    pdf = market.check(
        forecasts.next_day_forecast,
        ["predicted_return", "predicted_price"],
        forecasts.LAST_CLOSES_SQL,
    )
    assert (pdf.predicted_return > -1).eq(pdf.has_prediction).all()
    np.testing.assert_allclose(
        pdf.predicted_price, pdf.last_price * (1 + pdf.predicted_return)
    )
