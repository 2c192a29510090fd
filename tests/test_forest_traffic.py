"""Tests for shuffle volume. Forests are much larger than their training data, so jobs should rarely shuffle them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill import schemas
from quotemill.forecast.forests import feature_importances, fit_forests, predict
from quotemill.forecast.serving import score_requests
from quotemill.forecast.store import ModelStore
from quotemill.jobs.system import run_pipeline
from quotemill.operators.features import FEATURES
from quotemill.operators.versions import last_per_key
from quotemill.plans.common import (
    create_temp_stores,
    create_temp_table,
    create_temp_topic,
)
from quotemill.session import overridden
from quotemill.sources import files
from quotemill.sources.keyed import KeyedTable, Layout
from quotemill.sources.stores import PROCESSED_LAYOUT
from quotemill.streaming.dashboard import PREDICTIONS_LAYOUT, start_predictions_stream
from quotemill.streaming.replay import replay_batches
from quotemill.workspace import materialize
from tests.comparison import shuffled_bytes
from tests.rows import (
    AS_OF,
    parse_utc,
    column,
    history,
    make_response,
    values,
    window,
    make_windows_df,
)

NUM_SYMBOLS = 12


@pytest.fixture(scope="module")
def rows(spark):
    random_columns = (
        F.rand(seed).alias(name) for seed, name in enumerate([*FEATURES, "label"])
    )
    symbol = F.concat(F.lit("S"), F.col("id") % NUM_SYMBOLS).alias("symbol")
    return materialize(
        spark.range(500 * NUM_SYMBOLS, numPartitions=2).select(symbol, *random_columns),
        "rows",
    )


@pytest.fixture(scope="module")
def models(rows):
    return materialize(fit_forests(rows), "models")


@pytest.fixture(scope="module")
def one_move(spark, models):
    """Return the baseline cost, in bytes, of shuffling every model once."""
    return measure_shuffle_bytes(spark, lambda: models.repartition("symbol").toArrow())


@pytest.fixture
def store(spark, models, tmp_path):
    model_store = ModelStore(spark, str(tmp_path / "models"))
    model_store.save(models)
    return model_store


def measure_shuffle_bytes(spark, job):
    """Return the number of bytes a job shuffles with automatic broadcast joins disabled."""
    sizes = []
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_bytes(spark, sizes):
        job()
    return sizes[0]


def test_scoring_shuffles_only_part_of_each_model_once(spark, rows, store, one_move):
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: predict(rows, store.load()).toArrow())
        < 0.8 * one_move
    )


def test_saved_models_use_under_16_bytes_per_node(spark, models, store):
    num_nodes = models.select(F.sum(F.size(F.flatten("trees.feature")))).first()[0]
    assert files.size_in_bytes(spark, store.table.location) < 16 * num_nodes


def test_loads_models_in_legacy_struct_per_node_format(spark, models, tmp_path):
    node_schema = "struct<feature: int, threshold: double, left: int, right: int, value: double, gain: double>"
    low_leaf, middle_leaf, high_leaf = (
        (-1, 0.0, -1, -1, value, 0.0) for value in (1.0, 2.0, 4.0)
    )
    tree = [
        (0, 0.5, 1, 2, 2.0, 3.0),
        low_leaf,
        (4, 0.5, 3, 4, 3.0, 1.0),
        middle_leaf,
        high_leaf,
    ]
    legacy_df = spark.createDataFrame(
        [("OLD", 9, [tree])],
        f"symbol string, train_rows long, trees array<array<{node_schema}>>",
    )
    KeyedTable(spark, str(tmp_path), Layout(legacy_df.schema, ["symbol"])).upsert(
        legacy_df
    )
    store = ModelStore(spark, str(tmp_path))
    for i in range(4):
        store.save(models.filter(F.col("symbol") == f"S{i}"))
    feature_rows = [
        ("OLD", price, 0.0, 0.0, 0.0, change)
        for price, change in [(0.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    ]
    predictions_df = predict(
        spark.createDataFrame(feature_rows, ["symbol", *FEATURES]), store.load()
    )
    assert column(predictions_df, "prediction", by="avg_price") == [1.0, 2.0, 4.0]
    assert column(
        feature_importances(store.load(["OLD"])), "importance", by="position"
    ) == [0.75, 0, 0, 0, 0.25]
    assert values(store.load(), "symbol") == [
        ("OLD",),
        ("S0",),
        ("S1",),
        ("S2",),
        ("S3",),
    ]


def test_load_skips_superseded_versions_without_shuffling_models(
    spark, models, store, one_move
):
    store.save(models.filter("symbol = 'S1'").withColumn("train_rows", F.lit(1)))
    assert column(store.load(["S0", "S1"]), "train_rows", by="symbol") == [500, 1]
    assert (
        measure_shuffle_bytes(spark, lambda: store.load().toArrow()) < 0.01 * one_move
    )


def test_save_does_not_shuffle_models_even_during_compaction(
    spark, models, store, one_move
):
    assert (
        measure_shuffle_bytes(spark, lambda: [store.save(models) for _ in range(4)])
        < 0.01 * one_move
    )
    assert len(store.table.parts()[""]) == 2
    assert values(store.load()) == values(models)


def test_fit_shuffles_rows_but_not_trees_for_small_symbols(spark, rows, one_move):
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: fit_forests(rows).toArrow())
        < 0.5 * one_move
    )


def test_sliced_fit_matches_unsliced_fit(rows, monkeypatch):
    skewed_df = rows.filter("symbol = 'S0' OR (symbol = 'S1' AND label < 0.1)")
    unsliced_models = values(fit_forests(skewed_df))
    monkeypatch.setattr("quotemill.forecast.forests._SLICE_WORK", 10_000)
    assert values(fit_forests(skewed_df)) == unsliced_models


def test_score_requests_shuffles_only_requested_models(spark, store, one_move):
    requests = [
        (request_id, symbol, [0.5] * 5)
        for request_id, symbol in enumerate(["S3", "UNKNOWN", None, "S3"])
    ]
    predictions_df = score_requests(
        spark.createDataFrame(requests, schemas.PREDICT_REQUEST_SCHEMA),
        store.table.location,
    )
    assert measure_shuffle_bytes(spark, predictions_df.toArrow) < one_move / NUM_SYMBOLS
    assert column(predictions_df, "has_prediction", by="request_id") == [
        True,
        False,
        False,
        True,
    ]


def test_stream_shuffles_only_models_for_symbols_in_batch(spark, store, one_move):
    processed_table = create_temp_table(
        spark, PROCESSED_LAYOUT, make_windows_df(spark, history("S3", [10.0, 11.0]))
    )
    predictions_table = create_temp_table(spark, PREDICTIONS_LAYOUT)
    batch_df = make_windows_df(spark, [window("S3", parse_utc("23:00"))]).withColumn(
        "write_id", F.lit(1)
    )

    def start_query(stream_df, config):
        return start_predictions_stream(
            stream_df,
            processed_table,
            predictions_table,
            store.table.location,
            config,
            AS_OF,
        )

    assert (
        measure_shuffle_bytes(spark, lambda: replay_batches([batch_df], start_query))
        < 2 * one_move / NUM_SYMBOLS
    )
    assert values(
        predictions_table.read(), "symbol", "window_start", "has_prediction"
    ) == [("S3", parse_utc("23:00"), True)]


def test_pipeline_shuffles_fewer_bytes_than_saved_model_size(spark, tmp_path):
    landing_dir, model_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("landing", "models", "progress")
    )
    stores = create_temp_stores(spark)
    topic = create_temp_topic(spark)
    prices = np.random.default_rng(1).uniform(9, 11, 1500).tolist()
    stores.primary_processed.upsert(make_windows_df(spark, history("A", prices)))
    spark.createDataFrame(
        [make_response(1, "A", "10:00", {"09:30": 10.0})], schemas.RESPONSE_SCHEMA
    ).write.parquet(landing_dir)
    responses_df = files.stream_files(spark, landing_dir, schemas.RESPONSE_SCHEMA)
    shuffle_size = measure_shuffle_bytes(
        spark,
        lambda: run_pipeline(
            responses_df, "A", topic, stores, model_dir, checkpoint_dir, AS_OF
        ).toArrow(),
    )
    assert 0 < shuffle_size < files.size_in_bytes(spark, model_dir)


def test_last_per_key_uses_single_max_by_for_composite_ordering(spark, capsys):
    records = [
        ("A", 1, 2, 5.0, 6.0),
        ("A", 2, 1, None, 7.0),
        (None, None, None, 8.0, None),
    ]
    latest_df = last_per_key(
        spark.createDataFrame(records, ["key", "poll", "id", "low", "high"]),
        ["key"],
        ["poll", "id"],
    )
    latest_df.explain()
    assert capsys.readouterr().out.count("partial_max_by") == 1
    assert values(latest_df) == records[1:]
