"""Tests for the physical plan properties that determine whether queries scale on a cluster."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from quotemill.jobs.ingestion import publish_bars
from quotemill.operators import series
from quotemill.operators.joins import skew_safe_join
from quotemill.plans import audits, features, history, ingestion, market, reports
from quotemill.session import overridden
from quotemill.sources import files
from quotemill.sources.topics import FolderTopic
from quotemill.workspace import materialize, new_scratch_path


@pytest.fixture
def plan(spark, recorded_data, capsys):
    """Return a function that captures a query's physical plan with automatic broadcast joins disabled."""

    def explain_query(query):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
        with overridden(spark, settings):
            query(spark, recorded_data).explain()
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (audits.bar_quality_audit, 0),
        (audits.history_gaps, 1),
        (reports.window_aggregate, 1),
        (reports.symbol_report, 1),
        (market.return_volatility, 1),
        (features.train_test_split, 1),
        (features.baseline_score, 1),
    ],
)
def test_query_has_no_redundant_shuffles(plan, query, shuffles):
    assert plan(query).count("Exchange") == shuffles


@pytest.mark.parametrize(
    ("query", "time"),
    [(reports.symbol_report, "window_start"), (reports.ticks_to_report, "timestamp")],
)
def test_lookback_filter_is_pushed_down_and_unused_columns_are_pruned(
    plan, query, time
):
    [scan] = re.findall(r"PushedFilters.*", plan(query))
    assert f"GreaterThanOrEqual({time}" in scan
    assert "window_end" not in scan and "received_at" not in scan


@pytest.mark.parametrize(
    "query",
    [history.range_scan, reports.report_as_of_requests, market.watchlist_correlation],
)
def test_range_and_pair_queries_use_equi_joins(plan, query):
    assert not re.search("Cartesian|NestedLoop|Broadcast|SinglePartition", plan(query))


@pytest.mark.parametrize(
    ("query", "steps"),
    [
        (features.pct_changes, 1),
        (features.training_set, 2),
        (features.train_test_split, 3),
    ],
)
def test_skewed_symbols_are_sorted_in_blocks_with_five_shuffles_per_step(
    plan, tiny_tasks, monkeypatch, query, steps
):
    """The count includes materialized intermediates. Six extra shuffles detect skewed symbols and process the rest."""
    monkeypatch.setattr(
        series, "materialize", lambda df, label: df.explain() or materialize(df, label)
    )
    plans = plan(query)
    assert plans.count("Exchange") == 6 + 5 * steps
    assert len(re.findall(r"Sort \[.*_block.*window_start", plans)) == steps


def test_paired_bars_are_partially_aggregated_before_shuffle(plan):
    downstream_plan = plan(market.watchlist_correlation).partition("Generate inline")[0]
    assert (
        re.search(r"Exchange.*\n.*partial_covar_pop", downstream_plan)
        and downstream_plan.count("Exchange") == 1
    )


def test_bars_are_published_without_a_sort(spark, plan, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "deliver_once", lambda df, *_: df.explain())

    def publish_polled_bars(spark, data_dir):
        publish_bars(
            ingestion.polled_bars(spark, data_dir),
            FolderTopic(spark, str(tmp_path)),
            "bars",
        )
        return spark.range(0)

    assert "monotonically_increasing_id" in (
        plans := plan(publish_polled_bars)
    ) and not re.search("rangepart|Sort ", plans)


def test_skew_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(
    spark, capsys
):
    skewed_df = spark.range(30_000, numPartitions=8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with overridden(spark, settings):
        joined_df = (
            skew_safe_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
            .groupBy("key")
            .agg(F.max("id"), F.max("count"))
        )
        assert (None, 29_997, 10_000) in joined_df.collect()
        joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_top_movers_applies_partial_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit.*Partial", plan(market.top_movers))


def test_filters_do_not_duplicate_json_parsing(plan):
    assert plan(ingestion.intraday_flatten).count("from_json") == 4


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_fake_cluster_session(settings):
        context = SimpleNamespace(
            master="yarn", applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert new_scratch_path(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}), "x"
    ).startswith("hdfs:///shared/q")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_fake_cluster_session({}), "x")
