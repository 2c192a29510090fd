"""Test that sampling probabilities calibrated by raking match the target marginals."""

from __future__ import annotations

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.mixing import (
    DEFAULT_MIX_TARGETS,
    TemperatureSampling,
    calibrate_mix,
    mix_documents,
    mix_report,
)
from quotemill.llm.topics import assign_topics
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_edge_case_documents_df,
    generate_text,
    generate_words,
)
from tests.rows import column, values

TARGETS = {
    "source": {"web": 1, "books": 1},
    "lang": {"en": 0.5, "de": 0.3, None: 0.2},
    "topic": TemperatureSampling(0),
}


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with correlated source, language and topic, so no marginal can be calibrated independently."""
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "if(id % 10 < 7, 'web', 'books') AS source",
        "CASE WHEN id % 20 < 12 THEN 'en' WHEN id % 7 < 4 THEN 'de' END AS lang",
        "CAST(if(id % 5 = 0, 0, id % 3) AS INT) AS topic",
        "id % 101 AS n_tokens",
    )


def test_expected_and_sampled_tokens_match_target_marginals(docs):
    mixed_pdf = (
        calibrate_mix(docs, TARGETS, token_share=0.4)
        .toPandas()
        .fillna({"lang": "none"})
    )
    token_budget = 0.4 * mixed_pdf.n_tokens.sum()
    for dimension, target_shares in {
        "source": [0.5, 0.5],
        "lang": [0.3, 0.5, 0.2],
        "topic": [1 / 3] * 3,
    }.items():
        for weights, tolerance in (
            (mixed_pdf.probability, 1e-5),
            (mixed_pdf.sampled, 0.02),
        ):
            actual_shares = (mixed_pdf.n_tokens * weights).groupby(
                mixed_pdf[dimension]
            ).sum() / token_budget
            assert actual_shares.tolist() == pytest.approx(target_shares, abs=tolerance)


def test_distributed_raking_matches_driver_raking(docs, request):
    def compute_probabilities():
        mixed_df = calibrate_mix(docs, TARGETS, token_share=0.55, max_sweeps=2)
        return [
            row[-1]
            for row in values(mixed_df.select(*TARGETS, "probability").distinct())
        ]

    driver_probabilities = compute_probabilities()
    request.getfixturevalue("tiny_tasks")
    assert compute_probabilities() == pytest.approx(driver_probabilities, rel=1e-12)


def test_sample_depends_on_seed_but_not_partitioning(docs):
    def sample_doc_ids(df, seed):
        return column(
            calibrate_mix(df, {"source": TemperatureSampling(0.5)}, seed=seed).where(
                "sampled"
            ),
            "doc_id",
        )

    assert (
        sample_doc_ids(docs, 1)
        == sample_doc_ids(docs.repartition(5), 1)
        != sample_doc_ids(docs, 2)
    )


def test_rare_category_is_fully_sampled_and_unweighted_category_is_excluded(spark):
    rows = [
        (1, "rare", 10),
        (2, "common", 900),
        (3, "unwanted", 90),
        (4, "common", None),
        (None, "common", -5),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, n_tokens long"
    ).selectExpr("*", "0 AS probability")
    mixed_df = calibrate_mix(
        docs, {"source": {"rare": 1, "common": 1, "absent": 1}}, token_share=0.9
    )
    assert column(mixed_df, "probability", by="doc_id") == pytest.approx(
        [1, 0.5, 0, 0.5, 0.5]
    )


def test_mix_report_shows_categories_below_target(spark):
    rows = [(0, None, 10), *((doc_id, "common", 10) for doc_id in range(1, 100))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n_tokens long")
    targets = {"source": TemperatureSampling(0)}
    mixed_df = calibrate_mix(docs, targets, token_share=0.5)
    sampled_tokens = 10 * mixed_df.where("sampled AND source = 'common'").count()
    assert {
        row.value: tuple(row)
        for row in mix_report(mixed_df, targets, token_share=0.5).collect()
    } == {
        None: ("source", None, 10, 250, 10, 10),
        "common": ("source", "common", 990, 250, pytest.approx(250), sampled_tokens),
    }
    assert mix_report(mixed_df.limit(0), targets).isEmpty()


def test_assign_topics_clusters_by_topic_words_not_language(spark, vocabulary):
    topic_texts = [
        " ".join(generate_words(60, 1, "ru")),
        " ".join(f"{i} price market" for i in range(40)),
    ]
    languages = ["en", "en", "de", "de"] * 10
    rows = [
        (n, f"{generate_text(150, n, lang)} {topic_texts[n % 2]}", lang, "web")
        for n, lang in enumerate(languages)
    ]
    topics = column(
        assign_topics(spark.createDataFrame(rows, DOCUMENT_SCHEMA), vocabulary, 2),
        "topic",
        by="doc_id",
    )
    assert topics in ([0, 1] * 20, [1, 0] * 20)


def test_mix_matches_temperature_targets_on_recorded_data(spark, recorded_data):
    mixed_pdf = queries.calibrated_mix(spark, recorded_data).toPandas()
    for dimension, target in DEFAULT_MIX_TARGETS.items():
        target_weights = mixed_pdf.groupby(dimension).n_tokens.sum() ** target.exponent
        weighted_tokens = (
            (mixed_pdf.n_tokens * mixed_pdf.probability)
            .groupby(mixed_pdf[dimension])
            .sum()
        )
        np.testing.assert_allclose(
            weighted_tokens / weighted_tokens.sum(),
            target_weights / target_weights.sum(),
            atol=0.01,
        )


def test_mix_documents_handles_edge_cases(spark, vocabulary):
    docs = make_edge_case_documents_df(spark, "topic", "sampled", "row_key", "tokens")
    full_sample_df = mix_documents(
        docs,
        vocabulary,
        dict.fromkeys(DEFAULT_MIX_TARGETS, TemperatureSampling(1)),
        token_share=1,
    )
    assert values(full_sample_df) == values(docs.distinct())
    assert mix_documents(docs.limit(0), vocabulary).isEmpty()
