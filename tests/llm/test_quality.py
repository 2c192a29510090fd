"""Test line filtering rules on synthetic pages and the k-NN quality classifier against a brute-force reference."""

from __future__ import annotations

import re

import duckdb
import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.arrays import normalize_rows
from quotemill.llm.quality_classifier import (
    KnnQualityModel,
    train_quality_model,
    score_quality,
)
from quotemill.llm.quality_rules import (
    RULES,
    LineRules,
    clean_lines,
    with_text_statistics,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
    generate_words,
)
from tests.rows import column, values

STATISTICS_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
LABEL_SCHEMA = "doc_id long, quality int"


def test_each_rule_removes_matching_lines(spark):
    failed_rule_by_line = {
        "The fee is $5, or 10% of the price.": None,
        'She asked, "Why?" and left': None,
        "": None,
        "これは文です。": None,
        "© 2024 Example. All Rights Reserved.": "boilerplate",
        generate_text(40, 1) + " We changed our privacy policy.": None,
        "Home | News | Contact.": "navigation",
        "Start > Shoes > Boots": "navigation",
        " Read more… ": "navigation",
        "no sentence ends here": "punctuation",
        "BUY!! NOW!! OR!! NEVER.": "punctuation",
        "cheap### pills$$$ here.": "punctuation",
    }
    actual = values(
        clean_lines(make_documents_df(spark, failed_rule_by_line)),
        "doc_id",
        *(f"{rule}_lines" for rule in RULES),
    )
    assert actual == [
        (n, *(int(rule == failed_rule) for rule in RULES))
        for n, failed_rule in enumerate(failed_rule_by_line.values())
    ]
    page = clean_lines(
        make_documents_df(spark, ["\n".join(failed_rule_by_line)])
    ).first()
    assert page.clean_text == "\n".join(
        line for line, failed_rule in failed_rule_by_line.items() if not failed_rule
    )


def test_rejects_documents_exceeding_max_lost_share(spark):
    docs = make_documents_df(spark, ["Yes.\nmenu", "No.\nmenu", "menu", "Fine."])
    actual = values(
        clean_lines(docs, LineRules(max_lost_share=0.5)),
        "doc_id",
        "lost_share",
        "passed",
    )
    assert actual == [(0, 0.5, True), (1, 4 / 7, False), (2, 1, False), (3, 0, True)]


def test_text_statistics_match_sql_on_edge_cases(spark):
    texts = [
        None,
        "",
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "a b\tc\na b c\na b c\n \n \n",
        "😀\xa0<#> |",
    ]
    docs = make_documents_df(
        spark, [*texts, "ab c d a bc d", "x\r\nx\nx\r\n", "a b " * 30_000]
    )
    connection = duckdb.connect().register("documents", docs.toArrow())
    sql = f"SELECT {', '.join(STATISTICS_COLUMNS)} FROM ({queries.TEXT_STATISTICS_SQL})"
    assert_matches_sql(
        with_text_statistics(docs).select(*STATISTICS_COLUMNS), connection, sql
    )


def test_rules_agree_with_quality_labels_on_recorded_data(
    spark, recorded_data, recorded_sql
):
    rule_results = queries.rule_verdicts(spark, recorded_data).toArrow()
    assert_matches_sql(
        rule_results.select([*STATISTICS_COLUMNS, "base_failed"]),
        recorded_sql,
        queries.TEXT_STATISTICS_SQL,
    )
    labeled_pdf = rule_results.to_pandas().merge(recorded_sql.table("labels").df())
    assert (
        labeled_pdf.kept == ((labeled_pdf.quality == 1) & ~labeled_pdf.base_failed)
    ).mean() > 0.99


def test_rules_handle_edge_cases_without_python_udfs_or_shuffle(spark, capsys):
    docs = make_edge_case_documents_df(spark, "passed", "n_words", "line")
    cleaned_df = clean_lines(with_text_statistics(docs))
    assert column(cleaned_df, "passed", by="doc_id") == [False] * 3 + [True] * (
        len(EDGE_CASE_ROWS) - 3
    )
    assert (
        set(column(cleaned_df, "line")) == {"extra"}
        and clean_lines(docs.limit(0)).isEmpty()
    )
    cleaned_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_blockwise_knn_vote_matches_brute_force_including_ties():
    rng = np.random.default_rng(0)
    train_vectors = normalize_rows(rng.normal(size=(1500, 8))).repeat(2, axis=0)
    labels = rng.integers(2, size=3000).astype(float)
    query_vectors = normalize_rows(rng.normal(size=(1500, 8)))
    expected = []
    for vector in query_vectors:
        similarities = (train_vectors * vector).sum(axis=1)
        nearest_indices = np.argsort(similarities)[-6:]
        expected.append(
            np.average(labels[nearest_indices], weights=similarities[nearest_indices])
        )
    assert KnnQualityModel(np.ones(1), np.ones((1, 8)), train_vectors, labels).vote(
        query_vectors, 5
    ) == pytest.approx(expected)


def test_quality_classifier_generalizes_to_unseen_language(spark):
    def make_text(doc_id, language):
        words = generate_words(80, doc_id, language)
        low_quality_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(word for word in words[:9] for _ in range(9)),
        ]
        return (
            generate_text(80, doc_id, language)
            if doc_id % 2
            else low_quality_texts[doc_id % 3]
        )

    docs = make_documents_df(
        spark,
        [make_text(doc_id, "en" if doc_id < 150 else "es") for doc_id in range(180)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(150)], LABEL_SCHEMA
    )
    model = train_quality_model(docs, labels_df, max_examples=120)
    assert len(model.labels) == 120
    scores = column(score_quality(docs, model), "score", by="doc_id")
    assert [round(score) for score in scores[150:]] == [0, 1] * 15


def test_quality_classifier_holdout_accuracy_on_recorded_data(
    spark, recorded_data, recorded_sql
):
    scores_pdf = queries.quality_scores(spark, recorded_data).toPandas()
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        recorded_sql.table("labels").df()
    )
    assert (
        scores_pdf.score.between(0, 1).all()
        and (holdout_pdf.predicted == holdout_pdf.quality).mean() > 0.95
    )


def test_quality_classifier_handles_edge_cases(spark):
    docs = make_edge_case_documents_df(spark, "score", "label", "terms")
    labels_df = spark.createDataFrame(
        [(1, 0), (3, 0), (4, 1), (4, 1), (6, 0), (None, 1), (5, None)], LABEL_SCHEMA
    )
    scores = column(
        score_quality(docs, train_quality_model(docs, labels_df), neighbours=1),
        "score",
        by="doc_id",
    )
    assert scores[:5] == [0.25, 0.25, 0.25, 1, 1] and scores[7] == 0
    empty_model = train_quality_model(docs.limit(0), labels_df)
    assert set(column(score_quality(docs, empty_model), "score")) == {0.5}
    assert score_quality(docs.limit(0), empty_model).isEmpty()
