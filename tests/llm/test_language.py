"""Tests for language span detection on synthetic languages, and for Viterbi decoding against brute-force search."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.language import (
    viterbi_decode,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from quotemill.llm.scripts import SCRIPTS, split_script_words
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.rows import column, values


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(200, seed, language), language, "web")
        for language in SYLLABLES
        for seed in range(20)
    ]
    return train_language_model(spark.createDataFrame(rows, DOCUMENT_SCHEMA))


@pytest.mark.parametrize("penalty", [0.0, 0.7, 50.0])
def test_viterbi_decode_matches_brute_force(penalty):
    lengths = np.array([3, 0, 7, 1, 7, 5, 0])
    scores = np.random.default_rng(1).normal(size=(3, lengths.sum()))
    expected = []
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1], axis=1):
        path_scores = {
            path: sum(sequence_scores[state, n] for n, state in enumerate(path))
            - penalty * sum(a != b for a, b in pairwise(path))
            for path in product(range(3), repeat=sequence_scores.shape[1])
        }
        expected += max(path_scores, key=path_scores.get)
    assert viterbi_decode(scores, lengths, penalty).tolist() == expected


def test_splits_words_at_script_boundaries_and_preserves_combining_marks():
    texts = ["😀abc где12", "", "\u0301", "हिन्दी e\u0301日本の"]
    words = split_script_words(pa.array(texts))
    result = [
        (texts[text_index][start:end], SCRIPTS[script_id])
        for text_index, start, end, script_id in zip(
            words.owners, words.starts, words.ends, words.scripts
        )
    ]
    expected = {
        "abc": "Latin",
        "где": "Cyrillic",
        "हिन्दी": "Devanagari",
        "e\u0301": "Latin",
        "日本": "Han",
        "の": "Kana",
    }
    assert result == list(expected.items())


def test_segments_multilingual_text_into_language_spans(spark, model):
    segments = [
        (lang, generate_text(num_words, 99, lang))
        for lang, num_words in [("de", 20), ("en", 90), ("uk", 20), ("ru", 20)]
    ]
    segments.append(("und", "Άγνωστη γραφή."))
    text = " ".join(segment for _, segment in segments)
    row = identify_languages(make_documents_df(spark, [text]), model).first()
    assert [
        (span.lang, text[span.start : span.end] + ".") for span in row.spans
    ] == segments
    english_letter_ratio = sum(map(str.isalpha, segments[1][1])) / sum(
        map(str.isalpha, text)
    )
    assert (row.lang_pred, row.score) == ("en", pytest.approx(english_letter_ratio))


def test_single_foreign_word_starts_span_only_with_zero_penalty_or_different_script(
    spark, model
):
    docs = make_documents_df(
        spark, [f"ththing whouly {word} hating ouly" for word in ("schüßkeit", "ыэъ")]
    )

    def get_span_languages(penalty):
        spans_per_doc = column(
            identify_languages(docs, model, penalty), "spans", by="doc_id"
        )
        return [[span["lang"] for span in spans] for spans in spans_per_doc]

    assert get_span_languages(10.0) == [["en"], ["en", "ru", "en"]]
    assert get_span_languages(0.0) == [["en", "de", "en"], ["en", "ru", "en"]]


def test_filter_keeps_high_scoring_documents_and_corrects_language(spark, model):
    multilingual_text = " ".join(
        generate_text(30, 5, language) for language in ("de", "es", "ru")
    )
    docs = make_documents_df(
        spark,
        [
            generate_text(30, 77, "es"),
            multilingual_text,
            "12 + 3",
            "Άγνωστη γραφή",
            None,
        ],
    ).selectExpr("*", "1 AS score")
    assert values(filter_by_language_score(docs, model)) == [
        (0, generate_text(30, 77, "es"), "es", "web", 1)
    ]


def test_held_out_accuracy_on_recorded_documents(spark, recorded_data, recorded_sql):
    predictions = (
        queries.document_languages(spark, recorded_data).drop("spans").toPandas()
    )
    held_out_docs = predictions[predictions.held_out].merge(
        recorded_sql.table("documents").df()
    )
    assert (
        predictions.score.between(0, 1).all()
        and (held_out_docs.lang_pred == held_out_docs.lang).mean() > 0.99
    )


def test_handles_edge_case_rows(spark, model):
    docs = make_edge_case_documents_df(spark, "score", "spans", "count")
    predictions = values(
        identify_languages(docs, train_language_model(docs)),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert (
        predictions[:3] == [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
        and predictions[3] == predictions[4]
    )
    assert {language for _, language, _ in predictions[3:]} == {"en", "de"}
    assert set(
        column(
            identify_languages(docs, train_language_model(docs.limit(0))), "lang_pred"
        )
    ) == {"und"}
    assert identify_languages(docs.limit(0), model).isEmpty()
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(docs, max_languages=1)
