"""Test text normalization, lexicon matching and lexicon training. The insults and obfuscations are synthetic."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import queries
from quotemill.llm.folding import normalize_words
from quotemill.llm.lexicon import (
    CLEAN_LOG_ODDS,
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
)
from quotemill.llm.toxicity import train_lexicon, score_toxicity
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.rows import column

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text",
    [
        "Idiots!!",
        "1D10T5",
        "id!ot$",
        "іdіоtѕ",
        "ΙDΙΟΤS",
        "ｉｄｉｏｔｓ",
        "𝐢𝐝𝐢𝐨𝐭𝐬",
        "id\u200biots",
        "(|diots$$$)",
    ],
)
def test_normalizes_obfuscated_words(text):
    assert normalize_words(text) == ["idiots"]


def test_numbers_and_punctuation_are_not_treated_as_leetspeak():
    assert normalize_words("Room 455! a$$ | 1oser") == [
        "room",
        "455",
        "ass",
        *normalize_words("loser"),
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(["a", "ab", "abc", "b", "c"]), max_size=12))
def test_lexicon_matcher_agrees_with_brute_force_scan(words):
    terms = ["a", "ab*", "a b", "c c", "b a*"]
    exceptions = ["b a", "c ab*"]

    def find_spans(pattern):
        *leading, last = pattern.split()
        for start in range(len(words) - len(leading)):
            word = words[start + len(leading)]
            last_word_matches = (
                word.startswith(last[:-1]) if last.endswith("*") else word == last
            )
            if words[start : start + len(leading)] == leading and last_word_matches:
                yield set(range(start, start + len(leading) + 1))

    exception_spans = [span for phrase in exceptions for span in find_spans(phrase)]
    expected = [
        sum(
            not any(span <= other for other in exception_spans)
            for span in find_spans(term)
        )
        for term in terms
    ]
    counts, _ = LexiconMatcher(terms, exceptions).matches(" ".join(words))
    assert [counts[term_index] for term_index in range(len(terms))] == expected


def test_matching_ignores_accents_only_for_unaccented_terms():
    assert LexiconMatcher(["idiot", "pâté"], []).matches("ídíöt pâté pate pâte")[0] == {
        0: 1,
        1: 1,
    }


def test_scores_decrease_with_length_and_ignore_exception_phrases(spark):
    texts = [
        "You m0r0n!",
        "You m0r0n! " + generate_text(2000, 1),
        "Put the pond scum in the trash cans.",
        "An oxymoron.",
    ]
    short_score, long_score, exception_score, clean_score = column(
        score_toxicity(make_documents_df(spark, texts)), "score", by="doc_id"
    )
    assert short_score == pytest.approx(
        1 / (1 + math.exp(-CLEAN_LOG_ODDS - 5 / math.sqrt(1.02)))
    )
    assert short_score > 0.5 > long_score > exception_score == clean_score


def test_train_lexicon_learns_new_stems_and_downweights_benign_terms(spark):
    def make_text(doc_id):
        suffix = (
            f"zorgb{'aeiou'[doc_id % 5]}k zorgb{'xyz'[doc_id % 3]}"
            if doc_id % 4 == 0
            else "trash trash trash"
        )
        return f"{generate_text(60, doc_id)} {suffix}"

    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)], LABEL_SCHEMA
    )
    lexicon = train_lexicon(
        make_documents_df(spark, map(make_text, range(200))),
        labels_df,
        max_examples=150,
    )
    unseen_texts = [
        f"{generate_text(60, 900)} {suffix}"
        for suffix in ("Z0RGBling zorgbish", "trash trash", "idiot scum", "")
    ]
    scores = column(
        score_toxicity(make_documents_df(spark, unseen_texts), lexicon),
        "score",
        by="doc_id",
    )
    assert [score >= 0.5 for score in scores] == [True, False, True, False]


def test_toxicity_holdout_accuracy_on_recorded_data(spark, recorded_data, recorded_sql):
    scores_pdf = queries.toxicity_scores(spark, recorded_data).toPandas()
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        recorded_sql.table("labels").df()
    )
    assert len(scores_pdf) == len(recorded_sql.table("documents"))
    assert (
        holdout_pdf.predicted[holdout_pdf.toxic == 1].mean() >= 0.8
        and holdout_pdf.predicted[holdout_pdf.toxic == 0].mean() <= 0.02
    )


def test_toxicity_training_and_scoring_handle_edge_cases(spark):
    docs = make_edge_case_documents_df(spark, "score", "label")
    labels_df = spark.createDataFrame(
        [(None, 1), (4, None), (5, 3), (99, 1)], LABEL_SCHEMA
    )
    assert (
        train_lexicon(docs, labels_df)
        == train_lexicon(docs.limit(0), labels_df.limit(0))
        == ENGLISH_LEXICON
    )
    assert column(score_toxicity(docs), "score") == [
        pytest.approx(0.018, abs=0.001)
    ] * len(EDGE_CASE_ROWS)
    assert score_toxicity(
        make_documents_df(spark, [LONG_TEXT + " scum"])
    ).first().matches == {"scum": 1}
    assert score_toxicity(docs, Lexicon({})).where("score > 0.02").isEmpty()
    assert score_toxicity(docs.limit(0)).isEmpty()
