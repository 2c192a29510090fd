"""Score toxicity with a weighted lexicon, and train the lexicon on labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import with_text_columns
from quotemill.llm.folding import normalize_words
from quotemill.llm.lexicon import (
    CLEAN_LOG_ODDS,
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
    pattern_of,
)
from quotemill.llm.tables import working_tables
from quotemill.llm.training import sample_labelled_examples

_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 40
_TERMS_PER_FLUSH = 500_000

# Candidate term thresholds: the number of toxic examples containing it, and its lift (toxic rate / clean rate).
_MIN_EXAMPLES, _MIN_LIFT = 2, 4.0

# L1 penalty added to the log-loss for each unit a weight deviates from its prior.
_REGULARIZATION = 0.5
_FIT_STEPS = 600


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``matches`` map of counts per matched term.

    The weights of all matches outside exception phrases are summed, scaled down by text length and converted to
    a probability. A text with no matches, including null or empty text, scores about 0.02. Scores depend only on
    the text, so duplicate rows get the same score and empty input returns no rows. Other columns are passed
    through unless their names collide with an output column.
    """
    terms = list(lexicon.weights)
    weights = list(lexicon.weights.values())
    matcher = LexiconMatcher(terms, lexicon.exceptions)

    def score_batch(texts: pa.Array) -> dict:
        matches = [matcher.matches(text) for text in texts.to_pylist()]
        raw_scores = [
            length_scale * sum(weights[term] * n for term, n in counts.items())
            for counts, length_scale in matches
        ]
        return {
            "score": _toxicity_probability(np.array(raw_scores)),
            "matches": [
                [(terms[term], n) for term, n in counts.items()]
                for counts, _ in matches
            ],
        }

    return with_text_columns(
        docs, score_batch, "score double, matches map<string, int>"
    )


def train_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    base: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 30_000,
    max_new_terms: int = 4096,
) -> Lexicon:
    """Extend and reweight the ``base`` lexicon by training on up to ``max_examples`` labelled documents.

    Words and stems that are much more frequent in toxic examples become candidate terms. Weights are then fitted
    by logistic regression on the matches, with an L1 penalty on deviations from ``base``. The penalty excludes the
    many terms that only co-occur with toxic ones. With no labels, the result equals ``base``.
    """
    with working_tables(docs.sparkSession, "lexicon") as materialize:
        examples = materialize(
            sample_labelled_examples(docs, labels, label_col, max_examples)
        )
        base_patterns = set(map(pattern_of, base.weights))
        terms = [
            *base.weights,
            *(
                t
                for t in _select_candidate_terms(examples, max_new_terms)
                if pattern_of(t) not in base_patterns
            ),
        ]
        matcher = LexiconMatcher(terms, base.exceptions)

        def extract_features(texts: pa.Array) -> dict:
            matches = [matcher.matches(text) for text in texts.to_pylist()]
            return {
                "terms": [list(counts) for counts, _ in matches],
                "values": [
                    [length_scale * n for n in counts.values()]
                    for counts, length_scale in matches
                ],
            }

        features = with_text_columns(
            examples, extract_features, "terms array<int>, values array<double>"
        )
        table = features.select(
            F.xxhash64("text", "label").alias("order"), "label", "terms", "values"
        ).toArrow()
    prior = np.array([base.weights.get(term, 0.0) for term in terms])
    weights = _fit_weights(table.sort_by("order"), prior)
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        base.exceptions,
    )


def _toxicity_probability(raw_scores: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh((CLEAN_LOG_ODDS + raw_scores) / 2)


def _select_candidate_terms(examples: DataFrame, limit: int) -> list[str]:
    class_counts = Counter(dict(examples.groupBy("label").count().collect()))
    if not class_counts[0] or not class_counts[1]:
        return []
    partial_counts = examples.mapInArrow(
        _count_terms, "term string, label int, examples long"
    )
    clean_count, toxic_count = (
        F.sum(F.when(F.col("label") == label, F.col("examples")).otherwise(0))
        for label in (0, 1)
    )
    lift = (toxic_count / class_counts[1]) / ((clean_count + 0.5) / class_counts[0])
    term_stats = partial_counts.groupBy("term").agg(
        toxic_count.alias("toxic"), lift.alias("lift")
    )
    candidates = term_stats.filter(
        (F.col("toxic") >= _MIN_EXAMPLES) & (F.col("lift") >= _MIN_LIFT)
    )
    return [
        row.term
        for row in candidates.orderBy(-F.col("toxic") * F.log("lift"), "term")
        .limit(limit)
        .collect()
    ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial document frequencies for each word and stem, by label."""
    counts = [Counter(), Counter()]

    def flush_counts(label: int) -> pa.RecordBatch:
        terms, counts[label] = counts[label], Counter()
        return pa.record_batch(
            {
                "term": pa.array(terms, pa.string()),
                "label": np.full(len(terms), label, np.int32),
                "examples": np.fromiter(terms.values(), np.int64),
            }
        )

    for batch in batches:
        for text, label in zip(batch["text"], batch["label"].to_pylist()):
            words = set(normalize_words(text.as_py()))
            counts[label].update(
                word for word in words if len(word) <= _MAX_TERM_LENGTH
            )
            counts[label].update(
                {
                    f"{word[:n]}*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
            )
            if len(counts[label]) >= _TERMS_PER_FLUSH:
                yield flush_counts(label)
    yield from map(flush_counts, (0, 1))


def _fit_weights(examples: pa.Table, prior: np.ndarray) -> np.ndarray:
    """Fit non-negative weights with FISTA, minimizing log-loss plus an L1 penalty on deviations from ``prior``."""
    matched_terms = examples["terms"].combine_chunks()
    rows = matched_terms.value_parent_indices().to_numpy()
    terms = matched_terms.flatten().to_numpy()
    values = examples["values"].combine_chunks().flatten().to_numpy()
    labels = examples["label"].to_numpy()

    # Row sums of the worst-case Hessian bound the curvature, giving a safe step size for each weight.
    curvature = (
        np.bincount(terms, values * np.bincount(rows, values)[rows], len(prior)) / 4
    )
    step_size = 1 / np.maximum(curvature, 1e-9)
    weights = lookahead = prior
    for iteration in range(_FIT_STEPS):
        errors = (
            _toxicity_probability(
                np.bincount(rows, values * lookahead[terms], len(labels))
            )
            - labels
        )
        delta = (
            lookahead
            - step_size * np.bincount(terms, values * errors[rows], len(prior))
            - prior
        )
        new_weights = np.maximum(
            prior
            + np.sign(delta)
            * np.maximum(np.abs(delta) - step_size * _REGULARIZATION, 0),
            0,
        )
        weights, lookahead = new_weights, new_weights + iteration / (iteration + 3) * (
            new_weights - weights
        )
    return weights
