"""Span-level language identification using script-based candidate filtering and Viterbi decoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    RaggedArray,
    bounded_ranges,
    bounded_slices,
    lengths_to_offsets,
    run_starts,
)
from quotemill.llm.documents import sanitize_text, with_text_columns
from quotemill.llm.scripts import SCRIPTS, ScriptWords, split_script_words

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS

# A language is a candidate for the scripts that make up at least this share of its letters.
_MIN_SCRIPT_SHARE = 0.02

# Cap the per-word penalty for a candidate so that a single name or loanword does not start a new span.
_MAX_EVIDENCE = 6.0
_EXCLUDED_SCORE = -1e4

_LETTERS_PER_BATCH = 1 << 15
_SCORES_PER_BATCH = 8 << 20
_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model, with ``languages`` sorted by training data size in descending order.

    ``gram_scores`` holds the log-probability of each hashed n-gram of up to four letters, and ``candidates``
    flags which languages use each script. Both matrices have one column per language.
    """

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    candidates: np.ndarray

    def word_scores(self, words: ScriptWords) -> np.ndarray:
        """Return the log-likelihood for each language and word, relative to the word's best candidate.

        A word in a script that no language uses scores zero for every language.
        """
        scores = np.empty((len(self.languages), len(words.letters)), np.float32)
        for start, end in bounded_ranges(words.letters.lengths, _LETTERS_PER_BATCH):
            batch = words.letters.rows(start, end)
            letter_scores = sum(
                self.gram_scores.take(ngrams, axis=0) for ngrams in _hash_ngrams(batch)
            )
            scores[:, start:end] = (
                np.add.reduceat(letter_scores, batch.offsets[:-1]).T / _MAX_NGRAM_LENGTH
            )
        is_candidate = self.candidates.T.take(words.scripts, axis=1)
        scores = np.maximum(
            scores - scores.max(axis=0, where=is_candidate, initial=-np.inf),
            -_MAX_EVIDENCE,
        )
        return np.where(
            is_candidate, scores, np.float32(_EXCLUDED_SCORE) * is_candidate.any(axis=0)
        )


def train_language_model(
    docs: DataFrame, label_col: str = "lang", max_languages: int = 256
) -> LanguageModel:
    """Train a model from character n-gram and script counts, grouped by the language in ``label_col``.

    Documents with no language label or no letters are ignored. The model uses about 0.5 MiB per language.
    Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    examples = docs.select(
        F.col(label_col).cast("string").alias("lang"), sanitize_text().alias("text")
    )
    examples = examples.filter(F.col("lang") != UNDETERMINED)
    if examples.select("lang").distinct().count() > max_languages:
        raise ValueError(f"{label_col} holds more than {max_languages} languages")
    partial_counts = examples.mapInArrow(
        _count_features, "lang string, feature long, count long"
    )
    table = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    language_totals = table.group_by("lang").aggregate([("count", "sum")])
    languages = language_totals.sort_by(
        [("count_sum", "descending"), ("lang", "ascending")]
    )["lang"].combine_chunks()
    counts = np.zeros((_NGRAM_BUCKETS + len(SCRIPTS), len(languages)))
    counts[
        table["feature"].to_numpy(), pc.index_in(table["lang"], languages).to_numpy()
    ] = table["count"].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=0)
        for part in (counts[:_NGRAM_BUCKETS], counts[_NGRAM_BUCKETS:])
    )
    # Smooth with the average across languages so that unseen n-grams have a small nonzero probability.
    smoothed = (
        ngram_probs
        + 0.01 * ngram_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        + 1e-12
    )
    gram_scores = np.log(smoothed).astype(np.float32)
    return LanguageModel(
        tuple(languages.to_pylist()), gram_scores, script_shares >= _MIN_SCRIPT_SHARE
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add single-language ``spans``, the primary language ``lang_pred`` and its ``score`` to each document.

    Languages are assigned to words to maximize the total word score, less ``switch_penalty`` per language
    switch. A span covers code points ``[start, end)``; its ``lang`` is ``und`` if no language uses its script.
    The primary language is the one with the most letters, with ties going to the one with more training data.
    The score is its share of the letters multiplied by its probability given the words assigned to it.

    Text with no letters, including null or empty text, gets ``und`` with score 0 and no spans, as does any text
    if the model has no languages. Duplicate rows get identical results, and empty input returns no rows. Extra
    columns are passed through unless their names collide with output columns.
    """
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED,),
            np.zeros((_NGRAM_BUCKETS, 1), np.float32),
            np.zeros((len(SCRIPTS), 1), bool),
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def predict_batch(texts: pa.Array) -> dict:
        return _identify_batch(
            texts, LanguageModel(*broadcast_model.value), switch_penalty
        )

    return with_text_columns(
        docs, predict_batch, _SCHEMA, _SCORES_PER_BATCH // max(len(model.languages), 4)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep documents whose primary language scores at least ``min_score``, and set ``lang`` to that language."""
    predictions = identify_languages(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    accepted = predictions.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return accepted.select(
        F.col("row").withField("lang", F.col("lang_pred")).alias("row")
    ).select("row.*")


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Run Viterbi decoding on a batch of texts. ``scores`` has one row per language and one column per word.

    ``lengths`` is the word count of each text. Columns are first reordered by word position, then by
    descending text length, so that each step operates on a contiguous slice.
    """
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    word_positions = np.arange(scores.shape[1]) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    batch_sizes = np.bincount(word_positions)
    step_offsets = lengths_to_offsets(batch_sizes)
    packed_indices = step_offsets[word_positions] + np.repeat(rank, lengths)
    steps = list(
        zip(
            step_offsets[:-2].tolist(),
            step_offsets[1:-1].tolist(),
            batch_sizes[1:].tolist(),
        )
    )

    path_scores = np.empty_like(scores)
    path_scores[:, packed_indices] = scores
    for prev_start, start, size in steps:
        prev_scores = path_scores[:, prev_start : prev_start + size]
        path_scores[:, start : start + size] += np.maximum(
            prev_scores - prev_scores.max(axis=0), -switch_penalty
        )

    states = path_scores.argmax(axis=0)
    columns = np.arange(path_scores.shape[1])
    is_self_transition = path_scores - path_scores.max(axis=0) >= -switch_penalty
    for prev_start, start, size in reversed(steps):
        next_states = states[start : start + size]
        np.copyto(
            states[prev_start : prev_start + size],
            next_states,
            where=is_self_transition[
                next_states, columns[prev_start : prev_start + size]
            ],
        )
    return states[packed_indices]


def _identify_batch(
    texts: pa.Array, model: LanguageModel, switch_penalty: float
) -> dict:
    words = split_script_words(texts)
    num_texts = len(texts)
    und_index = len(model.languages)
    labels = pa.array([*model.languages, UNDETERMINED])
    text_indices = words.owners
    scores = model.word_scores(words)
    lengths = np.bincount(text_indices, minlength=num_texts)
    states = np.where(
        model.candidates.any(axis=1)[words.scripts],
        viterbi_decode(scores, lengths, switch_penalty),
        und_index,
    )

    letter_counts = np.bincount(
        text_indices * len(labels) + states,
        words.ends - words.starts,
        num_texts * len(labels),
    )
    letter_counts = letter_counts.reshape(num_texts, len(labels))
    primary_lang = letter_counts[:, :und_index].argmax(axis=1)
    primary_share = letter_counts[np.arange(num_texts), primary_lang] / np.maximum(
        letter_counts.sum(axis=1), 1
    )
    is_primary = states == primary_lang[text_indices]
    log_likelihoods = np.stack(
        [np.bincount(text_indices, row * is_primary, num_texts) for row in scores]
    )
    likelihood_ratios = np.exp(log_likelihoods - log_likelihoods.max(axis=0))

    first_words = run_starts(text_indices, states)
    last_words = np.append(first_words, len(states))[1:] - 1
    bounds = [
        pa.array(words.starts[first_words], pa.int32()),
        pa.array(words.ends[last_words], pa.int32()),
    ]
    spans = pa.StructArray.from_arrays(
        [*bounds, labels.take(states[first_words])], ["start", "end", "lang"]
    )
    return {
        "lang_pred": labels.take(np.where(lengths > 0, primary_lang, und_index)),
        "score": primary_share
        * likelihood_ratios[primary_lang, np.arange(num_texts)]
        / likelihood_ratios.sum(axis=0),
        "spans": pa.ListArray.from_arrays(
            lengths_to_offsets(
                np.bincount(text_indices[first_words], minlength=num_texts)
            ),
            spans,
        ),
    }


def _hash_ngrams(letters: RaggedArray) -> Iterator[np.ndarray]:
    """For each length, yield the hash of the n-gram ending at each letter. N-grams never cross word boundaries."""
    codes = letters.values
    hashes = np.zeros_like(codes)
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[letters.offsets[:-1]] = length - 1
        hashes = (
            prev_hashes ^ prev_hashes >> np.uint32(15) ^ codes + np.uint32(1)
        ) * np.uint32(0x9E3779B1)
        yield hashes >> np.uint32(32 - _NGRAM_HASH_BITS)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count hashed n-grams and letters per script for each language. Script feature IDs follow the n-gram buckets."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language in batch["lang"].unique():
            lang_counts = counts.setdefault(
                language.as_py(), np.zeros(_NGRAM_BUCKETS + len(SCRIPTS), np.int64)
            )
            for texts in bounded_slices(
                batch["text"].filter(pc.equal(batch["lang"], language)), 1 << 19
            ):
                words = split_script_words(texts)
                lang_counts[:_NGRAM_BUCKETS] += sum(
                    np.bincount(ngrams, minlength=_NGRAM_BUCKETS)
                    for ngrams in _hash_ngrams(words.letters)
                )
                lang_counts[_NGRAM_BUCKETS:] += np.bincount(
                    words.scripts, words.ends - words.starts, len(SCRIPTS)
                ).astype(np.int64)
    for language, lang_counts in counts.items():
        features = np.flatnonzero(lang_counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "count": lang_counts[features],
            }
        )
