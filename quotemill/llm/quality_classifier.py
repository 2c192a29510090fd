"""Document quality scoring with a k-nearest-neighbours (k-NN) classifier over latent semantic (LSA) embeddings."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    RaggedArray,
    bounded_slices,
    from_binary,
    hash_strings,
    lengths_to_offsets,
    splitmix64,
    split_words,
    to_binary,
    normalize_rows,
)
from quotemill.llm.documents import sanitize_text, with_text_columns
from quotemill.llm.training import sample_labelled_examples

# Feature hashing buckets: word features come first, followed by word-shape features.
_WORD_TERMS, _SHAPE_TERMS = 3072, 1024
_TERMS = _WORD_TERMS + _SHAPE_TERMS

_BATCH_BYTES = 1 << 20
_PRODUCTS_PER_BLOCK = 1 << 21

# Cosine similarities within this tolerance count as ties. It is well above their floating-point error.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnQualityModel:
    """Labelled unit-length embeddings, plus the IDF weights and SVD basis used to embed new texts."""

    term_weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit-length embedding for each text, or a zero vector if it has no words."""
        return normalize_rows(
            _apply_tfidf(term_counts(texts), self.term_weights) @ self.basis
        )

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = max(len(self.labels) - neighbours, 0)
        block_size = max(_PRODUCTS_PER_BLOCK // len(self.labels), 1)
        for start in range(0, len(vectors), block_size):
            cosines = vectors[start : start + block_size] @ self.vectors.T
            cutoffs = np.maximum(
                np.partition(cosines, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
                _TIE_TOLERANCE,
            )
            rows, neighbour_ids = np.nonzero(cosines >= cutoffs[:, None])
            total_weight = np.bincount(rows, cosines[rows, neighbour_ids], len(cosines))
            positive_weight = np.bincount(
                rows,
                cosines[rows, neighbour_ids] * self.labels[neighbour_ids],
                len(cosines),
            )
            np.divide(
                positive_weight,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = 8000,
    dimensions: int = 64,
) -> KnnQualityModel:
    """Train a k-NN model by embedding up to ``max_examples`` labelled documents with TF-IDF and truncated SVD.

    IDF weights are computed over all of ``docs``. ``max_examples`` also limits how much data is collected to
    the driver and broadcast for scoring.
    """
    term_weights = _compute_idf(docs)
    examples = sample_labelled_examples(docs, labels, label_col, max_examples)
    examples = with_text_columns(
        examples, _sparse_counts, "terms binary, counts binary", _BATCH_BYTES
    )
    table = examples.select(
        F.xxhash64("text", "label").alias("order"), "label", "terms", "counts"
    ).toArrow()
    table = table.sort_by("order")

    matrix = np.zeros((len(table), _TERMS), np.float32)
    terms = from_binary(table["terms"], "u2")
    matrix[terms.owners, terms.values] = from_binary(table["counts"], "f4").values
    blocks = np.array_split(matrix, len(matrix) // 512 + 1)
    for block in blocks:
        block[:] = _apply_tfidf(block, term_weights)
    basis = _top_singular_vectors(matrix, dimensions)
    vectors = np.concatenate([normalize_rows(block @ basis) for block in blocks])
    return KnnQualityModel(
        term_weights, basis, vectors, table["label"].to_numpy().astype(np.float64)
    )


def score_quality(
    docs: DataFrame, model: KnnQualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a ``score`` from 0 to 1: the similarity-weighted fraction of a document's neighbours with label 1.

    Uses brute-force search, one block of documents at a time. Examples tied with the k-th neighbour are included.
    A text with no similar example, including null or empty text, gets the mean label, or 0.5 if there are no
    examples. Duplicate rows get the same score, and empty input returns no rows. Other columns are passed
    through, except that an existing ``score`` is replaced.
    """
    if neighbours < 1:
        raise ValueError("a vote needs at least one neighbour")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))

    def score_batch(texts: pa.Array) -> dict:
        local_model = KnnQualityModel(*broadcast_model.value)
        return {"score": local_model.vote(local_model.embed(texts), neighbours)}

    return with_text_columns(docs, score_batch, "score double", _BATCH_BYTES)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Count the hashed terms in each text: words, word shapes and shape bigrams.

    A word shape encodes casing and character class, trailing punctuation, and whether it repeats the previous word.
    """
    vocabulary, words = split_words(texts)
    stripped = pc.ascii_rtrim(vocabulary, string.punctuation)
    word_bytes = from_binary(vocabulary, "u1")
    punct_lengths = np.minimum(
        word_bytes.lengths - pc.binary_length(stripped).to_numpy(), 3
    )
    shapes = punct_lengths * 256 + word_bytes.values[word_bytes.offsets[1:] - 1] * (
        punct_lengths > 0
    )
    for predicate in (
        pc.utf8_is_lower,
        pc.utf8_is_title,
        pc.utf8_is_alpha,
        pc.utf8_is_numeric,
    ):
        shapes = shapes * 2 + predicate(stripped).to_numpy(zero_copy_only=False)

    text_indices = words.owners
    word_ids = words.values
    has_previous = np.diff(text_indices, prepend=-1) == 0
    shapes = (
        shapes[word_ids] * 2 + (has_previous & (word_ids == np.roll(word_ids, 1))) + 1
    )
    bigrams = (np.roll(shapes, 1) * has_previous + 1 << 16) + shapes
    columns = [
        (hash_strings(pc.utf8_lower(stripped)) % _WORD_TERMS)[word_ids],
        *(
            _WORD_TERMS + (splitmix64(terms) & _SHAPE_TERMS - 1)
            for terms in (shapes, bigrams)
        ),
    ]
    flat_indices = np.concatenate(
        [text_indices * _TERMS + column.astype(np.int64) for column in columns]
    )
    counts = np.zeros(len(texts) * _TERMS, np.float32)
    np.add.at(counts, flat_indices, np.float32(1))
    return counts.reshape(len(texts), _TERMS)


def _sparse_counts(texts: pa.Array) -> dict:
    counts = term_counts(texts)
    rows, terms = np.nonzero(counts)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return {
        "terms": to_binary(RaggedArray(terms.astype(np.uint16), offsets)),
        "counts": to_binary(RaggedArray(counts[rows, terms], offsets)),
    }


def _apply_tfidf(counts: np.ndarray, term_weights: np.ndarray) -> np.ndarray:
    """Multiply square-root term counts by IDF, then L2-normalize the word and shape features separately."""
    weighted = np.sqrt(counts) * term_weights
    return np.hstack(
        [
            normalize_rows(weighted[:, :_WORD_TERMS]),
            normalize_rows(weighted[:, _WORD_TERMS:]),
        ]
    )


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_TERMS, np.int64)
        num_docs = 0
        for batch in batches:
            num_docs += len(batch)
            for texts in bounded_slices(batch["text"], _BATCH_BYTES):
                doc_freqs += np.count_nonzero(term_counts(texts), axis=0)
        yield pa.record_batch(
            {
                "term": np.arange(_TERMS),
                "found": doc_freqs,
                "documents": np.full(_TERMS, num_docs),
            }
        )

    counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_doc_freqs, "term long, found long, documents long"
    )
    idf = 1 + F.log((1 + F.sum("documents")) / (1 + F.sum("found")))
    table = counts.groupBy("term").agg(idf.alias("weight")).toArrow()
    weights = np.ones(_TERMS, np.float32)
    weights[table["term"].to_numpy()] = table["weight"].to_numpy()
    return weights


def _top_singular_vectors(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by randomized subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    subspace = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], dimensions + 16), np.float32
    )
    for _ in range(4):
        subspace = np.linalg.qr(matrix.T @ (matrix @ subspace)).Q
    projected = (matrix @ subspace).astype(np.float64)
    return (
        subspace
        @ np.linalg.eigh(projected.T @ projected).eigenvectors[
            :, : -dimensions - 1 : -1
        ]
    )
