"""Compute the token counts and topics required for data mixing when a corpus does not provide them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import (
    RaggedArray,
    matrix_from_binary,
    splitmix64,
    to_binary,
    normalize_rows,
)
from quotemill.llm.documents import row_key, with_text_columns
from quotemill.llm.tables import materialize_table
from quotemill.llm.tokens import TOKENIZE_BATCH_BYTES, TokenizerSettings

_TOKEN_COLUMNS = 2048
_DIMENSIONS = 64
_LANGUAGE_SLOTS = 1024

# Vectors are quantized to integers at this scale so their sums do not depend on aggregation order.
_QUANTIZATION_SCALE = 127

Labeller = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def assign_topics(
    docs: DataFrame,
    tokenizer: TokenizerSettings,
    num_topics: int = 8,
    num_iterations: int = 4,
) -> DataFrame:
    """Return ``row_key``, ``doc_id``, ``source``, ``lang``, ``n_tokens`` and a zero-based ``topic`` per document.

    Documents are clustered by vocabulary using ``num_iterations`` of spherical k-means over the whole corpus.
    Each vector is a random projection of the document's token counts, centred on its language's mean so that
    the clusters do not simply reproduce the languages. Null or empty text counts as one token, the EOS id.
    """
    encode = tokenizer.encoder(docs.sparkSession)

    def embed_batch(texts: pa.Array) -> dict:
        ids = encode(texts)
        return {"n_tokens": ids.lengths, "vector": to_binary(_project_tokens(ids))}

    language_slot = F.pmod(F.xxhash64("lang"), F.lit(_LANGUAGE_SLOTS)).alias("slot")
    keyed_df = docs.select(
        row_key().alias("row_key"), "doc_id", "source", "lang", language_slot, "text"
    )
    features = with_text_columns(
        keyed_df, embed_batch, "n_tokens long, vector binary", TOKENIZE_BATCH_BYTES
    )
    features = materialize_table(features.drop("text"), "described")

    language_means = _compute_group_means(
        features, lambda slots, vectors: (slots, vectors), _LANGUAGE_SLOTS
    )
    centroids = _random_sign_matrix(num_topics, seed=2)
    for _ in range(num_iterations):
        centroids = normalize_rows(
            _compute_group_means(
                features, _make_centroid_labeller(language_means, centroids), num_topics
            )
        )
    labeller = _make_centroid_labeller(language_means, centroids)

    @F.arrow_udf("int")
    def predict_topic(slots: pa.Array, vectors: pa.Array) -> pa.Array:
        return pa.array(
            labeller(slots.to_numpy(), matrix_from_binary(vectors, "i1"))[0], pa.int32()
        )

    return features.withColumn("topic", predict_topic("slot", "vector")).drop(
        "slot", "vector"
    )


def _random_sign_matrix(num_rows: int, seed: int) -> np.ndarray:
    bits = splitmix64(np.arange(num_rows * _DIMENSIONS) + (seed << 32)) & np.uint64(1)
    return bits.reshape(num_rows, _DIMENSIONS) * 2.0 - 1


def _project_tokens(ids: RaggedArray) -> np.ndarray:
    counts = np.stack(
        [
            np.bincount(ids.row(i) % _TOKEN_COLUMNS, minlength=_TOKEN_COLUMNS)
            for i in range(len(ids))
        ]
    )
    return np.rint(
        _QUANTIZATION_SCALE
        * normalize_rows(np.sqrt(counts) @ _random_sign_matrix(_TOKEN_COLUMNS, seed=1))
    ).astype(np.int8)


def _make_centroid_labeller(
    language_means: np.ndarray, centroids: np.ndarray
) -> Labeller:
    def assign_clusters(
        slots: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        centred_vectors = np.rint(
            _QUANTIZATION_SCALE * normalize_rows(vectors - language_means[slots])
        )
        return (centred_vectors @ np.rint(_QUANTIZATION_SCALE * centroids).T).argmax(
            axis=1
        ), centred_vectors

    return assign_clusters


def _compute_group_means(
    features: DataFrame, labeller: Labeller, num_groups: int
) -> np.ndarray:
    """Compute the per-group mean of the vectors returned by ``labeller``. Empty groups get a zero vector."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_groups, _DIMENSIONS + 1), np.int64)
        for batch in batches:
            labels, vectors = labeller(
                batch["slot"].to_numpy(), matrix_from_binary(batch["vector"], "i1")
            )
            np.add.at(
                totals,
                labels,
                np.column_stack([vectors, np.ones(len(batch))]).astype(np.int64),
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    partial_sums = features.select("slot", "vector").mapInArrow(
        sum_partition, "cell long, total long"
    )
    table = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((num_groups, _DIMENSIONS + 1))
    totals.ravel()[table["cell"].to_numpy()] = table["total"].to_numpy()
    return totals[:, :-1] / np.maximum(totals[:, -1:], 1)
