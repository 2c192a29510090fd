"""Near-duplicate detection using MinHash LSH candidates, an odd-sketch prefilter and exact Jaccard verification."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import matrix_from_binary, to_binary
from quotemill.llm.buckets import find_shared_buckets
from quotemill.llm.documents import (
    filter_by_row_keys,
    row_key,
    sanitize_text,
    with_text_columns,
)
from quotemill.llm.linking import find_duplicate_members
from quotemill.llm.minhash import SKETCH_SAMPLES, MinHashLSH, compute_signatures
from quotemill.llm.shingles import unique_shingles, word_shingles
from quotemill.llm.tables import materialize_table, working_tables

# The two halves of a 128-bit hash of a document's shingle set.
_FINGERPRINT_COLUMNS = ["digest", "check"]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Each document is represented by its set of ``shingle_words``-word shingles, with ASCII letters lowercased; a
    shorter text forms a single shingle. Documents are linked if their Jaccard similarity is at least
    ``threshold``. ``component_id`` is the minimum id in the connected component and identifies the kept document.
    There are no false positives. The false negative rate is about ``miss_probability`` for pairs exactly at the
    threshold, and much lower above it.

    Texts that are null or contain no words have no shingles and match nothing. Duplicate input rows each produce
    an output row with the same result. A row with a null id is kept only if its component has no other. Empty
    input returns no rows, and extra columns are ignored.
    """
    return _find_components(docs, shingle_words, threshold, miss_probability).drop(
        "row_key"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
) -> DataFrame:
    """Keep one document per component found by ``find_near_duplicates``, preserving all columns."""
    return filter_by_row_keys(
        docs,
        _find_components(docs, shingle_words, threshold, miss_probability).filter(
            "kept"
        ),
    )


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float, miss_probability: float
) -> DataFrame:
    similarity = MinHashLSH(
        partial(word_shingles, size=shingle_words),
        threshold,
        SKETCH_SAMPLES,
        miss_probability,
    )
    texts = docs.select(row_key().alias("position"), sanitize_text().alias("text"))
    with working_tables(docs.sparkSession, "near-dedup") as materialize:
        schema = "n_shingles long, digest long, check long, content binary"
        fingerprints = materialize(
            with_text_columns(
                texts, partial(_compute_fingerprints, similarity=similarity), schema
            ).drop("text")
        )

        # Deduplicate identical shingle sets first so that exact copies add no matching cost.
        non_empty = fingerprints.filter("n_shingles > 0")
        distinct_sets = materialize(
            non_empty.groupBy(*_FINGERPRINT_COLUMNS).agg(
                F.min("position").alias("position")
            )
        )
        buckets = find_shared_buckets(
            non_empty,
            partial(matrix_from_binary, dtype="u8"),
            distinct_sets.count() * similarity.bands,
        )
        duplicates = find_duplicate_members(
            distinct_sets.join(buckets, "digest").join(texts, "position"),
            similarity,
            materialize,
        )

        leader = F.coalesce("leader", "position")
        leaders = distinct_sets.join(duplicates, "position", "left").select(
            *_FINGERPRINT_COLUMNS, leader.alias("leader")
        )
        components = fingerprints.join(leaders, _FINGERPRINT_COLUMNS, "left").select(
            F.col("position").alias("row_key"),
            "position.doc_id",
            "n_shingles",
            leader["doc_id"].alias("component_id"),
            (leader == F.col("position")).alias("kept"),
        )
        return materialize_table(components, "near-duplicates")


def _compute_fingerprints(texts: pa.Array, similarity: MinHashLSH) -> dict:
    shingles = similarity.shingles(texts)
    shingle_sets = [unique_shingles(shingles.row(row)) for row in range(len(shingles))]
    hash_halves = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    ).reshape(-1, 2)
    return {
        "n_shingles": [len(shingle_set) for shingle_set in shingle_sets],
        "digest": hash_halves[:, 0],
        "check": hash_halves[:, 1],
        "content": to_binary(
            similarity.band_keys(compute_signatures(shingles, similarity.band_samples))
        ),
    }
