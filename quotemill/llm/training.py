"""Labelled training examples for the classifiers, and fold assignment for holding out documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import sanitize_text


def document_fold(num_folds: int) -> Column:
    """Return a document's fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` documents, sampled by id hash.

    Only labels of 0 or 1 whose id appears in ``docs`` are used. Examples are deduplicated by text and label so
    that a heavily duplicated document is not overweighted. A text with both labels yields one example per label.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return examples.select(sanitize_text().alias("text"), "label").distinct()
