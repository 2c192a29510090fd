"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.arrays import bounded_slices
from quotemill.llm.buckets import find_shared_buckets
from quotemill.llm.documents import (
    WHITE_SPACE,
    wrap_with_row_key,
    let,
    row_key,
    sanitize_text,
    with_struct_fields,
)
from quotemill.llm.linking import find_duplicate_members
from quotemill.llm.minhash import MinHashLSH, compute_signatures
from quotemill.llm.shingles import character_shingles
from quotemill.llm.tables import materialize_table, working_tables

_BAND_SAMPLES = 128
_BYTES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class LineDedupSettings:
    """Settings for matching duplicate lines. Lines are split on ``\\n`` and compared without normalization.

    Two lines match if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at least
    ``threshold``; a shorter line is a single shingle. There are no false positives, and exact duplicates are always
    found. For near-duplicates, the false negative probability is at most ``miss`` at the threshold and much lower
    above it. Blank lines and lines shorter than ``min_chars`` are exempt from deduplication.
    """

    shingle_chars: int = 7
    threshold: float = 0.8
    miss: float = 0.005
    min_chars: int = 1


def dedup_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Remove duplicate lines from each document's ``text``, and add ``lines_kept`` and ``lines_removed``.

    One line is kept per connected component of matching lines: the first in the document with the lowest ID.
    Exempt lines are always kept and are excluded from both counts.

    Null text stays null, and a document with all its lines removed is returned with empty text. Duplicate rows
    get the same text. Empty input returns no rows. Extra columns are passed through unless their names collide
    with output columns.
    """
    return _merge_results(
        _rebuild_texts(docs, settings), "text", "lines_kept", "lines_removed"
    )


def drop_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, drop documents left blank, and return only the input columns."""
    return _merge_results(
        _rebuild_texts(docs, settings).filter(F.col("text").rlike(f"[^{WHITE_SPACE}]")),
        "text",
    )


def _find_retained_lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return, per ``row_key``, the ``numbers`` of the lines kept as connected component representatives."""
    shingle_fn = partial(character_shingles, size=settings.shingle_chars)
    similarity = MinHashLSH(
        shingle_fn, settings.threshold, _BAND_SAMPLES, settings.miss
    )
    with working_tables(docs.sparkSession, "line-dedup") as materialize:
        lines_by_hash = _lines(docs, settings).groupBy("digest", "check")
        unique_lines = materialize(
            lines_by_hash.agg(F.min("position").alias("position")).drop("check")
        )
        sorted_docs = docs.sortWithinPartitions("doc_id", "text")
        band_keys_fn = partial(_band_keys, similarity=similarity)
        buckets = materialize(
            find_shared_buckets(
                _lines(sorted_docs, settings),
                band_keys_fn,
                unique_lines.count() * similarity.bands,
            )
        )
        near_duplicates = find_duplicate_members(
            _with_line_text(unique_lines.join(buckets, "digest"), docs),
            similarity,
            materialize,
        )
        retained_by_doc = unique_lines.join(
            near_duplicates, "position", "left_anti"
        ).groupBy("position.row_key")
        return materialize_table(
            retained_by_doc.agg(F.collect_list("position.number").alias("numbers")),
            "staying-lines",
        )


def _lines(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return one row per eligible line. ``digest`` and ``check`` form a 128-bit hash that identifies exact duplicates."""
    numbered_lines = F.posexplode(F.split(sanitize_text(), "\n")).alias(
        "number", "content"
    )
    lines = docs.select(row_key().alias("row_key"), numbered_lines).filter(
        _is_eligible_line(F.col("content"), settings)
    )
    return lines.select(
        F.struct("row_key", "number").alias("position"),
        F.xxhash64("content").alias("digest"),
        F.xxhash64(F.lit(1), "content").alias("check"),
        "content",
    )


def _rebuild_texts(docs: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return each original ``row`` struct with its deduplicated text and its kept and removed line counts."""
    retained_indices = F.coalesce("numbers", F.array().cast("array<int>"))

    def build_result(lines: Column, output_indices: Column) -> Column:
        text = F.concat_ws(
            "\n", F.transform(output_indices, lambda index: lines[index])
        )
        return F.struct(
            F.when(F.col("row.text").isNotNull(), text).alias("text"),
            F.size(retained_indices).alias("lines_kept"),
            (F.size(lines) - F.size(output_indices)).alias("lines_removed"),
        )

    def filter_lines(lines: Column) -> Column:
        exempt_indices = F.array_compact(
            F.transform(
                lines,
                lambda line, index: F.when(~_is_eligible_line(line, settings), index),
            )
        )
        return let(
            F.sort_array(F.concat(retained_indices, exempt_indices)),
            lambda output_indices: build_result(lines, output_indices),
        )

    joined = wrap_with_row_key(docs).join(
        _find_retained_lines(docs, settings), "row_key", "left"
    )
    return with_struct_fields(
        joined, let(F.split(sanitize_text("row.text"), "\n"), filter_lines)
    )


def _merge_results(results: DataFrame, *col_names: str) -> DataFrame:
    row = reduce(
        lambda acc, col_name: acc.withField(col_name, F.col(col_name)),
        col_names,
        F.col("row"),
    )
    return results.select(row.alias("row")).select("row.*")


def _is_eligible_line(line: Column, settings: LineDedupSettings) -> Column:
    return line.rlike(f"[^{WHITE_SPACE}]") & (
        F.substring(line, settings.min_chars, 1) != ""
    )


def _band_keys(lines: pa.Array, similarity: MinHashLSH) -> np.ndarray:
    shingle_batches = map(similarity.shingles, bounded_slices(lines, _BYTES_PER_BATCH))
    return similarity.band_keys(
        np.concatenate(
            [
                compute_signatures(batch, similarity.band_samples)
                for batch in shingle_batches
            ]
        )
    )


def _with_line_text(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each candidate's line text, joining by document so that frequent lines do not become hot keys."""
    candidates_by_doc = candidates.groupBy("position.row_key").agg(
        F.collect_list(F.struct("position", "buckets")).alias("wanted")
    )
    joined = docs.select(row_key().alias("row_key"), "text").join(
        candidates_by_doc, "row_key"
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda candidate: candidate.withField(
                "text", lines[candidate["position"]["number"]]
            ),
        )

    return joined.select(F.inline(let(F.split(sanitize_text(), "\n"), attach_text)))
