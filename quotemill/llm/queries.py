"""Predefined queries over a directory containing ``documents.parquet`` and ``labels.parquet``.

Each query applies one operator to the whole table. Where the result can be expressed in plain SQL, a ``*_SQL``
constant next to the query provides a DuckDB reference implementation that the tests compare against.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.exact_dedup import find_exact_duplicates, normalised_text
from quotemill.llm.language import identify_languages, train_language_model
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.mixing import calibrate_mix
from quotemill.llm.near_dedup import find_near_duplicates
from quotemill.llm.packing import chunk_documents, assign_chunks
from quotemill.llm.quality_classifier import train_quality_model, score_quality
from quotemill.llm.quality_rules import clean_lines, with_text_statistics
from quotemill.llm.tables import read_corpus_table
from quotemill.llm.tokens import TokenizerSettings
from quotemill.llm.topics import assign_topics
from quotemill.llm.toxicity import train_lexicon, score_toxicity
from quotemill.llm.training import document_fold


def load_word_tokenizer(tokenizer_dir: str | None = None) -> TokenizerSettings:
    """Return settings for ``word_bpe_49k.json`` in ``tokenizer_dir`` (default ``$TOKENIZER_DIR``), with EOS id 2."""
    return TokenizerSettings(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4096-token sequences and return each chunk's position and token id checksum."""
    chunks = chunk_documents(
        _read_documents(spark, data_dir), load_word_tokenizer(tokenizer_dir)
    )
    return assign_chunks(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with one fifth of the labels held out."""
    docs = _read_documents(spark, data_dir)
    return _threshold_scores(
        score_toxicity(
            docs, train_lexicon(docs, _read_training_labels(spark, data_dir))
        ),
        threshold=0.5,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a k-NN model trained with one fifth of the labels held out."""
    docs = _read_documents(spark, data_dir)
    return _threshold_scores(
        score_quality(
            docs, train_quality_model(docs, _read_training_labels(spark, data_dir))
        ),
        threshold=0.3,
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group. The SHA-256 digest is informational, not the grouping key."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", "text", F.sha2(normalised_text(), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised FROM documents)
WINDOW same AS (PARTITION BY normalised)
"""


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the length, repetition and line-cleaning filters."""
    cleaned_df = clean_lines(
        with_text_statistics(_read_documents(spark, data_dir).select("doc_id", "text"))
    )
    base_failed = (F.col("n_words") < 50) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    return cleaned_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & F.col("passed")).alias("kept"),
        *("boilerplate_lines", "navigation_lines", "punctuation_lines", "lost_share"),
    )


TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER along || ' ' || lead(word, 2) OVER along AS run
    FROM words WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeat_words
    FROM (SELECT * FROM runs WHERE run IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
         range(3) AS steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeat_words, 0) AS n_repeat_words,
       len(words) < 50 OR 2 * coalesce(n_repeat_words, 0) > len(words) AS base_failed
FROM texts LEFT JOIN repeated USING (doc_id)
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line anywhere in the corpus."""
    return dedup_lines(_read_documents(spark, data_dir).select("doc_id", "text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language spans, holding out a third of the corpus from training."""
    docs = _read_documents(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~_is_language_holdout()))
    )
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "spans",
    )


def calibrated_mix(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's sampling probability and outcome in a mix rebalanced by source, language and topic."""
    topics_df = assign_topics(
        _read_documents(spark, data_dir), load_word_tokenizer(tokenizer_dir)
    )
    return calibrate_mix(topics_df.drop("row_key"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking texts with 3-word shingle Jaccard similarity >= 0.85."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.85
    )


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER along, lead(word, 2) OVER along) AS shingle
    FROM (SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(total - 2, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    WHERE 100 * least(a.size, b.size) >= 85 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = min(other) AS kept
FROM reached GROUP BY doc_id
"""


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_language_holdout() -> Column:
    return document_fold(3) == 1


def _is_label_holdout() -> Column:
    return document_fold(5) == 0


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_label_holdout())


def _threshold_scores(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id",
        _is_label_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )
