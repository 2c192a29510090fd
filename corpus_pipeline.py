"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages except the
last preserve their input columns. The first stage drops rows whose text is null, empty or contains no letters.
Null ids, languages and sources pass through every stage. Duplicate rows are removed by the third stage, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.language import filter_by_language_score, train_language_model
from quotemill.llm.line_dedup import drop_duplicate_lines
from quotemill.llm.mixing import mix_documents
from quotemill.llm.near_dedup import drop_near_duplicates
from quotemill.llm.packing import pack_documents
from quotemill.llm.queries import load_word_tokenizer
from quotemill.llm.tables import read_corpus_table, materialize_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the corpus, keep documents with a dominant language, and set ``lang`` to it."""
    return filter_by_language_score(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, drop documents with no remaining lines, and recompute ``n_chars``."""
    return drop_duplicate_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the tokens, downweighting large sources, languages and topics in favor of small ones."""
    return mix_documents(docs, load_word_tokenizer())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of length 4096, each with the ids of its source documents."""
    return pack_documents(docs, load_word_tokenizer())


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet``, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), name)
    return docs
