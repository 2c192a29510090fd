"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotemill.llm.tables import materialize_table, working_tables
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SYLLABLES,
    generate_text,
)
from tests.rows import column, values


def test_each_stage_outputs_expected_documents(spark):
    boilerplate = "This made-up notice is on every page."
    near_duplicate = generate_text(200, 100).upper().replace(" ", "\t")
    clean_rows = [
        (
            n,
            f"{generate_text(200, n)}\n{boilerplate}",
            "en",
            "web" if n % 4 else "books",
        )
        for n in range(100, 160)
    ]
    bad_rows = [
        (200, "12345 !!!", "en", "web"),
        (201, clean_rows[1][1], "en", "web"),
        (202, near_duplicate, None, "web"),
    ]
    rows = [
        *(row for row in EDGE_CASE_ROWS if row[1] != LONG_TEXT),
        (6, generate_text(5000, 6), "en", "web"),
        *clean_rows,
        *bad_rows,
    ]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize_table(stage(spark, docs, "unused"), name)
        stage_outputs.append(docs)

    lang_filtered_ids, line_deduped_ids, near_deduped_ids, mixed_ids = (
        set(column(df, "doc_id")) for df in stage_outputs[:4]
    )
    assert lang_filtered_ids >= {
        *range(100, 160),
        201,
        202,
    } and not lang_filtered_ids & {1, 2, 3, 200}
    assert (
        lang_filtered_ids - line_deduped_ids,
        line_deduped_ids - near_deduped_ids,
    ) == ({201}, {202})
    assert values(
        stage_outputs[1].filter(F.col("text").contains(boilerplate)),
        "doc_id",
        "n_chars",
    ) == [(100, len(clean_rows[0][1]))]
    assert set() < mixed_ids < near_deduped_ids
    assert (
        set(column(docs.select(F.explode("doc_ids").alias("doc_id")), "doc_id"))
        == mixed_ids
    )


def test_language_with_single_document_is_learned_regardless_of_doc_id(spark):
    rows = [
        (doc_id, generate_text(200, doc_id, lang), lang, "web")
        for doc_id, lang in enumerate(SYLLABLES)
    ]
    filtered_df = corpus_pipeline.identify_language(
        spark, spark.createDataFrame(rows, DOCUMENT_SCHEMA), "unused"
    )
    assert values(filtered_df) == rows


def test_empty_input_produces_no_sequences(spark, tmp_path):
    spark.createDataFrame([], f"{DOCUMENT_SCHEMA}, n_chars long").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_working_tables_use_checkpoint_dir_and_are_cleaned_up_on_failure(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(InterruptedError), working_tables(
        spark, "doomed"
    ) as materialize:
        assert materialize(spark.range(3)).count() == 3 and list(
            checkpoint_dir.glob("*/doomed-*/*/*.parquet")
        )
        raise InterruptedError
    assert not list(checkpoint_dir.glob("*/doomed-*"))
