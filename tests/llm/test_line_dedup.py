"""Test fuzzy line deduplication against a brute-force, all-pairs reference."""

from __future__ import annotations

import random

from quotemill.llm.line_dedup import (
    LineDedupSettings,
    dedup_lines,
    drop_duplicate_lines,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    brute_force_connected_components,
    make_edge_case_documents_df,
    generate_text,
)
from tests.rows import column, values


def test_dedup_lines_keeps_first_occurrence_per_component(spark):
    rng = random.Random(5)
    line_pool = [
        replace_random_words(generate_text(60, seed % 6), seed % 5, seed)
        for seed in range(150)
    ]
    line_pool += [
        generate_text(200, 9, "ru")[start : start + 150] for start in range(0, 300, 12)
    ] + ["", " ", "Menu", "menu", "é"]
    doc_lines = [
        [*rng.choices(line_pool, k=rng.randrange(8)), "All rights reserved."]
        for _ in range(70)
    ]
    shingle_sets = {
        (doc_id, line_index): {
            line[start : start + 7] for start in range(max(len(line) - 7, 0) + 1)
        }
        for doc_id, lines in enumerate(doc_lines)
        for line_index, line in enumerate(lines)
        if line.strip()
    }
    duplicate_keys = {
        line_key
        for line_key, root in brute_force_connected_components(
            shingle_sets, "0.8"
        ).items()
        if line_key != root
    }
    expected = []
    for doc_id, lines in enumerate(doc_lines):
        kept_lines = [
            line
            for line_index, line in enumerate(lines)
            if (doc_id, line_index) not in duplicate_keys
        ]
        expected.append(
            (
                doc_id,
                "\n".join(kept_lines),
                sum(bool(line.strip()) for line in kept_lines),
                len(lines) - len(kept_lines),
            )
        )
    deduped_df = dedup_lines(make_documents_df(spark, map("\n".join, doc_lines)))
    assert (
        values(deduped_df, "doc_id", "text", "lines_kept", "lines_removed") == expected
    )


def test_drop_duplicate_lines_keeps_short_lines_and_drops_empty_documents(spark):
    docs = make_documents_df(
        spark,
        [
            f"}}\n{LONG_TEXT}\n}}",
            replace_random_words(LONG_TEXT, 100, 1),
            f"{LONG_TEXT}\n\n}}",
            None,
        ],
    )
    deduped_df = drop_duplicate_lines(docs, LineDedupSettings(min_chars=2))
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [
        (0, f"}}\n{LONG_TEXT}\n}}"),
        (2, "\n}"),
    ]


def test_dedup_lines_handles_edge_cases(spark):
    docs = make_edge_case_documents_df(spark, "lines_kept", "numbers", "row", "line")
    deduped_df = dedup_lines(docs).cache()
    assert values(deduped_df, "doc_id", "text", "numbers") == values(
        docs, "doc_id", "text", "numbers"
    )
    assert column(deduped_df, "lines_kept") == [0] * 3 + [1] * (len(EDGE_CASE_ROWS) - 3)
    assert dedup_lines(docs.limit(0)).isEmpty()
