"""Tests that exact deduplication by radix partitioning matches grouping by the full text."""

from __future__ import annotations

import random
import re

from quotemill.llm import queries
from quotemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparison import assert_matches_sql
from tests.llm.corpus import LONG_TEXT, make_documents_df, make_edge_case_documents_df
from tests.rows import column, values


def test_duplicate_groups_match_sql_on_recorded_documents(
    spark, recorded_data, recorded_sql
):
    groups = queries.exact_duplicate_groups(spark, recorded_data)
    assert_matches_sql(groups, recorded_sql, queries.EXACT_DUPLICATE_GROUPS_SQL)


def test_handles_texts_ending_or_differing_at_radix_digit_boundaries(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["é", " ", "\t", "\x00", "\xa0"], k=rng.randrange(6)))
        for _ in range(300)
    ]
    texts += [
        "a" * length + suffix
        for length in (0, 1, 8, 9, 10, 72, 73)
        for suffix in ("", "", "b", " ")
    ]
    normalized = [re.sub("[\x20\x09-\x0d]+", " ", text) for text in texts]
    expected = [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
        )
        for doc_id, text in enumerate(normalized)
    ]
    result = find_exact_duplicates(make_documents_df(spark, texts), first_digit_bytes=1)
    assert values(result, "doc_id", "keep_id", "group_size", "kept") == expected


def test_compares_long_texts_in_full(spark):
    result = find_exact_duplicates(
        make_documents_df(
            spark, [LONG_TEXT + "a", LONG_TEXT + "b", LONG_TEXT + "a", LONG_TEXT]
        )
    )
    assert column(result, "keep_id", by="doc_id") == [0, 1, 0, 3]


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents_df(spark, "kept", "group", "row", "row_key", "a.b")
    result = find_exact_duplicates(docs)
    expected = [
        (1, 1, 2),
        (2, 1, 2),
        (3, 3, 1),
        *2 * [(4, 4, 2)],
        *2 * [(5, 5, 1)],
        (6, 6, 1),
        (None, None, 1),
    ]
    assert values(result, "doc_id", "keep_id", "group_size") == expected
    assert column(result.filter("NOT kept"), "doc_id") == [2] and set(
        column(result, "group")
    ) == {"extra"}
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns and column(deduplicated, "doc_id") == [
        1,
        3,
        4,
        5,
        5,
        6,
        None,
    ]
    assert find_exact_duplicates(docs.limit(0)).isEmpty()
