"""Test near-duplicate detection against an all-pairs reference, along with its sketches, buckets and union-find."""

from __future__ import annotations

import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm import linking, queries
from quotemill.llm.arrays import matrix_from_binary
from quotemill.llm.buckets import find_shared_buckets
from quotemill.llm.minhash import (
    SKETCH_SAMPLES,
    MinHashLSH,
    estimated_similarity,
    odd_sketches,
    compute_signatures,
    sketch_distance,
)
from quotemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from quotemill.llm.shingles import word_shingles
from quotemill.llm.tables import working_tables
from quotemill.llm.union_find import find_roots
from quotemill.session import TASK_ROWS_SETTING, overridden
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    make_documents_df,
    replace_random_words,
    brute_force_connected_components,
    make_edge_case_documents_df,
    generate_text,
    generate_words,
)
from tests.rows import column, values


def shingle_set(text, size):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size, 0) + 1)
        if words
    }


def test_components_match_sql_on_recorded_data(spark, recorded_data, recorded_sql):
    components_df = queries.near_duplicate_components(spark, recorded_data)
    assert_matches_sql(
        components_df, recorded_sql, queries.NEAR_DUPLICATE_COMPONENTS_SQL
    )


@pytest.mark.parametrize(
    ("size", "threshold", "heads_tried"), [(3, "0.85", 3), (5, "0.8", 0)]
)
def test_clusters_and_chains_near_threshold_match_brute_force(
    spark, monkeypatch, size, threshold, heads_tried
):
    """With ``heads_tried=0`` and small blocks, the tiled pairwise comparison alone must find every edge."""
    monkeypatch.setattr(linking, "_HEADS_TRIED", heads_tried)
    monkeypatch.setattr(linking, "_BLOCK_MEMBERS", 16)
    cluster = [
        replace_random_words(generate_text(140, 1), 1 + seed % 5, seed)
        for seed in range(200)
    ]
    chain = [
        " ".join(generate_words(600, 2)[start : start + 100])
        for start in range(0, 400, 7)
    ]
    texts = [
        *cluster,
        *chain,
        *20 * [generate_text(50, 3)],
        "A b",
        "a\tB ",
        "É",
        "é",
        "a b a b a b a",
        "b a b a b a b",
    ]
    random.Random(0).shuffle(texts)
    shingle_sets = {
        doc_id: shingle_set(text, size) for doc_id, text in enumerate(texts)
    }
    expected = [
        (n, len(shingle_sets[n]), root, root == n)
        for n, root in brute_force_connected_components(shingle_sets, threshold).items()
    ]
    assert 10 < sum(row[-1] for row in expected) < 200
    assert (
        values(
            find_near_duplicates(
                make_documents_df(spark, texts), size, float(threshold)
            )
        )
        == expected
    )


def test_similarity_threshold_is_exact_and_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    texts = [
        make_text("a", 1000),
        make_text("a", 850),
        make_text("b", 1000),
        make_text("b", 849),
        LONG_TEXT,
        replace_random_words(LONG_TEXT, 500, 1),
    ]
    assert column(
        find_near_duplicates(make_documents_df(spark, texts), 3, 0.85),
        "component_id",
        by="doc_id",
    ) == [0, 0, 2, 3, 4, 4]


def test_near_dedup_handles_edge_cases(spark):
    docs = make_edge_case_documents_df(spark, "kept", "position", "row", "row_key")
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        *2 * [(4, 1, 4)],
        *2 * [(5, 1, 5)],
        (6, 59_996, 6),
        (None, 1, None),
    ]
    assert values(find_near_duplicates(docs)) == [(*row, True) for row in expected]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and column(deduped_df, "doc_id") == [
        1,
        2,
        3,
        4,
        5,
        5,
        6,
        None,
    ]
    assert find_near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize(("shared", "error"), [(1000, 0), (950, 0.012), (850, 0.025)])
def test_odd_sketches_estimate_high_similarity_without_false_negatives(shared, error):
    texts = [
        " ".join(f"{group}-{n}" for n in range(num_words))
        for group in range(200)
        for num_words in (1000, shared, 600)
    ]
    sketches = odd_sketches(
        compute_signatures(word_shingles(pa.array(texts), 1), SKETCH_SAMPLES)
    )
    similar_distances, dissimilar_distances = (
        sketch_distance(sketches[0::3], sketches[offset::3]) for offset in (1, 2)
    )
    assert (
        np.sqrt(np.mean((estimated_similarity(similar_distances) - shared / 1000) ** 2))
        <= error
    )
    max_distance = MinHashLSH(
        partial(word_shingles, size=1), 0.85, SKETCH_SAMPLES, 1e-5
    ).max_distance
    assert (
        similar_distances.max() <= max_distance
        and np.mean(dissimilar_distances > max_distance) > 0.95
    )


def test_finds_shared_buckets_within_and_across_partitions_ignoring_exact_duplicates(
    spark,
):
    keys_by_digest = {
        digest: [-7, 1000 + digest // 2, 2000 + digest] for digest in range(-20, 21)
    }
    rows = [
        (digest, np.array(keys).tobytes()) for digest, keys in keys_by_digest.items()
    ] * 2
    items_df = spark.createDataFrame(rows, "digest long, content binary").repartition(7)
    actual = find_shared_buckets(
        items_df, partial(matrix_from_binary, dtype="u8"), total_keys=10**7
    ).collect()
    expected = {digest: keys[:2] for digest, keys in keys_by_digest.items()} | {
        20: [-7]
    }
    assert {row.digest: sorted(row.buckets) for row in actual} == expected


@pytest.mark.parametrize("links_per_task", ["40", "200000"])
def test_union_find_handles_chains_stars_and_cycles(spark, links_per_task):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (300, 300),
        (-1, -2),
        (-2, -1),
    ]
    expected = [
        (-1, -2),
        *((node, 0) for node in range(1, 60)),
        *((node, 100) for node in range(101, 200)),
    ]
    with overridden(spark, {TASK_ROWS_SETTING: links_per_task}), working_tables(
        spark, "test"
    ) as materialize:
        assert (
            values(
                find_roots(spark.createDataFrame(edges, "a long, b long"), materialize)
            )
            == expected
        )
