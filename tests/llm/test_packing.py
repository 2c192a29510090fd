"""Test token IDs against the reference tokenizer, packing plan optimality conditions, and packing round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotemill.llm import queries
from quotemill.llm.packing import pack_documents, assign_chunks
from quotemill.llm.packing_plan import plan_patterns, solve_repeat_counts
from quotemill.llm.tokens import TokenizerSettings, with_token_ids
from quotemill.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_edge_case_documents_df,
    generate_text,
)
from tests.rows import column, values


def encode_reference_ids(tokenizer_settings, texts):
    tokenizer = Tokenizer.from_file(tokenizer_settings.path)
    tokenizer.encode_special_tokens = tokenizer_settings.specials_as_text
    return [
        [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            tokenizer_settings.end_id,
        ]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("specials_as_text", [False, True])
def test_token_ids_match_full_text_encoding(spark, name, specials_as_text):
    tokenizer_settings = TokenizerSettings(
        os.path.join(os.environ["TOKENIZER_DIR"], name), 2, specials_as_text
    )
    texts = [None, "", " \n", "It's it 's IT'S", "a<|endoftext|>b <|endoftext|>"]
    texts += ["e\u0301 \u0301e ΟΔΟΣ İ", "\xa0 a\u2003b"]
    texts += [
        "12 3.4\x1c5\x856 😀 日本語",
        *(generate_text(80, seed % 3, "de") for seed in range(6)),
    ]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        actual = column(
            with_token_ids(
                make_documents_df(spark, texts).coalesce(1), tokenizer_settings
            ),
            "ids",
            by="doc_id",
        )
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in actual
    ] == encode_reference_ids(tokenizer_settings, texts)


@pytest.mark.parametrize("seed", range(4))
def test_repeat_counts_are_a_least_squares_optimum(seed):
    patterns = np.array(
        [
            sizes
            for sizes in combinations_with_replacement(range(33), 3)
            if sum(sizes) == 32
        ]
    )
    length_counts = np.append(
        0, np.random.default_rng(seed).integers(1000, size=32) // np.arange(1, 33)
    )
    repeats = solve_repeat_counts(patterns, length_counts)
    packing_matrix = np.stack([np.bincount(sizes, minlength=33) for sizes in patterns])
    gradient = packing_matrix @ (
        np.arange(33) ** 2 * (repeats @ packing_matrix - length_counts)
    )
    assert (
        repeats.min() >= 0
        and gradient.min() > -1e-3
        and np.abs(gradient[repeats > 0]).max() < 1e-3
    )


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**12]), min_size=1, max_size=70),
    st.sampled_from([4, 16, 512]),
)
def test_plan_assigns_every_chunk_exactly_once(length_counts, num_classes):
    patterns = plan_patterns(np.array([0, *length_counts]), classes=num_classes)
    assigned_counts = Counter()
    for pattern in patterns:
        assert sum(pattern.lengths) <= len(length_counts) and pattern.repeats > 0
        for length in pattern.lengths:
            assigned_counts[length] += pattern.repeats
    assert [
        assigned_counts[length] for length in range(1, len(length_counts) + 1)
    ] == length_counts


def test_plan_has_low_padding_and_uses_least_squares_for_most_sequences():
    lengths = (
        np.random.default_rng(0).lognormal(6.5, 0.9, 50_000).astype(int).clip(1, 4096)
    )
    patterns = plan_patterns(np.bincount(lengths, minlength=4097))
    num_sequences = sum(pattern.repeats for pattern in patterns)
    assert lengths.sum() / (4096 * num_sequences) > 0.995
    assert (
        sum(pattern.repeats for pattern in patterns if pattern.solved)
        > num_sequences / 2
    )


def test_packing_round_trips_edge_cases(spark, vocabulary):
    docs = make_edge_case_documents_df(spark, "ids", "start", "length")
    sequences = pack_documents(docs, vocabulary, window=100, pad_id=7).collect()
    actual_chunks = Counter()
    assert sorted(row.sequence_id for row in sequences) == list(range(len(sequences)))
    for row in sequences:
        *chunks, padding = np.split(
            np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)
        )
        assert padding.tolist() == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        )
        actual_chunks.update(zip(row.doc_ids, row.starts, map(tuple, chunks)))
    tokenized = zip(
        EDGE_CASE_ROWS,
        encode_reference_ids(vocabulary, [row[1] for row in EDGE_CASE_ROWS]),
    )
    expected_chunks = (
        (row[0], start, tuple(ids[start : start + 100]))
        for row, ids in tokenized
        for start in range(0, len(ids), 100)
    )
    assert actual_chunks == Counter(expected_chunks)
    assert pack_documents(docs.limit(0), vocabulary).isEmpty()
    assert column(
        pack_documents(make_documents_df(spark, [None, ""]), vocabulary), "ids"
    ) == [b"\x02\0\0\0" * 2]


def test_assign_chunks_is_independent_of_partitioning_and_rejects_oversized_chunks(
    spark,
):
    chunks_df = spark.range(900).selectExpr(
        "id AS doc_id", "0 AS start", "if(id % 3 = 0, 5, id % 16 + 1) AS length"
    )
    chunks_df = chunks_df.selectExpr("*", "'extra' AS rank", "'extra' AS offset")
    assert values(assign_chunks(chunks_df, 16)) == values(
        assign_chunks(chunks_df.repartition(3), 16)
    )
    with pytest.raises(ValueError, match="no length from 1 to 15"):
        assign_chunks(chunks_df, 15)


def test_recorded_documents_are_packed_without_gaps(
    spark, recorded_data, recorded_sql, vocabulary
):
    doc_ids, texts = zip(
        *recorded_sql.sql("SELECT doc_id, text FROM documents").fetchall()
    )
    ids_by_doc = dict(zip(doc_ids, encode_reference_ids(vocabulary, texts)))
    sequence_lengths = Counter()
    covered_positions = defaultdict(list)
    for row in queries.packed_pieces(spark, recorded_data).orderBy("offset").collect():
        token_ids = np.array(ids_by_doc[row.doc_id], "<u4")
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(token_ids[row.start : row.start + row.length]),
            len(token_ids),
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
        covered_positions[row.doc_id] += range(row.start, row.start + row.length)
    assert all(
        sorted(covered_positions[doc_id]) == list(range(len(token_ids)))
        for doc_id, token_ids in ids_by_doc.items()
    )
    assert max(
        sequence_lengths.values()
    ) <= 4096 and sequence_lengths.total() > 0.99 * 4096 * len(sequence_lengths)
