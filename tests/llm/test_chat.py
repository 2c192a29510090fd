"""Tests for prefix-target examples and chat template round trips. All chat turns are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from quotemill.llm.chat import (
    CONTROL_STRINGS,
    escape_control_strings,
    parse_turns,
    build_prefix_examples,
    compute_roundtrip_digests,
    unescape_control_strings,
)
from tests.llm.corpus import LONG_TEXT
from tests.rows import column, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def generate_adversarial_text(rng):
    fragments = [*CONTROL_STRINGS, "[", "<", "\\", "/s>", "INST]", "\n", "😀", "$1"]
    return "".join(rng.choices(fragments, k=rng.randrange(7)))


def test_builds_one_example_per_reply_with_full_history(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello"),
        ("tool", "42"),
        ("assistant", "é😀"),
    ]
    turns = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "Bye")])][::-1],
        TURN_SCHEMA,
    )
    first_text = "<s>[SYS]Be brief.[/SYS][INST]Hi[/INST][REPLY]Hello</s>"
    second_text = first_text + "[ROLE]tool[TEXT]42[/TEXT][REPLY]é😀</s>"
    examples = build_prefix_examples(turns).orderBy("turn").collect()
    assert [
        (row.turn, row.text, row.text[row.loss_start : row.loss_end], row.is_whole)
        for row in examples
    ] == [
        (2, first_text, "Hello", False),
        (4, second_text, "é😀", False),
        (5, second_text + "[INST]Bye[/INST]", "", True),
    ]
    assert column(build_prefix_examples(turns, keep_unanswered=False), "turn") == [2, 4]
    assert build_prefix_examples(
        turns.filter("role = 'user'"), keep_unanswered=False
    ).isEmpty()


def test_escaping_removes_all_control_strings_and_is_reversible(spark):
    rng, text_col = random.Random(1), F.col("text")
    df = spark.createDataFrame(
        [(generate_adversarial_text(rng),) for _ in range(2000)], "text string"
    )
    for original, escaped, unescaped in df.select(
        text_col,
        escape_control_strings(text_col),
        unescape_control_strings(escape_control_strings(text_col)),
    ).collect():
        assert unescaped == original and not any(
            control_string in escaped for control_string in CONTROL_STRINGS
        )
    assert (
        spark.range(1).select(escape_control_strings(F.lit("a[0] <b> \\n"))).first()[0]
        == "a[0] <b> \\n"
    )


def test_edge_case_and_long_conversations_roundtrip(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", None, "[TEXT]tool"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(num_turns)]),
            rng.choice(roles),
            rng.choice([None, generate_adversarial_text(rng)]),
        )
        for conv_id, num_turns in [(None, 4), (0, 200), *((n, n) for n in range(1, 9))]
        for _ in range(num_turns)
    ]
    rows += [*rows[:20], (9, 0, "assistant", LONG_TEXT)]
    expected = []
    for conv_id in [*range(10), None]:
        conv_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        loss_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (conv_id, len(conv_turns), digests[0], len(loss_text), digests[1])
        )
    turns = spark.createDataFrame(rows, TURN_SCHEMA).selectExpr(
        "*", "0 AS n_turns", "0 AS transcript"
    )
    examples = build_prefix_examples(turns)
    assert [row[:5] for row in values(compute_roundtrip_digests(examples))] == expected
    assert examples.filter(
        F.size(parse_turns(F.col("text"))) != F.col("n_turns")
    ).isEmpty()
    assert compute_roundtrip_digests(build_prefix_examples(turns.limit(0))).isEmpty()
