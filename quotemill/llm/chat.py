"""Convert conversations to training examples: one per assistant turn, with all preceding turns as context.

The chat template is ``<s>`` followed by each turn wrapped in its role's delimiters::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[TEXT]42[/TEXT]

Control strings in the text are escaped with a backslash after the first character, as in ``[\\INST]``.
Already escaped ones get an additional backslash. This prevents turn injection and keeps escaping reversible.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.documents import let, sanitize_text
from quotemill.session import get_task_count

BOS_TOKEN = "<s>"
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
ROLE_MARK = "[ROLE]"
TEXT_MARK = "[TEXT]"
TEXT_END = "[/TEXT]"
CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delimiter for pair in ROLE_DELIMITERS.values() for delimiter in pair),
    ROLE_MARK,
    TEXT_MARK,
    TEXT_END,
)

_CONTROL_PREFIX_PATTERN = "|".join(
    rf"{re.escape(token[0])}(?=\\*+{re.escape(token[1:])})" for token in CONTROL_STRINGS
)
_TURN_END = "|".join(
    map(re.escape, [*(end for _, end in ROLE_DELIMITERS.values()), TEXT_END])
)
_EXAMPLES_PER_ROW = 32


def build_prefix_examples(turns: DataFrame, keep_unanswered: bool = True) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one example per assistant turn.

    Each example has ``conv_id``, the reply's ``turn``, ``n_turns``, and the formatted ``text`` through the end
    of that reply. The loss applies only to code points in ``[loss_start, loss_end)``, which is the reply without
    its delimiters. ``is_whole`` flags the example containing the full conversation. If ``keep_unanswered`` is
    set, a conversation that does not end in a reply also gets a full example, with an empty loss span.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is treated as empty,
    duplicate rows become repeated turns, and rows with a null ``conv_id`` form one conversation. There is no
    truncation, so each conversation must fit in one row. The total size of its examples is quadratic in its
    length, so they are distributed across tasks. Empty input returns no rows, and extra columns are ignored.
    """
    sanitized = turns.select(
        "conv_id",
        "turn",
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    sanitized = sanitized.withColumn(
        "formatted", _format_turn(F.col("role"), escape_control_strings(F.col("text")))
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = sanitized.withColumns(
        {
            "n_turns": F.count("*").over(cumulative_window),
            "end": len(BOS_TOKEN)
            + F.sum(F.length("formatted")).over(cumulative_window),
            "is_whole": F.lead("role").over(turn_window).isNull(),
        }
    )

    end = F.col("end")
    is_reply = F.col("role") == "assistant"
    opening, closing = ROLE_DELIMITERS["assistant"]
    target = F.struct(
        "n_turns",
        "turn",
        "end",
        F.when(is_reply, end - F.length("formatted") + len(opening))
        .otherwise(end)
        .alias("loss_start"),
        F.when(is_reply, end - len(closing)).otherwise(end).alias("loss_end"),
        "is_whole",
    )
    is_target = is_reply | (F.col("is_whole") & F.lit(keep_unanswered))
    transcripts = with_offsets.groupBy("conv_id").agg(
        F.concat(F.lit(BOS_TOKEN), _concat_in_order("formatted")).alias("transcript"),
        F.sort_array(F.collect_list(F.when(is_target, target))).alias("targets"),
    )
    examples = _chunk_targets(transcripts.filter(F.size("targets") > 0)).select(
        "conv_id", "transcript", F.inline("targets")
    )
    text = F.left(F.col("transcript"), end.cast("int")).alias("text")
    return examples.select(
        "conv_id", "turn", "n_turns", text, "loss_start", "loss_end", "is_whole"
    )


def compute_roundtrip_digests(examples: DataFrame) -> DataFrame:
    """Compute per-conversation digests from the formatted examples alone, for validation against the source.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the unescaped loss spans in order, which total ``loss_chars`` code points.
    ``formatted_chars`` is the combined length of the ``n_examples`` examples.
    """
    text = F.col("text")
    loss_start = F.col("loss_start").cast("int")

    def hash_turns(turns: Column) -> Column:
        lines = F.transform(
            turns,
            lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
        )
        return F.struct(
            F.size(turns).cast("long").alias("count"),
            F.sha2(F.concat_ws("", lines), 256).alias("sha256"),
        )

    parsed_examples = examples.select(
        "conv_id",
        "n_turns",
        F.when(F.col("is_whole"), let(parse_turns(text), hash_turns)).alias("turns"),
        unescape_control_strings(
            F.substr(text, loss_start + 1, F.col("loss_end").cast("int") - loss_start)
        ).alias("loss"),
        F.length(text).alias("chars"),
    )
    return parsed_examples.groupBy("conv_id").agg(
        F.max("turns")["count"].alias("n_turns"),
        F.max("turns")["sha256"].alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        F.sha2(_concat_in_order("loss"), 256).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )


def escape_control_strings(text: Column) -> Column:
    """Escape every control string in the text."""
    return F.regexp_replace(text, rf"(?=[<\[])(?:{_CONTROL_PREFIX_PATTERN})", r"$0\\")


def unescape_control_strings(text: Column) -> Column:
    """Reverse ``escape_control_strings``."""
    return F.regexp_replace(text, rf"(?=[<\[])({_CONTROL_PREFIX_PATTERN})\\", "$1")


def parse_turns(text: Column) -> Column:
    """Parse a formatted example into an array of turns, each with its ``role`` and unescaped ``text``."""

    def parse_turn(segment: Column) -> Column:
        def substring_after(delimiter: str) -> Column:
            return F.substr(segment, F.instr(segment, delimiter) + len(delimiter))

        role = unescape_control_strings(
            F.substring_index(substring_after(ROLE_MARK), TEXT_MARK, 1)
        )
        body = substring_after(TEXT_MARK)
        for role_name, (opening, _) in ROLE_DELIMITERS.items():
            role = F.when(segment.startswith(opening), role_name).otherwise(role)
            body = F.when(
                segment.startswith(opening), substring_after(opening)
            ).otherwise(body)
        return F.struct(
            role.alias("role"), unescape_control_strings(body).alias("text")
        )

    segments = F.split(F.substr(text, F.lit(len(BOS_TOKEN) + 1)), _TURN_END)
    return F.transform(F.array_remove(segments, ""), parse_turn)


def _format_turn(role: Column, body: Column) -> Column:
    opening = F.concat(F.lit(ROLE_MARK), escape_control_strings(role), F.lit(TEXT_MARK))
    closing = F.lit(TEXT_END)
    for role_name, delimiters in ROLE_DELIMITERS.items():
        opening = F.when(role == role_name, delimiters[0]).otherwise(opening)
        closing = F.when(role == role_name, delimiters[1]).otherwise(closing)
    return F.concat(opening, body, closing)


def _concat_in_order(col_name: str) -> Column:
    return F.concat_ws(
        "", F.sort_array(F.collect_list(F.struct("n_turns", col_name)))[col_name]
    )


def _chunk_targets(transcripts: DataFrame) -> DataFrame:
    """Split targets into chunks and repartition them, keeping only the transcript prefix each chunk needs."""
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_ROW))
    chunks = F.posexplode(
        F.transform(
            chunk_starts, lambda start: F.slice("targets", start, _EXAMPLES_PER_ROW)
        )
    )
    chunked = transcripts.select(
        "conv_id", "transcript", chunks.alias("share", "targets")
    )
    prefix = F.left(F.col("transcript"), F.element_at("targets", -1)["end"].cast("int"))
    return chunked.withColumn("transcript", prefix).repartition(
        get_task_count(transcripts.sparkSession), "conv_id", "share"
    )
