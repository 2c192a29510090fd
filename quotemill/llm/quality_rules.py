"""Rule-based line filtering and text statistics, using only built-in Spark functions.

Every metric is computed per row, so no shuffle is needed.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.documents import WHITE_SPACE, let, sanitize_text, with_struct_fields

RULES = ("boilerplate", "navigation", "punctuation")

# Lowercase phrases found in legal notices, consent banners and other page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "copyright (c)",
    "©",
    "licensed under",
    "released under the",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

# Lowercase link and button labels, matched against the whole line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "sign in",
    "sign up",
    "next page",
    "previous page",
    "read more",
    "back to top",
    "skip to content",
    "share this",
)

_WORD = f"[^{WHITE_SPACE}]+"
_SYMBOL = "[#*$%&|<>]"
_MENU_SEPARATOR = "[|•·›]| > "
_SENTENCE_END = rf"[.!?…:;।؟][\"'”’»)\]]*(?![^{WHITE_SPACE}])|[。！？]"
_REPEATED_PUNCTUATION = "[!?]{2,}"


@dataclass(frozen=True)
class LineRules:
    """Settings for removing lines and for rejecting documents that lose too much text.

    - ``boilerplate``: the line has at most ``max_notice_words`` words and contains a boilerplate phrase.
    - ``navigation``: the line is a menu label, or has at least two menu separators and exceeds
      ``max_separators_per_word``.
    - ``punctuation``: the line has no sentence terminator, exceeds ``max_symbols_per_word`` for the symbols
      ``#*$%&|<>``, or has at least two runs like ``!!`` and exceeds ``max_shouts_per_word``.

    A document passes if a non-blank line remains and at most ``max_lost_share`` of its characters were removed.
    """

    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_notice_words: int = 30
    menu_labels: tuple[str, ...] = MENU_LABELS
    max_separators_per_word: float = 0.15
    max_symbols_per_word: float = 0.5
    max_shouts_per_word: float = 0.2
    max_lost_share: float = 0.3


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add a ``clean_text`` column without the lines that fail a rule, along with removal metrics.

    ``boilerplate_lines``, ``navigation_lines`` and ``punctuation_lines`` count each removed line under the
    first rule it fails. ``lost_share`` is the fraction of characters removed, ignoring blank lines, and
    ``passed`` indicates whether the document passes (the limit is inclusive). Blank lines are preserved.

    Null, empty or blank text has nothing removed and does not pass. Rows are evaluated independently, so
    duplicates get the same result and empty input returns no rows. Other columns are passed through unless
    their names collide with an output column.
    """

    def tag_line(line: Column) -> Column:
        category = let(
            F.regexp_count(line, F.lit(_WORD)),
            lambda word_count: _classify_line(line, word_count, rules),
        )
        return F.struct(line.alias("line"), category.alias("verdict"))

    def summarize_lines(lines: Column) -> Column:
        def filter_lines(*categories: str) -> Column:
            return F.filter(lines, lambda line: line["verdict"].isin(*categories))[
                "line"
            ]

        removed_chars, kept_chars = (
            F.length(F.concat_ws("", filter_lines(*categories)))
            for categories in (RULES, ["good"])
        )
        return F.struct(
            F.concat_ws("\n", filter_lines("good", "blank")).alias("clean_text"),
            *(
                F.size(filter_lines(rule)).cast("long").alias(f"{rule}_lines")
                for rule in RULES
            ),
            (removed_chars / F.greatest(removed_chars + kept_chars, F.lit(1))).alias(
                "lost_share"
            ),
            (F.size(filter_lines("good")) > 0).alias("passed"),
        )

    cleaned_df = with_struct_fields(
        docs,
        let(F.transform(F.split(sanitize_text(), "\n"), tag_line), summarize_lines),
    )
    return cleaned_df.withColumn(
        "passed", F.col("passed") & (F.col("lost_share") <= rules.max_lost_share)
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five counts computed over each document's full text. All are 0 for null or empty text.

    - ``n_words`` and ``word_chars``: words split on ASCII whitespace, and their total length in code points.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated trigram, including its first occurrence.
    """
    text = sanitize_text()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))

    def compute_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": let(
                lines,
                lambda non_blank: F.size(non_blank)
                - F.size(F.array_distinct(non_blank)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > 3, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(metric.cast("long").alias(name) for name, metric in metrics.items())
        )

    return with_struct_fields(
        docs, let(F.regexp_extract_all(text, F.lit(_WORD), 0), compute_metrics)
    )


def _classify_line(line: Column, word_count: Column, rules: LineRules) -> Column:
    def exceeds_limit(pattern: str, max_per_word: float, min_limit: int = 1) -> Column:
        return F.regexp_count(line, F.lit(pattern)) > F.greatest(
            word_count * max_per_word, F.lit(min_limit)
        )

    def contains_boilerplate(lowercase_line: Column) -> Column:
        return reduce(
            operator.or_,
            map(lowercase_line.contains, rules.boilerplate_phrases),
            F.lit(False),
        )

    is_short = word_count <= rules.max_notice_words
    is_menu_label = F.btrim(F.lower(line), F.lit(" \t\r.:…<>«»‹›[]")).isin(
        *rules.menu_labels
    )
    is_noisy = exceeds_limit(_SYMBOL, rules.max_symbols_per_word, 0) | exceeds_limit(
        _REPEATED_PUNCTUATION, rules.max_shouts_per_word
    )
    return (
        F.when(word_count == 0, "blank")
        .when(is_short & let(F.lower(line), contains_boilerplate), "boilerplate")
        .when(
            is_short & is_menu_label
            | exceeds_limit(_MENU_SEPARATOR, rules.max_separators_per_word),
            "navigation",
        )
        .when(~line.rlike(_SENTENCE_END) | is_noisy, "punctuation")
        .otherwise("good")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by a repeated trigram. Sorting makes duplicates adjacent: O(n log n) instead of O(n^2)."""

    def build_trigram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *(words[start + i] for i in range(3))).alias("run"),
            start.alias("start"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return (trigram["run"] == F.get(trigrams, index - 1)["run"]) | (
                trigram["run"] == F.get(trigrams, index + 1)["run"]
            )

        duplicates = F.filter(trigrams, is_duplicate)
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(duplicates["start"], lambda i: F.array(i, i + 1, i + 2))
                )
            )
        )

    return let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - 3), build_trigram)
        ),
        count_covered_words,
    )
