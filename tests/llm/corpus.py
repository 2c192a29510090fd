"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly wh ou".split(),
    "de": "sch ein ung ach keit ber lich tz pf ie zu ge ä ü ß".split(),
    "es": "ción que os ado ll rr ez ue mi ja co ga ñ í ó".split(),
    "ru": "ст но ен то на ов ни ра во ко ы э ъ пр ль".split(),
    "uk": "ст но ен ти на ів ні ра ві ко і ї є ґ ць".split(),
}

LONG_TEXT = " ".join(f"word{i}" for i in range(60_000)) + "."

# Covers nulls in every column, empty and whitespace-only text, a duplicate row, two texts with one ID, and a long text.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n ", None, "a"),
    (4, "Said twice over.", "en", None),
    (4, "Said twice over.", "en", None),
    (5, "One of two texts.", "en", "a"),
    (5, "Ein anderer \x00 😀.", "de", "b"),
    (None, "Without any id.", "en", "b"),
    (6, LONG_TEXT, "en", "b"),
]


def generate_words(num_words: int, seed: int, language: str = "en") -> list[str]:
    rng = random.Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "en") -> str:
    """Generate ``num_words`` random words, grouped into sentences of ten."""
    words = generate_words(num_words, seed, language)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, num_words, 10)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_edge_case_documents_df(spark: SparkSession, *extra_columns: str) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS``, with ``extra_columns`` set to ``'extra'`` to test name collisions."""
    return spark.createDataFrame(EDGE_CASE_ROWS, DOCUMENT_SCHEMA).selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns)
    )


def brute_force_connected_components(
    sets: Mapping[Hashable, set], threshold: str
) -> dict:
    """Map each key to the smallest key in its connected component, using all-pairs Jaccard similarity."""
    components = {key: {key} for key in sets}
    for a, b in combinations(sets, 2):
        intersection_size = len(sets[a] & sets[b])
        if (
            intersection_size
            and intersection_size >= Fraction(threshold) * len(sets[a] | sets[b])
            and components[a] is not components[b]
        ):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {key: min(component) for key, component in components.items()}
