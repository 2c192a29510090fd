"""A weighted lexicon with exception phrases, and its Aho-Corasick matcher."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import ahocorasick

from quotemill.llm.folding import normalize_words, strip_accents

# Baseline log-odds for a text with no matches.
CLEAN_LOG_ODDS = -4.0

_PIVOT_WORDS = 100


@dataclass(frozen=True)
class Lexicon:
    """Terms weighted by the log-odds they add to a short text, and exception phrases that suppress matches inside them.

    Terms and phrases match whole words; a trailing ``*`` matches any suffix. Entries without accents are
    accent-insensitive, while entries with accents match only as written.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()


# English terms by severity: derogatory words that also have benign uses, insults and profanity, and threats.
_MILD_TERMS = "clown, clowns, creep, disgusting, dumb, filthy, garbage, loser, losers, pathetic, trash, vile, worthless"
_STRONG_TERMS = (
    "asshole*, bastard, bastards, bitch*, bullshit, cretin*, dumbass*, fuck*, idiot*, imbecile*, jackass*, "
    "moron*, motherfuck*, scum, scumbag*, shit, shithead*, shitty, shut up, stupid, wanker*"
)
_THREATS = "drop dead, go to hell, hope you die, i will hurt you, i will kill you, kill yourself"

# Benign phrases that would otherwise be false positives.
_EXCEPTION_PHRASES = (
    "circus clown*, clown fish, dumb luck, dumb terminal*, garbage bag*, garbage can*, garbage collect*, "
    "garbage truck*, keep it simple stupid, pathetic fallacy, pond scum, scope creep, shut up shop, soap scum, "
    "take out the trash, trash bag*, trash bin*, trash can*, winners and losers"
)

ENGLISH_LEXICON = Lexicon(
    {
        term: weight
        for terms, weight in ((_MILD_TERMS, 3.5), (_STRONG_TERMS, 5.0), (_THREATS, 8.0))
        for term in terms.split(", ")
    },
    tuple(_EXCEPTION_PHRASES.split(", ")),
)


class LexiconMatcher:
    """Finds all terms and exception phrases in a single pass over normalized text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str]):
        entries: dict[str, list[tuple[int | None, str]]] = {}
        for term_index, entry in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            if (pattern := pattern_of(entry)).strip():
                entries.setdefault(strip_accents(pattern), []).append(
                    (term_index, pattern)
                )
        self._automaton = ahocorasick.Automaton()
        for key, variants in entries.items():
            self._automaton.add_word(key, (key, variants))
        self._automaton.make_automaton()

    def matches(self, text: str) -> tuple[Counter[int], float]:
        """Return match counts by term index, excluding exception phrases, and a length normalization factor.

        The factor is about 1 for very short texts and decreases with the square root of the word count.
        """
        words = normalize_words(text)
        normalized = f" {' '.join(words)} "
        term_matches, exception_ends = [], {}
        for last_index, (key, variants) in (
            self._automaton.iter(strip_accents(normalized))
            if len(self._automaton)
            else ()
        ):
            start = last_index + 1 - len(key)
            word_end = normalized.index(" ", last_index)
            for term_index, pattern in variants:
                if pattern != key and not normalized.startswith(pattern, start):
                    continue
                if term_index is None:
                    exception_ends.update(
                        dict.fromkeys(range(start, last_index), word_end)
                    )
                else:
                    term_matches.append((term_index, start, word_end))
        counts = Counter(
            term_index
            for term_index, start, end in term_matches
            if exception_ends.get(start, -1) < end
        )
        return counts, 1 / math.sqrt(1 + len(words) / _PIVOT_WORDS)


def pattern_of(entry: str) -> str:
    """Build the search pattern for a term or phrase, for matching against normalized, space-delimited text."""
    return f" {' '.join(normalize_words(entry))}{'' if entry.endswith('*') else ' '}"
