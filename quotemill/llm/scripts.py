"""Unicode script detection, and segmentation of text into single-script words."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quotemill.llm.arrays import RaggedArray, code_points, lengths_to_offsets

# Unicode blocks for each script, as inclusive code point ranges.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [
        (0x3005, 0x3007),
        (0x3400, 0x4DBF),
        (0x4E00, 0x9FFF),
        (0xF900, 0xFAFF),
        (0x20000, 0x323AF),
    ],
}

# Script indices follow this order. "Other" covers letters outside the ranges above.
SCRIPTS = (*SCRIPT_RANGES, "Other")

_NO_LETTER, _MARK = -1, -2


@dataclass(frozen=True)
class ScriptWords:
    """Words extracted from a batch of texts, in input order.

    ``letters`` has one row per word: its lowercase code points followed by a zero terminator. ``owners`` is the
    index of each word's source text. ``starts`` and ``ends`` (exclusive) are its code point offsets in that text.
    """

    letters: RaggedArray
    scripts: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_script_words(texts: pa.Array) -> ScriptWords:
    """Split texts into runs of letters from a single script. Combining marks attach to the preceding letter."""
    characters = code_points(texts)
    codes = np.insert(characters.values, characters.offsets, ord(" "))
    text_starts = characters.offsets + np.arange(1, len(texts) + 2)

    unique_codes = np.flatnonzero(np.bincount(codes))
    script_lookup = np.zeros(unique_codes[-1] + 1, np.int8)
    lowercase_lookup = np.zeros(unique_codes[-1] + 1, np.uint32)
    script_lookup[unique_codes] = [
        _script_index(code) for code in unique_codes.tolist()
    ]
    lowercase_lookup[unique_codes] = [
        ord(chr(code).lower()[0]) for code in unique_codes.tolist()
    ]
    scripts = script_lookup.take(codes)
    if (is_mark := scripts == _MARK).any():
        scripts = scripts[
            np.maximum.accumulate(np.where(is_mark, 0, np.arange(len(codes))))
        ]

    is_letter = scripts != _NO_LETTER
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    starts = boundaries[is_letter[boundaries]]
    ends = boundaries[is_letter[boundaries - 1]]
    letters = np.insert(
        lowercase_lookup.take(codes[is_letter]), np.cumsum(ends - starts), 0
    )
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
    )
    base_offsets = text_starts[text_indices]
    words = RaggedArray(letters, lengths_to_offsets(ends - starts + 1))
    return ScriptWords(
        words, scripts[starts], text_indices, starts - base_offsets, ends - base_offsets
    )


def _script_index(code: int) -> int:
    category = unicodedata.category(chr(code))[0]
    if category != "L":
        return _MARK if category == "M" else _NO_LETTER
    matches = (
        i
        for i, blocks in enumerate(SCRIPT_RANGES.values())
        for first, last in blocks
        if first <= code <= last
    )
    return next(matches, len(SCRIPT_RANGES))
