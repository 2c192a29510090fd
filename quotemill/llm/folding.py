"""Normalize words obfuscated with homoglyphs, leetspeak or invisible characters."""

from __future__ import annotations

import re
import unicodedata

# Map Cyrillic, Greek and Latin homoglyphs to the ASCII letters they resemble.
_HOMOGLYPHS = str.maketrans(
    "авсԁеһніјкмпорԛгѕтѵԝху" "αβεηικμνορτυχω" "ɑɡıłøđ",
    "abcdehhijkmnopqrstvwxy" "abenikmvoptuxw" "agilod",
)

# Soft hyphen, zero-width characters, and combining marks left over after Unicode composition.
_INVISIBLE = dict.fromkeys(
    [0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF, *range(0x300, 0x370)]
)

# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_MAP = str.maketrans(
    "01345789@$!|",
    "oieastbgasii",
)

_OBFUSCATION_PATTERN = re.compile(
    f"[{re.escape(''.join(map(chr, _HOMOGLYPHS | _INVISIBLE)))}]"
)
_SYMBOL_IN_WORD = re.compile(r"[@$!|](?:(?=[@$!|]{0,2}[^\W_])|(?<=[^\W_]\$)\$?(?!\$))")
_WORD = re.compile(r"[^\W_]+")
_DIGIT = re.compile("[0-9]")

_ACCENT_MAP = {
    code_point: unicodedata.normalize("NFD", chr(code_point))[0]
    for code_point in [*range(0x250), *range(0x1E00, 0x1F00)]
}


def normalize_words(text: str) -> list[str]:
    """Split text into normalized words: ``1D10T``, ``id!ot`` and ``іdіоt`` all become ``idiot``.

    Every ``l`` becomes ``i`` because ``1`` and ``|`` can represent either letter. Numbers and accents are
    preserved. Trailing symbols are treated as punctuation, except for one or two ``$``.
    """
    text = unicodedata.normalize("NFKC", text).casefold()
    if not text.isascii() and _OBFUSCATION_PATTERN.search(text):
        text = text.translate(_HOMOGLYPHS | _INVISIBLE)
    text = _SYMBOL_IN_WORD.sub(
        lambda match: match[0].translate(_LEETSPEAK_MAP), text
    ).replace("l", "i")
    words = _WORD.findall(text)
    if _DIGIT.search(text):
        return [
            word if word.isalpha() or word.isdigit() else word.translate(_LEETSPEAK_MAP)
            for word in words
        ]
    return words


def strip_accents(text: str) -> str:
    """Replace each accented Latin letter with its base letter, preserving the string length."""
    return text if text.isascii() else text.translate(_ACCENT_MAP)
