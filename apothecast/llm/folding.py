"""Text normalisation to plain lowercase words, so that obfuscated spellings match their originals."""

from __future__ import annotations

import re
from unicodedata import category, normalize

# Cyrillic, Greek, small-capital and barred homoglyphs of each Latin letter.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьЬβΒʙ",
    "c": "сСᴄ¢",
    "d": "ԁđᴅ",
    "e": "еЕεΕєᴇ€",
    "f": "ƒꜰ",
    "g": "ɡɢ",
    "h": "нНһΗħʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏłʟ",
    "m": "мМΜᴍ",
    "n": "пηΝɴ",
    "o": "оОοΟσøᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υμᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}

# Digits and symbols that replace letters in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TRANSLATION = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!]+")
_INVISIBLE_CATEGORIES = ("Mn", "Me", "Cf")


class _NormalisationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        visible_chars = (
            char
            for char in normalize("NFKD", chr(code))
            if category(char) not in _INVISIBLE_CATEGORIES
        )
        casefolded = "".join(
            _HOMOGLYPH_TO_LATIN.get(char) or _HOMOGLYPH_TO_LATIN.get(char.lower(), char)
            for char in visible_chars
        ).casefold()
        self[code] = "".join(
            char if char.isalnum() or char in LEET_SUBSTITUTIONS else " "
            for char in casefolded
        ).replace("l", "i")
        return self[code]


_NORMALISATION_TABLE = _NormalisationTable()


def normalise_words(text: str) -> list[str]:
    """Split text into case-folded words, removing accents and invisible characters and decoding homoglyphs and leetspeak.

    ``l`` is mapped to ``i``, because ``1`` and ``I`` can stand for either letter. Standalone numbers are preserved.
    Symbols at the end of a word are treated as punctuation, except for a trailing ``$$``.
    """
    return _LEET_RUN_PATTERN.sub(
        _decode_leet, text.translate(_NORMALISATION_TABLE)
    ).split()


def _decode_leet(match: re.Match) -> str:
    run, text = match[0], match.string
    if text[match.end() : match.end() + 1].isalpha():
        return run.translate(_LEET_TRANSLATION)
    if text[max(match.start() - 1, 0) : match.start()].isalpha():
        return "ss" if run == "$$" else run.rstrip("@$!").translate(_LEET_TRANSLATION)
    return re.sub(r"\D", " ", run)
