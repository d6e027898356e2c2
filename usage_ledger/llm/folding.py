"""Normalize obfuscated spellings so they can be matched against a word list."""

import sys
import unicodedata

import numpy as np

# Maps each Latin letter to its Cyrillic and Greek homoglyphs and leetspeak digits.
# The digit 1 can represent i or l, so both letters normalize to i.
HOMOGLYPHS = {
    "a": "АаΑα4",
    "b": "ВвΒβ8",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε3",
    "g": "ɡ69",
    "h": "НнһΗη",
    "i": "ІіΙιıl1",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜμ",
    "n": "Νν",
    "o": "ОоΟο0",
    "p": "РрΡρ",
    "s": "Ѕѕ5",
    "t": "ТтΤτ7",
    "u": "υ",
    "x": "ХхΧχ",
    "y": "Уу",
    "z": "Ζζ2",
}
# Symbols treated as letters inside a word and as punctuation elsewhere. A dollar sign may also begin a word.
SYMBOL_SUBSTITUTIONS = {"@": "a", "!": "i", "|": "i", "$": "s"}

_DROPPED, _SPACE = 0, ord(" ")
_ALPHABETIC_PLANES_END = 0x20000


class TextNormalizer:
    """Normalize text to lowercase words separated and surrounded by single spaces.

    Full-width and styled letters map to their plain forms, and homoglyphs and digits to Latin letters. Invisible
    characters and uncomposed combining marks are removed. Accents are preserved because they distinguish words in
    most languages.
    """

    def __init__(self):
        to_latin = {
            homoglyph: letter
            for letter, homoglyphs in HOMOGLYPHS.items()
            for homoglyph in homoglyphs
        }
        self._table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
        self._table[:_ALPHABETIC_PLANES_END] = [
            self._fold_one(chr(code), to_latin)
            for code in range(_ALPHABETIC_PLANES_END)
        ]

    @staticmethod
    def _fold_one(character: str, to_latin: dict[str, str]) -> int:
        if unicodedata.category(character) in ("Cf", "Mn", "Mc", "Me"):
            return _DROPPED
        normalized = unicodedata.normalize("NFKC", character)
        lower = (normalized if len(normalized) == 1 else character).lower()[0]
        return ord(to_latin.get(lower, lower)) if lower.isalnum() else _SPACE

    def __call__(self, text: str) -> str:
        code_points = np.frombuffer(
            f" {unicodedata.normalize('NFC', text)} ".encode("utf-32-le"), np.uint32
        )
        normalized = self._table.take(code_points)
        for symbol in filter(text.__contains__, SYMBOL_SUBSTITUTIONS):
            positions = np.flatnonzero(code_points == ord(symbol))
            in_word = (normalized[positions + 1] != _SPACE) & (
                (normalized[positions - 1] != _SPACE) | (symbol == "$")
            )
            normalized[positions[in_word]] = ord(SYMBOL_SUBSTITUTIONS[symbol])
        normalized = normalized[normalized != _DROPPED]
        keep_mask = normalized != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        return " " + normalized[keep_mask].tobytes().decode("utf-32-le")
