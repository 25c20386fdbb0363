"""Normalize obfuscated spellings and match weighted terms with a single Aho-Corasick automaton."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick
import numpy as np

from linernotes.llm.arrays import lengths_to_offsets, code_points, map_characters

# Lowercase Cyrillic, Greek and other characters that resemble a Latin letter in upper or lower case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ո",
    "o": "оοօ",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# Leetspeak digits. Since 1 can mean either i or l, both letters fold to the same character.
LEET_SUBSTITUTIONS = {
    "a": "4",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1l",
    "o": "0",
    "s": "5",
    "t": "7",
}
STEM_WILDCARD = "*"
"""A term that ends with this wildcard is matched as a word prefix."""

_FOLDING_MAP = {
    variant: letter
    for table in (HOMOGLYPHS, LEET_SUBSTITUTIONS)
    for letter, variants in table.items()
    for variant in variants
}
_SPACE, _UNSEEN = ord(" "), 0


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] not in "LMN":
        return _UNSEEN if category == "Cf" else _SPACE
    lower = character.lower()[0]
    return ord(_FOLDING_MAP.get(lower, lower))


def fold_texts(texts: Iterable[str]) -> list[str]:
    """Normalize each text to lowercase words separated by single spaces, with one leading and one trailing space.

    Full-width and styled letters, homoglyphs and leetspeak digits are mapped to plain letters, as are ``@`` and
    ``!`` inside a word and one or two ``$`` adjacent to a word. Invisible characters are removed.
    """
    padded = [f"  {unicodedata.normalize('NFKC', text)}  " for text in texts]
    codes = code_points("".join(padded))
    folded = map_characters(codes, _fold_character)
    in_word = folded > _SPACE
    for symbol, letter in ("@a", "!i"):
        positions = np.flatnonzero(codes == ord(symbol))
        folded[positions[in_word[positions - 1] & in_word[positions + 1]]] = ord(letter)
    positions = np.flatnonzero(codes == ord("$"))
    before = positions - 1 - (codes[positions - 1] == ord("$"))
    after = positions + 1 + (codes[positions + 1] == ord("$"))
    is_short_run = (
        (after - before < 4) & (codes[before] != ord("$")) & (codes[after] != ord("$"))
    )
    folded[positions[is_short_run & (in_word[before] | in_word[after])]] = ord("s")

    folded[lengths_to_offsets([len(text) for text in padded])[:-1]] = ord("\n")
    folded = folded[folded != _UNSEEN]
    is_repeated_space = (folded == _SPACE) & (np.roll(folded, 1) == _SPACE)
    return folded[~is_repeated_space].tobytes().decode("utf-32-le").split("\n")[1:]


class LexiconMatcher:
    """Match weighted words, phrases and stems, ignoring matches inside allowlisted phrases (``exceptions``)."""

    def __init__(self, terms: Mapping[str, float], exceptions: Iterable[str] = ()):
        patterns: dict[str, float | None] = {}
        for term, pattern in zip(terms, fold_texts(terms)):
            pattern = pattern.rstrip() if term.endswith(STEM_WILDCARD) else pattern
            patterns[pattern] = max(terms[term], patterns.get(pattern, 0.0))
        self.automaton = ahocorasick.Automaton()
        for pattern, weight in (
            patterns | dict.fromkeys(fold_texts(exceptions))
        ).items():
            if pattern.strip():
                self.automaton.add_word(pattern, (len(pattern), weight))
        self.automaton.make_automaton()

    def weigh(self, folded_text: str) -> tuple[int, float]:
        """Return the hit count and total weight for a folded text, keeping the highest weight per start position."""
        matches = self.automaton.iter(folded_text) if len(self.automaton) else ()
        sorted_matches = sorted(
            (end - length, weight is not None, end, weight or 0.0)
            for end, (length, weight) in matches
        )
        hits: dict[int, float] = {}
        exception_end = -1
        for start, is_term, end, weight in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[start] = max(weight, hits.get(start, 0.0))
        return len(hits), sum(hits.values())
