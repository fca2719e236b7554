"""Match weighted terms in text, handling obfuscation by homoglyphs, leetspeak and invisible characters."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from operator import or_

from ahocorasick import Automaton

from starmart.llm.words import LETTERS_AND_DIGITS, normalize_characters

# Cyrillic, Greek and phonetic letters that are confusable with a Latin letter in lower or upper case.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһη",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пν",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}

# Leetspeak substitutions. These are ambiguous: "1" can also mean "l", and a symbol can be ordinary punctuation.
LEET_DIGITS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
LEET_SYMBOLS = {"!": "i", "$": "s", "@": "a"}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
# Soft hyphen, combining diacritics and zero-width characters, all stripped during normalisation.
_INVISIBLE_CHARS = r"\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff"
_OBFUSCATION_PATTERN = re.compile(f"[{''.join(_HOMOGLYPH_TO_LATIN)}{_INVISIBLE_CHARS}]")
_LEET_PATTERN = re.compile(r"[0-9!$@]+")
_LEET_TRANSLATIONS = [
    str.maketrans(LEET_DIGITS | {"1": letter} | symbols)
    for symbols in ({}, LEET_SYMBOLS)
    for letter in "il"
]


def get_normalized_variants(text: str) -> list[str]:
    """Return the deobfuscated variants of a text as lower-case, single-spaced words, most likely first.

    Digits and symbols are decoded as leetspeak only when adjacent to a letter, so numbers are preserved.
    Accented letters are also preserved because they distinguish words.
    """
    normalized = _OBFUSCATION_PATTERN.sub(
        lambda match: _HOMOGLYPH_TO_LATIN.get(match[0], ""),
        unicodedata.normalize("NFKC", text).casefold(),
    )
    variants = [normalized]
    if _LEET_PATTERN.search(normalized):
        variants = dict.fromkeys(
            _LEET_PATTERN.sub(partial(_decode_leet, table), normalized)
            for table in _LEET_TRANSLATIONS
        )
    return [
        " ".join(normalize_characters(variant, LETTERS_AND_DIGITS).split())
        for variant in variants
    ]


def _decode_leet(way: dict[int, str], run: re.Match[str]) -> str:
    prev_char = run.string[run.start() - 1 : run.start()]
    next_char = run.string[run.end() : run.end() + 1]
    if next_char.isalpha():
        return run[0].translate(way)
    return run[0].rstrip("!").translate(way) if prev_char.isalpha() else run[0]


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus an allowlist of phrases within which matches are ignored.

    Entries match whole words, unless they end in ``*``, which makes them prefix matches. If several terms start
    at the same word, only the longest is counted.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()

    def search(self, text: str) -> tuple[Counter[str], int]:
        """Return each term's maximum count and the minimum word count across the text's normalised variants."""
        variants = get_normalized_variants(text)
        return reduce(or_, map(self._count_terms, variants)), min(
            variant.count(" ") + bool(variant) for variant in variants
        )

    def _count_terms(self, variant: str) -> Counter[str]:
        """Count term occurrences, matching terms and exceptions in a single Aho-Corasick pass."""
        matches = self._automaton.iter(f" {variant} ") if len(self._automaton) else ()
        longest_by_start: dict[int, str] = {}
        exception_end = -1
        sorted_matches = sorted(
            (end - length, is_term, end, entry)
            for end, (length, is_term, entry) in matches
        )
        for start, is_term, end, entry in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                longest_by_start[start] = entry
        return Counter(longest_by_start.values())

    @cached_property
    def _automaton(self) -> Automaton:
        automaton = Automaton()
        for is_term, entries in ((True, self.weights), (False, self.exceptions)):
            for entry in entries:
                if normalized := get_normalized_variants(entry)[0]:
                    pattern = (
                        f" {normalized}" if entry.endswith("*") else f" {normalized} "
                    )
                    automaton.add_word(pattern, (len(pattern), is_term, entry))
        automaton.make_automaton()
        return automaton
