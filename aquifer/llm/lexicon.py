"""Weighted lexicon matching that handles obfuscated text, such as homoglyphs and leetspeak."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick

from aquifer.llm.characters import (
    CharacterNormalizer,
    normalize_unicode,
    word_character,
)

# Maps Latin letters to their Cyrillic, Greek and phonetic homoglyphs.
HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВΒЬ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һнНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}

# Match the Unicode names of enclosed and small-capital Latin letters, and of combining marks. Ordinary accented
# letters are preserved because they distinguish words in many languages.
LATIN_VARIANT_PATTERN = re.compile(
    r"LATIN (?:SMALL |CAPITAL )*LETTER (?:SMALL CAPITAL )?([A-Z])$"
)
COMBINING_MARK_PATTERN = re.compile("COMBINING |VARIATION SELECTOR")

# Leetspeak substitutions by position. At a word boundary, most symbols are just punctuation.
# The digit 1 is ambiguous ("i" or "l"), so it is resolved during matching.
LEET_WORD_END_MAP = str.maketrans("023456789", "ozeasgtbg")
LEET_WORD_START_MAP = LEET_WORD_END_MAP | str.maketrans("$", "s")
LEET_MID_WORD_MAP = LEET_WORD_START_MAP | str.maketrans("@!", "ai")

_LEET_CHAR_CLASS = "[0-9$@!]"
# Matches a maximal run of leetspeak characters that precedes a letter or ends in a digit, or exactly "$$".
_LEET_RUN_PATTERN = re.compile(
    rf"{_LEET_CHAR_CLASS}(?<!{_LEET_CHAR_CLASS}.)(?:{_LEET_CHAR_CLASS}*+(?:(?=[^\W\d_])|(?<=\d))|(?<=\$)\$(?!\$))"
)

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}


def _normalize_character(character: str) -> str:
    name = unicodedata.name(character, "")
    if COMBINING_MARK_PATTERN.match(name):
        return ""
    if variant := LATIN_VARIANT_PATTERN.search(name):
        return variant[1].lower()
    return _HOMOGLYPH_TO_LATIN.get(character) or word_character(character)


_normalizer = CharacterNormalizer(_normalize_character)


def fold(text: str) -> str:
    """Normalize text to lowercase, deobfuscated words, separated and surrounded by single spaces."""
    return _normalizer.spaced(
        _LEET_RUN_PATTERN.sub(_decode_leetspeak, normalize_unicode(text))
    )


class Lexicon:
    """Matches weighted terms, ignoring matches inside allowlisted phrases (``exceptions``).

    A term or phrase is one or more whole words; a trailing ``*`` makes the last word a prefix match.
    If several terms start at the same word, only the longest matches.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        entries = defaultdict(list)
        for term, weight in [
            *((phrase, None) for phrase in exceptions),
            *sorted(weights.items()),
        ]:
            normalized = fold(term)
            if (
                pattern := normalized[:-1] if term.endswith("*") else normalized
            ).strip():
                entries[_fold_confusables(pattern)].append((pattern, term, weight))
        self._automaton = ahocorasick.Automaton()
        for key, candidates in entries.items():
            self._automaton.add_word(key, candidates)
        self._automaton.make_automaton()

    def matches(self, normalized_text: str) -> list[tuple[str, float]]:
        """Return the term and weight of each match, in order, in text normalized by :func:`fold`."""
        matches, exception_end, last_start = [], 0, None
        for start, stop, term, weight in sorted(
            self._hits(normalized_text), key=lambda hit: (hit[0], -hit[1])
        ):
            if weight is None:
                exception_end = max(exception_end, stop)
            elif stop > exception_end and start != last_start:
                matches.append((term, weight))
                last_start = start
        return matches

    def _hits(
        self, normalized_text: str
    ) -> Iterator[tuple[int, int, str, float | None]]:
        for end_index, candidates in (
            self._automaton.iter(_fold_confusables(normalized_text))
            if len(self._automaton)
            else ()
        ):
            for pattern, term, weight in candidates:
                start, stop = end_index + 1 - len(pattern), end_index + 1
                if all(
                    actual in (expected, "1")
                    for actual, expected in zip(normalized_text[start:stop], pattern)
                ):
                    yield start, stop, term, weight


def _fold_confusables(normalized_text: str) -> str:
    """Replace "l" and "i" with "1" so that all three compare equal."""
    return normalized_text.replace("l", "1").replace("i", "1")


def _decode_leetspeak(run: re.Match) -> str:
    follows_letter = run.string[max(run.start() - 1, 0) : run.start()].isalpha()
    next_chars = run.string[run.end() : run.end() + 2]
    if next_chars[:1].isalpha():
        # No word starts with "ss", so a symbol before it must represent a letter.
        is_mid_word = follows_letter or (run[0][1:] + next_chars).lower().translate(
            LEET_MID_WORD_MAP
        ).startswith("ss")
        return run[0].translate(
            LEET_MID_WORD_MAP if is_mid_word else LEET_WORD_START_MAP
        )
    return (
        run[0].translate(LEET_MID_WORD_MAP if run[0] == "$$" else LEET_WORD_END_MAP)
        if follows_letter
        else run[0]
    )
