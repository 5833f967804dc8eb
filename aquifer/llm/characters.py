"""Vectorized character-level text normalization and word splitting."""

import re
import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence

import numpy as np

SPACE = ord(" ")

# Long texts are processed in chunks of about this many characters to bound the size of intermediate arrays.
STRETCH_CHARS = 1 << 18

# Sentinel values for the lookup table, outside the Unicode range.
_DELETED = sys.maxunicode + 1
_UNSEEN = sys.maxunicode + 2

# Kana and Han are written without spaces, so each character is treated as a word.
UNSPACED_SCRIPT_PATTERN = re.compile("[\u3040-\u30ff\u3400-\u9fff]")
WORD_SEPARATOR_PATTERN = re.compile(r"[\s\u3001\u3002]")


class CharacterNormalizer:
    """Applies a rule that maps each character to a replacement, a space (word boundary) or "" (deleted)."""

    def __init__(self, rule: Callable[[str], str]):
        self._rule = rule
        self._table = np.full(sys.maxunicode + 1, _UNSEEN, np.uint32)

    def codes(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the code points of all words, delimited and padded by single spaces, and each text's word count."""
        raw = np.frombuffer(" ".join(["", *texts, ""]).encode("utf-32-le"), "<u4")
        codes = self._table[raw]
        if codes.max() == _UNSEEN:
            for code in np.unique(raw[codes == _UNSEEN]).tolist():
                self._table[code] = (
                    ord(mapped[0]) if (mapped := self._rule(chr(code))) else _DELETED
                )
            codes = self._table[raw]
        text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
        if codes.max() == _DELETED:
            text_ends -= np.searchsorted(np.flatnonzero(codes == _DELETED), text_ends)
            codes = codes[codes != _DELETED]
        in_word = codes != SPACE
        word_ends = np.flatnonzero(in_word[:-1] & ~in_word[1:])
        in_word[word_ends + 1] = in_word[0] = True
        return codes[in_word], np.diff(np.searchsorted(word_ends, text_ends), prepend=0)

    def spaced(self, text: str) -> str:
        """Return the normalized words of a text, delimited and padded by single spaces."""
        parts = (
            self.codes([chunk])[0][1:].tobytes().decode("utf-32-le")
            for chunk in iter_text_chunks(text)
        )
        return " " + "".join(parts)


def iter_text_chunks(text: str) -> Iterator[str]:
    """Yield consecutive chunks of a text, split at word boundaries. An empty text yields nothing."""
    start = 0
    while start < len(text):
        separator = WORD_SEPARATOR_PATTERN.search(text, start + STRETCH_CHARS)
        stop = separator.end() if separator else len(text)
        yield text[start:stop]
        start = stop


def normalize_unicode(text: str) -> str:
    """Apply NFKC to fold ligatures, styled and full-width letters, and pad Kana and Han characters with spaces."""
    return (
        text
        if text.isascii()
        else UNSPACED_SCRIPT_PATTERN.sub(
            r" \g<0> ", unicodedata.normalize("NFKC", text)
        )
    )


def word_character(character: str) -> str:
    """Lowercase letters, marks and digits, drop invisible format characters, and map the rest to a space."""
    category = unicodedata.category(character)
    if category[0] in "LMN":
        return character.lower()
    return "" if category == "Cf" else " "
