"""Hashed word shingles."""

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
from xxhash import xxh64_digest

SEED = 42

# Long texts are processed in chunks of about this size to avoid materializing all their words at once.
STRETCH_BYTES = 1 << 18

WHITESPACE_PATTERN = re.compile(rb"[\x20\x09-\x0D]")


def shingle_hashes(text: bytes, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield, per chunk, the XXH64 of every space-joined shingle of ``shingle_size`` words, including duplicates.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than
    ``shingle_size`` words yields a single shingle, and a text with no words yields nothing.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        boundary = WHITESPACE_PATTERN.search(text, start + STRETCH_BYTES)
        stop = boundary.end() if boundary else len(text)
        words += text[start:stop].lower().split()
        start = stop
        if len(words) >= shingle_size:
            yield _hash_shingles(
                map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
            )
            words, is_short = words[len(words) - shingle_size + 1 :], False
    if is_short and words:
        yield _hash_shingles(iter([b" ".join(words)]))


def _hash_shingles(shingles: Iterator[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), ">u8")
