"""Encode texts as token ids using a ``tokenizers`` definition.

A byte-level tokenizer never merges bytes across word boundaries, so a text's ids are the concatenation
of its words' ids. Each worker therefore encodes a word once and caches the result, which matches the
library's output at several times the speed. Other tokenizers fall back to encoding each text in full.
"""

import codecs
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from aquifer.sources.storage import read_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The dtype of token ids in memory and in binary columns.
ID_TYPE = np.dtype("<u4")

# Target bytes of text per encode call.
ENCODE_BATCH_BYTES = 2 << 20

# Per-worker word cache limit, at about 150 bytes per entry. On overflow the newer half is evicted: common
# words are seen early, so the newer entries are mostly words that never recur.
MAX_REMEMBERED_WORDS = 450_000

# Lookup tables for the possible lead bytes of UTF-8 whitespace characters, and for ASCII letters.
IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

# An optional space followed by Latin, Greek or Cyrillic letters, which the pre-tokenizer would not split further.
PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"

# The byte-level alphabet: printable bytes map to themselves, and the rest map to code points starting at 256.
_SPARE_CODE_POINTS = count(256)
BYTE_ALPHABET = "".join(
    chr(
        byte
        if chr(byte).isprintable() and byte != ord(" ")
        else next(_SPARE_CODE_POINTS)
    )
    for byte in range(256)
)


def read_tokenizer_definition(spark: SparkSession, location: str | None = None) -> str:
    """Read a tokenizer file, defaulting to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    location = (
        location
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_TOKENIZER_FILE}"
    )
    return read_bytes(spark, location).decode()


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the per-process encoder, so that its word cache is reused across tasks."""
    return Encoder(definition)


class Encoder:
    """Encodes texts without truncation or added special tokens. Special token strings are treated as ordinary text."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(self.tokenizer.get_vocab().values()) + 1
        self._merger = (
            Tokenizer(self.tokenizer.model)
            if _supports_word_splitting(json.loads(definition))
            else None
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array, end_id: int) -> list[np.ndarray]:
        """Return the token ids of each text, followed by ``end_id``. Texts must not be null."""
        end_bytes = ID_TYPE.type(end_id).tobytes()
        encoded = (
            self._encode_by_word(texts)
            if self._merger
            else self._encode_each(texts.to_pylist())
        )
        return [np.frombuffer(ids + end_bytes, ID_TYPE) for ids in encoded]

    def encode_with_offsets(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of a text and each token's start and end offsets, in code points."""
        encoding = self.tokenizer.encode(text, add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE), np.array(
            encoding.offsets, np.int64
        ).reshape(-1, 2)

    def _encode_each(self, texts: list[str]) -> Iterator[bytes]:
        for batch in batched(texts, 64):
            for encoding in self.tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            ):
                yield np.array(encoding.ids, ID_TYPE).tobytes()

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        content, text_offsets = _get_data_and_offsets(texts.cast(pa.large_string()))
        word_offsets = _find_word_boundaries(content, text_offsets)
        words = _array_from_buffers(content, word_offsets).dictionary_encode()
        ids, id_offsets = _get_data_and_offsets(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return _array_from_buffers(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each distinct word, encoding and caching any cache misses."""
        if len(self._known) > MAX_REMEMBERED_WORDS:
            self._known = dict(islice(self._known.items(), MAX_REMEMBERED_WORDS // 2))
        word_bytes = words.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._known.get, word_bytes), object, len(words))
        misses = np.flatnonzero(~ids.astype(bool))
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.large_string()), PLAIN_WORD_PATTERN
        ).to_numpy(False)
        ids[misses[is_plain]] = np.fromiter(
            self._merge_plain(word_bytes[misses[is_plain]]), object
        )
        ids[misses[~is_plain]] = np.fromiter(
            self._encode_each(list(map(bytes.decode, word_bytes[misses[~is_plain]]))),
            object,
        )
        self._known.update(zip(word_bytes[misses], ids[misses]))
        return pa.array(ids, pa.large_binary())

    def _merge_plain(self, words: np.ndarray) -> Iterator[bytes]:
        """Encode plain words in bulk directly with the BPE model, separated by a null byte that never merges."""
        separator_id = self._merger.token_to_id(BYTE_ALPHABET[0])
        for batch in batched(words, 4096):
            sequences = [
                codecs.charmap_decode(b"\0".join([*chunk, b""]), None, BYTE_ALPHABET)[0]
                for chunk in batched(batch, 64)
            ]
            ids = np.concatenate(
                [encoding.ids for encoding in self._merger.encode_batch_fast(sequences)]
            ).astype(ID_TYPE)
            end_offsets = np.flatnonzero(ids == separator_id) - np.arange(len(batch))
            yield from _array_from_buffers(
                ids[ids != separator_id], np.append(0, end_offsets) * ID_TYPE.itemsize
            ).to_numpy(False)


def _supports_word_splitting(definition: dict) -> bool:
    """Return whether the tokenizer is plain byte-level BPE with no multi-byte token containing the null byte."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            model.get("type"),
        )
        == ("ByteLevel", False, "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not definition.get("normalizer")
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and all(token["special"] for token in definition.get("added_tokens", ()))
        and all(character in model["vocab"] for character in BYTE_ALPHABET)
        and sum(BYTE_ALPHABET[0] in token for token in model["vocab"]) == 1
    )


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where the tokenizer is guaranteed to split, regardless of the rest of the text."""
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_offsets] = True
    candidates = np.flatnonzero(content[1:-1] < ord("A")) + 1
    prev_byte = content[candidates - 1]
    curr_byte = content[candidates]
    next_byte = content[candidates + 1]
    precedes_word = ~IS_WHITESPACE_LEAD_BYTE[next_byte]
    # Split before punctuation, a digit or whitespace that follows a letter, and before a word's leading space.
    is_boundary[
        candidates[IS_LETTER[prev_byte] | (curr_byte == ord(" ")) & precedes_word]
    ] = True
    # Split after a newline with no adjacent whitespace.
    is_boundary[
        candidates[
            (curr_byte == ord("\n"))
            & precedes_word
            & (prev_byte > ord(" "))
            & (prev_byte < 128)
        ]
        + 1
    ] = True
    return np.flatnonzero(is_boundary)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based value offsets of a large string or large binary array."""
    _, offsets_buffer, content = values.buffers()
    if not len(values) or content is None:
        return np.empty(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _array_from_buffers(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy large binary array from a data buffer and value offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )
