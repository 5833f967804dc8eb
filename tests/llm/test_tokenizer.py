"""Tests that word-by-word encoding produces the same token ids as the tokenizer library."""

import random

import pyarrow as pa
import pytest

from aquifer.llm import tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
)

WHITESPACE_CHARS = [
    " ",
    " ",
    " ",
    "\n",
    "\r",
    "\t",
    "\u00a0",
    "\u3000",
    "\u2028",
    "\x1c",
]
TEXT_FRAGMENTS = [
    *WHITESPACE_CHARS,
    "a",
    "The",
    "re",
    "é",
    "Жук",
    "ώ",
    "'s",
    "'",
    "7",
    ".",
    "!",
    "×",
    "😀",
    "—",
    "\0",
]


@pytest.mark.parametrize(
    "file", [tokenizer.DEFAULT_TOKENIZER_FILE, "word_bpe_49k.json"]
)
def test_token_ids_match_reference_under_cache_eviction(monkeypatch, file):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_WORDS", 600)
    encoder = tokenizer.Encoder(plain_tokenizer(file).to_str())
    rng = random.Random(5)
    random_batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(2000)]
        for _ in range(4)
    ]
    for texts in (
        [""],
        ["", ""],
        [" "],
        EDGE_CASE_TEXTS[1:],
        *random_batches,
        [generate_text(0, 20_000)],
        [generate_text(0, 9)],
        [],
    ):
        encoded = encoder.encode(pa.array(["left out", *texts])[1:], 2)
        assert [ids.tolist() for ids in encoded] == [
            reference_token_ids(text, 2, file) for text in texts
        ]
