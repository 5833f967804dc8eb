"""Tests for normalizing chat records into turns and for chat template round trips. All turns here are synthetic."""

import hashlib
import json
from itertools import product

import pytest

from aquifer.llm.chat_layouts import (
    make_qa_layout,
    field_paths,
    schema_fingerprint,
    with_turns,
)
from aquifer.llm.chat_template import (
    END,
    MAX_PART_CHARS,
    START,
    escape,
    format_conversations,
    parse,
    render,
    compute_round_trip_digests,
    unescape,
)
from aquifer.operators.columns import create_literal_df
from tests.llm.support import with_conflicting_columns

EXCHANGE = [("user", "Q"), ("assistant", "A")]

RECORDS = [
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"content": "A", "role": "assistant"},
            ]
        },
        "messages",
        EXCHANGE,
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "a"}, {"text": "b"}]}]},
        "messages",
        [("user", "a\n\nb")],
    ),
    (
        {"messages": [{"role": None, "content": None}, 7]},
        "messages",
        [("", ""), ("", "")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": "", "output": "A", "meta": {"id": 1}},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"instruction": "Add", "input": 2, "output": "A"},
        "instruction_output",
        [("user", "Add\n\n2"), EXCHANGE[1]],
    ),
    (
        {"system": "S", "prompt": "Q", "completion": "A"},
        "prompt_completion",
        [("system", "S"), *EXCHANGE],
    ),
    (
        {"question": "\ud800", "answer": None},
        "question_answer",
        [("user", "?"), ("assistant", "")],
    ),
    ({"q": "Q", "a": {"text": "A"}}, "pinned", EXCHANGE),
    ({"unknown": []}, None, None),
    ([1, 2], None, None),
]


def make_turns_df(spark, rows):
    records = [
        (conv_id, turn_index, json.dumps({"role": role, "text": text}))
        for conv_id, turn_index, role, text in rows
    ]
    df = create_literal_df(
        spark, records, "conv_id long, turn int, record string"
    ).repartition(3)
    return with_conflicting_columns(df, "turns", "text", "part", "position")


def test_fingerprint_depends_only_on_field_paths():
    def fingerprint(record):
        return schema_fingerprint(field_paths(record))

    assert field_paths({"a": [{"b": 1}, {"c": {"d": None}}]}) == {
        "a",
        "a[].b",
        "a[].c",
        "a[].c.d",
    }
    assert (
        fingerprint({"a": [{"b": 1}], "c": "x"})
        == fingerprint({"c": None, "a": [{"b": 2}, {"b": 3}]})
        != fingerprint({"a": {"b": 1}, "c": 1})
    )


def test_extracts_turns_from_each_layout(spark):
    texts = [
        *(json.dumps(record) for record, _, _ in RECORDS),
        None,
        "",
        "{cut",
        "[" * 100_000,
    ]
    pinned = {
        schema_fingerprint({"q", "a", "a.text"}): make_qa_layout(
            "pinned", ("q",), "a.text"
        )
    }
    rows = sorted(
        with_turns(
            create_literal_df(spark, enumerate(texts), "n int, record string"),
            pinned=pinned,
        ).collect()
    )
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert (
        actual == [(layout, turns) for _, layout, turns in RECORDS] + [(None, None)] * 4
    )
    assert [row.fingerprint is None for row in rows] == [False] * len(RECORDS) + [
        True
    ] * 4


def test_escaping_prevents_turn_injection_via_text_or_role():
    for parts in product(["<", "|", "\\", "\n", "%0A", START, END], repeat=4):
        text = "".join(parts)
        turns = [(text, text), ("assistant", text)]
        formatted, ((start, stop),) = render(turns)
        assert parse(formatted) == turns and unescape(formatted[start:stop]) == text
        assert formatted.count("<|") == 4
    assert escape(r"a\b < c | d") == r"a\b < c | d"
    with pytest.raises(ValueError, match="whole turns"):
        parse(START + "user\ncut")


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "é😀<|")] * 2 + [(None, 0, "user", "no id")]
    turns = [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "é😀<|")] * 2,
        ("user", "last"),
    ]
    (digest,) = compute_round_trip_digests(
        make_turns_df(spark, rows), order="turn"
    ).collect()
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "é😀<|" * 2
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert tuple(digest) == (1, 6, hashes[0], 8, hashes[1], len(render(turns)[0]))
    assert compute_round_trip_digests(make_turns_df(spark, [])).collect() == []


def test_large_conversation_is_split_losslessly(spark):
    turns = [
        ("assistant", f"{index} " + "x" * (MAX_PART_CHARS // 2 if index < 5 else 1))
        for index in range(3000)
    ]
    turns_df = make_turns_df(
        spark, [(7, index, *turn) for index, turn in enumerate(turns)]
    )
    pieces = sorted(format_conversations(turns_df, order="turn").collect())
    assert [(row.part, row.piece) for row in pieces] == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (2, 0),
    ]
    assert "".join(row.text for row in pieces) == render(turns)[0]
    (digest,) = compute_round_trip_digests(turns_df, order="turn").collect()
    assert (
        digest.loss_sha256
        == hashlib.sha256("".join(text for _, text in turns).encode()).hexdigest()
    )
