"""Tests that sequence packing preserves every token and respects the sequence limits."""

import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from aquifer.llm import queries
from aquifer.llm.chat_template import render
from aquifer.llm.corpus import load_corpus_table
from aquifer.llm.packing import (
    SPANS_TYPE,
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack_examples,
)
from aquifer.operators.columns import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    plain_tokenizer,
    generate_text,
    with_conflicting_columns,
)


def group_contiguous_pieces(pieces, key_col, offset_col):
    """Group pieces by key in offset order, asserting that each group is contiguous from offset 0."""
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[offset_col]):
        groups[piece[key_col]].append(piece)
    for group in groups.values():
        assert [piece[offset_col] for piece in group] == [
            0,
            *accumulate(piece.length for piece in group[:-1]),
        ]
    return groups


def assert_within_limits(pieces, limits):
    for group in group_contiguous_pieces(pieces, "sequence_id", "offset").values():
        assert (
            sum(piece.length for piece in group) <= limits.tokens
            and len(group) <= limits.segments
        )
        assert sum(piece.loss_tokens for piece in group) <= limits.loss_tokens


def concat_token_ids(pieces):
    return np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")


def test_pack_bins_greedily_selects_largest_dot_product():
    capacity = np.array([100, 5, 40])
    rng = np.random.default_rng(1)
    demands = np.column_stack(
        [rng.permutation(60) + 1, np.ones(60, int), rng.integers(0, 25, 60)]
    )
    weights = (demands / capacity).mean(axis=0)
    unpacked = list(range(60))
    expected = []
    while unpacked:
        remaining_capacity = capacity.copy()
        expected.append([])
        while candidates := [
            row for row in unpacked if (demands[row] <= remaining_capacity).all()
        ]:
            best = max(
                candidates,
                key=lambda row: sum(
                    weights * demands[row] / capacity * remaining_capacity / capacity
                ),
            )
            remaining_capacity -= demands[best]
            unpacked.remove(best)
            expected[-1].append(best)
    assert list(pack_bins(demands, capacity)) == expected


def test_pack_bins_balances_loss_tokens():
    demands = np.array([(50, 1, 45)] * 3 + [(50, 1, 5)] * 3)
    assert list(pack_bins(demands, np.array([100, 4, 50]))) == [[0, 3], [1, 4], [2, 5]]


def test_packs_edge_case_rows_without_losing_tokens(spark):
    texts = dict(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]))
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts.items(), (None, "no id")]),
        "pool",
        "spans",
        "start",
    )
    limits = SequenceLimits(16, 3, 16)
    pieces = pack_examples(docs, 0, limits).collect()
    assert_within_limits(pieces, limits)
    reassembled = {
        doc_id: concat_token_ids(group).tolist()
        for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items()
    }
    assert reassembled == {
        doc_id: reference_token_ids(text, 0) for doc_id, text in texts.items()
    }


def test_handles_duplicate_rows_empty_input_and_invalid_limits(spark):
    assert sorted(
        piece.offset
        for piece in pack_examples(
            make_documents_df(spark, [(1, "one")] * 2), 0
        ).collect()
    ) == [0, 2]
    assert pack_examples(make_documents_df(spark, []), 0).collect() == []
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)


def test_instruction_data_respects_all_limits_regardless_of_partitioning(spark):
    # Synthetic chat turns.
    answers = {doc_id: generate_text(doc_id, 1 + doc_id % 23) for doc_id in range(1500)}
    rows = [
        (
            doc_id,
            *render(
                [("user", generate_text(-doc_id, doc_id % 17)), ("assistant", text)]
            ),
        )
        for doc_id, text in answers.items()
    ]
    examples = create_literal_df(
        spark, rows, f"doc_id long, text string, loss {SPANS_TYPE}"
    )
    limits = SequenceLimits(256, 4, 50)
    pieces, repartitioned_pieces = (
        pack_examples(examples.repartition(n), 0, limits, loss_spans="loss").collect()
        for n in (1, 5)
    )
    assert sorted(pieces) == sorted(repartitioned_pieces)
    assert_within_limits(pieces, limits)
    for doc_id, group in group_contiguous_pieces(pieces, "doc_id", "start").items():
        mask = np.frombuffer(b"".join(piece.loss_mask for piece in group), bool)
        assert (
            plain_tokenizer().decode(concat_token_ids(group)[mask].tolist())
            == answers[doc_id]
        )
        assert len(group) == 1 or mask.sum() > limits.loss_tokens


@pytest.mark.parametrize(
    ("texts", "padding"), [(["a b c", "d"], 10), (["a b c", "d e f"], 0)]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, texts, padding):
    limits = SequenceLimits(tokens=16)
    (row,) = assemble_sequences(
        pack_examples(make_documents_df(spark, enumerate(texts)), 0, limits), 9, limits
    ).collect()
    ids = [*reference_token_ids(texts[0], 0), *reference_token_ids(texts[1], 0)]
    assert (
        concat_token_ids([row]).tolist() == ids + [9] * padding
        and list(row.loss_mask) == [1] * len(ids) + [0] * padding
    )
    assert (sum(row.segment_lengths), row.padding) == (len(ids), padding)


def test_query_packs_all_documents_with_high_utilization(spark, tiny_dir):
    pieces = queries.packed_pieces(spark, tiny_dir).collect()
    ids_by_doc = {
        row.doc_id: np.array(reference_token_ids(row.text, 0), "<u4")
        for row in load_corpus_table(spark, tiny_dir).collect()
    }
    assert_within_limits(pieces, SequenceLimits())
    assert (
        group_contiguous_pieces(pieces, "doc_id", "start").keys() == ids_by_doc.keys()
    )
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
    n_tokens = sum(piece.length for piece in pieces)
    assert (
        n_tokens
        == sum(map(len, ids_by_doc.values()))
        > 0.98 * 1024 * len({piece.sequence_id for piece in pieces})
    )
