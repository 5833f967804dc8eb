"""Tests that the token store round-trips losslessly for full scans and single-document reads."""

import zlib
from dataclasses import replace
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from aquifer.llm import queries
from aquifer.llm.corpus import load_corpus_table
from aquifer.llm.token_store import COMPRESSION_LEVEL, TokenStore
from aquifer.sources.storage import write_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def stored(documents):
    rows = sorted(documents.collect(), key=lambda row: row.start)
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ]


def expected(rows, end_id=2):
    rows = sorted(rows, key=lambda row: row[0])
    ids = [reference_token_ids(text, end_id) for _, text in rows]
    return list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip(spark, tmp_path, end_id):
    rows = [*enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)], -4), (-1, "one")]
    location = f"{tmp_path}/a store"
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (None, "no id")]), "shard", "start"
    )
    TokenStore.write(docs, location, end_id)
    assert stored(TokenStore.open(spark, location).read(spark)) == expected(
        rows, end_id
    )


def test_dictionary_improves_compression_and_allows_random_access(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 40)) for doc_id in range(1000)]
    store = TokenStore.write(make_documents_df(spark, rows), str(tmp_path), 2)
    assert stored(store.read(spark, "doc_id = 700")) == expected(rows)[700:701]
    baseline_bytes = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes(), COMPRESSION_LEVEL))
        for *_, ids in expected(rows)
    )
    entries = store.index(spark).collect()
    assert sum(entry.n_bytes for entry in entries) < 0.9 * baseline_bytes

    with pytest.raises(ValueError, match="not written with this store's dictionary"):
        next(replace(store, dictionary=b"another").frames(entries[0].shard, [(0, 0)]))
    write_bytes(spark, f"{tmp_path}/dictionary.zstd", b"another")
    with pytest.raises(ValueError, match="does not match its hash"):
        TokenStore.open(spark, str(tmp_path))


def test_store_allows_empty_input_but_rejects_overwrite(spark, tmp_path):
    with pytest.raises(ValueError, match="no finished token store"):
        TokenStore.open(spark, str(tmp_path))
    assert (
        stored(
            TokenStore.write(make_documents_df(spark, []), str(tmp_path), 2).read(spark)
        )
        == []
    )
    with pytest.raises(FileExistsError):
        TokenStore.write(make_documents_df(spark, [(1, "later")]), str(tmp_path), 2)


def test_ignores_shard_from_failed_task_attempt(spark, tmp_path):
    store = TokenStore.write(make_documents_df(spark, [(1, "first")]), str(tmp_path), 2)
    (shard,) = tmp_path.glob("shards/*.bin")
    shard.with_stem("00000000-lost").write_bytes(shard.read_bytes()[:-3])
    assert stored(store.read(spark)) == expected([(1, "first")])


def test_query_round_trips_all_documents(spark, data_dir):
    rows = expected(
        load_corpus_table(spark, data_dir).select("doc_id", "text").collect()
    )
    digests = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in rows
    ]
    assert_same_rows(queries.stored_token_ids(spark, data_dir), digests)
