"""Tests that SimHash clustering matches a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from aquifer.llm import queries, shingles
from aquifer.llm.components import MAX_EDGES_PER_TASK
from aquifer.llm.corpus import load_corpus_table
from aquifer.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    cluster_fingerprints,
    choose_band_count,
    cluster_near_duplicates,
)
from aquifer.operators.columns import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    ngrams = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(" ".join(ngram).encode(), 42) for ngram in ngrams], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def reference_clusters(fingerprints, radius=4):
    """Return the minimum id in the connected component of each (id, fingerprint) pair."""
    ids = np.array([doc_id for doc_id, _ in fingerprints])
    bits = np.array([value for _, value in fingerprints], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= radius
    while not np.array_equal(
        propagated_ids := np.where(adjacency, ids, ids.max()).min(axis=1), ids
    ):
        ids = propagated_ids
    return ids.tolist()


def expected_rows(rows):
    fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return [
        (doc_id, f"{bits:016x}", cluster_id)
        for (doc_id, bits), cluster_id in zip(
            fingerprints, reference_clusters(fingerprints)
        )
    ]


def generate_random_walk_fingerprints(n_fingerprints):
    """Generate short random walks that flip up to six bits per step, so distances fall on both sides of the radius."""
    rng = random.Random(3)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < n_fingerprints:
        start = rng.choice(fingerprints) if rng.random() < 0.9 else rng.getrandbits(64)
        fingerprints.append(
            start ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        )
    return list(
        zip(
            rng.sample(range(-n_fingerprints, n_fingerprints), n_fingerprints),
            fingerprints,
        )
    )


def assert_clusters_match_reference(spark, fingerprints, radius, tile_rows):
    df = create_literal_df(
        spark,
        [(doc_id, bits - (bits >> 63 << 64)) for doc_id, bits in fingerprints],
        "doc_id long, bits long",
    )
    clusters_df = cluster_fingerprints(df, radius, tile_rows).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        clusters_df,
        zip(
            (doc_id for doc_id, _ in fingerprints),
            reference_clusters(fingerprints, radius),
        ),
    )


@pytest.mark.parametrize("stretch", [1, 30, shingles.STRETCH_BYTES])
def test_fingerprints_match_reference(monkeypatch, stretch):
    monkeypatch.setattr(shingles, "STRETCH_BYTES", stretch)
    for text in [
        *EDGE_CASE_TEXTS[1:],
        *(generate_text(size, size) for size in (3, 4, 5, 6, 400)),
    ]:
        assert int.from_bytes(fingerprint(text.encode())) == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("radius", "tile_rows", "n_lanes"), [(4, 8192, 1), (4, 40, 2), (3, 4, 4), (0, 4, 4)]
)
def test_clusters_match_reference_across_tile_sizes(spark, radius, tile_rows, n_lanes):
    fingerprints = generate_random_walk_fingerprints(1200)
    assert (
        choose_band_count(len({bits for _, bits in fingerprints}), tile_rows, radius)
        == n_lanes
    )
    assert_clusters_match_reference(spark, fingerprints, radius, tile_rows)


def test_contracts_graph_exceeding_task_edge_limit(spark):
    with session_settings(spark, {MAX_EDGES_PER_TASK.key: "20"}):
        assert_clusters_match_reference(
            spark, generate_random_walk_fingerprints(300), 4, 8192
        )


def test_clusters_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                long_text + " more",
                *[generate_text(2, 50)] * 30,
            ]
        ),
        (3, "one"),
        (None, "one"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "bits", "fingerprint", "component_id", "stays"
    )
    assert_same_rows(cluster_near_duplicates(docs), expected_rows(rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {cluster_id for *_, cluster_id in expected_rows(rows)}
    )


def test_drop_near_duplicates_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_clusters_all_documents_without_cross_join(spark, tiny_dir):
    clusters_df = queries.simhash_classes(spark, tiny_dir)
    assert_same_rows(
        clusters_df,
        expected_rows(
            load_corpus_table(spark, tiny_dir).select("doc_id", "text").collect()
        ),
    )
    assert not re.search("Cartesian|NestedLoop", get_physical_plan(clusters_df))
