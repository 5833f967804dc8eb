"""Tests that candidate filtering and bit-parallel matching agree with dynamic-programming edit distance. Items are synthetic."""

import random

import pytest

from aquifer.llm import queries
from aquifer.llm.corpus import load_corpus_table
from aquifer.llm.decontamination import (
    BENCHMARK_CHUNK_BYTES,
    LeakFinder,
    find_closest_match,
    drop_contaminated,
    find_leaks,
)
from aquifer.operators.columns import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, session_settings

BENCHMARK_ITEM = "Which planet of our solar system has the most moons today?"


def reference_closest_match(pattern, words):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, word in enumerate(words, 1):
        previous, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    previous[i] + (pattern_word != word),
                    previous[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randrange(2)] = rng.choices(
            "abcd", k=rng.randrange(2)
        )
    return words


def test_bit_parallel_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, words = (
            rng.choices("abc", k=rng.randrange(min_length, 90)) for min_length in (1, 0)
        )
        assert find_closest_match(pattern, words) == reference_closest_match(
            pattern, words
        )


@pytest.mark.parametrize("percent", [0, 20, 35])
def test_finds_exactly_the_matches_within_edit_distance_threshold(percent):
    rng, n_found = random.Random(percent), 0
    items = [rng.choices("abcd", k=rng.randrange(5, 30)) for _ in range(8)]
    finder = LeakFinder(enumerate(map(" ".join, items)), percent / 100)
    for _ in range(150):
        prefix, suffix = (rng.choices("abcdxyz", k=rng.randrange(25)) for _ in range(2))
        words = (
            prefix
            + apply_random_edits(rng, rng.choice(items), rng.randrange(9))
            + suffix
        )
        matches = [
            (item_id, len(item), *reference_closest_match(item, words))
            for item_id, item in enumerate(items)
        ]
        expected = [match for match in matches if 100 * match[2] <= percent * match[1]]
        assert finder.leaks(" ".join(words)) == expected
        n_found += len(expected)
    assert n_found > 20


def test_scripts_without_spaces_are_matched_by_character():
    assert LeakFinder([(1, "太阳系中哪颗行星的卫星最多")]).leaks(
        "请问太阳系里哪颗行星的卫星最多呢"
    ) == [(1, 13, 1, 15)]


def test_short_item_requires_whole_document_match():
    finder = LeakFinder([(1, "Name a prime."), (2, "?")])
    assert finder.leaks("NAME a prime!") == [(1, 3, 0, 3)]
    assert finder.leaks("They name a prime minister.") == finder.leaks("") == []


@pytest.mark.parametrize("portion_bytes", ["100", "1000000"])
def test_handles_edge_case_rows(spark, portion_bytes):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (2, None),
        (3, ""),
        (4, "one"),
        (5, "never seen in any of the texts"),
    ]
    benchmark = with_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string"), "size", "portion"
    )
    reworded = BENCHMARK_ITEM.replace("our", "the").replace(" today", "")
    contaminated_rows = [
        (50, f"{generate_text(0, 90_000)}\n{BENCHMARK_ITEM.upper()}"),
        (51, reworded),
        (51, reworded),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*enumerate(EDGE_CASE_TEXTS), *contaminated_rows, (None, BENCHMARK_ITEM)],
        ),
        "leaks",
    )
    with session_settings(spark, {BENCHMARK_CHUNK_BYTES.key: portion_bytes}):
        leaks_df = find_leaks(docs, benchmark)
        clean_df = drop_contaminated(docs, benchmark)
    expected_matches = [(50, 0, 90_011), (51, 2, 10), (51, 2, 10)]
    whole_doc_match = (EDGE_CASE_TEXTS.index("one"), 4, 1, 0, 1)
    assert_same_rows(
        leaks_df,
        [
            whole_doc_match,
            *(
                (doc_id, item_id, 11, *match)
                for doc_id, *match in expected_matches
                for item_id in (1, None)
            ),
        ],
    )
    assert_same_rows(clean_df, docs.filter("doc_id < 50 AND NOT text <=> 'one'"))


def test_empty_input_returns_no_leaks(spark):
    docs = make_documents_df(spark, [(1, BENCHMARK_ITEM)])
    benchmark = create_literal_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    assert (
        find_leaks(docs.limit(0), benchmark).collect()
        == find_leaks(docs, benchmark.limit(0)).collect()
        == []
    )


def test_query_finds_every_verbatim_item_without_a_shuffle(spark, data_dir):
    docs, items = (
        load_corpus_table(spark, data_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    leaks_df = queries.benchmark_leaks(spark, data_dir)
    detected_pairs = {(row.doc_id, row.item_id) for row in leaks_df.collect()}
    assert (
        verbatim_pairs
        and verbatim_pairs <= detected_pairs
        and len(detected_pairs) < 1.2 * len(verbatim_pairs)
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
