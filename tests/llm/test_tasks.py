"""Tests for helpers shared by the LLM operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from aquifer.llm import characters
from aquifer.llm.arrays import find_rows, pack_columns, sum_by_key, unpack_columns
from aquifer.llm.characters import CharacterNormalizer, word_character
from aquifer.llm.html_extraction import with_main_text
from aquifer.llm.tasks import rebatch_by_size
from tests.support import get_physical_plan


def test_rebatch_preserves_row_order_and_respects_target_size():
    texts = ["x" * size for size in (0, 500, 3, 3, 40, 90, 0, 0, 200, 7)]
    batches = [
        pa.record_batch({"text": pa.array(texts[start:stop], pa.string())})
        for start, stop in ((0, 3), (3, 3), (3, 10))
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 100)
    ]
    assert sum(rebatched, []) == texts
    assert (
        all(sum(map(len, batch[:-1])) < 100 for batch in rebatched)
        and len(rebatched) == 4
    )


@pytest.mark.parametrize("largest", [1, 300, 2**40])
def test_array_aggregation_lookup_and_packing(largest):
    columns = np.random.default_rng(0).choice([0, largest // 2, largest], (3, 200))
    distinct, counts = sum_by_key(columns, np.ones(200, np.int64))
    expected, expected_counts = np.unique(columns, axis=1, return_counts=True)
    assert np.array_equal(distinct, expected) and np.array_equal(
        counts, expected_counts
    )
    assert np.array_equal(distinct[:, find_rows(distinct, columns)], columns)
    assert find_rows(distinct[:, 1:], distinct[:, :1]) == [-1]
    assert np.array_equal(unpack_columns(pack_columns(columns)), columns)


def test_normalization_is_independent_of_chunk_size(monkeypatch):
    normalizer = CharacterNormalizer(word_character)
    text = "  Hel\u200blo,,WORLD\n é9 \u200b "
    assert normalizer.spaced(text) == " hello world é9 "
    assert list(normalizer.codes(["", text, "\u200b", "a", "b c"])[1]) == [
        0,
        3,
        0,
        1,
        2,
    ]
    monkeypatch.setattr(characters, "STRETCH_CHARS", 1)
    assert normalizer.spaced(text) == " hello world é9 "


def test_columns_pass_through_regardless_of_name_or_type(spark):
    pages = spark.range(1).selectExpr(
        "'<p>x' AS html", "1 AS twin", "2 AS twin", "map(1, id) AS `a.b`", "0 AS TEXT"
    )
    result = with_main_text(pages)
    assert result.columns == ["html", "twin", "twin", "a.b", "text"]
    assert tuple(result.first()) == ("<p>x", 1, 2, {1: 0}, "x")
    plan = get_physical_plan(result.filter(length("text") > 0))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
