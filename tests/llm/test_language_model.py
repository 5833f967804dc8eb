"""Tests that the sharded model matches an in-memory reference implementation of Katz backoff."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import pytest

from aquifer.llm import queries
from aquifer.llm.katz import good_turing_discounts
from aquifer.llm.language_model import KatzModel
from aquifer.llm.queries_sql import UNIGRAM_SCORES
from aquifer.settings import BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, session_settings

END, UNKNOWN = "", " "


def reference_tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


def reference_ngrams(text, order):
    tokens = [END] * (order - 1) + reference_tokenize(text)
    return zip(*(tokens[shift:] for shift in range(order)))


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        for length in range(1, order + 1):
            counts = Counter(
                ngram for text in texts for ngram in reference_ngrams(text, length)
            )
            counts_of_counts = Counter(counts.values())
            self.discounts[length] = good_turing_discounts(
                [counts_of_counts[count] for count in range(1, 7)]
            )
            for (*context, word), count in counts.items():
                self.after[tuple(context)][word] = count
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def seen(self, context):
        counts = self.after[context]
        discounted = {
            word: count * self.discounts[len(context) + 1][min(count, 6)]
            for word, count in counts.items()
        }
        return {
            word: count / (counts.total() + (discounted == counts))
            for word, count in discounted.items()
        }

    def weight(self, context):
        seen_probs = self.seen(context)
        return (1 - sum(seen_probs.values())) / (
            1 - sum(self.probability(context[1:], word) for word in seen_probs)
        )

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        if not context:
            return 1 - sum(self.seen(()).values())
        return self.weight(context) * self.probability(context[1:], word)

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in reference_ngrams(text, self.order)
        )


def test_total_discount_equals_singleton_count():
    counts_of_counts = [5000, 1200, 500, 260, 160, 100]
    discounts = good_turing_discounts(counts_of_counts)
    assert sum(
        (1 - discounts[count]) * count * n
        for count, n in enumerate(counts_of_counts, 1)
    ) == pytest.approx(counts_of_counts[0])
    assert (
        discounts[1] == pytest.approx((2 * 1200 / 5000 - 0.12) / 0.88)
        and discounts[6] == 1
    )


@pytest.mark.parametrize(
    "spectrum",
    [[0] * 6, [9, 0, 0, 0, 0, 0], [1, 50, 3, 90, 2, 70], [100, 30, 10, 0, 0, 0]],
)
def test_discounts_are_valid_for_irregular_counts_of_counts(spectrum):
    discounts = good_turing_discounts(spectrum)
    assert (discounts > 0).all() and (discounts <= 1).all() and discounts[1] < 1


@pytest.mark.parametrize(
    ("order", "broadcast_bytes"), [(2, "1000000"), (3, "240"), (4, "0")]
)
def test_scores_match_reference_with_skewed_ngrams_and_edge_case_rows(
    spark, tmp_path, order, broadcast_bytes
):
    training_texts = [
        *(generate_text(seed, 90, 2000) for seed in range(60)),
        *EDGE_CASE_TEXTS[:7],
        *["hot pair " * 50] * 30,
    ]
    texts = [
        *training_texts,
        *EDGE_CASE_TEXTS[7:],
        *(generate_text(-seed, 60, 3000) + " hot pair" for seed in range(1, 30)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (None, "no id")]),
        "rare",
        "shard",
        "score",
    )
    with session_settings(spark, {BROADCAST_BYTES.key: broadcast_bytes}):
        KatzModel.fit(
            docs.filter(f"doc_id < {len(training_texts)}"),
            str(tmp_path),
            order,
            shard_tokens=400,
        )
        model = KatzModel.load(spark, str(tmp_path))
    assert model.sharding.family(0)[1] > 1 and max(model.sharding.lanes.values()) > 2
    reference = ReferenceKatzModel(training_texts, order)
    assert_same_rows(
        model.score(docs).select("doc_id", "score"),
        enumerate(map(reference.score, texts)),
    )
    for context in [
        ("hot",),
        ("wb",),
        (END, END),
        ("wb", "wb"),
        ("never", "wb"),
        ("pair", "never"),
    ]:
        context = context[1 - order :]
        assert sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        ) == pytest.approx(1)


def test_handles_long_texts_duplicate_rows_and_empty_input(spark, tmp_path):
    texts = [generate_text(0, 100_000), "a b"]
    model = KatzModel.fit(
        make_documents_df(spark, enumerate(texts)), f"{tmp_path}/model"
    )
    scores = model.score(
        make_documents_df(spark, [*enumerate(texts), (1, "a b")])
    ).select("doc_id", "n_tokens", "score")
    reference = ReferenceKatzModel(texts, 2)
    assert_same_rows(
        scores,
        [(0, 100_001, reference.score(texts[0])), (1, 6, 2 * reference.score("a b"))],
    )
    assert model.score(make_documents_df(spark, [])).collect() == []

    with pytest.raises(ValueError, match="no finished language model"):
        KatzModel.load(spark, f"{tmp_path}/empty")
    empty_model = KatzModel.fit(make_documents_df(spark, []), f"{tmp_path}/empty")
    assert_same_rows(
        empty_model.score(make_documents_df(spark, [(1, "a b")])), [(1, 3, 0, 0.0, 0.0)]
    )


def test_query_matches_sql_and_outperforms_unigram_baseline(spark, tiny_dir):
    rows = queries.language_model_scores(spark, tiny_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows], run_corpus_sql(UNIGRAM_SCORES, tiny_dir)
    )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
