"""Tests that language identification matches a reference implementation and is accurate on held-out documents."""

import math
import random
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from aquifer.llm import queries
from aquifer.llm.corpus import load_corpus_table
from aquifer.llm.language_id import (
    UNSEEN_PSEUDOCOUNT,
    BACKOFF_ORDER,
    WHOLE_WORD,
    LanguageIdentifier,
)
from aquifer.operators.columns import create_literal_df
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, column

# Synthetic languages that differ in their letter frequencies.
LETTERS_BY_LANGUAGE = {"aa": "aaaabbcde", "bb": "abbbbccdé", "cc": "abccccddñ"}


def generate_text(rng, letters, n_words):
    return " ".join(
        "".join(rng.choices(letters, k=rng.randrange(1, 8))) for _ in range(n_words)
    )


def features(word, order):
    padded = word if order == 1 else f" {word} "
    return (
        [word]
        if order == WHOLE_WORD
        else [padded[start : start + order] for start in range(len(padded) - order + 1)]
    )


def reference_identify_language(counts, text):
    log_probs, n_scored = dict.fromkeys(LETTERS_BY_LANGUAGE, 0.0), 0
    for word in text.split():
        for order in BACKOFF_ORDER:
            tables = {
                language: counts[language, order] for language in LETTERS_BY_LANGUAGE
            }
            if known_ngrams := [
                ngram
                for ngram in features(word, order)
                if any(ngram in table for table in tables.values())
            ]:
                unseen_prob = UNSEEN_PSEUDOCOUNT / max(
                    table.total() for table in tables.values()
                )
                for language, table in tables.items():
                    log_probs[language] += fmean(
                        math.log(table[ngram] / table.total() or unseen_prob)
                        for ngram in known_ngrams
                    )
                n_scored += 1
                break
    best_language = max(log_probs, key=log_probs.get)
    normalizer = sum(
        math.exp((log_prob - log_probs[best_language]) / math.sqrt(max(n_scored, 1)))
        for log_prob in log_probs.values()
    )
    return best_language, n_scored / len(text.split()) / normalizer


@pytest.fixture(scope="module")
def training():
    rng = random.Random(0)
    return [
        (generate_text(rng, letters, 20), language)
        for language, letters in LETTERS_BY_LANGUAGE.items()
        for _ in range(9)
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    rows = [*training, *training[:5], (None, "aa"), ("zzz", None)]
    return LanguageIdentifier.fit(
        with_conflicting_columns(
            create_literal_df(spark, rows, "text string, lang string"), "rank"
        )
    )


def test_ngram_backoff_matches_reference(spark, training, identifier):
    counts = defaultdict(Counter)
    rng = random.Random(1)
    for text, language in training:
        for order in BACKOFF_ORDER:
            counts[language, order].update(
                ngram for word in text.split() for ngram in features(word, order)
            )
    texts = [generate_text(rng, "abcdeéñxz", rng.randrange(1, 6)) for _ in range(200)]
    for row in identifier.with_language(
        make_documents_df(spark, enumerate(texts))
    ).collect():
        language, score = reference_identify_language(counts, row.text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score, abs=1e-5))


def test_handles_edge_case_rows(spark, identifier):
    long_text = generate_text(
        random.Random(2), LETTERS_BY_LANGUAGE["cc"], 120_000
    ).upper()
    texts = [None, "", "12 ?! \u0301", "жук", long_text]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (4, long_text)]),
        "score",
        "LANG_PRED",
    )
    expected = [
        (0, "und", 0.0),
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "aa", 0.0),
        *[(4, "cc", 1.0)] * 2,
    ]
    assert_same_rows(
        identifier.with_language(docs).select("doc_id", "lang_pred", "score"), expected
    )
    assert_same_rows(identifier.keep_identified(docs), docs.where("doc_id = 4"))
    assert identifier.keep_identified(docs, wanted=["aa"]).collect() == []


def test_identifier_fit_on_empty_data_keeps_all_documents(spark):
    empty_identifier = LanguageIdentifier.fit(
        create_literal_df(spark, [], "text string, lang string")
    )
    docs = make_documents_df(spark, [(1, "a")])
    assert column(empty_identifier.with_language(docs), "lang_pred", "doc_id") == [
        "und"
    ]
    assert (
        empty_identifier.keep_identified(docs).count() == 1
        and empty_identifier.with_language(docs.limit(0)).collect() == []
    )


def test_training_sample_is_bounded_and_covers_all_languages(spark, training):
    small_identifier = LanguageIdentifier.fit(
        create_literal_df(spark, training, "text string, lang string"),
        max_training_chars=3,
    )
    assert (
        small_identifier.languages == tuple(LETTERS_BY_LANGUAGE)
        and len(small_identifier.tables.value[WHOLE_WORD].keys) <= 3 * 20
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    docs = load_corpus_table(spark, data_dir).select("doc_id", "lang")
    predictions = (
        queries.document_languages(spark, data_dir)
        .join(docs, "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert len(predictions) == docs.count() and predictions.score.between(0, 1).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.99
