"""Tests for obfuscated term matching and toxicity model generalization. The insults are synthetic."""

import pytest
from pyspark.sql.functions import col, when

from aquifer.llm import queries
from aquifer.llm.corpus import (
    TOXICITY_HOLDOUT,
    fit_toxicity,
    is_held_out,
    load_corpus_table,
)
from aquifer.llm.lexicon import Lexicon, fold
from aquifer.llm.toxicity import THRESHOLD, ToxicityModel
from aquifer.operators.columns import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import column

WEIGHTS = {"idiot": 3, "loser": 2, "scum": 1, "scum bag": 5, "stup*": 4, "ass": 1}
LEXICON = Lexicon(WEIGHTS, ["pond scum", "idiot proof*"])


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("IDIOT, idiot idiot!!", ["idiot"] * 3),
        ("1d10t id!ot idio7 l0$3r 1oser", ["idiot"] * 3 + ["loser"] * 2),
        ("іdіоt ｉｄｉｏｔ id\u200biot", ["idiot"] * 3),
        ("ɪᴅɪᴏᴛ 🅸🅳🅸🅾🆃 i\u0336d\u0336iot", ["idiot"] * 3),
        ("løser Löser", []),
        ("@ss a$$! scum ba9", ["ass", "ass", "scum bag"]),
        ("$cum$$$ @loser", ["scum", "loser"]),
        ("stupidly, scum-bag", ["stup*", "scum bag"]),
        ("idiotic closer class 455 unstupid ldlot ioser", []),
        ("Pond 5cum is idiot-proofed, you scum", ["scum"]),
        ("", []),
    ],
)
def test_lexicon_matches_expected_terms(text, terms):
    assert [term for term, _ in LEXICON.matches(fold(text))] == terms


def test_handles_long_punctuation_runs_and_empty_lexicon():
    assert fold("!" * 300_000) == " " and Lexicon({}).matches(fold("idiot")) == []


def test_scores_edge_case_rows_and_normalizes_by_length(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"you idiot {generate_text(0, 80_000)} moron",
        "you idiot, moron",
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), (0, None)]), "Score", "density"
    )
    scores = column(ToxicityModel().with_toxicity(docs), "score", "doc_id")
    assert (
        len(set(scores[:-2])) == 1
        and 0 < scores[0] < scores[-2] < THRESHOLD < scores[-1] <= 1
    )
    filtered_df = ToxicityModel().drop_toxic(docs)
    assert filtered_df.columns == docs.columns and column(
        filtered_df, "Score", "doc_id"
    ) == ["extra"] * len(texts)


def test_fit_learns_terms_and_stems_despite_near_duplicates(spark):
    toxic = [
        (f"{generate_text(n, 60)} grobnik{'abcdef'[n % 6]} zarp", 1) for n in range(40)
    ]
    clean = [
        (f"{generate_text(n, 60)} {'scum' if n % 5 else 'meadow'}", 0)
        for n in range(100, 400)
    ]
    near_duplicates = [
        (f"{generate_text(999, 60)} meadow zarp grobnika {n}", 1) for n in range(3000)
    ]
    training_df = create_literal_df(
        spark,
        [*toxic, *clean, *near_duplicates, (None, 1), ("meadow", None)],
        "text string, toxic int",
    )
    model = ToxicityModel.fit(
        with_conflicting_columns(training_df, "family", "key", "clean")
    )
    assert {
        "zarp",
        "grobnik*",
        "idiot",
    } <= model.weights.keys() and model.weights.keys().isdisjoint({"scum", "meadow"})
    unseen_df = make_documents_df(
        spark,
        enumerate(
            [
                f"gr0bnikz {generate_text(500, 40)} z4rp",
                f"{generate_text(501, 40)} meadow scum",
            ]
        ),
    )
    assert [
        score >= THRESHOLD
        for score in column(model.with_toxicity(unseen_df), "score", "doc_id")
    ] == [True, False]


@pytest.mark.parametrize("rows", [[], [("only one class", 1)]])
def test_fit_returns_default_model_without_both_classes(spark, rows):
    assert (
        ToxicityModel.fit(create_literal_df(spark, rows, "text string, toxic int"))
        == ToxicityModel()
    )


def test_fit_respects_max_training_rows(spark):
    rows = [
        (f"{generate_text(n, 30)} {'zarp' * (n % 9 == 0)}", int(n % 9 == 0))
        for n in range(200)
    ]
    labelled_df = create_literal_df(spark, rows, "text string, toxic int")
    assert ToxicityModel.fit(labelled_df, max_training_rows=1) == ToxicityModel()


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir):
    docs = load_corpus_table(spark, tiny_dir)
    labels = load_corpus_table(spark, tiny_dir, "labels")
    corrupted_labels = labels.withColumn(
        "toxic", when(is_held_out(TOXICITY_HOLDOUT), 1).otherwise(col("toxic"))
    )
    assert fit_toxicity(docs.repartition(3), corrupted_labels) == fit_toxicity(
        docs, labels
    )


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    labels = load_corpus_table(spark, data_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .join(labels, "doc_id", "left")
        .toArrow()
        .to_pandas()
    )
    assert (
        len(scores) == load_corpus_table(spark, data_dir).count()
        and scores.score.between(0, 1).all()
    )
    holdout = scores[scores.held_out].dropna()
    assert (
        2
        * (holdout.predicted * holdout.toxic).sum()
        / (holdout.predicted + holdout.toxic).sum()
        > 0.9
    )
