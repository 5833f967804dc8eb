"""Tests for the feature matrix with low- and high-cardinality vocabularies."""

import random
from statistics import median

import pytest
from pyspark.sql.functions import array, concat_ws, lit
from aquifer.ml.datasets import filter_labelled
from aquifer.ml.matrix import FeatureVectorizer
from aquifer.operators.columns import create_literal_df
from aquifer.operators.encode import LOW_CARDINALITY_LIMIT
from aquifer.plans import features
from aquifer.schema import KEY, LABEL, SITE_USAGES
from aquifer.settings import TRAINING_ROWS
from aquifer.sources.tables import load_table, get_table_location
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    get_physical_plan,
    write_parquet,
)


@pytest.fixture(scope="module")
def wordy_dir(spark, data_dir, tmp_path_factory) -> str:
    """Write high-cardinality source tables, with two unique usage labels per row and a small scoring set."""
    output_dir = tmp_path_factory.mktemp("wordy")
    unique_labels = {
        slot: concat_ws(" ", slot, lit(slot), KEY) for slot in SITE_USAGES[1:]
    }
    tables = {
        "observations": load_table(spark, data_dir)
        .limit(6500)
        .withColumns(unique_labels)
    }
    tables["scoring_observations"] = tables["observations"].limit(3).drop(LABEL)
    for name, df in tables.items():
        write_parquet(df, get_table_location(output_dir, name))
    return str(output_dir)


def collect_usage_labels(spark, data_dir) -> list[str]:
    rows = filter_labelled(load_table(spark, data_dir)).select(*SITE_USAGES).collect()
    return sorted({label for row in rows for label in row} - {None})


def test_vectorizer_imputes_names_and_describes_features(spark, any_size):
    schema = "row_index long, x double, none double, flag double, kind string"
    rows = [
        (0, 1.0, None, 10.0, "b"),
        (1, 4.0, NAN, -0.0, "a"),
        (2, None, None, 2.0, None),
        (3, NAN, None, 2.0, None),
    ]
    training_df = create_literal_df(spark, [*rows, (4, None, None, 10.0, None)], schema)
    vectorizer = FeatureVectorizer.fit(training_df, exclude=[KEY], categorical=["flag"])
    names_df = vectorizer.layout.names(spark)
    assert (
        column(names_df, "feature_name", "feature_position")
        == "x flag_0.0 flag_10.0 flag_2.0 kind_a kind_b".split()
    )
    scoring_df = create_literal_df(
        spark, [(0, NAN, 5.0, None, None), (1, float("inf"), None, 0.0, "new")], schema
    )
    vectors = column(vectorizer.vectors(scoring_df, [KEY]), "features")
    assert [list(vector) for vector in vectors] == [
        [2.5, 0, 0, 1, 1, 0],
        [1e300, 1, 0, 0, 0, 0],
    ]
    assert_same_rows(
        vectorizer.describe(names_df.withColumn("importance", lit(0.5))),
        [
            ("x", "numeric", 3, 2.5, None, 1, 0.5),
            ("flag", "categorical", 0, 2.0, None, 3, 1.5),
            ("kind", "categorical", 3, None, "a", 2, 1.0),
        ],
    )
    with pytest.raises(ValueError, match="not a feature: absent"):
        FeatureVectorizer.fit(training_df, categorical=["absent"])


@pytest.mark.parametrize("n_rows", [2, 7, 8])
def test_null_label_struct_is_imputed_with_median_counts(spark, n_rows):
    rng = random.Random(n_rows)
    slots = [
        tuple(rng.choices(["a", "a", "a", "b", "b", "c", None], k=3))
        for _ in range(n_rows)
    ]
    df = create_literal_df(
        spark,
        enumerate([*slots, None]),
        "row_index long, use struct<p:string, q:string, r:string>",
    )
    expected = []
    for label in {label for row in slots for label in row} - {None}:
        counts = [float(row.count(label)) for row in slots]
        expected += [
            (key, f"use_{label}", count)
            for key, count in enumerate([*counts, median(counts)])
        ]
    assert_same_rows(FeatureVectorizer.fit(df, [KEY]).long_form(df, KEY), expected)


def test_feature_names_does_not_compute_medians(spark, wordy_dir, monkeypatch):
    monkeypatch.delattr("aquifer.ml.matrix.medians")
    names = column(
        features.feature_names(spark, wordy_dir), "feature_name", "feature_position"
    )
    usage_names = names[names.index("turbined_water_count") + 1 : names.index("month")]
    assert (
        usage_names
        == [f"usage_{label}" for label in collect_usage_labels(spark, wordy_dir)]
        and len(usage_names) > LOW_CARDINALITY_LIMIT
    )


def test_plan_size_does_not_grow_with_vocabulary(spark, wordy_dir, tiny_dir):
    large_vocab_df, small_vocab_df = (
        features.preprocess_matrix(spark, input_dir)
        for input_dir in (wordy_dir, tiny_dir)
    )
    assert len(get_physical_plan(large_vocab_df)) < 1.5 * len(
        get_physical_plan(small_vocab_df)
    )
    rows = (
        load_table(spark, wordy_dir, "scoring_observations")
        .select(KEY, array(*SITE_USAGES))
        .collect()
    )
    labels = collect_usage_labels(spark, wordy_dir)
    expected = [
        (key, f"usage_{label}", float(slots.count(label)))
        for key, slots in rows
        for label in labels
    ]
    assert_same_rows(
        large_vocab_df.filter("startswith(feature_name, 'usage_')"), expected
    )


def test_median_counts_aggregate_label_combinations_before_explode(spark, monkeypatch):
    records = (
        [(("a", "a"),)] * 5 + [(("a", "b"),)] * 2 + [(("b", None),)] * 3 + [(None,)]
    )
    labels_df = spark.createDataFrame(records, "held struct<p: string, q: string>")
    plans = []
    original_collect = type(labels_df).collect
    monkeypatch.setattr(
        type(labels_df),
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or original_collect(df),
    )
    assert FeatureVectorizer.fit(labels_df).fills == {"held": [[0, 1.5], [1, 0.5]]}
    (plan,) = (plan for plan in plans if "array_distinct" in plan)
    assert "HashAggregate" in plan.partition("Generate explode")[2]
