"""Tests that in-task random forest training is consistent with MLlib and does not build trees on the driver."""

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier

from aquifer.ml import bagging, matrix
from aquifer.ml import forest as forests
from aquifer.ml.datasets import TARGET, TrainingSet
from aquifer.ml.forest import Forest, ForestModel, MLlibSubforest
from aquifer.schema import KEY
from aquifer.settings import MLLIB_FOREST_ROWS
from aquifer.sources.storage import checkpoint
from tests.support import assert_same_rows, column, session_settings

N_CLASSES = 3
IN_TASK_TRAINING_SETTINGS = {MLLIB_FOREST_ROWS.key: "0"}


def make_noisy_df(spark, n_rows: int):
    """Build a DataFrame whose label is a noisy function of ``x_0`` and independent of the other features."""
    features = (
        f"pmod(hash(id, {index}), {cardinality}) AS x_{index}"
        for index, cardinality in enumerate([30, 20, 9, 2])
    )
    target = f"(x_0 + pmod(hash(id), 30)) div 20 AS {TARGET}"
    return spark.range(n_rows).selectExpr(f"id AS {KEY}", *features, target)


@pytest.fixture(scope="module")
def rows(spark):
    return make_noisy_df(spark, 600)


@pytest.fixture(scope="module")
def training(rows) -> TrainingSet:
    return TrainingSet.build(rows, N_CLASSES)


@pytest.fixture(scope="module")
def vectors(rows, training):
    return checkpoint(training.matrix.vectors(rows, [KEY]))


@pytest.fixture(scope="module")
def forest(spark, training) -> ForestModel:
    with session_settings(spark, IN_TASK_TRAINING_SETTINGS):
        return Forest(n_trees=6).fit(training, prefixes=[2])


def test_large_training_set_is_not_fitted_on_driver(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("MLlib grew a grove")
    )
    training = TrainingSet.build(make_noisy_df(spark, 17_000), N_CLASSES)
    importances = (
        Forest(n_trees=3).fit(training).importances(training.matrix.layout.names(spark))
    )
    assert column(importances, "feature_name", "importance_rank")[0] == "x_0"
    assert sum(column(importances, "importance", "feature_name")) == pytest.approx(1)


def test_falls_back_to_mllib_when_data_exceeds_task_limit(spark, training, monkeypatch):
    monkeypatch.setattr(bagging, "TASK_CELLS", 100)
    with session_settings(spark, IN_TASK_TRAINING_SETTINGS):
        assert [type(subforest) for subforest in Forest(2, 2).fit(training).stored] == [
            MLlibSubforest
        ]


def test_tree_matches_mllib_without_random_sampling(training, monkeypatch):
    monkeypatch.setattr(bagging, "features_tried", lambda n_features: n_features)
    labels, values = map(
        np.array,
        zip(
            *(
                (int(label), vector.toArray())
                for label, vector in training.vectors.collect()
            )
        ),
    )
    rng = np.random.default_rng(0)
    split_features, thresholds, counts = bagging.build_tree_nodes(
        values.astype(np.uint8), labels, np.ones(len(labels)), N_CLASSES, 3, rng
    )
    left_children = 2 * (split_features >= 0).cumsum() - 1
    nodes = np.zeros(len(labels), int)
    for _ in range(3):
        goes_right = (
            values[np.arange(len(labels)), split_features[nodes]] > thresholds[nodes]
        )
        nodes = np.where(
            split_features[nodes] < 0, nodes, left_children[nodes] + goes_right
        )
    expected = (
        DecisionTreeClassifier(labelCol=TARGET, maxDepth=3)
        .fit(training.vectors)
        .transform(training.vectors)
    )
    assert counts.argmax(axis=0)[nodes].tolist() == [
        row.prediction for row in expected.collect()
    ]


def test_converted_mllib_models_have_same_predictions_and_importances(forest, vectors):
    mllib_models = forest.groves
    votes = np.array(
        [column(model.transform(vectors), "rawPrediction") for model in mllib_models]
    )
    assert [model.getNumTrees for model in mllib_models] == [2, 4]
    assert (
        column(forest.predict(vectors, "code"), "code")
        == votes.sum(axis=0).argmax(axis=1).tolist()
    )
    for subforest, model in zip(forest.stored, mllib_models):
        assert subforest.importances() == pytest.approx(
            model.featureImportances.toArray()
        )


def test_trees_are_independent_of_batch_size_and_vector_type(
    spark, rows, forest, monkeypatch
):
    monkeypatch.setattr(matrix, "DENSE_WIDTH", 0)
    with session_settings(
        spark,
        IN_TASK_TRAINING_SETTINGS
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"},
    ):
        refitted = Forest(n_trees=2).fit(
            TrainingSet.build(rows.repartition(5), N_CLASSES)
        )
    assert sorted(refitted.stored[0].table.collect()) == sorted(
        forest.stored[0].table.collect()
    )


def test_high_cardinality_feature_uses_equal_frequency_bins(spark):
    rows = spark.range(320).selectExpr(
        f"id AS {KEY}", "id AS spread", "7 AS constant", f"0 AS {TARGET}"
    )
    spread_thresholds, constant_thresholds = TrainingSet.build(rows, 1).binned.cuts
    assert (
        spread_thresholds.tolist()
        == [boundary - 0.5 for boundary in range(10, 320, 10)]
        and np.isinf(constant_thresholds).all()
    )


def test_save_and_load_preserves_predictions_and_importances(
    spark, training, forest, vectors, tmp_path
):
    Forest(2, 2).fit(training).save(spark, str(tmp_path))
    forest.save(spark, str(tmp_path))
    loaded = ForestModel.load(spark, str(tmp_path), 2)
    feature_names = training.matrix.layout.names(spark)
    assert column(loaded.predict(vectors, "code"), "code") == column(
        forest.predict(vectors, "code"), "code"
    )
    assert_same_rows(
        loaded.importances(feature_names), forest.importances(feature_names)
    )


def test_predictions_are_unchanged_after_release(forest, vectors):
    before = column(forest.predict(vectors, "code"), "code")
    forest.release()
    assert column(forest.predict(vectors, "code"), "code") == before


def test_subforests_are_broadcast_sequentially(forest, vectors, monkeypatch):
    in_flight = []
    in_flight_counts = []
    original_broadcast = forests.broadcast_packed

    def tracking_broadcast(table):
        in_flight.append(table)
        in_flight_counts.append(len(in_flight))
        result = original_broadcast(table)
        in_flight.pop()
        return result

    monkeypatch.setattr(forests, "broadcast_packed", tracking_broadcast)
    forest.release()
    forest.predict(vectors, "code")
    assert in_flight_counts == [1, 1]
