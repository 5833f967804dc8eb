"""Tests that models bound the number of trees in driver memory and avoid redundant work when scoring."""

import gc
import pickle
import weakref

import numpy as np
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.linalg import DenseVector, SparseVector

from aquifer.features.builder import FeatureBlock
from aquifer.ml import forest as forests
from aquifer.ml import heap, matrix, trees
from aquifer.ml.datasets import TARGET, FeatureTable, TrainingSet
from aquifer.ml.forest import Forest, ForestModel
from aquifer.schema import KEY, LABEL
from aquifer.session import map_concurrently
from aquifer.settings import MAX_CONCURRENT_ACTIONS
from aquifer.sources.storage import checkpoint
from aquifer.streaming.runtime import start
from tests.support import (
    assert_same_rows,
    column,
    make_observations_df,
    get_physical_plan,
    session_settings,
)

N_CLASSES = 3


@pytest.fixture(scope="module")
def rows(spark):
    noise_exprs = (f"hash(id, {i}) AS noise_{i}" for i in range(4))
    return spark.range(200).selectExpr(
        f"id AS {KEY}", *noise_exprs, f"pmod(hash(id), {N_CLASSES}) AS {TARGET}"
    )


@pytest.fixture(scope="module")
def training(rows) -> TrainingSet:
    return TrainingSet.build(rows, N_CLASSES)


@pytest.fixture(scope="module")
def vectors(rows, training):
    return checkpoint(training.matrix.vectors(rows, [KEY]))


@pytest.fixture(scope="module")
def forest(training) -> ForestModel:
    return Forest(n_trees=5, max_depth=6).fit(training, prefixes=[2])


@pytest.fixture(scope="module")
def votes(forest, vectors) -> np.ndarray:
    """Return MLlib's raw predictions, indexed by sub-forest, row and class."""
    return np.array(
        [
            column(subforest.transform(vectors), "rawPrediction")
            for subforest in forest.groves
        ]
    )


def get_predicted_classes(votes: np.ndarray) -> list[int]:
    return votes.sum(axis=0).argmax(axis=1).tolist()


def fail_on_mllib_call(monkeypatch, method: str) -> None:
    monkeypatch.setattr(
        RandomForestClassificationModel,
        method,
        lambda *_: pytest.fail(f"MLlib's {method} was used"),
    )


@pytest.mark.parametrize(("spare_bytes", "most"), [(2**40, 2), (1, 1)])
def test_concurrent_forests_share_subforest_concurrency_limit(
    spark, training, monkeypatch, spare_bytes, most
):
    active_fits = []
    active_counts = []
    original_fit = RandomForestClassifier.fit

    def counting_fit(estimator, vectors):
        active_fits.append(estimator)
        active_counts.append(len(active_fits))
        model = original_fit(estimator, vectors)
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", counting_fit)
    monkeypatch.setattr(heap, "spare_heap", lambda _: spare_bytes)
    with session_settings(spark, {MAX_CONCURRENT_ACTIONS.key: "2"}):
        map_concurrently(
            spark, lambda seed: Forest(2, 2, seed).fit(training, prefixes=[1]), range(2)
        )
    assert len(active_counts) == 4 and max(active_counts) <= most


def test_fitted_forest_releases_mllib_models(training, monkeypatch):
    model_refs = []
    original_fit = RandomForestClassifier.fit

    def tracking_fit(estimator, vectors):
        model_refs.append(weakref.ref(model := original_fit(estimator, vectors)))
        return model

    monkeypatch.setattr(RandomForestClassifier, "fit", tracking_fit)
    fitted_forest = Forest(n_trees=2, max_depth=2).fit(training)
    gc.collect()
    assert [ref() for ref in model_refs] == [None]
    assert [subforest.getNumTrees for subforest in fitted_forest.groves] == [2]


def test_save_preserves_importances_without_mllib_writer(
    spark, training, forest, tmp_path, monkeypatch
):
    fail_on_mllib_call(monkeypatch, "write")
    forest.save(spark, str(tmp_path))
    names_df = training.matrix.layout.names(spark)
    assert_same_rows(
        ForestModel.load(spark, str(tmp_path), 2).importances(names_df),
        forest.importances(names_df),
    )


def test_saved_forest_predicts_without_mllib_load(
    spark, forest, vectors, votes, tmp_path, monkeypatch
):
    forest.save(spark, str(tmp_path))
    fail_on_mllib_call(monkeypatch, "load")
    ForestModel.load(spark, str(tmp_path), 2).save(spark, str(tmp_path))
    assert column(
        ForestModel.load(spark, str(tmp_path), 2).predict(vectors, "code"), "code"
    ) == get_predicted_classes(votes)


def test_broadcast_trees_unpickle_without_importing_aquifer(forest):
    assert b"aquifer" not in pickle.dumps(
        [subforest.trees.value for subforest in forest.stored]
    )


def test_predict_handles_single_row_batches_and_empty_input_without_mllib(
    spark, forest, vectors, votes, monkeypatch
):
    fail_on_mllib_call(monkeypatch, "transform")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert column(forest.predict(vectors, "code"), "code") == get_predicted_classes(
            votes
        )
    assert forest.predict(vectors.filter(f"{KEY} < 0"), "code").collect() == []


def test_tree_votes_on_feature_major_input_match_mllib(forest, vectors, votes):
    feature_columns = np.column_stack(
        [vector.toArray() for vector in column(vectors, "features")]
    )
    actual = [
        sum(trees.Tree(*tree).votes(feature_columns) for tree in subforest.trees.value)
        for subforest in forest.stored
    ]
    assert np.array(actual) == pytest.approx(votes)


def test_sparse_rows_are_scored_in_bounded_blocks(
    rows, training, forest, votes, monkeypatch
):
    fail_on_mllib_call(monkeypatch, "transform")
    monkeypatch.setattr(matrix, "DENSE_WIDTH", 0)
    monkeypatch.setattr(trees, "BLOCK_CELLS", 30)
    assert column(
        forest.predict(training.matrix.vectors(rows, [KEY]), "code"), "code"
    ) == get_predicted_classes(votes)


def test_stream_is_scored_without_mllib_transform(
    spark, forest, vectors, votes, tmp_path, monkeypatch
):
    fail_on_mllib_call(monkeypatch, "transform")
    vectors.repartition(2).write.parquet(f"{tmp_path}/in")
    stream_df = (
        spark.readStream.schema(vectors.schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/in")
    )
    writer = forest.predict(stream_df, "code").writeStream.option(
        "path", f"{tmp_path}/out"
    )
    start(writer, spark, str(tmp_path), None).awaitTermination()
    assert column(
        spark.read.parquet(f"{tmp_path}/out"), "code"
    ) == get_predicted_classes(votes)


def test_predict_stages_scores_all_forest_sizes_in_single_pass(forest, vectors, votes):
    staged_df = forest.predict_stages(
        vectors, {"large": forest, "small": forest.first(2)}
    )
    assert get_physical_plan(staged_df).count("vote(") == 1
    assert (column(staged_df, "small"), column(staged_df, "large")) == (
        get_predicted_classes(votes[:1]),
        get_predicted_classes(votes),
    )


def test_trees_are_broadcast_once_across_predict_calls(training, vectors, monkeypatch):
    broadcast_calls = []
    original_broadcast = forests.broadcast_trees
    monkeypatch.setattr(
        forests,
        "broadcast_trees",
        lambda nodes: broadcast_calls.append(nodes) or original_broadcast(nodes),
    )
    fitted_forest = Forest(n_trees=2, max_depth=2).fit(training)
    assert [
        len(fitted_forest.predict(vectors.limit(size), "code").collect())
        for size in (3, 5)
    ] == [3, 5]
    assert len(broadcast_calls) == 1


def test_narrow_matrix_uses_dense_vectors_with_same_values_as_sparse(
    spark, monkeypatch
):
    records = [
        (0, 1.0, ("a", "a"), "x"),
        (1, None, ("a", "b"), None),
        (2, float("-inf"), None, "y"),
    ]
    df = spark.createDataFrame(
        records,
        f"{KEY} long, number double, held struct<p: string, q: string>, kind string",
    )
    vectorizer = matrix.FeatureVectorizer.fit(df.filter(f"{KEY} < 2"), exclude=[KEY])
    expected = [[1, 2, 0, 1], [1, 1, 1, 1], [-matrix.MAX_FEATURE_VALUE, 1.5, 0.5, 0]]
    for vector_type in (DenseVector, SparseVector):
        actual = column(vectorizer.vectors(df, [KEY]), "features")
        assert [(type(vector), list(vector.toArray())) for vector in actual] == [
            (vector_type, values) for values in expected
        ]
        monkeypatch.setattr(matrix, "DENSE_WIDTH", 0)


def test_checkpointed_feature_table_supports_column_pruning(spark):
    feature_table = FeatureTable.build(
        make_observations_df(spark, {LABEL: "Low"}, {}), [FeatureBlock.STATION]
    )
    checkpointed_df = feature_table.checkpointed().rows
    assert f"ReadSchema: struct<{KEY}:bigint>" in get_physical_plan(
        checkpointed_df.select(KEY)
    )
    assert_same_rows(checkpointed_df, feature_table.rows)
