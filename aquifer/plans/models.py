"""Queries that train, tune, explain and apply water-level classifiers.

Each query starts from an empty scratch directory, so it always retrains. To reuse models across
runs, call the jobs in :mod:`aquifer.jobs` with your own paths.
"""

from pyspark.sql import DataFrame, SparkSession

from aquifer.features.builder import ALL_BLOCKS, BASE_BLOCKS, STANDARD_BLOCKS
from aquifer.features.weather import SNOW_FLAG
from aquifer.functions.dates import Season
from aquifer.jobs import scoring, training
from aquifer.ml.holdout import Holdout, compare_learners, learning_curve
from aquifer.ml.learners import (
    BOOSTED_DEFAULT,
    BOOSTED_SHALLOW,
    BOOSTED_SUBSAMPLED,
    FOREST,
    LEARNERS,
)
from aquifer.schema import KEY, LABEL
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import load_table, get_table_location


def train_tune_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each unlabelled observation using a random forest tuned by cross-validation."""
    scratch_dir = new_scratch_dir(spark, "train-tune-score")
    train_path = get_table_location(data_dir)
    scoring_path = get_table_location(data_dir, "scoring_observations")
    return training.train_tune_score(
        spark, train_path, scoring_path, f"{scratch_dir}/state", f"{scratch_dir}/output"
    )


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-validated accuracy of eight random forest configurations, refitting and saving the best."""
    state_dir = new_scratch_dir(spark, "grid-search")
    training.tune_forest(spark, get_table_location(data_dir), state_dir)
    return spark.read.parquet(f"{state_dir}/candidates")


def forest_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a random forest."""
    return _train_evaluate(spark, data_dir, learner=FOREST)


def boosted_default_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from boosted trees with default hyperparameters."""
    return _train_evaluate(spark, data_dir, learner=BOOSTED_DEFAULT)


def boosted_subsampled_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from boosted trees with more iterations and row and feature subsampling."""
    return _train_evaluate(spark, data_dir, learner=BOOSTED_SUBSAMPLED)


def boosted_shallow_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from shallow boosted trees with a low learning rate."""
    return _train_evaluate(spark, data_dir, learner=BOOSTED_SHALLOW)


def summer_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a random forest restricted to stations last updated in summer."""
    return _train_evaluate(
        spark, data_dir, blocks=STANDARD_BLOCKS, season=Season.SUMMER
    )


def extended_feature_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout predictions from a forest with added economy, distance, calendar and recent weather features."""
    return _train_evaluate(spark, data_dir, blocks=ALL_BLOCKS)


def station_holdout_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return random forest predictions for held-out stations and for the held-out latest year."""
    return training.evaluate_unseen_groups(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "unseen-groups")
    )


def declared_roles_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a forest with the snow flag as categorical and report each column's imputation, encoding and importance."""
    return training.train_model(
        spark,
        get_table_location(data_dir),
        new_scratch_dir(spark, "roles"),
        [SNOW_FLAG],
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their random forest importance."""
    holdout = _split_holdout(spark, data_dir)
    return holdout.importances(FOREST.fit(holdout.training))


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's split count and share of the total gain in boosted trees."""
    holdout = _split_holdout(spark, data_dir)
    return holdout.importances(BOOSTED_DEFAULT.fit(holdout.training))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest, three boosted models and a majority-class baseline on the same holdout set."""
    return compare_learners(_split_holdout(spark, data_dir), LEARNERS)


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation accuracy by boosting iteration, to help choose the iteration count."""
    return learning_curve(_split_holdout(spark, data_dir), BOOSTED_DEFAULT)


def model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the predictions of a newly trained model with those of the same model after saving and reloading."""
    scratch_dir = new_scratch_dir(spark, "model-store")
    scoring_path = get_table_location(data_dir, "scoring_observations")
    model_path = f"{scratch_dir}/model"
    fresh_predictions = scoring.score_table(
        spark,
        scoring_path,
        model_path,
        f"{scratch_dir}/fresh",
        get_table_location(data_dir),
    )
    loaded_predictions = scoring.score_table(
        spark, scoring_path, model_path, f"{scratch_dir}/loaded"
    )
    return fresh_predictions.withColumnRenamed(LABEL, "predicted_fresh").join(
        loaded_predictions.withColumnRenamed(LABEL, "predicted_loaded"), KEY
    )


def score_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each valid line of the raw unlabelled files."""
    scratch_dir = new_scratch_dir(spark, "score-csv")
    lines_path = get_table_location(data_dir, "scoring_lines")
    train_path = get_table_location(data_dir)
    return scoring.score_csv_files(
        spark,
        lines_path,
        f"{scratch_dir}/model",
        f"{scratch_dir}/output",
        train_path,
        bad_headers="warn",
    )


def score_keyless_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for each valid record of the delivered files, in any layout and with or without a key."""
    scratch_dir = new_scratch_dir(spark, "score-deliveries")
    lines_path = get_table_location(data_dir, "delivery_lines")
    return scoring.score_deliveries(
        spark,
        lines_path,
        f"{scratch_dir}/model",
        f"{scratch_dir}/output",
        get_table_location(data_dir),
    )


def _train_evaluate(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return training.train_evaluate(
        spark,
        get_table_location(data_dir),
        new_scratch_dir(spark, "training"),
        **kwargs,
    )


def _split_holdout(spark: SparkSession, data_dir: str) -> Holdout:
    return Holdout.split(load_table(spark, data_dir), BASE_BLOCKS)
