"""Queries that build feature blocks, feature tables and the model's input matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aquifer.features.builder import STANDARD_BLOCKS, FeatureBlock, FeatureBuilder
from aquifer.features.withdrawal import USAGE, nearest_site_km
from aquifer.functions.geodesy import Point
from aquifer.jobs.features import checkpoint_features
from aquifer.ml.datasets import filter_labelled
from aquifer.ml.matrix import FeatureLayout, FeatureVectorizer
from aquifer.operators.encode import dense_slot_counts, sparse_slot_counts
from aquifer.schema import (
    KEY,
    LABEL,
    LATITUDE,
    LONGITUDE,
    SITE_COMMUNE_COLUMNS,
    SITE_USAGES,
)
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import load_table, get_table_location

# Latitude and longitude of the centre of mainland France.
COUNTRY_CENTRE = (46.5, 2.5)


def withdrawal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume, location, usage and measurement method features from each observation's withdrawal sites."""
    return _build_feature_blocks(load_table(spark, data_dir), FeatureBlock.WITHDRAWAL)


def seasonality_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's month and its cyclical encoding."""
    return _build_feature_blocks(load_table(spark, data_dir), FeatureBlock.SEASONALITY)


def economy_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the economic indicators of each observation's commune, parsed as numbers."""
    return _build_feature_blocks(load_table(spark, data_dir), FeatureBlock.ECONOMY)


def station_distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's station features and distances to the river gauge and weather station."""
    return _build_feature_blocks(
        load_table(spark, data_dir), FeatureBlock.STATION, FeatureBlock.DISTANCES
    )


def scoring_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for the scoring table, imputing missing weather from that table's own readings."""
    scoring_df = load_table(spark, data_dir, "scoring_observations")
    return _build_feature_blocks(
        scoring_df,
        FeatureBlock.WEATHER,
        FeatureBlock.STATION,
        FeatureBlock.WITHDRAWAL,
        FeatureBlock.SEASONALITY,
    )


def usage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each observation's withdrawal sites for every usage label in the table."""
    return dense_slot_counts(
        load_table(spark, data_dir), KEY, SITE_USAGES, "usage_label", "n_sites"
    )


def commune_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each observation's withdrawal sites per commune, omitting zero counts."""
    return sparse_slot_counts(
        load_table(spark, data_dir),
        KEY,
        SITE_COMMUNE_COLUMNS,
        "commune_code",
        "n_sites",
    )


def nearest_site_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance in km to each observation's nearest site, from the country centre and from its station."""
    return load_table(spark, data_dir).select(
        KEY,
        nearest_site_km(Point(*map(lit, COUNTRY_CENTRE))).alias("min_distance"),
        nearest_site_km(Point(LATITUDE, LONGITUDE)).alias("station_min_distance"),
    )


def feature_checkpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the training features and encoded labels, and return them without the data-dependent columns."""
    feature_table = checkpoint_features(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "features")
    )
    return feature_table.rows.drop(LABEL, USAGE)


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature name at each index of the model's input matrix."""
    _, train_df = _build_training_features(spark, data_dir)
    return (
        FeatureLayout.fit(train_df)
        .names(spark)
        .select("feature_position", "feature_name")
    )


def preprocess_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputed scoring matrix in long format, with preprocessing fitted on labelled rows only."""
    builder, train_df = _build_training_features(spark, data_dir)
    scoring_df = builder.transform(load_table(spark, data_dir, "scoring_observations"))
    return FeatureVectorizer.fit(train_df).long_form(scoring_df, KEY)


def _build_feature_blocks(observations: DataFrame, *blocks: FeatureBlock) -> DataFrame:
    return FeatureBuilder.fit(observations, blocks).transform(observations)


def _build_training_features(
    spark: SparkSession, data_dir: str
) -> tuple[FeatureBuilder, DataFrame]:
    train_df = filter_labelled(load_table(spark, data_dir))
    builder = FeatureBuilder.fit(train_df, STANDARD_BLOCKS)
    return builder, builder.transform(train_df, keep=())
