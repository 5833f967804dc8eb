"""Queries that impute missing values from the training table and encode categorical columns."""

from pyspark.sql import DataFrame, SparkSession

from aquifer.ml.datasets import filter_labelled
from aquifer.operators import impute
from aquifer.operators.columns import numeric_columns
from aquifer.operators.encode import LabelDictionary, factorize, one_hot_positions
from aquifer.schema import (
    KEY,
    LABEL,
    OBTENTION_MODE,
    PRODUCER,
    STATION_CATEGORICAL_COLUMNS,
    STATION_CODE,
)
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import load_table

ONE_HOT_COLUMNS = (OBTENTION_MODE, PRODUCER, STATION_CODE)


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the scoring table's numeric columns with the training table's exact medians."""
    scoring_df = load_table(spark, data_dir, "scoring_observations")
    columns = numeric_columns(scoring_df, exclude=[KEY])
    return impute.fill_median(
        scoring_df.selectExpr(KEY, *columns), columns, load_table(spark, data_dir)
    )


def fill_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the scoring table's categorical station columns with the training table's most frequent values."""
    scoring_df = load_table(spark, data_dir, "scoring_observations").select(
        KEY, *STATION_CATEGORICAL_COLUMNS
    )
    return impute.fill_most_frequent(
        scoring_df, STATION_CATEGORICAL_COLUMNS, load_table(spark, data_dir)
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the class of every labelled observation and save the mapping for later decoding."""
    labels = filter_labelled(load_table(spark, data_dir)).selectExpr(
        KEY, f"{LABEL} AS label"
    )
    dictionary = LabelDictionary.fit(labels, ["label"])
    dictionary.save(new_scratch_dir(spark, "labels"))
    return dictionary.encode(labels, "label", "code").select(KEY, "label", "code")


def label_map_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the code-to-label mapping of the water-level classes after a save/load round trip."""
    path = new_scratch_dir(spark, "labels")
    LabelDictionary.fit(load_table(spark, data_dir), [LABEL]).save(path)
    return LabelDictionary.load(spark, path).entries.table


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the scoring table's obtention mode, producer and station using the training categories."""
    scoring_df = load_table(spark, data_dir, "scoring_observations")
    return one_hot_positions(
        scoring_df, KEY, ONE_HOT_COLUMNS, load_table(spark, data_dir)
    )


def factorize_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each observation's station code as a dense integer ID, in order of first appearance."""
    encoded_df = factorize(
        load_table(spark, data_dir), STATION_CODE, KEY, "station_number"
    )
    return encoded_df.select(KEY, STATION_CODE, "station_number")
