"""Queries that sample, filter, order and split rows."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from aquifer.features.weather import REQUIRED_WEATHER_COLUMNS
from aquifer.ml.datasets import filter_labelled
from aquifer.operators import sampling
from aquifer.operators.filters import (
    all_not_null,
    not_equals,
    equals,
    is_missing,
    is_in,
    tag_matches,
)
from aquifer.operators.sequences import with_row_index
from aquifer.schema import (
    CONTINUITY_BREAK_CODE,
    CONTINUITY,
    KEY,
    LABEL,
    MEASUREMENT_DATE,
    PRODUCER,
    SITE_USAGES,
    STATION_CODE,
)
from aquifer.sources.tables import load_table

TRAINING_ROWS = 500_000
SMALL_SAMPLE_ROWS = 500
PREVIEW_ROWS = 10
CHUNK_ROWS = 100_000


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw two uniform samples of exact size, one for training and one for inspection."""
    df = load_table(spark, data_dir).selectExpr(KEY, STATION_CODE, f"{LABEL} AS label")
    sizes = (TRAINING_ROWS, SMALL_SAMPLE_ROWS)
    return _union_over_sizes(
        sizes, "sample_size", lambda size: sampling.sample_exact(df, size, KEY)
    )


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first rows in file order with their positions, at both the preview and training sizes."""
    head_df = sampling.head(load_table(spark, data_dir), TRAINING_ROWS, KEY)
    indexed_df = with_row_index(head_df, "row_position", [KEY]).selectExpr(
        KEY, "row_position", STATION_CODE, MEASUREMENT_DATE, f"{LABEL} AS label"
    )
    sizes = (PREVIEW_ROWS, TRAINING_ROWS)
    return _union_over_sizes(
        sizes, "head_size", lambda size: indexed_df.filter(col("row_position") < size)
    )


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each observation a position in a reproducible random order."""
    df = load_table(spark, data_dir).select(KEY, STATION_CODE)
    return sampling.with_shuffled_position(df, "shuffled_position", KEY)


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the labelled observations into 80% training and 20% validation."""
    labels_df = _load_labels(spark, data_dir)
    is_held_out = sampling.holdout_predicate(labels_df, KEY)
    return labels_df.withColumn(
        "split_name", when(is_held_out, "validation").otherwise("train")
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the labelled observations to three cross-validation folds, stratified by class."""
    return sampling.with_stratified_fold(
        _load_labels(spark, data_dir), "fold", KEY, "label"
    )


def row_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all rows in file order and assign them to fixed-size chunks."""
    return sampling.with_chunks(
        load_table(spark, data_dir).select(KEY), CHUNK_ROWS, KEY
    )


def row_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows matching each of six inspection filters on equality, membership, nulls and completeness."""
    observations = load_table(spark, data_dir)
    filters = {
        "break": equals(CONTINUITY, CONTINUITY_BREAK_CODE),
        "no_break": not_equals(CONTINUITY, CONTINUITY_BREAK_CODE),
        "listed_usage": is_in(SITE_USAGES[0], ["Eau potable", "Irrigation"]),
        "no_producer": is_missing(PRODUCER),
        "core_weather": all_not_null(REQUIRED_WEATHER_COLUMNS),
        "complete": all_not_null(observations.columns),
    }
    return tag_matches(observations, filters, "filter_name").select(
        "filter_name", KEY, STATION_CODE
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_labelled(load_table(spark, data_dir)).selectExpr(
        KEY, f"{LABEL} AS label"
    )


def _union_over_sizes(
    sizes: Iterable[int], size_column: str, select_rows: Callable[[int], DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (select_rows(size).select(lit(size).alias(size_column), "*") for size in sizes),
    )
