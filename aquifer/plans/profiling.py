"""Queries that profile the observation table's columns, exactly or with approximate sketches."""

from pyspark.sql import DataFrame, SparkSession

from aquifer.operators import correlation, frequencies, profile, sketches
from aquifer.operators.columns import numeric_columns, string_columns
from aquifer.operators.quantiles import describe
from aquifer.schema import KEY, LABEL, STATION_CATEGORICAL_COLUMNS, STATION_PREFIX
from aquifer.sources.tables import load_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type, distinct count, missing count, range, mean and mode."""
    return profile.profile_columns(load_table(spark, data_dir), KEY)


def missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column and rank the columns by that count."""
    return profile.missing_report(load_table(spark, data_dir))


def first_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first seven columns with missing values, in schema order, as a starting point for review."""
    return profile.columns_with_gaps(load_table(spark, data_dir), first=7)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for each numeric column."""
    observations = load_table(spark, data_dir)
    return describe(observations, numeric_columns(observations, exclude=[KEY]))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each water-level class's share of all rows."""
    return frequencies.class_balance(load_table(spark, data_dir), LABEL)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank the values of each categorical station column."""
    return frequencies.value_frequencies(
        load_table(spark, data_dir), STATION_CATEGORICAL_COLUMNS
    )


def station_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the numeric station columns."""
    observations = load_table(spark, data_dir)
    return correlation.correlation_matrix(
        observations, numeric_columns(observations, STATION_PREFIX)
    )


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of numeric columns as candidates for removal."""
    observations = load_table(spark, data_dir)
    matrix = correlation.correlation_matrix(
        observations, numeric_columns(observations, exclude=[KEY])
    )
    return correlation.correlated_pairs(matrix)


def train_scoring_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scoring table with the training table, column by column."""
    scoring_df = load_table(spark, data_dir, "scoring_observations")
    columns = [name for name in scoring_df.columns if name != KEY]
    return profile.compare_tables(load_table(spark, data_dir), scoring_df, columns)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each column."""
    return sketches.approx_distinct_counts(load_table(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column with a rank error of at most 0.1%."""
    observations = load_table(spark, data_dir)
    return sketches.approx_quantiles(
        observations, numeric_columns(observations, exclude=[KEY])
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the values with a frequency of at least 1% in each string column."""
    observations = load_table(spark, data_dir)
    return sketches.approx_frequent_values(observations, string_columns(observations))
