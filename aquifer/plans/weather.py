"""Queries for weather readings and their imputation."""

from pyspark.sql import DataFrame, SparkSession

from aquifer.analysis.seasons import summarize_station_weather
from aquifer.features.weather import (
    AMPLITUDE,
    IMPUTATION_RULES,
    MAX_TEMPERATURE,
    MIN_TEMPERATURE,
    BINS_BY_RANGE_COLUMN,
    WEATHER_FEATURES,
    WeatherRepair,
    impute_temperatures,
    bin_label_columns,
)
from aquifer.functions.dates import Season
from aquifer.jobs.cleaning import clean_weather
from aquifer.operators.correlation import correlation_matrix, correlation_strength
from aquifer.operators.impute import audit_imputation
from aquifer.operators.quantiles import medians
from aquifer.schema import KEY, WEATHER
from aquifer.session import run_concurrently
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import load_table, get_table_location


def temperature_identity_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minimum temperature, maximum temperature and amplitude, deriving a missing one from the other two."""
    imputed_df = impute_temperatures(load_table(spark, data_dir))
    return imputed_df.select(KEY, MIN_TEMPERATURE, MAX_TEMPERATURE, AMPLITUDE)


def weather_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's bin labels for seven weather readings, before imputation."""
    return (
        load_table(spark, data_dir)
        .withColumns(bin_label_columns())
        .select(KEY, *BINS_BY_RANGE_COLUMN)
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the imputer on the observations and return their imputed weather features."""
    observations_df = load_table(spark, data_dir)
    return (
        WeatherRepair.fit(observations_df)
        .transform(observations_df)
        .selectExpr(KEY, *WEATHER_FEATURES)
    )


def weather_features_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather features of the unlabelled rows, imputed with values fitted on the training table."""
    imputer = WeatherRepair.fit(load_table(spark, data_dir))
    scoring_df = load_table(spark, data_dir, "scoring_observations")
    return imputer.transform(scoring_df).selectExpr(KEY, *WEATHER_FEATURES)


def weather_fill_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted fill value and the number of non-null readings for each bin."""
    return WeatherRepair.fit(load_table(spark, data_dir)).fill.statistics(spark)


def weather_fill_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the imputation error on held-out readings with a median-fill baseline."""
    observations_df = load_table(spark, data_dir)
    imputer, column_medians = run_concurrently(
        spark,
        lambda: WeatherRepair.fit(observations_df),
        lambda: medians(observations_df, [rule.target for rule in IMPUTATION_RULES]),
    )
    holdout_df = impute_temperatures(
        load_table(spark, data_dir, "scoring_observations")
    )
    return imputer.fill.errors(holdout_df, column_medians).withColumnRenamed(
        "constant_error", "median_error"
    )


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each weather column before and after imputation."""
    observations_df = load_table(spark, data_dir)
    return audit_imputation(
        observations_df, WeatherRepair.fit(observations_df).transform, WEATHER_FEATURES
    )


def weather_complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather records that are complete and in range after cleaning."""
    return clean_weather(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "weather")
    )


def weather_correlation_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute correlation of each pair of readings, to help choose predictors for imputation."""
    readings_df = impute_temperatures(load_table(spark, data_dir))
    return correlation_strength(correlation_matrix(readings_df, [KEY, *WEATHER]))


def summer_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's mean summer temperature and radiation after imputation, with imputed value counts."""
    return summarize_station_weather(load_table(spark, data_dir), Season.SUMMER)
