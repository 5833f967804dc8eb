"""Queries for seasonal analysis, calendar features and per-station time series."""

from pyspark.sql import DataFrame, SparkSession

from aquifer.analysis.seasons import class_balance_by_season, with_most_frequent_class
from aquifer.features.time_series import (
    DATE,
    DAY_FEATURES,
    WEATHER_LAG_FEATURES,
    with_calendar_features,
    with_weather_lags,
)
from aquifer.features.weather import (
    EVAPOTRANSPIRATION,
    MEAN_TEMPERATURE,
    PRESSURE,
    RADIATION,
    RAIN,
)
from aquifer.functions.dates import CALENDAR_PARTS
from aquifer.jobs.features import build_time_series, extract_season
from aquifer.operators.sequences import backfill, lag_column_names, with_lags
from aquifer.plans.ingest import SUMMARY_COLUMNS
from aquifer.schema import (
    ALTITUDE,
    CONTINUITY,
    DEPTH,
    KEY,
    OTHER_VOLUME,
    POPULATION,
    COORDINATE_COLUMNS,
)
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import load_table, get_table_location

BACKFILL_COLUMNS = (DEPTH, MEAN_TEMPERATURE, PRESSURE)

# The time-series query returns lags for these columns only; the table it writes contains all lags.
LAG_OUTPUT_COLUMNS = (
    ALTITUDE,
    *COORDINATE_COLUMNS,
    CONTINUITY,
    RAIN,
    EVAPOTRANSPIRATION,
    MEAN_TEMPERATURE,
    PRESSURE,
    "meteo_cloudiness",
    "prelev_volume_1",
    OTHER_VOLUME,
    POPULATION,
    "distance_piezo_hydro",
)


def filter_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations whose station record was last updated in summer."""
    return extract_season(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "summer")
    ).selectExpr(*SUMMARY_COLUMNS)


def season_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the water-level class distribution per season, by update date and by measurement date."""
    return class_balance_by_season(load_table(spark, data_dir))


def usual_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled row's class as the most frequent class for its station and month."""
    scoring_df = load_table(spark, data_dir, "scoring_observations")
    return with_most_frequent_class(scoring_df, load_table(spark, data_dir)).select(
        KEY, "usual_class", "n_supporting"
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive calendar features from each measurement date."""
    return with_calendar_features(load_table(spark, data_dir)).selectExpr(
        KEY, DATE, *CALENDAR_PARTS
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute three lags of rain, evapotranspiration and temperature per station, in file order."""
    return with_weather_lags(load_table(spark, data_dir)).selectExpr(
        KEY, *WEATHER_LAG_FEATURES
    )


def backfill_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null depth, temperature and pressure with the same station's next non-null value."""
    readings_df = load_table(spark, data_dir).select(
        KEY, *COORDINATE_COLUMNS, *BACKFILL_COLUMNS
    )
    return backfill(
        readings_df, BACKFILL_COLUMNS, order=[KEY], group=COORDINATE_COLUMNS
    ).drop(*COORDINATE_COLUMNS)


def lag_backfill_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two lags of rain and radiation per station, then backfill nulls across the whole table."""
    columns = (RAIN, RADIATION)
    readings_df = load_table(spark, data_dir).select(KEY, *COORDINATE_COLUMNS, *columns)
    lagged_df = with_lags(
        readings_df, columns, 2, order=[KEY], group=COORDINATE_COLUMNS, fill="table"
    )
    return lagged_df.select(KEY, *lag_column_names(columns, 2))


def time_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar features and two backfilled lags of the numeric columns per station, in date order."""
    features_df = build_time_series(
        spark,
        get_table_location(data_dir),
        new_scratch_dir(spark, "time-series"),
        n_lags=2,
    )
    return features_df.selectExpr(
        KEY, *DAY_FEATURES, *lag_column_names(LAG_OUTPUT_COLUMNS, 2)
    )
