"""Queries that identify stations and find and impute their missing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from aquifer.analysis import stations
from aquifer.features.weather import SNOW_FLAG
from aquifer.functions.dates import parse_date
from aquifer.jobs.cleaning import repair_station_table, review_gaps, screen_stations
from aquifer.operators.frequencies import group_majority, group_means
from aquifer.schema import (
    DEPTH,
    KEY,
    MEASUREMENT_DATE,
    NATURE_NAME,
    PRODUCER,
    STATION_CODE,
)
from aquifer.sources.storage import new_scratch_dir
from aquifer.sources.tables import load_table, get_table_location


def station_profile_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's parsed date, coordinate key, and imputed names and depth."""
    repaired_df = repair_station_table(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "stations")
    )
    return repaired_df.select(
        KEY,
        "measurement_date",
        "measurement_year",
        "measurement_month",
        "station_coordinates",
        PRODUCER,
        NATURE_NAME,
        DEPTH,
    )


def scoring_gap_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the scoring table's station columns by missing values, before and after imputing depth."""
    return review_gaps(
        spark,
        get_table_location(data_dir, "scoring_observations"),
        new_scratch_dir(spark, "gaps"),
    )


def station_screen_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's median-imputed depth and its label-encoded and frequency-encoded producer."""
    screened_df = screen_stations(
        spark, get_table_location(data_dir), new_scratch_dir(spark, "screening")
    )
    return screened_df.select(KEY, DEPTH, "producer_name_encoded", "producer_share")


def continuity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the table size and whether continuity breaks are associated with stations or with dates."""
    return stations.summarize_continuity(load_table(spark, data_dir))


def station_observation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations, identified by their coordinates, by observation count."""
    return stations.count_observations_by_location(load_table(spark, data_dir))


def station_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station codes that are linked by shared coordinates."""
    return stations.group_stations_by_shared_location(load_table(spark, data_dir))


def station_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the months in which a station reported no depth, and flag whether they can be imputed."""
    return stations.find_monthly_gaps(load_table(spark, data_dir))


def station_month_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean depth per station and month of the year, used to impute missing depths."""
    return group_means(
        _load_with_month(spark, data_dir), [STATION_CODE, "month"], [DEPTH]
    )


def station_snow_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per station and month of the year, whether most days have snow."""
    return group_majority(
        _load_with_month(spark, data_dir), [STATION_CODE, "month"], SNOW_FLAG
    )


def _load_with_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir).withColumn(
        "month", month(parse_date(MEASUREMENT_DATE))
    )
