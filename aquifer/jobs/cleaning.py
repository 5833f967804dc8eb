"""Data profiling and cleaning jobs for observations. Each job writes its reports to ``<output>/reports``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month, year
from pyspark.sql.types import StructType

from aquifer.analysis.stations import (
    summarize_continuity,
    summarize_date_quality,
    count_observations_by_location,
)
from aquifer.features.stations import impute_depth, clean_stations
from aquifer.features.weather import (
    RAIN,
    SNOW_FLAG,
    WEATHER_FEATURES,
    WeatherRepair,
    filter_complete_cases,
    impute_temperatures,
    filter_required_weather,
)
from aquifer.functions.dates import parse_date
from aquifer.operators.columns import numeric_columns
from aquifer.operators.correlation import (
    correlated_pairs,
    correlation_matrix,
    correlation_strength,
)
from aquifer.operators.encode import factorize
from aquifer.operators.filters import is_missing
from aquifer.operators.frequencies import class_balance, value_frequencies
from aquifer.operators.impute import audit_imputation, fill_median
from aquifer.operators.profile import (
    columns_with_gaps,
    missing_report,
    profile_columns,
    rank_by_missing_count,
)
from aquifer.operators.quantiles import describe
from aquifer.schema import (
    ALTITUDE,
    CONTINUITY,
    DEPTH,
    KEY,
    LABEL,
    MEASUREMENT_DATE,
    NATURE_CODE,
    NATURE_NAME,
    OBSERVATION_SCHEMA,
    OBTENTION_MODE,
    COORDINATE_COLUMNS,
    PRODUCER,
    QUALIFICATION,
    SCORING_SCHEMA,
    STATION_PREFIX,
    STATUS,
    WEATHER,
)
from aquifer.sources.artifacts import write_reports
from aquifer.sources.storage import require_no_input_overlap, write_table
from aquifer.sources.tables import read_input

# Station columns included in the missing-value rankings.
REVIEWED_COLUMNS = (
    DEPTH,
    ALTITUDE,
    *COORDINATE_COLUMNS,
    MEASUREMENT_DATE,
    OBTENTION_MODE,
    STATUS,
    QUALIFICATION,
    CONTINUITY,
    PRODUCER,
    NATURE_NAME,
)


def clean_weather(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Impute weather records that have the required readings, then keep the complete, in-range ones.

    Only the key and the weather columns are read. Writes and returns ``<output>/weather``.
    """
    require_no_input_overlap(spark, output, source)
    schema = StructType([OBSERVATION_SCHEMA[name] for name in (KEY, *WEATHER)])
    readings = read_input(spark, source, schema, f"{output}/parsed")
    filtered_df = filter_required_weather(readings)
    imputer = WeatherRepair.fit(filtered_df)
    complete_df = filter_complete_cases(imputer.transform(filtered_df)).select(
        KEY, *WEATHER_FEATURES
    )
    cleaned_df = write_table(complete_df, f"{output}/weather")
    baseline_df = impute_temperatures(readings)
    reports = {
        "missing_shares": lambda: missing_report(baseline_df),
        "gaps_after_fills": lambda: audit_imputation(
            filtered_df, imputer.transform, WEATHER_FEATURES
        ),
        "snow_and_rain": lambda: describe(filtered_df, [SNOW_FLAG, RAIN]),
        "correlation_before": lambda: correlation_strength(
            correlation_matrix(baseline_df, baseline_df.columns)
        ),
        "correlation_after": lambda: correlation_strength(
            correlation_matrix(cleaned_df, cleaned_df.columns)
        ),
        "rows_kept": lambda: cleaned_df.selectExpr("count(*) AS n_rows"),
    }
    write_reports(spark, output, reports)
    return cleaned_df


def repair_station_table(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Parse dates, key stations by coordinates and impute missing values, profiling the table before and after.

    Writes and returns ``<output>/observations``.
    """
    require_no_input_overlap(spark, output, source)
    observations = read_input(spark, source, staging=f"{output}/parsed")
    cleaned_df = write_table(clean_stations(observations), f"{output}/observations")
    reports = {
        "profile_before": lambda: profile_columns(observations, KEY),
        "profile_after": lambda: profile_columns(cleaned_df, KEY),
        "class_balance": lambda: class_balance(observations, LABEL),
        "rows_per_station": lambda: count_observations_by_location(observations),
        "continuity": lambda: summarize_continuity(observations),
        "dates": lambda: summarize_date_quality(observations),
    }
    report_dfs = write_reports(spark, output, reports)
    date_parts = ("measurement_year", "measurement_month")
    rankings = {
        "gaps_before": lambda: rank_by_missing_count(
            report_dfs["profile_before"], REVIEWED_COLUMNS
        ),
        "gaps_after": lambda: rank_by_missing_count(
            report_dfs["profile_after"], (*REVIEWED_COLUMNS, *date_parts)
        ),
    }
    write_reports(spark, output, rankings)
    return cleaned_df


def review_gaps(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Rank the station columns of unlabelled rows by missing values, with counts before and after imputing depth.

    Writes and returns ``<output>/gaps``.
    """
    require_no_input_overlap(spark, output, source)
    observations = read_input(spark, source, SCORING_SCHEMA, f"{output}/parsed")
    date = parse_date(MEASUREMENT_DATE)
    date_parts = {
        f"{MEASUREMENT_DATE}_year": year(date),
        f"{MEASUREMENT_DATE}_month": month(date),
    }
    date_parts_df = observations.withColumns(date_parts)
    reports = {
        "profile_before": lambda: profile_columns(date_parts_df, KEY),
        "profile_after": lambda: profile_columns(impute_depth(date_parts_df), KEY),
        "continuity": lambda: summarize_continuity(observations),
    }
    report_dfs = write_reports(spark, output, reports)
    before_df = report_dfs["profile_before"].selectExpr(
        "column_name", "n_missing AS missing_before"
    )
    after_df = rank_by_missing_count(
        report_dfs["profile_after"], (*REVIEWED_COLUMNS, *date_parts)
    )
    missing_counts_df = after_df.join(before_df, "column_name").selectExpr(
        "column_name",
        "missing_before",
        "n_missing AS missing_after",
        "pct_missing",
        "gap_rank",
    )
    return write_table(missing_counts_df, f"{output}/gaps")


def screen_stations(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Report missing values and correlated station columns, impute depth with its median, and encode producers.

    Writes and returns ``<output>/observations``.
    """
    require_no_input_overlap(spark, output, source)
    observations = read_input(spark, source, staging=f"{output}/parsed")
    reports = {
        "columns_with_gaps": lambda: columns_with_gaps(observations),
        "correlations": lambda: correlation_matrix(
            observations, numeric_columns(observations, STATION_PREFIX)
        ),
        "nature_codes": lambda: value_frequencies(observations, [NATURE_CODE]),
        "rows_without_producer": lambda: observations.filter(is_missing(PRODUCER)),
    }
    report_dfs = write_reports(spark, output, reports)
    write_reports(
        spark,
        output,
        {"correlated_pairs": lambda: correlated_pairs(report_dfs["correlations"])},
    )
    imputed_df = fill_median(observations, [DEPTH])
    new_columns = ("producer_name_encoded", "producer_share")
    encoded_df = factorize(imputed_df, PRODUCER, KEY, *new_columns).selectExpr(
        *observations.columns, *new_columns
    )
    return write_table(encoded_df, f"{output}/observations")
