"""Station features and station metadata cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, month, year

from aquifer.functions.dates import Season, month_from_text, parse_date
from aquifer.functions.numbers import format_double
from aquifer.operators.impute import fill_constants, fill_group_mean
from aquifer.schema import (
    ALTITUDE,
    DEPTH,
    MEASUREMENT_DATE,
    NATURE_NAME,
    OBTENTION_MODE,
    COORDINATE_COLUMNS,
    PRODUCER,
    STATION_CODE,
    UPDATE_DATE,
)

STATION_FEATURES = (DEPTH, ALTITUDE, *COORDINATE_COLUMNS, OBTENTION_MODE)

# Placeholder for missing names, in French to match the source data.
UNKNOWN_NAME = "inconnu"


def station_coordinates() -> Column:
    """Build the string key ``(longitude, latitude)``, with ``nan`` for nulls. Equal coordinates give equal keys."""
    longitude, latitude = (
        coalesce(format_double(col(name)), lit("nan")) for name in COORDINATE_COLUMNS
    )
    return concat(lit("("), longitude, lit(", "), latitude, lit(")"))


def filter_by_update_season(
    observations: DataFrame, season: Season = Season.SUMMER
) -> DataFrame:
    """Keep observations whose station record was last updated in ``season``, regardless of measurement date."""
    return observations.filter(month_from_text(UPDATE_DATE).isin(*season.value))


def impute_depth(observations: DataFrame) -> DataFrame:
    """Impute missing depths with the station's mean for the same calendar month across all years."""
    with_month_df = observations.withColumn(
        "_month", month(parse_date(MEASUREMENT_DATE))
    )
    return fill_group_mean(with_month_df, DEPTH, [STATION_CODE, "_month"]).drop(
        "_month"
    )


def clean_stations(observations: DataFrame) -> DataFrame:
    """Fill missing depths and names, and add the parsed date, its year and month, and a coordinate key."""
    date = parse_date(MEASUREMENT_DATE)
    filled_df = fill_constants(
        impute_depth(observations), {PRODUCER: UNKNOWN_NAME, NATURE_NAME: UNKNOWN_NAME}
    )
    return filled_df.withColumns(
        {
            "measurement_date": date,
            "measurement_year": year(date),
            "measurement_month": month(date),
            "station_coordinates": station_coordinates(),
        }
    )
