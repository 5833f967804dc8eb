"""Seasonal analysis of weather and groundwater levels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    create_map,
    explode,
    expr,
    isnotnull,
    lit,
)

from aquifer.features.weather import MEAN_TEMPERATURE, RADIATION, WeatherRepair
from aquifer.functions.dates import Season, month_from_text, parse_date, season_name
from aquifer.operators.frequencies import class_balance, compute_modes
from aquifer.operators.joins import lookup_with_default
from aquifer.schema import LABEL, MEASUREMENT_DATE, STATION_CODE, UPDATE_DATE


def summarize_station_weather(
    observations: DataFrame, season: Season = Season.SUMMER
) -> DataFrame:
    """Return each station's seasonal mean temperature and radiation after imputation, with imputed counts.

    The imputer is fitted on all observations, regardless of season.
    """
    in_season = F.month(parse_date(MEASUREMENT_DATE)).isin(*season.value)
    season_df = observations.filter(in_season & isnotnull(STATION_CODE)).withColumns(
        {"_raw_temperature": col(MEAN_TEMPERATURE), "_raw_radiation": col(RADIATION)}
    )
    imputed_df = WeatherRepair.fit(observations).transform(season_df)
    return imputed_df.groupBy(STATION_CODE).agg(
        count("*").alias("n_rows"),
        avg(MEAN_TEMPERATURE).alias("mean_temperature"),
        avg(RADIATION).alias("mean_radiation"),
        (count(MEAN_TEMPERATURE) - count("_raw_temperature")).alias(
            "n_temperature_filled"
        ),
        (count(RADIATION) - count("_raw_radiation")).alias("n_radiation_filled"),
    )


def class_balance_by_season(observations: DataFrame) -> DataFrame:
    """Return the class distribution of labelled rows per season, by update date and by measurement date."""
    month_by_basis = create_map(
        lit("update"),
        month_from_text(UPDATE_DATE),
        lit("measurement"),
        F.month(parse_date(MEASUREMENT_DATE)),
    )
    exploded_df = observations.filter(isnotnull(LABEL)).select(
        LABEL, explode(month_by_basis).alias("basis", "month")
    )
    season_df = exploded_df.withColumn(
        "season", coalesce(season_name("month"), lit("unknown"))
    )
    return class_balance(season_df, LABEL, by=["basis", "season"])


def with_most_frequent_class(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Add the most frequent class for each row's station and calendar month as a baseline prediction.

    ``n_supporting`` is the number of matching ``history`` rows labelled ``usual_class``. With no match it
    is 0, and the class falls back to the global mode. Ties are broken by the smallest label.
    """
    month = F.month(parse_date(MEASUREMENT_DATE)).alias("_month")
    counts_df = (
        history.filter(isnotnull(LABEL)).groupBy(STATION_CODE, month, LABEL).count()
    )
    modes_df = counts_df.groupBy(STATION_CODE, "_month").agg(
        expr(f"min(struct(-count, {LABEL})).{LABEL} AS usual_class"),
        F.max("count").alias("n_supporting"),
    )
    defaults = {
        "usual_class": compute_modes(history, [LABEL]).get(LABEL),
        "n_supporting": 0,
    }
    return lookup_with_default(
        rows.select("*", month), modes_df, [STATION_CODE, "_month"], defaults
    ).drop("_month")
