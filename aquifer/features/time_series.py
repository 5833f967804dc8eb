"""Time series features: seasonality, calendar fields and per-station lags.

Stations are identified here by their coordinate pair, compared with null-safe equality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aquifer.features.weather import EVAPOTRANSPIRATION, MEAN_TEMPERATURE, RAIN
from aquifer.functions.dates import calendar_parts, month_cosine, parse_date
from aquifer.functions.sql_text import quoted
from aquifer.operators.columns import numeric_columns
from aquifer.operators.sequences import LagFill, lag_column_names, with_lags
from aquifer.schema import KEY, MEASUREMENT_DATE, COORDINATE_COLUMNS

DATE = "measurement_date"

SEASONALITY_FEATURES = ("month", "month_cosine")
DAY_FEATURES = (
    "day",
    "day_of_month",
    "start_of_month",
    "days_in_month",
    "end_of_month",
    "day_of_year",
    "week_of_year",
)

# Time index columns. Like trend columns, they are not lagged because their lags would be redundant.
CALENDAR_COLUMNS = ("timestep", "weekdays", "month", *DAY_FEATURES)

WEATHER_LAG_COLUMNS = (RAIN, EVAPOTRANSPIRATION, MEAN_TEMPERATURE)
N_WEATHER_LAGS = 3
WEATHER_LAG_FEATURES = tuple(lag_column_names(WEATHER_LAG_COLUMNS, N_WEATHER_LAGS))


def seasonality_columns() -> dict[str, Column]:
    """Return the measurement month and its cyclical (cosine) encoding."""
    month = F.month(parse_date(MEASUREMENT_DATE))
    return dict(zip(SEASONALITY_FEATURES, (month, month_cosine(month))))


def with_calendar_features(observations: DataFrame) -> DataFrame:
    """Add the parsed ``measurement_date`` and all calendar features derived from it."""
    return observations.withColumn(DATE, parse_date(MEASUREMENT_DATE)).withColumns(
        calendar_parts(DATE)
    )


def with_weather_lags(observations: DataFrame) -> DataFrame:
    """Add each station's previous three weather readings in file order, without backfilling from later rows."""
    return with_lags(
        observations,
        WEATHER_LAG_COLUMNS,
        N_WEATHER_LAGS,
        order=[KEY],
        group=COORDINATE_COLUMNS,
    )


def build_time_series_features(
    observations: DataFrame, n_lags: int = 2, fill: LagFill = "group"
) -> DataFrame:
    """Return the key, the day features and the lags of the numeric columns as doubles.

    Each station's rows are ordered by date (nulls last), then by key.
    """
    numeric_cols = numeric_columns(observations, exclude=(KEY, *CALENDAR_COLUMNS))
    value_cols = [name for name in numeric_cols if "trend" not in name]
    dated_df = observations.withColumn(DATE, parse_date(MEASUREMENT_DATE)).selectExpr(
        KEY,
        DATE,
        f"{DATE} IS NULL AS undated",
        *(f"double({quoted(c)}) AS {quoted(c)}" for c in value_cols),
    )
    lagged_df = with_lags(
        dated_df,
        value_cols,
        n_lags,
        order=["undated", DATE, KEY],
        group=COORDINATE_COLUMNS,
        fill=fill,
    )
    lag_cols = map(quoted, lag_column_names(value_cols, n_lags))
    return lagged_df.withColumns(calendar_parts(DATE)).selectExpr(
        KEY, *DAY_FEATURES, *lag_cols
    )
