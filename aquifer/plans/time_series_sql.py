"""DuckDB SQL versions of the season, calendar and lag queries, using plain windows partitioned by station."""

from collections.abc import Iterable

from aquifer.plans.ingest import SUMMARY_COLUMNS
from aquifer.plans.shared_sql import (
    PARSED_DATE,
    LABELLED,
    OBSERVATIONS,
    STATION,
    UPDATE_MONTH,
    each,
)
from aquifer.plans.time_series import LAG_OUTPUT_COLUMNS


def _lag_column_names(columns: Iterable[str], n_lags: int) -> list[str]:
    return [
        f"previous_{name}_{lag}" for name in columns for lag in range(1, n_lags + 1)
    ]


def lags(columns: Iterable[str], n_lags: int) -> str:
    """Build the SQL select list that lags ``columns`` over a window named ``station``."""
    return ", ".join(
        f"lag({name}::DOUBLE, {lag}) OVER station AS previous_{name}_{lag}"
        for name in columns
        for lag in range(1, n_lags + 1)
    )


def _backfill_sql(columns: Iterable[str], window: str) -> str:
    frame = f"({window} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
    return each("first_value({c} IGNORE NULLS) OVER " + frame + " AS {c}", columns)


_FILE_ORDER_WINDOW = f"PARTITION BY {STATION} ORDER BY row_index"
_DATE_ORDER_WINDOW = (
    f"PARTITION BY {STATION} ORDER BY measurement_date NULLS LAST, row_index"
)
_CALENDAR = f"""(
    SELECT *, d AS measurement_date, year(d)::INT AS year, month(d)::INT AS month, isodow(d)::INT AS day,
           dayofmonth(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
           dayofmonth(last_day(d))::INT AS days_in_month, (dayofmonth(d) = 1)::INT AS start_of_month,
           (dayofmonth(d + 1) = 1)::INT AS end_of_month, isoyear(d)::INT AS iso_year,
           week(d)::INT AS week_of_year
    FROM (SELECT *, {PARSED_DATE} AS d FROM {OBSERVATIONS}))"""

FILTER_SEASON = f"SELECT {', '.join(SUMMARY_COLUMNS)} FROM {OBSERVATIONS} WHERE {UPDATE_MONTH} IN (6, 7, 8)"

SEASON_CLASS_BALANCE = f"""
SELECT basis, season, label, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY basis, season) AS share
FROM (
    SELECT basis, label, coalesce(['winter', 'spring', 'summer', 'autumn'][m % 12 // 3 + 1], 'unknown') AS season
    FROM (SELECT piezo_groundwater_level_category AS label, unnest(['update', 'measurement']) AS basis,
                 unnest([{UPDATE_MONTH}, month({PARSED_DATE})]) AS m
          FROM {LABELLED}))
GROUP BY basis, season, label"""

USUAL_CLASS_BASELINE = f"""
WITH history AS (
    SELECT piezo_station_bss_code AS code, month({PARSED_DATE}) AS m, piezo_groundwater_level_category AS label
    FROM {LABELLED}),
usual AS (
    SELECT code, m, label, count(*) AS n FROM history GROUP BY code, m, label
    QUALIFY row_number() OVER (PARTITION BY code, m ORDER BY n DESC, label) = 1)
SELECT row_index,
       coalesce(label, (SELECT label FROM history GROUP BY label ORDER BY count(*) DESC, label LIMIT 1))
           AS usual_class,
       coalesce(n, 0) AS n_supporting
FROM scoring_observations LEFT JOIN usual ON code = piezo_station_bss_code AND m = month({PARSED_DATE})"""

CALENDAR_FEATURES = f"""
SELECT row_index, measurement_date, year, month, day, day_of_month, day_of_year, days_in_month,
       start_of_month, end_of_month, iso_year, week_of_year
FROM {_CALENDAR}"""

LAG_FEATURES = f"""
SELECT row_index, {lags(["meteo_rain_height", "meteo_evapotranspiration_grid", "meteo_temperature_avg"], 3)}
FROM {OBSERVATIONS} WINDOW station AS ({_FILE_ORDER_WINDOW})"""

_BACKFILL_COLUMNS = [
    "piezo_station_investigation_depth",
    "meteo_temperature_avg",
    "meteo_pressure_avg",
]
BACKFILL_BY_STATION = f"SELECT row_index, {_backfill_sql(_BACKFILL_COLUMNS, _FILE_ORDER_WINDOW)} FROM {OBSERVATIONS}"

_RAIN_AND_RADIATION = ["meteo_rain_height", "meteo_radiation"]
LAG_BACKFILL_WHOLE_TABLE = f"""
SELECT row_index, {_backfill_sql(_lag_column_names(_RAIN_AND_RADIATION, 2), "ORDER BY row_index")}
FROM (SELECT row_index, {lags(_RAIN_AND_RADIATION, 2)}
      FROM {OBSERVATIONS} WINDOW station AS ({_FILE_ORDER_WINDOW}))"""

TIME_SERIES_FEATURES = f"""
SELECT row_index, day, day_of_month, start_of_month, days_in_month, end_of_month, day_of_year, week_of_year,
       {_backfill_sql(_lag_column_names(LAG_OUTPUT_COLUMNS, 2), _DATE_ORDER_WINDOW)}
FROM (SELECT *, {lags(LAG_OUTPUT_COLUMNS, 2)} FROM {_CALENDAR} WINDOW station AS ({_DATE_ORDER_WINDOW}))"""
