"""DuckDB SQL versions of the weather queries. Imputation runs step by step, with one join per imputed column."""

from itertools import pairwise, product

from aquifer.plans.shared_sql import (
    PARSED_DATE,
    OBSERVATIONS,
    UNLABELLED,
    correlations,
    each,
    union_all_sql,
)
from aquifer.schema import WEATHER

# Maps each reading to its range column name and bin edges. Reading names omit the "meteo_" prefix.
BIN_EDGES = {
    "temperature_min": ("temp_range_min", (-30, 5, 10, 15, 20, 40)),
    "temperature_max": ("temp_range_max", (-10, 20, 30, 40, 60)),
    "evapotranspiration_grid": ("evapotranspiration_range", (0, 2, 4, 6, 8, 10)),
    "frost_duration": ("frost_range", (0, 100, 1000, 1500)),
    "radiation": ("radiation_range", (0, 500, 1000, 1500, 3500)),
    "radiation_direct": ("radiation_direct_range", (0, 700, 1000, 2000, 5000)),
    "rain_height": ("rain_height_range", (0, 0.2, 1, 250)),
}

# Maps each target reading, in imputation order, to the binned predictors it is imputed from.
FILL_PREDICTORS = {
    "temperature_avg": ("temperature_min", "temperature_max"),
    "radiation": ("evapotranspiration_grid", "temperature_max"),
    "radiation_direct": ("radiation",),
    "humidity_avg": ("radiation",),
    "humidity_min": ("radiation",),
    "humidity_duration_below_40pct": ("radiation",),
    "humidity_duration_above_80pct": ("radiation",),
    "sunshine_pct": ("radiation_direct",),
    "pressure_avg": ("rain_height",),
    "if_snow": ("frost_duration", "temperature_max"),
}

DROPPED_READINGS = (
    "radiation_ir",
    "cloudiness",
    "wetting_duration",
    "amplitude_tn_tx",
    "snow_thickness_6h",
)
WEATHER_FEATURE_COLUMNS = [
    name for name in WEATHER if name.removeprefix("meteo_") not in DROPPED_READINGS
]


def _bin_sql(reading: str, label: str = "{low}") -> str:
    cases = (
        f"WHEN meteo_{reading} >= {low} AND meteo_{reading} < {high} THEN '{label.format(low=low, high=high)}'"
        for low, high in pairwise(BIN_EDGES[reading][1])
    )
    return f"(CASE {' '.join(cases)} END)"


def _cell_key_sql(target: str) -> str:
    return " || '|' || ".join(map(_bin_sql, FILL_PREDICTORS[target]))


def _fill_value_sql(target: str) -> str:
    return "if(mean > 0.5, 1e0, 0e0)" if target == "if_snow" else "mean"


def _fill_temperatures_sql(table: str) -> str:
    min_col = "meteo_temperature_min"
    max_col = "meteo_temperature_max"
    amplitude_col = "meteo_amplitude_tn_tx"
    return f"""(SELECT * REPLACE (
        coalesce({min_col}, {max_col} - {amplitude_col}) AS {min_col},
        coalesce({max_col}, {min_col} + {amplitude_col}) AS {max_col},
        coalesce({amplitude_col}, {max_col} - {min_col}) AS {amplitude_col}) FROM {table})"""


def _imputation_ctes(training_rows: str, rows: str) -> str:
    """Build CTEs that fit ``fills_<reading>`` on ``training_rows`` and expose the imputed ``rows`` as ``repaired``."""
    ctes = [
        f"history_0 AS {_fill_temperatures_sql(training_rows)}",
        f"rows_0 AS {_fill_temperatures_sql(rows)}",
    ]
    for step, (target, predictors) in enumerate(FILL_PREDICTORS.items()):
        cell_keys = [
            "|".join(map(str, lower_edges))
            for lower_edges in product(
                *(BIN_EDGES[name][1][:-1] for name in predictors)
            )
        ]
        ctes.append(f"""fills_{target} AS (
            SELECT cell, coalesce(n, 0) AS n_known, {_fill_value_sql(target)} AS fill_value
            FROM (SELECT unnest({cell_keys}) AS cell) LEFT JOIN (
                SELECT {_cell_key_sql(target)} AS cell, count(meteo_{target}) AS n, avg(meteo_{target}) AS mean
                FROM history_{step} GROUP BY ALL) USING (cell))""")
        ctes += [
            f"""{prefix}_{step + 1} AS MATERIALIZED (
                SELECT t.* REPLACE (coalesce(meteo_{target}, fill_value) AS meteo_{target})
                FROM {prefix}_{step} t LEFT JOIN fills_{target} ON cell = {_cell_key_sql(target)})"""
            for prefix in ("history", "rows")
        ]
    snow_overrides = each(
        "if(meteo_if_snow = 0, 0, {c}) AS {c}",
        ["meteo_snow_height", "meteo_snow_thickness_max"],
    )
    return f"WITH {', '.join(ctes)}, repaired AS (SELECT * REPLACE ({snow_overrides}) FROM rows_{len(FILL_PREDICTORS)})"


def impute_weather_sql(rows: str, training_rows: str) -> str:
    """Build a subquery that imputes the weather columns of ``rows`` with values fitted on ``training_rows``."""
    return f"({_imputation_ctes(training_rows, rows)} FROM repaired)"


def _fill_error_sql(target: str) -> str:
    return f"""
    SELECT 'meteo_{target}' AS column_name, count(truth) AS n_known, count(truth + fill_value) AS n_tested,
           avg(abs(fill_value - truth)) AS repair_error,
           avg(abs((SELECT median(meteo_{target}) FROM history_0) - truth))
               FILTER (fill_value IS NOT NULL) AS median_error
    FROM repaired JOIN (SELECT row_index, meteo_{target} AS truth FROM rows_0) USING (row_index)
    LEFT JOIN fills_{target} ON cell = {_cell_key_sql(target)}"""


_IMPUTED_OBSERVATIONS = impute_weather_sql(OBSERVATIONS, OBSERVATIONS)
_CORE_READINGS = [
    "rain_height",
    "temperature_min",
    "temperature_max",
    "frost_duration",
    "evapotranspiration_grid",
]
_USABLE_OBSERVATIONS = f"(FROM {_fill_temperatures_sql(OBSERVATIONS)} WHERE {each('meteo_{c} IS NOT NULL', _CORE_READINGS, ' AND ')})"

TEMPERATURE_IDENTITY_FILL = f"""
SELECT row_index, meteo_temperature_min, meteo_temperature_max, meteo_amplitude_tn_tx
FROM {_fill_temperatures_sql(OBSERVATIONS)}"""

_BIN_SELECT_LIST = ", ".join(
    _bin_sql(reading, "{low}-{high}") + f" AS {name}"
    for reading, (name, _) in BIN_EDGES.items()
)
WEATHER_BINS = f"SELECT row_index, {_BIN_SELECT_LIST} FROM {OBSERVATIONS}"

WEATHER_FEATURES = f"SELECT row_index, {', '.join(WEATHER_FEATURE_COLUMNS)} FROM {_IMPUTED_OBSERVATIONS}"

WEATHER_FEATURES_SCORING = f"SELECT row_index, {', '.join(WEATHER_FEATURE_COLUMNS)} FROM {impute_weather_sql(UNLABELLED, OBSERVATIONS)}"

WEATHER_FILL_STATISTICS = _imputation_ctes(OBSERVATIONS, OBSERVATIONS) + union_all_sql(
    "SELECT 'meteo_{c}' AS column_name, * FROM fills_{c}", FILL_PREDICTORS
)

WEATHER_FILL_ERROR = _imputation_ctes(OBSERVATIONS, UNLABELLED) + " UNION ALL ".join(
    map(_fill_error_sql, FILL_PREDICTORS)
)

IMPUTATION_AUDIT = f"""
SELECT unnest({WEATHER_FEATURE_COLUMNS}) AS column_name,
       unnest([{each("count(*) - count(raw.{c})", WEATHER_FEATURE_COLUMNS)}]) AS missing_before,
       unnest([{each("count(*) - count(fixed.{c})", WEATHER_FEATURE_COLUMNS)}]) AS missing_after
FROM {OBSERVATIONS} raw JOIN {_IMPUTED_OBSERVATIONS} fixed USING (row_index)"""

WEATHER_COMPLETE_CASES = f"""
SELECT row_index, {", ".join(WEATHER_FEATURE_COLUMNS)} FROM {impute_weather_sql(_USABLE_OBSERVATIONS, _USABLE_OBSERVATIONS)}
WHERE {each("{c} IS NOT NULL", [*WEATHER_FEATURE_COLUMNS, *map(_bin_sql, BIN_EDGES)], " AND ")}"""

WEATHER_CORRELATION_STRENGTH = f"""
SELECT column_a, column_b, round_even(abs(correlation) * 100, 0) / 100 AS strength
FROM ({correlations(_fill_temperatures_sql(OBSERVATIONS), ["row_index", *WEATHER])})"""

SUMMER_STATION_WEATHER = f"""
SELECT piezo_station_bss_code, count(*) AS n_rows,
       avg(meteo_temperature_avg) AS mean_temperature, avg(meteo_radiation) AS mean_radiation,
       count(meteo_temperature_avg) FILTER (raw_temperature IS NULL) AS n_temperature_filled,
       count(meteo_radiation) FILTER (raw_radiation IS NULL) AS n_radiation_filled
FROM {_IMPUTED_OBSERVATIONS} JOIN (
    SELECT row_index, meteo_temperature_avg AS raw_temperature, meteo_radiation AS raw_radiation
    FROM {OBSERVATIONS}) USING (row_index)
WHERE month({PARSED_DATE}) IN (6, 7, 8) AND piezo_station_bss_code IS NOT NULL
GROUP BY ALL"""
