"""DuckDB SQL for the imputation and encoding queries."""

from aquifer.plans.shared_sql import (
    LABEL_MAP,
    NUMERIC_COLUMNS,
    OBSERVATIONS,
    UNLABELLED,
    each,
    union_all_sql,
)
from aquifer.schema import STATION_CATEGORICAL_COLUMNS

_MODE_TEMPLATE = "(SELECT {c} FROM observations WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"

FILL_MEDIAN = f"""
WITH medians AS MATERIALIZED (SELECT {each("median({c}::DOUBLE) AS median_{c}", NUMERIC_COLUMNS)} FROM {OBSERVATIONS})
SELECT row_index, {each("coalesce({c}::DOUBLE, (SELECT median_{c} FROM medians)) AS {c}", NUMERIC_COLUMNS)}
FROM {UNLABELLED}"""

FILL_MOST_FREQUENT = f"""
SELECT row_index, {each("coalesce({c}, " + _MODE_TEMPLATE + ") AS {c}", STATION_CATEGORICAL_COLUMNS)}
FROM scoring_observations"""

LABEL_ENCODE = f"""
SELECT row_index, label, code FROM observations JOIN {LABEL_MAP} ON label = piezo_groundwater_level_category"""

LABEL_MAP_STORE = f"SELECT code, label FROM {LABEL_MAP}"

ONE_HOT = union_all_sql(
    """
    SELECT row_index, '{c}' AS column_name,
           (SELECT count(DISTINCT {c}) FROM observations) AS n_categories, hot_position
    FROM (SELECT row_index, coalesce({c}, """
    + _MODE_TEMPLATE
    + """) AS category FROM scoring_observations)
    LEFT JOIN (SELECT {c} AS category, row_number() OVER (ORDER BY {c}) - 1 AS hot_position
               FROM observations WHERE {c} IS NOT NULL GROUP BY {c}) USING (category)""",
    ["piezo_obtention_mode", "piezo_producer_name", "piezo_station_bss_code"],
)

FACTORIZE_STATIONS = """
SELECT row_index, piezo_station_bss_code, coalesce(number, -1) AS station_number
FROM observations LEFT JOIN (
    SELECT piezo_station_bss_code, row_number() OVER (ORDER BY min(row_index)) - 1 AS number
    FROM observations WHERE piezo_station_bss_code IS NOT NULL GROUP BY piezo_station_bss_code
) USING (piezo_station_bss_code)"""
