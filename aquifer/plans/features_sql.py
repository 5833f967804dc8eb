"""DuckDB SQL for the feature queries."""

from aquifer.plans.shared_sql import (
    PARSED_DATE,
    LABEL_MAP,
    LABELLED,
    OBSERVATIONS,
    STATION,
    UNLABELLED,
    each,
)
from aquifer.plans.weather_sql import WEATHER_FEATURE_COLUMNS, impute_weather_sql


def _slot_columns_sql(field: str, separator: str = ", ") -> str:
    return each(f"prelev_{field}_{{c}}", "012", separator)


def _count_sites_sql(field: str, value: str) -> str:
    return (
        "("
        + each(
            f"(prelev_{field}_{{c}} IS NOT DISTINCT FROM {value})::INT", "012", " + "
        )
        + ")"
    )


def _parse_number_sql(name: str) -> str:
    pattern = (
        r"^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$"
    )
    return f"try_cast(regexp_extract({name}, '{pattern}', 1) AS DOUBLE) AS {name}"


_TOTAL_VOLUME = f"({_slot_columns_sql('volume', ' + ')} + prelev_other_volume_sum)"
_WITHDRAWAL_EXPRESSIONS = {
    "total_volume": _TOTAL_VOLUME,
    "largest_ratio": f"prelev_volume_0 / nullif({_TOTAL_VOLUME}, 0)",
    "volume_mean": f"({_slot_columns_sql('volume', ' + ')}) / 3",
    "volume_variance": f"list_var_samp([{_slot_columns_sql('volume')}])",
    "mean_longitude": f"({_slot_columns_sql('longitude', ' + ')}) / 3",
    "mean_latitude": f"({_slot_columns_sql('latitude', ' + ')}) / 3",
    "measurement_type_ratio": _count_sites_sql(
        "volume_obtention_mode_label", "'Specific Type'"
    )
    + " / 3",
    "drinking_water_count": _count_sites_sql("usage_label", "'Eau potable'"),
    "irrigation_count": _count_sites_sql("usage_label", "'Irrigation'"),
    "industry_count": _count_sites_sql(
        "usage_label", "'Industrie et activités économiques'"
    ),
    "energy_count": _count_sites_sql("usage_label", "'Energie'"),
    "channels_count": _count_sites_sql("usage_label", "'Canaux'"),
    "turbined_water_count": _count_sites_sql("usage_label", "'Eau turbinée (barrage)'"),
}
_SEASONALITY_EXPRESSIONS = {
    "month": f"month({PARSED_DATE})::INT",
    "month_cosine": f"if(month({PARSED_DATE}) IN (4, 10), 0, cos(2 * pi() * (month({PARSED_DATE}) - 1) / 12))",
}
_STATION_NUMERIC_COLUMNS = [
    "piezo_station_investigation_depth",
    "piezo_station_altitude",
    *STATION.split(", "),
]


def _aliased_select_list(expressions: dict[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _usage_labels_sql(table: str) -> str:
    return f"""(SELECT DISTINCT usage_label FROM (SELECT unnest([{_slot_columns_sql("usage_label")}]) AS usage_label
                FROM {table}) WHERE usage_label IS NOT NULL)"""


def _usage_counts_sql(table: str, vocabulary: str) -> str:
    return f"""
    SELECT row_index, usage_label,
           if(coalesce({_slot_columns_sql("usage_label")}) IS NULL, NULL, {_count_sites_sql("usage_label", "usage_label")})
               AS n_sites
    FROM (SELECT *, unnest((SELECT list(usage_label) FROM {vocabulary})) AS usage_label FROM {table})"""


_FEATURE_SELECT_LIST = f"""row_index, {", ".join([*WEATHER_FEATURE_COLUMNS, *_STATION_NUMERIC_COLUMNS])}, piezo_obtention_mode,
                {_aliased_select_list(_WITHDRAWAL_EXPRESSIONS)}, {_aliased_select_list(_SEASONALITY_EXPRESSIONS)}"""


def _unpivot_numeric_sql(table: str) -> str:
    """Build SQL that unpivots a table's numeric features, fitted on the labelled rows, with their sort order."""
    names = [
        *WEATHER_FEATURE_COLUMNS,
        *_STATION_NUMERIC_COLUMNS,
        *_WITHDRAWAL_EXPRESSIONS,
        *_SEASONALITY_EXPRESSIONS,
    ]
    usage_sort_key = len(names) - len(_SEASONALITY_EXPRESSIONS) - 0.5
    return f"""
    SELECT row_index, unnest({names}) AS feature_name, unnest(range({len(names)})) AS place,
           unnest([{each("{c}::DOUBLE", names)}]) AS v
    FROM (SELECT {_FEATURE_SELECT_LIST} FROM {impute_weather_sql(table, LABELLED)})
    UNION ALL
    SELECT row_index, 'usage_' || usage_label, {usage_sort_key}, n_sites
    FROM ({_usage_counts_sql(table, _usage_labels_sql(LABELLED))})"""


_PREPROCESSING_CTES = f"""
WITH medians AS (
    SELECT feature_name, place, median(v) AS middle FROM ({_unpivot_numeric_sql(LABELLED)})
    GROUP BY ALL HAVING count(v) > 0),
modes AS (
    SELECT piezo_obtention_mode AS category, count(*) AS n FROM {LABELLED}
    WHERE piezo_obtention_mode IS NOT NULL GROUP BY ALL)"""

WITHDRAWAL_FEATURES = f"SELECT row_index, {_aliased_select_list(_WITHDRAWAL_EXPRESSIONS)} FROM {OBSERVATIONS}"

SEASONALITY_FEATURES = f"SELECT row_index, {_aliased_select_list(_SEASONALITY_EXPRESSIONS)} FROM observations"

ECONOMY_FEATURES = f"""
SELECT row_index, {_parse_number_sql("insee_pct_agri")}, insee_pop_commune, {_parse_number_sql("insee_med_living_level")},
       {_parse_number_sql("insee_pct_ind")}, {_parse_number_sql("insee_pct_const")}
FROM {OBSERVATIONS}"""

STATION_DISTANCE_FEATURES = f"""
SELECT row_index, {", ".join(_STATION_NUMERIC_COLUMNS)}, piezo_obtention_mode,
       distance_piezo_hydro, distance_piezo_meteo
FROM {OBSERVATIONS}"""

SCORING_FEATURE_TABLE = (
    f"SELECT {_FEATURE_SELECT_LIST} FROM {impute_weather_sql(UNLABELLED, UNLABELLED)}"
)

USAGE_COUNTS = _usage_counts_sql("observations", _usage_labels_sql("observations"))

COMMUNE_COUNTS = f"""
SELECT row_index, commune_code, count(*)::INT AS n_sites
FROM (SELECT row_index, unnest([{_slot_columns_sql("commune_code_insee")}]) AS commune_code FROM observations)
WHERE commune_code IS NOT NULL GROUP BY ALL"""

FEATURE_CHECKPOINT = f"""
SELECT {_FEATURE_SELECT_LIST}, code AS target
FROM {impute_weather_sql(LABELLED, LABELLED)} JOIN {LABEL_MAP} ON label = piezo_groundwater_level_category"""

FEATURE_NAMES = f"""{_PREPROCESSING_CTES}
SELECT (row_number() OVER (ORDER BY place NULLS LAST, feature_name) - 1)::INT AS feature_position,
       feature_name
FROM (SELECT feature_name, place FROM medians
      UNION ALL SELECT 'piezo_obtention_mode_' || category, NULL FROM modes)"""

PREPROCESS_MATRIX = f"""{_PREPROCESSING_CTES}
SELECT row_index, feature_name, coalesce(v, middle) AS feature_value
FROM ({_unpivot_numeric_sql(UNLABELLED)}) JOIN medians USING (feature_name)
UNION ALL
SELECT row_index, 'piezo_obtention_mode_' || indicator, (indicator = filled)::DOUBLE
FROM (SELECT row_index, unnest((SELECT list(category) FROM modes)) AS indicator,
             coalesce(piezo_obtention_mode, (SELECT category FROM modes ORDER BY n DESC, category LIMIT 1))
                 AS filled
      FROM scoring_observations)"""
