"""DuckDB SQL for the row selection queries that do not use randomness."""

from aquifer.plans.shared_sql import COLUMN_TYPES, OBSERVATIONS, each

_NUMBERED_OBSERVATIONS = "(SELECT *, row_number() OVER (ORDER BY row_index) - 1 AS row_position FROM observations)"
_CORE_READINGS = [
    "rain_height",
    "temperature_min",
    "temperature_max",
    "frost_duration",
    "evapotranspiration_grid",
]
_FILTERS = {
    "break": "piezo_continuity_code = 1",
    "no_break": "piezo_continuity_code IS DISTINCT FROM 1",
    "listed_usage": "prelev_usage_label_0 IN ('Eau potable', 'Irrigation')",
    "no_producer": "piezo_producer_name IS NULL",
    "core_weather": each("meteo_{c} IS NOT NULL", _CORE_READINGS, " AND "),
    "complete": each("{c} IS NOT NULL", COLUMN_TYPES, " AND "),
}

HEAD_ROWS = f"""
SELECT head_size, row_index, row_position, piezo_station_bss_code, piezo_measurement_date,
       piezo_groundwater_level_category AS label
FROM (SELECT *, unnest([10, 500000]) AS head_size FROM {_NUMBERED_OBSERVATIONS}) WHERE row_position < head_size"""

ROW_CHUNKS = f"""
SELECT row_index, row_position, row_position // 100000 AS chunk_number,
       (row_position % 100000)::INT AS chunk_position
FROM {_NUMBERED_OBSERVATIONS}"""

ROW_FILTERS = " UNION ALL ".join(
    f"SELECT '{name}' AS filter_name, row_index, piezo_station_bss_code FROM {OBSERVATIONS} WHERE {predicate}"
    for name, predicate in _FILTERS.items()
)
