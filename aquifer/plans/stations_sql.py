"""DuckDB SQL versions of the station queries."""

from aquifer.plans.shared_sql import (
    PARSED_DATE,
    OBSERVATIONS,
    STATION,
    UNLABELLED,
    each,
    round_half_even_sql,
)

_STATION_CODE = "piezo_station_bss_code"
_DEPTH = "piezo_station_investigation_depth"
_DATED_OBSERVATIONS = f"(SELECT *, {PARSED_DATE} AS day FROM {OBSERVATIONS})"
_FILLED_DEPTH = f"""coalesce({_DEPTH}, CASE WHEN {_STATION_CODE} IS NOT NULL AND day IS NOT NULL
                                       THEN avg({_DEPTH}) OVER (PARTITION BY {_STATION_CODE}, month(day)) END)"""
_REVIEW_COLUMNS = [
    "piezo_measurement_date_year",
    "piezo_measurement_date_month",
    _DEPTH,
    "piezo_station_altitude",
    "piezo_station_longitude",
    "piezo_station_latitude",
    "piezo_measurement_date",
    "piezo_obtention_mode",
    "piezo_status",
    "piezo_qualification",
    "piezo_continuity_code",
    "piezo_producer_name",
    "piezo_measure_nature_name",
]

STATION_PROFILE_REPAIR = f"""
SELECT row_index, day AS measurement_date, year(day)::INT AS measurement_year,
       month(day)::INT AS measurement_month,
       '(' || coalesce((piezo_station_longitude + 0e0)::VARCHAR, 'nan') || ', '
           || coalesce((piezo_station_latitude + 0e0)::VARCHAR, 'nan') || ')' AS station_coordinates,
       coalesce(piezo_producer_name, 'inconnu') AS piezo_producer_name,
       coalesce(piezo_measure_nature_name, 'inconnu') AS piezo_measure_nature_name,
       {_FILLED_DEPTH} AS {_DEPTH}
FROM {_DATED_OBSERVATIONS}"""

SCORING_GAP_REVIEW = f"""
WITH raw AS (
    SELECT *, {PARSED_DATE} AS day, year(day) AS piezo_measurement_date_year,
           month(day) AS piezo_measurement_date_month
    FROM {UNLABELLED}),
fixed AS (SELECT * REPLACE ({_FILLED_DEPTH} AS {_DEPTH}) FROM raw)
SELECT column_name, missing_before, missing_after, {round_half_even_sql("100 * missing_after", "n", 1)} AS pct_missing,
       rank() OVER (ORDER BY missing_after DESC)::INT AS gap_rank
FROM (SELECT count(*) AS n, unnest({_REVIEW_COLUMNS}) AS column_name,
             unnest([{each("count(*) - count(raw.{c})", _REVIEW_COLUMNS)}]) AS missing_before,
             unnest([{each("count(*) - count(fixed.{c})", _REVIEW_COLUMNS)}]) AS missing_after
      FROM raw JOIN fixed USING (row_index))"""

STATION_SCREEN_ENCODE = f"""
SELECT row_index, coalesce({_DEPTH}, median({_DEPTH}) OVER ()) AS {_DEPTH},
       coalesce(number, -1) AS producer_name_encoded, producer_share
FROM {OBSERVATIONS} LEFT JOIN (
    SELECT piezo_producer_name, row_number() OVER (ORDER BY min(row_index)) - 1 AS number,
           count(*) / sum(count(*)) OVER () AS producer_share
    FROM observations WHERE piezo_producer_name IS NOT NULL GROUP BY piezo_producer_name
) USING (piezo_producer_name)"""

CONTINUITY_SUMMARY = f"""
WITH t AS {_DATED_OBSERVATIONS}, breaks AS (FROM t WHERE piezo_continuity_code = 1)
SELECT (SELECT count(*) FROM t) AS n_rows,
       (SELECT count(*)::INT FROM (DESCRIBE observations)) AS n_columns,
       (SELECT count(*) FROM (SELECT DISTINCT {STATION} FROM t)) AS n_stations,
       (SELECT count(*) FROM (SELECT DISTINCT day FROM t)) AS n_dates,
       (SELECT count(*) FROM breaks) AS n_break_rows,
       (SELECT count(*) FROM (SELECT DISTINCT {STATION} FROM breaks)) AS n_break_stations,
       (SELECT count(*) FROM (SELECT DISTINCT day FROM breaks)) AS n_break_dates"""

STATION_OBSERVATION_COUNTS = f"""
SELECT min(row_index) AS first_row_index, {STATION}, count(*) AS n_rows, count(DISTINCT {_STATION_CODE}) AS n_codes,
       rank() OVER (ORDER BY count(*) DESC) AS station_rank
FROM {OBSERVATIONS} GROUP BY {STATION}"""

STATION_IDENTITY_GROUPS = f"""
WITH RECURSIVE seen AS (
    SELECT DISTINCT {_STATION_CODE} AS code, piezo_station_longitude AS x, piezo_station_latitude AS y
    FROM {OBSERVATIONS} WHERE {_STATION_CODE} IS NOT NULL),
links AS (SELECT DISTINCT a.code AS source, b.code AS target FROM seen a JOIN seen b USING (x, y)),
reach(code, other) AS (
    SELECT DISTINCT code, code FROM seen
    UNION SELECT code, target FROM reach JOIN links ON source = other),
grouped AS (SELECT code, min(other) AS group_code FROM reach GROUP BY code),
sizes AS (
    SELECT group_code, count(DISTINCT code) AS n_codes,
           count(DISTINCT (x, y)) FILTER (x IS NOT NULL AND y IS NOT NULL) AS n_positions
    FROM grouped JOIN seen USING (code) GROUP BY group_code)
SELECT code AS {_STATION_CODE}, group_code, n_codes, n_positions FROM grouped JOIN sizes USING (group_code)"""

STATION_MONTH_GAPS = f"""
WITH monthly AS (
    SELECT {_STATION_CODE} AS code, date_trunc('month', day)::DATE AS month_start, count(*) AS n,
           count({_DEPTH}) AS n_known
    FROM {_DATED_OBSERVATIONS} WHERE {_STATION_CODE} IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
spans AS (
    SELECT code,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY code)
SELECT code AS {_STATION_CODE}, month_start, coalesce(n, 0) AS n_rows,
       EXISTS (FROM monthly other WHERE other.code = spans.code AND other.n_known > 0
                                    AND month(other.month_start) = month(spans.month_start)) AS fillable
FROM spans LEFT JOIN monthly USING (code, month_start) WHERE coalesce(n_known, 0) = 0"""

STATION_MONTH_DEPTH = f"""
SELECT {_STATION_CODE}, month(day)::INT AS month, avg({_DEPTH}) AS {_DEPTH}
FROM {_DATED_OBSERVATIONS} WHERE {_STATION_CODE} IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""

STATION_SNOW_MONTHS = f"""
SELECT {_STATION_CODE}, month(day)::INT AS month, if(avg(meteo_if_snow) > 0.5, 1, 0) AS meteo_if_snow
FROM {_DATED_OBSERVATIONS} WHERE {_STATION_CODE} IS NOT NULL AND day IS NOT NULL GROUP BY ALL"""
