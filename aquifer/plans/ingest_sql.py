"""DuckDB SQL for the ingestion and upsert queries."""

from aquifer.plans.ingest import SUMMARY_COLUMNS
from aquifer.plans.shared_sql import (
    COLUMN_TYPES,
    CURRENT_VERSIONS,
    NUMERIC_COLUMNS,
    OBSERVATIONS,
    STRING_COLUMNS,
    each,
)
from aquifer.schema import WEATHER

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)
_COLUMN_POSITIONS = {
    name: position for position, name in enumerate(COLUMN_TYPES, start=1)
}

# Non-empty lines with their unquoted `fields` (NULL if malformed) and `texts`, which maps null tokens to NULL.
_SPLIT_LINES = f"""(
    SELECT *, split_part(line_text, ',', 1) IN ('row_index', '"row_index"') AS is_header,
           CASE WHEN regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN}){{63}}') THEN
               [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                FOR f IN regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1)] END AS fields,
           [if(f IN {_NULL_TOKENS}, NULL, f) FOR f IN fields] AS texts
    FROM observation_lines WHERE line_text <> '')"""


def _cast_sql(expression: str, data_type: str) -> str:
    if data_type == "string":
        return expression
    pattern = (
        "[0-9]+"
        if data_type == "bigint"
        else r"([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    )
    return f"if(regexp_full_match({expression}, ' *[+-]?{pattern} *'), try_cast(trim({expression}) AS {data_type}), NULL)"


def validated_lines_sql(numeric_columns: list[str]) -> str:
    """Build a subquery of typed data lines with rejection reasons, validating ``numeric_columns`` as numbers."""
    casts = ", ".join(
        f"{_cast_sql(f'texts[{_COLUMN_POSITIONS[n]}]', data_type)} AS {n}"
        for n, data_type in COLUMN_TYPES.items()
    )
    failed_cast_cases = " ".join(
        f"WHEN texts[{_COLUMN_POSITIONS[n]}] IS NOT NULL AND {n} IS NULL THEN '{n}'"
        for n in numeric_columns
    )
    return f"""(
    WITH lines AS MATERIALIZED {_SPLIT_LINES}, typed AS MATERIALIZED (SELECT *, {casts} FROM lines WHERE NOT is_header)
    SELECT *, CASE WHEN row_index IS NULL THEN NULL {failed_cast_cases} END AS column_name,
           CASE WHEN fields IS NULL THEN 'malformed' WHEN row_index IS NULL THEN 'bad_key'
                WHEN column_name IS NOT NULL THEN 'bad_number' END AS reason
    FROM typed)"""


CSV_INGEST = f"SELECT {', '.join(SUMMARY_COLUMNS)} FROM {validated_lines_sql(NUMERIC_COLUMNS)} WHERE reason IS NULL"

CSV_QUARANTINE = f"""
SELECT line_id, file_name, reason, column_name FROM {validated_lines_sql(NUMERIC_COLUMNS)} WHERE reason IS NOT NULL"""

CSV_SCAN_COLUMNS = f"""
SELECT row_index, {", ".join(WEATHER)} FROM {validated_lines_sql(list(WEATHER))} WHERE reason IS NULL"""

CSV_REPEATED_KEYS = f"""
SELECT row_index, count(*) AS n_lines, count(DISTINCT line_text) AS n_variants, min(line_id) AS first_line_id
FROM {validated_lines_sql([])} WHERE row_index IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""

CSV_SCHEMA_INFERENCE = f"""
WITH lines AS MATERIALIZED (FROM {_SPLIT_LINES} WHERE fields IS NOT NULL),
evidence AS (
    SELECT column_position, count(*) AS n, count(text) AS n_known,
           count({_cast_sql("text", "bigint")}) AS n_integers, count({_cast_sql("text", "double")}) AS n_numbers
    FROM (SELECT unnest(range(64)) AS column_position, unnest(texts) AS text FROM lines WHERE NOT is_header)
    GROUP BY ALL)
SELECT column_position::INT AS column_position,
       (SELECT arg_min(fields, line_id) FROM lines WHERE is_header)[column_position + 1] AS column_name,
       CASE WHEN n_integers = n THEN 'bigint' WHEN n_numbers < n_known THEN 'string' ELSE 'double' END
           AS data_type,
       CASE WHEN column_position = 0 THEN 'key' WHEN column_position = 63 THEN 'target'
            WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role
FROM range(64) positions(column_position) LEFT JOIN evidence USING (column_position)"""

CSV_EXPORT = f"""
SELECT {", ".join(SUMMARY_COLUMNS)}
FROM (SELECT * REPLACE ({each("nullif({c}, '') AS {c}", STRING_COLUMNS)}) FROM {OBSERVATIONS})"""

OBSERVATION_UPSERT = f"""
SELECT {", ".join(SUMMARY_COLUMNS)}, message_id FROM {CURRENT_VERSIONS}
UNION ALL
SELECT {", ".join(SUMMARY_COLUMNS)}, NULL FROM {OBSERVATIONS} ANTI JOIN observation_feed USING (row_index)"""
