"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from aquifer.schema import OBSERVATION_SCHEMA

COLUMN_TYPES = {
    field.name: field.dataType.simpleString() for field in OBSERVATION_SCHEMA
}
NUMERIC_COLUMNS = [
    name
    for name, data_type in COLUMN_TYPES.items()
    if data_type != "string" and name != "row_index"
]
STRING_COLUMNS = [
    name for name, data_type in COLUMN_TYPES.items() if data_type == "string"
]


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``{c}`` in the template and join the results with ``separator``."""
    return separator.join(template.replace("{c}", name) for name in names)


def union_all_sql(template: str, names: Iterable[str]) -> str:
    """Render a SELECT template for each name and combine the results with UNION ALL."""
    return each(f"({template})", names, " UNION ALL ")


def with_nan_as_null(table: str) -> str:
    """Build a subquery that replaces NaN with NULL in the table's double columns."""
    double_columns = (
        name for name, data_type in COLUMN_TYPES.items() if data_type == "double"
    )
    return f"(SELECT * REPLACE ({each('if(isnan({c}), NULL, {c}) AS {c}', double_columns)}) FROM {table})"


def round_half_even_sql(numerator: str, denominator: str, decimals: int) -> str:
    """Build SQL for the ratio of two counts, rounded half to even using integer arithmetic."""
    scaled = f"({numerator} * {10**decimals})"
    denominator = f"nullif({denominator}, 0)"
    quotient = f"({scaled} // ({denominator}))"
    twice_remainder = f"2 * ({scaled} % ({denominator}))"
    rounds_up = f"({twice_remainder} > ({denominator}) OR {twice_remainder} = ({denominator}) AND {quotient} % 2 = 1)"
    return f"({quotient} + {rounds_up}::INT)::DOUBLE / {10**decimals}"


def correlations(table: str, columns: list[str]) -> str:
    """Build SQL for the Pearson correlation of each ordered column pair, over rows where both are non-null."""
    return f"""
    WITH cells AS (
        SELECT row_index, unnest([{each("'{c}'", columns)}]) AS name, unnest([{each("{c}::DOUBLE", columns)}]) AS v
        FROM {table}),
    pairs AS (
        SELECT a.name AS column_a, b.name AS column_b,
               if(b.v IS NULL, NULL, a.v) AS x, if(a.v IS NULL, NULL, b.v) AS y
        FROM cells a JOIN cells b USING (row_index))
    SELECT column_a, column_b, count(x) AS n_pairs,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM pairs GROUP BY ALL"""


OBSERVATIONS = with_nan_as_null("observations")
UNLABELLED = with_nan_as_null("scoring_observations")
LABELLED = f"(FROM {OBSERVATIONS} WHERE piezo_groundwater_level_category IS NOT NULL)"
DISTINCT_MESSAGES = f"(SELECT DISTINCT * FROM {with_nan_as_null('observation_feed')})"

CURRENT_VERSIONS = f"""(
    SELECT *, count(*) OVER (PARTITION BY row_index) AS n_versions FROM {DISTINCT_MESSAGES} WHERE row_index IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY sent_at DESC, message_id DESC) = 1)"""

LABEL_MAP = f"""(
    SELECT (row_number() OVER (ORDER BY label) - 1)::INT AS code, label
    FROM (SELECT DISTINCT piezo_groundwater_level_category AS label FROM {LABELLED}))"""

STATION = "piezo_station_longitude, piezo_station_latitude"

PARSED_DATE = """(CASE WHEN regexp_full_match(piezo_measurement_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND piezo_measurement_date NOT LIKE '0000%'
            THEN try_cast(piezo_measurement_date AS DATE) END)"""

UPDATE_MONTH = r"""list_position(
    ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
    lower(regexp_extract(piezo_station_update_date, '^\s*\S+\s+(\S+)', 1)))"""
