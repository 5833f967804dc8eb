"""DuckDB SQL for the exact profiling queries, generated per column."""

from aquifer.plans.shared_sql import (
    COLUMN_TYPES,
    NUMERIC_COLUMNS,
    OBSERVATIONS,
    STRING_COLUMNS,
    UNLABELLED,
    correlations,
    each,
    round_half_even_sql,
    union_all_sql,
)
from aquifer.schema import SCORING_SCHEMA, STATION_CATEGORICAL_COLUMNS


def _column_profile_sql(position: int, name: str, data_type: str) -> str:
    numeric_expr, string_expr = (
        ("NULL::DOUBLE", name)
        if data_type == "string"
        else (f"{name}::DOUBLE", "NULL::VARCHAR")
    )
    return f"""
    SELECT '{name}' AS column_name, {position} AS column_position, '{data_type}' AS data_type, *
    FROM (SELECT count(*) AS n, count(*) - count({name}) AS n_missing, count(DISTINCT {name}) AS n_values,
                 avg({numeric_expr}) AS mean_value, max({numeric_expr}) AS max_value, min({numeric_expr}) AS min_value FROM t)
    POSITIONAL JOIN (SELECT {numeric_expr} AS mode_number, {string_expr} AS mode_text, count(*) AS n_mode
                     FROM t GROUP BY {name} ORDER BY n_mode DESC, min(row_index) LIMIT 1)"""


def _column_comparison_sql(name: str) -> str:
    if name in STRING_COLUMNS:
        anti_join = f"FROM scoring ANTI JOIN train USING ({name})"
        means = ["NULL::DOUBLE"] * 2
        counts = [
            f"(SELECT count({modifier} {name}) {anti_join})"
            for modifier in ("DISTINCT", "")
        ]
    else:
        means = [f"(SELECT avg({name}) FROM {table})" for table in ("train", "scoring")]
        counts = ["NULL::BIGINT"] * 2
    return f"""
    SELECT '{name}' AS column_name,
           (SELECT avg(({name} IS NULL)::INT) FROM train) AS train_missing_share,
           (SELECT avg(({name} IS NULL)::INT) FROM scoring) AS scoring_missing_share,
           {means[0]} AS train_mean, {means[1]} AS scoring_mean,
           {counts[0]} AS n_unseen_values, {counts[1]} AS n_unseen_rows"""


_PROFILES = " UNION ALL ".join(
    _column_profile_sql(position, *column)
    for position, column in enumerate(COLUMN_TYPES.items())
)
_MODE_DENOMINATOR = "if(mode_number IS NULL AND mode_text IS NULL, n, n - n_missing)"

PROFILE_COLUMNS = f"""
WITH t AS MATERIALIZED {OBSERVATIONS}
SELECT column_name, column_position, data_type, n_values + (n_missing > 0)::INT AS n_distinct, n_missing,
       {round_half_even_sql("100 * n_missing", "n", 1)} AS pct_missing, mean_value, max_value, min_value,
       mode_number, mode_text, {round_half_even_sql("100 * n_mode", _MODE_DENOMINATOR, 1)} AS pct_mode
FROM ({_PROFILES})"""

MISSING_REPORT = f"""
SELECT column_name, n_missing, 100 * n_missing / nullif(n, 0) AS pct_missing,
       {round_half_even_sql("n_missing", "n", 3)} AS missing_ratio,
       if(n_missing > 0, row_number() OVER (PARTITION BY n_missing > 0 ORDER BY place), NULL)::INT AS gap_order,
       if(n_missing > 0, rank() OVER (ORDER BY n_missing DESC), NULL)::INT AS gap_rank
FROM (SELECT count(*) AS n, unnest({list(COLUMN_TYPES)}) AS column_name,
             unnest(range({len(COLUMN_TYPES)})) AS place,
             unnest([{each("count(*) - count({c})", COLUMN_TYPES)}]) AS n_missing
      FROM {OBSERVATIONS})"""

FIRST_MISSING_COLUMNS = f"SELECT * FROM ({MISSING_REPORT}) WHERE gap_order <= 7"

DESCRIBE_NUMERIC = f"WITH t AS MATERIALIZED {OBSERVATIONS} " + union_all_sql(
    """SELECT '{c}' AS column_name, count(v) AS n_known, avg(v) AS mean_value, stddev_samp(v) AS std_value,
              min(v) AS min_value, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
              quantile_cont(v, 0.75) AS q75, max(v) AS max_value
       FROM (SELECT {c}::DOUBLE AS v FROM t)""",
    NUMERIC_COLUMNS,
)

CLASS_BALANCE = """
SELECT piezo_groundwater_level_category AS label, count(*) AS n_rows,
       count(*) / (SELECT count(*) FROM observations) AS share
FROM observations WHERE label IS NOT NULL GROUP BY label"""

VALUE_FREQUENCIES = union_all_sql(
    """SELECT '{c}' AS column_name, {c} AS value_text, count(*) AS n_rows,
              count(*) / sum(count(*)) OVER () AS share, rank() OVER (ORDER BY count(*) DESC) AS value_rank
       FROM observations WHERE {c} IS NOT NULL GROUP BY {c}""",
    STATION_CATEGORICAL_COLUMNS,
)

STATION_CORRELATION_MATRIX = correlations(
    OBSERVATIONS, [n for n in NUMERIC_COLUMNS if n.startswith("piezo_")]
)

CORRELATED_PAIRS = f"""
SELECT * FROM ({correlations(OBSERVATIONS, NUMERIC_COLUMNS)}) WHERE column_a <> column_b AND abs(correlation) > 0.7"""

TRAIN_SCORING_COMPARISON = f"""
WITH train AS MATERIALIZED {OBSERVATIONS}, scoring AS MATERIALIZED {UNLABELLED}
{" UNION ALL ".join(map(_column_comparison_sql, SCORING_SCHEMA.names[1:]))}"""
