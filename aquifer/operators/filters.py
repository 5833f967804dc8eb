"""Row predicates with explicit null semantics, and operators that apply them."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from aquifer.functions.sql_text import quoted


def equals(column: str, value: object) -> Column:
    """Match rows where the column equals ``value``. Nulls do not match."""
    return col(quoted(column)) == value


def not_equals(column: str, value: object) -> Column:
    """Match rows where the column differs from ``value``. Nulls match, so this is the complement of ``equals``."""
    return ~col(quoted(column)).eqNullSafe(value)


def is_in(column: str, values: Collection) -> Column:
    """Match rows where the column is one of ``values``. Nulls do not match."""
    return col(quoted(column)).isin(*values)


def is_missing(column: str) -> Column:
    """Match rows where the column is null. Empty strings do not count as missing."""
    return isnull(quoted(column))


def all_not_null(columns: Sequence[str]) -> Column:
    """Match rows where all of the columns are non-null."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def tag_matches(
    df: DataFrame, predicates: Mapping[str, Column], output_col: str
) -> DataFrame:
    """Apply multiple filters in one scan, emitting each row once per matching predicate, tagged with its name."""
    tags = array(*(when(predicate, name) for name, predicate in predicates.items()))
    return df.withColumn(output_col, explode(tags)).filter(isnotnull(output_col))


def overwrite_where(
    df: DataFrame, predicate: Column, columns: Sequence[str], value: object
) -> DataFrame:
    """Set the columns to ``value`` where the predicate is true, overwriting non-null values too."""
    replacement = when(predicate, value)
    return df.withColumns(
        {name: replacement.otherwise(col(quoted(name))) for name in columns}
    )


def filter_without_pushdown(df: DataFrame, predicate: Column) -> DataFrame:
    """Filter on expensive derived columns without recomputing them.

    Catalyst pushes an ordinary filter below the projections it depends on, inlining each column's full
    expression at every reference. Exploding an array that exists only for matching rows gives the same
    result and is not subject to predicate pushdown.
    """
    return df.withColumn("_kept", explode(when(predicate, array(lit(True))))).drop(
        "_kept"
    )
