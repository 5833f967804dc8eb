"""Row-wise aggregations across columns that hold the same attribute for different sites."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_divide

from aquifer.functions.sql_text import quoted, text_literal


def row_sum(columns: Sequence[str]) -> Column:
    """Return the row-wise sum of ``columns``, or null if any value is null."""
    return expr(" + ".join(map(quoted, columns)))


def row_share(numerator_col: str, columns: Sequence[str]) -> Column:
    """Divide ``numerator_col`` by the row-wise sum of ``columns``, returning null if the sum is null or 0."""
    return try_divide(quoted(numerator_col), row_sum(columns))


def row_mean(columns: Sequence[str]) -> Column:
    """Return the row-wise arithmetic mean of ``columns``, or null if any value is null."""
    return row_sum(columns) / len(columns)


def row_variance(columns: Sequence[str]) -> Column:
    """Return the row-wise sample variance of the non-null values, or null if there are fewer than two.

    The variance is computed from pairwise differences, so equal values give exactly 0.
    """
    quoted_cols = [quoted(column) for column in columns]
    n_non_null = " + ".join(f"int({name} IS NOT NULL)" for name in quoted_cols)
    sum_sq_diffs = (
        " + ".join(
            f"coalesce(pow({a} - {b}, 2), 0D)" for a, b in combinations(quoted_cols, 2)
        )
        or "0D"
    )
    return expr(f"try_divide({sum_sq_diffs}, ({n_non_null}) * ({n_non_null} - 1))")


def count_matches(columns: Sequence[str], label: str) -> Column:
    """Count the columns equal to ``label`` in each row. The result is never null."""
    return expr(
        " + ".join(
            f"int({quoted(column)} <=> {text_literal(label)})" for column in columns
        )
    )


def match_ratio(columns: Sequence[str], label: str) -> Column:
    """Return the fraction of columns equal to ``label``, counting nulls in the denominator."""
    return count_matches(columns, label) / len(columns)


def any_not_null(columns: Sequence[str]) -> Column:
    """Return whether at least one of ``columns`` is non-null."""
    return expr(" OR ".join(f"{quoted(column)} IS NOT NULL" for column in columns))
