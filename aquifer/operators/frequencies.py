"""Value counts and grouped aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, struct, when

from aquifer.functions.sql_text import quoted
from aquifer.operators.columns import nan_to_null, slot_to_column_name, unpivot_columns
from aquifer.operators.filters import all_not_null
from aquifer.operators.joins import LookupTable
from aquifer.operators.sequences import with_count_rank
from aquifer.sources.storage import checkpoint

MAJORITY_THRESHOLD = 0.5


def count_distinct_with_null(
    columns: Sequence[Column | str], where: Column | None = None
) -> Column:
    """Return an aggregate that counts distinct value combinations, treating null as a regular value."""
    combination = struct(*columns)
    return count_distinct(combination if where is None else when(where, combination))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for each ``column_name`` and non-null ``value_text``, in one scan."""
    long_df = unpivot_columns(df, columns, as_type="string").filter("value IS NOT NULL")
    counts = long_df.groupBy("slot", "value").agg(count("*").alias("n_rows"))
    return counts.select(
        slot_to_column_name(columns).alias("column_name"),
        col("value").alias("value_text"),
        "n_rows",
    )


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` plus each value's ``value_rank`` and ``share`` of its column's non-null rows."""
    counts = checkpoint(value_counts(df, columns))
    ranked = with_count_rank(
        counts, "value_rank", "n_rows", ["column_name"], total="n_known"
    )
    return ranked.selectExpr(*counts.columns, "n_rows / n_known AS share", "value_rank")


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return each column's mode as a string, omitting all-null columns. Ties go to the smallest string."""
    if not columns:
        return {}
    mode_expr = expr("min(struct(-n_rows, value_text)).value_text")
    modes = dict(
        value_counts(df, columns).groupBy("column_name").agg(mode_expr).collect()
    )
    return {name: modes[name] for name in columns if name in modes}


def class_balance(df: DataFrame, label_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each label's ``n_rows`` and ``share`` of all rows. The denominator includes unlabelled rows.

    If ``by`` is given, shares are computed within each group. The ``by`` columns must not contain nulls.
    """
    counts = df.groupBy(*by, col(quoted(label_col)).alias("label")).agg(
        count("*").alias("n_rows")
    )
    counts = checkpoint(counts)
    totals = counts.groupBy(*by).agg(F.sum("n_rows").alias("total"))
    with_totals = (
        LookupTable.build(totals).attach(counts, by)
        if by
        else counts.withColumn("total", totals.scalar())
    )
    return with_totals.filter("label IS NOT NULL").selectExpr(
        *counts.columns, "n_rows / total AS share"
    )


def group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each column's mean per group, ignoring missing values. Rows with a missing key are excluded."""
    grouped = (
        nan_to_null(df, {*keys, *columns})
        .filter(all_not_null(keys))
        .groupBy(*map(quoted, keys))
    )
    return grouped.agg(*(avg(quoted(name)).alias(name) for name in columns))


def group_majority(
    df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    threshold: float = MAJORITY_THRESHOLD,
) -> DataFrame:
    """Return 1 per group if the mean of a 0/1 flag exceeds ``threshold``, else 0 (also for ties and null means)."""
    majority = when(col(quoted(flag_col)) > threshold, 1).otherwise(0)
    return group_means(df, keys, [flag_col]).withColumn(flag_col, majority)
