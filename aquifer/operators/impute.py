"""Impute missing values from constants, related columns and group means. NaN is treated as missing."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from aquifer.functions.sql_text import array_of, double_literal, quoted, text_literal
from aquifer.operators.columns import nan_to_null_sql, nan_to_null
from aquifer.operators.frequencies import group_means, compute_modes
from aquifer.operators.joins import LookupTable
from aquifer.operators.quantiles import medians


def fill_constants(df: DataFrame, values: Mapping[str, float | str]) -> DataFrame:
    """Impute each column in ``values`` with its constant.

    A numeric constant casts the column to double, so that 2.5 is not truncated in an integer column.
    A string constant casts it to string.
    """
    fill_exprs = {}
    for name, value in values.items():
        column_sql = nan_to_null_sql(df.schema[name])
        if isinstance(value, str):
            fill_exprs[name] = expr(
                f"coalesce(string({column_sql}), {text_literal(value)})"
            )
        else:
            fill_exprs[name] = expr(
                f"coalesce(double({column_sql}), {double_literal(value)})"
            )
    return df.withColumns(fill_exprs)


def fill_median(
    df: DataFrame, columns: Sequence[str], train_df: DataFrame | None = None
) -> DataFrame:
    """Cast numeric columns to double and impute them with their exact medians in ``train_df`` (default ``df``)."""
    cast_df = df.withColumns(
        {name: expr(f"double({nan_to_null_sql(df.schema[name])})") for name in columns}
    )
    return fill_constants(
        cast_df, medians(df if train_df is None else train_df, columns)
    )


def fill_most_frequent(
    df: DataFrame, columns: Sequence[str], train_df: DataFrame | None = None
) -> DataFrame:
    """Impute string columns with their modes in ``train_df`` (default ``df``)."""
    return fill_constants(
        df, compute_modes(df if train_df is None else train_df, columns)
    )


def fill_from_range_identity(
    df: DataFrame, low: str, high: str, width: str
) -> DataFrame:
    """Where exactly one of the three columns is missing, derive it from ``width = high - low``."""
    low_sql, high_sql, width_sql = (
        nan_to_null_sql(df.schema[name]) for name in (low, high, width)
    )
    return df.withColumns(
        {
            low: expr(f"coalesce({low_sql}, {high_sql} - {width_sql})"),
            high: expr(f"coalesce({high_sql}, {low_sql} + {width_sql})"),
            width: expr(f"coalesce({width_sql}, {high_sql} - {low_sql})"),
        }
    )


def fill_group_mean(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Impute a column with its mean within each ``keys`` group.

    Rows with a missing key and groups with no observed values are not imputed. The means are
    aggregated and joined back, because a window function would shuffle each entire group to one task.
    """
    means = LookupTable.build(
        group_means(df, keys, [column]).withColumnRenamed(column, "_mean")
    )
    joined = means.attach(nan_to_null(df, [column]), keys)
    return joined.withColumn(column, coalesce(quoted(column), "_mean")).select(
        *map(quoted, df.columns)
    )


def audit_imputation(
    df: DataFrame, impute: Callable[[DataFrame], DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Count each column's missing values before and after ``impute``, in one scan.

    ``impute`` must preserve every row and pass through any extra columns.
    """
    flag_cols = {name: f"_gap_{i}" for i, name in enumerate(columns)}
    flag_exprs = {
        flag: expr(f"{nan_to_null_sql(df.schema[name])} IS NULL")
        for name, flag in flag_cols.items()
    }
    imputed = impute(df.withColumns(flag_exprs))
    structs = (
        f"struct({text_literal(name)} AS column_name, count_if({flag}) AS missing_before, "
        f"count_if({nan_to_null_sql(imputed.schema[name])} IS NULL) AS missing_after)"
        for name, flag in flag_cols.items()
    )
    return imputed.selectExpr(f"{array_of(structs)} AS entries").selectExpr(
        "inline(entries)"
    )
