"""Exact column profiles of a wide table.

Every result has one row per column, so the size of each window and broadcast is bounded by the
number of columns.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rank,
    when,
)

from aquifer.functions.numbers import rounded_ratio
from aquifer.functions.sql_text import quoted, text_literal
from aquifer.operators.columns import (
    aggregate_columns,
    group_columns_by_type,
    create_literal_df,
    numeric_columns,
    reindex_by_column,
    slot_to_column_name,
    unpivot_columns,
    string_columns,
)

N_MISSING_SQL = "count(*) - count({value})"


def missing_report(df: DataFrame) -> DataFrame:
    """Report each column's missing values as a count, a percentage and a ratio to three decimals.

    Columns with missing values are numbered in schema order (``gap_order``) and ranked by missing
    count (``gap_rank``); both are null for complete columns.
    """
    has_missing = col("n_missing") > 0
    missing_order = (
        count_if(has_missing).over(Window.orderBy("column_position")).cast("int")
    )
    return aggregate_columns(
        df, df.columns, n_rows="count(*)", n_missing=N_MISSING_SQL
    ).select(
        "column_name",
        "n_missing",
        expr("try_divide(100 * n_missing, n_rows) AS pct_missing"),
        rounded_ratio(col("n_missing"), col("n_rows"), 3).alias("missing_ratio"),
        when(has_missing, missing_order).alias("gap_order"),
        when(has_missing, _missing_count_rank()).alias("gap_rank"),
    )


def columns_with_gaps(df: DataFrame, first: int | None = None) -> DataFrame:
    """Filter :func:`missing_report` to columns with missing values, optionally limited to ``first`` rows."""
    missing_df = missing_report(df).filter("n_missing > 0")
    return (
        missing_df if first is None else missing_df.filter(col("gap_order") <= first)
    ).orderBy("gap_order")


def rank_by_missing_count(profile: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Filter the profile to ``columns`` and rank them by descending missing count in ``gap_rank``."""
    selected = profile.filter(col("column_name").isin(*columns))
    return selected.withColumn("gap_rank", _missing_count_rank()).orderBy(
        "gap_rank", "column_position"
    )


def profile_columns(df: DataFrame, key: str) -> DataFrame:
    """Compute each column's type, distinct and missing counts, mean, range, mode and mode percentage.

    Null counts as one distinct value and can be the mode. Ties go to the value with the lowest
    ``key``, which must be unique and numeric. Percentages are rounded to one decimal.
    """
    summaries = [
        _profile_key(df, key),
        *(
            _profile_same_type_columns(df, names, key)
            for names in group_columns_by_type(df, [key])
        ),
    ]
    schema_df = create_literal_df(
        df.sparkSession,
        [
            (name, position, data_type)
            for position, (name, data_type) in enumerate(df.dtypes)
        ],
        "column_name string, column_position int, data_type string",
    )
    mode_is_null = expr("mode_number IS NULL AND mode_text IS NULL")
    mode_denominator = when(mode_is_null, col("n_rows")).otherwise(
        expr("n_rows - n_missing")
    )
    return (
        schema_df.join(
            broadcast(reduce(DataFrame.unionByName, summaries)), "column_name", "left"
        )
        .fillna(0, ["n_distinct", "n_missing"])
        .select(
            *schema_df.columns,
            "n_distinct",
            "n_missing",
            rounded_ratio(100 * col("n_missing"), col("n_rows"), 1).alias(
                "pct_missing"
            ),
            "mean_value",
            "max_value",
            "min_value",
            "mode_number",
            "mode_text",
            rounded_ratio(100 * col("n_mode"), mode_denominator, 1).alias("pct_mode"),
        )
    )


def compare_tables(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare each column's missing fraction and mean, and count string values found only in ``scoring_df``.

    ``n_unseen_values`` and ``n_unseen_rows`` are null for non-string columns.
    """
    string_cols = [name for name in string_columns(scoring_df) if name in columns]
    comparison = _missing_shares_and_means(train_df, columns, "train").join(
        broadcast(_missing_shares_and_means(scoring_df, columns, "scoring")),
        "column_name",
    )
    unseen_counts = reindex_by_column(
        _count_unseen_values(train_df, scoring_df, string_cols), string_cols
    ).fillna(0)
    return comparison.join(broadcast(unseen_counts), "column_name", "left").select(
        "column_name",
        "train_missing_share",
        "scoring_missing_share",
        "train_mean",
        "scoring_mean",
        "n_unseen_values",
        "n_unseen_rows",
    )


def _missing_count_rank() -> Column:
    return rank().over(Window.orderBy(desc("n_missing")))


def _profile_same_type_columns(
    df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Profile columns of one type from their value counts, which are partially aggregated before the shuffle."""
    is_numeric = columns[0] in numeric_columns(df)
    number_sql, text_sql = (
        ("double(value)", "string(NULL)")
        if is_numeric
        else ("double(NULL)", "string(value)")
    )
    return (
        unpivot_columns(df.withColumnRenamed(key, "_key"), columns, keep=["_key"])
        .groupBy("slot", "value")
        .agg(count("*").alias("n"), F.min("_key").alias("first_key"))
        .selectExpr("*", f"{number_sql} AS number", f"{text_sql} AS text")
        .groupBy("slot")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(*) AS n_distinct"),
            expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
            expr(
                "try_divide(sum(number * n), sum(if(value IS NULL, 0, n))) AS mean_value"
            ),
            expr("max(number) AS max_value"),
            expr("min(number) AS min_value"),
            expr("min_by(number, struct(-n, first_key)) AS mode_number"),
            expr("min_by(text, struct(-n, first_key)) AS mode_text"),
            expr("max(n) AS n_mode"),
        )
        .withColumn("column_name", slot_to_column_name(columns))
        .drop("slot")
    )


def _profile_key(df: DataFrame, key: str) -> DataFrame:
    """Profile the unique key without computing value counts, which would shuffle one record per row."""
    key_sql = f"double({quoted(key)})"
    return df.selectExpr(
        f"{text_literal(key)} AS column_name",
        "count(*) AS n_rows",
        "count(*) AS n_distinct",
        "0L AS n_missing",
        f"avg({key_sql}) AS mean_value",
        f"max({key_sql}) AS max_value",
        f"min({key_sql}) AS min_value",
        f"min({key_sql}) AS mode_number",
        "string(NULL) AS mode_text",
        "1L AS n_mode",
    )


def _missing_shares_and_means(
    df: DataFrame, columns: Sequence[str], prefix: str
) -> DataFrame:
    numeric_cols = [name for name in numeric_columns(df) if name in columns]
    other_cols = [name for name in columns if name not in numeric_cols]
    fraction_sql = f"try_divide({N_MISSING_SQL}, count(*))"
    summaries = (
        aggregate_columns(
            df,
            names,
            **{f"{prefix}_missing_share": fraction_sql, f"{prefix}_mean": mean_sql},
        )
        for names, mean_sql in (
            (numeric_cols, "avg(double({value}))"),
            (other_cols, "double(NULL)"),
        )
        if names
    )
    return reduce(DataFrame.unionByName, summaries).drop("column_position")


def _count_unseen_values(
    train_df: DataFrame, scoring_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    train_values, scoring_values = (
        unpivot_columns(df, columns, as_type="string").withColumn(
            "in_train", lit(in_train)
        )
        for df, in_train in ((train_df, True), (scoring_df, False))
    )
    return (
        train_values.unionByName(scoring_values)
        .filter("value IS NOT NULL")
        .groupBy("slot", "value")
        .agg(bool_or("in_train").alias("in_train"), count("*").alias("n_rows"))
        .filter("NOT in_train")
        .groupBy("slot")
        .agg(
            count("*").alias("n_unseen_values"), F.sum("n_rows").alias("n_unseen_rows")
        )
    )
