"""Exact quantiles and summary statistics for many columns in a single scan.

Spark's ``percentile`` and ``median`` collect all distinct values of a column in one task. This module
computes value counts first, then ranks the values with a distributed cumulative sum. Only one row per
column is ever broadcast or collected.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr

from aquifer.functions.sql_text import double_literal
from aquifer.operators.columns import reindex_by_column, unpivot_columns
from aquifer.operators.sequences import with_exclusive_cumsum
from aquifer.sources.storage import checkpoint

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def describe(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute each column's count, mean, sample standard deviation, min, max and named quantiles.

    Nulls are ignored. Quantiles use linear interpolation between adjacent values.
    """
    summary = (
        _rank_distinct_values(df, columns)
        .groupBy("slot", "n_known", "mean_value")
        .agg(
            expr(
                "sqrt(try_divide(sum(n_rows * pow(value - mean_value, 2)), n_known - 1)) AS std_value"
            ),
            F.min("value").alias("min_value"),
            *(
                _interpolate_quantile(probability).alias(name)
                for name, probability in quantiles.items()
            ),
            F.max("value").alias("max_value"),
        )
    )
    return reindex_by_column(summary, columns).fillna({"n_known": 0})


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column in the order given, omitting all-null columns."""
    if not columns:
        return {}
    rows = (
        _rank_distinct_values(df, columns)
        .groupBy("slot", "n_known")
        .agg(_interpolate_quantile(0.5))
        .collect()
    )
    return {columns[slot]: median for slot, _, median in sorted(rows)}


def _rank_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct value with its ``n_rows``, its rank ``n_below``, and its column's count and mean."""
    unpivoted = unpivot_columns(df, columns, as_type="double").filter(
        "value IS NOT NULL"
    )
    value_counts = checkpoint(
        unpivoted.groupBy("slot", "value").agg(count("*").alias("n_rows"))
    )
    column_stats = value_counts.groupBy("slot").agg(
        F.sum("n_rows").alias("n_known"),
        expr(
            "if(count(*) = 1, min(value), sum(value * n_rows) / sum(n_rows)) AS mean_value"
        ),
    )
    ranked = with_exclusive_cumsum(
        value_counts, "n_below", "n_rows", order=["value"], group=["slot"]
    )
    return ranked.join(broadcast(column_stats), "slot")


def _interpolate_quantile(probability: float) -> Column:
    position = f"({double_literal(probability)} * (n_known - 1))"
    lower = f"max(if(n_below <= floor({position}), value, NULL))"
    upper = f"max(if(n_below <= ceil({position}), value, NULL))"
    weight = f"({position} - floor({position}))"
    return expr(
        f"if({lower} = {upper}, {lower}, {lower} * (1 - {weight}) + {upper} * {weight})"
    )
