"""Approximate column profiles computed in a single scan, with fixed-size state per column."""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from aquifer.functions.sql_text import array_of, double_literal
from aquifer.operators.columns import (
    group_columns_by_type,
    reindex_by_column,
    slot_to_column_name,
    unpivot_columns,
)
from aquifer.operators.quantiles import QUARTILES

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence, so an error of
# 0.1% is about seven standard deviations away.
KLL_SIZE = 8192

# A frequent-items sketch tracking m values over n rows has a count error below this factor times n / m.
FREQUENT_ITEMS_ERROR = 3.5

# Per-partition sketches are first merged into this many groups, so that no single task receives them all.
MERGE_GROUPS = 1024


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Compute each column's exact ``n_missing`` and its ``approx_distinct``, counting null as one value."""
    summary = _aggregate_by_slot(
        reduce(
            DataFrame.union,
            (_unpivot_and_hash(df, names) for names in group_columns_by_type(df)),
        ),
        n_missing=("count_if(value IS NULL)", "sum"),
        sketch=(f"hll_sketch_agg(value, {HLL_PRECISION})", "hll_union_agg"),
    )
    estimate = "hll_sketch_estimate(sketch) + int(n_missing > 0) AS approx_distinct"
    return reindex_by_column(
        summary.selectExpr("slot", "n_missing", estimate), df.columns
    ).fillna(0)


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute each column's exact count, min and max, and approximate quantiles within 0.1% rank error."""
    summary = _aggregate_by_slot(
        unpivot_columns(df, columns, as_type="double").filter("value IS NOT NULL"),
        n_known=("count(*)", "sum"),
        min_value=("min(value)", "min"),
        max_value=("max(value)", "max"),
        sketch=(f"kll_sketch_agg_double(value, {KLL_SIZE})", "kll_merge_agg_double"),
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {double_literal(probability)}) AS {name}"
        for name, probability in quantiles.items()
    )
    quantiles_df = summary.selectExpr(
        "slot", "n_known", "min_value", *estimates, "max_value"
    )
    return reindex_by_column(quantiles_df, columns).fillna({"n_known": 0})


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the frequent values of each column, with their estimated counts in ``approx_rows``.

    As a fraction of the column's non-null rows, every value with frequency at least ``min_support``
    is reported, none below ``min_support / 2`` is, and the count error is below ``min_support / 4``.
    """
    tolerance = min_support / 4
    n_reported = math.ceil(2 / min_support)
    n_tracked = math.ceil(2 * FREQUENT_ITEMS_ERROR / tolerance)
    summary = _aggregate_by_slot(
        unpivot_columns(df, columns, as_type="string").filter("value IS NOT NULL"),
        n_known=("count(*)", "sum"),
        sketch=(f"approx_top_k_accumulate(value, {n_tracked})", "approx_top_k_combine"),
    )
    top_k_sql = f"inline(approx_top_k_estimate(sketch, {n_reported})) AS (value_text, approx_rows)"
    return (
        summary.selectExpr("slot", "n_known", top_k_sql)
        .filter(col("approx_rows") >= (min_support - tolerance) * col("n_known"))
        .select(
            slot_to_column_name(columns).alias("column_name"),
            "value_text",
            "approx_rows",
        )
    )


def _unpivot_and_hash(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot columns of one type to 64-bit hashes, using each column's index in ``df`` as its slot."""
    column_indices = array_of(str(df.columns.index(name)) for name in columns)
    return unpivot_columns(df, columns).selectExpr(
        f"get({column_indices}, slot) AS slot",
        "nvl2(value, xxhash64(value), NULL) AS value",
    )


def _aggregate_by_slot(
    unpivoted: DataFrame, **aggregates: tuple[str, str]
) -> DataFrame:
    """Aggregate to one row per slot in two stages, given (SQL over ``value``, merge function) pairs."""
    partial_aggs = unpivoted.groupBy("slot", spark_partition_id() % MERGE_GROUPS).agg(
        *(expr(f"{agg_sql} AS {name}") for name, (agg_sql, _) in aggregates.items())
    )
    return partial_aggs.groupBy("slot").agg(
        *(
            expr(f"{merge_fn}({name}) AS {name}")
            for name, (_, merge_fn) in aggregates.items()
        )
    )
