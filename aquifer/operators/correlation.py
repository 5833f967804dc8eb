"""Pearson correlation of every pair of columns, using pairwise-complete observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, least, zeroifnull

from aquifer.functions.numbers import round_half_even
from aquifer.functions.sql_text import quoted
from aquifer.operators.columns import slot_to_column_name
from aquifer.operators.moments import MOMENTS_SCHEMA, partition_moments

HIGH_CORRELATION_THRESHOLD = 0.7


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair: ``column_a``, ``column_b``, ``n_pairs`` and ``correlation``.

    The correlation is null with fewer than two complete observations, or if either column is constant over them.
    The table is scanned once. One row per partition and pair is shuffled, and one row per pair is broadcast.
    """
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS c{i}" for i, name in enumerate(columns))
    )
    pair_window = Window.partitionBy("a", "b")
    offsets = {
        f"drift_{side}": col(f"mean_{side}") - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    pooled = (
        values.mapInArrow(partition_moments, MOMENTS_SCHEMA)
        .withColumns(offsets)
        .groupBy("a", "b")
        .agg(
            F.sum("n").alias("n_pairs"),
            _pooled_comoment("squares_a", "a", "a"),
            _pooled_comoment("squares_b", "b", "b"),
            _pooled_comoment("products", "a", "b"),
        )
        .withColumn(
            "r",
            expr(
                "nanvl(try_divide(products, sqrt(squares_a) * sqrt(squares_b)), NULL)"
            ),
        )
    )
    n_cols = len(columns)
    all_pairs = (
        df.sparkSession.range(0, n_cols * n_cols, numPartitions=1)
        .selectExpr(f"int(id div {n_cols}) AS row", f"int(id % {n_cols}) AS col")
        .withColumns({"a": least("row", "col"), "b": greatest("row", "col")})
    )
    return all_pairs.join(broadcast(pooled), ["a", "b"], "left").select(
        slot_to_column_name(columns, "row").alias("column_a"),
        slot_to_column_name(columns, "col").alias("column_b"),
        zeroifnull("n_pairs").alias("n_pairs"),
        expr("if(a = b OR abs(r) > 1, signum(r), r) AS correlation"),
    )


def correlation_strength(matrix: DataFrame, decimals: int = 2) -> DataFrame:
    """Return the rounded absolute values of a correlation matrix, for plotting as a heat map."""
    strength = round_half_even(F.abs("correlation"), decimals)
    return matrix.select("column_a", "column_b", strength.alias("strength"))


def correlated_pairs(
    matrix: DataFrame, threshold: float = HIGH_CORRELATION_THRESHOLD
) -> DataFrame:
    """Return the off-diagonal pairs whose absolute correlation exceeds ``threshold``, in both orders."""
    return matrix.filter(
        (col("column_a") != col("column_b")) & (F.abs("correlation") > threshold)
    )


def _pooled_comoment(moment: str, x: str, y: str) -> Column:
    """Merge a centred co-moment across partitions by adding the within- and between-partition terms."""
    between = f"sum(n * drift_{x} * drift_{y}) - sum(n * drift_{x}) * sum(n * drift_{y}) / sum(n)"
    return expr(f"sum({moment}) + ({between}) AS {moment}")
