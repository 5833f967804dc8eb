"""Order-dependent operators: row indexes, cumulative sums, ranks, lags and backward fills.

All are exact, and none processes a large group in a single task: see :mod:`aquifer.operators.segments`.
Rows are sorted ascending by ``order``, which must end in a non-null tiebreaker column that makes the
ordering unique within each ``group``.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    flatten,
    lit,
    row_number,
    struct,
    zeroifnull,
)

from aquifer.functions.sql_text import quoted
from aquifer.operators.columns import nan_to_null
from aquifer.operators.joins import LookupTable
from aquifer.operators.segments import RangeSegmenter
from aquifer.sources.storage import checkpoint

LagFill = Literal["none", "group", "table"]

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_row_index(
    df: DataFrame, output_col: str, order: Sequence[str], group: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive zero-based row index within each group, or over the whole table."""
    weighted = df.withColumn("_one", lit(1))
    return with_exclusive_cumsum(weighted, output_col, "_one", order, group).drop(
        "_one"
    )


def with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    weight_col: str,
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``weight_col``, a non-null count, over the preceding rows of the group."""
    return with_exclusive_cumsums(df, {output_col: weight_col}, order, group)


def with_exclusive_cumsums(
    df: DataFrame,
    weights: Mapping[str, str],
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`with_exclusive_cumsum`, for a mapping of output columns to weight columns in one shuffle."""
    segmenter = RangeSegmenter.plan(df, order, group)
    segmented_df = segmenter.assign(df)

    def exclusive_cumsum(name: str, window: WindowSpec) -> Column:
        return F.sum(quoted(name)).over(window.rowsBetween(*CUMULATIVE_FRAME)) - F.col(
            quoted(name)
        )

    result = segmented_df.withColumns(
        {
            name: exclusive_cumsum(col, segmenter.within())
            for name, col in weights.items()
        }
    )
    if segmenter.cuts:
        offset_cols = {name: f"_offset_{i}" for i, name in enumerate(weights)}
        totals = segmenter.summarise(
            segmented_df,
            *(
                F.sum(quoted(weights[name])).alias(offset_cols[name])
                for name in weights
            ),
        )
        offsets = totals.withColumns(
            {
                col: exclusive_cumsum(col, segmenter.across())
                for col in offset_cols.values()
            }
        )
        adjusted_sums = {
            name: F.col(quoted(name)) + zeroifnull(col)
            for name, col in offset_cols.items()
        }
        result = (
            segmenter.attach(result, offsets)
            .withColumns(adjusted_sums)
            .drop(*offset_cols.values())
        )
    return segmenter.release(result)


def with_count_rank(
    df: DataFrame,
    output_col: str,
    count_col: str,
    group: Sequence[str] = (),
    total: str | None = None,
) -> DataFrame:
    """Rank the rows of a frequency table: 1 plus the number of rows in the group with a greater count.

    Only the distinct counts are sorted. Counts that sum to n have fewer than sqrt(2n) distinct
    values, so the window stays small even for a large frequency table. ``total`` names an optional
    output column for the sum of the group's counts. Group values must not be null.
    """
    keys = [quoted(name) for name in group]
    tie_counts = df.groupBy(*keys, count_col).agg(count("*").alias("_n_tied"))
    group_window = Window.partitionBy(*keys)
    ranks = {
        output_col: F.sum("_n_tied").over(group_window.orderBy(desc(count_col)))
        - F.col("_n_tied")
        + 1
    }
    if total:
        ranks[total] = F.sum(F.col("_n_tied") * F.col(count_col)).over(group_window)
    return LookupTable.build(tie_counts.withColumns(ranks).drop("_n_tied")).attach(
        df, [*group, count_col]
    )


def lag_column_names(columns: Sequence[str], n_lags: int) -> list[str]:
    """Return the names of the columns that :func:`with_lags` adds, in order."""
    return [
        f"previous_{name}_{lag}" for name in columns for lag in range(1, n_lags + 1)
    ]


def with_lags(
    df: DataFrame,
    columns: Sequence[str],
    n_lags: int,
    order: Sequence[str],
    group: Sequence[str] = (),
    fill: LagFill = "none",
) -> DataFrame:
    """Add ``previous_<column>_<j>``, the value j rows earlier in the group, for j from 1 to ``n_lags``.

    ``fill`` backfills each lag column with its next non-null value in the ``group`` or in the whole
    ``table``. Both leak data from later rows, so only ``none`` is safe for forecasting.
    """
    if fill not in ("none", "group", "table") or n_lags < 1:
        raise ValueError(f"cannot build {n_lags} lags with fill {fill!r}")
    df = nan_to_null(df, {*columns, *group})
    segmenter = RangeSegmenter.plan(df, order, group)
    segmented_df = segmenter.assign(df).withColumn("_lead_in", lit(False))
    if segmenter.cuts:
        segmented_df = segmented_df.unionByName(
            _lead_in(segmented_df, segmenter, columns, n_lags), allowMissingColumns=True
        )
    # Use lead() over a descending window so that the lags and the backfill share one sort.
    desc_window = segmenter.within(descending=True)
    lag_names = lag_column_names(columns, n_lags)
    lag_exprs = (
        F.expr(f"lead({quoted(name)}, {lag})")
        for name in columns
        for lag in range(1, n_lags + 1)
    )
    lag_cols = {
        name: expr.over(desc_window) for name, expr in zip(lag_names, lag_exprs)
    }
    lagged = segmented_df.withColumns(
        {**lag_cols, "_place": -row_number().over(desc_window)}
    ).filter("NOT _lead_in")
    # A cross-segment backfill reads its input twice; checkpoint to avoid recomputing the shuffle and window.
    if fill == "group":
        lagged = _backfill_across_segments(
            checkpoint(lagged) if segmenter.cuts else lagged,
            segmenter,
            lag_names,
            place="_place",
        )
    elif fill == "table":
        table_segmenter = RangeSegmenter.plan(df, order)
        lagged = _backfill_across_segments(
            table_segmenter.assign(
                checkpoint(lagged) if table_segmenter.cuts else lagged
            ),
            table_segmenter,
            lag_names,
        )
    return segmenter.release(lagged).drop("_lead_in", "_place")


def backfill(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    group: Sequence[str] = (),
) -> DataFrame:
    """Fill missing values with the column's next non-null value in the group, with no distance limit."""
    df = nan_to_null(df, {*columns, *group})
    segmenter = RangeSegmenter.plan(df, order, group)
    return segmenter.release(
        _backfill_across_segments(segmenter.assign(df), segmenter, columns)
    )


def _lead_in(
    segmented_df: DataFrame,
    segmenter: RangeSegmenter,
    columns: Sequence[str],
    n_rows: int,
) -> DataFrame:
    """Return overlap rows for each segment: flagged copies of at least the ``n_rows`` preceding rows of its group."""
    overlap_cols = [
        name
        for name in dict.fromkeys((*segmenter.order, *columns))
        if name not in segmenter.group
    ]
    reverse_row_number = row_number().over(segmenter.within(descending=True))
    last_rows = segmented_df.withColumn("_from_end", reverse_row_number).filter(
        F.col("_from_end") <= n_rows
    )
    tails = segmenter.summarise(
        last_rows, collect_list(struct(*map(quoted, overlap_cols))).alias("_tail")
    )
    preceding_rows = flatten(
        collect_list("_tail").over(segmenter.across().rowsBetween(-n_rows, -1))
    )
    return tails.withColumn("_earlier", preceding_rows).selectExpr(
        *map(quoted, segmenter.keys), "true AS _lead_in", "inline(_earlier)"
    )


def _backfill_across_segments(
    segmented_df: DataFrame,
    segmenter: RangeSegmenter,
    columns: Sequence[str],
    place: str | None = None,
) -> DataFrame:
    """Backfill nulls within each segment, then from the first non-null value in later segments.

    The windows use descending order because Spark rescans a frame that ends at
    ``unboundedFollowing`` for every row. ``place`` optionally names a numeric column that increases
    within each segment, which is cheaper to compare than several order columns.
    """
    later_rows_window = segmenter.within(descending=True).rowsBetween(*CUMULATIVE_FRAME)
    filled = segmented_df.withColumns(
        {
            name: F.expr(f"last({quoted(name)}, true)").over(later_rows_window)
            for name in columns
        }
    )
    if not segmenter.cuts:
        return filled
    sort_key = place or f"({', '.join(map(quoted, segmenter.order))})"
    fill_cols = {name: f"_next_{i}" for i, name in enumerate(columns)}
    first_non_null = (
        F.expr(
            f"min_by({quoted(name)}, {sort_key}) FILTER (WHERE {quoted(name)} IS NOT NULL) AS {fill_col}"
        )
        for name, fill_col in fill_cols.items()
    )
    later_segments_window = segmenter.across(descending=True).rowsBetween(
        Window.unboundedPreceding, -1
    )
    fill_values = segmenter.summarise(segmented_df, *first_non_null).withColumns(
        {
            fill_col: F.expr(f"last({fill_col}, true)").over(later_segments_window)
            for fill_col in fill_cols.values()
        }
    )
    coalesced = {
        name: F.expr(f"coalesce({quoted(name)}, {fill_col})")
        for name, fill_col in fill_cols.items()
    }
    return (
        segmenter.attach(filled, fill_values)
        .withColumns(coalesced)
        .drop(*fill_cols.values())
    )
