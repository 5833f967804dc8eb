"""Deduplication and upserts that keep the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnotnull

from aquifer.functions.sql_text import quoted
from aquifer.operators.joins import LookupTable


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest version for each key, followed by any ``extra_aggs`` columns.

    This uses an aggregation, so keys with many versions are reduced before the shuffle and streaming
    DataFrames are supported. A null version is treated as the oldest.
    """
    value_cols_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    latest = expr(
        f"max_by(struct({value_cols_sql}), struct({', '.join(map(quoted, version_cols))})) AS _latest"
    )
    grouped = df.groupBy(*map(quoted, keys)).agg(latest, *extra_aggs)
    return grouped.selectExpr(
        *(
            "_latest.*" if name == "_latest" else quoted(name)
            for name in grouped.columns
        )
    )


def upsert(
    target: DataFrame, updates: DataFrame, key: str, version_cols: Sequence[str]
) -> DataFrame:
    """Replace or insert whole rows by key, ignoring updates with a null key.

    The result keeps ``version_cols``, which are null for rows that were never updated. The upsert is
    therefore idempotent, and updates can be applied in batches in any order. When the updated keys
    are few enough to broadcast, unchanged rows are not shuffled.
    """
    updates = updates.filter(isnotnull(key))
    updated_keys = LookupTable.build(updates.select(key).distinct()).join_side
    if set(version_cols) <= set(target.columns):
        updates = updates.unionByName(
            target.join(updated_keys, key, "left_semi"), allowMissingColumns=True
        )
    unchanged_df = target.join(updated_keys, key, "left_anti")
    return unchanged_df.unionByName(
        get_latest_per_key(updates, [key], version_cols), allowMissingColumns=True
    )
