"""Equi-joins that handle skewed join keys."""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Literal, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, lit, when
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from aquifer.functions.sql_text import quoted
from aquifer.settings import BROADCAST_BYTES, MAX_HOT_KEYS
from aquifer.sources.storage import checkpoint

# Per-entry overhead of a broadcast hash table, excluding the values themselves.
ENTRY_OVERHEAD_BYTES = 48

# The broadcast size budget always allows at least this many hot keys, regardless of row size.
MIN_HOT_KEYS = 8


@dataclass(frozen=True)
class LookupTable:
    """A materialised table with one row per key, plus size statistics for choosing a join strategy.

    A small table is broadcast. A large one uses a shuffle join, except for the other side's most
    frequent keys, which bypass the shuffle and join to a broadcast of only their lookup rows.
    """

    table: DataFrame
    n_rows: int
    is_small: bool
    widest_bytes: int

    @classmethod
    def build(cls, table: DataFrame) -> Self:
        """Checkpoint the table and compute its size statistics."""
        return cls.of_stored(checkpoint(table))

    @classmethod
    def of_stored(cls, table: DataFrame) -> Self:
        """Compute size statistics for a table that is already cheap to re-read."""
        row_bytes = " + ".join(
            [f"{ENTRY_OVERHEAD_BYTES}L", *map(_estimate_bytes_sql, table.schema)]
        )
        size_exprs = (
            f"coalesce({agg_fn}({row_bytes}), 1)" for agg_fn in ("sum", "max")
        )
        ((n_rows, n_bytes, max_row_bytes),) = table.selectExpr(
            "count(*)", *size_exprs
        ).collect()
        return cls(
            table,
            n_rows,
            not n_rows or n_bytes <= BROADCAST_BYTES.read(table.sparkSession),
            max_row_bytes,
        )

    @property
    def join_side(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Sufficient when the join keys cannot be skewed."""
        return broadcast(self.table) if self.is_small else self.table

    def renamed(self, column_mapping: Mapping[str, str]) -> Self:
        """Return a copy of the lookup table with its columns renamed."""
        return replace(
            self,
            table=self.table.toDF(
                *(column_mapping.get(name, name) for name in self.table.columns)
            ),
        )

    def attach(
        self, df: DataFrame, keys: Sequence[str], how: Literal["left", "inner"] = "left"
    ) -> DataFrame:
        """Join the lookup table to ``df`` on ``keys``. Null keys never match."""
        keys = list(keys)
        if self.is_small or df.isStreaming:
            return df.join(self.join_side, keys, how)
        key_counts = df.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_n_rows"))
        key_budget = max(
            BROADCAST_BYTES.read(df.sparkSession) // self.widest_bytes, MIN_HOT_KEYS
        )
        top_keys = key_counts.orderBy(desc("_n_rows")).limit(
            min(MAX_HOT_KEYS.read(df.sparkSession), key_budget)
        )
        hot_keys = broadcast(checkpoint(top_keys.drop("_n_rows")))
        hot_lookup = broadcast(self.table.join(hot_keys, keys, "left_semi"))
        hot_df = join_null_safe(df, hot_keys, keys, "left_semi").join(
            hot_lookup, keys, how
        )
        cold_df = join_null_safe(df, hot_keys, keys, "left_anti").join(
            self.table, keys, how
        )
        return cold_df.unionByName(hot_df)


def lookup_with_default(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, object],
) -> DataFrame:
    """Left-join ``lookup_df`` on ``keys``, using ``defaults`` for unmatched rows."""
    joined = LookupTable.build(lookup_df.withColumn("_found", lit(True))).attach(
        df, keys
    )
    is_matched = col("_found")
    values = {
        name: when(is_matched, col(quoted(name))).otherwise(value)
        for name, value in defaults.items()
    }
    return joined.withColumns(values).drop("_found")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join using null-safe equality on ``keys``."""
    aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = (expr(f"{quoted(key)} <=> {alias}") for key, alias in aliases.items())
    return left.join(
        right.withColumnsRenamed(aliases), reduce(and_, conditions), how
    ).drop(*aliases.values())


def join_feature_blocks(
    blocks: Sequence[DataFrame],
    key: str,
    how: Literal["inner", "left", "outer"] = "inner",
) -> DataFrame:
    """Join independently built feature blocks on their unique key.

    ``inner`` keeps the keys in every block, ``left`` those in the first and ``outer`` those in any.
    """
    name_counts = Counter(
        name.lower() for block in blocks for name in block.columns if name != key
    )
    duplicate_columns = sorted(name for name, count in name_counts.items() if count > 1)
    if duplicate_columns:
        raise ValueError(
            f"columns occur in more than one block: {', '.join(duplicate_columns)}"
        )
    joined, *other_blocks = blocks
    for block in other_blocks:
        joined = joined.join(block, key, how)
    return joined


def _estimate_bytes_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        return f"16 + coalesce(octet_length({name}), 0)"
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return f"16 + 4L * coalesce(octet_length(to_json({name})), 0)"
    return "8"
