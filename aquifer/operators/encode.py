"""Categorical encoding. Vocabularies are stored as DataFrames, so they support any cardinality.

Strings are compared exactly and sorted by Unicode code point.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    when,
    zeroifnull,
)

from aquifer.functions.slots import any_not_null
from aquifer.functions.sql_text import array_of, quoted
from aquifer.operators.columns import (
    create_literal_df,
    slot_to_column_name,
    unpivot_columns,
)
from aquifer.operators.frequencies import value_counts
from aquifer.operators.joins import LookupTable
from aquifer.operators.sequences import with_row_index
from aquifer.sources.storage import checkpoint, write_table

DICTIONARY_SCHEMA = "code int, label string"

# Up to this many labels are indexed on the driver, which is faster than indexing them across the cluster.
LOW_CARDINALITY_LIMIT = 10_000


@dataclass(frozen=True)
class LabelDictionary:
    """A lookup table mapping each distinct ``label`` to a zero-based ``code``, assigned in sorted order."""

    entries: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str] | None = None) -> Self:
        """Assign codes to the distinct non-null values across the given columns (all columns by default)."""
        long_df = unpivot_columns(
            df, df.columns if columns is None else columns, as_type="string"
        )
        labels = (
            long_df.filter("value IS NOT NULL").selectExpr("value AS label").distinct()
        )
        head = sorted(
            row.label for row in labels.limit(LOW_CARDINALITY_LIMIT + 1).collect()
        )
        if len(head) <= LOW_CARDINALITY_LIMIT:
            return cls(
                LookupTable.of_stored(
                    create_literal_df(
                        df.sparkSession, enumerate(head), DICTIONARY_SCHEMA
                    )
                )
            )
        indexed = with_row_index(checkpoint(labels), "code", ["label"])
        return cls(LookupTable.build(indexed.selectExpr("int(code) AS code", "label")))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            LookupTable.of_stored(spark.read.schema(DICTIONARY_SCHEMA).parquet(path))
        )

    def save(self, path: str) -> None:
        write_table(self.entries.table, path)

    def __len__(self) -> int:
        return self.entries.n_rows

    def encode(self, df: DataFrame, label_col: str, output_col: str) -> DataFrame:
        """Add the code for each row's label, or null if the label is not in the dictionary."""
        return self.entries.renamed({"label": label_col, "code": output_col}).attach(
            df, [label_col]
        )

    def decode(self, df: DataFrame, code_col: str, output_col: str) -> DataFrame:
        """Add the label for each row's code, or null if the code is not in the dictionary."""
        return self.entries.renamed({"code": code_col, "label": output_col}).attach(
            df, [code_col]
        )

    def repeat_per_label(self, df: DataFrame, output_col: str) -> DataFrame:
        """Explode each row into one row per label, the long-format equivalent of one column per label."""
        codes = expr(f"explode(slice(sequence(0, {len(self)}), 1, {len(self)}))")
        return self.decode(df.withColumn("_code", codes), "_code", output_col).drop(
            "_code"
        )


def dense_slot_counts(
    df: DataFrame, key: str, slots: Sequence[str], label_col: str, count_col: str
) -> DataFrame:
    """For each row and each label in the table, count the row's ``slots`` columns that hold that label.

    Zero counts are included. A row whose slots are all null carries no information, so its counts are null.
    """
    rows = LabelDictionary.fit(df, slots).repeat_per_label(
        df.select(key, *map(quoted, slots)), label_col
    )
    return rows.select(
        key,
        label_col,
        when(any_not_null(slots), _count_matching_slots(slots, label_col)).alias(
            count_col
        ),
    )


def sparse_slot_counts(
    df: DataFrame, key: str, slots: Sequence[str], label_col: str, count_col: str
) -> DataFrame:
    """For each row and each label in that row, count the ``slots`` columns that hold it. Requires no shuffle."""
    rows = df.withColumn(
        label_col, expr(f"explode(array_distinct({array_of(map(quoted, slots))}))")
    )
    return rows.filter(isnotnull(label_col)).select(
        key, label_col, _count_matching_slots(slots, label_col).alias(count_col)
    )


def factorize(
    df: DataFrame, column: str, key: str, output_col: str, share: str | None = None
) -> DataFrame:
    """Encode a column's values as zero-based codes, ordered by each value's minimum ``key``. Null maps to -1.

    If given, ``share`` names an extra column holding each value's relative frequency among non-null rows.
    """
    values = df.filter(isnotnull(quoted(column))).groupBy(quoted(column))
    values = checkpoint(
        values.agg(F.min(key).alias("_first_key"), count("*").alias("_n_rows"))
    )
    mapping = with_row_index(values, output_col, ["_first_key"])
    if share:
        mapping = mapping.withColumn(
            share, col("_n_rows") / values.agg(F.sum("_n_rows")).scalar()
        )
    encoded = LookupTable.build(mapping.drop("_first_key", "_n_rows")).attach(
        df, [column]
    )
    return encoded.fillna({output_col: -1})


def one_hot_positions(
    df: DataFrame, key: str, columns: Sequence[str], train_df: DataFrame
) -> DataFrame:
    """One-hot encode columns using the categories in ``train_df``, in sparse long format.

    Return ``n_categories`` and ``hot_position`` for each row and ``column_name``. Missing values are first
    imputed with the mode. An unseen category has a null position, meaning that all its indicators are 0.
    """
    counts = checkpoint(value_counts(train_df, columns))
    positions = with_row_index(
        counts.drop("n_rows"), "hot_position", ["value_text"], ["column_name"]
    )
    # One row per column, so this is safe to broadcast regardless of cardinality.
    column_stats = counts.groupBy("column_name").agg(
        expr("count(*) AS n_categories"),
        expr("min(struct(-n_rows, value_text)).value_text AS mode"),
    )
    long_df = (
        unpivot_columns(df, columns, keep=[key], as_type="string")
        .withColumn("column_name", slot_to_column_name(columns))
        .join(broadcast(column_stats), "column_name", "left")
        .withColumns(
            {
                "value_text": coalesce("value", "mode"),
                "n_categories": zeroifnull("n_categories"),
            }
        )
    )
    encoded = LookupTable.build(positions).attach(
        long_df, ["column_name", "value_text"]
    )
    return encoded.select(key, "column_name", "n_categories", "hot_position")


def _count_matching_slots(slots: Sequence[str], label_col: str) -> Column:
    return expr(
        " + ".join(f"int({quoted(slot)} <=> {quoted(label_col)})" for slot in slots)
    )
