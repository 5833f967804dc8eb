"""Select columns by type or name, and reshape wide tables."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from aquifer.functions.sql_text import array_of, quoted, text_literal


class ColumnRoles(NamedTuple):
    """A model's numeric and categorical feature columns."""

    numeric: list[str]
    categorical: list[str]


def numeric_columns(
    df: DataFrame, prefix: str = "", exclude: Collection[str] = ()
) -> list[str]:
    """Return the numeric columns whose names start with ``prefix``, in schema order."""
    names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in names if name.startswith(prefix) and name not in exclude]


def string_columns(df: DataFrame) -> list[str]:
    """Return the string columns, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def group_columns_by_type(
    df: DataFrame, exclude: Collection[str] = ()
) -> list[list[str]]:
    """Group columns by data type, so that each group can be unpivoted without a cast."""
    groups = defaultdict(list)
    for name, data_type in df.dtypes:
        if name not in exclude:
            groups[data_type].append(name)
    return list(groups.values())


def infer_column_roles(
    df: DataFrame, exclude: Collection[str] = (), categorical: Collection[str] = ()
) -> ColumnRoles:
    """Split columns into numeric and categorical. ``categorical`` lists numeric columns that hold codes or flags."""
    categorical_cols = {*string_columns(df), *categorical}.difference(exclude)
    return ColumnRoles(
        numeric=numeric_columns(df, exclude={*exclude, *categorical}),
        categorical=[name for name in df.columns if name in categorical_cols],
    )


def nan_to_null_sql(field: StructField) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    name = quoted(field.name)
    return (
        f"nanvl({name}, NULL)"
        if isinstance(field.dataType, DoubleType | FloatType)
        else name
    )


def nan_to_null(df: DataFrame, columns: Collection[str] | None = None) -> DataFrame:
    """Replace NaN with null in the given columns (all columns by default)."""
    return df.selectExpr(
        *(
            (
                f"{nan_to_null_sql(field)} AS {quoted(field.name)}"
                if columns is None or field.name in columns
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def aggregate_columns(
    df: DataFrame, columns: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return one row per column with ``column_name``, ``column_position`` and the named aggregates, in one scan.

    Each aggregate is a SQL template with ``{value}`` as the column placeholder. NaN is treated as null.
    """
    structs = []
    for position, name in enumerate(columns):
        agg_sql = ", ".join(
            f"{sql.format(value=quoted(name))} AS {alias}"
            for alias, sql in aggregates.items()
        )
        structs.append(
            f"struct({text_literal(name)} AS column_name, {position} AS column_position, {agg_sql})"
        )
    return (
        nan_to_null(df, columns)
        .selectExpr(f"{array_of(structs)} AS entries")
        .selectExpr("inline(entries)")
    )


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    as_type: str | None = None,
) -> DataFrame:
    """Unpivot to long format: the ``keep`` columns, ``slot`` (the index into ``columns``) and ``value``.

    A single aggregate grouped by ``slot`` can then replace one aggregate per column, with a query plan
    that does not grow with the table's width. NaN becomes null.
    """
    values = [nan_to_null_sql(df.schema[name]) for name in columns]
    if as_type:
        values = [f"CAST({value} AS {as_type})" for value in values]
    return df.selectExpr(
        *map(quoted, keep), f"posexplode({array_of(values)}) AS (slot, value)"
    )


def slot_to_column_name(columns: Sequence[str], slot_col: str = "slot") -> Column:
    """Map a ``slot`` index from :func:`unpivot_columns` back to its column name."""
    return expr(f"string(get({array_of(map(text_literal, columns))}, {slot_col}))")


def reindex_by_column(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``slot`` with ``column_name`` in a per-slot summary, adding a row of nulls for each missing slot."""
    names_df = create_literal_df(
        summary.sparkSession, enumerate(columns), "slot int, column_name string"
    )
    return names_df.join(broadcast(summary), "slot", "left").drop("slot")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
