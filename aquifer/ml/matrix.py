"""Convert a feature table into an imputed numeric matrix for model input.

Each column has one of three roles. A numeric column occupies one position. A categorical column is one-hot
encoded. A struct of labels, such as the usages of a row's sites, is count-vectorized, with one count per label
found in any of its fields. Categories and labels are stored in :class:`LabelDictionary` tables, and wide
matrices use sparse vectors, so query plans stay small regardless of cardinality.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    desc,
    expr,
    from_json,
    isnotnull,
    lit,
)
from pyspark.sql.types import NumericType, StructField, StructType

from aquifer.functions.sql_text import array_of, double_literal, quoted, text_literal
from aquifer.operators.columns import (
    infer_column_roles,
    nan_to_null_sql,
    create_literal_df,
)
from aquifer.operators.encode import LabelDictionary
from aquifer.operators.joins import LookupTable
from aquifer.operators.quantiles import medians
from aquifer.session import run_concurrently
from aquifer.sources.storage import checkpoint

FEATURES = "features"

# MLlib rejects infinite values. Trees only compare values, so clipping to a large finite one is equivalent.
MAX_FEATURE_VALUE = 1e300

# Use dense vectors up to this width, since a sparse vector requires an index search at every tree node.
DENSE_WIDTH = 256

SPARSE_ENTRIES_TYPE = "array<struct<position: int, value: double>>"


@dataclass(frozen=True)
class FeatureLayout:
    """The feature columns in matrix order, with their null counts in ``n_gaps``.

    Numeric and count-vectorized columns come first, in table order, followed by categorical columns.
    Columns that are entirely null in the training data are dropped.
    """

    n_gaps: dict[str, int]
    categorical: list[str]
    dictionaries: dict[str, LabelDictionary]

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        exclude: Collection[str] = (),
        categorical: Collection[str] = (),
    ) -> Self:
        """Fit on all columns not in ``exclude``. ``categorical`` lists numeric columns that hold codes or flags."""
        if unknown := sorted(set(categorical) - set(table.columns)):
            raise ValueError(
                f"declared categorical, but not a feature: {', '.join(unknown)}"
            )
        roles, table = infer_column_roles(
            table, exclude, categorical
        ), _normalize_nan_and_zero(table)
        struct_cols = [
            f.name
            for f in table.schema
            if isinstance(f.dataType, StructType) and f.name not in exclude
        ]
        columns = [
            name for name in table.columns if name in {*roles.numeric, *struct_cols}
        ] + roles.categorical
        (n_rows, *non_null_counts), *vocabularies = run_concurrently(
            table.sparkSession,
            table.selectExpr(
                "count(*)", *(f"count({quoted(name)})" for name in columns)
            ).first,
            *(
                partial(LabelDictionary.fit, _select_struct_fields(table, name))
                for name in struct_cols
            ),
            *(
                partial(LabelDictionary.fit, table, [name])
                for name in roles.categorical
            ),
        )
        n_nulls = {name: n_rows - n for name, n in zip(columns, non_null_counts) if n}
        dictionaries = {
            name: vocab
            for name, vocab in zip(struct_cols + roles.categorical, vocabularies)
            if name in n_nulls
        }
        return cls(
            n_nulls,
            [name for name in roles.categorical if name in n_nulls],
            dictionaries,
        )

    @property
    def numeric(self) -> list[str]:
        return [name for name in self.n_gaps if name not in self.dictionaries]

    @property
    def counted(self) -> list[str]:
        return [name for name in self.dictionaries if name not in self.categorical]

    @property
    def offsets(self) -> dict[str | None, int]:
        """The start position of each column. The ``None`` key maps to the total width of the matrix."""
        widths = (
            len(self.dictionaries[name]) if name in self.dictionaries else 1
            for name in self.n_gaps
        )
        return dict(zip([*self.n_gaps, None], accumulate(widths, initial=0)))

    def names(self, spark: SparkSession) -> DataFrame:
        """Return each ``feature_position`` with its ``feature_name`` and ``source`` column."""
        offsets = self.offsets
        rows = [(offsets[name], name, name) for name in self.numeric]
        names = create_literal_df(
            spark, rows, "feature_position int, feature_name string, source string"
        )
        for name, dictionary in self.dictionaries.items():
            columns = (
                col("code") + offsets[name],
                concat(lit(f"{name}_"), "label"),
                lit(name),
            )
            names = names.union(dictionary.entries.table.select(*columns))
        return names


@dataclass(frozen=True)
class FeatureVectorizer:
    """A feature layout and the imputation value for each column, in ``fills``.

    Numeric columns are imputed with the median, and categorical columns with the mode (the smallest on a tie).
    A null struct is imputed with the median count of each label, stored as non-zero (code, count) pairs.
    Categories and labels not seen in training are encoded as all zeros.
    """

    layout: FeatureLayout
    fills: dict[str, float | str | list]

    @classmethod
    def fit(
        cls,
        table: DataFrame,
        exclude: Collection[str] = (),
        categorical: Collection[str] = (),
    ) -> Self:
        """Fit the :class:`FeatureLayout`, then compute the imputation values."""
        layout, table = FeatureLayout.fit(
            table, exclude, categorical
        ), _normalize_nan_and_zero(table)
        numeric_fills, *other_fills = run_concurrently(
            table.sparkSession,
            partial(medians, table, layout.numeric),
            *(partial(_compute_mode, table, name) for name in layout.categorical),
            *(
                partial(_median_counts, table, name, layout.dictionaries[name])
                for name in layout.counted
            ),
        )
        return cls(
            layout,
            numeric_fills | dict(zip(layout.categorical + layout.counted, other_fills)),
        )

    def vectors(self, table: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and an MLlib ``features`` vector for each row."""
        width = self.layout.offsets[None]
        if width <= DENSE_WIDTH:
            return self._with_values(table).select(
                *keep, array_to_vector(col("_values")).alias(FEATURES)
            )
        # Spark SQL has no sparse vector constructor, but can parse one from the JSON of its underlying struct.
        wrapper_schema = StructType([StructField("vector", VectorUDT())])
        vector_sql = f"struct(0 AS type, {width} AS size, _cells.position AS indices, _cells.value AS values)"
        parsed = from_json(
            expr(f"to_json(struct({vector_sql} AS vector))"), wrapper_schema
        )
        return self._with_cells(table, MAX_FEATURE_VALUE).select(
            *keep, parsed["vector"].alias(FEATURES)
        )

    def long_form(self, table: DataFrame, key: str) -> DataFrame:
        """Return the matrix in long format (key, ``feature_name``, ``feature_value``), including zeros."""
        width = self.layout.offsets[None]
        rows = self._with_cells(table, float("inf")).selectExpr(
            key, "map_from_entries(_cells) AS cells"
        )
        # Make the sequence depend on a column so that Catalyst does not constant-fold it into the plan.
        positions = f"slice(sequence(0 * size(cells), {width}), 1, {width})"
        exploded = rows.selectExpr("*", f"explode({positions}) AS feature_position")
        values = exploded.selectExpr(
            key,
            "feature_position",
            "coalesce(cells[feature_position], 0D) AS feature_value",
        )
        named = LookupTable.of_stored(self.layout.names(table.sparkSession)).attach(
            values, ["feature_position"]
        )
        return named.select(key, "feature_name", "feature_value")

    def describe(self, importances: DataFrame) -> DataFrame:
        """Summarize each column's imputation and encoding, with the total ``importance`` of its positions.

        ``importances`` is the output of :meth:`FeatureLayout.names` with that column added. Each count-vectorized
        label is reported as a separate numeric column.
        """
        spark = importances.sparkSession
        layout = self.layout
        offsets = self.layout.offsets
        columns = [
            (
                name,
                name in layout.categorical,
                layout.n_gaps[name],
                *_split_fill_value(fill),
            )
            for name, fill in self.fills.items()
        ]
        schema = "source string, is_category boolean, n_filled long, fill double, text string"
        counts = [
            (offsets[name] + code, count)
            for name in layout.counted
            for code, count in self.fills[name]
        ]
        counts = create_literal_df(
            spark, counts, "feature_position int, median_count double"
        )
        return (
            importances.join(
                broadcast(create_literal_df(spark, columns, schema)), "source"
            )
            .join(broadcast(counts), "feature_position", "left")
            .groupBy(
                expr("if(is_category, source, feature_name) AS column_name"),
                expr("if(is_category, 'categorical', 'numeric') AS role"),
                "n_filled",
                expr("coalesce(median_count, fill) AS fill_number"),
                col("text").alias("fill_text"),
            )
            .agg(
                F.count("*").alias("n_inputs"), F.sum("importance").alias("importance")
            )
        )

    def save(self, folder: str) -> dict:
        """Write the dictionaries to ``folder`` and return the remaining JSON-serializable state for :meth:`load`."""
        for index, dictionary in enumerate(self.layout.dictionaries.values()):
            dictionary.save(f"{folder}/dictionary-{index}")
        return {
            **vars(self.layout),
            "dictionaries": list(self.layout.dictionaries),
            "fills": self.fills,
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str, state: dict) -> Self:
        indexed = enumerate(state["dictionaries"])
        dictionaries = {
            name: LabelDictionary.load(spark, f"{folder}/dictionary-{index}")
            for index, name in indexed
        }
        return cls(
            FeatureLayout(state["n_gaps"], state["categorical"], dictionaries),
            state["fills"],
        )

    def _with_codes(self, table: DataFrame) -> tuple[DataFrame, dict[str, list[str]]]:
        """Encode each categorical column and struct field. Return the table and the code columns per source column."""
        table = _normalize_nan_and_zero(table)
        code_cols = {}
        for index, (name, dictionary) in enumerate(self.layout.dictionaries.items()):
            column, fill, dtype = (
                quoted(name),
                self.fills[name],
                table.schema[name].dataType,
            )
            if name in self.layout.categorical:
                labels = [
                    f"string(coalesce({column}, CAST({text_literal(str(fill))} AS {dtype.simpleString()})))"
                ]
            else:
                labels = [f"{column}.{quoted(field)}" for field in dtype.names]
            code_cols[name] = [f"_code_{index}_{slot}" for slot in range(len(labels))]
            for label, code_col in zip(labels, code_cols[name]):
                table = dictionary.encode(
                    table.withColumn("_label", expr(label)), "_label", code_col
                ).drop("_label")
                # A lookup too large to broadcast scans its input twice, so checkpoint to avoid exponential rescans.
                table = (
                    table
                    if dictionary.entries.is_small or table.isStreaming
                    else checkpoint(table)
                )
        return table, code_cols

    def _number_sql(self, name: str, limit: float) -> str:
        imputed = (
            f"coalesce(double({quoted(name)}), {double_literal(self.fills[name])})"
        )
        return f"greatest({double_literal(-limit)}, least({double_literal(limit)}, {imputed}))"

    def _with_values(self, table: DataFrame) -> DataFrame:
        """Add ``_values``, a dense array of all feature values."""
        (table, code_cols), values = self._with_codes(table), []
        for name in self.layout.n_gaps:
            if name not in code_cols:
                values.append(self._number_sql(name, MAX_FEATURE_VALUE))
                continue
            for code in range(len(self.layout.dictionaries[name])):
                count = " + ".join(
                    f"double({code_col} <=> {code})" for code_col in code_cols[name]
                )
                if name in self.layout.counted:
                    fill_sql = double_literal(dict(self.fills[name]).get(code, 0.0))
                    count = f"if({quoted(name)} IS NULL, {fill_sql}, {count})"
                values.append(count)
        return table.withColumn(
            "_values", expr(f"CAST({array_of(values)} AS array<double>)")
        )

    def _with_cells(self, table: DataFrame, limit: float) -> DataFrame:
        """Add ``_cells``, the sorted sparse (position, value) entries for each numeric column and label present."""
        (table, code_cols_by_name), offsets, parts = (
            self._with_codes(table),
            self.layout.offsets,
            [],
        )
        for name, code_cols in code_cols_by_name.items():
            column, fill, offset = quoted(name), self.fills[name], offsets[name]
            count = " + ".join(f"double({code_col} <=> held)" for code_col in code_cols)
            distinct_codes = (
                f"sort_array(array_distinct(array_compact({array_of(code_cols)})))"
            )
            entries = f"CAST(transform({distinct_codes}, held -> ({offset} + held, {count})) AS {SPARSE_ENTRIES_TYPE})"
            if name in self.layout.counted:
                fill_sql = array_of(
                    f"({offset + code}, {double_literal(median)})"
                    for code, median in fill
                )
                entries = f"if({column} IS NULL, CAST({fill_sql} AS {SPARSE_ENTRIES_TYPE}), {entries})"
            parts.append(entries)
        numeric_entries = array_of(
            f"({offsets[name]} AS position, {self._number_sql(name, limit)} AS value)"
            for name in self.layout.numeric
        )
        parts.append(f"CAST({numeric_entries} AS {SPARSE_ENTRIES_TYPE})")
        return table.withColumn(
            "_cells", expr(f"sort_array(concat({', '.join(parts)}))")
        )


def _normalize_nan_and_zero(table: DataFrame) -> DataFrame:
    """Replace NaN with null and -0.0 with 0.0, so that equal numbers have the same string representation."""
    return table.selectExpr(
        *(
            f"{nan_to_null_sql(field)}{' + 0Y' if isinstance(field.dataType, NumericType) else ''} AS {quoted(field.name)}"
            for field in table.schema
        )
    )


def _select_struct_fields(table: DataFrame, name: str) -> DataFrame:
    return table.filter(isnotnull(quoted(name))).select(f"{quoted(name)}.*")


def _compute_mode(table: DataFrame, name: str) -> float | str:
    counts = (
        table.groupBy(col(quoted(name)).alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    return counts.orderBy(desc("count"), "value").first().value


def _median_counts(
    table: DataFrame, name: str, dictionary: LabelDictionary
) -> list[list]:
    """Return the code and median count of labels present in at least half of the non-null rows.

    There are at most two such labels per struct field.
    """
    rows = _select_struct_fields(table, name)
    n_rows = rows.count()
    labels = array_of(map(quoted, rows.columns))
    # Array functions are slow, so evaluate them once per distinct label combination instead of once per row.
    combinations = rows.groupBy(*map(quoted, rows.columns)).agg(
        F.count("*").alias("_n_rows")
    )
    exploded = combinations.selectExpr(
        "_n_rows",
        f"{labels} AS labels",
        f"explode(array_distinct(array_compact({labels}))) AS label",
    )
    # The count at a zero-based rank is at least k if at most `rank` rows contain the label fewer than k times.
    middle_sum_sql = " + ".join(
        f"int({n_rows} - sum(if(n >= {k}, _n_rows, 0)) <= {rank})"
        for k in range(1, len(rows.columns) + 1)
        for rank in ((n_rows - 1) // 2, n_rows // 2)
    )
    counts = exploded.selectExpr(
        "label", "_n_rows", "size(filter(labels, other -> other = label)) AS n"
    )
    medians_df = (
        counts.groupBy("label")
        .agg(expr(f"({middle_sum_sql}) / 2 AS median"))
        .filter("median > 0")
    )
    return sorted(
        map(
            list,
            dictionary.encode(medians_df, "label", "code")
            .select("code", "median")
            .collect(),
        )
    )


def _split_fill_value(fill: float | str | list) -> tuple[float | None, str | None]:
    if isinstance(fill, str):
        return None, fill
    return (0.0 if isinstance(fill, list) else float(fill)), None
