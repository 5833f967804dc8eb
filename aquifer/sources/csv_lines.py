"""Strict, line-by-line validation of raw CSV.

Spark's CSV reader silently repairs stray quotes and cannot report why a line is invalid. Here each line
is one record, validated by a single regex built from the declared schema. Valid lines are then split
and cast; only the few invalid lines are checked field by field to find a rejection reason.

The input is any batch or streaming DataFrame with a ``line_text`` column.
"""

import re
from collections.abc import Collection
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, min_by, sha2, unhex, when
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from aquifer.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from aquifer.functions.sql_text import array_of, quoted, text_literal
from aquifer.schema import HEADER_REPLACEMENTS
from aquifer.sources.storage import checkpoint

LINE_TEXT = "line_text"
IS_VALID = "is_usable"

# Field values parsed as null, matched exactly.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
)

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. Possessive
# quantifiers keep matching linear in time and avoid stack growth on long or malformed lines.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
UNQUOTED_CONTENT_PATTERN = '[^",]*+'
ANY_FIELD_PATTERN = f'(?>"{QUOTED_CONTENT_PATTERN}"|{UNQUOTED_CONTENT_PATTERN})'

NUMBER_PATTERNS = {
    LongType(): f" *+{INTEGER_PATTERN} *+",
    DoubleType(): f" *+{DECIMAL_PATTERN} *+",
}


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a well-formed record into fields, stripping outer quotes. Inner quotes stay escaped."""
    return rf"""if(contains({line}, '"'),
        regexp_extract_all({line} || ',', r'\G"?+((?<="){QUOTED_CONTENT_PATTERN}|{UNQUOTED_CONTENT_PATTERN})"?,', 1),
        split({line}, ','))"""


def has_valid_quotes_sql(line: str) -> str:
    """Build a SQL predicate that checks that a record has no stray or unclosed quotes."""
    return rf"""(NOT contains({line}, '"') OR {line} RLIKE r'\A{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN})*+\z')"""


FIELDS_SQL = split_fields_sql(LINE_TEXT)

_STRIP_BOM_SQL = rf"regexp_replace({LINE_TEXT}, r'\A\x{{FEFF}}', '')"
_NORMALIZED_NAME_SQL = reduce(
    lambda sql, pair: f"replace({sql}, '{pair[0]}', '{pair[1]}')",
    HEADER_REPLACEMENTS.items(),
    "name",
)

# The normalized column names in a header line; an empty array if it has a stray or unclosed quote.
HEADER_NAMES_SQL = f"""if({has_valid_quotes_sql(_STRIP_BOM_SQL)},
    transform({split_fields_sql(_STRIP_BOM_SQL)}, name -> replace({_NORMALIZED_NAME_SQL}, '""', '"')), array())"""


@dataclass(frozen=True)
class ParsedLines:
    """CSV data lines with an ``is_usable`` validity flag, and the schema fields to read, keyed by position."""

    records: DataFrame
    fields: dict[int, StructField]
    width: int

    def validated(self) -> Self:
        """Checkpoint the records so that validation runs once when both accepted and rejected lines are read."""
        return replace(self, records=checkpoint(self.records))

    @property
    def accepted(self) -> DataFrame:
        """The typed values of every valid line, including duplicates."""
        return self.values()

    @property
    def rejected(self) -> DataFrame:
        """Every invalid line, unchanged, with the first ``reason`` that applies.

        ``malformed`` means a stray or unclosed quote or the wrong number of fields. ``bad_key`` means
        a missing or unparseable key. ``bad_number`` means an invalid value in a numeric field;
        ``column_name`` is then the leftmost such column.
        """
        numeric_fields = {
            position: field
            for position, field in self.fields.items()
            if field.dataType in NUMBER_PATTERNS
        }
        invalid_column_cases = " ".join(
            f"WHEN {_is_invalid_value_sql(f'_fields[{position}]', field.dataType)} THEN {text_literal(field.name)}"
            for position, field in numeric_fields.items()
        )
        key = cast_field_sql("_fields[0]", self.fields[0].dataType)
        reason = f"CASE WHEN _fields IS NULL THEN 'malformed' WHEN {key} IS NULL THEN 'bad_key' ELSE 'bad_number' END"
        return (
            self.records.filter(f"NOT {IS_VALID}")
            .withColumn("_fields", when(_is_well_formed(self.width), expr(FIELDS_SQL)))
            .withColumn("reason", expr(reason))
            .withColumn(
                "column_name",
                expr(
                    f"CASE WHEN reason != 'bad_number' THEN NULL {invalid_column_cases} END"
                ),
            )
            .drop(IS_VALID, "_fields")
        )

    def values(self, *line_columns: str) -> DataFrame:
        """Select ``line_columns`` from each valid line, followed by its typed values."""
        value_exprs = []
        for position, field in self.fields.items():
            text = _nullable_text_sql(f"_fields[{position}]")
            is_string = isinstance(field.dataType, StringType)
            value = (
                unescape_quotes_sql(text)
                if is_string
                else f"CAST({text} AS {field.dataType.simpleString()})"
            )
            value_exprs.append(f"{value} AS {quoted(field.name)}")
        # Exploding a one-element array keeps Catalyst from repeating the split in later filters.
        split_df = self.records.filter(IS_VALID).selectExpr(
            *line_columns, f"explode(array({FIELDS_SQL})) AS _fields"
        )
        return split_df.selectExpr(*line_columns, *value_exprs)


def parse_lines(
    lines_df: DataFrame, schema: StructType, columns: Collection[str] | None = None
) -> ParsedLines:
    """Parse lines against ``schema``, whose first field is a numeric key. Headers and empty lines are dropped.

    If ``columns`` is given, only those and the key are cast and validated; invalid values elsewhere are ignored.
    """
    key = schema.names[0]
    selected_names = {key, *(schema.names if columns is None else columns)}
    fields = {
        position: field
        for position, field in enumerate(schema)
        if field.name in selected_names
    }
    patterns = [
        (
            _field_pattern(f.dataType, f.name != key)
            if f.name in selected_names
            else ANY_FIELD_PATTERN
        )
        for f in schema
    ]
    # The regex cannot tell whether 19 digits fit in 64 bits, so the rare lines that have them are split and checked.
    integer_fields = [
        f"fields[{position}]"
        for position, field in fields.items()
        if field.dataType == LongType()
    ]
    any_invalid = (
        " OR ".join(
            _is_invalid_value_sql(field, LongType()) for field in integer_fields
        )
        or "false"
    )
    overflows = col(LINE_TEXT).rlike("[0-9]{19}") & expr(
        f"exists(array({FIELDS_SQL}), fields -> {any_invalid})"
    )
    is_valid = when(
        col(LINE_TEXT).rlike(rf"\A{','.join(patterns)}\z"), ~overflows
    ).otherwise(False)
    return ParsedLines(
        _filter_data_lines(lines_df, key).withColumn(IS_VALID, is_valid),
        fields,
        len(schema),
    )


def find_mismatched_headers(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the header lines whose column names or column order differ from ``schema``.

    Reading such a file by position would assign values to the wrong columns.
    """
    key = schema.names[0]
    headers_df = lines_df.filter(col(LINE_TEXT).contains(key)).withColumn(
        "_names", expr(HEADER_NAMES_SQL)
    )
    is_mismatch = f"array_contains(_names, {text_literal(key)}) AND _names != {array_of(map(text_literal, schema.names))}"
    return headers_df.filter(is_mismatch).drop("_names")


def find_duplicate_keys(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the keys that appear on multiple well-formed lines and would cause fan-out in a join.

    Each key has ``n_lines``, ``n_variants`` (distinct line texts) and ``first_line_id``. Lines are
    compared by SHA-256, so only 32 bytes per line are shuffled instead of the full text.
    """
    key = schema.names[0]
    keyed_df = parse_lines(lines_df, schema, [key]).values("line_id", LINE_TEXT)
    variants_df = keyed_df.groupBy(key, unhex(sha2(LINE_TEXT, 256))).agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )
    key_counts_df = variants_df.groupBy(key).agg(
        F.sum("n_lines").alias("n_lines"),
        count("*").alias("n_variants"),
        F.min("first_line_id").alias("first_line_id"),
    )
    return key_counts_df.filter("n_lines > 1")


def infer_columns(lines_df: DataFrame, key: str, width: int) -> DataFrame:
    """Infer the name, type and modelling role of each of ``width`` columns from all well-formed lines.

    Names come from the first well-formed header. A column is ``bigint`` if it has only integers and no
    nulls, ``string`` if any value is non-numeric, and otherwise ``double``. The first column is the
    key and the last is the target.
    """
    well_formed_df = lines_df.filter(_is_well_formed(width))
    fields_df = _filter_data_lines(well_formed_df, key).selectExpr(
        f"posexplode({FIELDS_SQL}) AS (column_position, field)"
    )
    type_flags_df = fields_df.groupBy("column_position").agg(
        expr(
            f"bool_and({cast_field_sql('field', LongType())} IS NOT NULL) AS all_integers"
        ),
        expr(f"bool_or({_is_invalid_value_sql('field', DoubleType())}) AS any_text"),
    )
    names_df = (
        well_formed_df.filter(_is_header(key))
        .agg(min_by(LINE_TEXT, "line_id").alias(LINE_TEXT))
        .selectExpr(
            f"posexplode(coalesce({FIELDS_SQL}, array_repeat(string(NULL), {width})))"
        )
        .selectExpr(
            "pos AS column_position", f"{unescape_quotes_sql('col')} AS column_name"
        )
    )
    return names_df.join(
        broadcast(type_flags_df), "column_position", "left"
    ).selectExpr(
        "column_position",
        "column_name",
        "CASE WHEN all_integers THEN 'bigint' WHEN any_text THEN 'string' ELSE 'double' END AS data_type",
        f"""CASE WHEN column_position = 0 THEN 'key' WHEN column_position = {width - 1} THEN 'target'
                 WHEN any_text THEN 'categorical' ELSE 'numeric' END AS role""",
    )


def _nullable_text_sql(field: str) -> str:
    """Build SQL that returns a field's text, or null if it is a null token."""
    return f"if({is_null_token_sql(field)}, NULL, {field})"


def cast_field_sql(field: str, data_type: DataType) -> str:
    """Build SQL that casts a field to string, bigint or double. Null tokens and invalid values become null."""
    if isinstance(data_type, StringType):
        return _nullable_text_sql(field)
    is_number = rf"{field} RLIKE r'\A{_number_pattern(data_type)}\z'"
    return f"if({is_number}, try_cast({field} AS {data_type.simpleString()}), NULL)"


def is_null_token_sql(field: str) -> str:
    return f"{field} IN ({', '.join(map(repr, NULL_TOKENS))})"


def _is_invalid_value_sql(field: str, data_type: DataType) -> str:
    return f"(NOT {is_null_token_sql(field)} AND {cast_field_sql(field, data_type)} IS NULL)"


def unescape_quotes_sql(field: str) -> str:
    return f"""replace({field}, '""', '"')"""


def _number_pattern(data_type: DataType) -> str:
    if data_type not in NUMBER_PATTERNS:
        raise ValueError(
            f"CSV columns are string, bigint or double, not {data_type.simpleString()}"
        )
    return NUMBER_PATTERNS[data_type]


def _field_pattern(data_type: DataType, nullable: bool) -> str:
    if isinstance(data_type, StringType):
        return ANY_FIELD_PATTERN
    content = "|".join(
        [_number_pattern(data_type), *(map(re.escape, NULL_TOKENS) if nullable else ())]
    )
    return f'(?>(?:{content}|"(?:{content})")(?![^,]))'


def _is_well_formed(width: int) -> Column:
    return col(LINE_TEXT).rlike(
        rf"\A{ANY_FIELD_PATTERN}(?:,{ANY_FIELD_PATTERN}){{{width - 1}}}+\z"
    )


def _is_header(key: str) -> Column:
    return col(LINE_TEXT).rlike(rf'\A\x{{FEFF}}?("?){re.escape(key)}\1(?:,|\z)')


def _filter_data_lines(lines_df: DataFrame, key: str) -> DataFrame:
    return lines_df.filter((col(LINE_TEXT) != "") & ~_is_header(key))
