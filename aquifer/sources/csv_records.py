"""Header-based CSV parsing that supports multiline quoted fields and malformed quotes.

A sequential parser would follow a simple rule: if a record has a stray or unclosed quote, or the wrong
number of fields, mark its first line as malformed and resume at the next line. A single file can be a
third of the input, so this module computes the same result in parallel:

1. A quote is left open only by a line with an odd number of quotes, and is closed only by the next such
   line. Two consecutive odd lines and the lines between them therefore form a candidate multiline record.
2. A candidate is valid if all its lines are valid and its total field count matches the header's.
3. Consecutive valid candidates overlap by one line, so only every second candidate in a run is a record.

All remaining lines are single-line records.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    expr,
    sort_array,
    struct,
)
from pyspark.sql.types import StringType, StructType

from aquifer.functions.sql_text import array_of, quoted, text_literal
from aquifer.operators.joins import LookupTable
from aquifer.operators.sequences import with_row_index, with_exclusive_cumsums
from aquifer.sources.csv_lines import (
    HEADER_NAMES_SQL,
    LINE_TEXT,
    split_fields_sql,
    has_valid_quotes_sql,
    is_null_token_sql,
    cast_field_sql,
    unescape_quotes_sql,
)
from aquifer.sources.storage import checkpoint

RECORD_TEXT = "record_text"
OK = "ok"
MALFORMED = "malformed"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class CsvFiles:
    """A set of CSV files: their ``lines``, sequenced by ``line_id``, and the column ``names`` in each header."""

    lines: DataFrame
    headers: DataFrame

    @classmethod
    def of(cls, lines: DataFrame) -> Self:
        header_line_ids = LookupTable.build(
            lines.groupBy("file_name").agg(F.min("line_id").alias("line_id"))
        )
        headers = lines.join(header_line_ids.join_side, ["file_name", "line_id"])
        return cls(
            lines,
            checkpoint(headers.selectExpr("file_name", f"{HEADER_NAMES_SQL} AS names")),
        )

    def names_among(self, columns: Sequence[str]) -> list[str]:
        """Return the names in ``columns`` that appear in at least one file's header."""
        matched_df = self.headers.selectExpr(
            f"explode(array_intersect(names, {_names_array_sql(columns)}))"
        ).distinct()
        return [name for (name,) in matched_df.collect()]

    def header_findings(self, expected: Sequence[str]) -> DataFrame:
        """Compare each file's header with ``expected``, returning one row per file and column in either list.

        Each row has the column's header and schema positions and the first ``finding`` that applies: missing,
        extra, repeated, moved or ok. A header with a stray or unclosed quote has no column names.
        """
        expected_sql = _names_array_sql(expected)
        columns_df = self.headers.selectExpr(
            "*", f"explode(array_union(names, {expected_sql})) AS column_name"
        )
        return columns_df.selectExpr(
            "file_name",
            "column_name",
            "int(nullifzero(array_position(names, column_name))) - 1 AS header_position",
            f"int(nullifzero(array_position({expected_sql}, column_name))) - 1 AS schema_position",
            """CASE WHEN header_position IS NULL THEN 'missing' WHEN schema_position IS NULL THEN 'extra'
                    WHEN size(array_remove(names, column_name)) < size(names) - 1 THEN 'repeated'
                    WHEN header_position != schema_position THEN 'moved' ELSE 'ok' END AS finding""",
            f"names = {expected_sql} AS file_conforms",
        )

    def records(self, schema: StructType) -> DataFrame:
        """Return one row per record: ``file_name``, starting ``line_number``, ``status``, typed columns and raw text.

        Each column is read from the leftmost field with its name, and is null if the header lacks it or the
        line is too short. All values of a ``malformed`` record are null; in a ``bad_number`` record, the
        unparseable values are. Only these two statuses retain ``record_text``. Empty lines between records
        are skipped.
        """
        positions_sql = f"transform({_names_array_sql(schema.names)}, name -> int(array_position(names, name)) - 1) AS _places"
        layouts = LookupTable.build(
            self.headers.selectExpr("file_name", "size(names) AS _width", positions_sql)
        )
        records_df = layouts.attach(self._record_texts(layouts), ["file_name"])
        # Exploding a one-element array keeps Catalyst from repeating the split for every column.
        split_sql = f"explode(array(if({has_valid_quotes_sql(RECORD_TEXT)}, {split_fields_sql(RECORD_TEXT)}, NULL))) AS _found"
        fields_df = records_df.selectExpr("*", split_sql).selectExpr(
            "*", "if(size(_found) <= _width, _found, NULL) AS _fields"
        )
        raw_values_df = fields_df.selectExpr(
            "*",
            *(f"get(_fields, _places[{i}]) AS _text_{i}" for i in range(len(schema))),
        )
        value_exprs, cast_failure_exprs = [], ["false"]
        for index, field in enumerate(schema):
            value_sql = cast_field_sql(f"_text_{index}", field.dataType)
            if isinstance(field.dataType, StringType):
                value_sql = unescape_quotes_sql(value_sql)
            else:
                cast_failure_exprs.append(
                    f"({quoted(field.name)} IS NULL AND NOT {is_null_token_sql(f'_text_{index}')})"
                )
            value_exprs.append(f"{value_sql} AS {quoted(field.name)}")
        return raw_values_df.selectExpr("*", *value_exprs).selectExpr(
            "file_name",
            "line_number",
            f"""CASE WHEN _fields IS NULL THEN '{MALFORMED}' WHEN {" OR ".join(cast_failure_exprs)} THEN '{BAD_NUMBER}'
                     ELSE '{OK}' END AS status""",
            *map(quoted, schema.names),
            f"if(status = '{OK}', NULL, {RECORD_TEXT}) AS {RECORD_TEXT}",
        )

    def with_missing_keys_numbered(self, records: DataFrame, key: str) -> DataFrame:
        """Fill ``key`` with a zero-based row index, in line order, for each file whose header lacks that column."""
        has_key_lookup = LookupTable.of_stored(
            self.headers.select(
                "file_name", array_contains("names", key).alias("_has_key")
            )
        )
        flagged_df = has_key_lookup.attach(records, ["file_name"])
        indexed_df = with_row_index(
            flagged_df.filter("NOT _has_key").drop(key),
            key,
            ["line_number"],
            ["file_name"],
        )
        return flagged_df.filter("_has_key").unionByName(indexed_df).drop("_has_key")

    def _record_texts(self, layouts: LookupTable) -> DataFrame:
        quote_parity_sql = f"""(octet_length({LINE_TEXT}) - octet_length(replace({LINE_TEXT}, '"', ''))) % 2 AS odd"""
        parity_df = self.lines.selectExpr(
            "file_name", "line_id", LINE_TEXT, "1 AS one", quote_parity_sql
        )
        cumsums_df = with_exclusive_cumsums(
            parity_df, {"n_before": "one", "n_odd": "odd"}, ["line_id"], ["file_name"]
        )
        numbered_df = cumsums_df.selectExpr(
            "file_name", "n_before + 1 AS line_number", LINE_TEXT, "odd", "n_odd"
        )
        body_df = checkpoint(numbered_df.filter("line_number > 1"))

        # Candidate c starts at the odd line preceded by c odd lines and ends at the next odd line.
        complete_df = _find_complete_records(body_df, layouts)
        spans_df = complete_df.selectExpr(
            "file_name",
            "explode(array(candidate, candidate + 1)) AS n_odd",
            "candidate",
        )
        flag_aggs = (
            expr("any(n_odd = candidate) AS may_open"),
            expr("any(n_odd > candidate) AS is_inside"),
        )
        flagged_df = LookupTable.build(
            spans_df.groupBy("file_name", "n_odd").agg(*flag_aggs)
        ).attach(body_df, ["file_name", "n_odd"])
        record_id_sql = "CASE WHEN is_inside THEN n_odd - 1 WHEN may_open AND odd = 1 THEN n_odd END AS owner"
        assigned_df = flagged_df.selectExpr(
            "file_name", record_id_sql, "line_number", f"{LINE_TEXT} AS {RECORD_TEXT}"
        )
        joined_text = array_join(
            sort_array(collect_list(struct("line_number", RECORD_TEXT)))[RECORD_TEXT],
            "\n",
        )
        multiline_df = (
            assigned_df.filter("owner IS NOT NULL")
            .groupBy("file_name", "owner")
            .agg(F.min("line_number"), joined_text)
        )
        return (
            assigned_df.filter(f"owner IS NULL AND {RECORD_TEXT} != ''")
            .union(multiline_df)
            .drop("owner")
        )


def _find_complete_records(body_df: DataFrame, layouts: LookupTable) -> DataFrame:
    """Return the ``file_name`` and ``candidate`` index of each complete multiline record."""
    # Validate each line independently by adding the opening or closing quote that is on another line.
    first_line_sql = f"""(n_odd AS candidate, {LINE_TEXT} || '"' AS text)"""
    continuation_sql = f"""(n_odd - 1 AS candidate, '"' || {LINE_TEXT} || if(odd = 1, '', '"') AS text)"""
    fragments_df = body_df.filter(col(LINE_TEXT).contains('"')).selectExpr(
        "file_name",
        "odd",
        f"inline(if(odd = 1, array({first_line_sql}, {continuation_sql}), array({continuation_sql})))",
    )
    n_commas_sql = f"if({has_valid_quotes_sql('text')}, size({split_fields_sql('text')}) - 1, NULL) AS n_commas"
    comma_counts_df = fragments_df.selectExpr("*", n_commas_sql)
    n_fields = expr(
        "if(sum(odd) = 2 AND count(n_commas) = count(*), sum(n_commas) + 1, NULL) AS n_fields"
    )
    candidates_df = layouts.attach(
        comma_counts_df.groupBy("file_name", "candidate").agg(n_fields), ["file_name"]
    )
    valid_df = checkpoint(
        candidates_df.filter("n_fields = _width").select("file_name", "candidate")
    )
    runs_df = with_row_index(
        valid_df, "place", ["candidate"], ["file_name"]
    ).selectExpr("*", "candidate - place AS run")
    run_starts = LookupTable.build(
        runs_df.groupBy("file_name", "run").agg(F.min("candidate").alias("start"))
    )
    return run_starts.attach(runs_df, ["file_name", "run"]).filter(
        "(candidate - start) % 2 = 0"
    )


def _names_array_sql(names: Sequence[str]) -> str:
    return array_of(map(text_literal, names))
