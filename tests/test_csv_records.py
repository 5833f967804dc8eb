"""Tests that header-based CSV parsing matches a sequential reference parser. All malformed input is synthetic."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.types import LongType, StringType, StructType
from aquifer.operators.columns import create_literal_df
from aquifer.plans import ingest
from aquifer.schema import KEY, OBSERVATION_SCHEMA
from aquifer.settings import BROADCAST_BYTES, MAX_HOT_KEYS, SEGMENT_ROWS
from aquifer.sources.csv_lines import NULL_TOKENS
from aquifer.sources.csv_records import CsvFiles
from aquifer.sources.tables import LINES_SCHEMA, load_table, read_input, read_lines
from tests.support import assert_same_rows, session_settings, reference_split_fields

RECORD_SCHEMA = "row_index bigint, name string, sun_pct double"

MIXED_FILES = {
    "breaks.csv": 'row_index,name,sun_%\n1,"two\nlines",1\n2,"an\n\nempty one",2\n',
    "cut.csv": 'row_index,name,sun_pct\n3,"cut sho\n4,b,4\n5,"c,d",junk\n6,"e\nf",6\n',
    "moved é+%.csv": '\N{BOM}"sun_%",extra,row_index,name,name\r\n7,?,7,left,right\r\n8,?,8\r\n9,?,9,a,b,too long\r\n',
}


def reference_parse_header(line):
    names = reference_split_fields(line.removeprefix("\N{BOM}")) or []
    return [
        name.replace("%", "pct").replace("radiation_IR", "radiation_ir")
        for name in names
    ]


def reference_parse_value(text, data_type):
    if text is None or text in NULL_TOKENS:
        return None
    if data_type == StringType():
        return text
    if (
        not re.fullmatch(" *[-+.0-9eE]+ *", text)
        or data_type == LongType()
        and not -(2**63) <= int(text) < 2**63
    ):
        raise ValueError(text)
    return int(text) if data_type == LongType() else float(text)


def reference_parse_records(lines, schema):
    """Yield each record's line number, status and parsed values (empty for invalid records)."""
    names, start = reference_parse_header(lines[0]), 1
    while start < len(lines):
        stop = start + 1
        while "".join(lines[start:stop]).count('"') % 2 and stop < len(lines):
            stop += 1
        fields = reference_split_fields("\n".join(lines[start:stop]))
        if not lines[start]:
            pass
        elif (
            fields is None
            or len(fields) > len(names)
            or len(fields) < len(names)
            and stop > start + 1
        ):
            yield start + 1, "malformed", {}
            stop = start + 1
        else:
            raw_values = dict(reversed(list(zip(names, fields))))
            try:
                yield start + 1, "ok", {
                    f.name: reference_parse_value(raw_values.get(f.name), f.dataType)
                    for f in schema
                }
            except ValueError:
                yield start + 1, "bad_number", {}
        start = stop


def expected_rows(files, schema, columns):
    return [
        (name, line_number, status, *map(values.get, columns))
        for name, lines in files.items()
        for line_number, status, values in reference_parse_records(lines, schema)
    ]


def load_lines_by_file(spark, data_dir):
    files = defaultdict(list)
    for _, name, text in sorted(
        load_table(spark, data_dir, "delivery_lines").collect()
    ):
        files[name].append(text)
    return files


def write_files(output_dir, files):
    output_dir.mkdir()
    for name, content in files.items():
        (output_dir / name).write_bytes(content.encode())
    return str(output_dir)


@pytest.mark.parametrize(
    "settings",
    [{}, {SEGMENT_ROWS.key: "40", BROADCAST_BYTES.key: "0", MAX_HOT_KEYS.key: "2"}],
)
def test_random_files_match_reference_parser(spark, settings):
    rng = random.Random(0)
    schema = StructType.fromDDL("a string, b string")

    def generate_lines(n_lines):
        fragments = ['"', '"', ",", "x", '","', '""', ',"x']
        return [
            "".join(rng.choices(fragments, k=rng.randrange(3))) for _ in range(n_lines)
        ]

    headers = ["a,b", "a,b", "b,c,a", "a", 'a,"b', ""] * 15
    files = {
        str(index): [header, *generate_lines(index % 30)]
        for index, header in enumerate(headers)
    }
    files["hot"] = ["a,b", *generate_lines(1500)]
    lines = [
        (7 * position, name, text)
        for name, texts in files.items()
        for position, text in enumerate(texts)
    ]
    with session_settings(spark, settings):
        records = CsvFiles.of(create_literal_df(spark, lines, LINES_SCHEMA)).records(
            schema
        )
    assert_same_rows(
        records.drop("record_text"), expected_rows(files, schema, schema.names)
    )


def test_scan_query_returns_each_record_once(spark, tables):
    expected = expected_rows(
        load_lines_by_file(spark, tables),
        OBSERVATION_SCHEMA,
        ingest.DELIVERY_SUMMARY_COLUMNS,
    )
    assert {status for _, _, status, *_ in expected} == {
        "ok",
        "malformed",
        "bad_number",
    }
    assert_same_rows(ingest.csv_scan(spark, tables), expected)


def test_header_query_reports_schema_mismatches(spark, tables):
    expected = []
    schema_names = OBSERVATION_SCHEMA.names
    for file_name, (header, *_) in load_lines_by_file(spark, tables).items():
        header_names, rows = reference_parse_header(header), []
        for name in {*header_names, *schema_names}:
            header_index, schema_index = (
                names.index(name) if name in names else None
                for names in (header_names, schema_names)
            )
            checks = {
                "missing": header_index is None,
                "extra": schema_index is None,
                "repeated": header_names.count(name) > 1,
            }
            findings = [
                finding
                for finding, applies in (
                    checks | {"moved": header_index != schema_index}
                ).items()
                if applies
            ]
            rows.append(
                (file_name, name, header_index, schema_index, [*findings, "ok"][0])
            )
        expected += [(*row, all(other[-1] == "ok" for other in rows)) for row in rows]
    assert_same_rows(ingest.csv_header_check(spark, tables), expected)


def test_read_input_loads_or_rejects_every_record_in_mixed_files(
    spark, tmp_path, caplog
):
    source = write_files(tmp_path / "in", MIXED_FILES)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        df = read_input(
            spark, source, StructType.fromDDL(RECORD_SCHEMA), f"{tmp_path}/staging"
        )
    names = ["two\nlines", "an\n\nempty one", "b", "c,d", "e\nf", "left", None]
    assert_same_rows(
        df, zip([1, 2, 4, 5, 6, 7, 8], names, [1.0, 2.0, 4.0, None, 6.0, 7.0, 8.0])
    )
    rejected = [
        ("cut.csv", 2, "malformed", '3,"cut sho'),
        ("moved é+%.csv", 4, "malformed", "9,?,9,a,b,too long"),
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/staging/rejected"), rejected)
    assert "2 malformed lines" in caplog.text


def test_lines_are_numbered_across_splits(spark, tmp_path):
    source = write_files(
        tmp_path / "in",
        {name: "".join(f"{n}\n" for n in range(1, 300)) for name in "ab"},
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = read_lines(spark, source, spread=False)
    assert_same_rows(lines, [(n, name, str(n)) for n in range(1, 300) for name in "ab"])


def test_missing_keys_are_generated_in_file_order(spark, tmp_path):
    source = write_files(
        tmp_path / "csv",
        {"1.csv": "name,sun_pct\na,1\n\nb,2\n", "2.csv": "sun_pct,name\n3,c\n"},
    )
    expected = [(0, "a", 1.0), (1, "b", 2.0), (2, "c", 3.0)]
    create_literal_df(spark, expected, RECORD_SCHEMA).drop(KEY).coalesce(
        1
    ).write.parquet(f"{tmp_path}/table")
    for location in (source, f"{tmp_path}/table"):
        assert_same_rows(
            read_input(spark, location, StructType.fromDDL(RECORD_SCHEMA)), expected
        )
