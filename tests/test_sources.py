"""Tests for CSV reading and writing, shared storage and saved artifacts. All malformed input is synthetic."""

import re
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from aquifer.operators.columns import create_literal_df
from aquifer.schema import LABEL, SCORING_SCHEMA
from aquifer.sources import storage
from aquifer.sources.artifacts import (
    MANIFEST,
    fingerprint,
    read_artifact,
    writing_artifact,
)
from aquifer.sources.csv_lines import infer_columns, parse_lines
from aquifer.sources.csv_records import CsvFiles
from aquifer.sources.tables import read_input, read_lines
from tests.support import assert_same_rows, get_physical_plan, reference_split_fields

RECORD_SCHEMA = "id bigint, name string, x double, n bigint"


def make_lines_df(spark, lines):
    return create_literal_df(
        spark, enumerate(lines), "line_id bigint, line_text string"
    )


def test_field_splitting_matches_reference_for_all_short_lines(spark):
    lines = [
        "7," + "".join(suffix)
        for length in range(9)
        for suffix in product('",x', repeat=length)
    ]
    parsed = parse_lines(
        make_lines_df(spark, lines), StructType.fromDDL("id bigint, a string, b string")
    )
    records = {
        line: fields
        for line in lines
        if len(fields := reference_split_fields(line) or []) == 3
    }
    expected = [(line, 7, a or None, b or None) for line, (_, a, b) in records.items()]
    assert_same_rows(parsed.values("line_text"), expected)
    assert_same_rows(
        parsed.rejected.groupBy("reason").count(),
        [("malformed", len(lines) - len(records))],
    )


def test_valid_lines_preserve_string_values(spark):
    expected = {
        "1,plain,1.5,2": (1, "plain", 1.5, 2),
        '"2","a,""b""",-1e3," +7 "': (2, 'a,"b"', -1000.0, 7),
        '3, 007\\ ,NA,""': (3, " 007\\ ", None, None),
        '4,"NULL",.5,#N/A': (4, None, 0.5, None),
        '5,"""",,': (5, '"', None, None),
        '6,",",nan,-9223372036854775808': (6, ",", None, -(2**63)),
        "7,na,5.,0": (7, "na", 5.0, 0),
        '8,"' + '""x' * 20_000 + '",,': (8, '"x' * 20_000, None, None),
    }
    parsed = parse_lines(
        make_lines_df(spark, ["id,name,x,n", '"id",cut', "", *expected]),
        StructType.fromDDL(RECORD_SCHEMA),
    )
    assert_same_rows(parsed.accepted, expected.values())
    assert parsed.rejected.isEmpty()


def test_invalid_lines_are_rejected_with_first_matching_reason(spark):
    expected = {
        **dict.fromkeys(
            ["1,a,1", "1,a,1,2,3", " ", '1,"open,1,2', '1,a"b,1,2', '1,"a"b,1,2'],
            ("malformed", None),
        ),
        **dict.fromkeys(
            [",a,junk,2", "r1,a,1,2", "1.0,a,1,2", "9223372036854775808,a,1,2"],
            ("bad_key", None),
        ),
        **dict.fromkeys(
            ['1,a,"1,5",junk', "1,a,1d,2", "1,a,inf,2", "1,a, NA,2", "1,a, ,2"],
            ("bad_number", "x"),
        ),
        **dict.fromkeys(
            ["1,a,1,2.0", "1,a,1,-9223372036854775809"], ("bad_number", "n")
        ),
    }
    parsed = parse_lines(
        make_lines_df(spark, expected), StructType.fromDDL(RECORD_SCHEMA)
    )
    assert_same_rows(
        parsed.rejected.drop("line_id"),
        [(line, *rejection) for line, rejection in expected.items()],
    )
    assert parsed.accepted.isEmpty()


def test_invalid_values_in_unselected_columns_are_ignored(spark):
    parsed = parse_lines(
        make_lines_df(spark, ["1,a,junk,2", "2,a,1,junk"]),
        StructType.fromDDL(RECORD_SCHEMA),
        ["n"],
    )
    assert_same_rows(parsed.accepted, [(1, 2)])


def test_schema_inference_uses_all_well_formed_lines(spark):
    records = ["1,1,1,,x,3", "2,NA,1.5,,1,4", "junk,junk"]
    types = ["bigint", "double", "double", "double", "string", "bigint"]
    roles = ["key", "numeric", "numeric", "numeric", "categorical", "target"]
    inferred_df = infer_columns(
        make_lines_df(spark, ["id,short", 'id,a,"b%",c,d,e', "id,1,2,3,4,5", *records]),
        "id",
        6,
    )
    assert_same_rows(
        inferred_df, zip(range(6), ["id", "a", "b%", "c", "d", "e"], types, roles)
    )
    assert_same_rows(
        infer_columns(make_lines_df(spark, records), "id", 6),
        zip(range(6), [None] * 6, types, roles),
    )


def test_schema_inference_shuffles_only_per_column_aggregates(spark):
    plan = get_physical_plan(
        infer_columns(make_lines_df(spark, ["id,a", "1,2"]), "id", 2)
    )
    assert re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)", plan) == [
        ("column_position", "8")
    ]


@pytest.mark.parametrize("name", ["plain", "two\nlines"])
def test_permissive_reader_maps_columns_by_header_and_keeps_all_records(
    spark, tmp_path, name
):
    (tmp_path / "wide.csv").write_text(
        f'extra,sun_%,name,id\n?,1.5,"{name}",1\n?,junk,N/A,2\n'
    )
    df = read_input(
        spark,
        str(tmp_path),
        StructType.fromDDL("id bigint, name string, sun_pct double"),
    )
    assert_same_rows(df, [(1, name, 1.5), (2, None, None)])
    assert CsvFiles.of(read_lines(spark, str(tmp_path))).headers.first().names == [
        "extra",
        "sun_pct",
        "name",
        "id",
    ]


def test_unterminated_quote_does_not_affect_subsequent_records(spark, tmp_path):
    (tmp_path / "cut.csv").write_text(
        'id,name,x\n1,"cut sho\n2,b,2\n3,"c,d",3\n4,e,4\n'
    )
    records_df = CsvFiles.of(read_lines(spark, str(tmp_path))).records(
        StructType.fromDDL("id bigint, x double")
    )
    expected = [
        ("malformed", None, None),
        ("ok", 2, 2.0),
        ("ok", 3, 3.0),
        ("ok", 4, 4.0),
    ]
    assert_same_rows(records_df.select("status", "id", "x"), expected)


def test_csv_records_with_invalid_key_are_kept_with_warning(spark, tmp_path, caplog):
    (tmp_path / "a.csv").write_text("row_index,x\n1,a\nr2,b\n")
    df = read_input(
        spark, str(tmp_path), StructType.fromDDL("row_index bigint, x string")
    )
    assert_same_rows(df, [(1, "a"), (None, "b")])
    assert "1 records without a readable row_index" in caplog.text


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (storage.new_scratch_dir(spark, "x") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        f"{spark.conf.get(storage.CHECKPOINT_SETTING)}/x-"
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_input_path_inside_output_path_is_rejected(spark, tmp_path):
    storage.require_no_input_overlap(spark, f"{tmp_path}/out", f"{tmp_path}/outer")
    for input_path in (f"{tmp_path}/out", f"file:{tmp_path}/out/observations"):
        with pytest.raises(ValueError, match="lies inside the output"):
            storage.require_no_input_overlap(spark, f"{tmp_path}/out/", input_path)


def test_artifact_is_readable_only_when_committed_and_uncorrupted(spark, tmp_path):
    artifact_dir = str(tmp_path / "artifact")
    part_file = tmp_path / "artifact" / "part"

    def save_artifact(content: str) -> None:
        with writing_artifact(spark, artifact_dir, {"é": 1.5}):
            assert read_artifact(spark, artifact_dir) is None
            part_file.write_text(content)

    assert read_artifact(spark, artifact_dir) is None
    for file_to_corrupt in (part_file, Path(artifact_dir, MANIFEST)):
        save_artifact("whole")
        assert read_artifact(spark, artifact_dir) == {"é": 1.5}
        file_to_corrupt.write_text("{")
        assert read_artifact(spark, artifact_dir) is None


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    (tmp_path / "a.csv").write_text("1")
    initial_fingerprint = fingerprint(spark, str(tmp_path))
    assert fingerprint(spark, str(tmp_path)) == initial_fingerprint
    (tmp_path / "a.csv").write_text("12")
    assert fingerprint(spark, str(tmp_path)) != initial_fingerprint
