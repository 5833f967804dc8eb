"""Helpers for building inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aquifer.schema import KEY, OBSERVATION_SCHEMA
from aquifer.sources.tables import TABLE_SCHEMAS, get_table_location

NAN = float("nan")


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_bytes_read(spark: SparkSession) -> int:
    """Return the total bytes read from local files so far. Parquet vectored reads are not counted."""
    return (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
        .get("file")
        .getLong("bytesRead")
    )


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)


def make_arrow_table(records: Sequence[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def make_observations_df(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build an observations DataFrame from partial records. Keys default to each record's zero-based index."""
    keyed_records = [{KEY: index, **record} for index, record in enumerate(records)]
    return spark.createDataFrame(make_arrow_table(keyed_records, OBSERVATION_SCHEMA))


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a small DataFrame to a single Parquet file."""
    pq.write_table(df.toArrow(), path)


def write_line_files(archive_path: str, output_dir: Path) -> None:
    """Reconstruct text files from a Parquet archive with one row per line."""
    output_dir.mkdir()
    for name, lines in (
        pq.read_table(archive_path)
        .to_pandas()
        .sort_values("line_id")
        .groupby("file_name")
    ):
        (output_dir / name).write_text("".join(f"{text}\n" for text in lines.line_text))


def reference_split_fields(line):
    """Split a CSV line into fields character by character. Return ``None`` on a stray or unclosed quote."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state, emitted = ("closed", "") if character == '"' else (state, character)
        elif character == ",":
            fields.append("")
            state, emitted = "start", ""
        elif character == '"' and state != "plain":
            state, emitted = "quoted", '"' if state == "closed" else ""
        elif character != '"' and state != "closed":
            state, emitted = "plain", character
        else:
            return None
        fields[-1] += emitted
    return None if state == "quoted" else fields


def column(df: DataFrame, name: str, order_by: str = KEY) -> list:
    """Collect a column's values, sorted by the ``order_by`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match, ignoring order and comparing floats with a tolerance."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for got, wanted in zip(actual_rows, expected_rows):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got}, expected {wanted}"


def assert_beats_majority_baseline(predictions: DataFrame) -> None:
    """Assert that every row has a prediction and accuracy beats the majority-class baseline by at least 0.1."""
    rows = predictions.toArrow().to_pandas()
    assert rows.predicted.notna().all()
    labelled = rows.dropna(subset="label")
    assert (labelled.label == labelled.predicted).mean() >= labelled.label.value_counts(
        normalize=True
    ).max() + 0.1


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{get_table_location(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same column names, types and rows as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    schemas = [
        [(field.name, str(field.type)) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]}, expected {schemas[1]}"
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        "" if value is None or isinstance(value, float) else repr(value)
        for value in row
    ]
    return non_float_key, [
        value if isinstance(value, float) else -math.inf for value in row
    ]
