"""Tests for batch job outputs and rerun behavior."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from aquifer.cli import main
from aquifer.jobs import cleaning
from aquifer.plans import profiling_sql, stations_sql, weather_sql
from aquifer.schema import (
    ALTITUDE,
    DEPTH,
    KEY,
    MESSAGE_ID,
    OBSERVATION_SCHEMA,
    PRODUCER,
)
from aquifer.sources.tables import load_table, get_table_location
from tests.awkward_tables import USAGES
from tests.support import assert_matches_sql, assert_same_rows, write_parquet


def read_reports(spark, output_dir: Path):
    return {
        path.name: spark.read.parquet(str(path))
        for path in (output_dir / "reports").iterdir()
    }


def test_weather_cleaning_reports(spark, awkward_dir, tmp_path):
    cleaned_df = cleaning.clean_weather(
        spark, get_table_location(awkward_dir), str(tmp_path)
    )
    reports = read_reports(spark, tmp_path)
    assert {name: report.count() for name, report in reports.items()} == {
        "missing_shares": 23,
        "gaps_after_fills": 17,
        "snow_and_rain": 2,
        "correlation_before": 23 * 23,
        "correlation_after": 18 * 18,
        "rows_kept": 1,
    }
    assert reports["rows_kept"].first().n_rows == cleaned_df.count()
    assert_matches_sql(
        reports["correlation_before"],
        weather_sql.WEATHER_CORRELATION_STRENGTH,
        awkward_dir,
    )


def test_station_repair_reports(spark, awkward_dir, tmp_path):
    repaired_df = cleaning.repair_station_table(
        spark, get_table_location(awkward_dir), str(tmp_path)
    )
    reports = read_reports(spark, tmp_path)
    sql_by_report = {
        "profile_before": profiling_sql.PROFILE_COLUMNS,
        "class_balance": profiling_sql.CLASS_BALANCE,
        "rows_per_station": stations_sql.STATION_OBSERVATION_COUNTS,
        "continuity": stations_sql.CONTINUITY_SUMMARY,
    }
    for name, sql in sql_by_report.items():
        assert_matches_sql(reports[name], sql, awkward_dir)
    missing_before, missing_after = (
        dict(reports[name].select("column_name", "n_missing").collect())
        for name in ("gaps_before", "gaps_after")
    )
    assert (
        missing_before[PRODUCER] > missing_after[PRODUCER] == 0
        and missing_before[DEPTH] > missing_after[DEPTH] > 0
    )
    assert reports["profile_after"].count() == len(repaired_df.columns)
    date_stats = reports["dates"].first()
    assert (
        date_stats.n_invalid > 0
        and date_stats.n_invalid + date_stats.n_missing
        == missing_after["measurement_year"]
    )


def test_screening_reports(spark, awkward_dir, tmp_path):
    screened_df = cleaning.screen_stations(
        spark, get_table_location(awkward_dir), str(tmp_path)
    )
    reports = read_reports(spark, tmp_path)
    assert_matches_sql(
        reports["correlations"], profiling_sql.STATION_CORRELATION_MATRIX, awkward_dir
    )
    assert_same_rows(
        reports["rows_without_producer"].select(KEY),
        screened_df.filter("producer_name_encoded = -1").select(KEY),
    )
    assert reports["columns_with_gaps"].count() == 63
    assert sum(row.share for row in reports["nature_codes"].collect()) == pytest.approx(
        1
    )
    strong_pairs_df = reports["correlations"].filter(
        "column_a != column_b AND abs(correlation) > 0.7"
    )
    assert_same_rows(
        reports["correlated_pairs"],
        strong_pairs_df.select(reports["correlated_pairs"].columns),
    )


def test_screening_detects_injected_correlation(spark, awkward_dir, tmp_path):
    correlated_df = load_table(spark, awkward_dir).withColumn(
        ALTITUDE, expr(f"3 - 2 * {DEPTH}")
    )
    write_parquet(correlated_df, f"{tmp_path}/planted.parquet")
    cleaning.screen_stations(spark, f"{tmp_path}/planted.parquet", f"{tmp_path}/out")
    pairs_df = read_reports(spark, tmp_path / "out")["correlated_pairs"].select(
        "column_a", "column_b", "correlation"
    )
    assert_same_rows(pairs_df, [(DEPTH, ALTITUDE, -1.0), (ALTITUDE, DEPTH, -1.0)])


def test_cli_runs_job(spark, awkward_dir, tmp_path):
    main(
        [
            "extract-season",
            "--source",
            get_table_location(awkward_dir),
            "--output",
            str(tmp_path),
            "--season",
            "winter",
        ]
    )
    winter_df = spark.read.parquet(f"{tmp_path}/observations")
    assert winter_df.schema == OBSERVATION_SCHEMA
    assert {row.piezo_station_update_date for row in winter_df.collect()} == {
        "Tue Dec 03"
    }


def test_cli_runs_named_query(spark, awkward_dir, tmp_path):
    main(
        [
            "run-query",
            "--query",
            "class_balance",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/class_balance"),
        profiling_sql.CLASS_BALANCE,
        awkward_dir,
    )
