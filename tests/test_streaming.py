"""Tests that streaming jobs match plain Python reference results regardless of batching, restarts and replays."""

import random
from collections import defaultdict
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from statistics import fmean

import pyarrow.parquet as pq
import pytest

from aquifer.features.weather import (
    MEAN_TEMPERATURE,
    RAIN,
    WEATHER_FEATURES,
    WeatherRepair,
)
from aquifer.functions.dates import parse_date
from aquifer.jobs import streams
from aquifer.operators.columns import create_literal_df
from aquifer.schema import (
    DEPTH,
    FEED_SCHEMA,
    KEY,
    LABEL,
    MEASUREMENT_DATE,
    MESSAGE_ID,
    OBSERVATION_SCHEMA,
    COORDINATE_COLUMNS,
    STATION_CODE,
    WEATHER,
)
from aquifer.sources.csv_lines import parse_lines
from aquifer.sources.storage import get_content_summary
from aquifer.sources.tables import load_table, get_table_location
from aquifer.streaming.current import current_table
from aquifer.streaming.ingest import read_file_counts
from aquifer.streaming.keyed_table import KeyedTable
from aquifer.streaming.monitor import (
    daily_missing_counts_table,
    start_missing_value_monitor,
)
from aquifer.streaming.runtime import STATE_STORE_DEFAULTS, read_feed_stream
from aquifer.streaming.stations import lags_table, read_depth_means
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    get_bytes_read,
    session_settings,
    write_line_files,
)


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_interrupted(spark, awkward_dir, tmp_path) -> Callable[..., str]:
    """Run a job on part of the randomly ordered feed, simulate a crash, then add the rest and restart it."""

    def run(job, **kwargs) -> str:
        feed = pq.read_table(get_table_location(awkward_dir, "observation_feed"))
        shuffled_indices = random.Random(job.__name__).sample(
            range(len(feed)), len(feed)
        )
        landing_dir = tmp_path / "landing"
        output_dir = str(tmp_path / "output")
        landing_dir.mkdir()
        for file_ids in ([0, 1], [2]):
            for file_id in file_ids:
                pq.write_table(
                    feed.take(shuffled_indices[file_id::3]),
                    landing_dir / f"{file_id}.parquet",
                )
            job(spark, str(landing_dir), output=output_dir, files_per_batch=1, **kwargs)
            delete_last_commit(output_dir)
        return output_dir

    return run


@pytest.fixture(scope="module")
def messages(spark, awkward_dir):
    return load_table(spark, awkward_dir, "observation_feed").distinct()


@pytest.fixture(scope="module")
def histories(messages) -> list[list]:
    """Return the versions of each non-null key, ordered oldest to latest, with a parsed ``date`` column."""
    versions_by_key = defaultdict(list)
    for row in (
        messages.withColumn("date", parse_date(MEASUREMENT_DATE))
        .orderBy("sent_at", MESSAGE_ID)
        .collect()
    ):
        versions_by_key[row[KEY]].append(row)
    return [rows for key, rows in versions_by_key.items() if key is not None]


def test_keyed_table_upserts_and_deletes_idempotently(spark, any_size, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("k",))
    batches = [
        ({1: "a", 2: "b", None: "c"}, []),
        ({2: "B"}, [1, 2]),
        ({1: None}, [None]),
        ({}, [2]),
        ({3: "d"}, []),
    ]
    assert table.read() is None
    expected = {}
    for batch_id, (upserts, deleted_keys) in enumerate(batches):
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | upserts
        for _ in range(2):
            upserts_df = create_literal_df(spark, upserts.items(), "k int, v string")
            table.merge(
                batch_id,
                upserts_df,
                create_literal_df(spark, zip(deleted_keys), "k int"),
            )
        assert_same_rows(table.read(), expected.items())
    assert_same_rows(table.read(through=0), batches[0][0].items())


def test_compaction_does_not_rewrite_large_history(spark, as_if_large, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ("id",))
    for batch_id, keys_df in enumerate(
        [spark.range(100_000), *[spark.range(1).coalesce(1)] * 4]
    ):
        table.merge(batch_id, keys_df.selectExpr("id", f"{batch_id} AS v"))
    assert spark.read.parquet(*map(str, tmp_path.glob("*/rows"))).count() == 100_004
    assert_same_rows(table.read().groupBy("v").count(), [(0, 99_999), (4, 1)])


@pytest.mark.parametrize("job", [streams.stream_depths, streams.stream_lags])
def test_single_row_batch_avoids_full_history_scan(spark, tmp_path, job):
    def run_and_measure_bytes_read(n_messages: int, day: int) -> int:
        exprs = {
            MESSAGE_ID: f"xxhash64(id, {day})",
            "sent_at": f"'2023-01-{day}'",
            KEY: "id",
            MEASUREMENT_DATE: f"'2020-01-{day}'",
            **dict.fromkeys((STATION_CODE, *COORDINATE_COLUMNS), "id % 5000"),
            **dict.fromkeys((DEPTH, RAIN), "rand(0)"),
        }
        fields = (
            f"CAST({exprs.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in FEED_SCHEMA
        )
        spark.range(n_messages, numPartitions=1).selectExpr(*fields).write.parquet(
            f"{tmp_path}/landing", "append"
        )
        bytes_before = get_bytes_read(spark)
        job(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
        return get_bytes_read(spark) - bytes_before

    with session_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        initial_bytes = run_and_measure_bytes_read(300_000, 10)
        incremental_bytes = run_and_measure_bytes_read(1, 11)
    history_bytes = get_content_summary(spark, f"{tmp_path}/output/versions")["bytes"]
    assert initial_bytes > history_bytes > 4 * incremental_bytes


def test_retracted_depths_do_not_affect_mean(spark, tmp_path):
    defaults = {
        STATION_CODE: "a",
        MEASUREMENT_DATE: "2020-01-01",
        "sent_at": datetime(2023, 1, 1),
    }
    (tmp_path / "landing").mkdir()
    for batch_id, depths in enumerate(
        [{0: 0.001, 1: float("inf"), 2: 987654321.123}, {1: None, 2: 0.003}]
    ):
        rows = [
            defaults | {MESSAGE_ID: 10 * batch_id + key, KEY: key, DEPTH: depth}
            for key, depth in depths.items()
        ]
        pq.write_table(
            make_arrow_table(rows, FEED_SCHEMA),
            tmp_path / "landing" / f"{batch_id}.parquet",
        )
        streams.stream_depths(spark, f"{tmp_path}/landing", f"{tmp_path}/output")
    assert_same_rows(
        read_depth_means(spark, f"{tmp_path}/output"), [("a", 1, 3, 2, 0.002)]
    )


def test_weather_stream_reuses_fitted_means_on_restart(
    spark, awkward_dir, tmp_path, monkeypatch
):
    (tmp_path / "landing").mkdir()
    streams.stream_weather(
        spark,
        f"{tmp_path}/landing",
        get_table_location(awkward_dir),
        f"{tmp_path}/output",
    )
    monkeypatch.delattr(WeatherRepair, "fit")
    streams.stream_weather(
        spark, f"{tmp_path}/landing", f"{tmp_path}/absent", f"{tmp_path}/output"
    )


def test_csv_files_are_loaded_exactly_once(spark, awkward_dir, tmp_path):
    write_line_files(
        get_table_location(awkward_dir, "observation_lines"), tmp_path / "sent"
    )
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "output")
    landing_dir.mkdir()
    for path in sorted((tmp_path / "sent").iterdir()):
        (landing_dir / path.name).write_bytes(path.read_bytes())
        streams.stream_csv(spark, str(landing_dir), output_dir)
        delete_last_commit(output_dir)
    parsed = parse_lines(
        load_table(spark, awkward_dir, "observation_lines").drop("line_id"),
        OBSERVATION_SCHEMA,
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/observations").drop("batch_id"),
        parsed.accepted,
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/rejected").drop("batch_id"), parsed.rejected
    )
    valid_flags_by_file = defaultdict(list)
    for row in parsed.records.collect():
        valid_flags_by_file[row.file_name].append(row.is_usable)
    expected_counts = [
        (name, flags.count(True), flags.count(False))
        for name, flags in valid_flags_by_file.items()
    ]
    assert_same_rows(read_file_counts(spark, output_dir), expected_counts)


def test_upsert_keeps_latest_version_and_quarantines_null_keys(
    spark, run_interrupted, messages, histories
):
    output_dir = run_interrupted(streams.stream_upsert)
    columns = (*OBSERVATION_SCHEMA.names, MESSAGE_ID)
    expected = [
        (*(versions[-1][name] for name in columns), len(versions))
        for versions in histories
    ]
    assert_same_rows(current_table(spark, output_dir).read(), expected)
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/keyless").drop("batch_id"),
        messages.filter(f"{KEY} IS NULL"),
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_DEFAULTS)


def test_duplicate_messages_are_dropped_before_shuffle(spark, awkward_dir, tmp_path):
    feed = pq.read_table(get_table_location(awkward_dir, "observation_feed"))
    (tmp_path / "landing").mkdir()
    pq.write_table(feed.take([0] * 3000), tmp_path / "landing" / "flood.parquet")
    query = start_missing_value_monitor(
        read_feed_stream(spark, f"{tmp_path}/landing"), f"{tmp_path}/output"
    )
    query.awaitTermination()
    (dedupe_operator,) = (
        op for op in query.lastProgress.stateOperators if op.operatorName == "dedupe"
    )
    assert dedupe_operator.customMetrics["numDroppedDuplicateRows"] == 0
    assert {
        row.n_messages
        for row in daily_missing_counts_table(spark, f"{tmp_path}/output")
        .read()
        .collect()
    } == {1}


def test_monitor_counts_each_message_once(spark, run_interrupted, messages):
    output_dir = run_interrupted(streams.stream_gaps)
    null_flags = defaultdict(list)
    for row in messages.collect():
        for name in WEATHER:
            null_flags[row.sent_at.date(), name].append(row[name] is None)
    expected = [
        (*key, len(flags), sum(flags), fmean(flags))
        for key, flags in null_flags.items()
    ]
    assert_same_rows(daily_missing_counts_table(spark, output_dir).read(), expected)


def test_depth_means_use_only_latest_versions(spark, run_interrupted, histories):
    output_dir = run_interrupted(streams.stream_depths)
    depths_by_station_month = defaultdict(list)
    for *_, row in histories:
        if row[STATION_CODE] is not None and row.date:
            depths_by_station_month[row[STATION_CODE], row.date.month].append(
                row[DEPTH]
            )
    expected = []
    for key, depths in depths_by_station_month.items():
        non_null = [depth for depth in depths if depth is not None]
        expected.append(
            (*key, len(depths), len(non_null), fmean(non_null) if non_null else None)
        )
    assert_same_rows(read_depth_means(spark, output_dir), expected)


def test_lags_are_recomputed_for_late_and_corrected_measurements(
    spark, run_interrupted, histories
):
    output_dir = run_interrupted(streams.stream_lags)
    rows_by_location = defaultdict(lambda: [None, None])
    expected = []
    for row in sorted(
        (rows[-1] for rows in histories if rows[-1].date),
        key=lambda row: (row.date, row[KEY]),
    ):
        prev_rows = rows_by_location[tuple(row[name] for name in COORDINATE_COLUMNS)]
        lags = (
            prev_rows[-lag] and prev_rows[-lag][name]
            for name in (RAIN, MEAN_TEMPERATURE)
            for lag in (1, 2)
        )
        expected.append((row[KEY], *lags))
        prev_rows.append(row)
    assert_same_rows(lags_table(spark, output_dir).read(), expected)
