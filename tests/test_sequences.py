"""Tests for order-dependent operators against Python reference implementations, with and without split groups."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from aquifer.operators.columns import create_literal_df
from aquifer.operators.segments import IN_SPLIT_GROUP, SEGMENT, RangeSegmenter
from aquifer.operators.sequences import (
    backfill,
    with_count_rank,
    with_lags,
    with_row_index,
    with_exclusive_cumsum,
)
from aquifer.settings import SEGMENT_ROWS
from tests.support import (
    NAN,
    assert_same_rows,
    column,
    get_physical_plan,
    session_settings,
)

READINGS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", None]),
        st.sampled_from([None, None, NAN, 1.0, 2.0, 3.0]),
    ),
    min_size=40,
    max_size=90,
)


def make_readings_df(spark, readings):
    """Build a shuffled DataFrame of (station, value) readings with non-contiguous keys that follow list order."""
    rows = [(7 * i - 20, *reading) for i, reading in enumerate(readings)]
    random.Random(0).shuffle(rows)
    return create_literal_df(spark, rows, "row_index bigint, station string, x double")


def reference_lag(readings, lag):
    history, lags = defaultdict(list), []
    for station, value in readings:
        lags.append(history[station][-lag] if len(history[station]) >= lag else None)
        history[station].append(None if value is NAN else value)
    return lags


def reference_backfill(groups, values):
    def next_valid_value(i):
        remaining = zip(groups[i:], values[i:])
        return next(
            (v for g, v in remaining if g == groups[i] and v not in (None, NAN)), None
        )

    return [next_valid_value(i) for i in range(len(values))]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        ("none", [None, None, 1, 10]),
        ("group", [1, 10, 1, 10]),
        ("table", [1, 1, 1, 10]),
    ],
)
def test_lag_fill_modes(spark, fill, expected):
    df = make_readings_df(spark, [("A", 1.0), ("B", 10.0), ("A", 2.0), ("B", 20.0)])
    lagged_df = with_lags(df, ["x"], 1, ["row_index"], ["station"], fill)
    assert lagged_df.columns == [*df.columns, "previous_x_1"]
    assert column(lagged_df, "previous_x_1") == expected


@pytest.mark.parametrize("fill", ["none", "group", "table"])
@given(readings=READINGS)
def test_lags_span_multiple_segments(spark, as_if_large, fill, readings):
    lagged_df = with_lags(
        make_readings_df(spark, readings), ["x"], 5, ["row_index"], ["station"], fill
    )
    rows = sorted(lagged_df.collect())
    for lag in (1, 5):
        expected = reference_lag(readings, lag)
        if fill != "none":
            expected = reference_backfill(
                [station if fill == "group" else 0 for station, _ in readings], expected
            )
        assert [row[f"previous_x_{lag}"] for row in rows] == expected


@given(readings=READINGS)
def test_backfill_is_partitioned_by_station(spark, as_if_large, readings):
    filled_df = backfill(
        make_readings_df(spark, readings), ["x"], ["row_index"], ["station"]
    )
    assert column(filled_df, "x") == reference_backfill(*zip(*readings))


def test_backfill_spans_multiple_all_null_segments(spark, any_size):
    readings = [(None, None)] * 50 + [(None, 4.0)] + [(None, None)] * 20
    assert column(
        backfill(make_readings_df(spark, readings), ["x"], ["row_index"], ["station"]),
        "x",
    ) == ([4.0] * 51 + [None] * 20)


def test_row_index_is_contiguous(spark, any_size):
    df = make_readings_df(spark, [("hot" if i % 3 else None, 0.0) for i in range(100)])
    assert column(with_row_index(df, "n", ["row_index"]), "n") == list(range(100))
    expected_per_station = [i - i // 3 - 1 if i % 3 else i // 3 for i in range(100)]
    assert (
        column(with_row_index(df, "n", ["row_index"], ["station"]), "n")
        == expected_per_station
    )
    assert with_row_index(df.limit(0), "n", ["row_index"]).count() == 0


def test_sort_key_can_have_higher_precision_than_segment_boundaries(spark, as_if_large):
    rows = [
        (datetime(2020, 1, 1) + timedelta(microseconds=70 * i), i) for i in range(60)
    ]
    df = create_literal_df(spark, rows, "moment timestamp_ntz, weight int")
    cumsum_df = with_exclusive_cumsum(df, "total", "weight", ["moment"])
    assert column(cumsum_df, "total", "moment") == [sum(range(i)) for i in range(60)]
    lagged_df = with_lags(df, ["weight"], 1, ["moment"])
    assert column(lagged_df, "previous_weight_1", "moment") == [None, *range(59)]


def test_tied_counts_have_same_rank(spark, any_size):
    counts_df = create_literal_df(
        spark, [("a", 5), ("a", 5), ("a", 2), ("b", 1)], "kind string, n bigint"
    )
    ranked_df = with_count_rank(counts_df, "rank", "n", ["kind"], total="total")
    assert_same_rows(
        ranked_df, [("a", 5, 1, 12), ("a", 5, 1, 12), ("a", 2, 3, 12), ("b", 1, 1, 1)]
    )


def test_only_skewed_group_is_split_into_balanced_segments(spark):
    skewed_df = spark.range(90_000).withColumn(
        "station", expr("if(id < 30000, -1, id % 200)")
    )
    with session_settings(spark, {SEGMENT_ROWS.key: "1000"}):
        segmenter = RangeSegmenter.plan(skewed_df, ["id"], ["station"])
    segment_sizes = (
        segmenter.assign(skewed_df)
        .groupBy("station", SEGMENT, IN_SPLIT_GROUP)
        .count()
        .collect()
    )
    segments_per_station = Counter(row.station for row in segment_sizes)
    assert max(row["count"] for row in segment_sizes) < 2000
    assert [
        station
        for station, n_segments in segments_per_station.items()
        if n_segments > 1
    ] == [-1]
    assert {row.station for row in segment_sizes if row[IN_SPLIT_GROUP]} == {-1}


@pytest.mark.parametrize("fill", ["group", "table"])
def test_skewed_station_lags_are_computed_once_before_backfill(
    spark, as_if_large, checkpointed_plans, fill
):
    df = make_readings_df(
        spark, [("hot" if i % 3 else None, float(i)) for i in range(100)]
    )
    final_plan = get_physical_plan(
        with_lags(df, ["x"], 1, ["row_index"], ["station"], fill)
    )
    assert sum(plan.count("lead(") for plan in [*checkpointed_plans, final_plan]) == 1


def test_rejects_unknown_fill_mode(spark):
    with pytest.raises(ValueError, match="forward"):
        with_lags(make_readings_df(spark, []), ["x"], 1, ["row_index"], fill="forward")
