"""Tests for profiles, quantiles, correlations and sketches against NumPy, pandas and hand-computed values."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from aquifer.operators.columns import (
    infer_column_roles,
    create_literal_df,
    numeric_columns,
)
from aquifer.operators.correlation import correlated_pairs, correlation_matrix
from aquifer.operators.frequencies import group_majority
from aquifer.operators.profile import (
    columns_with_gaps,
    profile_columns,
    rank_by_missing_count,
)
from aquifer.operators.quantiles import QUARTILES, describe, medians
from aquifer.operators.sketches import (
    approx_distinct_counts,
    approx_frequent_values,
    approx_quantiles,
)
from aquifer.plans import profiling
from aquifer.sources.tables import load_table
from tests.support import NAN, assert_same_rows, session_settings


def collect_correlations(df):
    return {
        (a, b): (n, r) for a, b, n, r in correlation_matrix(df, df.columns).collect()
    }


def assert_dominant_values_found(estimates_df, source_pdf):
    estimates = {(name, value): count for name, value, count in estimates_df.collect()}
    for name in source_pdf.select_dtypes(object):
        n_non_null = source_pdf[name].count()
        for value, n_rows in source_pdf[name].value_counts().items():
            estimate = estimates.pop((name, value), None)
            if estimate is None:
                assert n_rows < 0.01 * n_non_null
            else:
                assert (
                    n_rows >= 0.005 * n_non_null
                    and abs(estimate - n_rows) <= 0.005 * n_non_null
                )
    assert not estimates


def test_column_roles_are_inferred_from_types_unless_overridden(spark):
    df = create_literal_df(
        spark,
        [],
        "id bigint, p_depth float, flag int, p_name string, day date, label string",
    )
    assert infer_column_roles(df, ["id", "label"], categorical=["flag"]) == (
        ["p_depth"],
        ["flag", "p_name"],
    )
    assert numeric_columns(df, "p_") == ["p_depth"]


def test_median_interpolates_for_even_count(spark):
    df = create_literal_df(
        spark, [(n, None) for n in (1, 2, 3, 4, None)], "whole bigint, empty double"
    )
    assert medians(df, df.columns) == {"whole": 2.5}


@given(values=st.lists(st.integers(-40, 40) | st.just(0), min_size=30, max_size=120))
def test_describe_matches_numpy(spark, as_if_large, values):
    samples = np.array(values) / 8 + 1e6
    df = create_literal_df(
        spark, [(value,) for value in (*samples, None, NAN)], "x double"
    )
    expected = (
        len(samples),
        samples.mean(),
        samples.std(ddof=1),
        *np.quantile(samples, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_same_rows(describe(df, ["x"]), [("x", *expected)])


def test_describe_handles_constant_single_value_and_all_missing_columns(spark):
    rows = [(0.1, 5.0, None), (0.1, None, NAN), (0.1, None, None)]
    summary_df = describe(
        create_literal_df(spark, rows, "flat double, one double, none double"),
        ["flat", "one", "none"],
    )
    assert set(map(tuple, summary_df.collect())) == {
        ("flat", 3, 0.1, 0.0, *[0.1] * 5),
        ("one", 1, 5.0, None, *[5.0] * 5),
        ("none", 0, *[None] * 7),
    }


def test_profile_mode_breaks_ties_by_first_occurrence_and_may_be_null(spark):
    rows = [
        (1, "b", None),
        (2, "a", NAN),
        (3, "b", None),
        (4, "a", 2.0),
        (5, None, 4.0),
    ]
    profile_df = profile_columns(
        create_literal_df(spark, rows, "k bigint, text string, `x%.y` double"), "k"
    )
    assert_same_rows(
        profile_df,
        [
            ("k", 0, "bigint", 5, 0, 0.0, 3.0, 5.0, 1.0, 1.0, None, 20.0),
            ("text", 1, "string", 3, 1, 20.0, None, None, None, None, "b", 50.0),
            ("x%.y", 2, "double", 3, 3, 60.0, 3.0, 4.0, 2.0, None, None, 60.0),
        ],
    )
    ranked_df = rank_by_missing_count(profile_df, ["k", "x%.y"]).select(
        "column_name", "gap_rank"
    )
    assert list(map(tuple, ranked_df.collect())) == [("x%.y", 1), ("k", 2)]


def test_columns_with_missing_values_are_returned_in_schema_order(spark):
    df = create_literal_df(
        spark, [(1, None, "", NAN, None)], "a int, b int, c string, d double, e string"
    )
    assert [row.column_name for row in columns_with_gaps(df).collect()] == [
        "b",
        "d",
        "e",
    ]
    assert [row.column_name for row in columns_with_gaps(df, first=2).collect()] == [
        "b",
        "d",
    ]


def test_group_majority_requires_more_than_half(spark):
    flags = {
        "most": [1.0, 1.0, 0.0, NAN],
        "tie": [1.0, 0.0],
        "unknown": [None],
        None: [1.0],
    }
    df = create_literal_df(
        spark, [(k, flag) for k in flags for flag in flags[k]], "k string, flag double"
    )
    assert_same_rows(
        group_majority(df, ["k"], "flag"), [("most", 1), ("tie", 0), ("unknown", 0)]
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    rows = [
        (1.0, 1.0, 0.1),
        (2.0, 5.0, 0.1),
        (3.0, 4.0, 0.1),
        (None, 9.0, 7.3),
        (7.0, NAN, None),
    ]
    df = create_literal_df(spark, rows[::-1], "a double, b double, c double").coalesce(
        1
    )
    correlations = collect_correlations(df)
    assert (
        correlations["a", "b"]
        == correlations["b", "a"]
        == (3, pytest.approx(0.720577, abs=1e-6))
    )
    assert correlations["a", "c"] == (3, None)
    assert correlations["c", "c"] == (4, 1.0)
    correlated_df = correlated_pairs(correlation_matrix(df, df.columns), 0.8).select(
        "column_a", "column_b"
    )
    assert_same_rows(correlated_df, [("b", "c"), ("c", "b")])
    assert set(collect_correlations(df.limit(0)).values()) == {(0, None)}


def test_correlation_is_stable_across_batches_partitions_and_large_offsets(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=600)
    pdf = pd.DataFrame(
        {
            "offset": 1e9 + base,
            "trend": np.arange(600) + 100 * base,
            "outlier": np.where(np.arange(600) == 0, 1e12, -base),
            "flat": 0.1,
        }
    ).mask(rng.random((600, 4)) < 0.3)
    pdf.loc[0] = [np.nan, np.nan, 1e12, 0.1]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        correlations = collect_correlations(
            spark.createDataFrame(pa.Table.from_pandas(pdf)).coalesce(3)
        )
    expected = (pdf - pdf.median()).corr()
    for (a, b), (n_pairs, correlation) in correlations.items():
        assert n_pairs == (pdf[a].notna() & pdf[b].notna()).sum()
        assert correlation == (
            None if "flat" in (a, b) else pytest.approx(expected[a][b], abs=1e-7)
        )


def test_approx_distinct_counts_are_within_tolerance(spark, tables):
    pdf = load_table(spark, tables).toArrow().to_pandas()
    estimates = profiling.approx_distinct_counts(spark, tables).collect()
    assert sorted(row.column_name for row in estimates) == sorted(pdf.columns)
    for name, n_missing, estimate in estimates:
        exact_count = pdf[name].nunique(dropna=False)
        assert n_missing == pdf[name].isna().sum()
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_approx_quartiles_are_within_rank_error(spark, tables):
    pdf = load_table(spark, tables).toArrow().to_pandas()
    estimates = profiling.approx_quartiles(spark, tables).collect()
    assert len(estimates) == 40
    for name, n_non_null, *quantiles in estimates:
        non_null = pdf[name].dropna()
        assert n_non_null == len(non_null)
        if non_null.empty:
            assert quantiles == [None] * 5
            continue
        assert quantiles == sorted(quantiles) and (quantiles[0], quantiles[-1]) == (
            non_null.min(),
            non_null.max(),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quantiles[1:]):
            assert (non_null < estimate).sum() <= (probability + 0.001) * n_non_null + 1
            assert (non_null <= estimate).sum() >= (
                probability - 0.001
            ) * n_non_null - 1


def test_approx_frequent_values_finds_heavy_hitters(spark, tables):
    pdf = load_table(spark, tables).toArrow().to_pandas()
    assert_dominant_values_found(profiling.approx_frequent_values(spark, tables), pdf)


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    when_clauses = "WHEN id % 3 = 0 THEN 'hot' WHEN id < 3100 THEN 'early' WHEN id % 250 = 1 THEN 'rare'"
    df = spark.range(0, 200_000, numPartitions=6).selectExpr(
        f"CASE {when_clauses} ELSE string(id) END AS text"
    )
    pdf = df.toArrow().to_pandas()
    assert_dominant_values_found(approx_frequent_values(df, ["text"]), pdf)
    assert approx_distinct_counts(df).first().approx_distinct == pytest.approx(
        pdf.text.nunique(), rel=0.05
    )


def test_quantile_sketches_stay_accurate_when_merged(spark):
    n_rows = 2_000_000
    estimates = approx_quantiles(
        spark.range(0, n_rows, numPartitions=24), ["id"]
    ).first()
    for name, probability in QUARTILES.items():
        assert abs(estimates[name] - probability * n_rows) <= 0.001 * n_rows
