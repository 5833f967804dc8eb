"""Tests that samples, splits and folds are exactly sized, uniform, and independent of input partitioning."""

import math

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc

from aquifer.operators import sampling
from aquifer.operators.columns import create_literal_df
from aquifer.plans import rows as queries
from aquifer.schema import KEY, LABEL, STATION_CODE
from aquifer.sources.tables import load_table
from tests.support import assert_same_rows, column

KEY_SETS = st.sets(
    st.integers(-(2**63), 2**63 - 1) | st.integers(0, 50), min_size=12, max_size=60
)


def make_keys_df(spark, keys):
    return create_literal_df(spark, [(key,) for key in keys], f"{KEY} bigint")


def to_indexed_pandas(df):
    return df.toArrow().to_pandas().set_index(KEY).sort_index()


def assert_unbiased_sample(is_sampled, group_masks):
    """Assert that each group's sampled count is within five binomial standard deviations of its expected value."""
    fraction = is_sampled.mean()
    for mask in group_masks:
        size = mask.sum()
        assert abs(is_sampled[mask].sum() - fraction * size) <= 5 * math.sqrt(
            size * fraction * (1 - fraction)
        )


def make_decile_masks(n_rows):
    return [np.arange(n_rows) * 10 // n_rows == decile for decile in range(10)]


@given(keys=KEY_SETS, size=st.integers(0, 14))
def test_head_limits_by_row_count_not_key_value(spark, keys, size):
    assert (
        column(sampling.head(make_keys_df(spark, keys), size, KEY), KEY)
        == sorted(keys)[:size]
    )


@pytest.mark.parametrize("number", [0, 1, 2, 3])
def test_get_chunk_is_consistent_with_chunk_numbering(spark, number):
    keys = [i**3 for i in range(25)]
    chunk_df = sampling.with_chunks(make_keys_df(spark, keys), 10, KEY).where(
        col("chunk_number") == number
    )
    expected = keys[10 * number : 10 * number + 10]
    assert (
        column(sampling.get_chunk(make_keys_df(spark, keys), number, 10, KEY), KEY)
        == expected
    )
    assert column(chunk_df, "chunk_position") == list(range(len(expected)))


@pytest.mark.parametrize(
    ("n_rows", "n_held_out"), [(0, 0), (1, 1), (5, 1), (11, 3), (15, 3), (35, 7)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, n_rows, n_held_out):
    df = make_keys_df(spark, range(n_rows))
    assert df.where(sampling.holdout_predicate(df, KEY)).count() == n_held_out


def test_sampling_depends_on_seed_not_partitioning(spark, any_size):
    source_df = spark.range(300).selectExpr(f"id AS {KEY}", "id % 4 AS label")
    samplers = [
        lambda df, seed: sampling.sample_exact(df, 40, KEY, seed),
        lambda df, seed: df.where(sampling.holdout_predicate(df, KEY, seed=seed)),
        lambda df, seed: sampling.with_shuffled_position(df, "position", KEY, seed),
        lambda df, seed: sampling.with_stratified_fold(
            df, "fold", KEY, "label", seed=seed
        ),
    ]
    for sampler in samplers:
        baseline = sampler(source_df, 1).collect()
        assert_same_rows(
            sampler(source_df.repartition(5).sortWithinPartitions(desc(KEY)), 1),
            baseline,
        )
        assert set(sampler(source_df, 2).collect()) != set(baseline)


def test_samples_are_exact_and_uniform(spark, tables):
    source = to_indexed_pandas(load_table(spark, tables))
    samples = to_indexed_pandas(queries.sample_exact(spark, tables))
    station_codes = source[STATION_CODE]
    for size in (queries.TRAINING_ROWS, queries.SMALL_SAMPLE_ROWS):
        sample = samples[samples.sample_size == size]
        assert len(sample) == min(size, len(source)) and sample.index.is_unique
        assert list(sample.label) == list(source[LABEL][sample.index])
        assert_unbiased_sample(
            source.index.isin(sample.index),
            [*make_decile_masks(len(source)), station_codes == station_codes.mode()[0]],
        )


def test_shuffle_is_permutation_uncorrelated_with_file_order(spark, tables):
    positions = to_indexed_pandas(queries.shuffle_rows(spark, tables)).shuffled_position
    n_rows = load_table(spark, tables).count()
    assert sorted(positions) == list(range(n_rows))
    assert abs(np.corrcoef(positions, np.arange(n_rows))[0, 1]) <= 5 / math.sqrt(n_rows)


def test_split_is_exact_and_uniform(spark, tables):
    labels = to_indexed_pandas(load_table(spark, tables))[LABEL].dropna()
    split = to_indexed_pandas(queries.train_validation_split(spark, tables))
    is_held_out = (split.split_name == "validation").to_numpy()
    assert split.label.to_dict() == labels.to_dict() and set(split.split_name) == {
        "train",
        "validation",
    }
    assert is_held_out.sum() == -(-len(labels) // 5)
    assert_unbiased_sample(
        is_held_out,
        [*make_decile_masks(len(labels)), *(labels == label for label in set(labels))],
    )


def test_folds_are_balanced_per_label_and_overall(spark, tables):
    labels = to_indexed_pandas(load_table(spark, tables))[LABEL].dropna()
    folds = to_indexed_pandas(queries.stratified_folds(spark, tables))
    assert folds.label.to_dict() == labels.to_dict()
    for subset in [folds, *(group for _, group in folds.groupby("label"))]:
        fold_sizes = np.bincount(subset.fold, minlength=3)
        assert len(fold_sizes) == 3 and np.ptp(fold_sizes) <= 1


def test_rare_labels_are_distributed_across_folds(spark):
    df = spark.range(9).selectExpr(f"id AS {KEY}", "id AS label")
    assert sorted(
        column(sampling.with_stratified_fold(df, "fold", KEY, "label"), "fold")
    ) == sorted([0, 1, 2] * 3)
