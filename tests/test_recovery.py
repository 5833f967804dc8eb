"""Tests that query results are unchanged after executor loss."""

import pytest

from aquifer.plans import encoding, profiling, rows, stations, time_series
from tests.support import assert_same_rows, simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [
        encoding.factorize_stations,
        profiling.describe_numeric,
        rows.stratified_folds,
        stations.station_observation_counts,
        time_series.lag_backfill_whole_table,
    ],
)
def test_recomputation_after_executor_loss_is_deterministic(
    spark, awkward_dir, as_if_large, query
):
    result_df = query(spark, awkward_dir)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
