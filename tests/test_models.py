"""Tests for model training, tuning, persistence and scoring, using small forests to keep them fast."""

from dataclasses import replace

import pytest
from aquifer.ml.datasets import TARGET, TrainingSet
from aquifer.ml.forest import Forest
from aquifer.schema import KEY, LABEL, MEASUREMENT_DATE, SCORING_SCHEMA, STATION_CODE
from aquifer.settings import TRAINING_ROWS
from tests.support import (
    column,
)

SMALL_FOREST = Forest(n_trees=10, max_depth=6)


def test_trees_are_fully_grown_on_large_training_sets(spark):
    noise_exprs = (f"hash(id, {i}) AS noise_{i}" for i in range(9))
    df = spark.range(20_000).selectExpr(
        f"id AS {KEY}", *noise_exprs, f"pmod(hash(id), 8) AS {TARGET}"
    )
    training_set = TrainingSet.build(df, 8)
    (subforest,) = Forest(n_trees=1).fit(training_set).groves
    assert (
        training_set.vectors.count() == 20_000
        and subforest.getMinInstancesPerNode() == 1
    )
    assert (subforest.totalNumNodes + 1) // 2 > 8192
