"""Tests for lookup joins, feature block joins, upserts and connected components."""

import random
from itertools import permutations

import pytest
from pyspark.sql.functions import collect_set, spark_partition_id

from aquifer.operators.columns import create_literal_df
from aquifer.operators.components import with_connected_component
from aquifer.operators.joins import (
    LookupTable,
    lookup_with_default,
    join_feature_blocks,
)
from aquifer.operators.versions import upsert
from aquifer.settings import BROADCAST_BYTES
from tests.support import assert_same_rows, session_settings


def test_lookup_defaults_unmatched_keys_and_preserves_null_values(spark, any_size):
    df = create_literal_df(
        spark, [("a", 1), ("a", 1), ("a", 2), ("b", 1), (None, 1)], "k1 string, k2 int"
    )
    lookup_df = create_literal_df(
        spark, [("a", 1, 10), ("a", 2, None), (None, 1, 99)], "k1 string, k2 int, v int"
    )
    assert_same_rows(
        lookup_with_default(df, lookup_df, ["k1", "k2"], {"v": -1}),
        [("a", 1, 10), ("a", 1, 10), ("a", 2, None), ("b", 1, -1), (None, 1, -1)],
    )


def test_string_length_counts_towards_broadcast_threshold(spark):
    with session_settings(spark, {BROADCAST_BYTES.key: "10000"}):
        assert LookupTable.build(
            spark.range(10).selectExpr("id", "'short' AS text")
        ).is_small
        assert not LookupTable.build(
            spark.range(10).selectExpr("id", "repeat('x', 2000) AS text")
        ).is_small


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_does_not_cause_partition_skew(spark, as_if_large, hot_key):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS k"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = LookupTable.build(
            spark.range(30_000).selectExpr("id AS k", "-id AS v")
        ).attach(skewed_df, ["k"])
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert joined_df.filter("NOT v <=> -k").isEmpty()
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 5000


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(2, 2, 2, 2)]),
        ("left", [(1, 1, None, None), (2, 2, 2, 2)]),
        (
            "outer",
            [(1, 1, None, None), (2, 2, 2, 2), (3, None, 3, 3), (4, None, None, 4)],
        ),
    ],
)
def test_feature_block_join_types(spark, how, expected):
    keys_by_block = {"a": [1, 2], "b": [2, 3], "c": [2, 3, 4]}
    blocks = [
        create_literal_df(spark, zip(keys, keys), f"k int, {name} int")
        for name, keys in keys_by_block.items()
    ]
    assert_same_rows(join_feature_blocks(blocks, "k", how), expected)


def test_feature_block_join_rejects_duplicate_columns(spark):
    blocks = [
        spark.range(1).selectExpr("id", f"1 AS {name}") for name in ("depth", "DEPTH")
    ]
    with pytest.raises(ValueError, match="more than one block: depth"):
        join_feature_blocks(blocks, "id")


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_upsert_is_order_independent_and_idempotent(spark, order):
    batches = [
        [(1, "old", 1, 9), (None, "keyless", 1, 1)],
        [(1, "tied", 2, 3), (3, "new", 1, 2)],
        [(1, None, 2, 4)],
    ]
    target_df = create_literal_df(
        spark, [(1, "stored"), (2, "untouched")], "k int, v string"
    )
    for batch_index in (*order, order[0]):
        updates_df = create_literal_df(
            spark, batches[batch_index], "k int, v string, sent int, id int"
        )
        merged_df = upsert(target_df, updates_df, "k", ["sent", "id"])
        target_df = create_literal_df(
            spark, merged_df.collect(), merged_df.schema.toDDL()
        )
    assert_same_rows(
        target_df, [(1, None, 2, 4), (2, "untouched", None, None), (3, "new", 1, 2)]
    )


def collect_components(spark, edges):
    edges_df = create_literal_df(spark, edges, "node int, link int")
    components_df = (
        with_connected_component(edges_df, "node", ["link"], "root")
        .groupBy("root")
        .agg(collect_set("node"))
    )
    return {frozenset(nodes) for _, nodes in components_df.collect()}


def test_long_chain_forms_single_component(spark):
    chain = [(node, link) for node in range(300) for link in (node, node + 1)]
    expected = {frozenset(range(300)), frozenset([500]), frozenset([501])}
    assert collect_components(spark, [*chain, (500, None), (501, None)]) == expected


def test_components_match_reference_implementation(spark):
    rng = random.Random(3)
    edges = {(rng.randrange(120), rng.randrange(150)) for _ in range(140)}
    components = {frozenset([node]) for node, _ in edges}
    for link in range(150):
        linked = {
            component
            for component in components
            if any((node, link) in edges for node in component)
        }
        components = components - linked | {frozenset().union(*linked)}
    assert collect_components(spark, edges) == components - {frozenset()}
    assert collect_components(spark, []) == set()
