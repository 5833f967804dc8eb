"""Connected components of a graph with 64-bit node ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from aquifer.llm.tasks import Batches, map_batches
from aquifer.operators.joins import LookupTable
from aquifer.settings import Setting
from aquifer.sources.storage import checkpoint

# The graph is contracted until it has at most this many edges, few enough to process in a single task.
MAX_EDGES_PER_TASK = Setting("spark.aquifer.llm.taskEdges", 500_000)

ROOT_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64()})


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (left, right) pair in place. ``roots`` maps each element to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_connected_components(edges: DataFrame, depth: int = 0) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to the ``root`` of its component, ignoring self-loops.

    In each pass, every node takes the node with the lowest hash among itself and its neighbours as its
    parent. This contracts the graph by a constant factor, so even a long chain takes O(log n) passes.
    """
    edges = checkpoint(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= MAX_EDGES_PER_TASK.read(edges.sparkSession):
        return map_batches(edges.repartition(1), _find_local_components, ROOT_SCHEMA)
    min_hash_endpoint = f"least(struct(xxhash64({depth}, a), a AS id), struct(xxhash64({depth}, b), b AS id))"
    endpoints_df = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_endpoint} AS best"
    )
    parents = LookupTable.build(
        endpoints_df.groupBy("node").agg(expr("min(best).id AS parent"))
    )
    for endpoint in "ab":
        edges = parents.renamed(
            {"node": endpoint, "parent": f"parent_{endpoint}"}
        ).attach(edges, [endpoint])
    roots = LookupTable.build(
        find_connected_components(
            edges.selectExpr("parent_a AS a", "parent_b AS b"), depth + 1
        )
    )
    joined_df = roots.renamed({"node": "parent"}).attach(parents.table, ["parent"])
    return joined_df.selectExpr("node", "coalesce(root, parent) AS root")


def _find_local_components(batches: Batches):
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *([batch["a"], batch["b"]] for batch in batches)]
    )
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    union_sets(roots, *node_indices.reshape(endpoints.shape))
    yield nodes, nodes[roots]
