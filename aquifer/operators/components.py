"""Connected components of identifiers linked by shared attributes.

Implements randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). In each iteration every node picks the neighbour with the smallest hash as its parent,
which shrinks the graph by a constant factor, so even a long chain takes a logarithmic number of iterations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from aquifer.operators.filters import all_not_null
from aquifer.operators.joins import LookupTable
from aquifer.sources.storage import checkpoint


def with_connected_component(
    pairs: DataFrame, node_col: str, link_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add each node's component representative, where nodes with equal ``link_cols`` values are connected.

    ``pairs`` holds distinct (node, link) rows and is read several times. Links containing a null create
    no edges. Each node is connected only to the smallest node with the same link, so a link shared by
    m nodes produces O(m) edges rather than O(m^2).
    """
    linked = pairs.filter(all_not_null(link_cols))
    anchors = linked.groupBy(*link_cols).agg(
        F.min(node_col).alias("_anchor"), count("*").alias("_n_nodes")
    )
    edges = LookupTable.build(anchors.filter("_n_nodes > 1")).attach(
        linked, link_cols, "inner"
    )
    roots = _find_roots(
        edges.select(col(node_col).alias("a"), col("_anchor").alias("b"))
    )
    joined = roots.renamed({"node": node_col, "parent": output_col}).attach(
        pairs, [node_col]
    )
    return joined.withColumn(output_col, coalesce(output_col, node_col))


def _find_roots(edges: DataFrame, depth: int = 0) -> LookupTable:
    """Map each ``node`` in the edge list (a, b) to its component's root, returned as ``parent``."""
    edges = checkpoint(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    min_endpoint_sql = f"least(struct(xxhash64({depth}, a), a AS id), struct(xxhash64({depth}, b), b AS id))"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_endpoint_sql} AS best"
    )
    parents = LookupTable.build(
        endpoints.groupBy("node").agg(expr("min(best).id AS parent"))
    )
    for endpoint in "ab":
        edges = parents.renamed(
            {"node": endpoint, "parent": f"parent_{endpoint}"}
        ).attach(edges, [endpoint])
    contracted = edges.selectExpr("parent_a AS a", "parent_b AS b")
    if contracted.filter("a != b").isEmpty():
        return parents
    parent_roots = _find_roots(contracted, depth + 1).renamed(
        {"node": "parent", "parent": "root"}
    )
    joined = parent_roots.attach(parents.table, ["parent"])
    return LookupTable.build(
        joined.selectExpr("node", "coalesce(root, parent) AS parent")
    )
