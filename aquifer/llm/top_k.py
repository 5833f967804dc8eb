"""Exact top-k search by integer inner product, using cover trees over both the queries and the data.

Both sides are split into blocks, and each block is indexed once. Query trees are hash-partitioned into
lanes and data trees into stripes. Each task keeps one lane in memory and streams one stripe through it,
so the kth-best scores from earlier trees prune later ones. The final merge needs only k rows per query
and stripe.
"""

import math
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, row_number, transform

from aquifer.functions.sql_text import quoted
from aquifer.llm.cover_tree import NO_SCORE, CoverTree, TopKSearch
from aquifer.llm.tasks import (
    Batches,
    map_batches,
    split_batches_by_key,
    choose_task_count,
)
from aquifer.sources.storage import checkpoint

BLOCK_ROWS = 5000
TREES_PER_LANE = 8
TREES_PER_STRIPE = 512

TREE_SCHEMA = pa.schema({"first_id": pa.int64(), "tree": pa.binary()})
NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize_vectors(
    vectors: DataFrame, scale: float, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` quantized as floor(scale * x), keeping rows whose components are all finite."""
    vectors_df = vectors.selectExpr(
        f"{quoted(id)} AS vec_id", f"CAST({quoted(vector)} AS array<double>) AS vector"
    )
    finite_df = vectors_df.filter("forall(vector, x -> abs(x) < double('Infinity'))")
    return finite_df.withColumn(
        "vector", transform("vector", lambda x: floor(x * float(scale)))
    )


def find_top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id: str = "vec_id",
    vector: str = "vector",
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to k best matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Vectors are integer arrays, and shorter ones are zero-padded. Ties are broken by the smaller id.
    A row is excluded if its id, vector or any component is null, or if its L2 norm reaches 2 ** 31.49,
    beyond which a score could overflow. Rows are deduplicated by id, keeping the lexicographically
    smallest vector.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    query_trees, data_trees = (
        _build_tree_index(df, id, vector, block_rows) for df in (queries, data)
    )
    n_lanes = max(1, math.ceil(query_trees.count() / TREES_PER_LANE))
    n_data_trees = data_trees.count()
    n_stripes = math.ceil(
        choose_task_count(data.sparkSession, n_lanes * n_data_trees, TREES_PER_STRIPE)
        / n_lanes
    )

    def assign_cells(
        trees: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        grid_exprs = (
            f"pmod(xxhash64(first_id), {n_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {n_replicas - 1})) AS {replica_col}",
        )
        return trees.selectExpr(*grid_exprs, "tree").selectExpr(
            f"int(lane * {n_stripes} + stripe) AS cell", "tree"
        )

    query_cells_df = assign_cells(
        query_trees, "lane", n_lanes, "stripe", n_stripes
    ).withColumn("is_data", lit(False))
    data_cells_df = assign_cells(
        data_trees, "stripe", n_stripes, "lane", n_lanes
    ).withColumn("is_data", lit(True))
    cells_df = (
        query_cells_df.union(data_cells_df)
        .repartitionById(n_lanes * n_stripes, "cell")
        .sortWithinPartitions("cell", "is_data")
    )
    candidates_df = map_batches(
        cells_df, partial(_search_cells, k, skip_own_id), NEIGHBOUR_SCHEMA
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _build_tree_index(
    vectors: DataFrame, id: str, vector: str, block_rows: int
) -> DataFrame:
    vectors_df = vectors.selectExpr(
        f"bigint({quoted(id)}) AS id",
        f"CAST({quoted(vector)} AS array<bigint>) AS vector",
    )
    valid_df = vectors_df.filter(
        "id IS NOT NULL AND aggregate(vector, 0D, (total, x) -> total + double(x) * x) < 9.1E18"
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return checkpoint(
        map_batches(deduplicated_df, partial(_build_trees, block_rows), TREE_SCHEMA)
    )


def _build_trees(block_rows: int, batches: Batches):
    for batch in batches:
        for start in range(0, len(batch), block_rows):
            block = batch.slice(start, block_rows)
            ids = block["id"].to_numpy()
            lengths = block["vector"].value_lengths().to_numpy()
            points = np.zeros((len(ids), lengths.max()), np.int64)
            points[np.arange(lengths.max()) < lengths[:, None]] = (
                block["vector"].flatten().to_numpy()
            )
            yield ids[:1], [CoverTree.build(ids, points).to_bytes()]


def _search_cells(k: int, skip_own_id: bool, batches: Batches):
    for _, cell_batches in groupby(
        split_batches_by_key(batches, "cell"), itemgetter(0)
    ):
        searches = []
        for _, batch in cell_batches:
            for is_data, serialized_tree in zip(
                batch["is_data"].to_pylist(), batch["tree"]
            ):
                tree = CoverTree.from_bytes(serialized_tree.as_py())
                if is_data:
                    for search in searches:
                        search.visit(tree)
                else:
                    searches.append(TopKSearch(tree, k, skip_own_id))
        for search in searches:
            is_found = search.scores != NO_SCORE
            yield np.repeat(search.queries.ids, is_found.sum(axis=1)), search.ids[
                is_found
            ], search.scores[is_found]
