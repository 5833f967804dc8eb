"""Batch inference for saved MLlib tree ensembles, using a flat array representation.

As objects, a fully grown forest takes hundreds of megabytes, which every task would deserialize again. As
arrays it takes a fraction of that, is broadcast once, and scores a whole Arrow batch at a time.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, unwrap_udt

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PACKED_TREE_SCHEMA = "tree int, feature binary, threshold binary, children binary, shares binary, n_classes int"

# Approximate number of values per block when densifying sparse vectors.
BLOCK_CELLS = 2**22

# Number of tree levels to traverse before dropping rows that have reached a leaf from the active set.
LEVELS_PER_PASS = 4


class Tree(NamedTuple):
    """A decision tree stored as flat arrays, with parents ordered before their children.

    Node n routes a row to ``children[2 * n]``, or to ``children[2 * n + 1]`` if its feature exceeds the threshold.
    A leaf is its own child, and its ``threshold`` holds the row index of its prediction in ``shares``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    shares: np.ndarray

    def votes(self, columns: np.ndarray) -> np.ndarray:
        """Return the class probabilities of the leaf each row reaches, given a feature-major matrix.

        This layout improves memory locality for rows in the same node. Indices are always in bounds;
        ``mode="wrap"`` is used only because it is the fastest mode of ``take``.
        """
        n_rows = columns.shape[1]
        take = partial(np.ndarray.take, mode="wrap")
        offsets = self.feature.astype(np.intp) * n_rows
        children = self.children.astype(np.intp)
        leaves = np.empty(n_rows, np.intp)
        rows = np.arange(n_rows)
        nodes = np.zeros(n_rows, np.intp)
        while rows.size:
            for _ in range(LEVELS_PER_PASS):
                goes_right = take(columns, take(offsets, nodes) + rows) > take(
                    self.threshold, nodes
                )
                nodes = take(children, nodes + nodes + goes_right)
            leaves[rows] = nodes
            active = np.flatnonzero(take(children, nodes + nodes) != nodes)
            rows = take(rows, active)
            nodes = take(nodes, active)
        return self.shares.take(self.threshold.take(leaves).astype(np.intp), axis=0)

    def votes_by_masks(
        self, split_mask: Callable[[int, float], np.ndarray], n_rows: int
    ) -> np.ndarray:
        """Compute the same result as :meth:`votes` using per-node bitmasks, which is faster for shallow trees.

        ``split_mask`` returns a packed bitmask of the rows in which a feature exceeds a threshold.
        """
        features = self.feature.tolist()
        thresholds = self.threshold.tolist()
        children = self.children.tolist()
        masks = np.full((len(features), (n_rows + 7) // 8), 255, np.uint8)
        is_leaf = self.children[::2] == np.arange(len(features))
        for node in np.flatnonzero(~is_leaf).tolist():
            parent = masks[node]
            left = masks[children[2 * node]]
            right = masks[children[2 * node + 1]]
            np.bitwise_and(
                parent, split_mask(features[node], thresholds[node]), out=right
            )
            np.bitwise_xor(parent, right, out=left)
        masks = masks[is_leaf]
        leaf_ids = self.threshold[is_leaf].astype(np.intp)
        indices = np.zeros(n_rows, np.min_scalar_type(len(self.shares)))
        for bit in reversed(range((len(self.shares) - 1).bit_length())):
            indices += indices + np.unpackbits(
                np.bitwise_or.reduce(masks[leaf_ids >> bit & 1 == 1]), count=n_rows
            )
        return self.shares.take(indices, axis=0)


def broadcast_trees(saved_nodes: DataFrame, margin: Column | None = None) -> Broadcast:
    """Pack each tree in a saved model's node table on the executors, and broadcast the resulting list.

    Each leaf predicts its ``margin`` if one is given, otherwise its class probabilities.
    """
    nodes = saved_nodes.withColumn(
        "votes", col("nodeData.impurityStats") if margin is None else F.array(margin)
    )
    nodes = nodes.selectExpr(
        "treeID AS tree",
        "votes",
        *(f"nodeData.{name}" for name in ("id", "leftChild", "rightChild")),
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
    )
    as_shares = margin is None
    packed = nodes.groupBy("tree").applyInArrow(
        lambda tree: _pack_nodes(tree, as_shares), PACKED_TREE_SCHEMA
    )
    return broadcast_packed(packed)


def broadcast_packed(packed: DataFrame) -> Broadcast:
    """Collect the trees from a DataFrame matching ``PACKED_TREE_SCHEMA`` and broadcast them as a list.

    Each :class:`Tree` is sent as a plain tuple, because executors would have to import any class in a broadcast.
    """
    trees = [
        (
            np.frombuffer(row.feature, np.int32),
            np.frombuffer(row.threshold),
            np.frombuffer(row.children, np.int32),
            np.frombuffer(row.shares).reshape(-1, row.n_classes),
        )
        for row in sorted(packed.select("tree", *Tree._fields, "n_classes").collect())
    ]
    return packed.sparkSession.sparkContext.broadcast(trees)


def pack_tree(
    tree_id: int,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    votes: np.ndarray,
    as_shares: bool,
) -> pa.Table:
    """Serialize per-node arrays into one ``PACKED_TREE_SCHEMA`` row. A negative ``left`` child marks a leaf."""
    is_leaf, threshold = left < 0, threshold.copy()
    votes = votes[is_leaf]
    if as_shares:
        votes = votes / np.maximum(votes.sum(axis=1, keepdims=True), 1)
    order = np.lexsort(votes.T[::-1])
    is_new = np.append(True, (votes[order[1:]] != votes[order[:-1]]).any(axis=1))
    threshold[np.flatnonzero(is_leaf)[order]] = is_new.cumsum() - 1
    children = np.column_stack(
        [np.where(is_leaf, np.arange(len(left)), side) for side in (left, right)]
    )
    tree = Tree(
        feature.astype(np.int32),
        threshold,
        children.astype(np.int32),
        votes[order[is_new]],
    )
    arrays = {name: [array.tobytes()] for name, array in zip(Tree._fields, tree)}
    return pa.table(
        {"tree": np.int32([tree_id]), **arrays, "n_classes": np.int32([votes.shape[1]])}
    )


def predict_by_vote(
    vectors: str, subforests: Sequence[Broadcast], cuts: Sequence[int]
) -> Column:
    """For each n in ``cuts``, predict by soft voting over the first n subforests. Ties go to the lowest class code."""

    def predict_block(block: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(block.T)
        totals = accumulate(
            sum(Tree(*tree).votes(columns) for tree in subforest.value)
            for subforest in subforests
        )
        predictions = [total.argmax(axis=1) for total in totals]
        return np.column_stack([predictions[cut - 1] for cut in cuts])

    return _classify_in_blocks(vectors, predict_block)


def predict_by_margin(
    vectors: str, trees_by_class: Sequence[Broadcast], cuts: Sequence[int]
) -> Column:
    """For each n in ``cuts``, predict the class with the largest margin after n trees. Ties go to the lowest code."""

    def predict_block(block: np.ndarray) -> np.ndarray:
        columns = np.ascontiguousarray(block.T)
        margins = []
        split_mask = cache(
            lambda feature, threshold: np.packbits(columns[feature] > threshold)
        )
        for trees in trees_by_class:
            totals = accumulate(
                Tree(*tree).votes_by_masks(split_mask, len(block))
                for tree in trees.value
            )
            staged_margins = {
                n_trees: total
                for n_trees, total in enumerate(totals, 1)
                if n_trees in cuts
            }
            margins.append(np.column_stack([staged_margins[cut] for cut in cuts]))
        return np.argmax(margins, axis=0)

    return _classify_in_blocks(vectors, predict_block)


def _classify_in_blocks(
    vectors: str, classify: Callable[[np.ndarray], np.ndarray]
) -> Column:
    @arrow_udf("array<int>")
    def predict(size: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        codes = np.concatenate(
            [classify(block) for block in _iter_dense_blocks(size, indices, values)]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32), codes.ravel()
        )

    vector_struct = unwrap_udt(vectors)
    return predict(
        vector_struct["size"], vector_struct["indices"], vector_struct["values"]
    )


def _pack_nodes(nodes: pa.Table, as_shares: bool) -> pa.Table:
    nodes = nodes.sort_by("id")
    splits = (
        nodes[name].to_numpy()
        for name in ("feature", "threshold", "leftChild", "rightChild")
    )
    votes = np.asarray(nodes["votes"].combine_chunks().flatten()).reshape(
        len(nodes), -1
    )
    return pack_tree(nodes["tree"][0].as_py(), *splits, votes, as_shares)


def _iter_dense_blocks(
    size: pa.Array, indices: pa.Array, values: pa.Array
) -> Iterator[np.ndarray]:
    """Yield dense blocks of consecutive rows from unwrapped vectors, which must be all dense or all sparse."""
    if (n_features := size[0].as_py()) is None:
        yield np.asarray(values.flatten()).reshape(len(values), -1)
        return
    block_rows = max(BLOCK_CELLS // n_features, 1)
    for start in range(0, len(values), block_rows):
        block_indices = indices.slice(start, block_rows)
        block_values = values.slice(start, block_rows)
        block = np.zeros((len(block_values), n_features))
        rows = np.repeat(
            np.arange(len(block_values)), np.asarray(block_values.value_lengths())
        )
        block[rows, np.asarray(block_indices.flatten())] = np.asarray(
            block_values.flatten()
        )
        yield block
