"""Train the trees of a random forest in parallel, one tree per group of a Spark job.

MLlib shuffles a histogram for every node and builds that node on the driver, which dominates the cost of
a forest with millions of nodes. When the training data, at one byte per value, is small enough to broadcast,
the trees are distributed across the executors instead. The algorithm matches MLlib's: 32 equal-frequency bins,
Poisson bootstrap weights, and the best Gini split among sqrt(n_features) candidate features.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    posexplode,
)

from aquifer.ml.trees import PACKED_TREE_SCHEMA, pack_tree
from aquifer.sources.storage import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32

# Per-task limit on the number of binned values, and on the number of histogram entries.
TASK_CELLS = 2**24

# Impurity decreases below this threshold are treated as rounding error.
MIN_GAIN = 1e-12

FITTED_TREE_SCHEMA = f"{PACKED_TREE_SCHEMA}, counts binary, importances array<double>"

NODE_SCHEMA = "tree int, id int, feature int, threshold double, left_child int, counts array<double>, gain double"


@dataclass(frozen=True)
class BinnedRows:
    """Binned data in ``blocks`` of consecutive rows. A value's bin is how many of its feature's ``cuts`` it exceeds."""

    blocks: DataFrame
    cuts: np.ndarray
    n_classes: int

    @classmethod
    def of(
        cls, vectors: DataFrame, features_col: str, target_col: str, n_classes: int
    ) -> Self:
        """Bin materialized feature vectors. Their row order determines the bootstrap samples."""
        rows = vectors.select(
            monotonically_increasing_id().alias("row"),
            col(target_col).cast("int").alias("target"),
            vector_to_array(col(features_col)).alias("values"),
        )
        frequencies = (
            rows.select(posexplode("values").alias("feature", "value"))
            .groupBy("feature", "value")
            .count()
        )
        edges_df = frequencies.groupBy("feature").applyInArrow(
            _compute_bin_edges, "feature int, cuts array<double>"
        )
        cuts = np.array([row.cuts for row in sorted(edges_df.collect())])

        def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = np.asarray(batch["values"].flatten()).reshape(len(batch), -1)
                bins = np.column_stack(
                    list(map(np.searchsorted, cuts, values.T))
                ).astype(np.uint8)
                targets = np.asarray(batch["target"])
                yield pa.record_batch(
                    {
                        "row": batch["row"][:1],
                        "bins": [bins.tobytes()],
                        "codes": [targets.tobytes()],
                    }
                )

        return cls(
            checkpoint(
                rows.mapInArrow(to_blocks, "row long, bins binary, codes binary")
            ),
            cuts,
            max(n_classes, 2),
        )

    def grow(self, n_trees: int, max_depth: int, seed: int) -> DataFrame:
        """Train trees and return one ``FITTED_TREE_SCHEMA`` row for each.

        Each tree is seeded by ``seed`` and its tree ID, so the result does not depend on which task trains it.
        """
        spark = self.blocks.sparkSession
        cuts = self.cuts
        n_classes = self.n_classes

        def fit_tree(blocks: pa.Table) -> pa.Table:
            blocks = blocks.sort_by("row")
            codes = np.frombuffer(b"".join(blocks["codes"].to_pylist()), np.int32)
            bins = np.frombuffer(
                b"".join(blocks["bins"].to_pylist()), np.uint8
            ).reshape(len(codes), -1)
            tree_id = blocks["id"][0].as_py()
            rng = np.random.default_rng([seed, tree_id])
            nodes = build_tree_nodes(
                bins, codes, rng.poisson(size=len(codes)), n_classes, max_depth, rng
            )
            return _build_tree_row(tree_id, cuts, *nodes)

        tree_ids = spark.range(
            0,
            n_trees,
            1,
            min(n_trees, math.ceil(spark.sparkContext.defaultParallelism / 2)),
        )
        return (
            tree_ids.crossJoin(broadcast(self.blocks))
            .groupBy("id")
            .applyInArrow(fit_tree, FITTED_TREE_SCHEMA)
        )


def fits_in_task_memory(n_rows: int, n_features: int, n_classes: int) -> bool:
    """Return whether the binned matrix and the histograms for one tree level fit in a single task's memory."""
    return (
        0
        < n_rows * max(n_features, features_tried(n_features) * n_classes)
        <= TASK_CELLS
    )


def features_tried(n_features: int) -> int:
    return math.ceil(math.sqrt(n_features))


def build_tree_nodes(
    bins: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    n_classes: int,
    max_depth: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a decision tree breadth-first.

    Return each node's split feature (-1 for a leaf), split bin (the last bin sent left) and weighted class counts.
    """
    n_features = bins.shape[1]
    rows = np.flatnonzero(weights)
    levels = []
    codes = codes.astype(np.intp)
    weights = weights.astype(float)
    node_ids = np.zeros(len(rows), np.intp)
    n_nodes = 1
    while n_nodes:
        counts = np.bincount(
            codes[rows] * n_nodes + node_ids, weights[rows], n_classes * n_nodes
        ).reshape(n_classes, -1)
        feature = np.full(n_nodes, -1)
        split_bin = np.zeros(n_nodes, np.intp)
        is_impure = np.count_nonzero(counts, axis=0) > 1
        if len(levels) < max_depth and is_impure.any():
            active, local_ids = _select_rows_in_nodes(is_impure, rows, node_ids)
            candidates = rng.random((is_impure.sum(), n_features)).argsort(axis=1)[
                :, : features_tried(n_features)
            ]
            candidate_bins = bins.take(
                candidates.take(local_ids, axis=0) + (active * n_features)[:, None]
            )
            best, split_bin[is_impure] = _find_best_splits(
                candidate_bins,
                local_ids,
                codes[active],
                weights[active],
                counts[:, is_impure],
            )
            feature[is_impure] = np.where(
                best < 0, -1, candidates[np.arange(len(candidates)), best]
            )
        levels.append((feature, split_bin, counts))
        is_split = feature >= 0
        rows, local_ids = _select_rows_in_nodes(is_split, rows, node_ids)
        node_ids = 2 * local_ids + (
            bins.take(rows * n_features + feature[is_split][local_ids])
            > split_bin[is_split][local_ids]
        )
        n_nodes = 2 * is_split.sum()
    return tuple(np.concatenate(parts, axis=-1) for parts in zip(*levels))


def to_node_table(grown: DataFrame) -> DataFrame:
    """Convert fitted trees to the node table format of a saved MLlib forest."""
    return (
        grown.groupBy("tree")
        .applyInArrow(_unpack_nodes, NODE_SCHEMA)
        .selectExpr(
            "*",
            "aggregate(counts, 0D, (total, n) -> total + n) AS weight",
            "left_child = id AS is_leaf",
        )
        .selectExpr(
            "tree AS treeID",
            """struct(
                id,
                double(array_position(counts, array_max(counts)) - 1) AS prediction,
                aggregate(counts, 1D, (gini, n) -> gini - pow(n / greatest(weight, 1), 2)) AS impurity,
                counts AS impurityStats,
                bigint(weight) AS rawCount,
                if(is_leaf, -1D, gain) AS gain,
                if(is_leaf, -1, left_child) AS leftChild,
                if(is_leaf, -1, left_child + 1) AS rightChild,
                struct(
                    if(is_leaf, -1, feature) AS featureIndex,
                    if(is_leaf, array(), array(threshold)) AS leftCategoriesOrThreshold,
                    -1 AS numCategories
                ) AS split
            ) AS nodeData""",
        )
    )


def _compute_bin_edges(frequencies: pa.Table) -> pa.Table:
    """Return the midpoints that split one feature into roughly equal-frequency bins. Unused edges are infinite."""
    frequencies = frequencies.sort_by("value")
    values, counts = (frequencies[name].to_numpy() for name in ("value", "count"))
    edge_indices = steps = np.arange(N_BINS - 1)
    if len(values) > N_BINS:
        nearest = np.searchsorted(
            (counts.cumsum() - counts / 2)[1:],
            (steps + 1) * counts.sum() / N_BINS,
            "right",
        )
        edge_indices = np.maximum.accumulate(nearest - steps) + steps
    midpoints = np.append((values[:-1] + values[1:]) / 2, np.inf)
    return pa.table(
        {
            "feature": frequencies["feature"][:1],
            "cuts": [midpoints.take(edge_indices, mode="clip")],
        }
    )


def _select_rows_in_nodes(
    node_mask: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows in the selected nodes, and each row's node ID renumbered within that selection."""
    selected = np.flatnonzero(node_mask[node_ids])
    return rows[selected], (node_mask.cumsum() - 1)[node_ids[selected]]


def _weighted_purity(counts: np.ndarray) -> np.ndarray:
    """Return ``total weight * (1 - Gini impurity)`` for each column of weighted class counts."""
    return np.einsum("ij,ij->j", counts, counts) / np.maximum(counts.sum(axis=0), 1)


def _find_best_splits(
    candidate_bins: np.ndarray,
    node_ids: np.ndarray,
    codes: np.ndarray,
    weights: np.ndarray,
    totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best column of ``candidate_bins`` (-1 if none reduces impurity) and the last bin sent left."""
    (n_classes, n_nodes), n_candidates = totals.shape, candidate_bins.shape[1]
    keys = (node_ids * (n_candidates * N_BINS))[:, None] + np.arange(
        n_candidates
    ) * N_BINS
    keys += candidate_bins
    # Most bins of a deep node are empty, so allocate histogram slots only for the occupied ones.
    is_occupied = np.zeros(n_nodes * n_candidates * N_BINS, bool)
    slots = np.empty(n_nodes * n_candidates * N_BINS, np.intp)
    is_occupied[keys] = True
    occupied = np.flatnonzero(is_occupied)
    slots[occupied] = np.arange(len(occupied))
    entries = slots.take(keys)
    entries += (codes * len(occupied))[:, None]
    left = np.bincount(
        entries.ravel(), weights.repeat(n_candidates), n_classes * len(occupied)
    ).reshape(n_classes, -1)
    # Each candidate's bins sum to its node's totals, so subtracting those resets the cumulative sum for the next one.
    starts = np.searchsorted(occupied, np.arange(n_nodes * n_candidates) * N_BINS)
    left[:, starts[1:]] -= totals.repeat(n_candidates, axis=1)[:, :-1]
    left.cumsum(axis=1, out=left)
    slot_nodes = occupied // (n_candidates * N_BINS)
    node_starts = starts[::n_candidates]
    purity = _weighted_purity(left) + _weighted_purity(
        totals.take(slot_nodes, axis=1) - left
    )
    max_purity = np.maximum.reduceat(purity, node_starts)
    best_slots = np.flatnonzero(purity == max_purity[slot_nodes])
    best_keys = occupied[best_slots[np.searchsorted(best_slots, node_starts)]]
    has_gain = max_purity - _weighted_purity(totals) > MIN_GAIN * totals.sum(axis=0)
    return np.where(has_gain, best_keys // N_BINS % n_candidates, -1), np.where(
        has_gain, best_keys % N_BINS, 0
    )


def _impurity_decreases(counts: np.ndarray, is_split: np.ndarray) -> np.ndarray:
    """Return each split's weighted impurity decrease. The children of the n-th split are nodes 2n + 1 and 2n + 2."""
    purity = _weighted_purity(counts)
    return purity[1::2] + purity[2::2] - purity[is_split]


def _build_tree_row(
    tree_id: int,
    cuts: np.ndarray,
    feature: np.ndarray,
    split_bin: np.ndarray,
    counts: np.ndarray,
) -> pa.Table:
    is_split = feature >= 0
    feature = np.maximum(feature, 0)
    left = np.where(is_split, 2 * is_split.cumsum() - 1, -1)
    decreases = np.bincount(
        feature[is_split], _impurity_decreases(counts, is_split), len(cuts)
    )
    row = pack_tree(
        tree_id,
        feature,
        cuts[feature, split_bin],
        left,
        left + 1,
        counts.T,
        as_shares=True,
    )
    row = row.append_column("counts", pa.array([counts.astype(np.int32).tobytes()]))
    return row.append_column(
        "importances", pa.array([decreases / (decreases.sum() or 1)])
    )


def _unpack_nodes(grown: pa.Table) -> pa.Table:
    (row,) = grown.to_pylist()
    counts = (
        np.frombuffer(row["counts"], np.int32)
        .reshape(row["n_classes"], -1)
        .astype(float)
    )
    left = np.frombuffer(row["children"], np.int32)[::2]
    ids = np.arange(counts.shape[1], dtype=np.int32)
    is_split, gain = left != ids, np.zeros(len(ids))
    gain[is_split] = (
        _impurity_decreases(counts, is_split) / counts.sum(axis=0)[is_split]
    )
    splits = {
        "feature": np.frombuffer(row["feature"], np.int32),
        "threshold": np.frombuffer(row["threshold"]),
    }
    node_keys = {"tree": np.full_like(ids, row["tree"]), "id": ids}
    return pa.table(
        {
            **node_keys,
            **splits,
            "left_child": left,
            "counts": counts.T.tolist(),
            "gain": gain,
        }
    )
