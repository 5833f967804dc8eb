"""Per-partition second moments of all column pairs, computed with matrix products on Arrow batches.

Forty columns give 820 pairs. SQL aggregates would need 820 buffer updates per row, whereas four
matrix products take a few microseconds.
"""

import sys
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS_SCHEMA = (
    "a bigint, b bigint, n bigint, mean_a double, mean_b double, "
    "squares_a double, squares_b double, products double"
)

# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
CANCELLATION_LIMIT = 1e-4


class Moments(NamedTuple):
    """Square matrices whose entry [a, b] describes column a over the rows where both a and b are non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def partition_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce batches of double columns to one row per pair a <= b with at least one complete observation."""
    batch_moments = (
        _compute_batch_moments(batch) for batch in batches if batch.num_rows
    )
    with np.errstate(invalid="ignore", over="ignore"):
        first = next(batch_moments, None)
        if first is None:
            return
        n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(n))
    columns = [
        a,
        b,
        n[a, b].astype(np.int64),
        mean[a, b],
        mean[b, a],
        squares[a, b],
        squares[b, a],
    ]
    names = [field.split()[0] for field in MOMENTS_SCHEMA.split(",")]
    yield pa.record_batch([*columns, products[a, b]], names=names)


def _compute_batch_moments(batch: pa.RecordBatch) -> Moments:
    values = np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns]
    )
    moments, unstable_mask = _compute_shifted_moments(values)
    for a, b in zip(*np.nonzero(np.triu(unstable_mask | unstable_mask.T, 1))):
        pair = values[[a, b]]
        complete_cases = pair[:, ~np.isnan(pair).any(axis=0)]
        for matrix, recomputed in zip(
            moments, _compute_shifted_moments(complete_cases)[0]
        ):
            matrix[a, b], matrix[b, a] = recomputed[0, 1], recomputed[1, 0]
    return moments


def _compute_shifted_moments(values: np.ndarray) -> tuple[Moments, np.ndarray]:
    """Return the moments of a columns-by-rows array and a mask of the entries that may be inaccurate.

    Shifting each column by one of its own values gives a constant column a variance of exactly 0.
    """
    valid_mask = ~np.isnan(values)
    shift = np.take_along_axis(values, valid_mask.argmax(axis=1, keepdims=True), axis=1)
    shifted = np.where(valid_mask, values - shift, 0.0)
    weights = valid_mask.astype(float)
    n = weights @ weights.T
    sums = shifted @ weights.T
    raw_squares = shifted**2 @ weights.T
    shifted_mean = sums / np.maximum(n, 1)
    squares = raw_squares - sums * shifted_mean
    centred = (
        shift + shifted_mean,
        squares,
        shifted @ shifted.T - sums * shifted_mean.T,
    )
    unstable_mask = (n > 0) & ~(squares >= CANCELLATION_LIMIT * raw_squares)
    return (
        Moments(n, *(np.where(n > 0, matrix, 0.0) for matrix in centred)),
        unstable_mask,
    )


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    n = left.n + right.n
    right_weight = right.n / np.maximum(n, 1)
    delta = right.mean - left.mean
    weighted_delta = delta * (left.n * right_weight)
    return Moments(
        n,
        left.mean + delta * right_weight,
        left.squares + right.squares + weighted_delta * delta,
        left.products + right.products + weighted_delta * delta.T,
    )
