"""Exact-size samples, splits, folds and chunks.

Randomness comes from a seeded hash of the unique row key, so results are independent of input
ordering and partitioning, and a retried task selects the same rows. Rows with duplicate keys are
included or excluded together, so a sample can exceed the requested size by those extra rows.
"""

import math
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, shiftright, xxhash64

from aquifer.operators.sequences import with_row_index

DEFAULT_SEED = 42
VALIDATION_FRACTION = 0.2

# Each pass of the threshold search builds a histogram of about 2 ** HISTOGRAM_BITS buckets.
HISTOGRAM_BITS = 12


def random_sort_key(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform 64-bit hash per row. It is collision-free on integer keys, so there are no ties."""
    return xxhash64(lit(seed), key)


def head(df: DataFrame, size: int, key: str) -> DataFrame:
    """Return the ``size`` rows with the lowest integer keys, using a range filter pushed down to the scan."""
    return df.filter(_smallest_n_predicate(df, col(key), lambda _: size))


def sample_exact(
    df: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    sort_key = xxhash64(lit("sample"), random_sort_key(key, seed))
    return df.filter(_smallest_n_predicate(df, sort_key, lambda _: size))


def holdout_predicate(
    df: DataFrame,
    key: str,
    fraction: float = VALIDATION_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a predicate on the key that randomly selects ``ceil(fraction * n)`` of the n rows of ``df``."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the share to hold out must lie between 0 and 1, got {fraction}"
        )
    return _smallest_n_predicate(
        df, random_sort_key(key, seed), lambda n: math.ceil(Fraction(str(fraction)) * n)
    )


def with_shuffled_position(
    df: DataFrame, output_col: str, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add each row's zero-based index in a reproducible random order."""
    ranked = df.withColumn("_rank", random_sort_key(key, seed))
    return with_row_index(ranked, output_col, ["_rank", key]).drop("_rank")


def with_stratified_fold(
    df: DataFrame,
    output_col: str,
    key: str,
    label_col: str,
    n_folds: int = 3,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign stratified folds whose sizes differ by at most one, both per label and overall.

    Rows are sorted by label, randomly ordered within each label, and assigned to folds round-robin.
    """
    indexed = with_row_index(
        df.withColumn("_rank", random_sort_key(key, seed)),
        output_col,
        [label_col, "_rank", key],
    )
    return indexed.withColumn(output_col, (col(output_col) % n_folds).cast("int")).drop(
        "_rank"
    )


def with_chunks(df: DataFrame, chunk_size: int, key: str) -> DataFrame:
    """Add ``row_position`` in key order, and the corresponding ``chunk_number`` and ``chunk_position``."""
    return with_row_index(df, "row_position", [key]).withColumns(
        {
            "chunk_number": expr(f"row_position div {chunk_size}"),
            "chunk_position": expr(f"int(row_position % {chunk_size})"),
        }
    )


def get_chunk(df: DataFrame, chunk_number: int, chunk_size: int, key: str) -> DataFrame:
    """Return the rows of one :func:`with_chunks` chunk without sorting the table."""
    in_earlier_chunk = _smallest_n_predicate(
        df, col(key), lambda _: chunk_number * chunk_size
    )
    return head(df.filter(~in_earlier_chunk), chunk_size, key)


def _smallest_n_predicate(
    df: DataFrame, value: Column, size_fn: Callable[[int], int]
) -> Column:
    """Return a predicate that selects the ``size_fn(n)`` smallest of the n unique 64-bit values.

    No input rows are shuffled. Each pass builds a histogram of a few thousand buckets and narrows the
    search to the bucket containing the threshold, so six passes over one column suffice for any table.
    """
    values = df.select(value.cast("long").alias("value"))
    buckets = _histogram(values, -(2**63), 2**63 - 1)
    n_rows = sum(count for count, _, _ in buckets)
    n_remaining = size_fn(n_rows)
    if not 0 < n_remaining < n_rows:
        return lit(n_remaining > 0)
    while True:
        for count, low, high in buckets:
            if n_remaining <= count:
                break
            n_remaining -= count
        if n_remaining == count or low == high:
            return value <= high
        buckets = _histogram(values, low, high)


def _histogram(values: DataFrame, low: int, high: int) -> list[tuple[int, int, int]]:
    """Return (count, min, max) for each non-empty bucket from ``low`` to ``high``, in ascending order."""
    shift = max((high - low).bit_length() - HISTOGRAM_BITS, 0)
    buckets = (
        values.filter(col("value").between(low, high))
        .groupBy(shiftright("value", shift))
        .agg(F.count("*"), F.min("value"), F.max("value"))
    )
    return [tuple(bucket[1:]) for bucket in sorted(buckets.collect())]
