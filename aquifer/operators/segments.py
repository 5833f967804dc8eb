"""Range partitioning of ordered groups into segments small enough for one task.

A window processes each group in a single task, which fails when one station holds a third of the
table or when the window is unpartitioned. :class:`RangeSegmenter` samples the table, picks split
points within oversized groups only, and assigns rows to segments by binary search. Windows then run
per segment, and the operators in :mod:`aquifer.operators.sequences` propagate the small amount of
state needed across segment boundaries.

Split points are literals in the query plan. They affect load balance but never results, and a
retried task assigns its rows to the same segments.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    aggregate,
    asc,
    broadcast,
    col,
    desc,
    expr,
    from_json,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from aquifer.functions.sql_text import quoted
from aquifer.operators.joins import join_null_safe
from aquifer.settings import SEGMENT_ROWS

SEGMENT = "_segment"
IN_SPLIT_GROUP = "_in_cut_group"
GROUP_HASH = "_group_hash"

# Bounds the size of the sample, the split points and every per-segment summary, regardless of table size.
MAX_SEGMENTS = 32_768
SAMPLES_PER_SEGMENT = 32
MIN_SEGMENT_ROWS = 2_000
# A group is split only if it spans more than this many segments, the target workload for one core.
SEGMENTS_PER_CORE = 4


@dataclass(frozen=True)
class RangeSegmenter:
    """Splits each ``group`` into contiguous ranges of ``order``, sorted ascending with nulls first.

    Null is a valid group value. Each split point in ``cuts`` holds a group hash and ``order`` values.
    """

    group: tuple[str, ...]
    order: tuple[str, ...]
    cuts: tuple[dict, ...] = ()

    @classmethod
    def plan(
        cls, df: DataFrame, order: Sequence[str], group: Sequence[str] = ()
    ) -> Self:
        """Choose split points from a row count and a sample, reading only the group and order columns."""
        spark = df.sparkSession
        unsplit = cls(tuple(group), tuple(order))
        n_rows = df.count()
        target_size = n_rows / (
            SEGMENTS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        segment_size = min(max(target_size, MIN_SEGMENT_ROWS), SEGMENT_ROWS.read(spark))
        segment_size = math.ceil(max(segment_size, n_rows / MAX_SEGMENTS))
        if n_rows <= SEGMENTS_PER_CORE * segment_size:
            return unsplit
        candidates = _sample_evenly_spaced_rows(
            df.select(*unsplit._position()), segment_size
        )
        group_counts = Counter(point[GROUP_HASH] for point in candidates)
        return replace(
            unsplit,
            cuts=tuple(
                c for c in candidates if group_counts[c[GROUP_HASH]] > SEGMENTS_PER_CORE
            ),
        )

    @property
    def keys(self) -> list[str]:
        """The columns that identify a segment.

        ``IN_SPLIT_GROUP`` is included so that filters on it are pushed down through windows to the scan.
        """
        return [*self.group, IN_SPLIT_GROUP, SEGMENT]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's segment ID and a flag indicating whether its group is split."""
        if not self.cuts:
            return df.withColumns({IN_SPLIT_GROUP: lit(False), SEGMENT: lit(0)})
        sort_cols = self._position()
        split_points = from_json(
            lit(json.dumps(self.cuts)), ArrayType(df.select(*sort_cols).schema)
        )
        strides = lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )

        def binary_search_step(index: Column, stride: Column) -> Column:
            probe = index + stride
            return when(
                try_element_at(split_points, probe) <= struct(*sort_cols), probe
            ).otherwise(index)

        split_hashes = ", ".join(
            f"{value}L" for value in sorted({point[GROUP_HASH] for point in self.cuts})
        )
        is_split = expr(f"{self._group_hash_sql()} IN ({split_hashes})")
        segment_id = when(
            is_split, aggregate(strides, lit(0), binary_search_step)
        ).otherwise(0)
        return df.withColumns({IN_SPLIT_GROUP: is_split, SEGMENT: segment_id})

    def release(self, df: DataFrame) -> DataFrame:
        """Drop the columns that :meth:`assign` added."""
        return df.drop(IN_SPLIT_GROUP, SEGMENT)

    def within(self, descending: bool = False) -> WindowSpec:
        """Return a window over the rows of each segment."""
        direction = desc if descending else asc
        return Window.partitionBy(*map(quoted, self.keys)).orderBy(
            *(direction(quoted(n)) for n in self.order)
        )

    def across(self, descending: bool = False) -> WindowSpec:
        """Return a window over the segments of each group, for a summary with one row per segment."""
        direction = desc if descending else asc
        return Window.partitionBy(*map(quoted, self.group)).orderBy(direction(SEGMENT))

    def summarise(self, segmented_df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate the split groups to one row per segment, giving at most about ``MAX_SEGMENTS`` rows."""
        return (
            segmented_df.filter(IN_SPLIT_GROUP)
            .groupBy(*map(quoted, self.keys))
            .agg(*aggregates)
        )

    def attach(self, segmented_df: DataFrame, summary: DataFrame) -> DataFrame:
        """Broadcast-join a per-segment summary to the rows, avoiding a shuffle."""
        return join_null_safe(segmented_df, broadcast(summary), self.keys, "left")

    def _group_hash_sql(self) -> str:
        return f"xxhash64({', '.join(['0', *map(quoted, self.group)])})"

    def _position(self) -> list[Column]:
        return [
            expr(f"{self._group_hash_sql()} AS {GROUP_HASH}"),
            *(col(quoted(n)) for n in self.order),
        ]


def _sample_evenly_spaced_rows(sort_keys_df: DataFrame, spacing: int) -> list[dict]:
    """Return rows that are about ``spacing`` rows apart in sorted order."""
    step = min(spacing, SAMPLES_PER_SEGMENT)
    sample = sort_keys_df.sample(fraction=step / spacing, seed=0)
    every_nth_sql = f"filter(sort_array(collect_list(struct(*))), (row, place) -> (place + 1) % {step} = 0)"
    ((rows_json,),) = sample.selectExpr(f"to_json({every_nth_sql})").collect()
    return json.loads(rows_json)
