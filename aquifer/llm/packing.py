"""Pack examples into training sequences subject to three simultaneous limits.

For instruction data, a sequence is limited by its number of tokens, segments (each needs its own
attention block) and loss tokens. This is a vector bin packing problem, solved here with the
dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder ("Heuristics for Vector Bin Packing",
2011): add the segment whose demand vector best aligns with the current sequence's remaining capacity.

Examples are hash-partitioned into pools that are packed independently. This balances the load
regardless of input order, and makes the result independent of the input partitioning.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import batched, groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from aquifer.functions.sql_text import quoted
from aquifer.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    choose_task_count,
)
from aquifer.llm.tokenizer import (
    ENCODE_BATCH_BYTES,
    ID_TYPE,
    Encoder,
    encoder_for,
    read_tokenizer_definition,
)

EXAMPLES_PER_POOL = 1024
POOLS_PER_TASK = 8

# Maximum number of segments the heuristic considers at once; larger pools are packed in batches.
SEGMENT_BATCH_SIZE = 4096

SPANS_TYPE = "array<struct<start: long, stop: long>>"

SEGMENT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "loss_tokens",
        ),
        pa.int64(),
    )
    | dict.fromkeys(("ids", "loss_mask"), pa.binary())
)


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1, got {self}")


class Segment(NamedTuple):
    pool: int
    doc_id: int
    start: int
    doc_tokens: int
    ids: bytes
    loss_mask: bytes


def pack_examples(
    examples: DataFrame,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer: str | None = None,
    id: str = "doc_id",
    text: str = "text",
    loss_spans: str | None = None,
) -> DataFrame:
    """Tokenize the examples, append ``end_id`` to each, and assign every segment a position in a sequence.

    An example is split only if it does not fit in an empty sequence, and then into the longest segments
    that do. Returns one row per segment: ``doc_id``, its ``start`` and ``length`` within the example's
    ``doc_tokens``, its ``sequence_id`` and ``offset`` in that sequence, ``loss_tokens``, ``ids`` as little-endian
    32-bit integers and a ``loss_mask`` with one byte per id. Sequence ids are unique but not contiguous.

    ``loss_spans`` optionally names a column of code point ranges (start, stop), as produced by chat formatting.
    Only tokens that overlap a span contribute to the loss; if it is null or omitted, all tokens do. Null or empty
    text yields only the end id. Duplicate rows are packed separately, and rows with a null id are dropped.
    """
    spark = examples.sparkSession
    spans = col(quoted(loss_spans)) if loss_spans else lit(None)
    text_df = select_id_and_text(
        examples, id, text, spans.cast(SPANS_TYPE).alias("spans")
    )
    n_pools = max(1, math.ceil(text_df.count() / EXAMPLES_PER_POOL))
    n_tasks = choose_task_count(spark, n_pools, POOLS_PER_TASK)
    pooled_df = text_df.withColumn(
        "pool", pmod(xxhash64("doc_id", "text"), lit(n_pools))
    )
    partitioned_df = pooled_df.repartitionById(
        n_tasks, (col("pool") % n_tasks).cast("int")
    )
    pack_fn = partial(
        _pack_pools,
        read_tokenizer_definition(spark, tokenizer),
        end_id,
        limits,
        n_pools,
    )
    return map_batches(
        partitioned_df.sortWithinPartitions("pool", "doc_id", "text", "spans"),
        pack_fn,
        SEGMENT_SCHEMA,
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return one row per sequence with its ``ids``, ``loss_mask``, ``segment_lengths`` and ``padding`` length.

    A sequence is padded to the token limit, unless its length is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    ).alias("parts")
    padding_expr = f"int(if(bit_count(sum(length)) = 1, 0, {limits.tokens} - sum(length))) AS padding"

    def concat_and_pad(field: str, pad_bytes: bytes) -> str:
        concat_expr = (
            f"aggregate(parts.{field}, X'', (whole, part) -> concat(whole, part))"
        )
        return f"concat({concat_expr}, unhex(repeat('{pad_bytes.hex()}', padding))) AS {field}"

    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments, expr(padding_expr))
        .selectExpr(
            "sequence_id",
            concat_and_pad("ids", np.array(pad_id, ID_TYPE).tobytes()),
            concat_and_pad("loss_mask", b"\0"),
            "parts.length AS segment_lengths",
            "padding",
        )
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> Iterator[list[int]]:
    """Yield the row indices of ``demands`` assigned to each bin, in placement order. Ties go to the earlier row.

    Each dimension is weighted by its mean demand, so the most constrained one has the most influence.
    """
    if (demands > capacity).any():
        raise ValueError("an item is larger than a bin")
    needs_own_bin = (demands + demands.min(axis=0) > capacity).any(axis=1)
    yield from ([index] for index in np.flatnonzero(needs_own_bin).tolist())
    indices = np.flatnonzero(~needs_own_bin)
    if not len(indices):
        return
    pending_demands = demands[indices].T.copy()
    normalized_demands = demands[indices] / capacity
    weighted_demands = normalized_demands * normalized_demands.mean(axis=0) / capacity
    while True:
        bin_items = []
        remaining_capacity = capacity.copy()
        while (
            fits := (pending_demands <= remaining_capacity[:, None]).all(axis=0)
        ).any():
            best = np.where(fits, weighted_demands @ remaining_capacity, -1).argmax()
            bin_items.append(int(indices[best]))
            remaining_capacity -= pending_demands[:, best]
            pending_demands[0, best] = capacity[0] + 1
        if not bin_items:
            return
        yield bin_items


def _pack_pools(
    definition: str, end_id: int, limits: SequenceLimits, n_pools: int, batches: Batches
):
    all_segments = _pieces(encoder_for(definition), end_id, limits, batches)
    for pool, pool_segments in groupby(all_segments, attrgetter("pool")):
        sequence_id = pool
        for segments in batched(pool_segments, SEGMENT_BATCH_SIZE):
            demands = [
                (len(segment.loss_mask), 1, segment.loss_mask.count(1))
                for segment in segments
            ]
            rows = []
            for bin_items in pack_bins(np.array(demands), np.array(astuple(limits))):
                offset = 0
                for index in bin_items:
                    (_, doc_id, start, doc_tokens, ids, mask), (length, _, n_loss) = (
                        segments[index],
                        demands[index],
                    )
                    rows.append(
                        (
                            doc_id,
                            start,
                            length,
                            doc_tokens,
                            sequence_id,
                            offset,
                            n_loss,
                            ids,
                            mask,
                        )
                    )
                    offset += length
                sequence_id += n_pools
            yield zip(*rows)


def _pieces(
    encoder: Encoder, end_id: int, limits: SequenceLimits, batches: Batches
) -> Iterator[Segment]:
    for batch in rebatch_by_size(batches, "text", ENCODE_BATCH_BYTES):
        unmasked_ids = iter(
            encoder.encode(batch["text"].filter(batch["spans"].is_null()), end_id)
        )
        columns = (batch[name].to_pylist() for name in ("pool", "doc_id", "spans"))
        for i, (pool, doc_id, spans) in enumerate(zip(*columns)):
            if spans is None:
                ids = next(unmasked_ids)
                mask = np.ones(len(ids), bool)
            else:
                ids, mask = _encode_with_loss_mask(
                    encoder, batch["text"][i].as_py(), spans, end_id
                )
            for start, stop in _split_into_segments(mask, limits):
                yield Segment(
                    pool,
                    doc_id,
                    start,
                    len(ids),
                    ids[start:stop].tobytes(),
                    mask[start:stop].tobytes(),
                )


def _encode_with_loss_mask(
    encoder: Encoder, text: str, spans: Iterable[dict], end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    ids, offsets = encoder.encode_with_offsets(text)
    char_mask = np.zeros(len(text), bool)
    for span in filter(None, spans):
        char_mask[span["start"] : span["stop"]] = True
    prefix_sums = np.cumulative_sum(char_mask, include_initial=True)
    mask = prefix_sums[offsets[:, 1]] > prefix_sums[offsets[:, 0]]
    return np.append(ids, ID_TYPE.type(end_id)), np.append(mask, False)


def _split_into_segments(
    mask: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < len(mask):
        window = mask[start : start + limits.tokens]
        exceeds_loss_limit = np.count_nonzero(window) > limits.loss_tokens
        stop = start + (
            int(np.flatnonzero(window)[limits.loss_tokens])
            if exceeds_loss_limit
            else len(window)
        )
        yield start, stop
        start = stop
