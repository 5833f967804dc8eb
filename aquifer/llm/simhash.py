"""Near-duplicate clustering with SimHash fingerprints (Charikar, 2002) and exact tiled comparison.

The difference between two fingerprints' popcounts is a lower bound on their Hamming distance, both
overall and within each band of bits. Distinct fingerprints are therefore grouped into tiles by
popcount, tile pairs whose popcounts differ by more than the radius are pruned, and the remaining
pairs are compared exactly. Larger corpora use more bands, which prunes more pairs without changing
the result.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from aquifer.functions.sql_text import quoted
from aquifer.llm.components import find_connected_components, union_sets
from aquifer.llm.shingles import shingle_hashes
from aquifer.llm.tasks import (
    Batches,
    select_id_and_text,
    rebatch_by_size,
    map_batches,
    choose_task_count,
)
from aquifer.operators.joins import LookupTable
from aquifer.sources.storage import checkpoint

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_ROWS = 8192

# A grid cell id packs the popcounts of up to MAX_BANDS bands into one integer, in base CELL_BASE.
MAX_BANDS = 8
CELL_BASE = 128

# Number of pairs compared per batch, small enough to fit in the CPU cache.
PAIRS_PER_BATCH = 1 << 16

FINGERPRINT_SCHEMA = pa.schema({"doc_id": pa.int64(), "bits": pa.int64()})
EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id`` (the smallest id in its cluster).

    Clusters are the connected components of the graph linking fingerprints within Hamming distance ``radius``.
    Null text and text with no words get fingerprint zero and are clustered like any other.
    Duplicate rows are preserved; rows with a null id are dropped.
    """
    fingerprints = map_batches(
        select_id_and_text(docs, id, text),
        partial(_compute_fingerprints, shingle_words),
        FINGERPRINT_SCHEMA,
    )
    clusters = cluster_fingerprints(checkpoint(fingerprints), radius)
    return clusters.selectExpr(
        "doc_id", "lower(lpad(hex(bits), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each cluster, with all its columns.

    Rows with a null id are dropped. If several rows share the selected id, the one with the smallest hash is kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words, radius, id, text)
    keep_flags = clusters.groupBy("doc_id").agg(
        expr("any(doc_id = component_id) AS stays"), count("*").alias("n")
    )
    duplicates = LookupTable.build(keep_flags.filter("NOT stays OR n > 1").drop("n"))
    temp_columns = [f"c{i}" for i in range(len(docs.columns))]
    keyed_df = (
        docs.select("*", col(quoted(id)).cast("long"))
        .toDF(*temp_columns, "doc_id")
        .filter("doc_id IS NOT NULL")
    )
    flagged_df = duplicates.attach(keyed_df, ["doc_id"])
    deduplicated_df = flagged_df.filter("stays IS NULL").select(*temp_columns)
    if not duplicates.table.filter("stays").isEmpty():
        row = struct(*temp_columns)
        representatives = (
            flagged_df.filter("stays")
            .groupBy("doc_id")
            .agg(min_by(row, xxhash64(to_json(row))).alias("row"))
        )
        deduplicated_df = deduplicated_df.union(representatives.select("row.*"))
    return deduplicated_df.toDF(*docs.columns)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> bytes:
    """Return the SimHash as 8 big-endian bytes. A bit is set if it is set in more than half of the shingle hashes."""
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def cluster_fingerprints(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a materialized table of ``doc_id`` and 64-bit fingerprints (``bits``).

    Identical fingerprints are deduplicated before comparison, so exact duplicates add no comparisons.
    """
    distinct_df = checkpoint(
        fingerprints.groupBy("bits").agg(
            F.min("doc_id").alias("first"), count("*").alias("n")
        )
    )
    roots = LookupTable.build(
        find_connected_components(
            _build_similarity_edges(distinct_df.select("bits"), radius, tile_rows)
        )
    ).renamed({"node": "bits"})
    duplicates_df = distinct_df.join(roots.join_side, "bits", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    members = checkpoint(
        duplicates_df.selectExpr("bits", "first", "coalesce(root, bits) AS root")
    )
    component_ids = LookupTable.build(
        members.groupBy("root").agg(F.min("first").alias("component_id"))
    )
    clusters = LookupTable.build(
        component_ids.attach(members, ["root"]).select("bits", "component_id")
    )
    return clusters.attach(fingerprints, ["bits"]).withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def choose_band_count(n_fingerprints: int, tile_rows: int, radius: int) -> int:
    """Return the highest band count at which the largest cell is expected to fill at least a quarter of a tile.

    A cell must also have no more neighbours than there are fingerprints, which caps the band count for large radii.
    """

    def is_efficient(n_bands: int) -> bool:
        max_cell_fraction = math.prod(
            math.comb(width, width // 2) / 2**width
            for _, width in _band_bit_ranges(n_bands)
        )
        n_neighbours = sum(
            2**n * math.comb(n_bands, n) * math.comb(radius, n)
            for n in range(n_bands + 1)
        )
        return (
            4 * max_cell_fraction * n_fingerprints >= tile_rows
            and n_neighbours <= n_fingerprints
        )

    return max(filter(is_efficient, range(2, MAX_BANDS + 1)), default=1)


def _band_bit_ranges(n_bands: int) -> list[tuple[int, int]]:
    """Return the lowest bit and the width of each band."""
    return [
        (low, high - low)
        for low, high in pairwise(64 * band // n_bands for band in range(n_bands + 1))
    ]


def _neighbour_cell_offsets(n_bands: int, radius: int) -> Iterator[int]:
    """Yield the id offsets between cells whose per-band popcounts are within L1 distance ``radius``."""
    if not n_bands:
        yield 0
        return
    for delta in range(-radius, radius + 1):
        for partial_offset in _neighbour_cell_offsets(n_bands - 1, radius - abs(delta)):
            yield partial_offset * CELL_BASE + delta


def _build_similarity_edges(
    distinct_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return a spanning forest for each compared tile pair, preserving the similarity graph's connectivity."""
    n_fingerprints = distinct_df.count()
    n_bands = choose_band_count(n_fingerprints, tile_rows, radius)
    cell_expr = " + ".join(
        f"{CELL_BASE**band}L * bit_count(shiftleft(shiftrightunsigned(bits, {low}), {64 - width}))"
        for band, (low, width) in enumerate(_band_bit_ranges(n_bands))
    )
    bucketed_df = distinct_df.selectExpr("bits", f"{cell_expr} AS cell")
    tile_counts = LookupTable.build(
        bucketed_df.groupBy("cell").agg(ceil(count("*") / tile_rows).alias("n_tiles"))
    )
    tiled_df = tile_counts.attach(bucketed_df, ["cell"], "inner").withColumn(
        "tile", expr("pmod(xxhash64(bits), n_tiles)")
    )
    tiles = tiled_df.groupBy("cell", "tile").agg(collect_list("bits").alias("bits"))

    # Pair each tile with itself and later tiles in range. The build tile ("host") sorts before its probe tiles.
    forward_offsets = lit(
        sorted({step for step in _neighbour_cell_offsets(n_bands, radius) if step >= 0})
    ).cast("array<long>")
    tile_pairs = (
        tiles.select("*", explode(forward_offsets).alias("step"))
        .withColumn("cell", col("cell") + col("step"))
        .join(tile_counts.join_side, "cell")
        .selectExpr(
            "*", "explode(sequence(if(step = 0, tile, 0L), n_tiles - 1)) AS host"
        )
        .selectExpr("cell", "host", "step != 0 OR host != tile AS is_visitor", "bits")
    )
    n_tasks = choose_task_count(
        distinct_df.sparkSession, tile_counts.n_rows + n_fingerprints // tile_rows, 8
    )
    partitioned_df = tile_pairs.repartition(
        n_tasks, "cell", "host"
    ).sortWithinPartitions("cell", "host", "is_visitor")
    return map_batches(partitioned_df, partial(_compare_tiles, radius), EDGE_SCHEMA)


def _compute_fingerprints(shingle_words: int, batches: Batches):
    for batch in rebatch_by_size(batches, "text"):
        fingerprints = (
            fingerprint(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        )
        yield batch["doc_id"], np.frombuffer(b"".join(fingerprints), ">i8").astype(
            np.int64
        )


def _compare_tiles(radius: int, batches: Batches):
    for batch in batches:
        for is_probe, bits in zip(batch["is_visitor"].to_pylist(), batch["bits"]):
            tile = np.sort(bits.values.to_numpy().view(np.uint64))
            if not is_probe:
                build_tile = tile
            edges = _find_spanning_edges(build_tile, tile, radius)
            if len(edges[0]):
                yield edges


def _find_spanning_edges(
    build_tile: np.ndarray, probe_tile: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per fingerprint in the two tiles, no matter how many pairs are within ``radius``."""
    nodes = np.concatenate([build_tile, probe_tile]).view(np.int64)
    roots = np.arange(len(nodes))
    batch_size = max(1, PAIRS_PER_BATCH // len(build_tile))
    for start in range(0, len(probe_tile), batch_size):
        distances = np.bitwise_count(
            probe_tile[start : start + batch_size, None] ^ build_tile
        )
        if distances.min() <= radius:
            probe_indices, build_indices = np.divmod(
                np.flatnonzero(distances <= radius), len(build_tile)
            )
            union_sets(roots, build_indices, len(build_tile) + start + probe_indices)
    has_edge = nodes != nodes[roots]
    return nodes[has_edge], nodes[roots[has_edge]]
