"""NumPy helpers for ragged arrays and integer tables."""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import zstandard

SHAPE_HEADER = struct.Struct("<qqB")

COMBINE_BUFFER_SIZE = 2_000_000


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def encode_row_keys(columns: np.ndarray) -> np.ndarray:
    """Encode each row of non-negative columns as one integer key, preserving lexicographic order."""
    keys = np.zeros(columns.shape[1], np.int64)
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 2**63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys *= radix
        keys += column
    return keys


def sum_by_key(
    columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by ``columns`` and return the distinct keys in ascending order, with the sum of ``values`` for each."""
    if not columns.shape[1]:
        return columns, values
    keys = encode_row_keys(columns)
    order = np.argsort(keys)
    starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return columns[:, order[starts]], np.add.reduceat(
        values[..., order], starts, axis=-1
    )


def combine_by_key(
    chunks: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compute partial sums by key over a stream of (keys, values) chunks, using a bounded buffer."""

    def merge_chunks(batch: list) -> tuple[np.ndarray, np.ndarray]:
        keys, values = (np.concatenate(arrays, axis=-1) for arrays in zip(*batch))
        order = np.argsort(keys)
        starts = np.flatnonzero(np.append(True, np.diff(keys[order])))
        return keys[order[starts]], np.add.reduceat(values[..., order], starts, axis=-1)

    buffer, n_values = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_values += chunk[1].size + 64
        if n_values >= COMBINE_BUFFER_SIZE:
            buffer = [merge_chunks(buffer)]
            if (n_values := buffer[0][1].size) >= 3 * COMBINE_BUFFER_SIZE // 4:
                yield buffer.pop()
                n_values = 0
    if buffer:
        yield merge_chunks(buffer)


def find_rows(table: np.ndarray, query_rows: np.ndarray) -> np.ndarray:
    """Return the index of each query row in ``table``, or -1 if absent. ``table`` must be sorted ascending."""
    n_rows = table.shape[1]
    if not n_rows:
        return np.full(query_rows.shape[1], -1)
    keys = encode_row_keys(np.hstack([table, query_rows]))
    indices = np.minimum(np.searchsorted(keys[:n_rows], keys[n_rows:]), n_rows - 1)
    return np.where(keys[indices] == keys[n_rows:], indices, -1)


def pack_columns(columns: np.ndarray) -> bytes:
    """Serialize and compress columns of non-negative integers for a shuffle or a table cell.

    Bytes of equal significance are stored together (byte planes), so small and sorted values compress well.
    """
    width = max(1, (int(columns.max(initial=0)).bit_length() + 7) // 8)
    planes = b"".join(
        (column >> 8 * byte_idx).astype(np.uint8).data
        for byte_idx in range(width)
        for column in columns
    )
    return SHAPE_HEADER.pack(*columns.shape, width) + zstandard.compress(planes, 1)


def unpack_columns(packed: bytes) -> np.ndarray:
    """Deserialize columns written by :func:`pack_columns`."""
    n_columns, n_rows, width = SHAPE_HEADER.unpack_from(packed)
    planes = np.frombuffer(
        zstandard.decompress(packed[SHAPE_HEADER.size :]), np.uint8
    ).reshape(width, n_columns, n_rows)
    columns = np.zeros((n_columns, n_rows, 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        columns[:, :, byte_idx] = plane
    return columns.view("<i8")[:, :, 0]
