"""Ragged arrays and 64-bit hashes in NumPy.

A ragged array is a flat array with ``offsets``: segment i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment ID and index within that segment, given the segment sizes."""
    offsets = sizes_to_offsets(sizes)
    segment_ids = np.repeat(np.arange(len(sizes)), sizes)
    return segment_ids, np.arange(offsets[-1]) - offsets[segment_ids]


def segment_sums(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of integers or booleans. Empty segments sum to 0."""
    prefix_sums = np.cumsum(flat)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def to_lists(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), sizes_to_offsets(sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


def pair_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive hashes."""
    return mix64(left * GOLDEN_RATIO_64 + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes."""
    return _reduce_windows(hashes, width, pair_hashes)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    return _reduce_windows(values, width, np.minimum)


def read_uint64_at(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset in ``starts``."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))[starts]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span ``data[start:end]`` in 8-byte chunks."""
    n_chunks = (ends - starts + 7) >> 3
    span_idx, chunk_idx = segment_indices(n_chunks)
    byte_offsets = starts[span_idx] + 8 * chunk_idx
    remaining = ends[span_idx] - byte_offsets
    chunks = (
        read_uint64_at(data, byte_offsets) & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return segment_sums(
        pair_hashes(remaining.view(np.uint64), mix64(chunks)),
        sizes_to_offsets(n_chunks),
    )


def _reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce sliding windows in O(log width) passes by combining pairs of narrower windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values
