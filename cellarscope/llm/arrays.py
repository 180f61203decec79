"""Utilities for ragged arrays within a task, stored as a flat NumPy array plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = pc.fill_null(values.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at element offsets."""
    width = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = (offsets * width).astype(np.int32), np.ascontiguousarray(values).reshape(
        -1
    )
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def concat_binary_rows(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of rows delimited by ``offsets`` into a single binary value."""
    data, byte_offsets = flatten_bytes(values)
    return to_binary_array(data, byte_offsets[offsets])


def to_list_array(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size is at most ``max_size``.

    A row larger than ``max_size`` gets its own slice.
    """
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of consecutive equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def duplicate_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask marking all elements in runs of length two or more."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def group_hashes_by_row(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that group by (row, hash), and the run-start mask in that order."""
    keys = hashes + rows.astype(np.uint64) * GOLDEN_RATIO_64
    order = np.argsort(keys)
    return order, run_start_mask(keys[order])


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each offset as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span ``data[start:end]``."""
    windows = uint64_windows(data)
    lengths = ends - starts
    prefixes = windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes - lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    long_span_indices = np.flatnonzero(lengths > 8)
    block_counts = (lengths[long_span_indices] - 1) // 8
    block_numbers = ranges(1, block_counts)
    block_starts = np.repeat(ends[long_span_indices], block_counts) - 8 * block_numbers
    block_hashes = mix64(
        windows[block_starts] + block_numbers.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_span_indices] += np.add.reduceat(
        block_hashes, counts_to_offsets(block_counts)[:-1]
    )
    return hashes
