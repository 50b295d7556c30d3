"""Helpers for ragged arrays: many short rows stored in one flat array.

Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, the layout Arrow uses for lists and strings.
"""

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each output bit depends on all input bits."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def unpack_binary(blobs: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of a string or binary array with no nulls."""
    blobs = blobs.cast(pa.large_binary())
    itemsize = np.dtype(dtype).itemsize
    _, offsets, data = blobs.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return values.view(dtype), (offsets - offsets[0]) // itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per row."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)
