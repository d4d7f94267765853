"""NumPy helpers for ragged arrays: variable-length segments stored contiguously in one flat array.

An *offsets* array holds the start of each segment, followed by the end of the last.
"""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def gather(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be in range. Skipping NumPy's bounds check is twice as fast."""
    return values.take(indices, mode="wrap")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """Reduce each segment with ``ufunc``, returning 0 for empty segments."""
    non_empty_ids = np.flatnonzero(np.diff(offsets))
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    result[non_empty_ids] = ufunc.reduceat(
        values[: offsets[-1]], offsets[non_empty_ids], dtype=dtype
    )
    return result


def split_points(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Return offsets that split items into chunks. Only a chunk's last item can push it over ``limit``."""
    return run_offsets(lengths_to_offsets(sizes)[:-1] // limit)


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment's bytes into one Arrow binary value."""
    flat = np.ascontiguousarray(values).reshape(-1)
    byte_offsets = np.asarray(offsets, np.int64) * flat.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(flat)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    return pack(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column, treating nulls as empty."""
    data, offsets = _get_buffers(
        column.fill_null(pa.scalar(b"", column.type)) if column.null_count else column
    )
    values = data[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - np.int64(offsets[0])) // values.itemsize


def concatenate(
    values: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Concatenate the binary ``values`` selected by each segment of ``indices`` into one value."""
    data, byte_offsets = _get_buffers(values.take(indices))
    return pack(data, byte_offsets[offsets])


def _get_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    _, offsets_buffer, data_buffer = column.buffers()
    offset_dtype = (
        np.int64 if column.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(
        offsets_buffer,
        offset_dtype,
        len(column) + 1,
        column.offset * offset_dtype().itemsize,
    )
    return np.frombuffer(data_buffer or b"", np.uint8), offsets
