"""NumPy helpers for hashing and for ragged arrays stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Gathered rows are summed in blocks of about this size so that they stay in the CPU cache.
CACHE_BLOCK_BYTES = 1 << 18


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective (collision-free)."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return each hash's high bits as an index into a table of ``2 ** bits`` buckets."""
    return (hashes >> (64 - bits)).view(np.int64)


def rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of ``window_size`` consecutive uint64 values."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = values[:num_windows] + np.uint64(window_size)
    for shift in range(1, window_size):
        hashes *= GOLDEN_GAMMA
        hashes += values[shift : shift + num_windows]
    return mix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment, or 0 for an empty segment."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    return _runs(np.sort(values))


def group_columns_by_value(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a non-negative int matrix's ``value_counts`` and column indices grouped by value."""
    col_bits = (matrix.shape[1] - 1).bit_length()
    dtype = np.uint64 if int(matrix.max(initial=0)) << col_bits >> 32 else np.uint32
    packed = np.sort(
        matrix.astype(dtype) << col_bits | np.arange(matrix.shape[1], dtype=dtype),
        axis=None,
    )
    values, counts = _runs(packed >> col_bits)
    return (
        values.astype(np.int64),
        counts,
        (packed & (1 << col_bits) - 1).astype(np.int64),
    )


def _runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    boundaries = np.flatnonzero(is_boundary)
    return sorted_values[boundaries[:-1]], boundaries[1:] - boundaries[:-1]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def sum_row_groups(
    matrix: np.ndarray, row_indices: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum matrix rows by group. ``row_indices`` holds the groups' row indices, concatenated.

    Groups of similar size are padded to a power of two and summed in one batch, which is several
    times faster in NumPy than a scatter-add.
    """
    padded = np.vstack([matrix, np.zeros_like(matrix[:1])])
    starts = lengths_to_offsets(counts)[:-1]
    sums = matrix.take(row_indices[starts], axis=0)
    pending_groups = np.flatnonzero(counts > 1)
    padded_size = 2
    while len(pending_groups):
        in_batch = counts[pending_groups] <= padded_size
        groups = pending_groups[in_batch]
        positions = np.arange(padded_size)[:, np.newaxis]
        gather_indices = row_indices.take(starts[groups] + positions, mode="clip")
        gather_indices[positions >= counts[groups]] = len(matrix)
        block_size = max(CACHE_BLOCK_BYTES // (padded_size * padded.strides[0]), 1)
        for block_start in range(0, len(groups), block_size):
            block = slice(block_start, block_start + block_size)
            scatter_rows(
                sums,
                groups[block],
                padded.take(gather_indices[:, block], axis=0).sum(axis=0),
            )
        pending_groups = pending_groups[~in_batch]
        padded_size = 2 * padded_size
    return sums


def scatter_rows(matrix: np.ndarray, indices: np.ndarray, rows: np.ndarray) -> None:
    """Assign ``matrix[indices] = rows``, copying each row as one contiguous block."""
    row_dtype = np.dtype((np.void, matrix.strides[0]))
    matrix.view(row_dtype).put(indices, rows.view(row_dtype))
