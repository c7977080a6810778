"""Sparse feature vectors for a batch of texts."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    value_counts,
    top_bits,
)
from tillbook.llm.words import Symbols


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format.

    Row ``i`` is stored in the slice ``bounds[i]:bounds[i + 1]`` of ``columns`` and ``values``.
    """

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    width: int

    @classmethod
    def bag(cls, symbols: Symbols, hash_bits: int) -> "SparseRows":
        """Hash each text's symbols into ``2 ** hash_bits`` columns of L2-normalised log counts."""
        flat_indices, counts = value_counts(
            symbols.texts << hash_bits | top_bits(symbols.hashes, hash_bits)
        )
        offsets = np.searchsorted(
            flat_indices, np.arange(len(symbols.bounds)) << hash_bits
        )
        values = 1 + np.log(counts, dtype=np.float32)
        values /= np.repeat(
            np.sqrt(segment_sums(values**2, offsets), dtype=np.float32),
            np.diff(offsets),
        )
        return cls(
            (flat_indices & (1 << hash_bits) - 1).astype(np.int32),
            values,
            offsets,
            1 << hash_bits,
        )

    @classmethod
    def dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Convert a dense matrix, storing every entry including zeros."""
        n_rows, width = matrix.shape
        columns = np.tile(np.arange(width, dtype=np.int32), n_rows)
        return cls(
            columns,
            matrix.astype(np.float32).ravel(),
            np.arange(n_rows + 1) * width,
            width,
        )

    @classmethod
    def beside(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices horizontally. All must have the same number of rows."""
        offsets = sum(block.bounds for block in blocks)
        columns = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        starts, width = offsets[:-1], 0
        for block in blocks:
            entry_indices = concat_ranges(starts, block.lengths)
            columns[entry_indices], values[entry_indices] = (
                block.columns + width,
                block.values,
            )
            starts = starts + block.lengths
            width = width + block.width
        return cls(columns, values, offsets, width)

    @classmethod
    def stacked(cls, blocks: Sequence["SparseRows"]) -> "SparseRows":
        """Stack matrices vertically. All must have the same columns."""
        return cls(
            np.concatenate([block.columns for block in blocks]),
            np.concatenate([block.values for block in blocks]),
            lengths_to_offsets(np.concatenate([block.lengths for block in blocks])),
            blocks[0].width,
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of stored entries in each row."""
        return np.diff(self.bounds)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entry_indices = concat_ranges(self.bounds[row_indices], lengths)
        return SparseRows(
            self.columns[entry_indices],
            self.values[entry_indices],
            lengths_to_offsets(lengths),
            self.width,
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with a dense weight vector."""
        return segment_sums(weights.take(self.columns) * self.values, self.bounds)
