"""Vectorized tokenization and hashing of text batches, without a Python object per word."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    segment_sums,
    rolling_hashes,
)

# Number of newline bytes appended to each text. The padding separates adjacent texts and lets the
# hash function read eight bytes at any position without going out of bounds.
PADDING_BYTES = 8
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_mask(characters: str) -> np.ndarray:
    """Build a 256-entry lookup table that is true for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


@dataclass(frozen=True)
class Symbols:
    """The words or characters of a batch of texts, each encoded as an unsigned 64-bit integer.

    The symbols of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of symbols in each text."""
        return np.diff(self.bounds)

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each symbol belongs to."""
        return segment_ids(self.bounds)

    def gram_starts(self, n: int) -> np.ndarray:
        """Return the start positions of all n-grams that do not cross a text boundary."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - n + 1, 0))

    def grams(self, n: int) -> "Symbols":
        """Return the hashed n-grams of each text."""
        hashes = rolling_hashes(self.hashes, n)[self.gram_starts(n)]
        return Symbols(hashes, lengths_to_offsets(np.maximum(self.counts - n + 1, 0)))

    def within_texts(self) -> pd.Index:
        """Return hashes salted by text index, so that symbols only match within the same text."""
        return pd.Index(mix64(self.hashes) + self.texts.view(np.uint64))

    def is_repeat(self, *, first_too: bool = False) -> np.ndarray:
        """Flag duplicate symbols within each text. ``first_too`` also flags first occurrences."""
        return self.within_texts().duplicated(keep=False if first_too else "first")

    def in_repeated_grams(self, n: int) -> np.ndarray:
        """Count the symbols in each text covered by an n-gram that occurs more than once in it."""
        starts = self.gram_starts(n)[self.grams(n).is_repeat(first_too=True)]
        is_covered = np.zeros(len(self.hashes), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        return segment_sums(is_covered, self.bounds)


@dataclass(frozen=True)
class Texts:
    """UTF-8 texts in one buffer. Text ``i`` starts at ``bounds[i]`` and is followed by padding."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Copy an Arrow string column into a padded buffer. The column must not contain nulls."""
        padded = pc.binary_join_element_wise(
            column.cast(pa.string()), "", "\n" * PADDING_BYTES
        )
        bounds = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        return cls(
            np.frombuffer(padded.buffers()[2] or b"", np.uint8, bounds[-1]), bounds
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def lower(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        is_upper = self.data - np.uint8(ord("A")) < 26
        return Texts(self.data + is_upper.view(np.uint8) * np.uint8(32), self.bounds)

    def in_word(self) -> np.ndarray:
        """Return a mask of the bytes that are not ASCII whitespace."""
        return (self.data != ord(" ")) & (self.data - np.uint8(ord("\t")) > 4)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 code point."""
        return self.data & 0xC0 != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text, including its padding."""
        return segment_sums(mask, self.bounds)

    @staticmethod
    def runs(mask: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the true runs in ``mask``. Padding must be false."""
        return np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T.copy()

    def words(self, word_mask: np.ndarray | None = None) -> Symbols:
        """Hash each run of bytes selected by ``word_mask``. By default, split on whitespace."""
        starts, ends = self.runs(self.in_word() if word_mask is None else word_mask)
        return Symbols(
            self.hash_slices(starts, ends), np.searchsorted(starts, self.bounds)
        )

    def repeated_lines(self) -> np.ndarray:
        """Count the non-blank lines in each text that duplicate an earlier line."""
        starts, ends = self.runs(self.data != ord("\n"))
        lines = Symbols(
            self.hash_slices(starts, ends), np.searchsorted(starts, self.bounds)
        )
        has_word = segment_sums(self.in_word(), np.append(starts, len(self.data))) > 0
        return segment_sums(lines.is_repeat() & has_word, lines.bounds)

    def characters(self) -> Symbols:
        """Return the code points of each text, excluding padding."""
        code_points = np.frombuffer(
            self.data.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        padded_lengths = self.count(self.starts_character())
        unpadded = code_points[
            concat_ranges(
                lengths_to_offsets(padded_lengths)[:-1], padded_lengths - PADDING_BYTES
            )
        ]
        return Symbols(
            unpadded.astype(np.uint64),
            lengths_to_offsets(padded_lengths - PADDING_BYTES),
        )

    def hash_slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each slice, reading them in 8-byte blocks."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,)
        )
        lengths = ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA

        long_slices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_slices] - 1) >> 3
        slice_indices = np.repeat(long_slices, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        block_masks = _LOW_BYTE_MASKS[
            np.minimum(lengths[slice_indices] - block_offsets, 8)
        ]
        blocks = uint64_view[starts[slice_indices] + block_offsets] & block_masks
        np.add.at(
            hashes, slice_indices, mix64(mix64(blocks) + block_offsets.view(np.uint64))
        )
        return hashes
