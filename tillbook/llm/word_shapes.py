"""Tokenize texts into words, numbers and symbols, and extract word-shape context features."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from tillbook.llm.arrays import lengths_to_offsets, concat_ranges
from tillbook.llm.words import Texts, build_byte_mask

# A symbol's shape ID is its ASCII code. Word shapes (by case) come next, then numbers (by length).
_LINE_BREAK = ord("\n")
_WORD_SHAPE_BASE = 128
_NUMBER_SHAPE_BASE = _WORD_SHAPE_BASE + 8
_MAX_NUMBER_LENGTH = 20
_NUM_SHAPES = 2 * (_NUMBER_SHAPE_BASE + _MAX_NUMBER_LENGTH + 1)

_SHAPE_OFFSETS = (-3, -2, -1, 0, 1, 2, 3)
_WORD_OFFSETS = (-5, -4, -3, -2, -1, 0, 1, 2)
_SHAPE_NGRAM_OFFSETS = ((-2, -1, 0), (-1, 0, 1), (0, 1, 2))
_NGRAM_HASH_BITS = 15
_CONTEXT_RADIUS = 5
_MAX_CHAIN_LENGTH = 128

_SPACE, _LETTER, _DIGIT, _SIGN = range(4)
_IS_UPPER = build_byte_mask("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_BYTE_CLASSES = np.select(
    [
        build_byte_mask(" \t\x0b\x0c\r"),
        _IS_UPPER
        | build_byte_mask("abcdefghijklmnopqrstuvwxyz")
        | (np.arange(256) >= 0x80),
        build_byte_mask("0123456789"),
    ],
    [_SPACE, _LETTER, _DIGIT],
    _SIGN,
).astype(np.uint8)


@dataclass(frozen=True)
class Tokens:
    """A tokenized batch of texts. Line breaks are tokens, and every text is padded with several.

    The lowest bit of a shape ID is set if no whitespace separates the token from the previous one.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Tokens":
        """Tokenize an Arrow column of strings."""
        texts = Texts.of(column)
        data = texts.data
        byte_classes = _BYTE_CLASSES.take(texts.data)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = (byte_classes[1:] != byte_classes[:-1]) | (
            byte_classes[1:] == _SIGN
        )
        starts = np.flatnonzero(is_boundary[:-1] & (byte_classes != _SPACE))
        ends = np.flatnonzero(is_boundary[1:] & (byte_classes != _SPACE)) + 1

        token_classes = byte_classes[starts]
        first_bytes = data[starts]
        lengths = ends - starts
        is_accented_capital = (first_bytes == 0xC3) & (
            data.take(starts + 1, mode="clip") < 0x9F
        )
        case_flags = (_IS_UPPER[first_bytes] | is_accented_capital) + 2 * _IS_UPPER[
            data[ends - 1]
        ]
        shapes = np.select(
            [token_classes == _LETTER, token_classes == _DIGIT],
            [
                _WORD_SHAPE_BASE + case_flags + 4 * (lengths > 2),
                _NUMBER_SHAPE_BASE + np.minimum(lengths, _MAX_NUMBER_LENGTH),
            ],
            first_bytes,
        )
        is_adjacent = data[starts - 1] > ord(" ")
        word_hashes = np.zeros(len(starts), np.uint64)
        is_word = token_classes == _LETTER
        word_hashes[is_word] = texts.lower().hash_slices(starts[is_word], ends[is_word])
        return cls(texts, starts, ends, 2 * shapes + is_adjacent, word_hashes)

    def features(self, cue_words: pd.Index) -> np.ndarray:
        """Return feature IDs by template and token: nearby shapes, cue words and shape trigrams."""
        num_tokens = len(self.shapes)
        shapes = np.pad(self.shapes, _CONTEXT_RADIUS, constant_values=2 * _LINE_BREAK)
        cue_ids = np.pad(cue_words.get_indexer(self.words) + 1, _CONTEXT_RADIUS)
        trigrams = (shapes[:-2] * _NUM_SHAPES + shapes[1:-1]) * _NUM_SHAPES + shapes[2:]
        trigrams = (trigrams * 0x9E3779B1 >> 32 - _NGRAM_HASH_BITS) & (
            1 << _NGRAM_HASH_BITS
        ) - 1

        templates = [
            *((shapes, offset) for offset in _SHAPE_OFFSETS),
            *((cue_ids, offset) for offset in _WORD_OFFSETS),
            *((trigrams, offsets[0]) for offsets in _SHAPE_NGRAM_OFFSETS),
        ]
        features = np.empty((len(templates), num_tokens), np.int64)
        for row, (source, offset), base in zip(
            features, templates, _template_bounds(cue_words)
        ):
            np.add(source[_CONTEXT_RADIUS + offset :][:num_tokens], base, out=row)
        return features

    def chains(self, scores: np.ndarray) -> np.ndarray:
        """Return the token offsets that delimit the sequences (chains) to label.

        Each line is one sequence, except that long lines are split where ``scores`` give label 0
        the largest margin.
        """
        line_bounds = np.append(0, np.flatnonzero(self.is_line_break) + 1)
        window_size = _MAX_CHAIN_LENGTH // 2
        line_lengths = np.diff(line_bounds)
        split_counts = np.where(
            line_lengths > _MAX_CHAIN_LENGTH, line_lengths // window_size, 0
        )
        window_starts = np.repeat(
            line_bounds[:-1], split_counts
        ) + window_size * concat_ranges(0, split_counts)
        window_scores = scores[window_starts[:, np.newaxis] + np.arange(window_size)]
        split_offsets = (
            window_scores[:, :, 0]
            - window_scores[:, :, 1:].max(axis=2, initial=-np.inf)
        ).argmax(axis=1)
        return np.union1d(line_bounds, window_starts + split_offsets)

    def places(self, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets to text indices and code point offsets within those texts."""
        text_indices = np.searchsorted(self.texts.bounds, byte_offsets, "right") - 1
        text_starts = self.texts.bounds[text_indices]
        continuation_offsets = np.flatnonzero(~self.texts.starts_character())
        continuation_counts = np.searchsorted(
            continuation_offsets, byte_offsets
        ) - np.searchsorted(continuation_offsets, text_starts)
        return text_indices, byte_offsets - text_starts - continuation_counts

    @property
    def is_line_break(self) -> np.ndarray:
        """Boolean mask of the line break tokens."""
        return self.shapes >> 1 == _LINE_BREAK


def feature_count(cue_words: pd.Index) -> int:
    """Return the size of the feature space for the given cue words."""
    return int(_template_bounds(cue_words)[-1])


def _template_bounds(cue_words: pd.Index) -> np.ndarray:
    template_counts = len(_SHAPE_OFFSETS), len(_WORD_OFFSETS), len(_SHAPE_NGRAM_OFFSETS)
    return lengths_to_offsets(
        np.repeat(
            [_NUM_SHAPES, len(cue_words) + 1, 1 << _NGRAM_HASH_BITS], template_counts
        )
    )
