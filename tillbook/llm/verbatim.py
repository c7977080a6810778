"""Find the positions of exact word n-gram matches between texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from tillbook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    value_counts,
    rolling_hashes,
)
from tillbook.llm.words import Symbols

_MATCH_BATCH_SIZE = 4096


@dataclass(frozen=True)
class RunIndex:
    """An inverted index of n-grams of ``width`` words.

    The n-grams with hash ``hashes[i]`` start at ``starts[bounds[i]:bounds[i+1]]``.
    """

    width: int
    hashes: pd.Index
    starts: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Symbols, text_idx: np.ndarray, width: int) -> "RunIndex":
        """Index every n-gram of the selected texts. Each must have at least ``width`` words."""
        starts = concat_ranges(
            words.bounds[text_idx], words.counts[text_idx] - width + 1
        )
        hashes = rolling_hashes(words.hashes, width)[starts]
        unique_hashes, counts = value_counts(hashes)
        return cls(
            width,
            pd.Index(unique_hashes),
            starts[np.argsort(hashes)],
            lengths_to_offsets(counts),
        )

    def matches(self, words: Symbols) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of n-gram matches as (starts in ``words``, starts in the indexed words)."""
        hash_idx = self.hashes.get_indexer(rolling_hashes(words.hashes, self.width))
        hits = np.flatnonzero(hash_idx >= 0)
        hits = hits[words.texts[hits] == words.texts[hits + self.width - 1]]
        if not len(hits):
            return
        counts = np.diff(self.bounds)
        batch_ids = np.cumsum(counts[hash_idx[hits]]) // _MATCH_BATCH_SIZE
        for query_starts in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
            ngram_ids = hash_idx[query_starts]
            yield query_starts.repeat(counts[ngram_ids]), self.starts[
                concat_ranges(self.bounds[ngram_ids], counts[ngram_ids])
            ]
