"""Build shingle sets and token-combination prefixes for prefix filtering in a Jaccard join.

All sets use the same global order: by shingle frequency class, rarest first, then by hash. Each
shingle starts one signature. A rare shingle is a signature by itself; a frequent one is combined
with the next one or two, so that sharing a common phrase does not make two sets a candidate pair.

Suppose a set of n shingles has d deletions and e insertions. Its similarity to the original is at
least t only if d + t * e <= (1 - t) * n. Breaking a single-shingle signature costs 1 from this edit
budget, and breaking a combination costs at least t. The prefix is extended until the cost of its
disjoint signatures exceeds the budget, so every similar set contains one of them. The first
signature that two similar sets share is therefore in both prefixes, regardless of the frequencies.
"""

from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tillbook.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    to_list_array,
    mix64,
    concat_ranges,
    segment_sums,
    rolling_hashes,
)
from tillbook.llm.tasks import Columns
from tillbook.llm.words import Symbols, Texts

SKETCH_BITS = 1024
PROFILE_SCHEMA = """
    size int, fingerprint binary, sketch array<bigint>, wide_sketch array<bigint>,
    signatures array<bigint>, n_singles int, n_private int
"""

# A frequency class is the bit length of a document count. Pairs start at 16 and triples at 256.
_FIRST_PAIRED_CLASS = 5
_FIRST_TRIPLED_CLASS = 9
_CLASS_BITS = 6


def build_shingle_sets(column: pa.Array, width: int) -> Symbols:
    """Return each text's distinct shingles of ``width`` lowercase words as sorted 64-bit hashes.

    A shorter text yields a single shingle of all its words, and a text without words yields none.
    """
    words = Texts.of(column).lower().words()
    ngrams = words.grams(width)
    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_hashes = [
        rolling_hashes(
            words.hashes[words.bounds[text_index] : words.bounds[text_index + 1]], count
        )[0]
        for text_index, count in zip(short_indices, words.counts[short_indices])
    ]
    hashes = np.insert(
        ngrams.hashes, ngrams.bounds[short_indices], np.array(short_hashes, np.uint64)
    )
    bounds = lengths_to_offsets(np.maximum(ngrams.counts, words.counts > 0))

    is_first = np.ones(len(hashes), bool)
    for start, end in pairwise(bounds.tolist()):
        text_hashes = hashes[start:end]
        text_hashes.sort()
        is_first[start + 1 : end] = text_hashes[1:] != text_hashes[:-1]
    return Symbols(hashes[is_first], lengths_to_offsets(segment_sums(is_first, bounds)))


def get_frequency_classes(shingles: np.ndarray, counts: np.ndarray) -> pd.Series:
    """Return the frequency class of each frequent shingle. Unlisted shingles are in class 0."""
    return pd.Series(np.frexp(counts)[1].astype(np.int8), shingles.view(np.uint64))


def profile_shingle_sets(
    sets: Symbols, frequency_classes: pd.Series, threshold_percent: int
) -> Columns:
    """Compute the per-set columns used by the similarity join.

    Identical sets have the same ``fingerprint``. ``signatures`` is the prefix, whose first
    ``n_singles`` entries are single-shingle signatures. ``n_private`` counts the shingles that are
    rarer than the last one in the prefix; among near-duplicates, the least edited has the fewest.
    """
    lookup_indices = frequency_classes.index.get_indexer(sets.hashes)
    classes = np.zeros(len(lookup_indices), np.int64)
    classes[lookup_indices >= 0] = frequency_classes.to_numpy()[
        lookup_indices[lookup_indices >= 0]
    ]
    order = np.argsort(sets.texts << _CLASS_BITS | classes, kind="stable")
    shingles = sets.hashes[order]
    classes = classes[order]

    # Wider combinations could not exhaust the edit budget even if the prefix were the whole set.
    max_width = max((threshold_percent - 1) // max(100 - threshold_percent, 1), 1)
    widths = 1 + (classes >= _FIRST_PAIRED_CLASS) + (classes >= _FIRST_TRIPLED_CLASS)
    widths = np.minimum(widths, max_width)
    n_singles = segment_sums(widths == 1, sets.bounds)
    lengths = _compute_prefix_lengths(
        sets.counts,
        n_singles,
        segment_sums(widths == 2, sets.bounds),
        threshold_percent,
    )

    starts = concat_ranges(sets.bounds[:-1], lengths)
    bounds = lengths_to_offsets(lengths)
    set_ends = np.repeat(sets.bounds[1:], lengths)
    signatures = shingles[starts]
    for shift in (1, 2):
        to_extend = np.flatnonzero(
            (widths[starts] > shift) & (starts + shift < set_ends)
        )
        signatures[to_extend] = mix64(
            signatures[to_extend] * GOLDEN_GAMMA + shingles[starts[to_extend] + shift]
        )

    last_classes = classes[np.repeat(sets.bounds[:-1] + lengths - 1, lengths)]
    return {
        "size": sets.counts,
        "fingerprint": [
            xxhash.xxh128_digest(sets.hashes[start:end])
            for start, end in pairwise(sets.bounds)
        ],
        "sketch": _build_parity_sketches(sets, np.full(len(lengths), SKETCH_BITS)),
        "wide_sketch": _build_wide_sketches(sets),
        "signatures": to_list_array(signatures.view(np.int64), bounds),
        "n_singles": n_singles,
        "n_private": segment_sums(classes[starts] < last_classes, bounds),
    }


def _compute_prefix_lengths(
    sizes: np.ndarray,
    n_singles: np.ndarray,
    n_paired: np.ndarray,
    threshold_percent: int,
) -> np.ndarray:
    edit_budget = (100 - threshold_percent) * sizes
    n_combinations = (edit_budget - 100 * n_singles) // threshold_percent
    n_pairs = np.minimum(n_combinations, (n_paired + 1) // 2)
    extended_lengths = n_singles + 2 * n_pairs + 3 * (n_combinations - n_pairs)
    return np.minimum(
        np.where(n_combinations < 0, edit_budget // 100, extended_lengths) + 1, sizes
    )


def _build_wide_sketches(sets: Symbols) -> pa.Array:
    """Build sketches sized to the next power of two for sets larger than ``SKETCH_BITS``."""
    is_large = sets.counts > SKETCH_BITS
    large_sets = Symbols(
        sets.hashes[is_large[sets.texts]], lengths_to_offsets(sets.counts * is_large)
    )
    return _build_parity_sketches(
        large_sets, is_large.astype(np.int64) << np.frexp(sets.counts)[1]
    )


def _build_parity_sketches(sets: Symbols, num_bits: np.ndarray) -> pa.Array:
    """Build a bitmap for each set in which every shingle flips one bit.

    The Hamming distance between two sketches is a lower bound on the size of the sets' symmetric
    difference.
    """
    bounds = lengths_to_offsets(num_bits)
    bit_indices = bounds[sets.texts] + (
        sets.hashes.view(np.int64) & np.repeat(num_bits - 1, sets.counts)
    )
    parities = np.bincount(bit_indices, minlength=bounds[-1]).astype(np.uint8) & 1
    return to_list_array(np.packbits(parities).view(np.int64), bounds // 64)
