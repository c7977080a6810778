"""A minimal perfect hash function built with the hash-and-displace algorithm.

Keys are hashed into buckets of about two keys each. Each bucket stores a pilot: a seed that maps
its keys to free slots. A singleton bucket stores a free slot directly, encoded as a negative
number, so the table is filled without gaps. A lookup reads one pilot.
"""

import numpy as np

from tillbook.llm.arrays import GOLDEN_GAMMA, mix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_slots: int) -> int:
    """Return the number of buckets, and therefore pilots, for ``num_slots`` keys."""
    return num_slots // 2 + 1


def get_buckets(keys: np.ndarray, num_slots: int) -> np.ndarray:
    """Return the bucket index of each unsigned 64-bit key."""
    return (mix64(keys ^ GOLDEN_GAMMA) % np.uint64(bucket_count(num_slots))).view(
        np.int64
    )


def get_slots(keys: np.ndarray, pilots: np.ndarray, num_slots: int) -> np.ndarray:
    """Return each key's slot, given its pilot. An unknown key maps to another key's slot."""
    hashed_slots = mix64(keys + pilots.astype(np.uint64) * GOLDEN_GAMMA) % np.uint64(
        num_slots
    )
    return np.where(pilots < 0, ~pilots, hashed_slots.view(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys to distinct slots in ``range(len(keys))``."""
    num_slots = len(keys)
    if len(np.unique(keys)) < num_slots:
        raise ValueError("the keys of a perfect hash must be distinct")
    buckets = get_buckets(keys, num_slots)
    pilots = np.zeros(bucket_count(num_slots), PILOT_DTYPE)
    bucket_sizes = np.bincount(buckets)[buckets]
    is_occupied = np.zeros(num_slots, bool)

    # Place the largest buckets first, vectorizing over all buckets of the same size.
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        while len(pending):
            candidate_slots = get_slots(
                keys[pending], pilots[buckets[pending]], num_slots
            )
            is_first = np.zeros(len(pending), bool)
            is_first[np.unique(candidate_slots, return_index=True)[1]] = True
            colliding_buckets = np.unique(
                buckets[pending[is_occupied[candidate_slots] | ~is_first]]
            )
            must_retry = np.isin(buckets[pending], colliding_buckets)
            is_occupied[candidate_slots[~must_retry]] = True
            pilots[colliding_buckets] += 1
            pending = pending[must_retry]

    pilots[buckets[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots
