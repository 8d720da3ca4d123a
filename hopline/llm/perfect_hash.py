"""Build a minimal perfect hash function for one bounded partition of keys using hash-and-displace.

Keys are hashed into small buckets. Each bucket stores one ``pilot``, chosen so that the bucket's keys map to slots
without collisions (Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress", 2009). ``n`` keys thus fill
exactly the slots 0 to ``n - 1``, and a lookup reads a single pilot regardless of the number of keys.

Each key is passed as two independent uint64 hashes: one selects its bucket, and the other is displaced by the pilot.
"""

import numpy as np

from hopline.llm.word_arrays import combine_hashes

PILOT_DTYPE = np.dtype("<i4")
_KEYS_PER_BUCKET = 2


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(bucket_hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (bucket_hashes % np.uint64(bucket_count(n_keys))).astype(np.int64)


def compute_slots(
    slot_hashes: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot.

    A negative pilot encodes the slot directly. Unknown keys map to an arbitrary slot.
    """
    displaced = combine_hashes(
        combine_hashes(slot_hashes, pilots.astype(np.uint64)), slot_hashes
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for every bucket. Keys must be distinct, and the result is independent of their order.

    Large buckets are placed first, while most slots are free. Each candidate pilot is tested on all buckets of the
    same size at once, and single-key buckets are assigned the remaining slots.
    """
    n_keys = len(slot_hashes)
    buckets = compute_buckets(bucket_hashes, n_keys)
    order = np.lexsort((slot_hashes, buckets))
    buckets = buckets[order]
    slot_hashes = slot_hashes[order]
    if np.any((np.diff(buckets) == 0) & (np.diff(slot_hashes) == 0)):
        raise ValueError("A perfect hash function needs distinct keys.")

    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(sizes == size)
        pilot = np.zeros(1, PILOT_DTYPE)
        keys = slot_hashes[sizes[buckets] == size].reshape(-1, size)
        while len(pending_buckets):
            is_placed = _claim_slots(compute_slots(keys, pilot, n_keys), is_free)
            pilots[pending_buckets[is_placed]] = pilot
            pending_buckets = pending_buckets[~is_placed]
            keys = keys[~is_placed]
            pilot = pilot + 1
    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots


def _claim_slots(candidate_slots: np.ndarray, is_free: np.ndarray) -> np.ndarray:
    """Assign each row its ``candidate_slots`` if all are free and none collide.

    Updates ``is_free`` in place and returns a mask of the rows that were placed.
    """
    is_placed = is_free[candidate_slots].all(axis=1)
    _, inverse, n_claims = np.unique(
        candidate_slots[is_placed], return_inverse=True, return_counts=True
    )
    is_placed[is_placed] = (
        n_claims[inverse].reshape(-1, candidate_slots.shape[1]) == 1
    ).all(axis=1)
    is_free[candidate_slots[is_placed]] = False
    return is_placed
