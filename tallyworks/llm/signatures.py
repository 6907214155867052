"""Vectorized MinHash and SuperMinHash signatures, with LSH banding.

Sets are passed as two parallel arrays: each element's set index (``owners``, sorted) and its hash (``elements``).
"""

import math
from dataclasses import dataclass

import numpy as np

from tallyworks.llm.batches import splitmix64

_MAX_HASH = np.iinfo(np.uint64).max
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters: two signatures collide if all ``rows`` values match in at least one of their ``bands``."""

    bands: int
    rows: int

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket key for each signature and band."""
        keys = np.tile(np.arange(self.bands, dtype=np.uint64), (len(signatures), 1))
        for row in range(self.rows):
            keys = splitmix64(keys) + signatures[:, row :: self.rows]
        return splitmix64(keys).view(np.int64)


def tune_banding(threshold: float, miss_rate: float, max_size: int) -> LshBanding:
    """Return the most selective banding of at most ``max_size`` values that meets ``miss_rate`` at ``threshold``."""
    for rows in range(max_size, 0, -1):
        collision_prob = threshold**rows
        bands = (
            1
            if collision_prob == 1
            else math.log(miss_rate) / math.log1p(-max(collision_prob, 1e-12))
        )
        if math.ceil(bands) * rows <= max_size:
            return LshBanding(math.ceil(bands), rows)
    raise ValueError(
        f"A signature of {max_size} values cannot reach a miss rate of {miss_rate} at {threshold}."
    )


def minhash(
    owners: np.ndarray, elements: np.ndarray, sets: int, size: int
) -> np.ndarray:
    """Return each set's minimum hash under ``size`` independent permutations, or zeros for an empty set."""
    set_starts = np.flatnonzero(np.diff(owners, prepend=-1))
    values = elements.astype(np.uint32)
    signatures = np.zeros((size, sets), np.uint64)
    factors, offsets = (
        splitmix64(np.arange(2 * size, dtype=np.uint64))
        .astype(np.uint32)
        .reshape(2, -1)
    )
    signatures[:, owners[set_starts]] = [
        np.minimum.reduceat(values * factor + offset, set_starts)
        for factor, offset in zip(factors | 1, offsets)
    ]
    return signatures.T


def superminhash(
    owners: np.ndarray, elements: np.ndarray, sets: int, size: int
) -> np.ndarray:
    """Compute SuperMinHash signatures (Ertl, 2017), which estimate similarity with lower variance than MinHash.

    Each element permutes the signature's slots using its own random stream. Its candidate value for the slot at rank
    j is j plus a random fraction. All elements advance one Fisher-Yates step at a time. A set stops early once all of
    its slots are filled, since later ranks cannot lower any value.
    """
    signatures = np.full((sets, size), _MAX_HASH)
    unfinished = np.bincount(owners, minlength=sets) > 0
    rng_states = elements
    permutations = np.broadcast_to(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), (len(elements), size)
    )
    row_idx = np.arange(len(elements))
    for rank in range(size):
        rng_states = splitmix64(rng_states)
        swap_idx = rank + (
            (rng_states >> _HALF_HASH_BITS) * np.uint64(size - rank) >> _HALF_HASH_BITS
        ).astype(np.intp)
        candidates = np.uint64(rank) << _HALF_HASH_BITS | rng_states.astype(np.uint32)
        np.minimum.at(
            signatures.reshape(-1),
            owners * size + permutations[row_idx, swap_idx],
            candidates,
        )
        unfinished[unfinished] = signatures[unfinished].max(axis=1) == _MAX_HASH
        active = np.flatnonzero(unfinished[owners])
        if not len(active):
            break
        owners = owners[active]
        rng_states = rng_states[active]
        swap_idx = swap_idx[active]
        row_idx = row_idx[active]
        if rank == 0:
            # Large sets are finished by now, so permutations are allocated only for the elements of small sets.
            permutations = permutations[: len(row_idx)].copy()
            row_idx = np.arange(len(row_idx))
        permutations[row_idx, swap_idx] = permutations[row_idx, rank]
    return signatures
