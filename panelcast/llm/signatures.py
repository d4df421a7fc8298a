"""Covering signatures: any two similar sets share at least one (Arasu et al., 2006; Pagh, 2016).

Two sets that meet a Jaccard threshold differ in at most k elements. If the hash space is split into
more than k / 4 partitions, the sets differ in at most three elements in one of them. Each partition
has 15 buckets, indexed by the non-zero 4-bit vectors. Each such vector also defines a mask of the
eight buckets with which it has an odd dot product, and any three buckets are all excluded by some
mask. The two sets therefore match exactly under one mask, and the masked hash is a signature.
"""

import numpy as np

from panelcast.llm.words import ODD_MULTIPLIER

_N_BITS = 4
_CELLS = np.arange(1, 2**_N_BITS)
_PARITY_MATRIX = (
    np.bitwise_count(np.bitwise_and.outer(_CELLS, _CELLS)).astype(np.uint64) % 2
)


def _size_class_bounds(size: int, percent: int) -> tuple[int, int]:
    """Return the upper bounds of this size class and the next, which cover any larger similar set."""
    upper_bound = next_upper_bound = 0
    while upper_bound < size:
        upper_bound = next_upper_bound
        next_upper_bound = (next_upper_bound + 1) * 100 // percent
    return upper_bound, next_upper_bound


def covering_signatures(shared: np.ndarray, size: int, percent: int) -> np.ndarray:
    """Compute signatures for a set of ``size`` hashes, of which only ``shared`` occur in other sets.

    Sets in the same size class use the same partitioning. Each set also gets signatures for the
    next size class.
    """

    def max_hamming_distance(combined_size: int) -> int:
        return combined_size * (100 - percent) // (100 + percent)

    mixed_hashes = (shared ^ shared >> 29) * ODD_MULTIPLIER
    signatures = []
    for upper_bound in _size_class_bounds(size, percent):
        buckets = np.zeros(
            (max_hamming_distance(2 * upper_bound) // _N_BITS + 1, len(_CELLS)),
            np.uint64,
        )
        np.add.at(buckets.ravel(), (shared >> 32) * buckets.size >> 32, mixed_hashes)
        # Unshared hashes count against the distance budget, so the rest need fewer partitions.
        remaining_distance = max_hamming_distance(
            size + min(upper_bound, size * 100 // percent)
        ) - (size - len(shared))
        masked_sums = (
            buckets[: max(remaining_distance // _N_BITS + 1, 0)] @ _PARITY_MATRIX
        ).ravel()
        mask_ids = np.arange(len(masked_sums), dtype=np.uint64) + (upper_bound << 32)
        signatures.append(masked_sums + mask_ids * ODD_MULTIPLIER)
    return np.concatenate(signatures)
