"""HyperMinHash sketches (Yu and Weber, 2017).

A set's hashes are partitioned into buckets by their leading bits. Each bucket's minimum hash is
compressed to a 16-bit register: 5 bits for the leading-zero count, 10 for the mantissa that
follows, and 1 to flag an empty bucket that was filled from another bucket by densification.
"""

import numpy as np

from coaudience.llm.batches import changes, mix_hash64
from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
MAX_LEADING_ZEROS = 30
DENSIFIED_FLAG = np.uint16(1 << 15)
REGISTER = np.dtype("<u2")

# Entry z is the lower bound for hashes with z leading zeros, as a fraction of the hash range.
_FLOORS = 0.5 ** np.arange(1, MAX_LEADING_ZEROS + 2)


def registers(set_indices: np.ndarray, hashes: np.ndarray, num_sets: int) -> np.ndarray:
    """Build one row of registers per set from 64-bit hashes sorted by set index, then by value."""
    buckets = (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    is_min = changes(set_indices, buckets)
    fraction = ((hashes[is_min] << BUCKET_BITS) >> 11 | 1) * 2.0**-53
    significand, exponent = np.frexp(fraction)
    leading_zeros = np.minimum(-exponent, MAX_LEADING_ZEROS)
    mantissa = ((2 * significand - 1) * (1 << MANTISSA_BITS)).astype(np.int64)
    table = np.zeros((num_sets, BUCKETS), REGISTER)
    table[set_indices[is_min], buckets[is_min]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return _densify(table)


def _densify(table: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty bucket in its own random probe sequence.

    Otherwise, a small set's LSH bands would be mostly empty and match those of any other small set.
    After densification, two sets match on a register with probability equal to their Jaccard index
    (Shrivastava, 2017).
    """
    probe_order = (
        mix_hash64(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS).argsort(axis=0)
    )
    densified = table.copy()
    rows, buckets = np.nonzero((table == 0) & table.any(axis=1, keepdims=True))
    for source_buckets in probe_order:
        candidates = table[rows, source_buckets[buckets]]
        found = candidates > 0
        densified[rows[found], buckets[found]] = candidates[found] | DENSIFIED_FLAG
        rows, buckets = rows[~found], buckets[~found]
    return densified


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate register collisions caused by quantization between disjoint sets of these sizes."""
    load = size / BUCKETS
    other_loads = other_sizes / BUCKETS
    joint_tail = np.exp(-np.multiply.outer(load + other_loads, _FLOORS))
    cell_widths = _FLOORS / (1 << MANTISSA_BITS)
    return (
        BUCKETS
        * load
        * other_loads
        / (load + other_loads)
        * ((joint_tail - joint_tail**2) @ cell_widths)
    )


class Sketches:
    """HyperMinHash sketches of non-empty sets, with their cardinalities."""

    def __init__(self, table: np.ndarray, sizes: np.ndarray):
        self._table, self._sizes = table, sizes
        self._occupied = _pack_bit_rows(table < DENSIFIED_FLAG)

    def jaccard(
        self, row: int, other_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return collision-corrected Jaccard estimates against ``other_rows``, and sample sizes."""
        occupied = self._occupied[row]
        match_bits = (
            _pack_bit_rows(self._table[other_rows] == self._table[row]) & occupied
        )
        matches = np.bitwise_count(match_bits).sum(axis=1)
        sample_sizes = np.bitwise_count(self._occupied[other_rows] | occupied).sum(
            axis=1
        )
        collisions = expected_collisions(self._sizes[row], self._sizes[other_rows])
        return (matches - collisions) / (sample_sizes - collisions), sample_sizes


def _pack_bit_rows(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags).view(np.uint64).reshape(len(flags), -1)
