"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015).

Each vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated
by three rounds of random sign flips and a fast Hadamard transform. A bucket ID concatenates several
such hashes, and each vector also probes its closest neighboring buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from coaudience.llm.batches import mix_hash64
from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

TRANSFORMS_PER_ROTATION = 3

# Below this width, sign flips and Hadamard transforms produce too few distinct rotations.
MIN_WIDTH = 32

# Bucket IDs store the table index above this many bits, so buckets sort by table.
CODE_BITS = 48

CALIBRATION_PAIRS = 2000


def padded_width(dimensions: int) -> int:
    """Return the power-of-two width to which vectors are zero-padded."""
    return max(MIN_WIDTH, 1 << (dimensions - 1).bit_length())


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    width = len(columns)
    result = np.ascontiguousarray(columns / math.sqrt(width))
    for level in range(width.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return result


@dataclass(frozen=True)
class Hashing:
    """LSH with ``tables`` tables, each using ``hashes`` per bucket and ``probes`` per vector."""

    tables: int
    hashes: int
    probes: int

    @classmethod
    def tuned(
        cls,
        num_vectors: int,
        dimensions: int,
        min_cosine: float,
        miss_rate: float,
        probes: int,
    ) -> "Hashing":
        """Tune ``hashes`` for about one vector per bucket and ``tables`` to meet ``miss_rate``.

        Single-table recall is measured on random pairs with a similarity of exactly ``min_cosine``.
        """
        width = padded_width(dimensions)
        single_table = cls(
            1, max(1, math.ceil(math.log(num_vectors, 2 * width))), probes
        )
        vectors_a, noise = np.random.default_rng(0).normal(
            size=(2, CALIBRATION_PAIRS, width)
        )
        vectors_a = normalize_rows(vectors_a)
        orthogonal = normalize_rows(
            noise - vectors_a * (noise * vectors_a).sum(axis=1, keepdims=True)
        )
        vectors_b = min_cosine * vectors_a + math.sqrt(1 - min_cosine**2) * orthogonal
        buckets_a = single_table.buckets(vectors_a)[:, 0]
        buckets_b = single_table.buckets(vectors_b)[:, 0]
        collided = (
            (buckets_a == buckets_b[:, :1]) | (buckets_b == buckets_a[:, :1])
        ).any(axis=1)
        table_miss_rate = (np.count_nonzero(~collided) + 1) / (CALIBRATION_PAIRS + 2)
        return replace(
            single_table, tables=math.ceil(math.log(miss_rate, table_miss_rate))
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return bucket IDs indexed by (vector, table, probe). Probe 0 is the primary bucket."""
        num_vectors, dimensions = vectors.shape
        padded = np.zeros((padded_width(dimensions), num_vectors), np.float32)
        padded[:dimensions] = vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        )

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        width, num_vectors = columns.shape
        codes, costs = np.zeros((num_vectors, 1), np.int64), np.zeros(
            (num_vectors, 1), np.float32
        )
        for hash_index in range(table * self.hashes, (table + 1) * self.hashes):
            rotated = _rotate(columns, hash_index).T.copy()
            axes = np.argsort(-np.abs(rotated), axis=1)[:, : self.probes]
            coords = np.take_along_axis(rotated, axes, axis=1)
            vertices = 2 * axes + (coords < 0)
            gaps = np.abs(coords[:, :1]) - np.abs(coords)
            codes = (codes[:, :, None] * 2 * width + vertices[:, None]).reshape(
                num_vectors, -1
            )
            costs = (costs[:, :, None] + gaps[:, None] ** 2).reshape(num_vectors, -1)
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.probes]
            codes, costs = (
                np.take_along_axis(arr, best_probes, axis=1) for arr in (codes, costs)
            )
        return table << CODE_BITS | codes % (1 << CODE_BITS)


def _rotate(columns: np.ndarray, hash_index: int) -> np.ndarray:
    num_signs = TRANSFORMS_PER_ROTATION * len(columns)
    flips = (
        mix_hash64(np.arange(hash_index * num_signs, (hash_index + 1) * num_signs))
        >> 63
    )
    for signs in (1 - 2 * flips.astype(np.float32)).reshape(
        TRANSFORMS_PER_ROTATION, -1, 1
    ):
        columns = hadamard(columns * signs)
    return columns


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, nonzero rows in double precision, avoiding overflow and underflow."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    scaled = np.ldexp(vectors.astype(np.float64), -exponent)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
