"""Random hyperplane (SimHash) sketches of vectors (Charikar, 2002).

A random hyperplane separates two vectors with probability equal to their angle divided by pi, so
the Hamming distance between their sketches is binomially distributed in any dimension.
"""

import math

import numpy as np

from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

SIGN_BITS = 128


def compute_sign_bits(vectors: np.ndarray) -> np.ndarray:
    """Return the signs of `SIGN_BITS` fixed random projections of each row, packed into bytes."""
    normals = np.random.RandomState(0).normal(size=(vectors.shape[1], SIGN_BITS))
    return np.packbits(vectors @ normals < 0, axis=1)


def max_hamming_distance(min_cosine: float, miss_rate: float) -> int:
    """Return the distance that a pair at ``min_cosine`` exceeds with probability <= ``miss_rate``."""
    flip_prob = math.acos(min_cosine) / math.pi
    tail_prob = 0.0
    for distance in range(SIGN_BITS, 0, -1):
        tail_prob += (
            math.comb(SIGN_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (SIGN_BITS - distance)
        )
        if tail_prob > miss_rate:
            return distance
    return 0
