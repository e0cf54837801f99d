"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), to a given depth.

Suffixes are first sorted into buckets by their leading q-gram. Each has a *bucket pointer*, the
start index of its bucket in the suffix array. If a bucket's suffixes share a d-byte prefix, sorting
them by the pointers of the suffixes d bytes later refines it. Refined pointers are written back
and used as the next sort keys, so each refinement doubles the sorted prefix length.
"""

import numpy as np

from coaudience.llm.batches import changes
from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

Q_GRAM_BYTES = 8


def leading_bytes(data: np.ndarray, n_bytes: int) -> np.ndarray:
    """Pack each suffix's first ``n_bytes`` (at most 8) into a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(len(data), ">u8", padded, strides=(1,))
    return words.astype(np.uint64) >> (64 - 8 * n_bytes)


def bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's bucket pointer after sorting by the first ``depth`` bytes.

    Suffixes of at least that length have equal pointers if and only if they share their first
    ``depth`` bytes. Otherwise, their pointers follow the lexicographic order of those bytes.
    """
    sorted_depth = min(Q_GRAM_BYTES, depth)
    pointers = np.zeros(len(data) + depth, np.int64)
    suffixes = positions = np.arange(len(data))
    keys = leading_bytes(data, sorted_depth)
    while len(suffixes):
        # Once buckets hold mostly true repeats, keys are nearly sorted, which favors a merge sort.
        order = np.argsort(
            keys, kind="stable" if sorted_depth > 2 * Q_GRAM_BYTES else None
        )
        suffixes = suffixes[order]
        is_bucket_start = changes(keys[order])
        buckets = np.maximum.accumulate(positions * is_bucket_start)
        pointers[suffixes] = buckets
        if sorted_depth == depth:
            break
        unresolved = np.flatnonzero(
            ~(is_bucket_start & np.append(is_bucket_start[1:], True))
        )
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        offset = min(sorted_depth, depth - sorted_depth)
        keys = buckets[unresolved] * len(data) + pointers[suffixes + offset]
        sorted_depth += offset
    return pointers[: len(data)]
