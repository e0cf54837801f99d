"""Hyperdimensional text profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a random vector of +1 and -1, stored as bits. A trigram *binds* its letters: each
letter's vector is rotated by its position, and the three are multiplied elementwise (XOR on bits).
A profile *bundles* trigrams by summing their vectors. Distinct trigrams are nearly orthogonal, so
the cosine similarity of two fixed-size profiles approximates that of their trigram weights.
"""

import sys

import numpy as np
import pandas as pd
import pyarrow as pa

from coaudience.llm.batches import sizes_to_offsets, mix_hash64
from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

GRAM_LETTERS = 3
LETTER_BITS = 21
WORD_BITS = 64

# Separator symbol that replaces each run of non-letter characters.
BLANK = 0

GRAMS_PER_CHUNK = 256


def build_letter_table() -> np.ndarray:
    """Build a lookup table mapping letters to lowercase and all other code points to `BLANK`."""
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    letters = np.flatnonzero(np.strings.isalpha(characters))
    uppercase = np.intersect1d(
        letters, np.flatnonzero(np.strings.istitle(characters)), True
    )
    table = np.full(len(characters), BLANK, np.int32)
    table[letters] = letters
    table[uppercase] = [ord(chr(code_point).lower()[0]) for code_point in uppercase]
    return table


def count_trigrams(
    texts: pa.Array, group_ids: np.ndarray, letter_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct trigrams in ``texts`` and their counts per group.

    Texts are padded with `BLANK` at both ends, so any text containing a letter has a trigram.
    """
    decoded = [
        f" {text.decode(errors='replace')} "
        for text in texts.cast("binary").to_pylist()
    ]
    offsets = sizes_to_offsets(np.fromiter(map(len, decoded), np.int64))
    symbols = letter_table.take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    keep_mask = (symbols != BLANK) | (np.roll(symbols, 1) != BLANK)
    keep_mask[offsets[:-1]] = True
    offsets -= np.flatnonzero(~keep_mask).searchsorted(offsets)
    symbols = np.append(symbols[keep_mask], np.full(GRAM_LETTERS, BLANK, np.int64))
    trigrams = np.zeros(offsets[-1], np.int64)
    for position in range(GRAM_LETTERS):
        trigrams |= symbols[position : position + len(trigrams)] << (
            LETTER_BITS * position
        )
    for offset_from_end in range(1, GRAM_LETTERS):
        trigrams[np.maximum(offsets[1:] - offset_from_end, offsets[:-1])] = BLANK
    codes, distinct = pd.factorize(trigrams, size_hint=1 << 14)
    flat_indices = (
        np.repeat(group_ids.astype(np.int64) * len(distinct), np.diff(offsets)) + codes
    )
    counts = np.bincount(flat_indices, minlength=(group_ids.max() + 1) * len(distinct))
    is_valid = distinct != BLANK
    return distinct[is_valid], counts.reshape(-1, len(distinct)).compress(
        is_valid, axis=1
    )


def bound(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each trigram's hypervector packed into 64-bit words. Rotations shift whole words."""
    num_words = dimensions // WORD_BITS
    vectors = np.zeros((len(trigrams), num_words), np.uint64)
    for position in range(GRAM_LETTERS):
        codes, letters = pd.factorize(
            (trigrams >> (LETTER_BITS * position)) % (1 << LETTER_BITS)
        )
        letter_vectors = mix_hash64(letters[:, None] * num_words + np.arange(num_words))
        vectors ^= np.roll(letter_vectors, position, axis=1)[codes]
    return vectors


def bundle_profiles(
    trigrams: np.ndarray, counts: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build one profile per row of trigram ``counts``.

    Each trigram is weighted by the square root of its count so that frequent trigrams do not
    dominate. Weights are rounded to integers, which makes the sums exact and order-independent.
    """
    weights = np.rint(np.sqrt(counts, dtype=np.float32))
    totals = weights.sum(axis=1, keepdims=True, dtype=np.float64)
    sum_dtype = np.float32 if totals.max(initial=0) < 2**24 else np.float64
    vectors = bound(trigrams, dimensions).view(np.uint8)
    negative_sums = np.zeros((len(counts), dimensions), sum_dtype)
    for start in range(0, len(trigrams), GRAMS_PER_CHUNK):
        chunk = slice(start, start + GRAMS_PER_CHUNK)
        negative_sums += weights[:, chunk] @ np.unpackbits(
            vectors[chunk], axis=1
        ).astype(sum_dtype)
    return totals - 2.0 * negative_sums
