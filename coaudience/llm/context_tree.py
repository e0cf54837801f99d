"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995; Volf, 2002).

Each byte is decomposed into eight binary decisions, each with a context tree over the preceding
bytes. A node holds a Krichevsky-Trofimov (KT) estimate for its decision. Its weighted probability
is the mean of that estimate and the product of its children's weighted probabilities, which gives
a mixture over all prunings of the tree.

The KT estimate depends only on counts, not on symbol order, so the trees can be built by counting
*n-grams*: a byte and its context, packed into one integer with the nearest context byte most
significant and the byte itself least significant. Subtrees rooted at two-byte contexts are weighted
in parallel. Only their sums are collected for the top two levels, which have at most 257 * 255
nodes.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from coaudience.llm.batches import (
    Batches,
    flatten_bytes,
    chunk_ranges,
    rebatch_by_group,
)
from coaudience.shipping import register_module_by_value
from coaudience.workspace import get_parallelism

register_module_by_value(__name__)

# Sentinel marking the start and end of a text. This byte never occurs in valid UTF-8.
BOUNDARY = 0xFF

SUBTREE_DEPTH = 2
MAX_DEPTH = 6
GRAMS_PER_CHUNK = 100_000


class TreeLevel(NamedTuple):
    """Per-node values at one tree depth: the log weighted probability, the posterior probability
    that the node is a leaf, and the KT estimate that the next bit is 1."""

    log_weighted: np.ndarray
    ends_here: np.ndarray
    estimate: np.ndarray

    def mixed(self, nodes: np.ndarray, child_probs: np.ndarray) -> np.ndarray:
        """Return P(bit = 1) at ``nodes``, mixing in the probability from each path's child node."""
        return child_probs + self.ends_here[nodes] * (
            self.estimate[nodes] - child_probs
        )


def extract_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram for every byte and end-of-text marker, with per-text offsets."""
    data, offsets = flatten_bytes(texts)
    symbols = np.insert(data, offsets[1:], BOUNDARY)
    offsets = offsets + np.arange(len(offsets))
    ngrams = np.zeros(len(symbols), np.int64)
    context_bytes = symbols
    for _ in range(depth):
        context_bytes = np.roll(context_bytes, 1)
        context_bytes[offsets[:-1]] = BOUNDARY
        ngrams |= context_bytes
        ngrams <<= 8
    ngrams |= symbols
    return ngrams, offsets


def with_gram_probabilities(counts: DataFrame, depth: int) -> DataFrame:
    """Add ``log10p``, the log10 probability of each n-gram's byte given its context.

    ``counts`` is materialized and has one row per n-gram ``key``, with its training count
    (``trained``) and total count (``uses``). N-grams unseen in training also get a probability.
    """
    subtrees = (
        counts.withColumn("subtree", shiftright("key", 8 * (depth + 1 - SUBTREE_DEPTH)))
        .repartition(get_parallelism(counts.sparkSession), "subtree")
        .sortWithinPartitions("key")
    )
    sums = (
        subtrees.mapInArrow(
            partial(_subtree_sums, depth),
            "node bigint, zeros double, ones double, below double",
        )
        .groupBy("node")
        .sum("zeros", "ones", "below")
        .toArrow()
    )
    nodes, *columns = (column.to_numpy() for column in sums.columns)
    zeros, ones, log_children = (
        np.bincount(nodes, column, 256 * 256) for column in columns
    )
    first = _compute_weighted_level(zeros, ones, log_children)
    root = _compute_weighted_level(
        *(arr.reshape(256, 256).sum(0) for arr in (zeros, ones, first.log_weighted))
    )
    return subtrees.mapInArrow(
        partial(_predict, depth, first, root),
        "key bigint, trained bigint, uses bigint, log10p double",
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.fromiter(map(math.lgamma, distinct.tolist()), float, len(distinct))[
        inverse
    ]


def _compute_weighted_level(
    zeros: np.ndarray, ones: np.ndarray, log_children: np.ndarray | None
) -> TreeLevel:
    """Build a tree level from bit counts and summed child log probabilities (None for leaves)."""
    log_kt = (
        _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1)
    ) - 2 * math.lgamma(0.5)
    estimate = (ones + 0.5) / (zeros + ones + 1)
    if log_children is None:
        return TreeLevel(log_kt, np.ones(len(ones)), estimate)
    log_sum = np.logaddexp(log_kt, log_children)
    return TreeLevel(log_sum - math.log(2), np.exp(log_kt - log_sum), estimate)


class _BitDecision:
    """Context-tree state for one bit position, weighted from the leaves up to the subtree roots.

    A node key consists of the context bytes followed by a byte identifying the decision: a
    leading 1, then the preceding bits of the current byte.
    """

    def __init__(
        self, ngrams: np.ndarray, trained: np.ndarray, depth: int, bit_index: int
    ):
        self.bits = ngrams >> (7 - bit_index) & 1
        self.nodes, self.paths = np.unique(
            ngrams >> 8 << 8 | (ngrams & 255 | 256) >> (8 - bit_index),
            return_inverse=True,
        )
        self.ones = np.bincount(self.paths, trained * self.bits)
        self.zeros = np.bincount(self.paths, trained) - self.ones
        self.level = _compute_weighted_level(self.zeros, self.ones, None)
        self.chance_of_one = self.level.estimate[self.paths]
        for _ in range(depth - SUBTREE_DEPTH):
            self.nodes, parent_indices, self.zeros, self.ones, log_children = (
                self.summed_by_parent()
            )
            self.paths = parent_indices[self.paths]
            self.level = _compute_weighted_level(self.zeros, self.ones, log_children)
            self.chance_of_one = self.level.mixed(self.paths, self.chance_of_one)

    def summed_by_parent(self) -> tuple[np.ndarray, ...]:
        """Return the parent nodes, each node's parent index, and child values summed by parent."""
        parent_nodes, parent_indices = np.unique(
            _parents(self.nodes), return_inverse=True
        )
        values = (self.zeros, self.ones, self.level.log_weighted)
        return (
            parent_nodes,
            parent_indices,
            *(np.bincount(parent_indices, arr) for arr in values),
        )


def _parents(nodes: np.ndarray) -> np.ndarray:
    """Return each node's parent key by dropping the oldest context byte."""
    return nodes >> 16 << 8 | nodes & 255


def _iter_bit_decisions(
    depth: int, batches: Batches
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    for batch, offsets in rebatch_by_group(batches, ["subtree"]):
        for start, stop in chunk_ranges(offsets, GRAMS_PER_CHUNK, GRAMS_PER_CHUNK):
            rows = batch.slice(offsets[start], offsets[stop] - offsets[start])
            build_decision = partial(
                _BitDecision, rows["key"].to_numpy(), rows["trained"].to_numpy(), depth
            )
            yield rows, map(build_decision, range(8))


def _subtree_sums(depth: int, batches: Batches) -> Batches:
    totals = np.zeros((3, 256 * 256))
    for _, decisions in _iter_bit_decisions(depth, batches):
        for decision in decisions:
            nodes, _, *sums = decision.summed_by_parent()
            totals[:, nodes] += sums
    seen_nodes = np.flatnonzero(totals[:2].any(axis=0))
    yield pa.record_batch(
        [seen_nodes, *totals[:, seen_nodes]], ["node", "zeros", "ones", "below"]
    )


def _predict(
    depth: int, first: TreeLevel, root: TreeLevel, batches: Batches
) -> Batches:
    for rows, decisions in _iter_bit_decisions(depth, batches):
        log10p = np.zeros(len(rows))
        for decision in decisions:
            nodes = _parents(decision.nodes)[decision.paths]
            prob_one = root.mixed(
                _parents(nodes), first.mixed(nodes, decision.chance_of_one)
            )
            log10p += np.log10(np.where(decision.bits, prob_one, 1 - prob_one))
        yield rows.select(["key", "trained", "uses"]).append_column(
            "log10p", pa.array(log10p)
        )
