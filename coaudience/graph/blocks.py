"""Block-centric processing (Tian et al., 2013): a task updates many nodes per superstep.

Nodes are hash-partitioned into blocks of bounded size. A task receives its block's internal arcs
individually, and cross-block arcs only as sums pre-aggregated by Spark. Updates propagate within
a block without a Spark job per hop, and between blocks through the next superstep's shuffle.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)

ARCS_PER_BLOCK = 1_000_000
MIN_BLOCKS = 4


def choose_block_count(spark: SparkSession, num_arcs: int, arcs_per_block: int) -> int:
    """Return a block count that bounds the arcs per block and gives every core at least one."""
    return max(
        MIN_BLOCKS,
        spark.sparkContext.defaultParallelism,
        math.ceil(num_arcs / arcs_per_block),
    )


def assign_blocks(arcs: DataFrame, num_blocks: int) -> DataFrame:
    """Add the ``block`` of each arc's ``src``, and set ``dst`` to null for cross-block arcs."""
    src_block, dst_block = (
        f"pmod(hash({endpoint}), {num_blocks})" for endpoint in ("src", "dst")
    )
    return arcs.selectExpr(
        f"{src_block} AS block",
        f"if({src_block} = {dst_block}, dst, NULL) AS dst",
        *(column for column in arcs.columns if column != "dst"),
    )


def apply_per_block(
    arcs: DataFrame, num_blocks: int, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the rows of each ``block``, using one Spark task per block."""
    return (
        arcs.repartitionById(num_blocks, col("block"))
        .groupBy("block")
        .applyInArrow(func, schema)
    )


def lookup_indices(values: pa.ChunkedArray, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 for null or missing values."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


class Adjacency:
    """A task's arcs in compressed sparse row (CSR) form, with sources indexed in name order."""

    def __init__(self, arcs: pa.Table):
        self.nodes = pc.unique(arcs["src"]).sort()
        src = lookup_indices(arcs["src"], self.nodes)
        dst = lookup_indices(arcs["dst"], self.nodes)
        order = np.lexsort((dst, src))
        self.arcs = arcs.take(order)
        self.src = src[order]
        self.dst = dst[order]
        self.starts = np.searchsorted(self.src, np.arange(len(self.nodes) + 1))

    def leaving(self, node: int) -> slice:
        """Return the slice that selects one node's outgoing arcs."""
        return slice(self.starts[node], self.starts[node + 1])

    def leaving_any(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the outgoing arcs of all given nodes."""
        counts = self.starts[nodes + 1] - self.starts[nodes]
        offsets = self.starts[nodes] - (np.cumsum(counts) - counts)
        return np.repeat(offsets, counts) + np.arange(counts.sum())
