"""K-core decomposition by tightening upper bounds (Montresor, De Pellegrini and Miorandi, 2013).

A node's degree bounds its core number. Peeling each block, with external neighbors retained until
their own bound is passed, tightens the bounds. They are exact once none of them decreases.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from coaudience.graph.blocks import (
    ARCS_PER_BLOCK,
    Adjacency,
    choose_block_count,
    assign_blocks,
    apply_per_block,
)
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize_with_metrics, short_lived_scratch

register_module_by_value(__name__)

CORE_SCHEMA = "node string, degree bigint, core_number bigint"


def core_numbers(arcs: DataFrame, arcs_per_block: int = ARCS_PER_BLOCK) -> DataFrame:
    """Compute the ``degree`` and ``core_number`` of each ``node`` that has an arc."""
    degrees = arcs.groupBy(col("src").alias("node")).agg(
        count("*").alias("degree"), count("*").alias("core_number")
    )
    metric_exprs = {"bounds": "coalesce(sum(core_number), 0)"}
    with short_lived_scratch(arcs.sparkSession) as persist_result:
        bounds, metrics = materialize_with_metrics(degrees, **metric_exprs)
        num_blocks, previous_metrics = (
            choose_block_count(arcs.sparkSession, metrics["bounds"], arcs_per_block),
            None,
        )
        while metrics != previous_metrics:
            arcs_with_bounds = arcs.join(
                bounds.selectExpr("node AS dst", "core_number AS bound"), "dst"
            )
            arc_counts = (
                assign_blocks(arcs_with_bounds, num_blocks)
                .groupBy("block", "src", "dst", "bound")
                .count()
            )
            previous_metrics = metrics
            bounds, metrics = materialize_with_metrics(
                apply_per_block(arc_counts, num_blocks, _peel_block, CORE_SCHEMA),
                **metric_exprs
            )
        return persist_result(bounds)


def _peel_block(arcs: pa.Table) -> pa.Table:
    block = Adjacency(arcs)
    num_nodes = len(block.nodes)
    counts = block.arcs["count"].to_numpy()
    bounds = block.arcs["bound"].to_numpy()
    degree = np.bincount(block.src, counts, num_nodes).astype(np.int64)
    external = np.flatnonzero(block.dst < 0)
    residual_degree = degree.copy()
    core = np.zeros(num_nodes, dtype=np.int64)
    while not core.all():
        k = bounds[external].min(initial=residual_degree[core == 0].min())
        expired = external[bounds[external] <= k]
        external = external[bounds[external] > k]
        np.subtract.at(residual_degree, block.src[expired], counts[expired])
        peeled = np.flatnonzero((core == 0) & (residual_degree <= k))
        while len(peeled):
            core[peeled] = k
            neighbors = block.dst[block.leaving_any(peeled)]
            neighbors = neighbors[neighbors >= 0]
            np.subtract.at(residual_degree, neighbors, 1)
            peeled = np.unique(
                neighbors[(core[neighbors] == 0) & (residual_degree[neighbors] <= k)]
            )
    return pa.table({"node": block.nodes, "degree": degree, "core_number": core})
