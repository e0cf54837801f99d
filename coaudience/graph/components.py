"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020).

Each node is labelled with the node of lowest random priority that is reachable within a task, and
nodes with the same label are merged. This removes a constant fraction of the nodes on average,
so even a long path is fully contracted in a logarithmic number of steps.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from coaudience.graph.community_graph import resolve_labels, relabel
from coaudience.operators.skew import join_skewed
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize, materialize_with_metrics

register_module_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def label_components(edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK) -> DataFrame:
    """Return each ``node`` with a ``label`` that uniquely identifies its connected component.

    Nodes are strings, numbers or bytes. Use a self-loop to include a node that may be isolated.
    No task holds more than ``chunk_size`` edges at a time.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    schema = f"node {node_type}, label {node_type}, priority bigint"
    levels = []
    for level in count():
        edges, edge_metrics = materialize_with_metrics(
            edges.select("src", "dst"), edges="count(*)"
        )
        # Fuller chunks contract more nodes per task, so fewer levels are needed.
        num_partitions = max(1, math.ceil(edge_metrics["edges"] / chunk_size))
        prioritized = edges.coalesce(num_partitions).selectExpr(
            "src",
            "dst",
            f"xxhash64(src, {level}) AS src_priority",
            f"xxhash64(dst, {level}) AS dst_priority",
        )
        local_labels = materialize(
            prioritized.mapInArrow(partial(_label_chunks, chunk_size), schema)
        )
        labels, label_metrics = materialize_with_metrics(
            local_labels.groupBy("node").agg(
                expr("min_by(label, struct(priority, label)) AS label"),
                expr("min(label) <> max(label) AS disputed"),
            ),
            disputes="count_if(disputed)",
        )
        levels.append(labels.drop("disputed"))
        if not label_metrics["disputes"]:
            return resolve_labels(levels)
        star_edges = local_labels.selectExpr("label AS src", "node AS dst")
        edges = (
            relabel(star_edges, labels)
            .filter("src <> dst")
            .distinct()
            .hint("rebalance", "src")
        )


def label_components_by_min_name(
    edges: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return each ``node`` with its component's smallest node ``name`` and ``size``."""
    labels = label_components(edges, chunk_size)
    components = labels.groupBy("label").agg(
        F.min("node").alias("name"), F.count("*").alias("size")
    )
    return join_skewed(labels, components, "label", "size").select(
        "node", "name", "size"
    )


def _label_chunks(
    chunk_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            batch_slice = batch.slice(start, chunk_size)
            if buffered_rows + len(batch_slice) > chunk_size:
                yield _label_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
            buffer.append(batch_slice)
            buffered_rows += len(batch_slice)
    if buffer:
        yield _label_chunk(pa.Table.from_batches(buffer))


def _label_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Label each node with the node of lowest priority value reachable within this chunk."""
    endpoints = pa.concat_tables(
        edges.select([endpoint, f"{endpoint}_priority"]).rename_columns(
            ["node", "priority"]
        )
        for endpoint in ("src", "dst")
    )
    distinct_nodes = endpoints.group_by(
        ["node", "priority"], use_threads=False
    ).aggregate([])
    ranked = distinct_nodes.sort_by([("priority", "ascending"), ("node", "ascending")])
    nodes = ranked["node"].combine_chunks()
    priorities = ranked["priority"].combine_chunks()
    src, dst = (
        pc.index_in(edges[endpoint], value_set=nodes).to_numpy()
        for endpoint in ("src", "dst")
    )
    root = find_component_roots(len(nodes), src, dst)
    columns = {
        "node": nodes,
        "label": nodes.take(root),
        "priority": priorities.take(root),
    }
    return pa.record_batch(columns)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root
