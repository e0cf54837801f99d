"""Modularity clustering by the Louvain method with synchronous moves (Hamann et al., 2018).

Nodes move to the neighboring cluster with the highest modularity gain, then clusters are contracted
into a coarser graph, repeating until no gain remains. A sweep is one join and two aggregations.
Hashes of names decide which nodes may move, so the result does not depend on the partitioning.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from coaudience.convergence import StoppingCriteria
from coaudience.graph.community_graph import resolve_labels, relabel
from coaudience.graph.components import label_components_by_min_name
from coaudience.operators.skew import join_skewed
from coaudience.workspace import (
    broadcast_if_small,
    fits_broadcast,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

TOLERANCE = 0.002

# Limit the share of nodes that move per sweep; moving all of them at once would overshoot.
MOVE_PERCENT = 85
# A move must gain more than this fraction of the node's strength; less is floating-point noise.
MIN_GAIN = 1e-9


def modularity_clusters(
    arcs: DataFrame, stopping: StoppingCriteria = StoppingCriteria(TOLERANCE)
) -> DataFrame:
    """Return each ``node`` with the smallest ``name`` in its cluster and the cluster's ``size``.

    ``arcs`` must have an integer ``weight``. A level converges when the total gain of all remaining
    candidate moves is at most the tolerance times the modularity. Internally disconnected clusters
    are split into their connected components, which can only increase modularity.
    """
    with short_lived_scratch(arcs.sparkSession) as persist_result:
        self_loops = arcs.selectExpr("src", "src AS dst", "0L AS weight").distinct()
        base_graph = materialize(arcs.unionByName(self_loops))
        graph, levels, merged_any = base_graph, [], True
        while merged_any:
            labels, merged_any = _move_nodes(graph, stopping)
            levels.append(labels)
            grouped_arcs = relabel(graph, labels).groupBy("src", "dst")
            if merged_any:
                graph = materialize(grouped_arcs.agg(F.sum("weight").alias("weight")))
        labels = materialize(resolve_labels(levels))
        intra_cluster_edges = (
            base_graph.filter("src <= dst")
            .join(labels.toDF("src", "label"), "src")
            .join(labels.toDF("dst", "label"), ["dst", "label"], "left_semi")
        )
        return persist_result(label_components_by_min_name(intra_cluster_edges))


def _move_nodes(graph: DataFrame, stopping: StoppingCriteria) -> tuple[DataFrame, bool]:
    """Run local moving on one level; return each ``node``'s ``label`` and whether any merged."""
    state, totals = materialize_with_metrics(
        graph.groupBy(col("src").alias("node"))
        .agg(F.sum("weight").alias("strength"))
        .withColumn("label", col("node")),
        nodes="count(*)",
        weight="coalesce(sum(strength), 1)",
    )
    arcs = materialize(graph.join(state.selectExpr("node AS src", "strength"), "src"))
    for sweep in stopping.steps("clustering"):
        next_state, metrics = materialize_with_metrics(
            _run_sweep(
                arcs.join(_get_cluster_assignments(state, totals["nodes"]), "dst"),
                totals["weight"],
                sweep,
            ),
            wished="coalesce(sum(wish), 0)",
            modularity="coalesce(sum(modularity), 0)",
            clusters="count(DISTINCT home)",
        )
        if metrics["wished"] <= stopping.tolerance * max(metrics["modularity"], 0):
            break
        state = next_state
    return state.select("node", "label"), metrics["clusters"] < totals["nodes"]


def _get_cluster_assignments(state: DataFrame, num_nodes: int) -> DataFrame:
    """Return each node as ``dst``, with the ``label`` and ``volume`` of its cluster."""
    volumes = state.groupBy("label").agg(
        F.sum("strength").alias("volume"), count("*").alias("size")
    )
    if fits_broadcast(3 * num_nodes):
        assignments = state.join(broadcast(volumes), "label")
    else:
        assignments = join_skewed(state, volumes, "label", "size")
    return broadcast_if_small(
        assignments.selectExpr("node AS dst", "label", "volume"), 3 * num_nodes
    )


def _run_sweep(arcs: DataFrame, total_weight: int, sweep: int) -> DataFrame:
    """Return each node's new ``label``, previous label (``home``) and potential gain (``wish``).

    A node's self-loop identifies its own cluster. Gains and ``modularity`` are in units of weight.
    """
    strength_fraction = f"strength / {total_weight}D"
    # Allow moves in only one direction between two clusters per sweep, to prevent label swaps.
    can_move = f"""
        xxhash64({sweep}, best.label) < xxhash64({sweep}, own.label)
        AND pmod(xxhash64(src, {sweep}), 100) < {MOVE_PERCENT}
    """
    return (
        arcs.groupBy("src", "strength", "label", "volume")
        .agg(
            expr("sum(if(src = dst, 0, weight)) AS pull"),
            expr("max(if(src = dst, weight, NULL)) AS loop"),
        )
        .selectExpr(
            "*",
            f"pull - (volume - nvl2(loop, strength, 0)) * ({strength_fraction}) AS gain",
        )
        .groupBy("src", "strength")
        .agg(
            expr("max(struct(gain, label)) AS best"),
            expr("max(nvl2(loop, struct(gain, label), NULL)) AS own"),
            expr(f"max(loop + pull - volume * ({strength_fraction})) AS modularity"),
        )
        .selectExpr(
            "*", f"best.gain - own.gain > {MIN_GAIN}D * strength AS is_restless"
        )
        .selectExpr(
            "src AS node",
            "strength",
            f"if(is_restless AND {can_move}, best.label, own.label) AS label",
            "own.label AS home",
            "if(is_restless, best.gain - own.gain, 0) AS wish",
            "modularity",
        )
    )
