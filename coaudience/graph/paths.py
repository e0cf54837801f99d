"""Shortest paths in an unweighted, undirected graph."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from coaudience.graph.community_graph import relabel
from coaudience.operators.ranking import with_global_rank
from coaudience.workspace import materialize, short_lived_scratch

# Number of searches run together. A batch stores at most this many rows per node.
SOURCES_PER_BATCH = 512


def _bfs_levels(
    initial_frontier: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    join_keys: Sequence[str],
) -> list[DataFrame]:
    """Return the levels of a breadth-first search. A step can only revisit the last two levels."""
    levels = [materialize(initial_frontier)]
    while True:
        recently_visited = reduce(DataFrame.unionByName, levels[-2:])
        unvisited = expand(levels[-1]).join(
            recently_visited, list(join_keys), "left_anti"
        )
        frontier = materialize(unvisited)
        if frontier.isEmpty():
            return levels
        levels.append(frontier)


def shortest_hop_distances(sources: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``hops`` from the nearest ``node`` in ``sources``.

    ``via`` is the predecessor: the smallest neighbor that is one hop closer to a source.
    """

    def expand(frontier: DataFrame) -> DataFrame:
        return (
            arcs.join(frontier.selectExpr("node AS src", "hops"), "src")
            .groupBy(col("dst").alias("node"))
            .agg(expr("min(hops) + 1 AS hops"), F.min("src").alias("via"))
        )

    initial_frontier = sources.selectExpr("node", "0 AS hops", "string(NULL) AS via")
    return reduce(
        DataFrame.unionByName, _bfs_levels(initial_frontier, expand, ["node"])
    )


def betweenness(
    arcs: DataFrame, sources_per_batch: int = SOURCES_PER_BATCH
) -> DataFrame:
    """Compute the exact ``betweenness`` centrality of each ``node`` with an arc (Brandes, 2001).

    This runs one BFS per node. The searches in a batch run together as joins; their results are
    added to the running totals and their scratch data is freed before the next batch starts.
    """
    with short_lived_scratch(arcs.sparkSession) as persist_result:
        nodes = with_global_rank(
            arcs.selectExpr("src AS node").distinct(), ["node"], "label", 0
        )
        indexed_arcs = materialize(relabel(arcs.select("src", "dst"), nodes))
        totals = nodes.selectExpr("label AS node", "0D AS dependency")
        for offset in range(0, nodes.count(), sources_per_batch):
            sources = nodes.filter(
                col("label").between(offset, offset + sources_per_batch - 1)
            )
            with short_lived_scratch(arcs.sparkSession) as persist_totals:
                grouped = totals.union(
                    _accumulate_dependencies(sources, indexed_arcs)
                ).groupBy("node")
                totals = persist_totals(
                    grouped.agg(F.sum("dependency").alias("dependency"))
                )
        named_totals = nodes.join(totals.withColumnRenamed("node", "label"), "label")
        return persist_result(
            named_totals.selectExpr("node", "dependency / 2 AS betweenness")
        )


def _accumulate_dependencies(sources: DataFrame, arcs: DataFrame) -> DataFrame:
    """Compute the Brandes ``dependency`` of each source on each ``node`` it reaches."""

    def propagate(level: DataFrame, value_expr: str, output_col: str) -> DataFrame:
        return (
            level.selectExpr("source", "node AS src", f"{value_expr} AS amount")
            .join(arcs, "src")
            .groupBy("source", col("dst").alias("node"))
            .agg(F.sum("amount").alias(output_col))
        )

    initial_frontier = sources.selectExpr(
        "label AS source", "label AS node", "1D AS paths"
    )
    levels = _bfs_levels(
        initial_frontier,
        lambda level: propagate(level, "paths", "paths"),
        ["source", "node"],
    )
    dependencies = [levels[-1].selectExpr("*", "0D AS dependency")]
    for level in reversed(levels[1:-1]):
        successor_credits = propagate(
            dependencies[-1], "(1 + dependency) / paths", "credit"
        )
        with_credits = level.join(successor_credits, ["source", "node"], "left")
        dependency_expr = "paths * coalesce(credit, 0) AS dependency"
        dependencies.append(
            materialize(with_credits.selectExpr(*level.columns, dependency_expr))
        )
    return reduce(DataFrame.unionByName, dependencies).select("node", "dependency")
