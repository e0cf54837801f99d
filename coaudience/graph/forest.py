"""Maximum spanning forest using Boruvka's algorithm.

Every node's heaviest edge belongs to the forest. Contracting those edges at least halves the
node count, and the process repeats on the contracted graph.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from coaudience.graph.community_graph import edges_to_arcs, relabel
from coaudience.graph.components import label_components
from coaudience.workspace import materialize, short_lived_scratch


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the edges of the maximum spanning forest, breaking ``weight`` ties by node name."""
    edge_struct = (
        "struct(-weight AS cost, src AS first, dst AS second, struct(*) AS row) AS edge"
    )
    with short_lived_scratch(edges.sparkSession) as persist_result:
        remaining = materialize(edges.selectExpr("src", "dst", edge_struct))
        forest_edges = [remaining.limit(0)]
        while not remaining.isEmpty():
            best_edges = (
                edges_to_arcs(remaining)
                .groupBy("src")
                .agg(expr("min(struct(edge, dst)) AS best"))
            )
            forest_edges.append(
                materialize(best_edges.select("src", "best.dst", "best.edge"))
            )
            remaining = materialize(
                relabel(remaining, label_components(forest_edges[-1]))
                .filter("src <> dst")
                .groupBy(
                    least("src", "dst").alias("src"),
                    greatest("src", "dst").alias("dst"),
                )
                .agg(F.min("edge").alias("edge"))
            )
        return persist_result(
            reduce(DataFrame.union, forest_edges).select("edge.row.*").distinct()
        )
