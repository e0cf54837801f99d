"""Triangle counts from neighbor bitmaps, without enumerating triangles or pairs of neighbors.

An edge is in one triangle per common neighbor of its endpoints. Each node's neighbors are stored
as fixed-size bitmaps, so one ``AND`` compares 64 of them. Nodes are indexed by descending degree,
which packs the dense core of the graph into the first few bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from coaudience.graph.community_graph import edges_to_arcs, relabel
from coaudience.operators.ranking import with_global_rank
from coaudience.workspace import materialize, get_parallelism

WORDS_PER_BITMAP = 8


def triangle_counts(edges: DataFrame, words: int = WORDS_PER_BITMAP) -> DataFrame:
    """Compute ``degree``, ``triangles`` and ``clustering_coefficient`` per non-isolated ``node``."""
    degrees = (
        edges_to_arcs(edges)
        .groupBy(col("src").alias("node"))
        .agg(count("*").alias("degree"))
    )
    nodes = with_global_rank(degrees, [desc("degree"), "node"], "label", start=0)
    indexed_edges = materialize(relabel(edges.select("src", "dst"), nodes))

    bit_mask = "shiftleft(1L, int(dst % 64))"
    word_exprs = (
        f"bit_or(if(dst div 64 % {words} = {word}, {bit_mask}, 0L))"
        for word in range(words)
    )
    bitmaps = materialize(
        edges_to_arcs(indexed_edges)
        .groupBy("src", expr(f"dst div {64 * words} AS span"))
        .agg(expr(f"array({', '.join(word_exprs)}) AS bits"))
    )
    common_count_expr = " + ".join(
        f"bit_count(few[{word}] & many[{word}])" for word in range(words)
    )
    # Join on the lower-degree endpoint first to avoid row fan-out from high-degree nodes.
    node_triangles = (
        indexed_edges.selectExpr(
            "greatest(src, dst) AS small", "least(src, dst) AS large"
        )
        .repartition(get_parallelism(edges.sparkSession), "small")
        .join(bitmaps.toDF("small", "span", "few"), "small")
        .join(bitmaps.toDF("large", "span", "many"), ["large", "span"])
        .selectExpr(
            "explode(array(small, large)) AS label", f"{common_count_expr} AS common"
        )
        .groupBy("label")
        .agg(expr("sum(common) div 2 AS closed"))
    )
    return nodes.join(node_triangles, "label", "left").selectExpr(
        "node",
        "degree",
        "coalesce(closed, 0) AS triangles",
        "coalesce(try_divide(2 * closed, degree * (degree - 1)), 0) AS clustering_coefficient",
    )
