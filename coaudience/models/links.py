"""Predict which unlinked communities will gain a shared author, using preferential attachment.

Authors move between two communities roughly in proportion to both their sizes (Liben-Nowell and
Kleinberg, 2003). The score is monotonic in each size, so the top unlinked pairs can be found
exactly from the communities' size ranks, without a full cross join.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from coaudience.graph.community_graph import CommunityGraph
from coaudience.operators.activity import filter_active_authors
from coaudience.operators.pairs import PAIR_COLUMNS, symmetrize_pairs
from coaudience.operators.ranking import get_top_n, with_global_rank
from coaudience.workspace import get_parallelism


def predict_links(memberships: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` unlinked pairs by ``link_score``, with their ``pair_rank``.

    Only active authors create links, and only communities with an active author are paired. The
    score is the geometric mean of the two author counts. These counts include inactive authors,
    because they create links as they become active.
    """
    graph = CommunityGraph(filter_active_authors(memberships))
    author_counts = memberships.groupBy("community").agg(
        count("author").alias("visitors")
    )
    degrees = (
        symmetrize_pairs(graph.matrix)
        .groupBy(col("community_a").alias("community"))
        .agg(expr("count(*) - 1 AS degree"))
    )
    order = [desc("visitors"), "community"]
    ranked = with_global_rank(degrees.join(author_counts, "community"), order, "place")
    unlinked = _score_candidate_pairs(ranked, graph, limit).join(
        graph.pairs(), list(PAIR_COLUMNS), "left_anti"
    )
    top_pairs = get_top_n(
        unlinked, [desc("link_score"), *PAIR_COLUMNS], limit, "pair_rank"
    )
    return top_pairs.select(*PAIR_COLUMNS, "pair_rank", "link_score")


def _score_candidate_pairs(
    ranked: DataFrame, graph: CommunityGraph, limit: int
) -> DataFrame:
    """Score a superset of the top ``limit`` unlinked pairs, which may include linked pairs."""
    # Communities up to this rank already give `limit` unlinked pairs that no pair of lower-ranked
    # communities can outscore.
    cutoff_rank = min(
        math.isqrt(2 * (graph.edge_count + limit)) + 2, graph.node_count - 1
    )
    # At most `degree` partners are already linked, so the next `degree + limit` ranks are enough.
    partner_ranks_sql = (
        f"sequence(place + 1, least(place + degree + {limit}, {graph.node_count}))"
    )
    partners = ranked.selectExpr(
        "place", "community AS partner", "visitors AS partner_visitors"
    )
    return (
        ranked.filter(col("place") <= cutoff_rank)
        .repartition(get_parallelism(ranked.sparkSession), "place")
        .selectExpr("community", "visitors", f"explode({partner_ranks_sql}) AS place")
        .join(partners, "place")
        .selectExpr(
            "least(community, partner) AS community_a",
            "greatest(community, partner) AS community_b",
            "sqrt(double(visitors) * partner_visitors) AS link_score",
        )
    )
