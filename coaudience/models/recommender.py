"""Recommend new communities to authors using item-based collaborative filtering.

The model follows Deshpande and Karypis (2004): the conditional probability that a member of one
community also belongs to another, damped to reduce popularity bias.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc

from coaudience.graph.community_graph import CommunityGraph
from coaudience.operators.pairs import join_pair_attributes, symmetrize_pairs
from coaudience.operators.ranking import get_top_n_per_group, with_global_rank
from coaudience.operators.suggestions import get_top_recommendations
from coaudience.workspace import materialize

# Added to the audience size to down-weight communities with few members.
SHRINKAGE = 20
POPULARITY_DAMPING = 0.2
# Weights are scaled to integers so that sums do not depend on the order of addition.
WEIGHT_SCALE = 10**10


def recommend(members: DataFrame, limit: int) -> DataFrame:
    """Return each author's top ``limit`` new communities with ``suggestion_rank`` and ``affinity``.

    Lists with too few recommendations are padded with the most popular communities, at affinity 0.
    """
    members = materialize(members.select("author", "community"))
    graph = CommunityGraph(members)
    similarity_sql = f"shared_authors / (audience_a + {SHRINKAGE}) / pow(audience_b, {POPULARITY_DAMPING})"
    edges = join_pair_attributes(
        symmetrize_pairs(graph.pairs()), graph.audiences()
    ).selectExpr(
        "community_a AS community",
        "community_b AS candidate",
        f"ceil({similarity_sql} * {WEIGHT_SCALE}) AS weight",
    )
    recommendations = materialize(
        get_top_recommendations(members, materialize(edges), limit)
    )
    return recommendations.unionByName(
        _popularity_fallback(members, recommendations, graph, limit)
    ).selectExpr(
        "author", "suggestion_rank", "community", f"score / {WEIGHT_SCALE} AS affinity"
    )


def _popularity_fallback(
    members: DataFrame, recommendations: DataFrame, graph: CommunityGraph, limit: int
) -> DataFrame:
    """Return popular communities to pad lists with fewer than ``limit`` recommendations.

    Only communities already joined or recommended are excluded, which bounds the ranks to scan.
    """
    excluded = members.unionByName(recommendations, allowMissingColumns=True)
    authors_below_limit = (
        excluded.groupBy("author")
        .agg(count("*").alias("taken"), count("score").alias("listed"))
        .filter(col("listed") < limit)
    )
    popularity_ranks = with_global_rank(
        graph.audiences(), [desc("audience"), "community"], "popularity"
    )
    candidates = (
        authors_below_limit.selectExpr(
            "*", f"explode(sequence(1, taken + {limit} - listed)) AS popularity"
        )
        .join(popularity_ranks, "popularity")
        .join(excluded, ["author", "community"], "left_anti")
    )
    return (
        get_top_n_per_group(candidates, ["author"], ["popularity"], limit, "place")
        .selectExpr(
            "author",
            "community",
            "int(listed + place) AS suggestion_rank",
            "0L AS score",
        )
        .filter(col("suggestion_rank") <= limit)
    )
