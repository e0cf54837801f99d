"""Similarity scores that make overlap comparable between large and small communities.

All scores are computed from ``members``: the memberships of active authors, as returned by
`filter_active_authors`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, expr, least, sqrt

from coaudience.operators.activity import audience_sizes
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    join_pair_attributes,
    symmetrize_pairs,
    count_shared_authors,
    generate_member_pairs,
)
from coaudience.operators.ranking import get_top_n_per_group
from coaudience.workspace import materialize

UNION_SIZE = "(audience_a + audience_b - shared_authors)"


def with_jaccard(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    """Add both audience sizes and the Jaccard similarity to pairs with shared author counts."""
    pairs_with_sizes = join_pair_attributes(pairs, audiences)
    return pairs_with_sizes.selectExpr("*", f"shared_authors / {UNION_SIZE} AS jaccard")


def compute_similarity_scores(members: DataFrame) -> DataFrame:
    """Compute Jaccard, cosine, containment and lift for each pair of overlapping audiences."""
    members = materialize(members.select("author", "community"))
    author_count = members.agg(count_distinct("author")).scalar()
    shared = col("shared_authors").cast("double")
    size_product = col("audience_a").cast("double") * col("audience_b")
    return with_jaccard(count_shared_authors(members), audience_sizes(members)).select(
        "*",
        (shared / sqrt(size_product)).alias("cosine"),
        (shared / least("audience_a", "audience_b")).alias("containment"),
        (shared * author_count / size_product).alias("lift"),
    )


def nearest_communities(members: DataFrame, limit: int) -> DataFrame:
    """Return each community's ``limit`` nearest neighbors by Jaccard similarity."""
    scored = with_jaccard(count_shared_authors(members), audience_sizes(members))
    neighbors = symmetrize_pairs(
        scored.select(*PAIR_COLUMNS, "shared_authors", "jaccard")
    ).toDF("community", "neighbor", "shared_authors", "jaccard")
    nearest = get_top_n_per_group(
        neighbors, ["community"], [desc("jaccard"), "neighbor"], limit, "neighbor_rank"
    )
    return nearest.select(
        "community", "neighbor", "neighbor_rank", "shared_authors", "jaccard"
    )


def weighted_overlap(members: DataFrame) -> DataFrame:
    """Compute each pair's sum of minimums and cosine similarity over per-author comment counts."""
    pair_totals = (
        generate_member_pairs(members, carry=["comments"])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("sum(least(comments_a, comments_b)) AS shared_comments"),
            expr("sum(double(comments_a) * comments_b) AS product"),
        )
    )
    squared_norms = members.groupBy("community").agg(
        expr("sum(double(comments) * comments) AS squares")
    )
    return join_pair_attributes(pair_totals, squared_norms).selectExpr(
        *PAIR_COLUMNS,
        "shared_comments",
        "product / sqrt(squares_a * squares_b) AS cosine",
    )


def compute_discounted_overlap(members: DataFrame) -> DataFrame:
    """Compute overlap, weighting an author in k communities by 1/(k - 1) (Newman, 2001)."""
    return (
        generate_member_pairs(members, carry=["community_count"])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            count("*").alias("shared_authors"),
            expr("sum(1 / (community_count_a - 1)) AS tie_strength"),
        )
    )


def extract_backbone(members: DataFrame, significance: float) -> DataFrame:
    """Return the pairs that pass the disparity filter of Serrano, Boguna and Vespignani (2009).

    ``disparity`` is the smaller p-value of an edge's two endpoints: the probability of getting at
    least this share of a community's overlap if it were distributed randomly over its edges.
    """
    pairs = materialize(count_shared_authors(members))
    node_stats = (
        symmetrize_pairs(pairs)
        .groupBy(col("community_a").alias("community"))
        .agg(count("*").alias("degree"), F.sum("shared_authors").alias("strength"))
    )
    p_values = (
        f"pow(1 - shared_authors / strength_{side}, degree_{side} - 1)" for side in "ab"
    )
    return (
        join_pair_attributes(pairs, node_stats)
        .selectExpr(
            *PAIR_COLUMNS,
            "shared_authors",
            f"least({', '.join(p_values)}) AS disparity",
        )
        .filter(col("disparity") < significance)
    )


def compute_exclusivity(members: DataFrame) -> DataFrame:
    """Count each community's exclusive authors and the mean number of other communities per author."""
    return members.groupBy("community").agg(
        expr("count(*) AS audience"),
        expr("count_if(community_count = 1) AS exclusive_authors"),
        expr("sum(community_count - 1) / count(*) AS mean_other_communities"),
    )


def topic_overlap(members: DataFrame, topics: DataFrame) -> DataFrame:
    """Count distinct shared authors per topic pair; ``topics`` maps each ``community`` to topics."""
    labels = topics.filter("topic IS NOT NULL").select("community", "topic").distinct()
    author_topics = (
        members.join(labels, "community").select("author", "topic").distinct()
    )
    pair_counts = (
        generate_member_pairs(author_topics, item="topic")
        .groupBy("topic_a", "topic_b")
        .agg(count("*").alias("shared_authors"))
    )
    sizes = author_topics.groupBy("topic").agg(count("*").alias("authors"))
    return join_pair_attributes(pair_counts, sizes, "topic")
