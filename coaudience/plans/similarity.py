"""Analyses derived from audience overlap. All of them filter out excluded authors."""

from pyspark.sql import DataFrame, SparkSession

from coaudience.operators import similarity
from coaudience.operators.cover import greedy_max_coverage
from coaudience.operators.itemsets import find_frequent_itemsets
from coaudience.operators.pairs import symmetrize_pairs, count_shared_authors
from coaudience.operators.replies import compute_reply_flows
from coaudience.operators.suggestions import get_top_recommendations
from coaudience.operators.threads import find_co_commenters, thread_visits
from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_LIMIT
from coaudience.workspace import materialize


def overlap_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size-normalized overlap scores: Jaccard, cosine, containment and lift.

    All four measure audiences in active authors, not comments. Lift is the ratio of shared authors
    to the number expected for two independent audiences of the same sizes.
    """
    return similarity.compute_similarity_scores(
        inputs.load_filtered_members(spark, data_dir)
    )


def nearest_communities(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each community's nearest neighbors by audience similarity.

    Neighbors are ranked by Jaccard similarity. The relation is not necessarily symmetric.
    """
    return similarity.nearest_communities(
        inputs.load_filtered_members(spark, data_dir), limit
    )


def weighted_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap weighted by each author's comment counts.

    ``shared_comments`` sums the smaller of each active author's two comment counts, and ``cosine``
    is the cosine similarity of the two communities' comment count vectors.
    """
    return similarity.weighted_overlap(inputs.load_filtered_members(spark, data_dir))


def overlap_backbone(
    spark: SparkSession, data_dir: str, significance: float = 0.05
) -> DataFrame:
    """Extract the backbone of the overlap graph with the disparity filter.

    An edge is kept if its share of either endpoint's total overlap has a p-value below
    ``significance``. Unlike a global threshold, this keeps the main edges of small communities.
    """
    return similarity.extract_backbone(
        inputs.load_filtered_members(spark, data_dir), significance
    )


def audience_exclusivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's exclusive author count and mean other communities per author."""
    return similarity.compute_exclusivity(inputs.load_filtered_members(spark, data_dir))


def topic_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up overlap from communities to topics, counting distinct authors.

    An active author belongs to every topic that the directory assigns to any of their communities.
    """
    topics = inputs.load_community_topics(spark, data_dir)
    return similarity.topic_overlap(
        inputs.load_filtered_members(spark, data_dir), topics
    )


def co_commenting_authors(
    spark: SparkSession, data_dir: str, min_threads: int = 3
) -> DataFrame:
    """Find pairs of authors who repeatedly comment in the same threads.

    A pair must share at least ``min_threads`` threads. An author counts once per thread, and all
    threads are included regardless of size.
    """
    return find_co_commenters(
        inputs.load_filtered_summary(spark, data_dir, thread_visits), min_threads
    )


def audience_reply_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies between active authors, grouped by their primary communities.

    An author's primary community is the one they comment in most. Wherever it was posted, a reply
    counts from its author's primary community to the parent author's. Self-replies are ignored.
    Comments are deduplicated by id, keeping the latest version.
    """
    return compute_reply_flows(
        inputs.comments(spark, data_dir), inputs.excluded_authors(spark, data_dir)
    )


def recommend_by_overlap(
    spark: SparkSession, data_dir: str, limit: int = 5
) -> DataFrame:
    """Recommend to each active author the communities that overlap most with their current ones.

    A candidate's ``overlap_score`` sums its shared author counts over the author's communities.
    """
    members = materialize(
        inputs.load_filtered_members(spark, data_dir).select("author", "community")
    )
    edges = symmetrize_pairs(count_shared_authors(members)).toDF(
        "community", "candidate", "weight"
    )
    recommendations = get_top_recommendations(members, materialize(edges), limit)
    return recommendations.withColumnRenamed("score", "overlap_score")


def frequent_community_sets(
    spark: SparkSession, data_dir: str, min_authors: int = 3, one_in: int = 200
) -> DataFrame:
    """Find frequent itemsets of communities, with no limit on set size.

    Support must be at least ``min_authors`` and at least ``1 / one_in`` of all active authors.
    """
    return find_frequent_itemsets(
        inputs.load_filtered_members(spark, data_dir), min_authors, one_in
    )


def audience_cover(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Select up to ``limit`` communities by greedy maximum coverage of active authors.

    Each step selects the community that adds the most ``new_authors`` to those already covered.
    """
    return greedy_max_coverage(inputs.load_filtered_members(spark, data_dir), limit)
