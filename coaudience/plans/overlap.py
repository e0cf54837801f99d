"""The community overlap job and its variants, intermediate tables and exports."""

from pyspark.sql import DataFrame, SparkSession

from coaudience.operators import overlap
from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    community_totals,
    count_memberships,
    filter_active_authors,
)
from coaudience.operators.pairs import (
    symmetrize_pairs,
    count_shared_authors,
    generate_member_pairs,
)
from coaudience.operators.selection import normalize_community_names
from coaudience.operators.similarity import compute_discounted_overlap
from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_LIMIT, DEFAULT_TOP_N, TOP_ACTIVITY_THRESHOLD
from coaudience.sources.exports import write_csv, write_graph
from coaudience.workspace import materialize, make_scratch_path, write_parquet


def community_overlap(
    spark: SparkSession,
    data_dir: str,
    threshold: int = ACTIVITY_THRESHOLD,
    fraction: float = 1.0,
    output_path: str | None = None,
) -> DataFrame:
    """Write each community pair's shared active author count and both sizes as Parquet.

    An author is active if they have more than ``threshold`` comments in a deterministic sample of
    ``fraction`` of the data. Sizes are comment counts, including comments by inactive and unknown
    authors. Returns the rows read back from the output directory.
    """
    pairs = overlap.community_overlap(
        inputs.comments(spark, data_dir), threshold, fraction
    )
    return write_parquet(pairs, output_path or make_scratch_path(spark, "overlap"))


def sampled_overlap(
    spark: SparkSession, data_dir: str, fraction: float = 0.5
) -> DataFrame:
    """Compute overlap on a deterministic comment sample for trial runs; counts are not rescaled."""
    return overlap.community_overlap(
        inputs.comments(spark, data_dir), fraction=fraction
    )


def overlap_without_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap without the excluded authors, who would link nearly every pair.

    Community sizes still include their comments.
    """
    excluded = inputs.excluded_authors(spark, data_dir)
    return overlap.community_overlap(
        inputs.comments(spark, data_dir), excluded=excluded
    )


def hub_discounted_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap, down-weighting authors in many communities instead of excluding them.

    Each active author contributes a total ``tie_strength`` of 1 to each of their communities, split
    evenly across their other communities. Bots missing from the exclusion list therefore have
    little effect.
    """
    return compute_discounted_overlap(inputs.load_all_members(spark, data_dir))


def overlap_with_merged_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute overlap after merging renamed or differently spelled communities.

    Each comment is assigned the most frequent name for its community id.
    """
    return overlap.community_overlap(
        normalize_community_names(inputs.comments(spark, data_dir))
    )


def top_community_overlap(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    threshold: int = TOP_ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Compute ranked overlap among the largest communities.

    Only comments in those communities count toward the activity threshold.
    """
    return overlap.compute_ranked_overlap(
        inputs.comments(spark, data_dir), top_n, threshold
    )


def non_null_overlap(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    threshold: int = TOP_ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Compute ranked overlap among the largest communities, using non-null counts.

    Only comments with a non-null author count toward community size, and only those with a non-null
    body count toward the activity threshold.
    """
    comments = inputs.comments(spark, data_dir)
    return overlap.compute_ranked_overlap(
        comments, top_n, threshold, size_column="author", activity_column="body"
    )


def top_pairs(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the community pairs with the most shared active authors.

    Placeholder accounts and bots are included. Ties are broken by name.
    """
    members = inputs.load_all_members(spark, data_dir).select("author", "community")
    return overlap.get_top_pairs(materialize(members), limit)


def author_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active author's ordered community pairs before aggregation, including self-pairs.

    An author in k communities produces k * k rows, so filter the result before writing it.
    """
    return symmetrize_pairs(
        generate_member_pairs(inputs.load_all_members(spark, data_dir), with_self=True)
    )


def cooccurrence_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse symmetric matrix of shared active author counts.

    The diagonal holds the audience sizes.
    """
    return symmetrize_pairs(
        count_shared_authors(inputs.load_all_members(spark, data_dir), with_self=True)
    )


def canonical_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the strict upper triangle of the co-occurrence matrix as an undirected edge list."""
    return count_shared_authors(inputs.load_all_members(spark, data_dir))


def directed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pairs in both directions, with the fraction of the first audience in the second."""
    return overlap.directed_overlap(inputs.load_all_members(spark, data_dir))


def overlap_to_csv(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export the overlap as CSV files with a header, and read them back.

    Every value is quoted to preserve commas, quotes, line breaks and leading or trailing spaces in
    names.
    """
    pairs = overlap.community_overlap(inputs.comments(spark, data_dir))
    return write_csv(pairs, output_path or make_scratch_path(spark, "overlap-csv"))


def overlap_graph_export(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export node and edge tables with dense integer ids for graph tools, and return the nodes.

    Every community is a node, numbered from 0 in name order, with its comment count, ``degree``
    (number of edges) and ``strength`` (sum of shared authors over those edges).
    """
    memberships = count_memberships(inputs.comments(spark, data_dir))
    pairs = count_shared_authors(filter_active_authors(memberships))
    path = output_path or make_scratch_path(spark, "overlap-graph")
    return write_graph(pairs, community_totals(memberships), path)
