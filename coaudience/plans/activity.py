"""Jobs that extract comments and aggregate activity by community and author."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, isnull

from coaudience.functions.hashing import SEED
from coaudience.operators import activity, selection
from coaudience.operators.activity import ACTIVITY_THRESHOLD
from coaudience.operators.ranking import with_global_rank
from coaudience.operators.selection import ANALYSIS_COLUMNS, OVERLAP_COLUMNS
from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_LIMIT, DEFAULT_TOP_N, TOP_ACTIVITY_THRESHOLD


def project_narrow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the author and community columns needed by the overlap job."""
    return inputs.comments(spark, data_dir).select(*OVERLAP_COLUMNS)


def project_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the author, community, body, timestamp and score columns for exploratory analysis."""
    return inputs.comments(spark, data_dir).select(*ANALYSIS_COLUMNS)


def preview_comments(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return a deterministic preview of the first comments by id."""
    return selection.get_comment_preview(inputs.comments(spark, data_dir), limit)


def sample_comments(
    spark: SparkSession, data_dir: str, fraction: float = 1 / 6, seed: int = SEED
) -> DataFrame:
    """Return a random sample of comments with only the id, author and community columns."""
    projected = inputs.comments(spark, data_dir).select("id", *OVERLAP_COLUMNS)
    return selection.random_sample(projected, fraction, seed)


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank communities by comment count. Comments with a null community form one unranked row."""
    sizes = activity.community_sizes(inputs.comments(spark, data_dir))
    order = [isnull("community"), desc("comment_count"), "community"]
    ranked = with_global_rank(sizes, order, "size_rank")
    return ranked.withColumn(
        "size_rank", expr("if(community IS NULL, NULL, size_rank)")
    )


def community_sizes_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments with an author for each non-null community."""
    sizes = activity.community_sizes(inputs.comments(spark, data_dir))
    return sizes.filter("community IS NOT NULL").select(
        "community", "authored_comments"
    )


def top_communities(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top communities, ranked by comment count."""
    sizes = activity.community_sizes(inputs.comments(spark, data_dir))
    return selection.get_largest_communities(sizes, top_n)


def comments_in_top_communities(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return comments in the largest communities, including body, timestamp and score."""
    return selection.filter_to_largest_communities(project_wide(spark, data_dir), top_n)


def author_activity(
    spark: SparkSession, data_dir: str, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Count each author's total comments and comments with a body, and flag active authors."""
    return activity.author_activity(inputs.comments(spark, data_dir), threshold)


def author_activity_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments with a body for each non-null author."""
    non_null_authors = author_activity(spark, data_dir).filter("author IS NOT NULL")
    return non_null_authors.select("author", "body_comments")


def active_authors(
    spark: SparkSession, data_dir: str, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Return authors above the activity threshold, with their comment counts."""
    return activity.active_authors(inputs.comments(spark, data_dir), threshold)


def top_community_active_authors(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    threshold: int = TOP_ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Return authors who are active within the largest communities."""
    return activity.active_authors(
        comments_in_top_communities(spark, data_dir, top_n), threshold
    )


def comments_by_active_authors(
    spark: SparkSession, data_dir: str, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Return comments by active authors with only the author and community columns."""
    return selection.filter_to_active_authors(
        project_narrow(spark, data_dir), threshold
    )


def author_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of communities for each active author."""
    return activity.community_lists(inputs.load_all_members(spark, data_dir))
