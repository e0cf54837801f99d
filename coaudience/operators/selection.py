"""Project, sample and filter comments by community or author."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, desc, expr

from coaudience.functions.hashing import HASH_RANGE, SEED, sample_hash
from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    active_authors,
    community_sizes,
)
from coaudience.operators.ranking import get_top_n
from coaudience.operators.skew import join_skewed
from coaudience.workspace import broadcast_if_small, materialize

# Column projections for the overlap job and for exploratory analyses.
OVERLAP_COLUMNS = ("author", "subreddit", "subreddit_id")
ANALYSIS_COLUMNS = (
    "author",
    "body",
    "created_utc",
    "score",
    "subreddit",
    "subreddit_id",
)

PREVIEW_COLUMNS = ("id", "created_utc", "author", "subreddit", "score", "body")


def _validate_fraction(fraction: float) -> float:
    if not 0 <= fraction <= 1:
        raise ValueError(f"the sample fraction must be between 0 and 1, not {fraction}")
    return float(fraction)


def random_sample(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Sample each row independently, including duplicates. The result depends on partitioning."""
    return df.sample(fraction=_validate_fraction(fraction), seed=seed)


def hash_sample(
    df: DataFrame, fraction: float, key: str = "id", seed: int = SEED
) -> DataFrame:
    """Sample a ``fraction`` of the ``key`` values, keeping all rows for each sampled key.

    The result is deterministic across runs and clusters, and smaller samples are subsets of
    larger ones.
    """
    if _validate_fraction(fraction) == 1:
        return df
    return df.filter(sample_hash(key, seed) < fraction * HASH_RANGE)


def get_comment_preview(comments: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` comments by id, with ties broken by the other preview columns."""
    order = [asc_nulls_last(column) for column in PREVIEW_COLUMNS]
    return comments.select(*PREVIEW_COLUMNS).orderBy(*order).limit(limit)


def get_largest_communities(
    sizes: DataFrame, limit: int, size_col: str = "comment_count"
) -> DataFrame:
    """Return the ``limit`` largest non-null communities with ``size_rank``, breaking ties by name."""
    non_null_sizes = sizes.filter("community IS NOT NULL").select("community", size_col)
    return get_top_n(non_null_sizes, [desc(size_col), "community"], limit, "size_rank")


def filter_to_largest_communities(comments: DataFrame, limit: int) -> DataFrame:
    """Keep comments in the top ``limit`` communities by comment count."""
    largest = broadcast_if_small(
        get_largest_communities(community_sizes(comments), limit), limit
    )
    return comments.join(largest, col("subreddit") == col("community"), "left_semi")


def normalize_community_names(comments: DataFrame) -> DataFrame:
    """Replace each community name with the most frequent name for its ``subreddit_id``.

    Ties are broken by ascending name. Comments with a null name or id are left unchanged.
    """
    join_keys = ["subreddit_id", "subreddit"]
    name_counts = comments.select(*join_keys).dropna().groupBy(*join_keys).count()
    canonical_names = name_counts.groupBy("subreddit_id").agg(
        expr("min(struct(-count, subreddit)).subreddit AS usual_name")
    )
    variants = materialize(
        name_counts.join(canonical_names, "subreddit_id").filter(
            "subreddit <> usual_name"
        )
    )
    joined = comments.join(variants.drop("count"), join_keys, "left")
    normalized_name = coalesce("usual_name", "subreddit")
    return joined.withColumn("subreddit", normalized_name).select(*comments.columns)


def filter_to_active_authors(
    comments: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Keep comments by authors with more than ``threshold`` comments across all communities.

    Comments with a null community are neither counted nor returned.
    """
    valid_comments = comments.filter("author IS NOT NULL AND subreddit IS NOT NULL")
    active = active_authors(comments, threshold)
    filtered = join_skewed(
        valid_comments, active, "author", "comment_count", "left_semi"
    )
    return filtered.select(*comments.columns)
