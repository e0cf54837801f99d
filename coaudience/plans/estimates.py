"""Approximate jobs that accept a bounded error in exchange for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from coaudience.operators.activity import count_memberships, mask_inactive_authors
from coaudience.operators.selection import filter_to_largest_communities
from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_TOP_N, TOP_ACTIVITY_THRESHOLD
from coaudience.sketches import activity, audiences, minhash
from coaudience.workspace import make_scratch_path, write_parquet


def approx_audience_sizes(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a sketch per community and month, then estimate distinct authors from the sketches.

    ``time_span`` is a month or ``all``. Estimates are typically within 2% of the exact count.
    """
    sketches = audiences.build_monthly_size_sketches(inputs.comments(spark, data_dir))
    stored_sketches = write_parquet(
        sketches, output_path or make_scratch_path(spark, "size-sketches")
    )
    return audiences.estimate_sizes(stored_sketches)


def approx_top_overlap(
    spark: SparkSession,
    data_dir: str,
    top_n: int = DEFAULT_TOP_N,
    output_path: str | None = None,
) -> DataFrame:
    """Write sketches of the largest communities, then estimate overlap from the sketches."""
    memberships = count_memberships(
        filter_to_largest_communities(inputs.comments(spark, data_dir), top_n)
    )
    sketches = audiences.overlap_sketches(
        mask_inactive_authors(memberships, TOP_ACTIVITY_THRESHOLD)
    )
    stored_sketches = write_parquet(
        sketches, output_path or make_scratch_path(spark, "overlap-sketches")
    )
    return audiences.estimate_overlap(stored_sketches)


def approx_overlap_by_author_sample(
    spark: SparkSession, data_dir: str, one_in: int = 6
) -> DataFrame:
    """Compute an unbiased overlap estimate from a sample of non-excluded authors."""
    return activity.estimate_overlap_from_author_sample(
        inputs.load_filtered_summary(spark, data_dir), one_in
    )


def approx_similar_communities(
    spark: SparkSession, data_dir: str, jaccard: float = 0.3
) -> DataFrame:
    """Find community pairs with similar audiences using MinHash, without comparing all pairs.

    Returns nearly all pairs with a similarity of at least ``jaccard``, and some just below it.
    Excluded authors are filtered out.
    """
    return minhash.find_similar_communities(
        inputs.load_filtered_members(spark, data_dir), jaccard
    )


def approx_similar_authors(
    spark: SparkSession, data_dir: str, jaccard: float = 0.8, min_communities: int = 8
) -> DataFrame:
    """Find author pairs with nearly identical community sets, such as alternate accounts.

    Sets smaller than ``min_communities`` are ignored because they match by chance. A few pairs may
    be missed, but identical sets are always found and the scores are exact. Excluded authors are
    filtered out.
    """
    return minhash.find_similar_authors(
        inputs.load_filtered_summary(spark, data_dir), jaccard, min_communities
    )


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of comments per author by community, to tune the activity threshold."""
    return activity.estimate_activity_quantiles(inputs.comments(spark, data_dir))


def approx_heavy_authors(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters (authors with a large share of all comments) in a single pass.

    Returns every author with at least ``1 / one_in`` of the comments, and possibly some just below
    that threshold.
    """
    return activity.find_heavy_hitters(inputs.comments(spark, data_dir), one_in)
