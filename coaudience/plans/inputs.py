"""Shared loaders that read job inputs from a data directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coaudience.graph.community_graph import CommunityGraph
from coaudience.operators.activity import (
    count_memberships,
    filter_active_authors,
    exclude_authors,
)
from coaudience.sources.tables import read_table

# Exploratory jobs keep the DEFAULT_TOP_N largest communities and count authors with more than
# TOP_ACTIVITY_THRESHOLD comments across them.
DEFAULT_TOP_N = 100
TOP_ACTIVITY_THRESHOLD = 1
# Default row limit, chosen so that results fit on one screen.
DEFAULT_LIMIT = 20

# 2022-03-01 UTC. Default cutoff for jobs that split comments into historical and new.
NEW_MONTH_START_UTC = 1_646_092_800


def comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unfiltered comment table."""
    return read_table(spark, data_dir, "forum_comments")


def excluded_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained exclusion list of placeholder accounts, bots and spammers."""
    return read_table(spark, data_dir, "excluded_authors")


def load_community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manually maintained topic labels as ``community`` and ``topic`` columns."""
    return read_table(spark, data_dir, "community_labels").toDF("community", "topic")


def load_all_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the memberships of all active authors, including placeholder accounts and bots."""
    return filter_active_authors(count_memberships(comments(spark, data_dir)))


def load_filtered_summary(
    spark: SparkSession,
    data_dir: str,
    aggregate: Callable[[DataFrame], DataFrame] = count_memberships,
    before: int | None = None,
) -> DataFrame:
    """Aggregate comments per author, then filter out excluded authors.

    If ``before`` is set, only comments created before that timestamp are used. Excluded authors
    have the most comments, so aggregating first avoids skew in the join.
    """
    comments_df = comments(spark, data_dir)
    if before is not None:
        comments_df = comments_df.filter(comments_df.created_utc < before)
    return exclude_authors(aggregate(comments_df), excluded_authors(spark, data_dir))


def load_filtered_members(
    spark: SparkSession, data_dir: str, before: int | None = None
) -> DataFrame:
    """Load the memberships of active, non-excluded authors."""
    return filter_active_authors(load_filtered_summary(spark, data_dir, before=before))


def load_filtered_graph(spark: SparkSession, data_dir: str) -> CommunityGraph:
    """Build the overlap graph from `load_filtered_members`."""
    return CommunityGraph(load_filtered_members(spark, data_dir))
