"""Comment activity aggregations by author and community.

Nearly every analysis starts from *memberships*: one row per ``author`` and ``community``, with
the number of ``comments``. Counts are partially aggregated before the first shuffle, so even an
author or community with a third of all comments causes no skew, and downstream steps never read
individual comments.

A ``scope`` is a list of extra grouping columns, such as a month, with each group analysed
separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, sort_array, when

# Authors with more than this many comments are considered active.
ACTIVITY_THRESHOLD = 3


def count_memberships(
    comments: DataFrame,
    scope: Sequence[str] = (),
    extras: Sequence[Column] = (),
    *,
    author: str = "author",
    community: str = "subreddit",
) -> DataFrame:
    """Count comments per author and community, along with any ``extras`` aggregates.

    Comments with a null community are dropped. Those with a null author are retained: they count
    toward a community's size, but not its audience.
    """
    keys = [col(author).alias("author"), col(community).alias("community")]
    valid_comments = comments.filter(col(community).isNotNull())
    return valid_comments.groupBy(*scope, *keys).agg(
        count("*").alias("comments"), *extras
    )


def author_window(scope: Sequence[str] = ()) -> WindowSpec:
    """Return a window over all of an author's memberships: one row per community, not per comment.

    The ordering does not affect the totals; it lets pair generation reuse the same sort.
    """
    window = Window.partitionBy(*scope, "author").orderBy("community")
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def author_sum(count_expr: str, scope: Sequence[str] = ()) -> Column:
    """Sum ``count_expr`` over an author's memberships, returning null if the author is null."""
    return F.sum(expr(f"if(author IS NOT NULL, {count_expr}, NULL)")).over(
        author_window(scope)
    )


def filter_active_authors(
    memberships: DataFrame,
    threshold: int = ACTIVITY_THRESHOLD,
    scope: Sequence[str] = (),
    activity: str = "comments",
) -> DataFrame:
    """Return the memberships of authors whose total ``activity`` is strictly above ``threshold``.

    Adds that total as ``author_comments``, along with the author's ``community_count``.
    """
    with_totals = memberships.select(
        "*",
        author_sum(activity, scope).alias("author_comments"),
        count("*").over(author_window(scope)).alias("community_count"),
    )
    return with_totals.filter(col("author_comments") > threshold)


def mask_inactive_authors(
    memberships: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Set inactive authors to null, so communities with no active authors are retained."""
    is_active = author_sum("comments") > threshold
    return memberships.withColumn("author", when(is_active, col("author")))


def exclude_authors(df: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the rows whose author is listed in ``excluded``."""
    return df.join(excluded.select("author"), "author", "left_anti")


def community_totals(
    memberships: DataFrame, scope: Sequence[str] = (), size: str = "comments"
) -> DataFrame:
    """Sum the ``size`` column per community and return it as ``comments``."""
    return memberships.groupBy(*scope, "community").agg(F.sum(size).alias("comments"))


def author_totals(memberships: DataFrame) -> DataFrame:
    """Return ``author_comments`` and ``community_count`` for each non-null author."""
    by_author = memberships.filter("author IS NOT NULL").groupBy("author")
    return by_author.agg(
        F.sum("comments").alias("author_comments"), count("*").alias("community_count")
    )


def audience_sizes(members: DataFrame) -> DataFrame:
    """Return each community's member count as ``audience``."""
    return members.groupBy("community").agg(count("*").alias("audience"))


def community_sizes(comments: DataFrame) -> DataFrame:
    """Count all comments and those with an author per community, including the null community."""
    return comments.groupBy(col("subreddit").alias("community")).agg(
        count("*").alias("comment_count"), count("author").alias("authored_comments")
    )


def author_activity(
    comments: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Count all comments and those with a body per author, and flag active authors.

    Comments with a null community are ignored.
    """
    valid_comments = comments.filter("subreddit IS NOT NULL")
    counts = valid_comments.groupBy("author").agg(
        count("*").alias("comment_count"), count("body").alias("body_comments")
    )
    is_active = col("author").isNotNull() & (col("comment_count") > threshold)
    return counts.withColumn("is_active", is_active)


def active_authors(
    comments: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Return authors with more than ``threshold`` comments in communities, and their counts."""
    valid_comments = comments.filter("author IS NOT NULL AND subreddit IS NOT NULL")
    counts = valid_comments.groupBy("author").agg(count("*").alias("comment_count"))
    return counts.filter(col("comment_count") > threshold)


def community_lists(members: DataFrame) -> DataFrame:
    """Return each author's ``communities`` as a sorted array, with their ``community_count``."""
    return members.groupBy("author").agg(
        sort_array(collect_list("community")).alias("communities"),
        count("*").alias("community_count"),
    )
