"""Missing-parent audits and reply flows, derived from each reply's parent comment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr

from coaudience.operators.activity import (
    count_memberships,
    filter_active_authors,
    exclude_authors,
)
from coaudience.operators.ranking import get_top_n_per_group
from coaudience.operators.skew import join_skewed
from coaudience.workspace import materialize

# A parent with this prefix is a comment; other parents are threads.
IS_REPLY = "startswith(parent_id, 't1_')"
PARENT_COMMENT_ID = "substring(parent_id, 4)"


def get_parent_references(comments: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return one row per ``community`` and parent comment ``id`` referenced by its replies.

    The id is ``missing`` if ``comments`` lacks it, and ``recovered`` if only ``recrawls`` has it.
    References and both crawls are combined in a single shuffle, which holds at most one row per
    id and community.
    """
    parent_refs = comments.filter(IS_REPLY).selectExpr(
        f"{PARENT_COMMENT_ID} AS id", "subreddit", "0 AS crawl"
    )
    crawled_ids = comments.filter("id IS NOT NULL").selectExpr("id", "NULL", "1")
    recrawled_ids = recrawls.filter("id IS NOT NULL").selectExpr("id", "NULL", "2")
    return (
        parent_refs.union(crawled_ids.union(recrawled_ids))
        .groupBy("id")
        .agg(
            expr(
                "collect_set(if(crawl = 0, struct(subreddit AS community), NULL)) AS places"
            ),
            expr("NOT any(crawl = 1) AS missing"),
            expr("any(crawl = 2) AS recrawled"),
        )
        .selectExpr(
            "inline(places)", "id", "missing", "missing AND recrawled AS recovered"
        )
    )


def summarize_missing_parents(parent_refs: DataFrame) -> DataFrame:
    """Aggregate `get_parent_references` into counts and the missing share per community."""
    return parent_refs.groupBy("community").agg(
        expr("count(*) AS cited_ids"),
        expr("count_if(missing) AS missing_ids"),
        expr("count_if(recovered) AS recovered_ids"),
        expr("count_if(missing) / count(*) AS missing_share"),
    )


def compute_reply_flows(comments: DataFrame, excluded: DataFrame) -> DataFrame:
    """Count ``replies`` and ``repliers`` between active authors, by their primary communities.

    Comments are deduplicated by id, keeping the most recently fetched version. An author's primary
    community is the one with most of their comments, with ties broken by ascending name.
    """
    latest_comments = (
        comments.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(expr("max(struct(retrieved_on, author, subreddit, parent_id)) AS newest"))
        .select("id", "newest.author", "newest.subreddit", "newest.parent_id")
    )
    valid_comments = materialize(latest_comments.dropna(subset=["author", "subreddit"]))
    members = filter_active_authors(
        exclude_authors(count_memberships(valid_comments), excluded)
    )
    primary_communities = materialize(
        get_top_n_per_group(
            members, ["author"], [desc("comments"), "community"], 1, "place"
        )
    )
    # Comments with many replies skew this join; Spark splits the skewed partitions.
    reply_counts = (
        valid_comments.filter(IS_REPLY)
        .selectExpr("author AS from_author", f"{PARENT_COMMENT_ID} AS id")
        .join(valid_comments.selectExpr("id", "author AS to_author"), "id")
        .filter("from_author <> to_author")
        .groupBy("from_author", "to_author")
        .count()
    )
    for side in ("to", "from"):
        lookup = primary_communities.selectExpr(
            f"author AS {side}_author",
            f"community AS {side}_community",
            "author_comments",
        )
        joined = join_skewed(
            materialize(reply_counts), lookup, f"{side}_author", "author_comments"
        )
        reply_counts = joined.drop("author_comments")
    return reply_counts.groupBy("from_community", "to_community").agg(
        F.sum("count").alias("replies"), count_distinct("from_author").alias("repliers")
    )
