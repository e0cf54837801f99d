"""Data quality checks and pipeline metrics for validating the results of a run."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, posexplode

from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    author_totals,
    community_totals,
    filter_active_authors,
)
from coaudience.operators.hubs import HubAuthor
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    generate_member_pairs,
    canonicalize_pairs,
)
from coaudience.workspace import materialize

DIGEST_BYTES = 32


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables with different schemas by name, so one aggregation can report on all of them."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count, distinct count and top value frequency of every column.

    All columns are profiled in one scan. Long values are hashed in full with SHA-256 before the
    shuffle.
    """
    column_names = array(*map(lit, df.columns))
    string_values = array(*(df[name].cast("string") for name in df.columns))
    value_or_hash = (
        f"if(octet_length(text) < {DIGEST_BYTES}, binary(text), unhex(sha2(text, 256)))"
    )
    value_counts = (
        df.select(posexplode(string_values).alias("field", "text"))
        .groupBy("field", F.expr(value_or_hash).alias("value"))
        .count()
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS field", "binary(NULL) AS value", "0L AS count"
    )
    profile = (
        value_counts.unionByName(zero_counts)
        .groupBy("field")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(if(value IS NULL, 0, count)) AS top_value_count"),
        )
    )
    return profile.select(
        column_names[col("field")].alias("field_name"), *profile.columns[1:]
    )


def find_id_conflicts(comments: DataFrame) -> DataFrame:
    """Return the community name and ID combinations that violate a one-to-one mapping."""
    name_id_pairs = materialize(
        comments.filter("subreddit IS NOT NULL AND subreddit_id IS NOT NULL")
        .groupBy("subreddit", "subreddit_id")
        .agg(
            count("*").alias("comment_count"),
            F.min("created_utc").alias("first_created"),
            F.max("created_utc").alias("last_created"),
        )
    )
    ids_per_name = name_id_pairs.groupBy("subreddit").agg(
        count("*").alias("ids_for_name")
    )
    names_per_id = name_id_pairs.groupBy("subreddit_id").agg(
        count("*").alias("names_for_id")
    )
    return (
        name_id_pairs.join(ids_per_name.filter("ids_for_name > 1"), "subreddit", "left")
        .join(names_per_id.filter("names_for_id > 1"), "subreddit_id", "left")
        .filter("ids_for_name IS NOT NULL OR names_for_id IS NOT NULL")
        .selectExpr(
            "subreddit",
            "subreddit_id",
            "coalesce(ids_for_name, 1) AS ids_for_name",
            "coalesce(names_for_id, 1) AS names_for_id",
            "comment_count",
            "first_created",
            "last_created",
        )
    )


def stage_counts(comments: DataFrame, threshold: int = ACTIVITY_THRESHOLD) -> DataFrame:
    """Return a single row with the comment, author and pair counts after each pipeline stage."""
    comment_counts = materialize(
        comments.groupBy("author", col("subreddit").alias("community")).agg(
            count("*").alias("comments")
        )
    )
    memberships = comment_counts.filter("community IS NOT NULL")
    authors = author_totals(memberships).withColumn(
        "active", col("author_comments") > threshold
    )
    hub = HubAuthor(authors.filter("active"))
    members = filter_active_authors(hub.mark_outside(memberships), threshold)
    non_hub_pairs = (
        canonicalize_pairs(
            generate_member_pairs(members, with_self=True, involving="outside")
        )
        .select(*PAIR_COLUMNS)
        .distinct()
    )
    pair_count_sql = f"({hub.pair_count}L + count_if(community_a < community_b))"
    metric_exprs = {
        "input_comments": "sum(comments)",
        "placed_comments": "sum(comments) FILTER (WHERE community IS NOT NULL)",
        "communities": "count(community)",
        "authors": "count(author)",
        "active_authors": "count_if(active)",
        "active_comments": "sum(author_comments) FILTER (WHERE active)",
        "memberships": "sum(community_count) FILTER (WHERE active)",
        "author_pairs": "sum(community_count * community_count) FILTER (WHERE active)",
        "matrix_cells": f"2 * {pair_count_sql} + {hub.reach} + count_if(community_a = community_b)",
        "directed_pairs": f"2 * {pair_count_sql}",
        "unordered_pairs": pair_count_sql,
    }
    combined = union_tables(community_totals(comment_counts), authors, non_hub_pairs)
    return combined.selectExpr(
        *(f"coalesce({expr}, 0) AS {name}" for name, expr in metric_exprs.items())
    )
