"""Audience trends over time, computed from `monthly_memberships` or `timed_memberships`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, first

from coaudience.functions.times import (
    is_valid_timestamp,
    month_number,
    format_month_number,
)
from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    count_memberships,
    filter_active_authors,
)
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    count_shared_authors,
    generate_member_pairs,
)
from coaudience.operators.ranking import get_top_n_per_group
from coaudience.workspace import materialize


def monthly_memberships(comments: DataFrame) -> DataFrame:
    """Return memberships per ``month`` (a `month_number`), skipping null authors and invalid times."""
    valid_comments = comments.filter(is_valid_timestamp()).filter("author IS NOT NULL")
    return count_memberships(
        valid_comments.withColumn("month", month_number()), ["month"]
    )


def timed_memberships(comments: DataFrame) -> DataFrame:
    """Return memberships with ``entered``, the time of the author's first comment in the community."""
    timestamped_comments = comments.filter("created_utc IS NOT NULL")
    return count_memberships(
        timestamped_comments, extras=[F.min("created_utc").alias("entered")]
    )


def compute_monthly_changes(
    monthly_df: DataFrame, limit: int, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Return each month's top ``limit`` pairs by absolute month-over-month change in overlap.

    The activity threshold applies per month. A month is included only if both it and the previous
    month have comments.
    """
    memberships = materialize(monthly_df)
    months = memberships.select("month").distinct()
    comparable_months = months.intersect(months.selectExpr("month + 1"))
    pairs = count_shared_authors(
        filter_active_authors(memberships, threshold, ["month"]), ["month"]
    )
    as_current = "struct(month, 0L AS previous, shared_authors AS current)"
    as_previous = (
        "struct(month + 1 AS month, shared_authors AS previous, 0L AS current)"
    )
    changes = (
        pairs.selectExpr(*PAIR_COLUMNS, f"inline(array({as_current}, {as_previous}))")
        .join(comparable_months, "month", "left_semi")
        .groupBy("month", *PAIR_COLUMNS)
        .agg(
            F.sum("previous").alias("shared_previous"),
            F.sum("current").alias("shared_authors"),
        )
        .selectExpr("*", "shared_authors - shared_previous AS delta")
        .filter("delta <> 0")
    )
    order = [F.abs("delta").desc(), *PAIR_COLUMNS]
    top_changes = get_top_n_per_group(changes, ["month"], order, limit, "change_rank")
    return top_changes.select(
        format_month_number("month").alias("comment_month"), *top_changes.columns[1:]
    )


def compute_arrival_order(
    memberships: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Count each pair's shared active authors by which community they commented in first."""
    return (
        generate_member_pairs(
            filter_active_authors(memberships, threshold), carry=["entered"]
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(
            expr("count_if(entered_a < entered_b) AS a_first"),
            expr("count_if(entered_a > entered_b) AS b_first"),
            expr("count_if(entered_a = entered_b) AS same_second"),
        )
    )


def compute_migrations(
    monthly_df: DataFrame, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Count active authors whose primary community by comments changed from the previous month."""
    primary_communities = monthly_df.groupBy("author", "month").agg(
        expr("min(struct(-comments, community)).community AS to_community"),
        F.sum("comments").alias("comments"),
    )
    author_window = Window.partitionBy("author").orderBy("month")
    unbounded_window = author_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = primary_communities.select(
        "month",
        first("to_community")
        .over(author_window.rangeBetween(-1, -1))
        .alias("from_community"),
        "to_community",
        (F.sum("comments").over(unbounded_window) > threshold).alias("active"),
    )
    return (
        transitions.filter("active AND from_community <> to_community")
        .groupBy(
            format_month_number("month").alias("comment_month"),
            "from_community",
            "to_community",
        )
        .agg(count("*").alias("authors"))
    )


def compute_cohort_retention(monthly_df: DataFrame) -> DataFrame:
    """Count retained authors per community and month, in cohorts by month of first comment."""
    first_month = F.min("month").over(Window.partitionBy("author", "community"))
    cohort_counts = (
        monthly_df.withColumn("cohort", first_month)
        .groupBy("community", "cohort", "month")
        .agg(count("*").alias("authors"))
    )
    return cohort_counts.select(
        "community",
        format_month_number("cohort").alias("cohort_month"),
        expr("month - cohort AS months_since"),
        "authors",
        F.max("authors")
        .over(Window.partitionBy("community", "cohort"))
        .alias("cohort_authors"),
    )
