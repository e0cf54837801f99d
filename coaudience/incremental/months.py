"""Month-partitioned tables for comments and monthly community overlap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from coaudience.functions.times import is_valid_timestamp, month_bounds, format_month
from coaudience.operators.activity import ACTIVITY_THRESHOLD, count_memberships
from coaudience.operators.overlap import compute_overlap_from_memberships
from coaudience.operators.selection import ANALYSIS_COLUMNS
from coaudience.sources.monthly_table import MONTH, MonthlyTable
from coaudience.sources.tables import COMMENT_FIELDS

UNKNOWN_MONTH = "unknown"

OVERLAP_SCHEMA = (
    "community_a string, community_b string, shared_authors bigint, "
    "comments_a bigint, comments_b bigint"
)


def comment_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the month-partitioned comment table, which stores the analysis columns."""
    schema = ", ".join(f"{name} {COMMENT_FIELDS[name]}" for name in ANALYSIS_COLUMNS)
    return MonthlyTable(spark, path, schema)


def load_comments(table: MonthlyTable, comments: DataFrame) -> None:
    """Overwrite the month partitions present in ``comments``.

    Rows without a valid timestamp are written to the ``unknown`` partition.
    """
    month = coalesce(format_month(), lit(UNKNOWN_MONTH))
    table.load(comments.select(*ANALYSIS_COLUMNS, month.alias(MONTH)))


def month_summary(comments: DataFrame) -> DataFrame:
    """Count comments, distinct authors and communities, and body characters per stored month."""
    return comments.groupBy(MONTH).agg(
        expr("count(*) AS comment_count"),
        expr("count(DISTINCT author) AS authors"),
        expr("count(DISTINCT subreddit) AS communities"),
        expr("coalesce(sum(length(body)), 0) AS body_chars"),
    )


def overlap_table(spark: SparkSession, path: str) -> MonthlyTable:
    """Return the month-partitioned table of overlap pairs."""
    return MonthlyTable(spark, path, OVERLAP_SCHEMA)


def backfill_overlap(
    table: MonthlyTable,
    comments: DataFrame,
    threshold: int = ACTIVITY_THRESHOLD,
    max_months: int | None = None,
    months_per_load: int = 12,
) -> list[str]:
    """Backfill overlap for months missing from ``table``, oldest first, and return those months.

    Each run processes at most ``max_months``, and the next run resumes from there. Months are
    loaded in batches of ``months_per_load``, with one scan of each batch's time range, so a failure
    loses at most one batch of work.
    """
    source_months = (
        comments.filter(is_valid_timestamp()).select(format_month()).distinct()
    )
    pending = sorted(
        {month for month, in source_months.collect()} - table.finished_months()
    )[:max_months]
    for start in range(0, len(pending), months_per_load):
        months = pending[start : start + months_per_load]
        start_ts = month_bounds(months[0])[0]
        end_ts = month_bounds(months[-1])[1]
        batch_comments = (
            comments.filter(col("created_utc").between(start_ts, end_ts))
            .withColumn(MONTH, format_month())
            .filter(col(MONTH).isin(months))
        )
        memberships = count_memberships(batch_comments, [MONTH])
        table.load(
            compute_overlap_from_memberships(memberships, threshold, [MONTH]), months
        )
    return pending
