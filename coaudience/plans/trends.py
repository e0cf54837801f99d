"""Audience trends over time. All of these jobs filter out excluded authors."""

from pyspark.sql import DataFrame, SparkSession

from coaudience.operators import trends
from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_LIMIT


def overlap_month_change(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the pairs with the largest month-over-month change in overlap for each month.

    Activity is evaluated per month. ``delta`` is the month's shared author count minus the
    previous month's.
    """
    return trends.compute_monthly_changes(
        inputs.load_filtered_summary(spark, data_dir, trends.monthly_memberships), limit
    )


def overlap_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's shared authors by which community they joined first.

    An author's arrival time in a community is the time of their earliest comment there.
    """
    return trends.compute_arrival_order(
        inputs.load_filtered_summary(spark, data_dir, trends.timed_memberships)
    )


def author_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors whose primary community changes between consecutive months.

    The primary community is the one an active author comments in most that month. Changes across
    a month without comments are not counted.
    """
    return trends.compute_migrations(
        inputs.load_filtered_summary(spark, data_dir, trends.monthly_memberships)
    )


def audience_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each community's monthly cohorts of first-time commenters.

    Includes authors below the activity threshold and those who return after skipping months.
    """
    return trends.compute_cohort_retention(
        inputs.load_filtered_summary(spark, data_dir, trends.monthly_memberships)
    )
