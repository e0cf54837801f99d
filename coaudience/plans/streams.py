"""Streaming jobs, each run by replaying a stored table in several micro-batches with a restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_TOP_N
from coaudience.sources.tables import read_table
from coaudience.streaming.activity import ActiveAuthorsJob, LargestCommunitiesJob
from coaudience.streaming.ingest import LineIngestJob, CommentDeduplicationJob
from coaudience.streaming.overlap import IncrementalOverlapJob, WeeklyOverlapJob
from coaudience.streaming.replay import replay
from coaudience.streaming.sessions import AuthorSessionsJob
from coaudience.workspace import make_scratch_path

EVENT_COLUMNS = ("author", "subreddit", "created_utc")


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest dump lines into a narrow comment table exactly once, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "archive_lines").drop("file_name")
    return replay(
        lines, partial(LineIngestJob, spark, make_scratch_path(spark, "ingest"))
    )


def stream_unique_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the comment stream.

    The deduplication key is the comment's id, community and creation time.
    """
    comments = inputs.comments(spark, data_dir).select(
        *CommentDeduplicationJob.IDENTITY
    )
    return replay(
        comments,
        partial(CommentDeduplicationJob, spark, make_scratch_path(spark, "unique")),
    )


def stream_top_communities(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Maintain a running list of the ``top_n`` largest communities."""
    job_factory = partial(
        LargestCommunitiesJob, spark, make_scratch_path(spark, "largest"), top_n
    )
    return replay(inputs.comments(spark, data_dir).select("subreddit"), job_factory)


def stream_active_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track active authors and when each crossed the activity threshold.

    ``active_since`` is the event time of their fourth comment, so late data can move it earlier.
    """
    comments = inputs.comments(spark, data_dir).select(*EVENT_COLUMNS)
    return replay(
        comments, partial(ActiveAuthorsJob, spark, make_scratch_path(spark, "active"))
    )


def stream_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the full overlap table incrementally.

    Each micro-batch updates only the affected pairs, without rereading earlier comments.
    """
    comments = inputs.comments(spark, data_dir).select("author", "subreddit")
    return replay(
        comments,
        partial(IncrementalOverlapJob, spark, make_scratch_path(spark, "overlap")),
    )


def stream_weekly_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain weekly overlap, updating past weeks when late data arrives.

    Weeks start on Monday, activity is evaluated per week, and excluded authors are filtered out.
    """
    excluded = inputs.excluded_authors(spark, data_dir)
    job_factory = partial(
        WeeklyOverlapJob, spark, make_scratch_path(spark, "weekly"), excluded
    )
    return replay(inputs.comments(spark, data_dir).select(*EVENT_COLUMNS), job_factory)


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find author sessions that span multiple communities.

    An inactivity gap of more than 30 minutes ends a session. Excluded authors are filtered out.
    """
    excluded = inputs.excluded_authors(spark, data_dir)
    job_factory = partial(
        AuthorSessionsJob, spark, make_scratch_path(spark, "sessions"), excluded
    )
    return replay(inputs.comments(spark, data_dir).select(*EVENT_COLUMNS), job_factory)
