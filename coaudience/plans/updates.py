"""Jobs that build a stored table and then update it incrementally.

Every step is idempotent, so rerunning a job on the same ``output_path`` produces the same table
whether or not the previous run failed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from coaudience.incremental import months
from coaudience.incremental.crawls import CrawledComments, CrawledOverlap
from coaudience.incremental.overlap import StoredOverlap
from coaudience.operators.pairs import PAIR_COLUMNS
from coaudience.plans import inputs
from coaudience.plans.inputs import NEW_MONTH_START_UTC
from coaudience.sources.tables import read_table
from coaudience.workspace import make_scratch_path

# Batch IDs that the jobs use when writing to their stored tables.
HISTORY, ADDITION = "history", "addition"
FIRST_CRAWL = "forum_comments"
RECRAWL = "comment_recrawls"


def monthly_comment_table(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the analysis columns by month, overwriting matching partitions, and summarize each.

    Later runs can then read only the partitions they need. Comments without a valid timestamp go
    to the ``unknown`` partition.
    """
    table = months.comment_table(
        spark, output_path or make_scratch_path(spark, "monthly-comments")
    )
    months.load_comments(table, inputs.comments(spark, data_dir))
    return months.month_summary(table.read())


def monthly_overlap_backfill(
    spark: SparkSession,
    data_dir: str,
    trial_months: int = 2,
    output_path: str | None = None,
) -> DataFrame:
    """Backfill monthly overlap in two runs: up to ``trial_months`` months, then the rest.

    Activity and community sizes are computed per month. Completed months are never recomputed,
    and a partially written month does not count as complete.
    """
    output_path = output_path or make_scratch_path(spark, "monthly-overlap")
    for max_months in (trial_months, None):
        table = months.overlap_table(spark, output_path)
        months.backfill_overlap(
            table, inputs.comments(spark, data_dir), max_months=max_months
        )
    return table.read().select(
        "comment_month", *PAIR_COLUMNS, "shared_authors", "comments_a", "comments_b"
    )


def overlap_add_month(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = NEW_MONTH_START_UTC,
    output_path: str | None = None,
) -> DataFrame:
    """Store the overlap up to a cutoff, add later comments, and return before and after counts.

    ``cutoff`` is in epoch seconds, and null timestamps count as later. The incremental update
    matches a full recomputation without rereading old comments. Duplicate batches are skipped.
    """
    comments = inputs.comments(spark, data_dir)
    is_before_cutoff = coalesce(col("created_utc") < cutoff, lit(False))
    store = StoredOverlap(
        spark, output_path or make_scratch_path(spark, "stored-overlap")
    )
    store.add_comments(comments.filter(is_before_cutoff), HISTORY)
    store.add_comments(comments.filter(~is_before_cutoff), ADDITION)
    return store.with_sizes(store.pairs_since(ADDITION))


def upsert_recrawled_comments(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Upsert the recrawl into the stored comments and return each comment's merge outcome.

    Keeps the most recently fetched version of each id, preferring the recrawl on ties. The outcome
    is ``inserted``, ``updated`` or ``kept``. Already merged crawls are skipped, and an interrupted
    run loses no data.
    """
    store = CrawledComments(
        spark, output_path or make_scratch_path(spark, "stored-comments")
    )
    for crawl in (FIRST_CRAWL, RECRAWL):
        store.merge(read_table(spark, data_dir, crawl), crawl)
    return store.outcomes(RECRAWL).select(
        "id", "author", "subreddit", "body", "score", "retrieved_on", "outcome"
    )


def overlap_after_recrawl(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Apply the recrawl to the stored overlap and return the pairs that changed.

    Comments are deduplicated by id, keeping the latest version. A pair is ``added``, ``changed`` or
    ``removed``; an author who is no longer active is subtracted from all of their pairs. Already
    merged crawls are skipped.
    """
    store = CrawledOverlap(
        spark, output_path or make_scratch_path(spark, "stored-overlap")
    )
    for crawl in (FIRST_CRAWL, RECRAWL):
        store.merge(read_table(spark, data_dir, crawl), crawl)
    return store.overlap.changed_pairs(RECRAWL)
