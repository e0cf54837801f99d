"""DuckDB reference queries for the final output of the jobs in `coaudience.plans.streams`."""

from coaudience.plans.activity_sql import TOP_COMMUNITIES
from coaudience.plans.dumps_sql import parsed
from coaudience.plans.inputs_sql import (
    ALL_STAGES,
    HAS_VALID_TIMESTAMP,
    FILTERED_COMMENTS,
)
from coaudience.plans.overlap_sql import COMMUNITY_OVERLAP
from coaudience.plans.trends_sql import period_overlap_sql

STREAM_INGEST_LINES = f"""
    SELECT line_id, archive_month, author, subreddit, subreddit_id
    FROM {parsed("author", "subreddit", "subreddit_id")}"""

STREAM_UNIQUE_COMMENTS = """
    SELECT DISTINCT id, subreddit, created_utc FROM forum_comments WHERE id IS NOT NULL"""

STREAM_TOP_COMMUNITIES = TOP_COMMUNITIES

STREAM_ACTIVE_AUTHORS = f"""{ALL_STAGES}
    SELECT author, comment_count, count(DISTINCT community) AS community_count,
           list(created_utc ORDER BY created_utc NULLS LAST)[4] AS active_since
    FROM placed JOIN active USING (author) GROUP BY author, comment_count"""

STREAM_OVERLAP = COMMUNITY_OVERLAP

STREAM_WEEKLY_OVERLAP = f"""{period_overlap_sql("week")}
    SELECT period AS week_start, community_a, community_b, shared_authors FROM edges"""

STREAM_AUTHOR_SESSIONS = f"""
    WITH pauses AS (
        SELECT author, subreddit, created_utc,
               created_utc - lag(created_utc) OVER (PARTITION BY author ORDER BY created_utc) AS gap
        FROM {FILTERED_COMMENTS} WHERE author IS NOT NULL AND subreddit IS NOT NULL AND {HAS_VALID_TIMESTAMP}),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY author ORDER BY created_utc)
                      AS sitting
        FROM pauses)
    SELECT author, min(created_utc) AS session_start, max(created_utc) AS session_end,
           count(*) AS comment_count, count(DISTINCT subreddit) AS community_count
    FROM numbered GROUP BY author, sitting HAVING community_count > 1"""
