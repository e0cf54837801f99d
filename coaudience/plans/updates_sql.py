"""DuckDB reference queries for the jobs in `coaudience.plans.updates`."""

from coaudience.plans.inputs_sql import (
    ALL_STAGES,
    HAS_VALID_TIMESTAMP,
    YEAR_MONTH,
    stages,
)

_VERSIONS = """(SELECT *, false AS delivered FROM forum_comments
                UNION ALL BY NAME SELECT *, true AS delivered FROM comment_recrawls)"""


def _latest_edges_sql(condition: str) -> str:
    latest_comments = f"""(
        SELECT * FROM {_VERSIONS} WHERE id IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
            delivered DESC, author DESC NULLS LAST, subreddit DESC NULLS LAST) = 1)"""
    return f"({stages(latest_comments)} SELECT * FROM edges)"


MONTHLY_COMMENT_TABLE = f"""
    SELECT coalesce({YEAR_MONTH}, 'unknown') AS comment_month, count(*) AS comment_count,
           count(DISTINCT author) AS authors, count(DISTINCT subreddit) AS communities,
           CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS body_chars
    FROM forum_comments GROUP BY 1"""

MONTHLY_OVERLAP_BACKFILL = f"""
    WITH visits AS (
        SELECT {YEAR_MONTH} AS comment_month, author, subreddit, count(*) AS comments
        FROM forum_comments WHERE subreddit IS NOT NULL AND {HAS_VALID_TIMESTAMP} GROUP BY ALL),
    members AS (
        SELECT *, CAST(sum(comments) OVER (PARTITION BY comment_month, subreddit) AS BIGINT) AS size
        FROM visits QUALIFY sum(comments) OVER (PARTITION BY comment_month, author) > 3)
    SELECT comment_month, a.subreddit AS community_a, b.subreddit AS community_b,
           count(*) AS shared_authors, a.size AS comments_a, b.size AS comments_b
    FROM members a JOIN members b USING (comment_month, author)
    WHERE a.subreddit < b.subreddit GROUP BY ALL"""

OVERLAP_ADD_MONTH = f"""
    SELECT community_a, community_b, coalesce(earlier.shared_authors, 0) AS shared_before,
           later.shared_authors, comments_a, comments_b
    FROM ({ALL_STAGES} SELECT * FROM overlap) later
    LEFT JOIN ({stages("(SELECT * FROM forum_comments WHERE created_utc < 1646092800)")}
               SELECT * FROM edges) earlier USING (community_a, community_b)"""

UPSERT_RECRAWLED_COMMENTS = f"""
    SELECT id, author, subreddit, body, score, retrieved_on,
           CASE WHEN bool_and(delivered) OVER (PARTITION BY id) THEN 'inserted'
                WHEN delivered THEN 'updated' ELSE 'kept' END AS outcome
    FROM {_VERSIONS} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC NULLS LAST,
        delivered DESC, score DESC NULLS LAST, author DESC NULLS LAST,
        subreddit DESC NULLS LAST, body DESC NULLS LAST) = 1"""

OVERLAP_AFTER_RECRAWL = f"""
    SELECT community_a, community_b, coalesce(earlier.shared_authors, 0) AS shared_before,
           coalesce(later.shared_authors, 0) AS shared_after,
           CASE WHEN shared_before = 0 THEN 'added' WHEN shared_after = 0 THEN 'removed'
                ELSE 'changed' END AS change_kind
    FROM {_latest_edges_sql("NOT delivered")} earlier
    FULL JOIN {_latest_edges_sql("true")} later USING (community_a, community_b)
    WHERE shared_before <> shared_after"""
