"""DuckDB reference queries for the jobs in `coaudience.plans.activity`."""

from coaudience.plans.inputs_sql import ALL_STAGES, TOP_STAGES, top_community_rows_sql

PROJECT_NARROW = "SELECT author, subreddit, subreddit_id FROM forum_comments"

PROJECT_WIDE = """
    SELECT author, body, created_utc, score, subreddit, subreddit_id FROM forum_comments"""

PREVIEW_COMMENTS = """
    SELECT id, created_utc, author, subreddit, score, body FROM forum_comments
    ORDER BY ALL NULLS LAST LIMIT 20"""

COMMUNITY_SIZES = """
    SELECT subreddit AS community, count(*) AS comment_count, count(author) AS authored_comments,
           CASE WHEN subreddit IS NOT NULL THEN row_number() OVER (
               PARTITION BY subreddit IS NULL ORDER BY count(*) DESC, subreddit) END AS size_rank
    FROM forum_comments GROUP BY subreddit"""

COMMUNITY_SIZES_NON_NULL = """
    SELECT subreddit AS community, count(author) AS authored_comments
    FROM forum_comments WHERE subreddit IS NOT NULL GROUP BY subreddit"""

TOP_COMMUNITIES = f"""
    SELECT community, comment_count, size_rank FROM ({COMMUNITY_SIZES}) WHERE size_rank <= 100"""

COMMENTS_IN_TOP_COMMUNITIES = f"""
    SELECT author, body, created_utc, score, subreddit, subreddit_id FROM {top_community_rows_sql()}"""

AUTHOR_ACTIVITY = """
    SELECT author, count(*) AS comment_count, count(body) AS body_comments,
           author IS NOT NULL AND count(*) > 3 AS is_active
    FROM forum_comments WHERE subreddit IS NOT NULL GROUP BY author"""

AUTHOR_ACTIVITY_NON_NULL = f"""
    SELECT author, body_comments FROM ({AUTHOR_ACTIVITY}) WHERE author IS NOT NULL"""

ACTIVE_AUTHORS = f"{ALL_STAGES} SELECT * FROM active"

TOP_COMMUNITY_ACTIVE_AUTHORS = f"{TOP_STAGES} SELECT * FROM active"

COMMENTS_BY_ACTIVE_AUTHORS = f"""{ALL_STAGES}
    SELECT author, subreddit, subreddit_id FROM placed JOIN active USING (author)"""

AUTHOR_COMMUNITIES = f"""{ALL_STAGES}
    SELECT author, list(community ORDER BY community) AS communities, count(*) AS community_count
    FROM members GROUP BY author"""
