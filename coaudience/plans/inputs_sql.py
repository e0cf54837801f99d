"""Shared SQL fragments for the DuckDB reference queries that define expected job output.

The queries favor readability over speed and use self joins where the jobs use optimized
algorithms, so that the tests compare two independent implementations.
"""

NOT_EXCLUDED = (
    "author NOT IN (SELECT author FROM excluded_authors WHERE author IS NOT NULL)"
)
FILTERED_COMMENTS = f"(SELECT * FROM forum_comments WHERE {NOT_EXCLUDED})"

HAS_VALID_TIMESTAMP = "created_utc BETWEEN 0 AND 253402300799"
DAY = f"(CASE WHEN {HAS_VALID_TIMESTAMP} THEN DATE '1970-01-01' + CAST(created_utc // 86400 AS INTEGER) END)"
YEAR_MONTH = f"strftime({DAY}, '%Y-%m')"

PAIR_SORT_ORDER = "shared_authors DESC, community_a, community_b"


def sample_hash_sql(key: str = "id") -> str:
    """Build an expression that hashes ``key`` into [0, 2^32) for deterministic sampling."""
    return f"CAST('0x' || left(md5('42:' || coalesce({key}, '')), 8) AS BIGINT)"


def top_community_rows_sql(source: str = "forum_comments") -> str:
    """Build a subquery that filters ``source`` to its 100 largest communities."""
    return f"""(SELECT * FROM {source} WHERE subreddit IN (
        SELECT subreddit FROM {source} WHERE subreddit IS NOT NULL
        GROUP BY subreddit ORDER BY count(*) DESC, subreddit LIMIT 100))"""


def stages(source: str = "forum_comments", active: str = "count(*) > 3") -> str:
    """Build a ``WITH`` clause with one CTE per stage of the overlap computation on ``source``."""
    return f"""
    WITH RECURSIVE
    placed AS (SELECT *, subreddit AS community FROM {source} WHERE subreddit IS NOT NULL),
    sizes AS (SELECT community, count(*) AS comments FROM placed GROUP BY community),
    active AS (SELECT author, count(*) AS comment_count FROM placed WHERE author IS NOT NULL
               GROUP BY author HAVING {active}),
    members AS (SELECT author, community, count(*) AS comments
                FROM placed JOIN active USING (author) GROUP BY author, community),
    audiences AS (SELECT community, count(*) AS audience FROM members GROUP BY community),
    author_pairs AS (SELECT author, a.community AS community_a, b.community AS community_b
                     FROM members a JOIN members b USING (author)),
    matrix AS (SELECT community_a, community_b, count(*) AS shared_authors
               FROM author_pairs GROUP BY community_a, community_b),
    arcs AS (SELECT * FROM matrix WHERE community_a <> community_b),
    edges AS (SELECT * FROM matrix WHERE community_a < community_b),
    scored AS (SELECT arcs.*, a.audience AS audience_a, b.audience AS audience_b,
                      shared_authors / (a.audience + b.audience - shared_authors) AS jaccard
               FROM arcs JOIN audiences a ON a.community = community_a
                         JOIN audiences b ON b.community = community_b),
    overlap AS (SELECT edges.*, a.comments AS comments_a, b.comments AS comments_b
                FROM edges JOIN sizes a ON a.community = community_a
                           JOIN sizes b ON b.community = community_b)
    """


ALL_STAGES = stages()
FILTERED_STAGES = stages(FILTERED_COMMENTS)
TOP_STAGES = stages(top_community_rows_sql(), "count(*) > 1")
