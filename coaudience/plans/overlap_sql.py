"""DuckDB reference queries for the jobs in `coaudience.plans.overlap`."""

from coaudience.plans.inputs_sql import (
    ALL_STAGES,
    NOT_EXCLUDED,
    PAIR_SORT_ORDER,
    TOP_STAGES,
    top_community_rows_sql,
    sample_hash_sql,
    stages,
)

_RANKED_EDGES = (
    f"SELECT *, row_number() OVER (ORDER BY {PAIR_SORT_ORDER}) AS pair_rank FROM edges"
)
_HALF_SAMPLE = f"(SELECT * FROM forum_comments WHERE {sample_hash_sql()} < 2147483648)"
_COMMENTS_WITH_AUTHOR = "(SELECT * FROM forum_comments WHERE author IS NOT NULL)"
_NORMALIZED_COMMENTS = """(
    SELECT author, if(subreddit IS NULL, NULL, coalesce(usual_name, subreddit)) AS subreddit
    FROM forum_comments LEFT JOIN (
        SELECT subreddit_id, subreddit AS usual_name FROM forum_comments
        WHERE subreddit IS NOT NULL GROUP BY subreddit_id, subreddit
        QUALIFY row_number() OVER (PARTITION BY subreddit_id ORDER BY count(*) DESC, subreddit) = 1
    ) USING (subreddit_id))"""

COMMUNITY_OVERLAP = f"{ALL_STAGES} SELECT * FROM overlap"

SAMPLED_OVERLAP = f"{stages(_HALF_SAMPLE)} SELECT * FROM overlap"

OVERLAP_WITHOUT_EXCLUDED = f"""
    {stages(active=f"count(*) > 3 AND {NOT_EXCLUDED}")} SELECT * FROM overlap"""

HUB_DISCOUNTED_OVERLAP = f"""{ALL_STAGES},
    reach AS (SELECT author, count(*) - 1 AS others FROM members GROUP BY author)
    SELECT community_a, community_b, count(*) AS shared_authors, sum(1 / others) AS tie_strength
    FROM author_pairs JOIN reach USING (author) WHERE community_a < community_b GROUP BY ALL"""

OVERLAP_WITH_MERGED_NAMES = f"{stages(_NORMALIZED_COMMENTS)} SELECT * FROM overlap"

TOP_COMMUNITY_OVERLAP = f"{TOP_STAGES} {_RANKED_EDGES}"

NON_NULL_OVERLAP = f"{stages(top_community_rows_sql(_COMMENTS_WITH_AUTHOR), 'count(body) > 1')} {_RANKED_EDGES}"

TOP_PAIRS = f"{ALL_STAGES} {_RANKED_EDGES} QUALIFY pair_rank <= 20"

AUTHOR_PAIRS = f"{ALL_STAGES} SELECT * FROM author_pairs"

COOCCURRENCE_MATRIX = f"{ALL_STAGES} SELECT * FROM matrix"

CANONICAL_PAIRS = f"{ALL_STAGES} SELECT * FROM edges"

DIRECTED_OVERLAP = f"""{ALL_STAGES}
    SELECT community_a, community_b, shared_authors, shared_authors / audience_a AS share_of_a,
           row_number() OVER (ORDER BY {PAIR_SORT_ORDER}) AS pair_rank
    FROM scored"""

OVERLAP_TO_CSV = COMMUNITY_OVERLAP

OVERLAP_GRAPH_EXPORT = f"""{ALL_STAGES}
    SELECT community, row_number() OVER (ORDER BY community) - 1 AS node_id,
           comments AS comment_count, count(community_b) AS degree,
           CAST(coalesce(sum(shared_authors), 0) AS BIGINT) AS strength
    FROM sizes LEFT JOIN arcs ON community = community_a GROUP BY community, comments"""
