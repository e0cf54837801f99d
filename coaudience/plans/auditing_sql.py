"""DuckDB reference queries for the jobs in `coaudience.plans.auditing`."""

from coaudience.plans.inputs_sql import (
    ALL_STAGES,
    PAIR_SORT_ORDER,
    sample_hash_sql,
    stages,
)
from coaudience.sources.tables import COMMENT_FIELDS

_SAMPLES = {
    step: f"(SELECT * FROM forum_comments WHERE 6 * {sample_hash_sql()} < {step} * 4294967296)"
    for step in range(1, 7)
}
_TOP_PAIRS = f"({ALL_STAGES} SELECT * FROM edges ORDER BY {PAIR_SORT_ORDER} LIMIT 20)"

OVERLAP_BY_FRACTION = " UNION ALL ".join(f"""({stages(sample)}
    SELECT {step} AS step, (SELECT count(*) FROM {sample}) AS sampled_comments,
           (SELECT count(*) FROM active) AS active_authors, count(*) AS pair_count
    FROM edges)""" for step, sample in _SAMPLES.items())

OVERLAP_SAMPLING_BIAS = " UNION ALL ".join(
    f"""
    SELECT community_a, community_b, {step} AS step, whole.shared_authors,
           coalesce(part.shared_authors, 0) AS sampled_authors,
           sampled_authors / whole.shared_authors AS retained
    FROM {_TOP_PAIRS} whole
    LEFT JOIN ({stages(sample)} SELECT * FROM edges) part USING (community_a, community_b)"""
    for step, sample in _SAMPLES.items()
)

OVERLAP_BY_THRESHOLD = " UNION ALL ".join(
    f"""({stages(active=f"count(*) > {threshold}")}
    SELECT {threshold} AS threshold, (SELECT count(*) FROM active) AS active_authors,
           count(*) AS pair_count, CAST(coalesce(sum(shared_authors), 0) AS BIGINT) AS shared_total
    FROM edges)""" for threshold in (0, 1, 3, 10, 30, 100)
)

OVERLAP_STAGE_COUNTS = f"""{ALL_STAGES}
    SELECT (SELECT count(*) FROM forum_comments) AS input_comments,
           (SELECT count(*) FROM placed) AS placed_comments,
           (SELECT count(*) FROM sizes) AS communities,
           (SELECT count(DISTINCT author) FROM placed) AS authors,
           (SELECT count(*) FROM active) AS active_authors,
           (SELECT count(*) FROM placed JOIN active USING (author)) AS active_comments,
           (SELECT count(*) FROM members) AS memberships,
           (SELECT count(*) FROM author_pairs) AS author_pairs,
           (SELECT count(*) FROM matrix) AS matrix_cells,
           (SELECT count(*) FROM arcs) AS directed_pairs,
           (SELECT count(*) FROM edges) AS unordered_pairs"""

HUB_AUTHORS = f"""{ALL_STAGES},
    reach AS (SELECT author, count(*) AS community_count FROM members GROUP BY author)
    SELECT author,
           CAST(row_number() OVER (ORDER BY community_count DESC, author) AS INTEGER) AS hub_rank,
           community_count, count(*) AS pair_count,
           count(*) FILTER (shared_authors = 1) AS sole_pairs
    FROM reach JOIN author_pairs USING (author) JOIN edges USING (community_a, community_b)
    GROUP BY author, community_count QUALIFY hub_rank <= 100"""

COMMUNITY_ID_CONFLICTS = """
    SELECT subreddit, subreddit_id,
           count(*) OVER (PARTITION BY subreddit) AS ids_for_name,
           count(*) OVER (PARTITION BY subreddit_id) AS names_for_id,
           count(*) AS comment_count,
           min(created_utc) AS first_created, max(created_utc) AS last_created
    FROM forum_comments WHERE subreddit IS NOT NULL AND subreddit_id IS NOT NULL
    GROUP BY subreddit, subreddit_id QUALIFY ids_for_name > 1 OR names_for_id > 1"""

COMMENT_FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field}' AS field_name, count(*) AS row_count, count(*) - count({field}) AS null_count,
           count(DISTINCT {field}) AS distinct_count,
           (SELECT coalesce(max(held), 0)
            FROM (SELECT count({field}) AS held FROM forum_comments GROUP BY {field}))
               AS top_value_count
    FROM forum_comments""" for field in COMMENT_FIELDS)

MISSING_COMMENT_AUDIT = """
    WITH cited AS (
        SELECT DISTINCT subreddit AS community, parent_id[4:] AS id
        FROM forum_comments WHERE starts_with(parent_id, 't1_')),
    judged AS (
        SELECT community,
               NOT EXISTS (FROM forum_comments c WHERE c.id = cited.id) AS missing,
               EXISTS (FROM comment_recrawls r WHERE r.id = cited.id) AS recrawled
        FROM cited)
    SELECT community, count(*) AS cited_ids, count(*) FILTER (missing) AS missing_ids,
           count(*) FILTER (missing AND recrawled) AS recovered_ids,
           missing_ids / cited_ids AS missing_share
    FROM judged GROUP BY community"""
