"""DuckDB reference queries for the jobs in `coaudience.plans.trends`."""

from coaudience.plans.inputs_sql import (
    HAS_VALID_TIMESTAMP,
    DAY,
    FILTERED_COMMENTS,
    stages,
)


def period_overlap_sql(unit: str) -> str:
    """Build a ``WITH`` clause defining ``visits`` and overlap ``edges`` per month or week."""
    return f"""
    WITH visits AS (
        SELECT CAST(date_trunc('{unit}', {DAY}) AS DATE) AS period, author,
               subreddit AS community, count(*) AS comments
        FROM {FILTERED_COMMENTS} WHERE author IS NOT NULL AND subreddit IS NOT NULL AND {HAS_VALID_TIMESTAMP}
        GROUP BY ALL),
    members AS (SELECT * FROM visits QUALIFY sum(comments) OVER (PARTITION BY period, author) > 3),
    edges AS (
        SELECT period, a.community AS community_a, b.community AS community_b,
               count(*) AS shared_authors
        FROM members a JOIN members b USING (period, author)
        WHERE a.community < b.community GROUP BY ALL)"""


OVERLAP_MONTH_CHANGE = f"""{period_overlap_sql("month")},
    earlier AS (SELECT * REPLACE (CAST(period + INTERVAL 1 MONTH AS DATE) AS period) FROM edges),
    compared AS (
        SELECT period, community_a, community_b,
               coalesce(earlier.shared_authors, 0) AS shared_previous,
               coalesce(edges.shared_authors, 0) AS shared_authors
        FROM edges FULL JOIN earlier USING (period, community_a, community_b))
    SELECT strftime(period, '%Y-%m') AS comment_month, * EXCLUDE (period),
           shared_authors - shared_previous AS delta,
           CAST(row_number() OVER (PARTITION BY period
                                   ORDER BY abs(delta) DESC, community_a, community_b)
                AS INTEGER) AS change_rank
    FROM compared
    WHERE delta <> 0 AND period IN (SELECT period FROM visits)
      AND period - INTERVAL 1 MONTH IN (SELECT period FROM visits)
    QUALIFY change_rank <= 20"""

OVERLAP_DIRECTION = f"""
    {stages(f"(SELECT * FROM {FILTERED_COMMENTS} WHERE created_utc IS NOT NULL)")},
    entries AS (SELECT author, community, min(created_utc) AS entered
                FROM placed JOIN active USING (author) GROUP BY ALL)
    SELECT a.community AS community_a, b.community AS community_b,
           count(*) FILTER (a.entered < b.entered) AS a_first,
           count(*) FILTER (a.entered > b.entered) AS b_first,
           count(*) FILTER (a.entered = b.entered) AS same_second
    FROM entries a JOIN entries b USING (author) WHERE a.community < b.community GROUP BY ALL"""

AUTHOR_MIGRATION = f"""{period_overlap_sql("month")},
    homes AS (
        SELECT * FROM visits
        QUALIFY sum(comments) OVER (PARTITION BY author) > 3
            AND row_number() OVER (PARTITION BY author, period
                                   ORDER BY comments DESC, community) = 1)
    SELECT strftime(b.period, '%Y-%m') AS comment_month, a.community AS from_community,
           b.community AS to_community, count(*) AS authors
    FROM homes a JOIN homes b ON a.author = b.author AND a.period + INTERVAL 1 MONTH = b.period
    WHERE a.community <> b.community GROUP BY ALL"""

AUDIENCE_RETENTION = f"""{period_overlap_sql("month")},
    newcomers AS (SELECT author, community, min(period) AS cohort FROM visits GROUP BY ALL),
    cohorts AS (SELECT community, cohort, count(*) AS cohort_authors FROM newcomers GROUP BY ALL)
    SELECT community, strftime(cohort, '%Y-%m') AS cohort_month,
           CAST(date_diff('month', cohort, period) AS INTEGER) AS months_since,
           count(*) AS authors, cohort_authors
    FROM visits JOIN newcomers USING (author, community) JOIN cohorts USING (community, cohort)
    GROUP BY ALL"""
