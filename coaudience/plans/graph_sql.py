"""DuckDB reference queries for some of the jobs in `coaudience.plans.graph`."""

from coaudience.plans.inputs_sql import FILTERED_STAGES
from coaudience.plans.similarity_sql import CO_COMMENTING_AUTHORS

OVERLAP_FAMILIES = f"""{FILTERED_STAGES},
    reachable AS (
        SELECT community, community AS relative FROM audiences
        UNION
        SELECT community_b, relative FROM reachable JOIN scored ON community = community_a
        WHERE 10 * shared_authors >= audience_a + audience_b - shared_authors
          AND relative < community_b)
    SELECT community, min(relative) AS family_name,
           count(*) OVER (PARTITION BY min(relative)) AS family_size
    FROM reachable GROUP BY community"""

AUTHOR_CIRCLES = f"""
    WITH RECURSIVE
    links AS (SELECT unnest([author_a, author_b]) AS author, unnest([author_b, author_a]) AS other
              FROM ({CO_COMMENTING_AUTHORS})),
    reachable AS (
        SELECT author, author AS contact FROM links
        UNION
        SELECT other, contact FROM reachable JOIN links USING (author) WHERE contact < other)
    SELECT author, min(contact) AS circle_name,
           count(*) OVER (PARTITION BY min(contact)) AS circle_size
    FROM reachable GROUP BY author"""

OVERLAP_TRIANGLES = f"""{FILTERED_STAGES},
    degrees AS (SELECT community_a AS community, count(*) AS degree FROM arcs GROUP BY 1),
    closed AS (
        SELECT x.community_a AS community, count(*) AS closed
        FROM arcs x JOIN arcs y ON x.community_a = y.community_a
        JOIN edges z ON z.community_a = x.community_b AND z.community_b = y.community_b
        GROUP BY 1)
    SELECT community, degree, coalesce(closed, 0) AS triangles,
           CASE WHEN degree > 1 THEN 2 * triangles / (degree * (degree - 1)) ELSE 0 END
               AS clustering_coefficient
    FROM degrees LEFT JOIN closed USING (community)"""
