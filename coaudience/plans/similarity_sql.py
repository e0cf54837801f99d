"""DuckDB reference queries for the jobs in `coaudience.plans.similarity`."""

from coaudience.plans.inputs_sql import (
    FILTERED_COMMENTS,
    FILTERED_STAGES,
    NOT_EXCLUDED,
    stages,
)

OVERLAP_SIMILARITY = f"""{FILTERED_STAGES}
    SELECT *, shared_authors / sqrt(audience_a * audience_b) AS cosine,
           shared_authors / least(audience_a, audience_b) AS containment,
           shared_authors * (SELECT count(*) FROM active) / (audience_a * audience_b) AS lift
    FROM scored WHERE community_a < community_b"""

NEAREST_COMMUNITIES = f"""{FILTERED_STAGES}
    SELECT community_a AS community, community_b AS neighbor,
           CAST(row_number() OVER (PARTITION BY community_a ORDER BY jaccard DESC, community_b)
                AS INTEGER) AS neighbor_rank,
           shared_authors, jaccard
    FROM scored QUALIFY neighbor_rank <= 10"""

WEIGHTED_OVERLAP = f"""{FILTERED_STAGES},
    vectors AS (SELECT *, sum(comments * comments) OVER (PARTITION BY community) AS squares
                FROM members)
    SELECT a.community AS community_a, b.community AS community_b,
           CAST(sum(least(a.comments, b.comments)) AS BIGINT) AS shared_comments,
           sum(a.comments * b.comments) / sqrt(max(a.squares) * max(b.squares)) AS cosine
    FROM vectors a JOIN vectors b USING (author) WHERE a.community < b.community GROUP BY ALL"""

OVERLAP_BACKBONE = f"""{FILTERED_STAGES},
    ends AS (SELECT *, pow(1 - shared_authors / sum(shared_authors) OVER node,
                           count(*) OVER node - 1) AS chance
             FROM arcs WINDOW node AS (PARTITION BY community_a))
    SELECT least(community_a, community_b) AS community_a,
           greatest(community_a, community_b) AS community_b,
           shared_authors, min(chance) AS disparity
    FROM ends GROUP BY 1, 2, 3 HAVING min(chance) < 0.05"""

AUDIENCE_EXCLUSIVITY = f"""{FILTERED_STAGES},
    reach AS (SELECT author, count(*) - 1 AS others FROM members GROUP BY author)
    SELECT community, count(*) AS audience, count(*) FILTER (others = 0) AS exclusive_authors,
           avg(others) AS mean_other_communities
    FROM members JOIN reach USING (author) GROUP BY community"""

TOPIC_OVERLAP = f"""{FILTERED_STAGES},
    followers AS (SELECT author, topic, count(*) OVER (PARTITION BY topic) AS authors
                  FROM members JOIN community_labels ON community = subreddit
                  WHERE topic IS NOT NULL GROUP BY author, topic)
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared_authors,
           a.authors AS authors_a, b.authors AS authors_b
    FROM followers a JOIN followers b USING (author) WHERE a.topic < b.topic GROUP BY ALL"""

CO_COMMENTING_AUTHORS = f"""
    WITH visits AS (SELECT author, link_id, count(*) OVER (PARTITION BY author) AS threads
                    FROM {FILTERED_COMMENTS} WHERE author IS NOT NULL AND link_id IS NOT NULL
                    GROUP BY author, link_id)
    SELECT a.author AS author_a, b.author AS author_b, count(*) AS shared_threads,
           a.threads AS threads_a, b.threads AS threads_b
    FROM visits a JOIN visits b USING (link_id) WHERE a.author < b.author
    GROUP BY ALL HAVING count(*) >= 3"""

RECOMMEND_BY_OVERLAP = f"""{FILTERED_STAGES},
    scores AS (SELECT author, community_b AS community,
                      CAST(sum(shared_authors) AS BIGINT) AS overlap_score
               FROM members JOIN arcs ON members.community = community_a GROUP BY 1, 2)
    SELECT author, community,
           CAST(row_number() OVER (PARTITION BY author ORDER BY overlap_score DESC, community)
                AS INTEGER) AS suggestion_rank,
           overlap_score
    FROM scores ANTI JOIN members USING (author, community) QUALIFY suggestion_rank <= 5"""

FREQUENT_COMMUNITY_SETS = f"""{FILTERED_STAGES},
    held AS (
        SELECT author, [community] AS communities FROM members
        UNION ALL
        SELECT author, list_append(communities, community)
        FROM held JOIN members USING (author) WHERE community > communities[-1]
        QUALIFY count(*) OVER (PARTITION BY communities, community)
                >= (SELECT greatest(3, count(*) / 200) FROM active))
    SELECT communities, CAST(len(communities) AS INTEGER) AS set_size, count(*) AS shared_authors
    FROM held WHERE len(communities) > 1 GROUP BY communities"""

LATEST_FILTERED_COMMENTS = f"""(
    SELECT * FROM (
        SELECT DISTINCT ON (id) * FROM forum_comments WHERE id IS NOT NULL
        ORDER BY retrieved_on DESC NULLS LAST, author DESC NULLS LAST,
                 subreddit DESC NULLS LAST, parent_id DESC NULLS LAST)
    WHERE {NOT_EXCLUDED})"""

AUDIENCE_REPLY_FLOWS = f"""{stages(LATEST_FILTERED_COMMENTS)},
    homes AS (SELECT DISTINCT ON (author) author, community AS home
              FROM members ORDER BY comments DESC, community),
    housed AS (SELECT * FROM placed JOIN homes USING (author))
    SELECT reply.home AS from_community, answered.home AS to_community,
           count(*) AS replies, count(DISTINCT reply.author) AS repliers
    FROM housed reply JOIN housed answered ON reply.parent_id = 't1_' || answered.id
    WHERE reply.author <> answered.author GROUP BY ALL"""
