"""Pair counting that avoids generating pairs for the hub, the author in the most communities.

The placeholder author for deleted accounts appears in nearly every community, so it alone
produces nearly every possible pair. Jobs that only need counts compute the hub's pair count in
closed form and generate only the pairs that the formula does not account for.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr

from coaudience.operators.pairs import PAIR_COLUMNS, generate_member_pairs
from coaudience.operators.ranking import get_top_n
from coaudience.workspace import broadcast_if_small, materialize


class HubAuthor:
    """The author in ``authors`` with the highest ``community_count``, with ties broken by name.

    ``reach`` is that count, or 0 if there are no authors. ``pair_count`` is the number of
    community pairs the author produces.
    """

    def __init__(self, authors: DataFrame):
        ranked = authors.orderBy(desc("community_count"), "author")
        self.author, self.reach = ranked.select(
            "author", "community_count"
        ).first() or (None, 0)
        self.pair_count = math.comb(self.reach, 2)

    def mark_outside(self, memberships: DataFrame) -> DataFrame:
        """Add an ``outside`` flag that is true for communities the hub does not belong to."""
        hub_memberships = memberships.filter(col("author") == self.author)
        hub_communities = broadcast_if_small(
            hub_memberships.selectExpr("community", "false AS outside"), self.reach
        )
        return memberships.join(hub_communities, "community", "left").fillna(
            True, "outside"
        )


def find_hub_authors(members: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` authors by community count, with counts of pairs unique to each."""
    multi_community_members = materialize(
        members.filter("community_count > 1").select(
            "author", "community", "community_count"
        )
    )
    community_counts = multi_community_members.select(
        "author", "community_count"
    ).distinct()
    hubs = materialize(
        get_top_n(
            community_counts, [desc("community_count"), "author"], limit, "hub_rank"
        )
    )
    other_members = (
        HubAuthor(hubs)
        .mark_outside(multi_community_members)
        .join(hubs.select("author", "hub_rank"), "author", "left")
        .filter("hub_rank IS DISTINCT FROM 1")
    )
    # For the top hub, start from its full pair count and subtract pairs shared with other authors.
    adjustments = (
        generate_member_pairs(other_members, carry=["hub_rank", "outside"])
        .groupBy(*PAIR_COLUMNS, expr("outside_a OR outside_b AS outside"))
        .agg(count("*").alias("authors"), F.min("hub_rank_a").alias("hub_rank"))
        .groupBy(expr("if(outside, hub_rank, 1) AS hub_rank"))
        .agg(expr("sum(if(outside, int(authors = 1), -1)) AS adjustment"))
    )
    return (
        hubs.selectExpr(
            "*", "community_count * (community_count - 1) div 2 AS pair_count"
        )
        .join(adjustments, "hub_rank", "left")
        .selectExpr(
            "author",
            "int(hub_rank) AS hub_rank",
            "community_count",
            "pair_count",
            "if(hub_rank = 1, pair_count, 0) + coalesce(adjustment, 0) AS sole_pairs",
        )
    )
