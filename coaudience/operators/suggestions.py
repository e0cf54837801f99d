"""Exact top-N community recommendations by summed link weight, without a row per candidate.

A large community is linked to nearly every other, so joining memberships to links would approach
a cross join with all communities. Instead, candidates are sorted by popularity and split into
small blocks, identified by the ``strip`` column. A community's links into one block are stored in
a single row and summed as a vector.

All authors are scored against the first few blocks. As in the threshold algorithm of Fagin, Lotem
and Naor (2001), the maximum remaining link weights of an author's communities give an upper bound
on the score of any unscored candidate. Only authors whose top N could still change continue to the
next blocks. Each iteration improves their top N and tightens the bound.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, desc, expr, row_number

from coaudience.functions.vectors import array_sql
from coaudience.operators.activity import audience_sizes
from coaudience.operators.ranking import get_top_n_per_group, with_global_rank
from coaudience.operators.skew import join_skewed
from coaudience.workspace import (
    fits_broadcast,
    materialize,
    get_parallelism,
    short_lived_scratch,
)

STRIP_WIDTH = 32
FIRST_STRIPS = 8
# The total number of blocks scored grows by this factor with each iteration.
GROWTH = 1.5

# Target members per salt bucket of a community, used when the blocks are too large to broadcast.
MEMBERS_PER_PART = 2000

# Scores must stay below this limit. Each community gets a self-link of weight -SCORE_LIMIT so that
# it is never recommended to its own members.
SCORE_LIMIT = 2**56


def get_top_recommendations(
    members: DataFrame,
    links: DataFrame,
    limit: int,
    block_size: int = STRIP_WIDTH,
    initial_blocks: int = FIRST_STRIPS,
) -> DataFrame:
    """Return each author's top ``limit`` communities that they are not in, breaking ties by name.

    ``links`` has a positive integer ``weight`` from a ``community`` to another ``candidate``. A
    candidate's ``score`` is the sum of its link weights from the author's communities. Returns
    ``author``, ``community``, ``suggestion_rank`` and ``score``. Both inputs should be materialized.
    """
    members = members.select("author", "community")
    order = [desc("score"), "community"]
    with short_lived_scratch(members.sparkSession) as persist_result:
        slots = _assign_candidate_slots(links, block_size)
        blocks = materialize(_build_weight_blocks(links, slots, block_size))
        start, stop, resolved_results, partial_results = 0, initial_blocks, [], []
        while True:
            current_blocks = blocks.filter(col("strip").between(start, stop - 1))
            top_slots = _get_top_slots_per_block(
                _join_weight_blocks(members, current_blocks, block_size),
                limit,
                block_size,
            )
            candidates = top_slots.join(slots, ["strip", "slot"])
            new_scores = candidates.selectExpr(
                "author", "candidate AS community", "score"
            )
            scores = reduce(DataFrame.unionByName, partial_results, new_scores)
            rankings = materialize(
                get_top_n_per_group(scores, ["author"], order, limit, "suggestion_rank")
            )
            remaining_blocks = blocks.filter(col("strip") >= stop)
            unresolved_authors = materialize(
                _find_unresolved_authors(members, remaining_blocks, rankings, limit)
            )
            resolved_results.append(
                rankings.join(unresolved_authors, "author", "left_anti")
            )
            if unresolved_authors.isEmpty():
                result = reduce(DataFrame.union, resolved_results)
                return persist_result(
                    result.select("author", "community", "suggestion_rank", "score")
                )
            members = materialize(
                members.join(unresolved_authors, "author", "left_semi")
            )
            partial_results = [
                rankings.join(unresolved_authors, "author", "left_semi").drop(
                    "suggestion_rank"
                )
            ]
            start, stop = stop, math.ceil(stop * GROWTH)


def _assign_candidate_slots(links: DataFrame, block_size: int) -> DataFrame:
    """Assign each candidate a block (``strip``) and a ``slot`` in it, in descending name order."""
    popularity = links.groupBy("candidate").agg(F.sum("weight").alias("pull"))
    ranked = with_global_rank(popularity, [desc("pull"), "candidate"], "place", start=0)
    slot = row_number().over(Window.partitionBy("strip").orderBy(desc("candidate"))) - 1
    return ranked.selectExpr(
        "candidate", f"place div {block_size} AS strip"
    ).withColumn("slot", slot)


def _build_weight_blocks(
    links: DataFrame, slots: DataFrame, block_size: int
) -> DataFrame:
    """Build a ``weights`` vector for each community and each block that it links to."""
    self_links = slots.selectExpr(
        "candidate AS community", "*", f"-{SCORE_LIMIT}L AS weight"
    )
    weights = array_sql(
        f"sum(if(slot = {slot}, weight, 0))" for slot in range(block_size)
    )
    return (
        links.join(slots, "candidate")
        .unionByName(self_links)
        .groupBy("community", "strip")
        .agg(expr(weights).alias("weights"), F.max("weight").alias("heaviest"))
    )


def _join_weight_blocks(
    members: DataFrame, blocks: DataFrame, block_size: int
) -> DataFrame:
    """Join memberships to their community's blocks, broadcasting or salting to avoid skew."""
    num_partitions = get_parallelism(members.sparkSession)
    if fits_broadcast(blocks.count() * block_size):
        return members.repartition(num_partitions, "author").join(
            broadcast(blocks), "community"
        )
    num_salts = ceil(col("audience") / MEMBERS_PER_PART)
    sizes = materialize(audience_sizes(members).withColumn("parts", num_salts))
    salted_members = join_skewed(members, sizes, "community", "audience").selectExpr(
        "author", "community", "pmod(xxhash64(author), parts) AS part"
    )
    replicated_blocks = blocks.join(sizes, "community").selectExpr(
        "*", "explode(sequence(0, parts - 1)) part"
    )
    join_keys = ["community", "part"]
    return salted_members.repartition(num_partitions, *join_keys).join(
        replicated_blocks.repartition(num_partitions, *join_keys), join_keys
    )


def _get_top_slots_per_block(
    member_blocks: DataFrame, limit: int, block_size: int
) -> DataFrame:
    """Return each author's top ``limit`` slots per block, packing score and slot into one sort key."""
    packed = array_sql(
        f"sum(weights[{slot}]) * {block_size} + {slot}" for slot in range(block_size)
    )
    top_entries = f"slice(sort_array(entries), -{min(limit, block_size)}, {limit})"
    return (
        member_blocks.groupBy("author", "strip")
        .agg(expr(packed).alias("entries"))
        .selectExpr("*", f"explode({top_entries}) AS entry")
        .selectExpr(
            "author",
            "strip",
            f"entry % {block_size} AS slot",
            f"entry div {block_size} AS score",
        )
        .filter("score > 0")
    )


def _find_unresolved_authors(
    members: DataFrame, blocks: DataFrame, rankings: DataFrame, limit: int
) -> DataFrame:
    """Find authors for whom a candidate in ``blocks`` could tie or beat the score at rank ``limit``."""
    linked_blocks = blocks.filter("heaviest > 0")
    max_weights = linked_blocks.groupBy("community").agg(
        F.max("heaviest").alias("margin")
    )
    cutoffs = rankings.filter(col("suggestion_rank") == limit).selectExpr(
        "author", "-score AS margin"
    )
    margins = (
        members.join(max_weights, "community")
        .select("author", "margin")
        .unionByName(cutoffs)
    )
    return (
        margins.groupBy("author")
        .agg(F.sum("margin").alias("margin"))
        .filter("margin >= 0")
    )
