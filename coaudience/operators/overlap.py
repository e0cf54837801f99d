"""Community overlap: the number of active authors shared by each pair of communities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from coaudience.functions.hashing import SEED
from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    audience_sizes,
    community_totals,
    count_memberships,
    filter_active_authors,
    exclude_authors,
)
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    join_pair_attributes,
    symmetrize_pairs,
    count_shared_authors,
)
from coaudience.operators.ranking import get_top_n, with_global_rank
from coaudience.operators.selection import hash_sample, get_largest_communities
from coaudience.workspace import broadcast_if_small, materialize


def get_pair_sort_order() -> list[Column | str]:
    """Return the sort order for ranking pairs: shared authors descending, then community names."""
    return [desc("shared_authors"), *PAIR_COLUMNS]


def community_overlap(
    comments: DataFrame,
    threshold: int = ACTIVITY_THRESHOLD,
    fraction: float = 1.0,
    *,
    sample_key: str = "id",
    seed: int = SEED,
    top_n: int | None = None,
    size_column: str = "*",
    activity_column: str = "*",
    excluded: DataFrame | None = None,
    author: str = "author",
    community: str = "subreddit",
) -> DataFrame:
    """Return the shared active author count and both community sizes for each community pair.

    The steps run in this order, each on the output of the previous one:

    1. Deterministically sample a ``fraction`` of the comments by ``sample_key`` and ``seed``.
    2. Compute community sizes by counting all comments, or those with a non-null ``size_column``.
    3. Keep only the ``top_n`` largest communities, if set.
    4. Drop the authors in ``excluded``. Placeholders and bots get no other special handling.
    5. Keep authors with more than ``threshold`` comments, counting either all comments or those
       with a non-null ``activity_column``.

    ``author`` and ``community`` name the key columns, so any log of actors and groups is supported.
    Returns ``community_a < community_b``, ``shared_authors``, ``comments_a`` and ``comments_b``.
    """
    sample = hash_sample(comments, fraction, sample_key, seed)
    activity_aggs = [count(activity_column).alias("activity")]
    memberships = count_memberships(
        sample, extras=activity_aggs, author=author, community=community
    )
    if top_n is None and excluded is None and size_column == activity_column:
        # Reuse one scan and shuffle for sizes and pairs, which matters when the scan parses JSON.
        sizes = community_totals(memberships, size="activity")
    else:
        by_community = sample.groupBy(col(community).alias("community"))
        sizes = by_community.agg(count(size_column).alias("comments"))
    if top_n is not None:
        top_communities = get_largest_communities(sizes, top_n, "comments").drop(
            "size_rank"
        )
        sizes = broadcast_if_small(top_communities, top_n)
        memberships = memberships.join(sizes, "community", "left_semi")
    if excluded is not None:
        memberships = exclude_authors(memberships, excluded)
    members = filter_active_authors(memberships, threshold, activity="activity")
    return join_pair_attributes(count_shared_authors(members), sizes)


def compute_overlap_from_memberships(
    memberships: DataFrame,
    threshold: int = ACTIVITY_THRESHOLD,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute `community_overlap` from pre-aggregated memberships for each ``scope`` group."""
    pairs = count_shared_authors(
        filter_active_authors(memberships, threshold, scope), scope
    )
    return join_pair_attributes(
        pairs, community_totals(memberships, scope), scope=scope
    )


def compute_ranked_overlap(
    comments: DataFrame, top_n: int, threshold: int, **options
) -> DataFrame:
    """Return all pairs among the ``top_n`` largest communities, with their ``pair_rank``.

    ``options`` are passed through to `community_overlap`.
    """
    pairs = community_overlap(comments, threshold, top_n=top_n, **options)
    max_pairs = top_n * (top_n - 1) // 2
    return get_top_n(
        pairs.select(*PAIR_COLUMNS, "shared_authors"),
        get_pair_sort_order(),
        max_pairs,
        "pair_rank",
    )


def get_top_pairs(members: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` pairs by shared author count, with their ``pair_rank``.

    Pairs among the largest communities give a lower bound on the count needed to qualify. A pair's
    overlap cannot exceed its smaller audience, so communities below the bound are pruned.
    ``members`` is read several times and should be materialized.
    """
    audiences = materialize(audience_sizes(members))

    def compute_overlap(communities: DataFrame) -> DataFrame:
        return count_shared_authors(members.join(communities, "community", "left_semi"))

    top_communities = get_largest_communities(audiences, limit + 1, "audience")
    initial_pairs = (
        compute_overlap(top_communities).orderBy(desc("shared_authors")).limit(limit)
    )
    pair_count, lower_bound = initial_pairs.agg(
        count("*"), F.min("shared_authors")
    ).first()
    candidates = audiences.filter(
        col("audience") >= (lower_bound if pair_count == limit else 1)
    )
    return get_top_n(
        compute_overlap(candidates), get_pair_sort_order(), limit, "pair_rank"
    )


def directed_overlap(members: DataFrame) -> DataFrame:
    """Return ranked pairs in both directions, with overlap as a fraction of the first audience."""
    matrix = materialize(count_shared_authors(members, with_self=True))
    audiences = matrix.filter("community_a = community_b").selectExpr(
        "community_a", "shared_authors AS audience"
    )
    directed = symmetrize_pairs(matrix.filter("community_a <> community_b"))
    ranked = with_global_rank(directed, get_pair_sort_order(), "pair_rank")
    return ranked.join(audiences, "community_a").selectExpr(
        *PAIR_COLUMNS,
        "shared_authors",
        "shared_authors / audience AS share_of_a",
        "pair_rank",
    )
