"""Find pairs of authors who repeatedly comment in the same threads.

Expanding a very large thread into all author pairs is infeasible, and almost none of those pairs
share another thread, so only small threads are fully expanded. Qualifying pairs that co-occur only
in large threads share at least two of them, and are found by grouping on pairs of large threads.

That is too expensive for high-degree authors, who appear in many large threads, so they are paired
with every author in those threads instead. Two authors with n threads in common still share one
after pruning each author's n - 1 largest threads; this is the prefix filter of Chaudhuri, Ganti and
Kaushik (2006). Unexpanded threads are then looked up for the candidate pairs. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, desc, expr

from coaudience.operators.pairs import join_pair_attributes, generate_large_group_pairs
from coaudience.operators.ranking import get_top_n_per_group
from coaudience.operators.skew import join_skewed
from coaudience.workspace import materialize

# Threads with at most this many authors are cheaper to expand into pairs than to look up.
LARGE_THREAD_SIZE = 64
# Authors in more than this many large threads are treated as high-degree.
MAX_LISTED_LARGE_THREADS = 32

AUTHOR_PAIR_COLUMNS = ("author_a", "author_b")


def thread_visits(comments: DataFrame) -> DataFrame:
    """Return the distinct non-null combinations of ``author`` and thread (``link_id``)."""
    return comments.select("author", "link_id").dropna().distinct()


def find_co_commenters(
    visits: DataFrame,
    min_shared: int,
    large_thread_size: int = LARGE_THREAD_SIZE,
    max_large_threads: int = MAX_LISTED_LARGE_THREADS,
) -> DataFrame:
    """Find pairs ``author_a < author_b`` with at least ``min_shared`` `thread_visits` in common.

    Returns ``shared_threads`` and each author's thread count, ``threads_a`` and ``threads_b``.
    """
    visits = materialize(visits)
    thread_sizes = materialize(visits.groupBy("link_id").agg(count("*").alias("crowd")))
    visits_with_sizes = materialize(
        join_skewed(visits, thread_sizes, "link_id", "crowd")
    )
    is_large_thread = f"crowd > {large_thread_size}"
    profiles = materialize(
        _build_author_profiles(
            visits_with_sizes, is_large_thread, min_shared, max_large_threads
        )
    )
    thread_members = _get_thread_members(visits_with_sizes, profiles, is_large_thread)
    members = thread_members.union(_get_thread_pair_members(profiles, min_shared))
    candidates = (
        generate_large_group_pairs(
            members, "place", "author", carry=["crowds"], involving="is_expanded"
        )
        .groupBy(*AUTHOR_PAIR_COLUMNS)
        .agg(
            expr("count_if(place.second IS NULL) AS met"),
            expr("max(least(crowds_a, crowds_b)) AS unseen"),
        )
        .filter(expr("met + unseen") >= min_shared)
    )
    candidates_with_profiles = join_pair_attributes(candidates, profiles, "author")
    pair_counts = _add_unexpanded_threads(
        candidates_with_profiles, visits_with_sizes.filter(is_large_thread)
    )
    return pair_counts.filter(col("shared_threads") >= min_shared)


def _build_author_profiles(
    visits: DataFrame, is_large_thread: str, min_shared: int, max_large_threads: int
) -> DataFrame:
    """Build a profile for each author with at least ``min_shared`` threads.

    ``threads`` and ``crowds`` count all threads and large threads; ``roams`` flags high-degree
    authors. ``listed`` holds the large threads, largest first, and may be truncated for high-degree
    authors only. ``aside`` holds the threads pruned by the prefix filter, smallest first.
    """
    order = [desc("crowd"), desc("link_id")]
    large_threads = (
        get_top_n_per_group(
            visits.filter(is_large_thread),
            ["author"],
            order,
            max_large_threads + min_shared,
            "n",
        )
        .groupBy("author")
        .agg(expr("sort_array(collect_list(struct(crowd, link_id)), false) AS listed"))
    )
    return (
        visits.groupBy("author")
        .agg(
            count("*").alias("threads"), expr(f"count_if({is_large_thread}) AS crowds")
        )
        .filter(col("threads") >= min_shared)
        .join(large_threads, "author", "left")
        .withColumn("listed", coalesce("listed", array()))
        .selectExpr(
            "author",
            "threads",
            "crowds",
            f"crowds > {max_large_threads if min_shared > 1 else 0} AS roams",
            "listed.link_id AS listed",
            f"reverse(slice(listed, 1, {min_shared - 1})) AS aside",
        )
    )


def _get_thread_members(
    visits: DataFrame, profiles: DataFrame, is_large_thread: str
) -> DataFrame:
    """Return the unpruned visits. In large threads, only high-degree authors are expanded."""
    return (
        join_skewed(visits, profiles.drop("listed"), "author", "threads")
        .filter("crowd > 1 AND NOT array_contains(aside.link_id, link_id)")
        .selectExpr(
            "struct(link_id AS first, string(NULL) AS second) AS place",
            "author",
            "crowds",
            f"roams OR NOT {is_large_thread} AS is_expanded",
        )
    )


def _get_thread_pair_members(profiles: DataFrame, min_shared: int) -> DataFrame:
    """Return a row per author and pair of large threads, skipping high-degree authors.

    Only includes thread pairs that could be the two smallest shared with another author.
    """
    eligible = f"slice(listed, {max(min_shared - 1, 1)}, size(listed)) AS eligible"
    return (
        profiles.filter("NOT roams")
        .selectExpr("author", "crowds", eligible)
        .selectExpr("*", "posexplode(eligible) AS (earlier, first)")
        .selectExpr("*", "explode(slice(eligible, 1, earlier)) AS second")
        .selectExpr(
            "struct(first, second) AS place", "author", "crowds", "true AS is_expanded"
        )
    )


def _add_unexpanded_threads(
    candidates: DataFrame, large_thread_visits: DataFrame
) -> DataFrame:
    """Add unexpanded threads to each pair's partial count, ``met``, to get ``shared_threads``.

    If neither author is high-degree, no large thread has been counted yet and both ``listed``
    arrays are complete. Otherwise, only pruned threads are uncounted. Pruning removes all of an
    author's threads from some size upwards, so the ``aside`` array that starts at the smaller
    thread contains every uncounted one.
    """
    has_high_degree_author = "(roams_a OR roams_b)"
    use_pruned_a = (
        "size(aside_b) = 0 OR coalesce(get(aside_a, 0) <= get(aside_b, 0), false)"
    )
    lookups = candidates.selectExpr(
        *AUTHOR_PAIR_COLUMNS,
        f"met + if({has_high_degree_author}, 0, size(array_intersect(listed_a, listed_b))) AS met",
        "threads_a",
        "threads_b",
        f"if({use_pruned_a}, author_b, author_a) AS author",
        f"explode_outer(if({has_high_degree_author}, if({use_pruned_a}, aside_a, aside_b).link_id, NULL)) AS link_id",
    )
    return (
        lookups.join(large_thread_visits, ["author", "link_id"], "left")
        .groupBy(*AUTHOR_PAIR_COLUMNS)
        .agg(
            expr("max(met) + count(crowd) AS shared_threads"),
            F.max("threads_a").alias("threads_a"),
            F.max("threads_b").alias("threads_b"),
        )
    )
