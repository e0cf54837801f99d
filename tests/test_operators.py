"""Test operators against brute-force results, using small limits to cover every code path."""

import math
import random
import re
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from coaudience import workspace
from coaudience.operators import suggestions
from coaudience.operators.activity import count_memberships, filter_active_authors
from coaudience.operators.auditing import stage_counts
from coaudience.operators.cover import greedy_max_coverage
from coaudience.operators.hubs import find_hub_authors
from coaudience.operators.pairs import generate_large_group_pairs, generate_member_pairs
from coaudience.operators.ranking import with_global_rank
from coaudience.operators.selection import hash_sample
from coaudience.operators.skew import join_skewed
from coaudience.operators.suggestions import get_top_recommendations
from coaudience.operators.sweeps import sweep_thresholds
from coaudience.operators.threads import find_co_commenters, thread_visits
from coaudience.plans import activity, similarity
from tests.helpers import (
    audiences,
    get_physical_plan,
    rows,
    group_values_by_key,
    query_rows,
    table,
)

MEMBERSHIP_SCHEMA = "author string, community string"


def random_memberships(seed, num_authors, num_communities, num_samples):
    """Generate distinct (author, community) pairs, heavily skewed toward low IDs."""
    rng = random.Random(seed)

    def sample_skewed_id(count):
        return int(count * rng.random() ** 2)

    return sorted(
        {
            (
                f"a{sample_skewed_id(num_authors)}",
                f"c{sample_skewed_id(num_communities)}",
            )
            for _ in range(num_samples)
        }
    )


@pytest.mark.parametrize("block_size", [1, 3, 256])
@pytest.mark.parametrize("with_self", [False, True])
def test_tiles_yield_each_pair_once(spark, block_size, with_self):
    memberships = random_memberships(1, 12, 20, 120)
    combinations_fn = combinations_with_replacement if with_self else combinations
    expected = [
        (author, *pair)
        for author, communities in group_values_by_key(memberships).items()
        for pair in combinations_fn(sorted(communities), 2)
    ]
    pairs = generate_member_pairs(
        table(spark, memberships, MEMBERSHIP_SCHEMA),
        with_self=with_self,
        block_size=block_size,
    )
    assert sorted(rows(pairs)) == sorted(expected)


@pytest.mark.parametrize("block_size", [1, 3, 256])
def test_generates_only_pairs_with_flagged_member(spark, block_size):
    memberships = random_memberships(2, 12, 20, 120)
    flagged = set(random.Random(2).sample(memberships, 25))
    df = table(
        spark,
        [(*m, m in flagged) for m in memberships],
        f"{MEMBERSHIP_SCHEMA}, new boolean",
    )
    pairs = rows(generate_member_pairs(df, involving="new", block_size=block_size))
    assert sorted((author, *sorted(pair)) for author, *pair in pairs) == sorted(
        (author, a, b)
        for author, communities in group_values_by_key(memberships).items()
        for a, b in combinations(sorted(communities), 2)
        if {(author, a), (author, b)} & flagged
    )


def test_large_group_is_distributed_across_partitions(spark):
    hub_df = table(spark, [("hub", str(i)) for i in range(600)], MEMBERSHIP_SCHEMA)
    partition_counts = dict(
        rows(
            generate_member_pairs(hub_df, block_size=32)
            .groupBy(spark_partition_id())
            .count()
        )
    )
    assert sum(partition_counts.values()) == 600 * 599 // 2
    assert max(partition_counts.values()) < sum(partition_counts.values()) / 4


@pytest.mark.parametrize("block_size", [2, 256])
def test_hashed_blocks_yield_each_pair_with_flagged_member_once(spark, block_size):
    memberships = random_memberships(2, 12, 20, 120)
    flagged = set(random.Random(2).sample(memberships, 40))
    df = table(
        spark,
        [(*m, m in flagged) for m in memberships],
        f"{MEMBERSHIP_SCHEMA}, new boolean",
    )
    pairs = generate_large_group_pairs(
        df, "author", "community", carry=["new"], involving="new", block_size=block_size
    )
    assert "Window" not in get_physical_plan(pairs)
    assert sorted(rows(pairs)) == sorted(
        (author, a, b, (author, a) in flagged, (author, b) in flagged)
        for author, communities in group_values_by_key(memberships).items()
        for a, b in combinations(sorted(communities), 2)
        if {(author, a), (author, b)} & flagged
    )


def test_tiles_use_full_partition_count_before_executors_register(spark, monkeypatch):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    memberships = session.range(9).selectExpr("id % 2 AS author", "id AS community")
    plan = (
        generate_member_pairs(memberships)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.findall(r"hashpartitioning\(.*?(\d+)\)", plan) == ["200", "200"]


def test_counting_jobs_avoid_pair_explosion_for_hub_author(spark):
    num_communities = 200_000
    hub_comments = spark.range(num_communities).selectExpr(
        "'[deleted]' AS author", "string(id) AS subreddit"
    )
    other_comments = [("ann", name) for name in ("0", "1", "own", "own")]
    comments = hub_comments.union(
        table(spark, other_comments, "author string, subreddit string")
    )
    hub_pairs = math.comb(num_communities, 2)
    assert rows(sweep_thresholds(comments, [3, 4])) == [
        (3, 2, hub_pairs + 2, hub_pairs + 3),
        (4, 1, hub_pairs, hub_pairs),
    ]
    assert stage_counts(comments).first().matrix_cells == num_communities**2 + 5
    assert sorted(
        rows(find_hub_authors(filter_active_authors(count_memberships(comments)), 5))
    ) == [
        ("[deleted]", 1, num_communities, hub_pairs, hub_pairs - 1),
        ("ann", 2, 3, 3, 2),
    ]


def test_global_rank_is_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "pmod(hash(id), 7) AS size")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked_df = with_global_rank(df, [desc("size"), "id"], "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(ranked_df.inputFiles()) > 1
    sorted_rows = sorted(rows(ranked_df), key=lambda row: (-row[1], row[0]))
    assert [rank for _, _, rank in sorted_rows] == list(range(1, 5001))


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_skewed_join_matches_regular_join(spark, how):
    fact_df = spark.range(300).selectExpr(
        "if(id < 100, 0, nullif(id % 40, 5)) AS key", "id"
    )
    lookup_df = fact_df.groupBy("key").count().filter("key IS DISTINCT FROM 7")
    joined_df = join_skewed(fact_df, lookup_df, "key", "count", how, hot_rows=10)
    assert sorted(rows(joined_df)) == sorted(rows(fact_df.join(lookup_df, "key", how)))


def test_hash_samples_are_nested_and_independent_of_partitioning(spark):
    ids = spark.range(3000).selectExpr("string(id) AS id")
    third, half = (set(rows(hash_sample(ids, fraction))) for fraction in (1 / 3, 1 / 2))
    assert third < half and 1400 < len(half) < 1600
    assert set(rows(hash_sample(ids.repartition(5), 1 / 2))) == half
    assert hash_sample(ids, 0).isEmpty()
    with pytest.raises(ValueError):
        hash_sample(ids, 1.5)


def test_random_sample_contains_about_one_sixth_of_each_group(spark, medium_dir):
    population = query_rows(
        medium_dir, "SELECT id, author, subreddit, subreddit_id FROM forum_comments"
    )
    sample = rows(activity.sample_comments(spark, medium_dir))
    assert not Counter(sample) - Counter(population)
    for key in (lambda row: None, lambda row: row[1], lambda row: row[2]):
        sample_counts = Counter(map(key, sample))
        for group, size in Counter(map(key, population)).items():
            assert abs(sample_counts[group] - size / 6) <= 2 * math.sqrt(size) + 3


@pytest.mark.parametrize(
    "min_shared, crowd_size, listed",
    [(3, 0, 6), (3, 9, 32), (4, 7, 0), (2, 5, 4), (1, 5, 32)],
)
def test_skipping_large_thread_expansion_preserves_counts(
    spark, min_shared, crowd_size, listed
):
    visits = random_memberships(3, 40, 25, 330)
    threads = group_values_by_key(visits)
    expected = [
        (a, b, len(threads[a] & threads[b]), len(threads[a]), len(threads[b]))
        for a, b in combinations(sorted(threads), 2)
        if len(threads[a] & threads[b]) >= min_shared
    ]
    edge_case_rows = [(None, "c0"), ("a0", None), *visits[:20]]
    comments = table(spark, visits + edge_case_rows, "author string, link_id string")
    actual = find_co_commenters(thread_visits(comments), min_shared, crowd_size, listed)
    assert sorted(rows(actual)) == expected


def test_threads_shared_by_all_authors_avoid_pair_explosion(spark):
    comments = spark.range(100_000).selectExpr(
        "string(id) AS author",
        "explode(array('huge', 'vast', string(id div 2))) AS link_id",
    )
    assert find_co_commenters(thread_visits(comments), 3).count() == 50_000


def test_three_large_threads_per_author_avoid_pair_explosion(spark):
    # Each of the 900 threads has 600 authors, but any two threads share at most two authors.
    row, column = "id div 2 div 300", "id div 2 % 300"
    threads = f"array({row}, 300 + {column}, 600 + ({row} + {column}) % 300)"
    comments = spark.range(180_000).selectExpr("id", f"explode({threads}) AS thread")
    visits = comments.selectExpr("string(id) AS author", "string(thread) AS link_id")
    assert find_co_commenters(visits, 3).count() == 90_000


@pytest.mark.parametrize(
    "strip_width, first_strips, broadcast", [(2, 1, True), (4, 3, False), (32, 4, True)]
)
def test_pruned_recommendations_match_exhaustive_scoring(
    spark, monkeypatch, strip_width, first_strips, broadcast
):
    if not broadcast:
        monkeypatch.setattr(workspace, "MAX_BROADCAST_VALUES", 0)
        monkeypatch.setattr(suggestions, "MEMBERS_PER_PART", 7)
    memberships = random_memberships(4, 150, 30, 520) + [("loner", "nowhere")]
    communities_by_author = group_values_by_key(memberships)
    weights = Counter(
        (a, b)
        for names in communities_by_author.values()
        for a in names
        for b in names
        if a != b
    )
    expected = []
    for author, communities in communities_by_author.items():
        scores = Counter()
        for (community, candidate), weight in weights.items():
            if community in communities and candidate not in communities:
                scores[candidate] += weight
        top_candidates = sorted(scores, key=lambda name: (-scores[name], name))[:3]
        expected += [
            (author, name, rank, scores[name])
            for rank, name in enumerate(top_candidates, 1)
        ]
    edges = table(
        spark,
        [(*pair, weight) for pair, weight in weights.items()],
        "community string, candidate string, weight bigint",
    )
    actual = get_top_recommendations(
        table(spark, memberships, MEMBERSHIP_SCHEMA),
        edges,
        3,
        strip_width,
        first_strips,
    )
    assert sorted(rows(actual)) == sorted(expected)


def reference_greedy_cover(audience, limit):
    selected, covered = [], set()
    while len(selected) < limit:
        best = min(audience, key=lambda name: (-len(audience[name] - covered), name))
        gain = len(audience[best] - covered)
        if not gain:
            break
        covered |= audience[best]
        selected.append((len(selected) + 1, best, gain, len(covered)))
    return selected


def test_audience_cover_matches_greedy_reference(spark, data_dir):
    actual = rows(similarity.audience_cover(spark, data_dir))
    assert sorted(actual) == reference_greedy_cover(audiences(data_dir), 20)


def test_max_coverage_considers_candidates_outside_shortlist(spark):
    memberships = random_memberships(5, 60, 12, 130)
    audience = group_values_by_key(
        (community, author) for author, community in memberships
    )
    actual = greedy_max_coverage(
        table(spark, memberships, MEMBERSHIP_SCHEMA), 6, shortlist_size=3
    )
    assert sorted(rows(actual)) == reference_greedy_cover(audience, 6)
