"""Test approximate jobs against exact results."""

import math
import random
from collections import Counter
from itertools import combinations

import pytest

from coaudience.plans import estimates
from coaudience.plans.inputs_sql import (
    HAS_VALID_TIMESTAMP,
    FILTERED_COMMENTS,
    FILTERED_STAGES,
    YEAR_MONTH,
    TOP_STAGES,
)
from coaudience.sketches import audiences as sketches
from coaudience.sketches.activity import find_heavy_hitters
from coaudience.sketches.minhash import find_similar_authors
from tests.helpers import (
    audiences,
    jaccard,
    rows,
    group_values_by_key,
    query_rows,
    table,
)
from tests.made_up import write_tables

NON_NULL_KEYS_FILTER = "author IS NOT NULL AND subreddit IS NOT NULL"


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_pair(pair_rows):
    return {(a, b): value for a, b, value in pair_rows}


def test_audience_sizes(spark, data_dir):
    exact = query_rows(
        data_dir,
        f"""SELECT subreddit, span, count(DISTINCT author)
            FROM (SELECT *, unnest([{YEAR_MONTH}, 'all']) AS span FROM forum_comments)
            WHERE {NON_NULL_KEYS_FILTER} AND {HAS_VALID_TIMESTAMP} GROUP BY ALL""",
    )
    actual = sorted(rows(estimates.approx_audience_sizes(spark, data_dir)))
    for (*key, estimate), (*exact_key, size) in zip(actual, sorted(exact), strict=True):
        assert (
            key == exact_key
            and estimate >= 1
            and abs(estimate - size) <= 0.05 * size + 1
        )


def test_top_overlap(spark, data_dir):
    top_names = sorted(
        name
        for name, in query_rows(data_dir, f"{TOP_STAGES} SELECT community FROM sizes")
    )
    audience = dict.fromkeys(top_names, frozenset()) | audiences(data_dir, TOP_STAGES)
    actual = sorted(rows(estimates.approx_top_overlap(spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(top_names, 2))
    for a, b, estimate in actual:
        overlap = len(audience[a] & audience[b])
        union_size = len(audience[a] | audience[b])
        assert abs(estimate - overlap) <= 0.08 * math.sqrt(overlap * union_size) + 1


def test_top_overlap_includes_community_without_active_authors(spark, tmp_path):
    comments = [{"author": "", "subreddit": name} for name in "ab"]
    comments += [
        {"author": author, "subreddit": name}
        for name in "abc"
        for author in (name, None)
    ]
    actual = estimates.approx_top_overlap(
        spark, write_tables(tmp_path, forum_comments=comments)
    )
    assert sorted(rows(actual)) == [("a", "b", 1), ("a", "c", 0), ("b", "c", 0)]


def test_sketches_are_compact_and_accurate_for_large_audiences(spark):
    comments = spark.range(300_000).selectExpr(
        "string(id % 250000) AS author",
        "if(id < 150000, 'a', 'b') AS subreddit",
        "0L AS created_utc",
    )
    sizes = sketches.build_monthly_size_sketches(comments)
    overlaps = sketches.overlap_sketches(
        comments.withColumnRenamed("subreddit", "community")
    )
    assert all(len(row[-1]) < 70_000 for row in rows(sizes) + rows(overlaps))
    estimated = [row[2] for row in rows(sketches.estimate_sizes(sizes))]
    assert estimated == pytest.approx([150_000] * 4, rel=0.05)
    assert rows(sketches.estimate_overlap(overlaps))[0][2] == pytest.approx(
        50_000, rel=0.1
    )


def test_author_sample(spark, data_dir):
    exact = index_by_pair(
        query_rows(data_dir, f"{FILTERED_STAGES} SELECT * FROM edges")
    )
    actual = index_by_pair(
        rows(estimates.approx_overlap_by_author_sample(spark, data_dir))
    )
    assert actual and all(
        n % 6 == 0 and 0 < n <= 6 * exact[pair] for pair, n in actual.items()
    )
    is_outlier = [
        abs(actual.get(pair, 0) - n) > 6 * math.sqrt(n)
        for pair, n in exact.items()
        if n >= 20
    ]
    assert sum(is_outlier) <= max(3, 0.1 * len(is_outlier))


def test_similar_communities(spark, data_dir):
    audience = audiences(data_dir)
    pairs = combinations(sorted(audience), 2)
    exact = {(a, b): jaccard(audience[a], audience[b]) for a, b in pairs}
    actual = index_by_pair(rows(estimates.approx_similar_communities(spark, data_dir)))
    expected = {pair for pair, score in exact.items() if score >= 0.3}
    assert expected and len(expected - actual.keys()) <= 0.05 * len(expected)
    for pair, score in actual.items():
        assert exact[pair] >= 0.2 and abs(score - exact[pair]) < 0.05


def assert_finds_similar_authors(actual, memberships):
    communities = {
        author: names
        for author, names in group_values_by_key(memberships).items()
        if len(names) >= 8
    }
    expected = {
        (
            a,
            b,
            len(communities[a] & communities[b]),
            jaccard(communities[a], communities[b]),
        )
        for a, b in combinations(sorted(communities), 2)
        if jaccard(communities[a], communities[b]) >= 0.8
    }
    assert expected and len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert {row for row in expected if row[3] == 1} <= set(actual) <= expected


def test_similar_authors_job(spark, large_dir):
    query = f"SELECT author, subreddit FROM {FILTERED_COMMENTS} WHERE {NON_NULL_KEYS_FILTER}"
    actual = rows(estimates.approx_similar_authors(spark, large_dir))
    assert_finds_similar_authors(actual, query_rows(large_dir, query))


def test_similar_authors_with_duplicate_and_near_duplicate_community_sets(spark):
    rng = random.Random(3)
    memberships = [
        (author, "c" * community_index)
        for author in [None, "", *map(str, range(80))]
        for community_index in rng.sample(range(11), rng.randint(7, 11))
    ]
    actual = find_similar_authors(
        table(spark, memberships, "author string, community string"), 0.8, 8
    )
    assert_finds_similar_authors(
        rows(actual), [row for row in memberships if row[0] is not None]
    )


def test_activity_quantiles(spark, data_dir):
    comment_counts = dict(
        query_rows(
            data_dir,
            f"""SELECT subreddit, list(comments ORDER BY comments)
                FROM (SELECT subreddit, author, count(*) AS comments
                      FROM forum_comments WHERE {NON_NULL_KEYS_FILTER} GROUP BY ALL) GROUP BY subreddit""",
        )
    )
    actual = rows(estimates.approx_activity_quantiles(spark, data_dir))
    sizes = sorted((name, len(counts)) for name, counts in comment_counts.items())
    assert sorted(row[:2] for row in actual) == sizes
    for name, size, *quantiles in actual:
        for prob, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((prob - 0.005) * size)
            max_rank = math.ceil((prob + 0.005) * size)
            assert quantile in comment_counts[name][max(min_rank - 1, 0) : max_rank]


def assert_finds_heavy_hitters(actual, authors, threshold_divisor):
    exact = Counter(author for author, in authors if author is not None)
    threshold = exact.total() / threshold_divisor
    assert {
        author for author, count in exact.items() if count >= threshold
    } <= actual.keys()
    for author, estimate in actual.items():
        assert (
            exact[author] >= 0.75 * threshold
            and 0 <= exact[author] - estimate <= threshold / 4
        )


def test_heavy_authors_job(spark, data_dir):
    actual = dict(rows(estimates.approx_heavy_authors(spark, data_dir)))
    assert_finds_heavy_hitters(
        actual, query_rows(data_dir, "SELECT author FROM forum_comments"), 1000
    )


def test_small_sketches_retain_heavy_hitters_at_exact_threshold(spark):
    author_expr = "if(id % 10 = 0, '', string(id % 999)) AS author"
    comments = spark.range(0, 90_000, 1, 3).selectExpr(author_expr)
    assert_finds_heavy_hitters(
        dict(rows(find_heavy_hitters(comments, 10))), rows(comments), 10
    )
