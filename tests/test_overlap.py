"""Tests for community overlap rules, using a dataset small enough to verify by hand."""

from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coaudience import community_overlap
from coaudience.operators.overlap import get_top_pairs
from coaudience.plans import inputs, overlap
from tests.helpers import get_physical_plan, rows, group_values_by_key, table
from tests.made_up import EDGE_CASE_NAMES

# Each row is (author, community, body, occurrence count).
WORKED_EXAMPLE = [
    ("ann", "Ask", "x", 2),
    ("ann", "gaming", "x", 1),
    ("ann", "politics", "x", 1),
    ("bob", "Ask", "x", 1),
    ("bob", "gaming", "x", 2),
    ("bob", "gaming", None, 1),
    ("cat", "Ask", "x", 1),
    ("cat", "WTF", "x", 1),
    ("cat", "politics", "x", 1),
    ("cat", None, "x", 1),
    ("dan", "politics", "x", 5),
    ("[deleted]", "Ask", "x", 1),
    ("[deleted]", "WTF", "x", 2),
    ("[deleted]", "politics", "x", 1),
    (None, "gaming", "x", 2),
    (None, "hockey", "x", 2),
    ("eve", "hockey", "x", 1),
]

DEFAULT_PAIRS = [
    ("Ask", "WTF", 1, 5, 3),
    ("Ask", "gaming", 2, 5, 6),
    ("Ask", "politics", 2, 5, 8),
    ("WTF", "politics", 1, 3, 8),
    ("gaming", "politics", 1, 6, 8),
]

CASES = {
    "defaults": ({}, DEFAULT_PAIRS),
    "the threshold is strict": (
        {"threshold": 2},
        [
            ("Ask", "WTF", 2, 5, 3),
            ("Ask", "gaming", 2, 5, 6),
            ("Ask", "politics", 3, 5, 8),
            ("WTF", "politics", 2, 3, 8),
            ("gaming", "politics", 1, 6, 8),
        ],
    ),
    "dropped communities make nobody active": (
        {"top_n": 3},
        [
            ("Ask", "gaming", 2, 5, 6),
            ("Ask", "politics", 1, 5, 8),
            ("gaming", "politics", 1, 6, 8),
        ],
    ),
    "equal sizes go by name": ({"top_n": 4}, DEFAULT_PAIRS),
    "only non-null values count": (
        {"size_column": "author", "activity_column": "body"},
        [
            ("Ask", "WTF", 1, 5, 3),
            ("Ask", "gaming", 1, 5, 4),
            ("Ask", "politics", 2, 5, 8),
            ("WTF", "politics", 1, 3, 8),
            ("gaming", "politics", 1, 4, 8),
        ],
    ),
    "one community makes no pair": ({"threshold": 4}, []),
}


@pytest.fixture(scope="module")
def example(spark):
    comments = [row[:3] for row in WORKED_EXAMPLE for _ in range(row[3])]
    return table(spark, comments, "author string, subreddit string, body string")


@pytest.mark.parametrize("case", CASES)
def test_worked_example(example, case):
    options, expected = CASES[case]
    assert sorted(rows(community_overlap(example, **options))) == expected


def test_supports_custom_key_column_names(example):
    renamed_df = example.toDF("shopper", "shop", "note")
    assert (
        sorted(rows(community_overlap(renamed_df, author="shopper", community="shop")))
        == DEFAULT_PAIRS
    )


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    comments=st.lists(
        st.tuples(
            st.sampled_from([None, "", "a", "A"]),
            st.sampled_from([None, *EDGE_CASE_NAMES]),
        ),
        min_size=10,
        max_size=50,
    ),
    threshold=st.integers(0, 4),
    partitions=st.integers(1, 5),
)
def test_matches_brute_force_counts(spark, comments, threshold, partitions):
    valid_comments = [comment for comment in comments if comment[1] is not None]
    sizes = Counter(community for _, community in valid_comments)
    author_counts = Counter(author for author, _ in valid_comments)
    shared_counts = Counter(
        pair
        for author, communities in group_values_by_key(valid_comments).items()
        if author is not None and author_counts[author] > threshold
        for pair in combinations(sorted(communities), 2)
    )
    df = table(spark, comments, "author string, subreddit string").repartition(
        partitions
    )
    expected = sorted(
        (a, b, count, sizes[a], sizes[b]) for (a, b), count in shared_counts.items()
    )
    assert sorted(rows(community_overlap(df, threshold))) == expected


def test_generates_all_pairs_for_hub_author(spark):
    comments = spark.range(2000).selectExpr(
        "'[deleted]' AS author", "string(id) AS subreddit"
    )
    totals = community_overlap(comments).selectExpr("count(*)", "max(shared_authors)")
    assert rows(totals) == [(1_999_000, 1)]


def test_top_pair_can_consist_of_two_small_communities(spark):
    large_community_rows = [
        (f"{name}{n}", name) for name in "ABC" for n in range(9)
    ] + [("A0", "B")]
    small_community_rows = [(f"twin{n}", name) for name in "xy" for n in range(3)]
    memberships = table(
        spark,
        large_community_rows + small_community_rows,
        "author string, community string",
    )
    assert rows(get_top_pairs(memberships, 1)) == [("x", "y", 3, 1)]


def test_plan_scans_two_columns_once_without_python_udfs(spark, small_dir):
    plan = get_physical_plan(community_overlap(inputs.comments(spark, small_dir)))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<author:string,subreddit:string>" in plan
    assert "PushedFilters: [IsNotNull(subreddit)]" in plan
    for forbidden in ("Python", "Cartesian", "NestedLoop", "SinglePartition"):
        assert forbidden not in plan


def test_canonical_pairs_are_shuffled_once(spark, small_dir):
    plan = get_physical_plan(overlap.canonical_pairs(spark, small_dir))
    assert plan.count("Exchange hashpartitioning(community_a") == 1


def test_job_writes_pairs_without_overwriting_existing_output(
    spark, small_dir, tmp_path
):
    path = str(tmp_path / "pairs")
    actual = sorted(rows(overlap.community_overlap(spark, small_dir, 2, 0.5, path)))
    assert actual == sorted(
        rows(community_overlap(inputs.comments(spark, small_dir), 2, 0.5))
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        overlap.community_overlap(spark, small_dir, output_path=path)
    assert sorted(rows(spark.read.parquet(path))) == actual
