"""Test jobs on a synthetic forum dataset small enough to compute expected results by hand.

Comment counts for active, non-excluded authors, in January + February + March:

            art        bio        cat        total
    ann     3 + 1      1 + 3                 8
    bob     2          1          1 + 0 + 1  5
    cy                            4          4

The excluded bot has one comment each in art, bio and cat, and one in "Art", a misspelling that
shares art's subreddit ID. Dee, with one comment each in art and cat, is not active.
"""

import hashlib
from math import sqrt

import pytest

from coaudience.plans import JOBS
from tests.helpers import assert_same_rows, rows
from tests.made_up import JANUARY_2022, MARCH_2022, write_tables

JAN = JANUARY_2022
FEB = JANUARY_2022 + 31 * 86_400
MAR = MARCH_2022

# (author, community, timestamp, parent comment ID). Each comment's ID is its list index.
COMMENTS = [
    ("ann", "art", JAN + 1, None),
    ("ann", "art", JAN + 2, "0"),
    ("ann", "art", JAN + 3, "8"),
    ("ann", "bio", JAN + 4, "13"),
    ("ann", "art", FEB, "lost"),
    ("ann", "bio", FEB, "13"),
    ("ann", "bio", FEB, "found"),
    ("ann", "bio", FEB, None),
    ("bob", "art", JAN + 5, "13"),
    ("bob", "art", JAN + 6, "17"),
    ("bob", "bio", JAN + 5, None),
    ("bob", "cat", JAN + 1, None),
    ("bob", "cat", MAR, None),
    *[("cy", "cat", JAN, None)] * 4,
    *[("bot", name, JAN, None) for name in ("art", "bio", "cat", "Art")],
    ("dee", "art", JAN, "lost"),
    ("dee", "cat", None, None),
]

EXPECTED = {
    "canonical_pairs": [
        ("art", "bio", 3),
        ("art", "cat", 2),
        ("bio", "cat", 2),
        *[("Art", other, 1) for other in ("art", "bio", "cat")],
    ],
    "directed_overlap": [
        ("art", "bio", 3, 1.0, 1),
        ("bio", "art", 3, 1.0, 2),
        ("art", "cat", 2, 2 / 3, 3),
        ("bio", "cat", 2, 2 / 3, 4),
        ("cat", "art", 2, 2 / 3, 5),
        ("cat", "bio", 2, 2 / 3, 6),
        ("Art", "art", 1, 1.0, 7),
        ("Art", "bio", 1, 1.0, 8),
        ("Art", "cat", 1, 1.0, 9),
        ("art", "Art", 1, 1 / 3, 10),
        ("bio", "Art", 1, 1 / 3, 11),
        ("cat", "Art", 1, 1 / 3, 12),
    ],
    "overlap_without_excluded": [
        ("art", "bio", 2, 8, 6),
        ("art", "cat", 1, 8, 8),
        ("bio", "cat", 1, 6, 8),
    ],
    "overlap_with_merged_names": [
        ("art", "bio", 3, 9, 6),
        ("art", "cat", 2, 9, 8),
        ("bio", "cat", 2, 6, 8),
    ],
    "hub_discounted_overlap": [
        ("art", "bio", 3, 1 + 1 / 2 + 1 / 3),
        ("art", "cat", 2, 1 / 2 + 1 / 3),
        ("bio", "cat", 2, 1 / 2 + 1 / 3),
        *[("Art", other, 1, 1 / 3) for other in ("art", "bio", "cat")],
    ],
    "community_id_conflicts": [
        ("art", "t5_art", 1, 2, 8, JAN, FEB),
        ("Art", "t5_art", 1, 2, 1, JAN, JAN),
    ],
    "missing_comment_audit": [("art", 5, 1, 0, 1 / 5), ("bio", 2, 1, 1, 1 / 2)],
    "overlap_similarity": [
        ("art", "bio", 2, 2, 2, 1.0, 1.0, 1.0, 1.5),
        ("art", "cat", 1, 2, 2, 1 / 3, 0.5, 0.5, 0.75),
        ("bio", "cat", 1, 2, 2, 1 / 3, 0.5, 0.5, 0.75),
    ],
    "nearest_communities": [
        ("art", "bio", 1, 2, 1.0),
        ("art", "cat", 2, 1, 1 / 3),
        ("bio", "art", 1, 2, 1.0),
        ("bio", "cat", 2, 1, 1 / 3),
        ("cat", "art", 1, 1, 1 / 3),
        ("cat", "bio", 2, 1, 1 / 3),
    ],
    "weighted_overlap": [
        ("art", "bio", 5, 18 / sqrt(20 * 17)),
        ("art", "cat", 2, 4 / sqrt(20 * 20)),
        ("bio", "cat", 1, 2 / sqrt(17 * 20)),
    ],
    "audience_exclusivity": [
        ("art", 2, 0, 1.5),
        ("bio", 2, 0, 1.5),
        ("cat", 2, 1, 1.0),
    ],
    "topic_overlap": [("culture", "nature", 2, 2, 3)],
    "audience_reply_flows": [("art", "art", 1, 1), ("art", "cat", 3, 2)],
    "overlap_month_change": [
        ("2022-02", "art", "bio", 2, 1, -1, 1),
        ("2022-02", "art", "cat", 1, 0, -1, 2),
        ("2022-02", "bio", "cat", 1, 0, -1, 3),
        ("2022-03", "art", "bio", 1, 0, -1, 1),
    ],
    "overlap_direction": [
        ("art", "bio", 1, 0, 1),
        ("art", "cat", 0, 1, 0),
        ("bio", "cat", 0, 1, 0),
    ],
    "author_migration": [("2022-02", "art", "bio", 1)],
    "audience_retention": [
        ("art", "2022-01", 0, 3, 3),
        ("art", "2022-01", 1, 1, 3),
        ("bio", "2022-01", 0, 2, 2),
        ("bio", "2022-01", 1, 1, 2),
        ("cat", "2022-01", 0, 2, 2),
        ("cat", "2022-01", 2, 1, 2),
    ],
}


@pytest.fixture(scope="module")
def forum(tmp_path_factory):
    comments = [
        {
            "id": str(index),
            "author": author,
            "subreddit": community,
            "subreddit_id": f"t5_{community.lower()}",
            "created_utc": timestamp,
            "parent_id": f"t1_{parent_id}" if parent_id else "t3_0",
        }
        for index, (author, community, timestamp, parent_id) in enumerate(COMMENTS)
    ]
    topics = {"art": "culture", "bio": "nature", "cat": "nature"}
    return write_tables(
        tmp_path_factory.mktemp("forum"),
        forum_comments=comments,
        comment_recrawls=[{"id": "found"}, {"id": "0"}],
        excluded_authors=[{"author": "bot"}],
        community_labels=[
            {"subreddit": name, "topic": topic} for name, topic in topics.items()
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_matches_hand_computed_result(spark, forum, name):
    assert_same_rows(rows(JOBS[name](spark, forum)), EXPECTED[name])


def test_audit_writes_only_ids_missing_from_all_crawls(spark, forum, tmp_path):
    JOBS["missing_comment_audit"](spark, forum, f"{tmp_path}/ids")
    assert rows(spark.read.parquet(f"{tmp_path}/ids")) == [("lost",)]


def test_backbone_keeps_edge_with_two_thirds_of_endpoint_weight(spark, forum):
    assert_same_rows(
        rows(JOBS["overlap_backbone"](spark, forum, 0.4)), [("art", "bio", 2, 1 / 3)]
    )


def test_lower_min_support_yields_more_frequent_sets(spark, forum):
    common = [(["art", "bio"], 2, 2)]
    rare = [
        (["art", "cat"], 2, 1),
        (["bio", "cat"], 2, 1),
        (["art", "bio", "cat"], 3, 1),
    ]
    assert rows(JOBS["frequent_community_sets"](spark, forum, 2)) == common
    assert_same_rows(
        rows(JOBS["frequent_community_sets"](spark, forum, 1)), common + rare
    )


def test_field_profile(spark, forum):
    profile = {
        name: counts
        for name, *counts in rows(JOBS["comment_field_profile"](spark, forum))
    }
    assert profile["id"] == [23, 0, 23, 1]
    assert profile["author"] == [23, 0, 5, 8]
    assert profile["created_utc"] == [23, 1, 9, 9]
    assert profile["body"] == [23, 23, 0, 0]


def test_sampled_overlap_counts_author_from_fourth_comment(spark, tmp_path):
    def find_id_for_step(step):
        ids = map(str, range(100))
        digests = ((id_, hashlib.md5(f"42:{id_}".encode()).hexdigest()) for id_ in ids)
        return next(
            id_ for id_, digest in digests if 6 * int(digest[:8], 16) >> 32 == step - 1
        )

    # Ann has four comments by step 3. Bob has four by step 1, but his comment in b is not
    # sampled until step 5.
    steps = {"ann": {"a": [1, 2, 3], "b": [1]}, "bob": {"a": [1, 1, 1, 1], "b": [5]}}
    comments = [
        {"id": find_id_for_step(step), "author": author, "subreddit": community}
        for author, steps_by_community in steps.items()
        for community in steps_by_community
        for step in steps_by_community[community]
    ]
    data_dir = write_tables(tmp_path / "tables", forum_comments=comments)
    expected = [
        ("a", "b", step, 2, n, n / 2) for step, n in enumerate([0, 0, 1, 1, 2, 2], 1)
    ]
    assert_same_rows(rows(JOBS["overlap_sampling_bias"](spark, data_dir)), expected)
