"""Tests for model output shape on edge-case data and model accuracy on held-out data."""

import hashlib
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from coaudience.functions.hashing import label_use
from coaudience.models.bots import score_bots
from coaudience.models.topics import classify_topics
from coaudience.plans import inputs, models
from coaudience.plans.inputs import NEW_MONTH_START_UTC
from coaudience.plans.inputs_sql import ALL_STAGES, FILTERED_COMMENTS, stages
from coaudience.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    audiences,
    rows,
    group_values_by_key,
    query_rows,
)

HISTORICAL_COMMENTS = (
    f"(SELECT * FROM {FILTERED_COMMENTS} WHERE created_utc < {NEW_MONTH_START_UTC})"
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def learnable(data_dir, large_dir):
    """Return True only for the sample dataset, since the synthetic labels are random."""
    return data_dir == large_dir


def load_unambiguous_labels(data_dir, table_name, key_column, label_column):
    query = f"""SELECT {key_column}, min({label_column}) FROM {table_name}
                    GROUP BY {key_column} HAVING count(DISTINCT {label_column}) = 1"""
    return dict(query_rows(data_dir, query))


def load_topics(data_dir):
    return load_unambiguous_labels(data_dir, "community_labels", "subreddit", "topic")


def assign_split(name, labels):
    if name not in labels:
        return "unlabelled"
    return "test" if hashlib.md5(name.encode()).hexdigest()[0] in "0123" else "train"


def group_communities_by_author(audience):
    return group_values_by_key(
        (author, name) for name, authors in audience.items() for author in authors
    )


def neighbor_agreement(points, data_dir):
    """Return the fraction of large labelled communities whose nearest such neighbor shares their topic."""
    topics = load_topics(data_dir)
    audience = audiences(data_dir)
    names = [
        name for name in points if name in topics and len(audience.get(name, ())) >= 20
    ]
    positions = np.array([points[name] for name in names])
    distances = np.linalg.norm(positions[:, None] - positions, axis=2)
    np.fill_diagonal(distances, np.inf)
    neighbors = [names[index] for index in distances.argmin(axis=1)]
    return np.mean(
        [topics[name] == topics[neighbor] for name, neighbor in zip(names, neighbors)]
    )


def test_embeddings(spark, data_dir, learnable):
    audience = audiences(data_dir)
    topics = load_topics(data_dir)
    connected = {
        name
        for names in group_communities_by_author(audience).values()
        if len(names) > 1
        for name in names
    }
    actual = rows(models.community_embeddings(spark, data_dir))
    expected = [(name, len(audience[name]), topics.get(name)) for name in connected]
    assert_same_rows([row[:3] for row in actual], expected)
    assert all(
        len(row[3]) == 16 and math.hypot(*row[3]) == pytest.approx(1) for row in actual
    )
    if learnable:
        assert neighbor_agreement({row[0]: row[3] for row in actual}, data_dir) > 0.85


def test_map_layout(spark, data_dir, learnable):
    audience = audiences(data_dir)
    actual = rows(models.community_map_layout(spark, data_dir))
    positions = {name: (x, y) for name, _, x, y in actual}
    query = "SELECT DISTINCT subreddit FROM forum_comments WHERE subreddit IS NOT NULL"
    expected = [
        (name, len(audience.get(name, ()))) for (name,) in query_rows(data_dir, query)
    ]
    assert_same_rows([row[:2] for row in actual], expected)
    assert len(set(positions.values())) == len(positions)
    assert all(math.hypot(*point) < 2 for point in positions.values())
    distances = [
        math.dist(positions[a], positions[b]) for a, b in combinations(audience, 2)
    ]
    shared_counts = [
        len(audience[a] & audience[b]) for a, b in combinations(audience, 2)
    ]
    assert np.average(distances, weights=shared_counts) < 0.8 * np.mean(distances)
    if learnable:
        assert neighbor_agreement(positions, data_dir) > 0.7


def test_topics(spark, data_dir, learnable):
    topics = load_topics(data_dir)
    actual = rows(models.classify_community_topics(spark, data_dir))
    expected_splits = [
        (name, assign_split(name, topics)) for name in audiences(data_dir)
    ]
    assert_same_rows([row[:2] for row in actual], expected_splits)
    assert {row[2] for row in actual} <= {
        topics[name] for name, split, _ in actual if split == "train"
    }
    if learnable:
        assert (
            np.mean(
                [
                    prediction == topics[name]
                    for name, split, prediction in actual
                    if split == "test"
                ]
            )
            > 0.85
        )


def test_bots(spark, data_dir, learnable):
    is_bot = load_unambiguous_labels(data_dir, "author_labels", "author", "is_bot")
    active_authors = query_rows(data_dir, f"{ALL_STAGES} SELECT author FROM active")
    actual = rows(models.detect_bot_authors(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(name, assign_split(name, is_bot)) for name, in active_authors],
    )
    assert all(0 <= row[2] <= 1 for row in actual)
    if learnable:
        held_out = [(name, score) for name, split, score in actual if split == "test"]
        bot_scores, human_scores = (
            np.array([score for name, score in held_out if is_bot[name] == label])
            for label in (True, False)
        )
        assert np.mean(bot_scores[:, None] > human_scores) > 0.85


def test_held_out_labels_do_not_leak_into_training(spark, awkward_dir):
    graph = inputs.load_filtered_graph(spark, awkward_dir)
    topics = inputs.load_community_topics(spark, awkward_dir)
    predictions = [
        dict(rows(classify_topics(graph, labels).drop("label_use")))
        for labels in (topics, topics.filter(label_use("community", "topic") != "test"))
    ]
    assert predictions[0] == predictions[1]
    comments = inputs.comments(spark, awkward_dir)
    author_labels = read_table(spark, awkward_dir, "author_labels")
    scores = [
        dict(rows(score_bots(comments, labels).drop("label_use")))
        for labels in (
            author_labels,
            author_labels.filter(label_use("author", "is_bot") != "test"),
        )
    ]
    assert scores[0] == pytest.approx(scores[1])


def test_bot_scores_are_constant_without_positive_labels(spark, awkward_dir):
    human_labels = read_table(spark, awkward_dir, "author_labels").withColumn(
        "is_bot", lit(False)
    )
    scores = rows(score_bots(inputs.comments(spark, awkward_dir), human_labels))
    assert {row[2] for row in scores} == {0.5}


def test_segments(spark, data_dir):
    audience = audiences(data_dir)
    communities_by_author = group_communities_by_author(audience)
    actual = rows(models.author_segments(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in actual],
        [(a, len(names)) for a, names in communities_by_author.items()],
    )
    authors, counts, segments, distances = (
        np.array(column, object) for column in zip(*actual)
    )
    assert set(segments) <= set(range(12))
    community_sets = [frozenset(communities_by_author[author]) for author in authors]
    assert len(set(zip(community_sets, segments))) == len(set(community_sets))

    vectors = np.array(
        [[name in communities for name in audience] for communities in community_sets]
    )
    vectors = vectors / np.sqrt(counts.astype(float))[:, None]
    for segment in set(segments):
        segment_vectors = vectors[segments == segment]
        expected = ((segment_vectors - segment_vectors.mean(axis=0)) ** 2).sum(axis=1)
        assert list(distances[segments == segment]) == pytest.approx(
            list(expected), abs=1e-6
        )
    assert distances.sum() < 0.85 * ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_themes(spark, data_dir, learnable):
    audience = audiences(data_dir)
    weights = {"community": {}, "author": {}}
    for kind, name, _, weight in sorted(rows(models.audience_themes(spark, data_dir))):
        weights[kind].setdefault(name, []).append(weight)
    assert weights["community"].keys() == audience.keys()
    assert weights["author"].keys() == group_communities_by_author(audience).keys()
    community_weights, author_weights = (
        np.array(list(weights[kind].values())) for kind in weights
    )
    assert community_weights.min() >= 0 and community_weights.sum(
        axis=0
    ) == pytest.approx(np.ones(12))
    assert author_weights.min() >= 0 and author_weights.sum(axis=1) == pytest.approx(1)
    if learnable:
        topics = load_topics(data_dir)
        eval_communities = [
            name for name in topics if len(audience.get(name, ())) >= 20
        ]
        contingency = Counter(
            (np.argmax(weights["community"][name]), topics[name])
            for name in eval_communities
        )
        majority_counts = {
            theme: count for (theme, _), count in reversed(contingency.most_common())
        }
        assert sum(majority_counts.values()) > 0.75 * len(eval_communities)


def test_recommendations(spark, data_dir, learnable):
    audience = audiences(data_dir, stages(HISTORICAL_COMMENTS))
    communities_by_author = group_communities_by_author(audience)
    recs_by_author = {author: [] for author in communities_by_author}
    actual = rows(models.recommend_communities(spark, data_dir))
    for author, rank, community, affinity in sorted(actual):
        assert rank == len(recs_by_author[author]) + 1
        assert all(
            affinity <= previous_affinity
            for _, previous_affinity in recs_by_author[author]
        )
        recs_by_author[author].append((community, affinity))
    for author, recs in recs_by_author.items():
        candidates = audience.keys() - communities_by_author[author]
        assert (
            len(recs) == len(dict(recs).keys() & candidates) == min(10, len(candidates))
        )
    if learnable:
        holdout_query = f"SELECT author, subreddit FROM forum_comments WHERE created_utc >= {NEW_MONTH_START_UTC}"
        held_out = group_values_by_key(
            row
            for row in query_rows(data_dir, holdout_query)
            if row[0] in communities_by_author
        )
        by_popularity = sorted(audience, key=lambda name: (-len(audience[name]), name))
        hits = sum(
            bool(names & dict(recs_by_author[author]).keys())
            for author, names in held_out.items()
        )
        baseline_hits = sum(
            not names.isdisjoint(
                [
                    name
                    for name in by_popularity
                    if name not in communities_by_author[author]
                ][:10]
            )
            for author, names in held_out.items()
        )
        assert hits > 1.5 * baseline_hits


def test_new_overlap(spark, data_dir, learnable):
    past_audience = audiences(data_dir, stages(HISTORICAL_COMMENTS))
    current_audience = audiences(data_dir)
    candidates = [
        (a, b)
        for a, b in combinations(sorted(past_audience), 2)
        if past_audience[a].isdisjoint(past_audience[b])
    ]
    sizes = {
        name: len(authors)
        for name, authors in audiences(
            data_dir, stages(HISTORICAL_COMMENTS, "true")
        ).items()
    }
    top_pairs = sorted(candidates, key=lambda pair: -sizes[pair[0]] * sizes[pair[1]])[
        :1000
    ]
    actual = rows(models.predict_new_overlap(spark, data_dir))
    expected = [
        (a, b, rank, math.sqrt(sizes[a] * sizes[b]))
        for rank, (a, b) in enumerate(top_pairs, 1)
    ]
    assert_same_rows(actual, expected)
    if learnable:
        precision, base_rate = (
            np.mean(
                [
                    not current_audience[a].isdisjoint(current_audience[b])
                    for a, b in pairs
                ]
            )
            for pairs in (top_pairs, candidates)
        )
        assert precision > 8 * base_rate
