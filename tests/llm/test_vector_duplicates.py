"""Tests for LSH and near-duplicate vector detection against all-pairs cosine similarity."""

import math

import numpy as np
import pytest

from coaudience.llm import vector_duplicates
from coaudience.llm.cross_polytope import Hashing, hadamard, normalize_rows
from coaudience.llm.hyperplanes import max_hamming_distance, compute_sign_bits
from coaudience.llm.vector_duplicates import near_duplicate_vectors
from tests.helpers import assert_same_rows, rows, table
from tests.llm import plain
from tests.llm.made_up import with_conflicting_columns


def create_vector_df(spark, vectors):
    schema = "vec_id bigint, embedding array<float>, label int"
    return with_conflicting_columns(table(spark, vectors, schema).repartition(3))


def make_vectors_at_cosine(vectors, cosine, seed):
    noise = np.random.default_rng(seed).normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def random_unit_vectors(count, dimensions):
    return normalize_rows(np.random.default_rng(count).normal(size=(count, dimensions)))


def vectors_to_rows(vectors, label, first_id):
    embeddings = vectors.astype(np.float32).tolist()
    return [(first_id + i, vector, label) for i, vector in enumerate(embeddings)]


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array([[(-1) ** (a & b).bit_count() for a in range(16)] for b in range(16)])
        / 4
    )
    assert hadamard(np.eye(16)) == pytest.approx(matrix)


def test_multiprobe_reduces_tables_and_hash_count_grows_with_input_size():
    def tune_hashing(num_vectors, probes):
        return Hashing.tuned(num_vectors, 64, 0.93, 0.001, probes)

    assert (
        tune_hashing(10_000, probes=4).tables * 2
        < tune_hashing(10_000, probes=1).tables
    )
    assert [
        tune_hashing(num_vectors, 4).hashes for num_vectors in (100, 10_000, 10**8)
    ] == [1, 2, 4]


@pytest.mark.parametrize("dimensions", [2, 24, 64, 300])
def test_sign_bit_prefilter_accepts_pairs_at_threshold_and_rejects_distant_pairs(
    dimensions,
):
    base = random_unit_vectors(5000, dimensions)

    def compute_pass_rate(cosine):
        bit_counts = np.bitwise_count(
            compute_sign_bits(base)
            ^ compute_sign_bits(make_vectors_at_cosine(base, cosine, 1))
        )
        return np.mean(bit_counts.sum(axis=1) <= max_hamming_distance(0.93, 1e-5))

    assert compute_pass_rate(0.93) == 1 and compute_pass_rate(0.3) < 0.01


def test_vectors_are_fetched_only_for_candidates_and_once_per_pair(spark, monkeypatch):
    fetch_counts = []
    original_verify = vector_duplicates._verified_links

    def verify_spy(tiles_df, *args):
        fetch_counts.append(tiles_df.count())
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(vector_duplicates, "_verified_links", verify_spy)
    base = random_unit_vectors(8000, 64)
    vectors = vectors_to_rows(
        np.vstack([base, make_vectors_at_cosine(base[:500], 0.99, 1)]), 0, 0
    )
    assert (
        near_duplicate_vectors(create_vector_df(spark, vectors))
        .filter("n_links = 1")
        .count()
        == 1000
    )
    assert 1000 <= fetch_counts[0] < 2000


def test_links_match_reference_on_edge_cases_and_large_clusters(spark):
    cluster = make_vectors_at_cosine(
        np.repeat(random_unit_vectors(1, 24), 120, axis=0), 0.962, seed=1
    )
    edge_cases = [
        (1, None, 0),
        (2, [], 0),
        (3, [0.0, 0.0], 0),
        (4, [0.0, -0.0], 0),
        (5, [1.0, None], 0),
        (6, [1.0, math.nan], 0),
        (7, [1.0, -math.inf], 0),
        (8, [1.0, 2.0], None),
        (9, [1.0, 2.0], None),
        (10, [1.0, 2.0], 0),
        (10, [1.0, 2.0], 0),
        (None, [1e30, 2e30], 0),
        (11, [1e-30, 2e-30], 0),
        (12, [1.0, 2.0], 1),
        (13, [1.0, 2.0, 0.0], 0),
        (14, [-1.0, -2.0], 0),
        (None, None, None),
    ]
    vectors = (
        edge_cases
        + vectors_to_rows(cluster, 0, 100)
        + vectors_to_rows(cluster[:30], 0, 300)
        + vectors_to_rows(cluster, 2, 500)
    )
    result_df = near_duplicate_vectors(
        create_vector_df(spark, vectors), miss_rate=1e-7, block_load=16
    )
    assert_same_rows(rows(result_df), plain.expected_vector_duplicates(vectors))


def test_links_are_counted_once_whether_verified_as_pairs_or_in_clusters(spark):
    cluster_sizes = [2, 3, 5, 7, 8, 9, 12, 20, 60, 400]
    centers = np.repeat(
        random_unit_vectors(len(cluster_sizes), 64), cluster_sizes, axis=0
    )
    vectors = vectors_to_rows(make_vectors_at_cosine(centers, 0.965, 1), 0, 0)
    result_df = near_duplicate_vectors(create_vector_df(spark, vectors), miss_rate=1e-7)
    assert_same_rows(rows(result_df), plain.expected_vector_duplicates(vectors))


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    base = random_unit_vectors(2000, 64)
    above = make_vectors_at_cosine(base[:1000], 0.9301, 1)
    below = make_vectors_at_cosine(base[1000:], 0.9299, 2)
    vectors = vectors_to_rows(np.vstack([above, below, base]), 0, 0)
    link_counts = dict(
        rows(
            near_duplicate_vectors(create_vector_df(spark, vectors))[
                "vec_id", "n_links"
            ]
        )
    )
    assert sum(link_counts[vec_id] for vec_id in range(1000)) >= 990
    assert sum(link_counts[vec_id] for vec_id in range(1000, 2000)) == 0
