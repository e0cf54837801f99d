"""Test graph algorithms against reference implementations, as full jobs and in small batches."""

import random
from functools import cache
from itertools import combinations, pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from coaudience import workspace
from coaudience.graph import blocks
from coaudience.graph.clusters import modularity_clusters
from coaudience.graph.community_graph import edges_to_arcs
from coaudience.graph.components import label_components_by_min_name
from coaudience.graph.cores import core_numbers
from coaudience.graph.forest import maximum_spanning_forest
from coaudience.graph.pagerank import pagerank
from coaudience.graph.paths import betweenness
from coaudience.graph.triangles import triangle_counts
from coaudience.plans import graph, inputs
from tests import plain_graphs
from tests.helpers import assert_same_rows, audiences, jaccard, rows, table
from tests.made_up import EDGE_CASE_NAMES


def make_synthetic_edges():
    """Build four dense clusters with few edges between them, a tail, a star and an isolated edge."""
    rng = random.Random(11)
    names = sorted(EDGE_CASE_NAMES + [f"n{number}" for number in range(65)])
    edges = {
        (a, b): rng.randint(1, 3)
        for (i, a), (j, b) in combinations(enumerate(names), 2)
        if rng.random() < (0.25 + i % 4 / 10 if i % 4 == j % 4 else 0.02)
    }
    edges |= dict.fromkeys(pairwise(["n0", "tail1", "tail2"]), 1)
    edges |= {("star", f"tip{number}"): number for number in range(1, 6)}
    return edges | {("x", "y"): 2}


EDGES = make_synthetic_edges()
# Splits this graph into about ten blocks.
SMALL_BLOCK_SIZE = len(EDGES) // 5


def create_edge_df(spark, edges):
    edge_rows = [(*edge, weight) for edge, weight in edges.items()]
    return table(spark, edge_rows, "src string, dst string, weight bigint").coalesce(2)


@pytest.fixture(scope="module")
def edges(spark):
    return create_edge_df(spark, EDGES)


@cache
def overlap_graph(data_dir):
    audience = audiences(data_dir)
    overlaps = {
        (a, b): len(audience[a] & audience[b])
        for a, b in combinations(sorted(audience), 2)
    }
    return audience, {pair: count for pair, count in overlaps.items() if count}


def assert_good_clusters(actual, edges):
    cluster_by_node = {node: name for node, name, _ in actual}
    intra_cluster_edges = [
        (a, b) for a, b in edges if cluster_by_node[a] == cluster_by_node[b]
    ]
    self_loops = [(node, node) for node in plain_graphs.build_adjacency(edges)]
    assert_same_rows(
        actual, plain_graphs.connected_components(intra_cluster_edges + self_loops)
    )
    greedy_modularity = plain_graphs.greedy_modularity(edges)
    assert plain_graphs.modularity(edges, cluster_by_node) >= 0.95 * greedy_modularity


def test_components_of_a_long_chain_in_small_chunks(spark):
    chain_nodes = [f"link{number:03d}" for number in range(300)]
    random.Random(1).shuffle(chain_nodes)
    all_edges = dict.fromkeys(
        sorted([*EDGES, *pairwise(chain_nodes), ("alone", "alone")]), 1
    )
    actual = label_components_by_min_name(
        create_edge_df(spark, all_edges), chunk_size=40
    )
    assert_same_rows(rows(actual), plain_graphs.connected_components(all_edges))


def test_spanning_forest_with_many_equal_weights(edges):
    assert_same_rows(
        rows(maximum_spanning_forest(edges)), plain_graphs.spanning_forest(EDGES)
    )


def test_core_numbers_in_blocks(edges):
    assert_same_rows(
        rows(core_numbers(edges_to_arcs(edges), SMALL_BLOCK_SIZE)),
        plain_graphs.cores(EDGES),
    )


def test_small_graph_blocks_span_multiple_partitions(spark, small_dir):
    arcs = inputs.load_filtered_graph(spark, small_dir).arcs()
    num_blocks = blocks.choose_block_count(spark, arcs.count(), blocks.ARCS_PER_BLOCK)
    block_sizes = blocks.apply_per_block(
        blocks.assign_blocks(arcs, num_blocks),
        num_blocks,
        lambda block: pa.table({"n": [len(block)]}),
        "n bigint",
    )
    partition_sizes = dict(rows(block_sizes.groupBy(spark_partition_id()).sum()))
    assert (
        len(partition_sizes) >= 4 and max(partition_sizes.values()) < arcs.count() / 2
    )


def test_clusters_are_independent_of_partitioning(edges, monkeypatch):
    baseline = rows(modularity_clusters(edges_to_arcs(edges)))
    assert_good_clusters(baseline, EDGES)
    monkeypatch.setattr(workspace, "MAX_BROADCAST_VALUES", 0)
    assert_same_rows(
        rows(modularity_clusters(edges_to_arcs(edges).repartition(5))), baseline
    )


@pytest.mark.parametrize("sources_per_batch", [32, 512])
def test_betweenness_with_batched_sources(edges, sources_per_batch):
    actual = betweenness(edges_to_arcs(edges), sources_per_batch)
    assert_same_rows(rows(actual), plain_graphs.betweenness(EDGES))


def test_iteration_cleans_up_intermediate_scratch_files(spark, edges):
    with workspace.short_lived_scratch(spark):
        result_dir = Path(
            urlparse(pagerank(edges_to_arcs(edges)).inputFiles()[0]).path
        ).parent
        assert list(result_dir.parent.iterdir()) == [result_dir]


def test_triangles_across_several_bitmaps(edges):
    actual = triangle_counts(edges, words=1).drop("clustering_coefficient")
    assert_same_rows(rows(actual), plain_graphs.count_triangles(EDGES))


def test_pagerank_converges_on_periodic_components(edges):
    actual = dict(rows(pagerank(edges_to_arcs(edges))))
    assert actual == pytest.approx(plain_graphs.pagerank(EDGES), rel=1e-3)


def test_pagerank_job(spark, data_dir):
    expected = plain_graphs.pagerank(overlap_graph(data_dir)[1])
    actual = dict(rows(graph.community_pagerank(spark, data_dir)))
    assert actual == pytest.approx(expected, rel=1e-3)


def test_clusters_job(spark, data_dir):
    actual = rows(graph.community_clusters(spark, data_dir))
    assert_good_clusters(actual, overlap_graph(data_dir)[1])


def test_core_numbers_job(spark, data_dir):
    audience, overlaps = overlap_graph(data_dir)
    isolated = [
        (name, 0, 0)
        for name in audience.keys() - plain_graphs.build_adjacency(overlaps).keys()
    ]
    actual = rows(graph.overlap_core_numbers(spark, data_dir))
    assert_same_rows(actual, plain_graphs.cores(overlaps) + isolated)


def test_hops_job(spark, data_dir):
    audience, overlaps = overlap_graph(data_dir)
    largest = min(audience, key=lambda name: (-len(audience[name]), name))
    reachable = plain_graphs.hops(overlaps, largest)
    unreachable = [
        (name, None, None) for name in audience.keys() - {row[0] for row in reachable}
    ]
    assert_same_rows(rows(graph.overlap_hops(spark, data_dir)), reachable + unreachable)


def test_spanning_forest_job(spark, data_dir):
    audience, overlaps = overlap_graph(data_dir)
    scores = {(a, b): jaccard(audience[a], audience[b]) for a, b in overlaps}
    forest = plain_graphs.spanning_forest(scores)
    expected = [(a, b, overlaps[a, b], score) for a, b, score in forest]
    assert_same_rows(rows(graph.overlap_spanning_forest(spark, data_dir)), expected)


def test_bridges_job(spark, data_dir):
    audience, overlaps = overlap_graph(data_dir)
    strong_edges = [
        (a, b)
        for a, b in overlaps
        if 20 * overlaps[a, b] >= len(audience[a] | audience[b])
    ]
    actual = rows(graph.bridge_communities(spark, data_dir))
    assert_same_rows(actual, plain_graphs.betweenness(strong_edges))
