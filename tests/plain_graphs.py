"""Reference graph algorithms on ``{(a, b): weight}`` dicts, used to validate the distributed implementations."""

from collections import Counter
from itertools import combinations

import numpy as np

from tests.helpers import group_values_by_key


def build_adjacency(edges):
    return group_values_by_key(arc for a, b in edges for arc in ((a, b), (b, a)))


def shortest_paths(adjacency, source):
    """Run BFS from ``source`` and return each reachable node's distance and shortest-path count."""
    distances = {source: 0}
    path_counts = Counter({source: 1})
    queue = [source]
    for node in queue:
        for neighbor in adjacency.get(node, ()):
            if neighbor not in distances:
                distances[neighbor] = distances[node] + 1
                queue.append(neighbor)
            if distances[neighbor] == distances[node] + 1:
                path_counts[neighbor] += path_counts[node]
    return distances, path_counts


def connected_components(edges):
    adjacency = build_adjacency(edges)
    reachable = {node: shortest_paths(adjacency, node)[0] for node in adjacency}
    return [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]


def hops(edges, source):
    adjacency = build_adjacency(edges)
    distances, _ = shortest_paths(adjacency, source)
    return [
        (
            node,
            depth,
            min(
                (n for n in adjacency[node] if distances[n] == depth - 1), default=None
            ),
        )
        for node, depth in distances.items()
    ]


def betweenness(edges):
    adjacency = build_adjacency(edges)
    bfs_results = {node: shortest_paths(adjacency, node) for node in adjacency}
    scores = dict.fromkeys(adjacency, 0.0)
    for start, end in combinations(adjacency, 2):
        (start_distances, start_paths), (end_distances, end_paths) = (
            bfs_results[start],
            bfs_results[end],
        )
        if end in start_distances:
            for node in start_distances.keys() - {start, end}:
                if start_distances[node] + end_distances[node] == start_distances[end]:
                    scores[node] += (
                        start_paths[node] * end_paths[node] / start_paths[end]
                    )
    return list(scores.items())


def cores(edges):
    adjacency = build_adjacency(edges)
    remaining = set(adjacency)
    core_number = 0
    results = []
    while remaining:
        node = min(
            remaining, key=lambda candidate: len(adjacency[candidate] & remaining)
        )
        core_number = max(core_number, len(adjacency[node] & remaining))
        results.append((node, len(adjacency[node]), core_number))
        remaining.remove(node)
    return results


def spanning_forest(edges):
    components = {node: {node} for node in build_adjacency(edges)}
    forest_edges = []
    for a, b in sorted(edges, key=lambda edge: (-edges[edge], edge)):
        if b not in components[a]:
            forest_edges.append((a, b, edges[a, b]))
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return forest_edges


def count_triangles(edges):
    adjacency = build_adjacency(edges)
    return [
        (
            node,
            len(neighbors),
            sum(b in adjacency[a] for a, b in combinations(neighbors, 2)),
        )
        for node, neighbors in adjacency.items()
    ]


def _matrix(edges):
    node_index = {node: i for i, node in enumerate(build_adjacency(edges))}
    matrix = np.zeros((len(node_index), len(node_index)))
    for (a, b), weight in edges.items():
        matrix[node_index[a], node_index[b]] = matrix[node_index[b], node_index[a]] = (
            weight
        )
    return list(node_index), matrix


def pagerank(edges):
    nodes, matrix = _matrix(edges)
    coefficients = np.eye(len(nodes)) - 0.85 * matrix / matrix.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def _modularity_matrix(matrix):
    normalized = matrix / matrix.sum()
    return normalized - np.outer(normalized.sum(axis=0), normalized.sum(axis=0))


def modularity(edges, cluster_by_node):
    nodes, matrix = _matrix(edges)
    same_cluster = np.array(
        [[cluster_by_node[a] == cluster_by_node[b] for a in nodes] for b in nodes]
    )
    return _modularity_matrix(matrix)[same_cluster].sum()


def greedy_modularity(edges):
    """Return the modularity reached by greedily merging the cluster pair with the highest gain."""
    gains = _modularity_matrix(_matrix(edges)[1])
    while (merge_gains := np.triu(gains, 1)).max() > 0:
        a, b = np.unravel_index(merge_gains.argmax(), merge_gains.shape)
        gains[a] += gains[b]
        gains[:, a] += gains[:, b]
        gains[b], gains[:, b] = 0, 0
    return gains.trace()
