"""Jobs that analyse the structure of the overlap graph. All filter out excluded authors."""

from pyspark.sql import DataFrame, SparkSession

from coaudience.convergence import MAX_STEPS, StoppingCriteria
from coaudience.graph.clusters import TOLERANCE, modularity_clusters
from coaudience.graph.community_graph import edges_to_arcs
from coaudience.graph.components import label_components_by_min_name
from coaudience.graph.cores import core_numbers
from coaudience.graph.forest import maximum_spanning_forest
from coaudience.graph.pagerank import DAMPING, pagerank
from coaudience.graph.paths import betweenness, shortest_hop_distances
from coaudience.graph.triangles import triangle_counts
from coaudience.operators.pairs import PAIR_COLUMNS
from coaudience.operators.selection import get_largest_communities
from coaudience.operators.similarity import with_jaccard
from coaudience.operators.threads import find_co_commenters, thread_visits
from coaudience.plans import inputs


def overlap_families(spark: SparkSession, data_dir: str, one_in: int = 10) -> DataFrame:
    """Find connected components (families) of strongly overlapping communities.

    Two communities share an edge if their Jaccard similarity is at least ``1 / one_in``. Each
    component is labelled with its lexicographically smallest community name.
    """
    graph = inputs.load_filtered_graph(spark, data_dir)
    self_loops = graph.audiences().select("community", "community")
    components = label_components_by_min_name(
        graph.strong_edges(one_in).union(self_loops)
    )
    return components.toDF("community", "family_name", "family_size")


def author_circles(
    spark: SparkSession, data_dir: str, min_threads: int = 3
) -> DataFrame:
    """Find connected components (circles) of co-commenters, to spot cliques and alternate accounts.

    Two authors share an edge if they have at least ``min_threads`` threads in common. Each
    component is labelled with its lexicographically smallest author name.
    """
    edges = find_co_commenters(
        inputs.load_filtered_summary(spark, data_dir, thread_visits), min_threads
    )
    components = label_components_by_min_name(
        edges.selectExpr("author_a AS src", "author_b AS dst")
    )
    return components.toDF("author", "circle_name", "circle_size")


def community_clusters(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Cluster communities that share more authors than expected for their sizes.

    The clustering maximises modularity. Each cluster is connected and labelled with its
    lexicographically smallest community name. Communities are reassigned until the remaining gain
    is at most ``tolerance`` times the modularity.
    """
    arcs = inputs.load_filtered_graph(spark, data_dir).arcs()
    clusters = modularity_clusters(arcs, StoppingCriteria(tolerance, max_steps))
    return clusters.toDF("community", "cluster_name", "cluster_size")


def community_pagerank(
    spark: SparkSession, data_dir: str, damping: float = DAMPING
) -> DataFrame:
    """Compute each community's PageRank in the weighted overlap graph.

    The ranks sum to 1, and each is within 0.1% of its exact value.
    """
    ranks = pagerank(inputs.load_filtered_graph(spark, data_dir).arcs(), damping)
    return ranks.withColumnRenamed("node", "community")


def overlap_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-core decomposition of the overlap graph.

    A community's ``core_number`` is the largest k for which it belongs to a subgraph in which
    every community has at least k neighbors.
    """
    graph = inputs.load_filtered_graph(spark, data_dir)
    cores = core_numbers(graph.arcs()).withColumnRenamed("node", "community")
    return (
        graph.audiences().select("community").join(cores, "community", "left").fillna(0)
    )


def overlap_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's hop distance from the community with the largest audience.

    ``via_community`` is the predecessor on the shortest path. Both it and ``hops`` are null for
    unreachable communities.
    """
    graph = inputs.load_filtered_graph(spark, data_dir)
    source = get_largest_communities(graph.audiences(), 1, "audience").selectExpr(
        "community AS node"
    )
    distances = shortest_hop_distances(source, graph.arcs()).toDF(
        "community", "hops", "via_community"
    )
    return graph.audiences().select("community").join(distances, "community", "left")


def overlap_spanning_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum spanning forest, as a basis for a community map or hierarchy.

    Edges are selected in descending order of Jaccard similarity, skipping any that form a cycle.
    """
    graph = inputs.load_filtered_graph(spark, data_dir)
    columns = (*PAIR_COLUMNS, "shared_authors", "jaccard")
    edges = with_jaccard(graph.pairs(), graph.audiences()).select(*columns)
    forest = maximum_spanning_forest(
        edges.toDF("src", "dst", "shared_authors", "weight")
    )
    return forest.toDF(*columns)


def overlap_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's triangle count and local clustering coefficient.

    ``clustering_coefficient`` is the fraction of its neighbor pairs that overlap with each other.
    """
    triangles = triangle_counts(inputs.load_filtered_graph(spark, data_dir).edges())
    return triangles.withColumnRenamed("node", "community")


def bridge_communities(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Compute betweenness centrality to find communities that connect otherwise separate audiences.

    Two communities share an edge if their Jaccard similarity is at least ``1 / one_in``. A
    community's betweenness is the fraction of shortest paths that pass through it, summed over all
    pairs of other communities.
    """
    edges = inputs.load_filtered_graph(spark, data_dir).strong_edges(one_in)
    return betweenness(edges_to_arcs(edges)).withColumnRenamed("node", "community")
