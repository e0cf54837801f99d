"""Low-dimensional community vectors from regularised spectral embedding (Qin and Rohe, 2013).

Subspace iteration repeatedly multiplies random vectors by the normalised co-occurrence matrix to
approximate its leading eigenspace (Halko, Martinsson and Tropp, 2011). Each multiplication is a
join and an aggregation. Only the small Gram matrix is collected to the driver, to orthonormalise
the vectors and check for convergence.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from coaudience.convergence import StoppingCriteria
from coaudience.functions.vectors import array_sql, dot_product_sql, seeded_noise_sql
from coaudience.graph.community_graph import CommunityGraph
from coaudience.operators.pairs import join_pair_attributes, symmetrize_pairs
from coaudience.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

EMBEDDING_TOLERANCE = 0.003
PRODUCTS_PER_STEP = 3
# Variance floor, relative to the largest variance, so whitening does not amplify rounding noise.
MIN_VARIANCE = 1e-12


def embed_communities(
    graph: CommunityGraph,
    dimensions: int,
    stopping: StoppingCriteria = StoppingCriteria(EMBEDDING_TOLERANCE),
) -> DataFrame:
    """Return a unit-length ``embedding`` for each ``community`` that has an edge.

    Iteration converges when the relative change in the sum of the estimated eigenvalues is within
    the tolerance.
    """
    axes = range(dimensions)
    initial_sql = array_sql(seeded_noise_sql("community", axis) for axis in axes)
    product_sql = array_sql(f"sum(entry * vector[{axis}])" for axis in axes)
    with short_lived_scratch(graph.matrix.sparkSession) as persist_result:
        matrix = _normalised_matrix(graph)
        diagonal = matrix.filter("community = community_b")
        vectors, eigenvalue_sum = (
            diagonal.selectExpr("community", f"{initial_sql} AS vector"),
            0.0,
        )
        for _ in stopping.steps("the embedding"):
            for _ in range(PRODUCTS_PER_STEP):
                current_vectors = broadcast_if_small(
                    vectors, graph.node_count * dimensions
                )
                vectors = (
                    matrix.join(current_vectors, "community")
                    .groupBy(col("community_b").alias("community"))
                    .agg(expr(product_sql).alias("vector"))
                )
            vectors, variances = _whiten(vectors, dimensions)
            previous_sum, eigenvalue_sum = eigenvalue_sum, np.sum(
                variances ** (0.5 / PRODUCTS_PER_STEP)
            )
            if (
                abs(eigenvalue_sum - previous_sum)
                <= stopping.tolerance * eigenvalue_sum
            ):
                break
        norm_sql = "sqrt(aggregate(vector, 0D, (total, value) -> total + value * value)) AS length"
        unit_vector_sql = "transform(vector, value -> value / length) AS embedding"
        return persist_result(
            vectors.selectExpr("*", norm_sql).selectExpr("community", unit_vector_sql)
        )


def _normalised_matrix(graph: CommunityGraph) -> DataFrame:
    entries = symmetrize_pairs(graph.matrix)
    volumes, metrics = materialize_with_metrics(
        entries.groupBy(col("community_a").alias("community"))
        .agg(F.sum("shared_authors").alias("volume"), count("*").alias("cells"))
        .filter("cells > 1"),
        volume="coalesce(avg(volume), 0)",
    )
    # Regularise by the mean volume so tiny, nearly isolated clusters do not dominate the embedding.
    scales = volumes.selectExpr(
        "community", f"1 / sqrt(volume + {metrics['volume']}D) AS scale"
    )
    return materialize(
        join_pair_attributes(entries, scales).selectExpr(
            "community_a AS community",
            "community_b",
            "shared_authors * scale_a * scale_b AS entry",
        )
    )


def _whiten(vectors: DataFrame, dimensions: int) -> tuple[DataFrame, np.ndarray]:
    """Apply symmetric (ZCA) whitening to ``vector`` so that its dimensions are orthonormal.

    Also returns the variances along the principal directions before whitening.
    """
    rows, columns = np.tril_indices(dimensions)
    gram_sql = array_sql(
        f"coalesce(sum(vector[{i}] * vector[{j}]), 0)" for i, j in zip(rows, columns)
    )
    vectors, metrics = materialize_with_metrics(vectors, gram=gram_sql)
    gram = np.zeros((dimensions, dimensions))
    gram[rows, columns] = metrics["gram"]
    if not gram.any():
        return vectors, np.zeros(dimensions)
    variances, basis = np.linalg.eigh(gram, UPLO="L")
    variances = np.maximum(variances, MIN_VARIANCE * variances.max())
    whitened_sql = array_sql(
        dot_product_sql("vector", row) for row in basis / np.sqrt(variances) @ basis.T
    )
    return vectors.selectExpr("community", f"{whitened_sql} AS vector"), variances
