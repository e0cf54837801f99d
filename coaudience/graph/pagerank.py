"""Weighted PageRank of an undirected graph, with a guaranteed relative error bound."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from coaudience.workspace import (
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

DAMPING = 0.85
STEPS_PER_CHECK = 9


def pagerank(
    arcs: DataFrame, damping: float = DAMPING, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the ``pagerank`` of each ``node`` with an arc, within a relative ``tolerance``.

    The solution is a non-negative linear map of the teleport term. Once every node's residual is
    at most ``tolerance`` times that term, no rank has a relative error above ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "the damping must be at least 0 and below 1, and the tolerance positive"
        )
    with short_lived_scratch(arcs.sparkSession) as persist_result:
        return persist_result(_converged_ranks(arcs, damping, tolerance))


def _converged_ranks(arcs: DataFrame, damping: float, tolerance: float) -> DataFrame:
    strengths = arcs.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    nodes, totals = materialize_with_metrics(
        strengths.withColumn("id", monotonically_increasing_id()),
        nodes="greatest(count(*), 1)",
        weight="coalesce(sum(strength), 1)",
    )
    teleport = (1 - damping) / totals["nodes"]
    # Self-loops carry each node's own values forward, so each step reads the ranks only once.
    transitions = materialize(
        arcs.join(nodes.withColumnRenamed("node", "src"), "src")
        .join(nodes.selectExpr("node AS dst", "id AS target"), "dst")
        .selectExpr("id", "target", "weight / strength AS share")
        .union(nodes.selectExpr("id", "id", "0D"))
    )
    initial_rank = f"{teleport}D + {damping}D * strength / {totals['weight']}D"
    ranks = nodes.selectExpr(
        "id", f"{initial_rank} AS rank", f"{initial_rank} AS earlier"
    )
    momentum_weights = _chebyshev_weights(damping)
    while True:
        for momentum in islice(momentum_weights, STEPS_PER_CHECK):
            ranks = _step(transitions.join(ranks, "id"), teleport, damping, momentum)
        ranks, metrics = materialize_with_metrics(
            ranks, residual="max(abs(plain - earlier))"
        )
        if (metrics["residual"] or 0) <= tolerance * teleport:
            return ranks.join(nodes, "id").selectExpr("node", "plain AS pagerank")


def _step(
    contributions: DataFrame, teleport: float, damping: float, momentum: float
) -> DataFrame:
    """Run one power iteration (``plain``) and extrapolate the next ``rank`` from it."""
    return (
        contributions.groupBy("target")
        .agg(
            expr(f"{teleport}D + {damping}D * sum(rank * share) AS plain"),
            expr("max(if(id = target, rank, NULL)) AS last"),
            expr("max(if(id = target, earlier, NULL)) AS before_last"),
        )
        .selectExpr(
            "target AS id",
            f"before_last + {momentum}D * (plain - before_last) AS rank",
            "last AS earlier",
            "plain",
        )
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield Chebyshev acceleration weights for a real spectrum, saving about 2/3 of the steps."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
