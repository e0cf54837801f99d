"""Overlapping interest themes using probabilistic latent semantic analysis (Hofmann, 1999).

A theme is a distribution over communities, and an author is a mixture of themes. Each membership
has a soft assignment to the themes, refined by expectation-maximisation (EM). The model is stored
in DataFrames, so neither the authors nor the communities have to fit on one machine. It is
initialised from the community embeddings, which saves dozens of iterations over a random start.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from coaudience.convergence import StoppingCriteria
from coaudience.functions.vectors import array_sql, dot_product_sql
from coaudience.graph.community_graph import CommunityGraph
from coaudience.models.embeddings import embed_communities
from coaudience.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

THEME_TOLERANCE = 0.001
# Inverse temperature of the softmax over anchor similarities that sets the initial theme weights.
SHARPNESS = 5

KINDS = ("author", "community")


def learn_themes(
    members: DataFrame,
    num_themes: int,
    stopping: StoppingCriteria = StoppingCriteria(THEME_TOLERANCE),
) -> DataFrame:
    """Return a ``weight`` per ``theme_id``, ``kind`` (community or author) and ``name``.

    Each theme's weights sum to 1 across communities, and each author's sum to 1 across themes.
    Comment counts are log-scaled so that no single author dominates a theme. The model converges
    when an iteration improves the mean log-likelihood by at most the tolerance.
    """
    with short_lived_scratch(members.sparkSession) as persist_result:
        members = materialize(
            members.selectExpr("author", "community", "log1p(comments) weight")
        )
        weights, metrics = _normalise_counts(
            _initial_counts(members, num_themes), num_themes
        )
        log_likelihood = -math.inf
        for _ in stopping.steps("the theme model"):
            counts = _em_step(members, weights, num_themes, metrics["communities"])
            weights, metrics = _normalise_counts(counts, num_themes)
            previous_log_likelihood, log_likelihood = (
                log_likelihood,
                metrics["likelihood"],
            )
            if log_likelihood - previous_log_likelihood <= stopping.tolerance:
                break
        return persist_result(
            weights.selectExpr(
                "kind", "name", "posexplode(shares) AS (theme_id, weight)"
            )
        )


def _initial_counts(members: DataFrame, num_themes: int) -> DataFrame:
    """Distribute each community's audience across themes by similarity to the theme anchors."""
    graph = CommunityGraph(members)
    embeddings = embed_communities(graph, num_themes)
    communities = materialize(graph.audiences().join(embeddings, "community", "left"))
    anchors = _select_anchors(communities.filter("embedding IS NOT NULL"), num_themes)
    scores = array_sql(
        f"exp({SHARPNESS} * coalesce({dot_product_sql('embedding', a)}, 0))"
        for a in anchors
    )
    return (
        communities.selectExpr("*", f"{scores} AS likeness")
        .selectExpr("*", f"{dot_product_sql('likeness', np.ones(num_themes))} AS total")
        .selectExpr(
            "'community' AS kind",
            "community AS name",
            "transform(likeness, value -> audience * value / total) AS counts",
            "0D AS log_likelihood",
        )
    )


def _select_anchors(communities: DataFrame, num_anchors: int) -> list[list[float]]:
    """Greedily select the embeddings of large communities dissimilar to the previous anchors."""
    anchors = []
    for _ in range(num_anchors):
        similarities = array_sql(
            ["-1D", *(dot_product_sql("embedding", anchor) for anchor in anchors)]
        )
        score = expr(f"log1p(audience) * (1 - array_max({similarities}))")
        best = communities.orderBy(score.desc(), "community").first()
        anchors.append(best.embedding if best else [0.0] * num_anchors)
    return anchors


def _normalise_counts(counts: DataFrame, num_themes: int) -> tuple[DataFrame, dict]:
    """Materialize and normalise ``counts``, returning the weights and aggregate metrics.

    Community counts are divided by the theme's total, and author counts by the author's total.
    """
    theme_totals = array_sql(
        f"sum(if(kind = 'community', counts[{j}], 0))" for j in range(num_themes)
    )
    row_total = dot_product_sql("counts", np.ones(num_themes))
    counts, metrics = materialize_with_metrics(
        counts,
        volumes=theme_totals,
        communities="count_if(kind = 'community')",
        likelihood=f"coalesce(sum(log_likelihood) / sum({row_total}), 0)",
    )
    weights = array_sql(
        f"counts[{j}] / if(kind = 'author', own_total, {theme_total or 1}D)"
        for j, theme_total in enumerate(metrics["volumes"])
    )
    with_totals = counts.selectExpr("*", f"{row_total} AS own_total")
    return with_totals.selectExpr("kind", "name", f"{weights} AS shares"), metrics


def _em_step(
    members: DataFrame, weights: DataFrame, num_themes: int, num_communities: int
) -> DataFrame:
    """Recompute theme responsibilities and sum the expected counts per author and per community."""
    community_weights = (
        weights.filter("kind = 'community'").drop("kind").toDF("community", "profile")
    )
    author_weights = (
        weights.filter("kind = 'author'").drop("kind").toDF("author", "mix")
    )
    prob_columns = [f"odds_{j}" for j in range(num_themes)]
    entity_keys = array_sql(
        f"struct('{kind}' AS kind, {kind} AS name)" for kind in KINDS
    )
    return (
        members.join(
            broadcast_if_small(community_weights, num_communities * num_themes),
            "community",
        )
        .join(author_weights, "author", "left")
        .selectExpr(
            *members.columns,
            *(
                f"profile[{j}] * nvl(mix[{j}], 1 / {num_themes}) {name}"
                for j, name in enumerate(prob_columns)
            ),
        )
        .selectExpr("*", f"{' + '.join(prob_columns)} AS chance")
        .selectExpr("*", "weight / chance AS scale", f"inline({entity_keys})")
        .groupBy("kind", "name")
        .agg(
            expr(array_sql(f"sum({name} * scale)" for name in prob_columns)).alias(
                "counts"
            ),
            expr("sum(weight * ln(chance)) AS log_likelihood"),
        )
    )
