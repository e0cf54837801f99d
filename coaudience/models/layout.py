"""Force-directed layout of the community graph.

Each community is attracted to those it shares authors with and repelled by all others. Repulsion
is approximated using the cells of a fixed grid rather than individual communities, so an iteration
takes one pass over the edges. Initial positions come from the embedding.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from coaudience.convergence import StoppingCriteria
from coaudience.functions.vectors import array_sql, seeded_noise_sql
from coaudience.graph.community_graph import CommunityGraph
from coaudience.models.embeddings import embed_communities
from coaudience.operators.pairs import PAIR_COLUMNS, symmetrize_pairs
from coaudience.operators.similarity import with_jaccard
from coaudience.workspace import (
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

# 0.5% of the layout's width.
LAYOUT_TOLERANCE = 0.01
INITIAL_DIMENSIONS = 12
# Separates communities with identical audiences. Isolated communities start at random positions.
JITTER = 0.02

ATTRACTION = 0.8
REPULSION = 0.45
# Grid cells per axis. The grid covers the unit circle, within which the layout converges.
GRID_CELLS = 16

# Communities with no shared authors are placed on a circle of this radius around the layout.
OUTER_RADIUS = 1.2

AXES = ("x", "y")


def compute_layout(
    graph: CommunityGraph,
    stopping: StoppingCriteria = StoppingCriteria(LAYOUT_TOLERANCE),
) -> DataFrame:
    """Return every ``community`` in the graph with its ``audience`` and position ``x``, ``y``.

    The layout converges when the mean displacement in an iteration is within the tolerance.
    """
    # A zero-weight self-loop preserves each community's own position through the join in `_step`.
    tension_sql = (
        "if(community_a = community_b, 0, shared_authors * jaccard) AS tension"
    )
    similarities = with_jaccard(graph.matrix, graph.audiences())
    with short_lived_scratch(graph.matrix.sparkSession) as persist_result:
        edges = materialize(
            symmetrize_pairs(similarities.selectExpr(*PAIR_COLUMNS, tension_sql))
        )
        positions = materialize(_initial_positions(graph))
        for _ in stopping.steps("the map layout"):
            positions, metrics = materialize_with_metrics(
                _step(positions, edges), moved="nvl(avg(moved), 0)"
            )
            if metrics["moved"] <= stopping.tolerance:
                break
        return persist_result(
            graph.audiences().join(positions.drop("moved"), "community")
        )


def add_unplaced_communities(
    positions: DataFrame, communities: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Add the ``communities`` missing from ``positions``, with an ``audience`` of 0.

    Each is placed near the mean of its authors' centroids, computed from their ``memberships`` in
    already positioned communities. If there are none, it is placed on the outer circle.
    """
    mean_coords = [avg(axis).alias(axis) for axis in AXES]
    unplaced_members = memberships.join(positions, "community", "left_anti")
    author_positions = memberships.join(unplaced_members, "author", "left_semi").join(
        positions, "community"
    )
    author_centroids = author_positions.groupBy("author").agg(*mean_coords)
    centroids = (
        unplaced_members.join(author_centroids, "author")
        .groupBy("community")
        .agg(*mean_coords)
    )
    angle = f"pi() * {seeded_noise_sql('community', 0)}"
    coords = (
        f"coalesce({axis} + {JITTER}D * {seeded_noise_sql('community', seed)}, {OUTER_RADIUS}D * {trig_fn}({angle}))"
        for seed, (axis, trig_fn) in enumerate(zip(AXES, ("cos", "sin")))
    )
    unplaced = communities.join(positions, "community", "left_anti").join(
        centroids, "community", "left"
    )
    return positions.union(unplaced.selectExpr("community", "0L", *coords))


def _initial_positions(graph: CommunityGraph) -> DataFrame:
    def initial_coord_sql(index: int, axis: str) -> str:
        noise = seeded_noise_sql("community", INITIAL_DIMENSIONS + index)
        return f"coalesce(embedding[{index}] + {JITTER}D * {noise}, {noise}) AS {axis}"

    embeddings = embed_communities(graph, INITIAL_DIMENSIONS)
    communities = graph.audiences().join(embeddings, "community", "left")
    return communities.selectExpr(
        "community", *(initial_coord_sql(*axis) for axis in enumerate(AXES))
    )


def _grid_cells_sql(positions: DataFrame) -> str:
    """Build a SQL array of the non-empty cells, each as [mean x, mean y, fraction of nodes]."""
    cell_keys = [expr(f"width_bucket({axis}, -1, 1, {GRID_CELLS})") for axis in AXES]
    cells = sorted(
        positions.groupBy(*cell_keys).agg(avg("x"), avg("y"), F.count("*")).collect()
    )
    total = sum(count for *_, count in cells)
    cells_sql = array_sql(
        f"array({x}D, {y}D, {count / total}D)" for *_, x, y, count in cells
    )
    return f"CAST({cells_sql} AS array<array<double>>)"


def _step(positions: DataFrame, edges: DataFrame) -> DataFrame:
    def displacement_sql(index: int, axis: str) -> str:
        # Soften the squared distance by the cell's weight to bound repulsion near its centroid.
        squared_distance = "pow(x - cell[0], 2) + pow(y - cell[1], 2) + cell[2]"
        force = f"cell[2] * ({axis} - cell[{index}]) / ({squared_distance})"
        repulsion = f"aggregate(grid, 0D, (total, cell) -> total + {force})"
        attraction = f"coalesce(target_{axis} - {axis}, 0)"
        return f"{ATTRACTION}D * {attraction} + {REPULSION}D * ({repulsion} - {axis}) AS d{axis}"

    current_coords = (
        f"max(if(community_a = community_b, {axis}, NULL)) AS {axis}" for axis in AXES
    )
    target_coords = (
        f"try_divide(sum(tension * {axis}), sum(tension)) AS target_{axis}"
        for axis in AXES
    )
    return (
        edges.join(
            positions.withColumnRenamed("community", "community_b"), "community_b"
        )
        .groupBy(col("community_a").alias("community"))
        .agg(*map(expr, [*current_coords, *target_coords]))
        .withColumn("grid", expr(_grid_cells_sql(positions)))
        .selectExpr(
            "community", *AXES, *(displacement_sql(*axis) for axis in enumerate(AXES))
        )
        .selectExpr("community", "x + dx AS x", "y + dy AS y", "hypot(dx, dy) AS moved")
    )
