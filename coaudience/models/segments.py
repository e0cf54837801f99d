"""Author segmentation using k-means on sparse unit vectors.

An author in k communities has a value of 1/sqrt(k) for each. The vectors and centroids are stored
as DataFrames with one row per community, so a full-width vector is never collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from coaudience.convergence import StoppingCriteria
from coaudience.functions.vectors import array_sql
from coaudience.operators.activity import audience_sizes, author_window
from coaudience.operators.selection import get_largest_communities
from coaudience.workspace import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

SEGMENT_TOLERANCE = 0.002


@dataclass(frozen=True)
class _Centroids:
    """Segment vector ``sums`` per ``community``, plus statistics for each non-empty segment."""

    table: DataFrame
    authors: dict[int, int]
    squared_length: dict[int, float]

    def mean_squared_distance(self) -> float:
        explained = sum(
            count * self.squared_length[j] for j, count in self.authors.items()
        )
        return 1 - explained / max(1, sum(self.authors.values()))

    def distance(self, segment: int, sum_column: str) -> str:
        """Return SQL for an author's squared distance to the centroid of ``segment``.

        ``sum_column`` holds the total of the segment's ``sums`` over the author's communities.
        """
        dot_product = f"{sum_column} / sqrt(community_count) / {self.authors[segment]}D"
        return f"1 + {self.squared_length[segment]}D - 2 * {dot_product}"


def segment_authors(
    members: DataFrame,
    num_segments: int,
    stopping: StoppingCriteria = StoppingCriteria(SEGMENT_TOLERANCE),
) -> DataFrame:
    """Return each author's ``segment_id`` and ``squared_distance`` to that segment's centroid.

    The largest communities each seed one segment, and all remaining authors start in the last
    segment. Converges when an iteration lowers the mean squared distance by at most the tolerance.
    """
    with short_lived_scratch(members.sparkSession) as persist_result:
        return persist_result(_run_kmeans(members, num_segments, stopping))


def _run_kmeans(
    members: DataFrame, num_segments: int, stopping: StoppingCriteria
) -> DataFrame:
    members = materialize(members.select("author", "community", "community_count"))
    seeds = get_largest_communities(
        audience_sizes(members), num_segments - 1, "audience"
    )
    initial_segment = (
        coalesce(F.max("size_rank").over(author_window()), lit(num_segments)) - 1
    )
    seeded = members.join(seeds, "community", "left")
    assignments = seeded.select(
        *members.columns, initial_segment.cast("int").alias("segment_id")
    )
    centroids = _compute_centroids(assignments, num_segments)
    for _ in stopping.steps("the segmentation") if centroids.authors else ():
        previous_error = centroids.mean_squared_distance()
        assignments = _assign_segments(members, centroids)
        centroids = _compute_centroids(assignments, num_segments)
        if previous_error - centroids.mean_squared_distance() <= stopping.tolerance:
            break
    distances = array_sql(
        centroids.distance(segment, "summed") if segment in centroids.authors else "0D"
        for segment in range(num_segments)
    )
    return (
        assignments.join(centroids.table, "community")
        .groupBy("author", "community_count", "segment_id")
        .agg(expr("sum(sums[segment_id]) AS summed"))
        .withColumn("squared_distance", expr(f"greatest({distances}[segment_id], 0)"))
        .drop("summed")
    )


def _assign_segments(members: DataFrame, centroids: _Centroids) -> DataFrame:
    """Add the ``segment_id`` of each author's nearest centroid.

    Values are summed in community name order, so identical vectors produce identical sums.
    """
    segment_sums = (
        F.sum(expr(f"sums[{segment}]")).over(author_window()).alias(f"summed_{segment}")
        for segment in centroids.authors
    )
    candidates = array_sql(
        f"struct({centroids.distance(segment, f'summed_{segment}')} AS distance, {segment} AS id)"
        for segment in centroids.authors
    )
    return (
        members.join(centroids.table, "community")
        .select(*members.columns, *segment_sums)
        .selectExpr(*members.columns, f"array_min({candidates}).id AS segment_id")
    )


def _compute_centroids(assignments: DataFrame, num_segments: int) -> _Centroids:
    def sum_by_segment_sql(value: str) -> str:
        return array_sql(
            f"sum(if(segment_id = {j}, {value}, 0))" for j in range(num_segments)
        )

    community_sums = assignments.groupBy("community").agg(
        expr(sum_by_segment_sql("1 / sqrt(community_count)")).alias("sums"),
        expr(sum_by_segment_sql("1 / community_count")).alias("heads"),
    )
    table, metrics = materialize_with_metrics(
        community_sums,
        communities="count(*)",
        authors=array_sql(f"sum(heads[{j}])" for j in range(num_segments)),
        squares=array_sql(f"sum(sums[{j}] * sums[{j}])" for j in range(num_segments)),
    )
    author_counts = {
        j: round(count) for j, count in enumerate(metrics["authors"]) if count
    }
    squared_norms = {
        j: metrics["squares"][j] / count**2 for j, count in author_counts.items()
    }
    table = broadcast_if_small(
        table.drop("heads"), metrics["communities"] * num_segments
    )
    return _Centroids(table, author_counts, squared_norms)
