"""The overlap graph: nodes are communities, and edges are weighted by shared author count."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from coaudience.operators.pairs import count_shared_authors
from coaudience.operators.similarity import UNION_SIZE, with_jaccard
from coaudience.workspace import materialize


class CommunityGraph:
    """A graph built from ``members``, stored as an upper triangular co-occurrence ``matrix``."""

    def __init__(self, members: DataFrame):
        self.matrix = materialize(count_shared_authors(members, with_self=True))

    @cached_property
    def node_count(self) -> int:
        return self.audiences().count()

    @cached_property
    def edge_count(self) -> int:
        return self.matrix.count() - self.node_count

    def audiences(self) -> DataFrame:
        """Return every ``community`` with its ``audience``, including isolated nodes."""
        diagonal = self.matrix.filter("community_a = community_b")
        return diagonal.selectExpr(
            "community_a AS community", "shared_authors AS audience"
        )

    def pairs(self) -> DataFrame:
        """Return the edges as ``community_a < community_b`` and ``shared_authors``."""
        return self.matrix.filter("community_a <> community_b")

    def edges(self) -> DataFrame:
        """Return the edges as ``src < dst`` and ``weight``."""
        return self.pairs().toDF("src", "dst", "weight")

    def arcs(self) -> DataFrame:
        """Return the edges in both directions."""
        return edges_to_arcs(self.edges())

    def strong_edges(self, inverse_threshold: int) -> DataFrame:
        """Return the edges with a Jaccard similarity of at least ``1 / inverse_threshold``."""
        scored_pairs = with_jaccard(self.pairs(), self.audiences())
        strong_pairs = scored_pairs.filter(
            col("shared_authors") * inverse_threshold >= expr(UNION_SIZE)
        )
        return strong_pairs.selectExpr("community_a AS src", "community_b AS dst")


def edges_to_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge into one arc per direction, preserving its other columns."""
    other_columns = [column for column in edges.columns if column not in ("src", "dst")]
    directions = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    return edges.selectExpr(directions, *other_columns)


def relabel(edges: DataFrame, node_labels: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with that ``node``'s ``label`` in ``node_labels``."""
    for endpoint in ("src", "dst"):
        labels = node_labels.selectExpr(f"node AS {endpoint}", "label")
        edges = (
            edges.join(labels, endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return edges


def resolve_labels(levels: list[DataFrame]) -> DataFrame:
    """Map each ``node`` of the first level to its final ``label``.

    The labels of one level are the nodes of the next; a label missing from the next level is final.
    """
    resolved = levels[-1].select("node", "label")
    for level in reversed(levels[:-1]):
        label_mapping = resolved.toDF("label", "final")
        resolved = level.join(label_mapping, "label", "left").selectExpr(
            "node", "coalesce(final, label) AS label"
        )
    return resolved
