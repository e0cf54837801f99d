"""Machine learning jobs on audience data. All except bot detection filter out excluded authors.

Iterative jobs stop once they converge within ``tolerance``, and warn if they reach ``max_steps``
first.
"""

from pyspark.sql import DataFrame, SparkSession

from coaudience.convergence import MAX_STEPS, StoppingCriteria
from coaudience.graph.community_graph import CommunityGraph
from coaudience.models.bots import score_bots
from coaudience.models.embeddings import EMBEDDING_TOLERANCE, embed_communities
from coaudience.models.labels import with_label
from coaudience.models.layout import (
    LAYOUT_TOLERANCE,
    compute_layout,
    add_unplaced_communities,
)
from coaudience.models.links import predict_links
from coaudience.models.recommender import recommend
from coaudience.models.segments import SEGMENT_TOLERANCE, segment_authors
from coaudience.models.themes import THEME_TOLERANCE, learn_themes
from coaudience.models.topics import classify_topics
from coaudience.operators.activity import (
    count_memberships,
    filter_active_authors,
    exclude_authors,
)
from coaudience.plans import inputs
from coaudience.plans.inputs import NEW_MONTH_START_UTC
from coaudience.sources.tables import read_table
from coaudience.workspace import materialize


def community_embeddings(
    spark: SparkSession,
    data_dir: str,
    dimensions: int = 16,
    tolerance: float = EMBEDDING_TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute low-dimensional embeddings that place related communities close together.

    Embeddings are unit vectors, and isolated communities have none. Topic labels are included for
    reference only and are not used in training.
    """
    graph = inputs.load_filtered_graph(spark, data_dir)
    topics = inputs.load_community_topics(spark, data_dir)
    return (
        with_label(graph.audiences(), topics, "community", "topic")
        .join(
            embed_communities(
                graph, dimensions, StoppingCriteria(tolerance, max_steps)
            ),
            "community",
        )
        .select("community", "audience", "topic", "embedding")
    )


def community_map_layout(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = LAYOUT_TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Compute a 2D layout that places communities with many shared authors close together.

    Every non-null community is included; ``audience`` counts its active authors and may be 0.
    Positions lie roughly within the unit disc. Only distances are meaningful, not the axes.
    """
    memberships = materialize(count_memberships(inputs.comments(spark, data_dir)))
    filtered_memberships = exclude_authors(
        memberships, inputs.excluded_authors(spark, data_dir)
    )
    positions = compute_layout(
        CommunityGraph(filter_active_authors(filtered_memberships)),
        StoppingCriteria(tolerance, max_steps),
    )
    return add_unplaced_communities(
        positions, memberships.select("community").distinct(), filtered_memberships
    )


def classify_community_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each community's topic from its audience and the available topic labels.

    ``label_use`` is ``train`` if the community's label was used for training, ``test`` if it was
    held out, or ``unlabelled`` if its labels are missing or conflicting.
    """
    topics = inputs.load_community_topics(spark, data_dir)
    return classify_topics(inputs.load_filtered_graph(spark, data_dir), topics)


def audience_themes(
    spark: SparkSession,
    data_dir: str,
    themes: int = 12,
    tolerance: float = THEME_TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit a topic model of overlapping interest themes to the authors' memberships.

    Rows with ``kind`` community hold each theme's community weights, which sum to 1 per theme. Rows
    with ``kind`` author hold each active author's theme mixture, which sums to 1 per author.
    """
    members = inputs.load_filtered_members(spark, data_dir)
    return learn_themes(members, themes, StoppingCriteria(tolerance, max_steps))


def author_segments(
    spark: SparkSession,
    data_dir: str,
    segments: int = 12,
    tolerance: float = SEGMENT_TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Cluster active authors into segments by the communities they comment in.

    ``squared_distance`` measures how atypical an author is of their segment.
    """
    members = inputs.load_filtered_members(spark, data_dir)
    return segment_authors(members, segments, StoppingCriteria(tolerance, max_steps))


def detect_bot_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each active author is to be a bot, training on the labelled accounts.

    A quarter of the labelled authors are held out; their ``label_use`` is ``test``.
    """
    labels = read_table(spark, data_dir, "author_labels")
    return score_bots(inputs.comments(spark, data_dir), labels)


def recommend_communities(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = NEW_MONTH_START_UTC,
    limit: int = 10,
) -> DataFrame:
    """Recommend communities that each active author is likely to join.

    Trains on comments before ``cutoff`` (epoch seconds), so later ones can be used for evaluation.
    """
    return recommend(
        inputs.load_filtered_members(spark, data_dir, before=cutoff), limit
    )


def predict_new_overlap(
    spark: SparkSession,
    data_dir: str,
    cutoff: int = NEW_MONTH_START_UTC,
    limit: int = 1000,
) -> DataFrame:
    """Predict which community pairs with no shared author before a cutoff are likely to gain one.

    ``cutoff`` is in epoch seconds. ``link_score`` ranks the pairs; it is not a probability.
    """
    return predict_links(
        inputs.load_filtered_summary(spark, data_dir, before=cutoff), limit
    )
