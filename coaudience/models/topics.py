"""Community topic classification by label propagation over the shared-author graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, mode

from coaudience.graph.community_graph import CommunityGraph
from coaudience.models.labels import with_label
from coaudience.workspace import materialize


def classify_topics(graph: CommunityGraph, topics: DataFrame) -> DataFrame:
    """Return each community's ``label_use`` and ``predicted_topic``, using training labels only.

    ``topics`` may label only some communities. Training communities vote on their neighbors'
    topics first. A second round includes those predictions, to reach communities with no labelled
    neighbor. Any without votes fall back to their own training label, then to the most common one.
    """
    communities = materialize(
        with_label(graph.audiences(), topics, "community", "topic")
    )
    train_labels = communities.filter("label_use = 'train'").select(
        "community", "topic"
    )
    pseudo_labels = _predict_by_neighbor_vote(graph, train_labels).join(
        train_labels, "community", "left_anti"
    )
    predictions = _predict_by_neighbor_vote(
        graph, materialize(train_labels.unionByName(pseudo_labels))
    )
    most_common_topic = train_labels.agg(mode("topic", deterministic=True)).scalar()
    train_topic = expr("if(label_use = 'train', topic, NULL)")
    return communities.join(
        predictions.toDF("community", "voted"), "community", "left"
    ).select(
        "community",
        "label_use",
        coalesce("voted", train_topic, most_common_topic).alias("predicted_topic"),
    )


def _predict_by_neighbor_vote(graph: CommunityGraph, labels: DataFrame) -> DataFrame:
    """Predict each community's ``topic`` by weighted vote, normalised by each topic's total."""
    votes = (
        graph.arcs()
        .join(labels.toDF("src", "topic"), "src")
        .groupBy(col("dst").alias("community"), "topic")
        .agg(F.sum("weight").alias("votes"))
    )
    topic_totals = votes.groupBy("topic").agg(F.sum("votes").alias("turnout"))
    top_topic = expr("min(struct(-votes / turnout, topic)).topic AS topic")
    return votes.join(topic_totals, "topic").groupBy("community").agg(top_topic)
