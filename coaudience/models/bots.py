"""Classify authors as bots or humans by commenting behavior. Account names are not features."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from coaudience.functions.times import SECONDS_PER_DAY
from coaudience.functions.vectors import array_sql
from coaudience.models.labels import with_label
from coaudience.operators.activity import ACTIVITY_THRESHOLD, count_memberships
from coaudience.workspace import materialize_with_metrics

_TIME_OF_DAY = f"pmod(created_utc, {SECONDS_PER_DAY}) * 2 * pi() / {SECONDS_PER_DAY}"

# Computed per comment, then averaged per author.
COMMENT_FEATURES = {
    "log_length": "log1p(length(body))",
    "log_length_squared": "pow(log1p(length(body)), 2)",
    "has_digits": "int(body RLIKE '[0-9]')",
    "log_score": "signum(score) * log1p(abs(double(score)))",
    "top_level": "int(parent_id = link_id)",
    "own_thread": "int(is_submitter)",
    "was_edited": "int(edited)",
    "official": "int(distinguished IS NOT NULL OR stickied)",
    "clock_x": f"cos({_TIME_OF_DAY})",
    "clock_y": f"sin({_TIME_OF_DAY})",
}

AUTHOR_FEATURES = {
    "volume": "ln(comments)",
    "roaming": "communities / comments",
    "daily rhythm": "hypot(clock_x, clock_y)",
    "variety of length": "sqrt(greatest(log_length_squared - pow(log_length, 2), 0))",
    "length": "log_length",
    "digits": "has_digits",
    "score": "log_score",
    "top-level replies": "top_level",
    "own threads": "own_thread",
    "edits": "was_edited",
    "official comments": "official",
}

REGULARIZATION = 0.02


def behavior(comments: DataFrame, threshold: int = ACTIVITY_THRESHOLD) -> DataFrame:
    """Return each active author's `AUTHOR_FEATURES` as a ``features`` array, with nulls as 0."""
    sums = (f"sum({expr}) AS {name}_sum" for name, expr in COMMENT_FEATURES.items())
    counts = (
        f"count({expr}) AS {name}_count" for name, expr in COMMENT_FEATURES.items()
    )
    means = (
        f"try_divide(sum({name}_sum), sum({name}_count)) AS {name}"
        for name in COMMENT_FEATURES
    )
    features_sql = array_sql(
        f"coalesce({feature}, 0D)" for feature in AUTHOR_FEATURES.values()
    )
    return (
        count_memberships(comments, extras=[*map(F.expr, sums), *map(F.expr, counts)])
        .filter("author IS NOT NULL")
        .groupBy("author")
        .agg(
            *map(
                F.expr, ["sum(comments) AS comments", "count(*) AS communities", *means]
            )
        )
        .filter(col("comments") > threshold)
        .selectExpr("author", f"{features_sql} AS features")
    )


def score_bots(comments: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a logistic regression and return each active author's ``label_use`` and ``bot_score``.

    ``labels`` has columns ``author`` and ``is_bot``. If either class has no training examples,
    every score is 0.5.
    """
    authors, class_counts = materialize_with_metrics(
        with_label(behavior(comments), labels, "author", "is_bot"),
        bots="count_if(label_use = 'train' AND is_bot)",
        people="count_if(label_use = 'train' AND NOT is_bot)",
    )
    if not all(class_counts.values()):
        return authors.selectExpr("author", "label_use", "0.5D AS bot_score")
    authors = authors.withColumn("features", array_to_vector("features"))
    training = authors.filter("label_use = 'train'").selectExpr(
        "features", "int(is_bot) AS label"
    )
    model = LogisticRegression(regParam=REGULARIZATION, tol=1e-4).fit(training)
    score = vector_to_array("probability")[1].alias("bot_score")
    return model.transform(authors).select("author", "label_use", score)
