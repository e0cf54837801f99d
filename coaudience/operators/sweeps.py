"""Compute overlap for several sample fractions or thresholds at the cost of a single run.

Both sweeps are nested: the rows kept by a smaller sample or a higher threshold are a subset of
those kept by the next setting. Each pair is therefore generated once and tagged with the first
setting at which it appears.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, expr, when

from coaudience.functions.hashing import sample_bucket
from coaudience.functions.vectors import array_sql
from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    author_sum,
    author_totals,
    community_totals,
    count_memberships,
    filter_active_authors,
)
from coaudience.operators.auditing import union_tables
from coaudience.operators.hubs import HubAuthor
from coaudience.operators.overlap import get_top_pairs
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    join_pair_attributes,
    generate_member_pairs,
    canonicalize_pairs,
)
from coaudience.workspace import materialize, write_parquet

SAMPLE_STEPS = 6


class SampleFractionSweep:
    """Run the overlap job on nested hash samples of ``comments``: 1/steps, 2/steps and so on."""

    def __init__(
        self,
        comments: DataFrame,
        steps: int = SAMPLE_STEPS,
        threshold: int = ACTIVITY_THRESHOLD,
    ):
        self._steps = range(1, steps + 1)
        self._threshold = threshold
        self._counts = materialize(
            comments.select("author", "subreddit", sample_bucket(steps).alias("step"))
            .groupBy("author", col("subreddit").alias("community"))
            .agg(
                *(
                    expr(f"count_if(step <= {step}) AS upto_{step}")
                    for step in self._steps
                )
            )
        )
        self._memberships = self._counts.filter("community IS NOT NULL")

    def run(self, output_path: str) -> DataFrame:
        """Return the comment, active author and pair counts for each step.

        Writes the last step's overlap table, where ``since`` is the first step containing each pair.
        """
        pair_counts = (
            _generate_pairs_with_first_step(self._members())
            .groupBy(*PAIR_COLUMNS)
            .agg(count("*").alias("shared_authors"), F.min("since").alias("since"))
        )
        sizes = community_totals(self._memberships, size=f"upto_{self._steps[-1]}")
        pairs = write_parquet(
            join_pair_attributes(pair_counts, sizes), output_path
        ).select("since")
        authors = (
            self._memberships.filter("author IS NOT NULL")
            .groupBy("author")
            .agg(
                *(expr(f"sum(upto_{step}) AS activity_{step}") for step in self._steps)
            )
        )
        step_metrics = array_sql(
            f"""struct({step} AS step,
                       coalesce(sum(upto_{step}), 0) AS sampled_comments,
                       count_if(activity_{step} > {self._threshold}) AS active_authors,
                       count_if(since <= {step}) AS pair_count)"""
            for step in self._steps
        )
        return union_tables(self._counts, authors, pairs).selectExpr(
            f"inline({step_metrics})"
        )

    def bias(self, limit: int) -> DataFrame:
        """Return the fraction of shared authors retained at each step for the top ``limit`` pairs."""
        members = materialize(self._members())
        top_pairs = materialize(get_top_pairs(members, limit))
        pair_communities = top_pairs.select(
            explode(array(*PAIR_COLUMNS)).alias("community")
        )
        step_metrics = array_sql(
            f"struct({step} AS step, count_if(since <= {step}) AS sampled_authors)"
            for step in self._steps
        )
        retained = "sampled_authors / shared_authors AS retained"
        return (
            _generate_pairs_with_first_step(
                members.join(pair_communities, "community", "left_semi")
            )
            .join(top_pairs, list(PAIR_COLUMNS))
            .groupBy(*PAIR_COLUMNS, "shared_authors")
            .agg(expr(f"inline({step_metrics})"))
            .selectExpr(
                *PAIR_COLUMNS, "step", "shared_authors", "sampled_authors", retained
            )
        )

    def _members(self) -> DataFrame:
        """Return memberships with ``since``, the first step where they exist and the author is active."""
        qualifying_steps = (
            when(
                (col(f"upto_{step}") > 0)
                & (author_sum(f"upto_{step}") > self._threshold),
                step,
            )
            for step in self._steps
        )
        first_step = coalesce(*qualifying_steps).alias("since")
        return self._memberships.select("author", "community", first_step).filter(
            "since IS NOT NULL"
        )


def _generate_pairs_with_first_step(members: DataFrame) -> DataFrame:
    pairs = generate_member_pairs(members, carry=["since"])
    return pairs.selectExpr(*PAIR_COLUMNS, "greatest(since_a, since_b) AS since")


def sweep_thresholds(comments: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Return the active author count, pair count and total overlap for each activity threshold."""
    memberships = materialize(count_memberships(comments))
    pairs_per_author = "community_count * (community_count - 1) div 2 AS own_pairs"
    authors = author_totals(memberships).selectExpr("*", pairs_per_author)
    hub = HubAuthor(authors.filter(col("author_comments") > max(thresholds)))
    members = filter_active_authors(hub.mark_outside(memberships), min(thresholds))
    non_hub_pairs = (
        canonicalize_pairs(
            generate_member_pairs(
                members, carry=["author_comments"], involving="outside"
            )
        )
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("author_comments_a").alias("busiest_author"))
    )
    threshold_metrics = array_sql(f"""struct({threshold} AS threshold,
                   count_if(author_comments > {threshold}) AS active_authors,
                   {hub.pair_count}L + count_if(busiest_author > {threshold}) AS pair_count,
                   coalesce(sum(if(author_comments > {threshold}, own_pairs, 0)), 0)
                       AS shared_total)""" for threshold in map(int, thresholds))
    return union_tables(authors, non_hub_pairs).selectExpr(
        f"inline({threshold_metrics})"
    )
