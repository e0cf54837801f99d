"""Jobs that check input data quality and measure the overlap's sensitivity to its parameters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coaudience.operators import auditing, hubs, replies
from coaudience.operators.sweeps import (
    SAMPLE_STEPS,
    SampleFractionSweep,
    sweep_thresholds,
)
from coaudience.plans import inputs
from coaudience.plans.inputs import DEFAULT_LIMIT
from coaudience.sources.tables import read_table
from coaudience.workspace import materialize, make_scratch_path


def overlap_by_fraction(
    spark: SparkSession,
    data_dir: str,
    steps: int = SAMPLE_STEPS,
    output_path: str | None = None,
) -> DataFrame:
    """Summarize the overlap at each sample fraction and write the full result as Parquet.

    Step s covers the whole job on s/``steps`` of the comments. The activity threshold applies per
    sample, so the pair count does not scale linearly, which matters when sizing a cluster from a
    trial run.
    """
    sweep = SampleFractionSweep(inputs.comments(spark, data_dir), steps)
    return sweep.run(output_path or make_scratch_path(spark, "overlap"))


def overlap_sampling_bias(
    spark: SparkSession,
    data_dir: str,
    steps: int = SAMPLE_STEPS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Measure how much of the top pairs' overlap is retained at each sample fraction.

    ``retained`` is a pair's shared author count in that step's sample, divided by its full count.
    """
    return SampleFractionSweep(inputs.comments(spark, data_dir), steps).bias(limit)


def overlap_by_threshold(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (0, 1, 3, 10, 30, 100),
) -> DataFrame:
    """Summarize the overlap at each activity threshold, to help choose one.

    ``shared_total`` is the sum of all pairs' shared authors at that threshold.
    """
    return sweep_thresholds(inputs.comments(spark, data_dir), thresholds)


def overlap_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the comments, authors and pairs remaining after each stage of the overlap job."""
    return auditing.stage_counts(inputs.comments(spark, data_dir))


def hub_authors(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the authors who generate the most pairs, as candidates for exclusion.

    ``sole_pairs`` counts the pairs that would be lost by excluding that author.
    """
    return hubs.find_hub_authors(inputs.load_all_members(spark, data_dir), limit)


def community_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find communities that the overlap job would split or merge by grouping on name instead of id.

    Returns one row per observed name and id combination where the name maps to multiple ids or the
    id to multiple names.
    """
    return auditing.find_id_conflicts(inputs.comments(spark, data_dir))


def missing_comment_audit(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Report missing parent comments per community and write the ids that still need fetching.

    Counts the distinct parents referenced by each community's replies, those missing from the first
    crawl, and those recovered by the recrawl. Replies with a null community form one extra row.
    """
    recrawls = read_table(spark, data_dir, "comment_recrawls")
    parent_refs = materialize(
        replies.get_parent_references(inputs.comments(spark, data_dir), recrawls)
    )
    ids_to_fetch = (
        parent_refs.filter("missing AND NOT recovered").select("id").distinct()
    )
    ids_to_fetch.write.parquet(output_path or make_scratch_path(spark, "ids-to-fetch"))
    return replies.summarize_missing_parents(parent_refs)


def comment_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column's missing values, distinct values and most common value's frequency."""
    return auditing.profile_columns(inputs.comments(spark, data_dir))
