"""Low-cost estimates of author activity, for profiling data before a full run."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    count_memberships,
    filter_active_authors,
)
from coaudience.operators.pairs import PAIR_COLUMNS, count_shared_authors
from coaudience.operators.selection import hash_sample
from coaudience.shipping import register_module_by_value
from coaudience.workspace import materialize_with_metrics

register_module_by_value(__name__)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PERCENTILES = (50, 90, 99)


def estimate_activity_quantiles(comments: DataFrame) -> DataFrame:
    """Count each community's ``authors`` and estimate `PERCENTILES` of comments per author."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    summary = (
        count_memberships(comments.filter("author IS NOT NULL"))
        .groupBy("community")
        .agg(
            count("*").alias("authors"),
            percentile_approx("comments", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )
    quantile_exprs = (
        f"quantiles[{i}] AS p{percentile}" for i, percentile in enumerate(PERCENTILES)
    )
    return summary.selectExpr("community", "authors", *quantile_exprs)


def estimate_overlap_from_author_sample(
    memberships: DataFrame, one_in: int, threshold: int = ACTIVITY_THRESHOLD
) -> DataFrame:
    """Estimate ``approx_shared`` authors per pair from a ``1 / one_in`` sample of authors.

    Unlike sampling comments, this preserves each author's activity and memberships, so it is
    unbiased. The filter depends only on the author, so Spark pushes it down to the scan.
    """
    sample = hash_sample(memberships, 1 / one_in, key="author")
    overlap = count_shared_authors(filter_active_authors(sample, threshold))
    return overlap.select(
        *PAIR_COLUMNS, (col("shared_authors") * one_in).alias("approx_shared")
    )


def find_heavy_hitters(comments: DataFrame, one_in: int) -> DataFrame:
    """Find all authors with at least ``1 / one_in`` of the comments, with ``approx_comments``.

    Each task keeps a fixed-size Misra-Gries summary, so the long tail of authors is never
    shuffled. Counts are never overestimated, and are underestimated by less than a quarter of the
    threshold; authors within this margin below the threshold may be returned as false positives.
    """
    counters = 4 * one_in
    authors = comments.filter("author IS NOT NULL").select("author")
    summaries = authors.mapInArrow(
        partial(_build_misra_gries_summary, counters), "author string, comments bigint"
    )
    merged, metrics = materialize_with_metrics(
        summaries.groupBy("author").agg(F.sum("comments").alias("approx_comments")),
        comments="coalesce(sum(approx_comments), 0)",
    )
    min_estimate = metrics["comments"] * (1 / one_in - 1 / counters)
    return merged.filter("author IS NOT NULL").filter(
        col("approx_comments") >= min_estimate
    )


def _build_misra_gries_summary(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield up to ``counters`` author counts, plus a null-author row with the residual count."""
    schema = pa.schema({"author": pa.string(), "comments": pa.int64()})
    summary, total_rows = schema.empty_table(), 0
    for batch in batches:
        total_rows += len(batch)
        batch_counts = pa.table(
            pc.value_counts(batch["author"]).flatten(), schema=schema
        )
        grouped = pa.concat_tables([summary, batch_counts]).group_by(
            "author", use_threads=False
        )
        merged = grouped.aggregate([("comments", "sum")])
        counts = merged["comments_sum"].to_numpy()
        if len(counts) > counters:
            counts = counts - np.partition(counts, -counters - 1)[-counters - 1]
        summary = pa.table([merged["author"], counts], schema=schema).filter(counts > 0)
    yield from summary.to_batches()
    residual_count = total_rows - int(summary["comments"].to_numpy().sum())
    yield pa.record_batch([[None], [residual_count]], schema=schema)
