"""Per-author history in Spark's state store, so a micro-batch updates only its own authors."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count

from coaudience.shipping import register_module_by_value

register_module_by_value(__name__)


def aggregate_author_histories(comments_df: DataFrame) -> DataFrame:
    """Aggregate each author's cumulative ``comments`` count and distinct ``communities``.

    In update mode, emits one row per ``author`` in each micro-batch, including the null author.

    Partial aggregation before the shuffle keeps high-volume authors from becoming hot keys. Uses
    only built-in aggregates: a stateful Python function costs milliseconds per author per batch.
    """
    return (
        comments_df.filter("subreddit IS NOT NULL")
        .groupBy("author")
        .agg(
            count("*").alias("comments"), collect_set("subreddit").alias("communities")
        )
    )


def prune_later_timestamps(comments_df: DataFrame, kept_times: int) -> DataFrame:
    """Return at least the earliest ``kept_times`` values of ``created_utc`` for each ``author``.

    Pruning is map-side and stateless, and drops most of a high-volume author's later timestamps.
    """
    timestamps_df = comments_df.filter("created_utc IS NOT NULL").select(
        "author", "created_utc"
    )
    return timestamps_df.mapInArrow(
        partial(_prune_timestamp_batches, kept_times), timestamps_df.schema
    )


def _prune_timestamp_batches(
    kept_times: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sorted_batch = batch.sort_by(
            [("author", "ascending"), ("created_utc", "ascending")]
        )
        author_codes = (
            sorted_batch["author"].dictionary_encode("encode").indices.to_numpy()
        )
        yield sorted_batch.filter(
            np.arange(len(sorted_batch)) - author_codes.searchsorted(author_codes)
            < kept_times
        )
