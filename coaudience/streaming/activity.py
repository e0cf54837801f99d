"""Streaming jobs that track the largest communities and active authors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, get, sort_array
from pyspark.sql.streaming import DataStreamWriter

from coaudience.operators.activity import ACTIVITY_THRESHOLD
from coaudience.operators.selection import get_largest_communities
from coaudience.sources.upsert_store import Transaction, TableSpec, UpsertStore
from coaudience.streaming.histories import (
    aggregate_author_histories,
    prune_later_timestamps,
)
from coaudience.streaming.job import StreamingJob, create_upsert_sink

TOP_COMMUNITIES_TABLE = TableSpec(
    "leaders",
    {"community": "string", "comment_count": "bigint", "size_rank": "bigint"},
    ("size_rank",),
)


def _authors(max_timestamps: int) -> TableSpec:
    columns = {
        "author": "string",
        "comment_count": "bigint",
        "community_count": "bigint",
        "earliest": "array<bigint>",
    }
    merge_exprs = {
        "comment_count": "max(comment_count)",
        "community_count": "max(community_count)",
        "earliest": f"slice(sort_array(flatten(collect_list(earliest))), 1, {max_timestamps})",
    }
    return TableSpec("authors", columns, ("author",), combined=merge_exprs)


class LargestCommunitiesJob(StreamingJob):
    """Tracks the top ``limit`` communities by comment count.

    The state store holds every community's count, and each micro-batch emits the updated ones.
    Counts never decrease, so only these updates and the previous top communities need ranking.
    """

    def __init__(self, spark: SparkSession, path: str, limit: int):
        super().__init__(spark, path)
        self._limit = limit
        self._store = UpsertStore(spark, self.output_path, [TOP_COMMUNITIES_TABLE])

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts_df = stream_df.groupBy(col("subreddit").alias("community")).agg(
            count("*").alias("comment_count")
        )
        return create_upsert_sink(counts_df, self._store, self._stage)

    def _stage(self, transaction: Transaction, updates_df: DataFrame) -> None:
        candidates_df = (
            updates_df.unionByName(self.result().drop("size_rank"))
            .groupBy("community")
            .agg(F.max("comment_count").alias("comment_count"))
        )
        transaction.upsert(
            TOP_COMMUNITIES_TABLE, get_largest_communities(candidates_df, self._limit)
        )

    def result(self) -> DataFrame:
        return self._store.read(TOP_COMMUNITIES_TABLE)


class ActiveAuthorsJob(StreamingJob):
    """Tracks active authors and the event time at which each exceeded the activity threshold.

    The state store holds each author's comment count and communities. Each micro-batch upserts its
    authors' running totals and their earliest timestamps in the batch; the table keeps the earliest
    overall when merging. Batches therefore never read the stored table, and row size stays bounded.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = ACTIVITY_THRESHOLD
    ):
        super().__init__(spark, path)
        self._threshold = threshold
        self._kept_times = threshold + 1
        self._authors = _authors(self._kept_times)
        settings = f"earliest times at threshold {threshold}"
        self._store = UpsertStore(
            spark, self.output_path, [self._authors], settings=settings
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        comments_df = stream_df.filter("author IS NOT NULL AND subreddit IS NOT NULL")
        totals_df = aggregate_author_histories(comments_df).selectExpr(
            "author",
            "comments AS comment_count",
            "size(communities) AS community_count",
        )
        timestamps_df = prune_later_timestamps(comments_df, self._kept_times)
        updates_df = totals_df.unionByName(timestamps_df, allowMissingColumns=True)
        return create_upsert_sink(updates_df, self._store, self._stage)

    def _stage(self, transaction: Transaction, updates_df: DataFrame) -> None:
        # Each author's single totals row has a null timestamp and sorts first. Spark also applies
        # the limit before the shuffle, so a high-volume author does not become a hot key.
        row_number = expr(
            "row_number() OVER (PARTITION BY author ORDER BY created_utc NULLS FIRST)"
        )
        author_updates_df = (
            updates_df.withColumn("place", row_number)
            .filter(col("place") <= 1 + self._kept_times)
            .groupBy("author")
            .agg(
                F.max("comment_count").alias("comment_count"),
                F.max("community_count").alias("community_count"),
                sort_array(collect_list("created_utc")).alias("earliest"),
            )
        )
        transaction.upsert(self._authors, author_updates_df)

    def result(self) -> DataFrame:
        active_df = self._store.read(self._authors).filter(
            col("comment_count") > self._threshold
        )
        active_since = get("earliest", self._threshold).alias("active_since")
        return active_df.select(
            "author", "comment_count", "community_count", active_since
        )
