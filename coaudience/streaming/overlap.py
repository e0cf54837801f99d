"""Streaming jobs that incrementally update overlap tables from a comment stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from coaudience.functions.times import is_valid_timestamp, week_start
from coaudience.incremental.overlap import StoredOverlap, compute_pair_deltas
from coaudience.operators.activity import ACTIVITY_THRESHOLD, exclude_authors
from coaudience.operators.pairs import PAIR_COLUMNS, join_pair_attributes
from coaudience.sources.upsert_store import Transaction, TableSpec, UpsertStore
from coaudience.streaming.histories import aggregate_author_histories
from coaudience.streaming.job import (
    StreamingJob,
    get_batch_transaction_id,
    create_upsert_sink,
)
from coaudience.workspace import materialize


def _counts(name: str, key_cols: tuple[str, ...], count_col: str) -> TableSpec:
    return TableSpec(
        name,
        dict.fromkeys(key_cols, "string") | {count_col: "bigint"},
        key_cols,
        summed=count_col,
    )


PAIRS_TABLE = _counts("pairs", PAIR_COLUMNS, "shared_authors")
SIZES_TABLE = _counts("sizes", ("community",), "comments")


class IncrementalOverlapJob(StreamingJob):
    """Incrementally maintain the full overlap table and community sizes.

    The state store tracks each author's communities. Each micro-batch increments the counts of
    only the pairs that gain shared authors, without reading the output of earlier batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = ACTIVITY_THRESHOLD
    ):
        super().__init__(spark, path)
        self._threshold = threshold
        settings = f"sums at threshold {threshold}"
        self._store = UpsertStore(
            spark, self.output_path, [PAIRS_TABLE, SIZES_TABLE], settings=settings
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        histories_df = aggregate_author_histories(stream_df).selectExpr(
            "author", "explode(communities) AS community", "comments"
        )
        comments_df = stream_df.filter("subreddit IS NOT NULL").selectExpr(
            "author", "subreddit community"
        )
        totals_df = comments_df.groupBy("author", "community").agg(
            count("*").alias("comments_here")
        )
        updates_df = histories_df.unionByName(
            totals_df, allowMissingColumns=True
        ).unionByName(
            comments_df.withColumn("arrived", lit(True)), allowMissingColumns=True
        )
        return create_upsert_sink(updates_df, self._store, self._stage)

    def _stage(self, transaction: Transaction, updates_df: DataFrame) -> None:
        prior_count_expr = "comments - sum(arrived) OVER (PARTITION BY author)"
        memberships_df = materialize(
            updates_df.groupBy("author", "community")
            .agg(
                F.max("comments").alias("comments"),
                F.max("comments_here").alias("comments_here"),
                count("arrived").alias("arrived"),
            )
            .selectExpr(
                "author",
                "community",
                "arrived",
                f"(arrived = 0 OR comments_here > arrived) AND {prior_count_expr} > {self._threshold} AS old",
                f"comments > {self._threshold} AS new",
            )
        )
        new_by_community = memberships_df.filter("arrived > 0").groupBy("community")
        transaction.upsert(
            SIZES_TABLE, new_by_community.agg(F.sum("arrived").alias("comments"))
        )
        transaction.upsert(
            PAIRS_TABLE,
            compute_pair_deltas(memberships_df.filter("author IS NOT NULL")),
        )

    def result(self) -> DataFrame:
        return join_pair_attributes(
            self._store.read(PAIRS_TABLE), self._store.read(SIZES_TABLE)
        )


class WeeklyOverlapJob(StreamingJob):
    """Maintain overlap per UTC week, omitting ``excluded`` authors. Late data updates its week."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        excluded: DataFrame,
        threshold: int = ACTIVITY_THRESHOLD,
    ):
        super().__init__(spark, path)
        self._excluded = excluded
        self._overlap = StoredOverlap(
            spark, self.output_path, threshold, {"week_start": "date"}
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = exclude_authors(stream_df, self._excluded).filter(
            is_valid_timestamp()
        )
        weekly_df = valid_df.select(
            week_start().alias("week_start"), "author", "subreddit"
        )
        return weekly_df.writeStream.foreachBatch(self._apply)

    def _apply(self, comments_df: DataFrame, batch_id: int) -> None:
        self._overlap.add_comments(comments_df, get_batch_transaction_id(batch_id))

    def result(self) -> DataFrame:
        return self._overlap.pairs()
