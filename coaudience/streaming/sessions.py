"""Sessionize comments to find author sessions that span multiple communities."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import DataStreamWriter

from coaudience.functions.times import SECONDS_PER_DAY, is_valid_timestamp
from coaudience.operators.activity import count_memberships, exclude_authors
from coaudience.sources.upsert_store import TableSpec, UpsertStore
from coaudience.streaming.job import StreamingJob, get_batch_transaction_id
from coaudience.workspace import materialize

GAP_SECONDS = 1800

SESSION_SPAN_FIELDS = {
    "author": "string",
    "session_start": "bigint",
    "session_end": "bigint",
}

# Sessions are partitioned by start period. Sessions longer than a period go in a separate
# partition, so a comment can only affect that partition, its own period and the previous period.
PERIOD_SECONDS = 7 * SECONDS_PER_DAY
LONG_SESSION_PARTITION = "long"
PARTITION_EXPR = f"""
    if(session_end - session_start > {PERIOD_SECONDS}, '{LONG_SESSION_PARTITION}',
       string(session_start div {PERIOD_SECONDS}))
"""

# One row per session and community.
SESSION_PARTS_TABLE = TableSpec(
    "session_parts",
    SESSION_SPAN_FIELDS | {"community": "string", "comments": "bigint"},
    ("author", "session_start", "community"),
    PARTITION_EXPR,
)
SESSIONS_TABLE = TableSpec(
    "sessions",
    SESSION_SPAN_FIELDS | {"comment_count": "bigint", "community_count": "bigint"},
    ("author", "session_start"),
)


class AuthorSessionsJob(StreamingJob):
    """Maintain multi-community sessions, which end after more than ``gap`` seconds of inactivity.

    An author's comments in the same ``gap``-second time slot always belong to one session, so they
    are pre-aggregated before the shuffle and only non-empty slots are sorted. Each micro-batch is
    merged with nearby stored sessions, so a late-arriving comment can merge two sessions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        excluded: DataFrame,
        gap: int = GAP_SECONDS,
    ):
        super().__init__(spark, path)
        self._excluded = excluded
        self._gap = gap
        self._store = UpsertStore(
            spark, self.output_path, [SESSION_PARTS_TABLE, SESSIONS_TABLE]
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_df = (
            stream_df.select("author", "subreddit", "created_utc")
            .dropna()
            .filter(is_valid_timestamp())
        )
        return exclude_authors(valid_df, self._excluded).writeStream.foreachBatch(
            self._apply
        )

    def result(self) -> DataFrame:
        return self._store.read(SESSIONS_TABLE)

    def _apply(self, comments_df: DataFrame, batch_id: int) -> None:
        if self._store.has(get_batch_transaction_id(batch_id)):
            return
        slotted_df = comments_df.selectExpr("*", f"created_utc div {self._gap} AS slot")
        span_aggs = [
            F.min("created_utc").alias("start"),
            F.max("created_utc").alias("end"),
        ]
        with self._store.deliver(get_batch_transaction_id(batch_id)) as transaction:
            incoming_df = materialize(
                count_memberships(slotted_df, ["slot"], span_aggs)
            )
            intervals_df = incoming_df.unionByName(
                self._stored_near(incoming_df), allowMissingColumns=True
            )
            parts_df = transaction.upsert(
                SESSION_PARTS_TABLE, self._merge(materialize(intervals_df)), "deleted"
            )
            sessions_df = parts_df.groupBy(*SESSION_SPAN_FIELDS, "deleted").agg(
                F.sum("comments").alias("comment_count"),
                count("*").alias("community_count"),
            )
            transaction.upsert(
                SESSIONS_TABLE, sessions_df.filter("community_count > 1"), "deleted"
            )

    def _stored_near(self, incoming_df: DataFrame) -> DataFrame:
        """Look up stored session parts within ``gap`` of each author's incoming time range."""
        bounds_df = incoming_df.groupBy("author").agg(
            (F.min("start") - self._gap).alias("earliest"),
            (F.max("end") + self._gap).alias("latest"),
        )
        first_period = f"(start - {self._gap}) div {PERIOD_SECONDS} - 1"
        last_period = f"(end + {self._gap}) div {PERIOD_SECONDS}"
        periods = (
            incoming_df.selectExpr(f"explode(sequence({first_period}, {last_period}))")
            .distinct()
            .collect()
        )
        partitions = {LONG_SESSION_PARTITION, *(str(period) for (period,) in periods)}
        return (
            self._store.lookup(
                SESSION_PARTS_TABLE, bounds_df.select("author"), partitions
            )
            .join(bounds_df, "author")
            .filter("session_end >= earliest AND session_start <= latest")
            .selectExpr(
                "author",
                "community",
                "comments",
                f"session_start div {self._gap} AS slot",
                "session_start AS start",
                "session_end AS end",
                "session_start AS stored_start",
            )
        )

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Return merged session parts, plus tombstones for stored parts whose start changed."""
        slots_df = intervals_df.groupBy("author", "slot").agg(
            F.min("start").alias("start"), F.max("end").alias("end")
        )
        author_window = Window.partitionBy("author").orderBy("slot")
        last_end = F.max("end").over(
            author_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start_expr = f"if(start - last_end <= {self._gap}, NULL, start)"
        sessions_df = (
            slots_df.withColumn("last_end", last_end)
            .withColumn(
                "session_start", F.max(expr(session_start_expr)).over(author_window)
            )
            .selectExpr(
                "author",
                "slot",
                "session_start",
                "max(end) OVER (PARTITION BY author, session_start) AS session_end",
            )
        )
        upsert_expr = "struct(session_start, session_end, false AS deleted)"
        tombstone_expr = (
            "struct(stored_start AS session_start, end AS session_end, true AS deleted)"
        )
        changes_expr = f"if(stored_start <> session_start, array({upsert_expr}, {tombstone_expr}), array({upsert_expr}))"
        return (
            intervals_df.join(sessions_df, ["author", "slot"])
            .selectExpr("author", "community", "comments", f"inline({changes_expr})")
            .groupBy(*SESSION_SPAN_FIELDS, "community", "deleted")
            .agg(F.sum("comments").alias("comments"))
        )
