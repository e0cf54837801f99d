"""Upserts from repeated crawls, which may contain updated versions of a comment.

Comments are deduplicated by id, keeping the most recently fetched version. Ties go to the later
crawl, and a null fetch time sorts as oldest. Comments with no id cannot be matched and are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from coaudience.incremental.overlap import StoredOverlap
from coaudience.operators.activity import ACTIVITY_THRESHOLD
from coaudience.operators.ranking import get_top_n_per_group
from coaudience.sources.tables import COMMENT_FIELDS
from coaudience.sources.upsert_store import TableSpec, UpsertStore
from coaudience.workspace import materialize

# Break ties between versions fetched in the same second of one crawl; the greatest value wins.
TIE_BREAKERS = ("score", "author", "subreddit", "body")

COMMENTS = TableSpec(
    "comments", COMMENT_FIELDS | {"crawl": "string", "replaced": "boolean"}, ("id",)
)
PLACEMENTS = TableSpec(
    "placements",
    {
        name: COMMENT_FIELDS[name]
        for name in ("id", "retrieved_on", "author", "subreddit")
    },
    ("id",),
)


def _get_upserts(
    store: UpsertStore, table: TableSpec, crawl: DataFrame, tie_breakers: Sequence[str]
) -> DataFrame:
    """Return the crawl's rows that are new or supersede the stored row, attached as ``old``."""
    rows_with_id = crawl.filter("id IS NOT NULL")
    order_by = [desc(column) for column in ("retrieved_on", *tie_breakers)]
    latest = get_top_n_per_group(rows_with_id, ["id"], order_by, 1, "place").drop(
        "place"
    )
    stored = store.lookup(table, rows_with_id.select("id").distinct())
    old_versions = stored.selectExpr(
        "id", "struct(retrieved_on, author, subreddit) AS old"
    )
    return latest.join(old_versions, "id", "left").filter(
        "old.retrieved_on IS NULL OR retrieved_on >= old.retrieved_on"
    )


class CrawledComments:
    """A table under ``path`` with the latest version of every comment."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = UpsertStore(spark, path, [COMMENTS])

    def merge(self, crawl: DataFrame, crawl_name: str) -> None:
        """Upsert comments from ``crawl``, unless ``crawl_name`` has already been merged."""
        if self.store.has(crawl_name):
            return
        primary_fields = {"id", "retrieved_on", *TIE_BREAKERS}
        other_fields = [
            field for field in COMMENT_FIELDS if field not in primary_fields
        ]
        upserts = _get_upserts(
            self.store, COMMENTS, crawl, [*TIE_BREAKERS, *other_fields]
        )
        audit_columns = {"crawl": lit(crawl_name), "replaced": col("old").isNotNull()}
        with self.store.deliver(crawl_name) as delivery:
            delivery.upsert(COMMENTS, upserts.withColumns(audit_columns))

    def read(self) -> DataFrame:
        """Return the current comments, one per id."""
        return self.store.read(COMMENTS).select(*COMMENT_FIELDS)

    def outcomes(self, crawl_name: str) -> DataFrame:
        """Return the comments, marked ``inserted``, ``updated`` or ``kept`` by the last crawl."""
        outcome = (
            when(col("crawl") != crawl_name, "kept")
            .when(col("replaced"), "updated")
            .otherwise("inserted")
        )
        return self.store.read(COMMENTS).select(
            *COMMENT_FIELDS, outcome.alias("outcome")
        )


class CrawledOverlap:
    """An ``overlap`` stored under ``path``, computed from the latest version of every comment."""

    def __init__(
        self, spark: SparkSession, path: str, threshold: int = ACTIVITY_THRESHOLD
    ):
        self.overlap = StoredOverlap(spark, path, threshold, more_tables=[PLACEMENTS])

    def merge(self, crawl: DataFrame, crawl_name: str) -> None:
        """Update the overlap from ``crawl``, unless ``crawl_name`` has already been merged."""
        store = self.overlap.store
        if store.has(crawl_name):
            return
        placements = crawl.select(*PLACEMENTS.columns)
        with store.deliver(crawl_name) as delivery:
            upserts = materialize(
                _get_upserts(store, PLACEMENTS, placements, ["author", "subreddit"])
            )
            delivery.upsert(PLACEMENTS, upserts)
            self.overlap.stage(delivery, _compute_membership_deltas(upserts))


def _compute_membership_deltas(upserts: DataFrame) -> DataFrame:
    """Sum comment count deltas by author and community: +1 per new version, -1 per replaced one."""
    increment = "struct(author, subreddit AS community, 1 AS comments)"
    decrement = (
        "struct(old.author AS author, old.subreddit AS community, -1 AS comments)"
    )
    return (
        upserts.selectExpr(f"inline(array({increment}, {decrement}))")
        .filter("community IS NOT NULL")
        .groupBy("author", "community")
        .agg(F.sum("comments").alias("comments"))
        .filter("comments <> 0")
    )
