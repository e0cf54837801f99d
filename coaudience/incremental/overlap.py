"""Incrementally maintained overlap table that avoids rescanning historical comments.

Memberships and community sizes are stored alongside the pairs. Each batch looks up only its own
authors, finds which of their memberships become active or inactive, and generates only the pairs
involving those memberships. An author in k communities who joins one more generates k pairs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, when

from coaudience.operators.activity import (
    ACTIVITY_THRESHOLD,
    author_sum,
    community_totals,
    count_memberships,
    filter_active_authors,
)
from coaudience.operators.pairs import (
    PAIR_COLUMNS,
    join_pair_attributes,
    count_shared_authors,
    generate_member_pairs,
    canonicalize_pairs,
)
from coaudience.sources.upsert_store import Transaction, TableSpec, UpsertStore
from coaudience.workspace import materialize


class StoredOverlap:
    """Overlap state persisted at ``path``, with ``threshold`` and ``scope`` fixed at creation.

    ``scope`` maps period columns, such as a week, to their types. Each period is computed
    independently and stored in its own partitions, which only batches for that period read.
    ``more_tables`` are additional tables in the same store that can be updated in the same
    transactions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        threshold: int = ACTIVITY_THRESHOLD,
        scope: Mapping[str, str] | None = None,
        more_tables: Sequence[TableSpec] = (),
    ):
        scope = dict(scope or {})
        self._period = f"concat_ws('_', {', '.join(scope)})" if scope else None

        def build_spec(
            name: str, key: Sequence[str], **value_columns: str
        ) -> TableSpec:
            columns = scope | dict.fromkeys(key, "string") | value_columns
            return TableSpec(name, columns, (*scope, *key), self._period)

        self._threshold = threshold
        self._scope = list(scope)
        self._memberships = build_spec(
            "memberships", ["author", "community"], comments="bigint"
        )
        self._sizes = build_spec("sizes", ["community"], comments="bigint")
        self._pairs = build_spec(
            "pairs",
            PAIR_COLUMNS,
            shared_authors="bigint",
            before="bigint",
            changed_by="string",
        )
        tables = [self._memberships, self._sizes, self._pairs, *more_tables]
        settings = " per ".join([f"threshold {threshold}", *scope])
        self.store = UpsertStore(spark, path, tables, settings=settings)

    def pairs(self) -> DataFrame:
        """Return the current pairs and their ``shared_authors`` counts."""
        return self.store.read(self._pairs).select(*self._pairs.key, "shared_authors")

    def pairs_since(self, last_batch_id: str) -> DataFrame:
        """Return the current `pairs` with ``shared_before``, the count before the last batch."""
        changed = col("changed_by") == last_batch_id
        previous_count = when(changed, col("before")).otherwise(col("shared_authors"))
        columns = [
            *self._pairs.key,
            previous_count.alias("shared_before"),
            "shared_authors",
        ]
        return self.store.read(self._pairs).select(*columns)

    def with_sizes(self, pairs: DataFrame) -> DataFrame:
        """Join both communities' current sizes onto ``pairs``, as `community_overlap` does."""
        return join_pair_attributes(
            pairs, self.store.read(self._sizes), scope=self._scope
        )

    def changed_pairs(self, batch_id: str) -> DataFrame:
        """Return the pairs a batch added, changed or removed, with before and after counts."""
        return self.store.changes(self._pairs, batch_id).selectExpr(
            *self._pairs.key,
            "before AS shared_before",
            "shared_authors AS shared_after",
            "if(before = 0, 'added', if(deleted, 'removed', 'changed')) AS change_kind",
        )

    def add_comments(self, comments: DataFrame, batch_id: str) -> None:
        """Ingest new ``comments`` idempotently, skipping a batch that was already applied."""
        if not self.store.has(batch_id):
            with self.store.deliver(batch_id) as transaction:
                self.stage(transaction, count_memberships(comments, self._scope))

    def stage(self, transaction: Transaction, deltas: DataFrame) -> None:
        """Stage upserts for per-membership ``comments`` deltas, which may be negative."""
        compute_rows = self._first_rows if self.store.is_empty() else self._changed_rows
        memberships, sizes, pairs = compute_rows(materialize(deltas))
        transaction.upsert(self._memberships, memberships, deleted="comments = 0")
        transaction.upsert(self._sizes, sizes, deleted="comments = 0")
        tagged_pairs = pairs.withColumn("changed_by", lit(transaction.name))
        transaction.upsert(self._pairs, tagged_pairs, deleted="shared_authors = 0")

    def _first_rows(
        self, memberships: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Compute memberships, sizes and pairs for the initial load, which needs no lookups."""
        members = filter_active_authors(memberships, self._threshold, self._scope)
        return (
            memberships.filter("author IS NOT NULL"),
            community_totals(memberships, self._scope),
            count_shared_authors(members, self._scope).selectExpr("*", "0 AS before"),
        )

    def _changed_rows(
        self, deltas: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Compute the updated memberships, sizes and pairs for an incremental batch."""
        periods = (
            self._period and deltas.agg(collect_set(expr(self._period))).first()[0]
        )

        def read_versions(
            table: TableSpec, lookup_keys: DataFrame | None = None
        ) -> DataFrame:
            return self.store.versions(table, lookup_keys, periods)

        author_deltas = deltas.filter("author IS NOT NULL")
        existing = read_versions(
            self._memberships, author_deltas.select(*self._scope, "author")
        )
        memberships = materialize(
            _apply_deltas(existing, author_deltas, self._memberships.key, "comments")
        )
        sizes = _apply_deltas(
            read_versions(self._sizes), deltas, self._sizes.key, "comments"
        )
        pair_deltas = materialize(self._pair_differences(memberships))
        existing = read_versions(self._pairs, pair_deltas.select(*self._pairs.key))
        pairs = _apply_deltas(existing, pair_deltas, self._pairs.key, "shared_authors")
        return (
            memberships.filter("comments <> before"),
            sizes.filter("comments <> before"),
            pairs,
        )

    def _pair_differences(self, memberships: DataFrame) -> DataFrame:
        """Compute ``shared_authors`` deltas per pair from all memberships of affected authors."""
        active_flags = {
            name: (col(count_col) > 0)
            & (author_sum(count_col, self._scope) > self._threshold)
            for name, count_col in (("old", "before"), ("new", "comments"))
        }
        return compute_pair_deltas(memberships.withColumns(active_flags), self._scope)


def compute_pair_deltas(memberships: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute nonzero ``shared_authors`` deltas per pair from all memberships of affected authors.

    The ``old`` and ``new`` columns flag whether a membership is active before and after the change.
    """
    pairs = generate_member_pairs(
        memberships.filter("old OR new").selectExpr("*", "old <> new AS changed"),
        [*scope, "author"],
        carry=["old", "new"],
        involving="changed",
    )
    delta = expr("sum(int(new_a AND new_b) - int(old_a AND old_b)) AS shared_authors")
    return (
        canonicalize_pairs(pairs)
        .groupBy(*scope, *PAIR_COLUMNS)
        .agg(delta)
        .filter("shared_authors <> 0")
    )


def _apply_deltas(
    versions: DataFrame, deltas: DataFrame, key: Sequence[str], count_col: str
) -> DataFrame:
    """Add ``deltas`` to each key's latest ``count_col``, keeping the old value as ``before``."""
    latest_count = f"max_by({count_col}, version)"
    return (
        versions.selectExpr(*key, count_col, "version", "0L AS difference")
        .union(deltas.selectExpr(*key, "0L", "0L", count_col))
        .groupBy(*key)
        .agg(
            expr(f"{latest_count} AS before"),
            expr(f"{latest_count} + sum(difference) AS {count_col}"),
        )
    )
