"""Test that incremental results match a full recomputation after reruns and interruptions."""

import pytest

from coaudience.filesystem import HadoopDirectory
from coaudience.incremental import months
from coaudience.incremental.crawls import CrawledComments, CrawledOverlap
from coaudience.incremental.overlap import StoredOverlap
from coaudience.plans import inputs, updates, updates_sql
from coaudience.sources.tables import read_table
from tests.helpers import assert_same_rows, rows, query_rows, table


def fail_to_commit(*_):
    raise InterruptedError


def test_newly_active_author_contributes_historical_communities(spark, tmp_path):
    def make_comments(*communities):
        comment_rows = [("ann", name) for name in communities]
        return table(spark, comment_rows, "author string, subreddit string")

    store = StoredOverlap(spark, str(tmp_path))
    store.add_comments(make_comments("a", "a", "b"), "january")
    assert store.pairs().isEmpty()
    for _ in range(2):
        store = StoredOverlap(spark, str(tmp_path))
        store.add_comments(make_comments("c"), "february")
    expected = [("a", "b", 1, 2, 1), ("a", "c", 1, 2, 1), ("b", "c", 1, 1, 1)]
    assert sorted(rows(store.with_sizes(store.pairs()))) == expected
    with pytest.raises(ValueError, match="built with threshold 3"):
        StoredOverlap(spark, str(tmp_path), threshold=1)


def test_author_dropping_to_threshold_is_removed_from_all_pairs(spark, tmp_path):
    schema = "id string, retrieved_on bigint, author string, subreddit string"
    initial_rows = [
        (f"{author}{n}", 1, author, name)
        for author in "xy"
        for n, name in enumerate(f"aab{author}")
    ]
    recrawl = table(spark, [("x0", 2, "[deleted]", "a"), ("y0", 0, None, "a")], schema)
    store = CrawledOverlap(spark, str(tmp_path))
    store.merge(table(spark, initial_rows, schema), "first")
    for name in ("second", "second", "second under another name"):
        store.merge(recrawl, name)
    assert sorted(rows(store.overlap.changed_pairs("second"))) == [
        ("a", "b", 2, 1, "changed"),
        ("a", "x", 1, 0, "removed"),
        ("b", "x", 1, 0, "removed"),
    ]
    assert store.overlap.changed_pairs("second under another name").isEmpty()
    expected = [("a", "b", 1, 4, 2), ("a", "y", 1, 4, 1), ("b", "y", 1, 2, 1)]
    assert sorted(rows(store.overlap.with_sizes(store.overlap.pairs()))) == expected


def test_crawl_merge_is_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def open_store():
        return CrawledComments(spark, str(tmp_path))

    recrawl = read_table(spark, awkward_dir, "comment_recrawls")
    open_store().merge(inputs.comments(spark, awkward_dir), "first")
    before = rows(open_store().read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "touch", fail_to_commit)
        open_store().merge(recrawl, "second")
    assert_same_rows(rows(open_store().read()), before)

    open_store().merge(recrawl, "second")
    after = rows(open_store().read())
    assert len(after) > len(before)
    open_store().merge(recrawl.repartition(3), "second under another name")
    assert_same_rows(rows(open_store().read()), after)


def test_backfill_resumes_without_reprocessing_months(
    spark, awkward_dir, tmp_path, monkeypatch
):
    comments = inputs.comments(spark, awkward_dir)
    store = months.overlap_table(spark, str(tmp_path))
    completed_months = months.backfill_overlap(
        store, comments, max_months=3, months_per_load=2
    )
    initial_files = set(store.read().inputFiles())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(HadoopDirectory, "touch", fail_to_commit)
        months.backfill_overlap(store, comments)
    assert store.finished_months() == set(completed_months)

    remaining_months = months.backfill_overlap(store, comments)
    assert len(completed_months) == 3 and max(completed_months) < min(remaining_months)
    assert initial_files < set(store.read().inputFiles())
    assert months.backfill_overlap(store, comments) == []
    expected = query_rows(awkward_dir, updates_sql.MONTHLY_OVERLAP_BACKFILL)
    assert_same_rows([(month, *pair) for *pair, month in rows(store.read())], expected)


@pytest.mark.parametrize(
    "job",
    [
        updates.monthly_comment_table,
        updates.overlap_add_month,
        updates.upsert_recrawled_comments,
        updates.overlap_after_recrawl,
    ],
)
def test_incremental_job_is_idempotent(spark, small_dir, tmp_path, job):
    first_result = rows(job(spark, small_dir, output_path=str(tmp_path)))
    assert_same_rows(
        rows(job(spark, small_dir, output_path=str(tmp_path))), first_result
    )
