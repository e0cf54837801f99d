"""Tests for streaming jobs with late data, restarts and replayed batches."""

import datetime
from contextlib import contextmanager
from functools import partial

import pytest

from coaudience.plans import inputs
from coaudience.streaming.activity import ActiveAuthorsJob, LargestCommunitiesJob
from coaudience.streaming.ingest import LineIngestJob, CommentDeduplicationJob
from coaudience.streaming.overlap import IncrementalOverlapJob, WeeklyOverlapJob
from coaudience.streaming.replay import replay
from coaudience.streaming.sessions import AuthorSessionsJob
from tests.helpers import assert_same_rows, rows, table

EVENT_SCHEMA = "author string, subreddit string, created_utc bigint"
MONDAY = 1_641_168_000


@contextmanager
def spoiled(folder, pattern):
    original_contents = (
        {file: file.read_bytes() for file in folder.glob(pattern)} if pattern else {}
    )
    assert original_contents or not pattern
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that appends a batch, runs a new job instance and returns its result.

    ``crash`` deletes the batch's checkpoint commit to simulate a failure between the output
    write and the commit, so the next run reprocesses the batch. Output files matching
    ``corrupt_glob`` are made unreadable while the batch runs.
    """

    def run_batch(
        job_class, records, schema=EVENT_SCHEMA, crash=False, corrupt_glob=None
    ):
        input_dir = str(tmp_path / "inbox")
        table(spark, records, schema).coalesce(1).write.mode("append").parquet(
            input_dir
        )
        job = job_class(spark, str(tmp_path / "job"))
        with spoiled(tmp_path / "job" / "output", corrupt_glob):
            job.start(
                spark.readStream.schema(schema).parquet(input_dir)
            ).awaitTermination()
        if crash:
            commits_dir = tmp_path / "job" / "checkpoint" / "commits"
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)
        return rows(job.result())

    return run_batch


@pytest.fixture
def bots(spark):
    return table(spark, [("bot",), (None,)], "author string")


def get_state_operator_names(spark, tmp_path):
    metadata_df = spark.read.format("state-metadata").load(
        str(tmp_path / "job" / "checkpoint")
    )
    return {name for (name,) in rows(metadata_df.select("operatorName"))}


def test_late_comment_merges_two_sessions(feed, bots):
    job = partial(AuthorSessionsJob, excluded=bots)
    first_batch = [
        ("ann", "a", 1000),
        ("ann", "b", 2800),
        ("ann", "b", 6400),
        ("ann", "c", 6401),
    ]
    edge_case_rows = [
        ("ann", "a", 8202),
        ("bot", "a", 1),
        ("bot", "b", 2),
        ("ann", "z", None),
    ]
    separate_sessions = [("ann", 1000, 2800, 2, 2), ("ann", 6400, 6401, 2, 2)]
    assert sorted(feed(job, first_batch + edge_case_rows)) == separate_sessions
    assert feed(job, [("ann", "a", 4600)], crash=True) == [("ann", 1000, 6401, 5, 3)]
    assert feed(job, [("ann", "d", 0), ("ann", "a", 7000)]) == [("ann", 0, 8202, 8, 4)]


def test_late_comment_updates_activation_timestamp(feed):
    first_batch = [
        ("ann", "a", 50),
        ("ann", "a", 50),
        ("ann", "b", 90),
        ("ann", "b", None),
    ]
    assert feed(ActiveAuthorsJob, first_batch) == [("ann", 4, 2, None)]
    assert feed(ActiveAuthorsJob, [("ann", "b", 70)], crash=True) == [("ann", 5, 2, 90)]
    assert feed(ActiveAuthorsJob, [("ann", "c", 10), ("ann", None, 1)]) == [
        ("ann", 6, 3, 70)
    ]


def test_active_authors_job_uses_native_stateful_aggregation(spark, feed, tmp_path):
    large_timestamp = 2**62 + 1
    hot_key_rows = [("ann", "a", timestamp) for timestamp in range(500, 0, -1)]
    first_batch = [
        *hot_key_rows,
        *[("bo", "a", large_timestamp)] * 3,
        ("Bo", "a", 0),
        *[(None, "a", 0)] * 4,
    ]
    assert feed(ActiveAuthorsJob, first_batch) == [("ann", 500, 1, 4)]
    second_batch = [("ann", "A", 2), ("bo", "b", -1), *[("cy", "a", None)] * 4]
    expected = [("ann", 501, 2, 3), ("bo", 4, 2, large_timestamp), ("cy", 4, 1, None)]
    assert sorted(feed(ActiveAuthorsJob, second_batch)) == expected
    assert get_state_operator_names(spark, tmp_path) == {"stateStoreSave"}


def test_community_enters_top_n_with_cumulative_count(feed):
    def make_comments(names):
        return [(None, name, None) for name in names]

    job = partial(LargestCommunitiesJob, limit=2)
    assert sorted(feed(job, make_comments([*"aaabbc", *[None] * 5]))) == [
        ("a", 3, 1),
        ("b", 2, 2),
    ]
    assert sorted(feed(job, make_comments("c"), crash=True)) == [
        ("a", 3, 1),
        ("b", 2, 2),
    ]
    assert sorted(feed(job, make_comments("cc"))) == [("a", 3, 2), ("c", 4, 1)]


def test_overlap_job_is_idempotent_on_batch_replay(feed):
    assert (
        feed(IncrementalOverlapJob, [("ann", "a", 0), ("ann", "b", 0)], crash=True)
        == []
    )
    assert feed(IncrementalOverlapJob, [("ann", "a", 0), ("ann", "a", 0)]) == [
        ("a", "b", 1, 3, 1)
    ]


def test_overlap_job_uses_native_stateful_aggregation(spark, feed, tmp_path):
    def make_comments(author, communities):
        return [(author, community, 0) for community in communities]

    first_batch = (
        make_comments("ann", "aaab")
        + make_comments("bo", [*"abb", None])
        + make_comments(None, "abcd")
    )
    assert feed(IncrementalOverlapJob, first_batch, crash=True) == [("a", "b", 1, 5, 4)]
    second_batch = (
        make_comments("ann", "acc")
        + make_comments("bo", "b")
        + make_comments("cy", "abc")
    )
    expected = [("a", "b", 2, 7, 6), ("a", "c", 1, 7, 5), ("b", "c", 1, 6, 5)]
    assert (
        sorted(feed(IncrementalOverlapJob, second_batch + make_comments(None, "c")))
        == expected
    )
    assert get_state_operator_names(spark, tmp_path) == {"stateStoreSave"}


def test_late_comment_updates_its_event_time_week(feed, bots):
    job = partial(WeeklyOverlapJob, excluded=bots, threshold=1)
    assert feed(job, [("ann", "a", MONDAY - 1), ("ann", "c", MONDAY)]) == []
    late_batch = [("ann", "b", MONDAY - 7 * 86_400)]
    assert feed(job, late_batch) == [(datetime.date(2021, 12, 27), "a", "b", 1)]


def test_batch_reads_only_affected_week_partition(feed, bots):
    job = partial(WeeklyOverlapJob, excluded=bots, threshold=1)
    feed(
        job, [("ann", "a", MONDAY - 1), ("ann", "b", MONDAY - 1), ("ann", "a", MONDAY)]
    )
    actual = feed(
        job, [("ann", "c", MONDAY)], corrupt_glob="**/part=2021-12-27/*.parquet"
    )
    assert [row[1:] for row in sorted(actual)] == [("a", "b", 1), ("a", "c", 1)]


def test_batch_reads_only_nearby_and_long_running_sessions(feed, bots):
    job = partial(AuthorSessionsJob, excluded=bots)
    month_seconds = 30 * 86_400
    long_session_rows = [
        ("owl", "a", timestamp) for timestamp in range(0, month_seconds + 1, 1800)
    ]
    feed(job, [("ann", "a", 0), ("ann", "b", 0), *long_session_rows[:9]])
    feed(job, long_session_rows[9:])
    actual = feed(
        job,
        [("owl", "b", month_seconds), ("ann", "c", month_seconds)],
        corrupt_glob="**/part=0/*.parquet",
    )
    assert sorted(actual) == [
        ("ann", 0, 0, 2, 2),
        ("owl", 0, month_seconds, len(long_session_rows) + 1, 2),
    ]


@pytest.mark.parametrize(
    "job, expected",
    [
        (ActiveAuthorsJob, [("ann", 5, 2, 3)]),
        (IncrementalOverlapJob, [("a", "b", 1, 4, 1)]),
    ],
)
def test_batch_does_not_read_previous_output(feed, job, expected):
    feed(job, [("ann", "a", timestamp) for timestamp in (1, 2, 3, 4)])
    assert feed(job, [("ann", "b", 0)], corrupt_glob="**/*.parquet") == expected


def test_deduplicates_comments_across_restarts(feed):
    first_batch = [("1", None, None), ("1", "a", 5), (None, "a", 5)]
    second_batch = [("1", None, None), ("2", "a", 5)]
    feed(
        CommentDeduplicationJob,
        first_batch + first_batch,
        CommentDeduplicationJob.SCHEMA,
        crash=True,
    )
    assert_same_rows(
        feed(CommentDeduplicationJob, second_batch, CommentDeduplicationJob.SCHEMA),
        [first_batch[1], *second_batch],
    )


def test_each_line_is_written_exactly_once_to_table_or_quarantine(
    spark, feed, tmp_path
):
    schema = "line_id bigint, archive_month string, line string"
    # The truncated JSON line is synthetic test data.
    first_batch = [(1, "2022-01", '{"author":"a"}'), (2, "2022-01", '{"aut')]
    feed(LineIngestJob, first_batch, schema, crash=True)
    valid_rows = feed(
        LineIngestJob, [(3, "2022-02", '{"author":"a"}'), (4, "2022-02", "")], schema
    )
    assert sorted(valid_rows) == [
        (1, "2022-01", "a", None, None),
        (3, "2022-02", "a", None, None),
    ]
    quarantine_df = LineIngestJob(spark, str(tmp_path / "job")).quarantine()
    assert sorted(rows(quarantine_df)) == [(2, "2022-01", '{"aut'), (4, "2022-02", "")]


def test_job_keeps_running_with_processing_time_trigger(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = IncrementalOverlapJob(spark, str(tmp_path / "job"), threshold=0)
    query = job.start(
        spark.readStream.schema(EVENT_SCHEMA).parquet(str(input_dir)), every="1 second"
    )
    try:
        for community, expected in (("a", []), ("b", [("a", "b", 1, 1, 1)])):
            table(spark, [("ann", community, 0)], EVENT_SCHEMA).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            assert rows(job.result()) == expected
    finally:
        query.stop()


def test_replay_runs_requested_batches_and_preserves_session_config(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    comments = inputs.comments(spark, small_dir).repartition(3)
    replay(
        comments,
        partial(CommentDeduplicationJob, spark, str(tmp_path)),
        batches_per_run=(3, 2),
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) == 5
    assert spark.conf.getAll == original_conf
